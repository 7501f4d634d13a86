"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.bpe import decode_tokens, encode_texts, read_vocabulary
from patronage.llm.centroids import cluster_vectors
from patronage.llm.language import infer_languages, learn_languages
from patronage.llm.lexical_search import rank_documents
from patronage.llm.mixing import mix_sources
from patronage.llm.near_text import near_duplicate_documents
from patronage.llm.near_vectors import near_duplicate_vectors
from patronage.llm.packing import pack_documents
from patronage.llm.personal_data import KINDS, personal_data
from patronage.llm.quality_model import learn_quality, score_quality
from patronage.llm.quality_rules import judge_quality
from patronage.llm.repeats import remove_repeated_spans
from patronage.llm.tokens import token_ids


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold for held-out evaluation, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = learn_languages(docs.where(_fold(3) != 1))
    found = infer_languages(docs, model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "proportions")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages seen earlier are cut."""
    cut = remove_repeated_spans(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's BPE tokens, and the digest of the text they spell."""
    vocabulary = read_vocabulary()
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scores = score_quality(docs, learn_quality(docs, labels.where(_fold(5) != 0)))
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether rules and outlier distance keep it."""
    judged = judge_quality(_table(spark, data_dir, "documents"))
    return judged.select(*[c for c in judged.columns if c != "distance"], "distance")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by shared pairs of words."""
    return near_duplicate_documents(_table(spark, data_dir, "documents"), shingle_words=2)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    return mix_sources(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding vector."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places of its spans."""
    found = personal_data(_table(spark, data_dir, "documents"))
    basic = [kind.name for kind in KINDS[:4]]

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in basic]
    base = F.sha2(places(F.filter("spans", lambda s: s["rank"] < len(basic))), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), places(F.col("spans")).alias("spans"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding vector, with the inertia and a digest of its centroid."""
    found = cluster_vectors(_table(spark, data_dir, "embeddings"))
    sums = {r["cluster"]: r["total"] for r in found.assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    rows = [(cluster, total, sum(sums.values()), digests[cluster]) for cluster, total in sums.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return found.assigned.join(F.broadcast(clusters), "cluster").select(columns)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in the training windows, with a checksum of its tokens."""
    pieces = pack_documents(token_ids(_table(spark, data_dir, "documents"), read_vocabulary()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [p.values.to_numpy() for p in batch.column("token_ids")]
            sums = pa.array([crc32(p.astype("<u4").tobytes()) for p in parts], pa.int64())
            lengths = pa.array([len(p) for p in parts], pa.int64())
            columns = [batch.column("doc_id"), batch.column("start"), lengths, sums, *batch.columns[3:]]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", *batch.schema.names[3:]])

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, window long, step_group long"
    return pieces.mapInArrow(run, schema)
