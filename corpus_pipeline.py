"""From raw documents to training tokens, in five stages.

Each stage reads what the one before it has kept, so its statistics and
decisions follow from those rows alone.  ``run`` writes every stage's result to
the shared folder and reads it back for the next one.  A stage takes a table read
from Parquet files, whose rows it knows by their place there, and all but the last
return its columns, further ones under any name included.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.bpe import encode_texts, read_vocabulary
from patronage.llm.mixing import mixed_documents
from patronage.llm.near_text import near_duplicate_documents
from patronage.llm.personal_data import mask_personal_data
from patronage.llm.quality_rules import judge_quality
from patronage.llm.tables import written


def _place() -> list[Column]:
    """A row's place in its files, which tells it apart from all others, also where ids are null or repeated."""
    return [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]


def _judged(docs: DataFrame, judge: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows that ``judge`` keeps; it gets them with a unique key, in order of ``doc_id``, rows without one last."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *_place())
    verdicts = judge(docs.select(key.alias("key"), "text", "lang", "source"), "key")
    kept = verdicts.where("kept").select("key.file", "key.row")
    placed = docs.select(F.struct("*").alias("document"), *_place())
    return placed.join(kept, ["file", "row"], "left_semi").select("document.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, those without text among them.

    Each row is judged by itself, also if its id is null or repeated; a null
    language or source is a group like any other.
    """
    return _judged(docs, judge_quality)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id.

    Of rows with the same id or none the first in the files stays.  Rows without
    text are in no group and stay.
    """
    return _judged(docs, near_duplicate_documents)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind; null texts stay null."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source up to its budget; a document stands once for each epoch.

    Rows without a source are a source of their own, and rows without words are never taken.
    """
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document of the mix, with its id and source; a null text has none."""
    return encode_texts(docs.select("doc_id", "source", "text"), read_vocabulary())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("mixing", mix_to_targets),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
