"""Mixing sources to target weights, to the word.

Every document gets a random key, derived from its id, so each source has one
fixed random order.  The order is kept in buckets of the key's range; prefix
sums of the buckets' words, then of the words inside each bucket, place every
document in its source's running total.  The mix takes a source from its start
up to exactly its budget, and starts over when the budget exceeds the source.

A bucket holds about ``BUCKET_ROWS`` documents whatever the source's size, so
no task orders a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_ROWS = 10_000


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_epochs: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source with its ``source_size`` and
    ``source_rows``.  Sources in code-point order, null last, take the weights
    in turn and share the total of all sizes.  A target stops at
    ``most_epochs`` times its source's size, and the excess is shared by
    weight among the others until none is above.

    The sources that end at their limit are those with the least limit per
    weight, so one pass in that order finds the level of all others.
    """
    everyone = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(everyone) - 1) % len(weights) + 1)
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most_epochs))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    up_to, from_here = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("limit").over(up_to), F.lit(0.0))) / F.sum("weight").over(from_here)
    # the level fits once the next source stays below its limit; before that, sources are full
    levelled = limited.withColumn("level", level).withColumn("fits", F.col("level") * F.col("weight") <= F.col("limit"))
    final = F.min(F.when(F.col("fits"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(Window.partitionBy())["level"]
    target = F.least("limit", F.coalesce(final * F.col("weight"), F.col("limit")))
    return levelled.withColumn("target", target).select("source", "source_size", "source_rows", "target")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    most_epochs: float = 3,
) -> DataFrame:
    """How often, and how far, the mix takes each document.

    Returns per row of ``docs``: the id, ``size`` in words, ``source``,
    ``source_size``, ``target`` and ``taken`` (words that the mix takes,
    repeats counted).  ``taken`` is a multiple of ``size`` but for the one
    document of a source where its budget ends.  The same rows always give the
    same mix, however they are partitioned.

    A null text has no words and a null source is a source of its own.  Equal
    rows, which nothing can tell apart, follow each other in the order and
    share their words evenly to the nearest word above.
    """
    rows = written(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(F.col(id_col), F.lit("mix")).alias("key"),
        )
    )
    # one entry for rows that are alike
    entries = rows.groupBy("source", "key", "id", "size").agg(F.count("*").alias("copies"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    targets = written(source_targets(sizes, weights, most_epochs))

    same_source = F.col("e.source").eqNullSafe(F.col("t.source"))
    buckets = F.ceil(F.col("source_rows") / BUCKET_ROWS)
    # the key's place in its range, as a number from 0 to 1
    place = F.shiftrightunsigned("key", 11) / float(2**53)
    placed = entries.alias("e").join(targets.alias("t"), same_source).select("e.*", "source_size", "target", F.floor(place * buckets).alias("bucket"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("source", "bucket").agg(F.sum(F.col("size") * F.col("copies")).alias("words"))
    starts = sums.select("source", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "bucket").orderBy(F.shiftrightunsigned("key", 11), "key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    here = placed.withColumn("ahead", F.coalesce(F.sum(F.col("size") * F.col("copies")).over(inside), F.lit(0)))
    same_bucket = F.col("p.source").eqNullSafe(F.col("s.source")) & (F.col("p.bucket") == F.col("s.bucket"))
    joined = here.alias("p").join(starts.alias("s"), same_bucket).select("p.*", (F.col("start") + F.col("ahead")).alias("position"))

    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    all_copies = F.col("size") * F.col("copies")
    last = F.greatest(F.lit(0), F.least(all_copies, rest - F.col("position")))
    taken = epochs * F.col("size") + F.ceil(last / F.col("copies"))
    once = joined.withColumn("taken", taken.cast("long"))
    each = once.select("id", "size", "source", "source_size", "target", "taken", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return each.drop("copy").withColumnRenamed("id", id_col)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document stands in one row for each epoch that takes it.  Where a
    budget ends inside a document, the last row holds its first words.
    """
    plan = mix_sources(docs, id_col, text_col, source_col, **options).where("taken > 0")
    plan = plan.select(F.col(id_col).alias("id"), "source", "size", "taken").distinct()
    rows = docs.select(
        F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size")
    )
    same = F.col("r.id").eqNullSafe(F.col("p.id")) & F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.size") == F.col("p.size"))
    taken = rows.alias("r").join(plan.alias("p"), same).select("doc", "r.size", "taken")
    epochs = taken.select("*", F.explode(F.expr("sequence(0, cast(ceil(taken / size) as int) - 1)")).alias("epoch"))
    words = F.col("taken") - F.col("epoch") * F.col("size")
    text = F.col("doc").getField(text_col)
    start = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lit(1), words.cast("int")), " ")
    shown = F.when(words < F.col("size"), start).otherwise(text)
    return epochs.select(*[shown.alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns])
