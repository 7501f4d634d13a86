"""Documents with unusual text statistics, by robust multivariate distances.

Fixed rules reject texts that are too short or repeat themselves.  The others
are compared with their own kind: for each language and source, the minimum
covariance determinant gives a centre and a covariance that outliers cannot
pull, and texts too far from it (Mahalanobis distance) are rejected.  A source
with few texts of a language is compared with all texts of that language, never
with other languages.

The estimate looks for the ``core`` share of rows whose covariance has the
least determinant.  From each of two starts, steps of concentration keep the
rows nearest to the last estimate and estimate again, which never raises the
determinant; the start that ends lower wins.  All groups advance together, by
aggregates that combine before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.tables import written

SPACE = r"[\x20\x09-\x0D]+"
SOLID = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WORDS = 5

#: Statistics that enter the distance, each with the least deviation that counts as one unit.
STATISTICS = {"length": 1.0, "word_length": 1.0, "symbols": 0.1, "same_lines": 0.1}


@dataclass(frozen=True)
class OutlierSettings:
    """``limit`` is the largest squared distance kept: 4 normal statistics exceed 35 in 5e-7 of all cases."""

    core: float = 0.75
    steps: int = 3
    least_rows: int = 100
    limit: float = 35.0


def text_statistics(docs: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``columns`` plus the word, character, symbol, line and repetition counts of each whole text.

    ``columns`` must name ``text``, which is not returned.  A null text has no
    words.  ``n_repeat_words`` counts the words that lie in five words found
    twice or more in the text.
    """
    names = [c for c in columns if c != "text"]
    text = F.coalesce(columns["text"], F.lit(""))
    rows = docs.select(*[columns[c].alias(c) for c in names], text.alias("text"))
    trimmed = F.btrim("text", F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(SOLID))
    counted = rows.select(*names, F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"), lines.alias("lines"), words.alias("words"))
    hashed = counted.select(
        *names,
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    kept = [*names, "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    runs = F.transform(F.sequence(F.lit(0), F.size("hashes") - REPEAT_WORDS), lambda i: F.xxhash64(*[F.col("hashes")[i + k] for k in range(REPEAT_WORDS)]))
    windows = hashed.select(*kept, F.when(F.size("hashes") >= REPEAT_WORDS, runs).alias("runs"))
    # only texts that repeat some run are looked at in detail
    repeating = windows.select(*kept, F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.col("runs")).alias("runs"))
    ordered = repeating.select(*kept, F.array_sort(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))).alias("runs"))

    def has_twin(entry: Column, i: Column) -> Column:
        before, after = F.get("runs", i - 1)["run"], F.get("runs", i + 1)["run"]
        return F.coalesce(before == entry["run"], F.lit(False)) | F.coalesce(after == entry["run"], F.lit(False))

    twins = ordered.select(*kept, F.array_sort(F.transform(F.filter("runs", has_twin), lambda e: e["at"])).alias("at"))
    # a run covers five words, or fewer where the next one begins earlier
    covered = F.transform("at", lambda at, i: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get("at", i + 1) - at, F.lit(REPEAT_WORDS))))
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    return twins.select(*kept, F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


def _transformed() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log(words).alias("length"),
        (F.col("word_chars") / words).alias("word_length"),
        F.sqrt(F.col("n_symbols") / words).alias("symbols"),
        F.sqrt(F.col("n_dup_lines") / words).alias("same_lines"),
    ]


def _estimate(rows: DataFrame) -> DataFrame:
    """Centre and triangular factor of the covariance for each group and start.

    The factor's entries are columns ``f_i_j``; the least deviations are added
    to the variances, so the factor exists for constant statistics too.
    """
    names = list(STATISTICS)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    sums = rows.groupBy("group", "start").agg(
        *[F.avg(x).alias(f"centre_{i}") for i, x in enumerate(names)], *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs]
    )
    for i, j in pairs:
        rest = F.col(f"c_{i}_{j}") - sum((F.col(f"f_{i}_{k}") * F.col(f"f_{j}_{k}") for k in range(j)), F.lit(0.0))
        entry = F.sqrt(F.greatest(rest, F.lit(0.0)) + STATISTICS[names[i]] ** 2) if i == j else rest / F.col(f"f_{j}_{j}")
        sums = sums.withColumn(f"f_{i}_{j}", entry)
    spread = sum((F.log(f"f_{i}_{i}") for i in range(len(names))), F.lit(0.0))
    return sums.select("group", "start", *[f"centre_{i}" for i in range(len(names))], *[f"f_{i}_{j}" for i, j in pairs], spread.alias("log_determinant"))


def _distance(rows: DataFrame, estimate: DataFrame, keys: list[str]) -> DataFrame:
    """Add the squared Mahalanobis distance of each row, solving the triangular system step by step."""
    joined, kept = rows.join(estimate, keys), rows.columns
    for i, name in enumerate(STATISTICS):
        known = sum((F.col(f"f_{i}_{k}") * F.col(f"z_{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"z_{i}", (F.col(name) - F.col(f"centre_{i}") - known) / F.col(f"f_{i}_{i}"))
    squared = sum((F.col(f"z_{i}") ** 2 for i in range(len(STATISTICS))), F.lit(0.0))
    return joined.select(*kept, squared.alias("distance"))


def _nearest(rows: DataFrame, share: float) -> DataFrame:
    """The given share of each group's rows, by distance; ties at its edge stay."""
    edge = rows.groupBy("group", "start").agg(F.percentile_approx("distance", share, 1000).alias("edge"))
    return rows.join(edge, ["group", "start"]).where("distance <= edge")


def robust_estimates(rows: DataFrame, settings: OutlierSettings) -> DataFrame:
    """Minimum-covariance-determinant estimate of each ``group`` of statistic vectors."""
    names = list(STATISTICS)
    middle = rows.groupBy("group").agg(*[F.percentile_approx(x, 0.5, 1000).alias(f"m_{x}") for x in names])
    away = [F.abs(F.col(x) - F.col(f"m_{x}")) / unit for x, unit in STATISTICS.items()]
    # one start ranks rows by all deviations from the medians together, the other by the largest
    starts = F.explode(F.array(F.struct(F.lit(0).alias("start"), sum(away[1:], away[0]).alias("d")), F.struct(F.lit(1).alias("start"), F.greatest(*away).alias("d"))))
    both = rows.join(middle, "group").select("group", *names, starts.alias("s")).select("group", *names, "s.start", F.col("s.d").alias("distance"))
    estimate = written(_estimate(_nearest(both, settings.core)))
    for _ in range(settings.steps):
        near = _nearest(_distance(both.drop("distance"), estimate, ["group", "start"]), settings.core)
        estimate = written(_estimate(near))
    best = estimate.groupBy("group").agg(F.min(F.struct("log_determinant", "start")).alias("best"))
    return estimate.join(best, "group").where("start = best.start").drop("best", "start", "log_determinant")


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source", settings: OutlierSettings = OutlierSettings()
) -> DataFrame:
    """The statistics of each row of ``docs``, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts of fewer than 10 words and those with over 20
    in 100 words in repeated runs.  ``distance`` is the squared distance from
    the centre of the row's language and source (null is a value like any
    other), and null where a base rule failed.  Groups of fewer than
    ``least_rows`` rows are measured from the centre of their whole language.
    If that has fewer too, ``distance`` is null and the base rules alone decide.
    """
    columns = {"id": F.col(id_col), "lang": F.col(lang_col).cast("string"), "source": F.col(source_col).cast("string"), "text": F.col(text_col)}
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    language = [F.isnull("lang"), F.col("lang")]  # hashes pass over nulls
    kinds = [F.xxhash64(*language).alias("language"), F.xxhash64(*language, F.isnull("source"), "source").alias("kind")]
    rows = written(text_statistics(docs, columns).select("*", failed.alias("base_failed"), *_transformed(), *kinds))
    passed = rows.where("not base_failed")
    sizes = passed.groupBy("language", "kind").agg(F.count("*").alias("n"))
    totals = sizes.groupBy("language").agg(F.sum("n").alias("total"), F.min("n").alias("least"))
    enough, whole = F.col("n") >= settings.least_rows, F.col("total") >= settings.least_rows
    own = F.when(enough, F.col("kind")).when(whole, F.col("language")).alias("group")
    # rows of a large source also enter the estimate of their language if a small source needs it
    shared = F.when(enough & (F.col("least") < settings.least_rows), F.col("language"))
    groups = written(sizes.join(totals, "language").select("kind", own, F.array_compact(F.array(own, shared)).alias("groups")))
    grouped = passed.join(groups, "kind")
    estimates = robust_estimates(grouped.select(F.explode("groups").alias("group"), *STATISTICS), settings)
    judged = _distance(grouped.where("group is not null").drop("groups"), estimates, ["group"]).drop("group")
    unmeasured = rows.where("base_failed").unionByName(grouped.where("group is null").select(rows.columns))
    out = judged.unionByName(unmeasured.withColumn("distance", F.lit(None).cast("double")))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= settings.limit, F.lit(True))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return out.select(F.col("id").alias(id_col), *counts, "base_failed", "distance", kept.alias("kept"))
