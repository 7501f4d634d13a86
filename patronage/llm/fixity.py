"""Fixity audit of web archives by Merkle trees.

A replica of an archive is checked without comparing its records one by one.
The leaves of an archive's tree are the digests of its records; each node above
covers an aligned range of byte offsets and hashes the digests of its children
in offset order.  Two replicas compare their roots, and only below a mismatch
their next level, down to the records that differ.

A node's range depends on offsets alone, so a lost or damaged record changes
its own branch and no other.  A node has at most ``fanout`` children, and a
lowest range only as many records as fit into ``range_bytes``, so nothing grows
with the size of an archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.tables import written

RANGE_BYTES = 1 << 16
FANOUT = 64
LEVELS = 6  # the sixth level covers 2**46 bytes and more, so it is the root of any archive


def content_digest(content: Column) -> Column:
    """Digest of a record's bytes; a null content has that of the empty string."""
    return F.sha2(F.coalesce(content.cast("binary"), F.lit(b"")), 256)


def record_digests(records: DataFrame, archive_col: str = "archive", offset_col: str = "offset", digest: Column | None = None) -> DataFrame:
    """(archive, offset, digest): one leaf for each place in an archive.

    ``digest`` is that of column ``content`` unless given.  Records that claim the
    same place are one leaf, which depends on how many they are, on the least
    and greatest digest and on a sum over all.  Records without an archive or
    offset stand under the archive ``''`` or the offset -1.
    """
    digest = content_digest(F.col("content")) if digest is None else digest
    rows = records.select(
        F.coalesce(F.col(archive_col).cast("string"), F.lit("")).alias("archive"), F.coalesce(F.col(offset_col).cast("long"), F.lit(-1)).alias("offset"), digest.alias("digest")
    )
    part = F.conv(F.substring("digest", 1, 15), 16, 10).cast("decimal(20,0)")
    places = rows.groupBy("archive", "offset").agg(F.count("*").alias("n"), F.min("digest").alias("least"), F.max("digest").alias("most"), F.sum(part).alias("total"))
    several = F.sha2(F.concat_ws("|", "n", "least", "most", F.col("total").cast("string")), 256)
    return places.select("archive", "offset", F.when(F.col("n") == 1, F.col("least")).otherwise(several).alias("digest"))


def _range_above(level: int) -> Column:
    """Number of the range that holds a node of the level below; the top level has one range."""
    if level == LEVELS:
        return F.lit(0).cast("long")
    return F.floor(F.col("place") / (RANGE_BYTES if level == 1 else FANOUT)).cast("long")


def merkle_tree(records: DataFrame, archive_col: str = "archive", offset_col: str = "offset", digest: Column | None = None) -> list[DataFrame]:
    """The levels of the archives' trees, records first and roots last.

    Records are hashed where they are read.  Where they must be shuffled before, to
    find their offsets say, take their ``content_digest`` first and pass it as ``digest``.

    Each level has ``archive``, ``place`` (the offset of a record, or the
    number of a range), ``above`` (the range that holds it) and ``digest``.
    """
    leaves = record_digests(records, archive_col, offset_col, digest).withColumnRenamed("offset", "place")
    levels = [written(leaves.withColumn("above", _range_above(1)))]
    for level in range(1, LEVELS + 1):
        children = F.array_sort(F.collect_list(F.struct("place", "digest")))
        joined = F.concat_ws("", F.transform(children, lambda child: F.concat_ws(":", child["place"].cast("string"), child["digest"])))
        nodes = levels[-1].groupBy("archive", F.col("above").alias("place")).agg(F.sha2(joined, 256).alias("digest"))
        levels.append(written(nodes.withColumn("above", _range_above(min(level + 1, LEVELS)))))
    return levels


def locate_damage(original: list[DataFrame], replica: list[DataFrame]) -> DataFrame:
    """Records that differ between two replicas, found from the roots down.

    Returns ``archive``, ``offset``, both digests and ``status``: ``changed``,
    ``missing`` (only in the original) or ``extra`` (only in the replica).
    """
    suspects = None
    for ours, theirs in zip(reversed(original), reversed(replica)):
        if suspects is not None:
            ours, theirs = (side.join(suspects, ["archive", "above"], "left_semi") for side in (ours, theirs))
        both = ours.alias("o").join(theirs.alias("r"), ["archive", "place"], "full")
        different = both.where(~F.col("o.digest").eqNullSafe(F.col("r.digest")))
        found = written(different.select("archive", "place", F.col("o.digest").alias("digest"), F.col("r.digest").alias("replica_digest")))
        suspects = found.select("archive", F.col("place").alias("above"))
    status = F.when(F.col("digest").isNull(), "extra").when(F.col("replica_digest").isNull(), "missing").otherwise("changed")
    return found.select("archive", F.col("place").alias("offset"), "digest", "replica_digest", status.alias("status"))
