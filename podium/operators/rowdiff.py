"""Row-by-row differences between two tables whose rows have no key.

Tables are compared as collections: order doesn't matter, copies do. Each part of a
table (a year, divided by row hash) has a fingerprint of a few sums that is the same for
equal collections of rows. Only parts whose fingerprints disagree are compared row by
row, so after a good load almost nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.session import materialize

#: Parts of a year, by row hash.
PARTS = 1024


def _row_hash(columns: list[str]) -> Column:
    """A 64-bit hash of a row that tells nulls in different columns apart."""
    return F.xxhash64(F.concat(*(F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns)), *columns)


def _part(h: Column) -> Column:
    return F.pmod(F.shiftright(h, 7), F.lit(PARTS)).cast("int")


def differing_parts(left: DataFrame, right: DataFrame, by: str = "year") -> DataFrame:
    """(``by``, part): where the two tables' fingerprints disagree."""
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        h = _row_hash(left.columns)
        # Halves of the hash can be summed over two thousand million rows without overflow.
        return rows.select(by, h.alias("h")).select(
            by, _part(F.col("h")).alias("part"), F.lit(sign).cast("long").alias("n"),
            (sign * F.col("h").bitwiseAND(0xFFFFFFFF)).alias("low"), (sign * F.shiftright("h", 32)).alias("high"))

    sums = signed(left, 1).union(signed(right, -1)).groupBy(by, "part").agg(
        *(F.sum(c).alias(c) for c in ("n", "low", "high")))
    return sums.where("n != 0 OR low != 0 OR high != 0").select(by, "part")


def row_differences(left: DataFrame, right: DataFrame, by: str = "year") -> DataFrame:
    """Each distinct row whose copies differ in number, with ``left_copies`` and ``right_copies``.

    Both tables have the same columns, ``by`` among them; a null ``by`` is a part of its own.
    """
    columns = left.columns
    differing = materialize(differing_parts(left, right.select(*columns), by), "row_differences")
    values = {r[0] for r in differing.select(by).distinct().collect()}
    chosen = F.col(by).isin(sorted(values - {None})) | (F.col(by).isNull() if None in values else F.lit(False))

    def copies(rows: DataFrame, name: str, other: str) -> DataFrame:
        rows = rows.where(chosen).select(*columns, _part(_row_hash(columns)).alias("part"))
        parts = differing.select(F.col(by).alias("_by"), F.col("part").alias("_part"))
        kept = rows.join(parts, F.col(by).eqNullSafe(F.col("_by")) & (F.col("part") == F.col("_part")), "left_semi")
        return kept.select(*columns, F.lit(1).alias(name), F.lit(0).alias(other))

    both = copies(left, "left_copies", "right_copies").unionByName(copies(right, "right_copies", "left_copies"))
    return both.groupBy(*columns).agg(
        F.sum("left_copies").alias("left_copies"), F.sum("right_copies").alias("right_copies")
    ).where("left_copies != right_copies")
