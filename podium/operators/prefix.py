"""Prefix sums over ordered tallies without one large window per group.

``strict_prefix_sums`` gives, for each row of a table with distinct order
values per group, the total weight of the group's rows ordered strictly
before and strictly after it. It works in blocks of ``block_size`` order
values: block totals are summed across blocks (a window over few rows), and
rows are summed within their block (a window over at most ``block_size``
rows). No window ever holds a whole group, however large the group grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def strict_prefix_sums(tallies: DataFrame, group: Sequence[str], order: str, weight: str,
                       block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``before`` and ``after``: weight of the group's rows with a smaller / larger ``order``.

    ``order`` must be an integer column, distinct within each group.
    """
    group = list(group)
    blocked = tallies.withColumn("_block", F.floor(F.col(order) / F.lit(block_size)))
    blocks = blocked.groupBy(*group, "_block").agg(F.sum(weight).alias("_block_weight"))
    across = Window.partitionBy(*group).orderBy("_block")
    blocks = blocks.select(
        *group, "_block",
        F.coalesce(F.sum("_block_weight").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_before_block"),
        F.sum("_block_weight").over(Window.partitionBy(*group)).alias("_group_total"),
    )
    inside = Window.partitionBy(*group, "_block").orderBy(order)
    within = blocked.withColumn(
        "_before_inside",
        F.coalesce(F.sum(weight).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    joined = within.join(blocks, [*group, "_block"])
    before = F.col("_before_block") + F.col("_before_inside")
    return joined.select(
        *tallies.columns,
        before.alias("before"),
        (F.col("_group_total") - before - F.col(weight)).alias("after"),
    )
