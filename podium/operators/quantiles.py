"""Exact quantiles (linear interpolation) without gathering a group's values.

Spark's exact ``percentile`` merges every distinct value of a group in one
task. ``exact_quantile`` instead:

1. sketches each group with ``percentile_approx`` at ``q - eps`` and
   ``q + eps``, whose rank error is below ``eps * n``, giving a value band
   that holds the wanted order statistics;
2. counts, per group, the values below the band, and ranks only the values
   inside the band (about ``2 * eps`` of the group) with a window;
3. reads the two order statistics around ``q * (n - 1)`` and interpolates.

A group whose band misses its order statistics (the sketch's guarantee makes
this a safety net, not a path) is computed with the exact aggregate instead,
so the result is always exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10000


def _on(keys: Sequence[str], left: str, right: str):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def exact_quantile(df: DataFrame, group: Sequence[str], value: str, q: float, name: str,
                   accuracy: int = ACCURACY) -> DataFrame:
    """(group..., name): the exact ``q`` quantile of non-null ``value`` per group.

    Groups without a non-null value do not appear.
    """
    group = list(group)
    eps = 2.0 / accuracy
    v = df.where(F.col(value).isNotNull()).select(*group, F.col(value).cast("double").alias("_v"))
    band = F.percentile_approx("_v", [max(q - eps, 0.0), min(q + eps, 1.0)], accuracy)
    stats = v.groupBy(*group).agg(F.count("*").alias("_n"), band.alias("_band")).select(
        *group, "_n",
        F.col("_band")[0].alias("_a"), F.col("_band")[1].alias("_b"),
        F.floor(F.lit(q) * (F.col("_n") - 1)).alias("_lo"),
        F.ceil(F.lit(q) * (F.col("_n") - 1)).alias("_hi"),
    )
    joined = v.alias("v").join(stats.alias("s"), _on(group, "v", "s")).select(
        *[F.col(f"s.{k}").alias(k) for k in group], "v._v", "s._n", "s._a", "s._b", "s._lo", "s._hi"
    )
    below = joined.groupBy(*group).agg(
        F.count_if(F.col("_v") < F.col("_a")).alias("_below"),
        F.count_if((F.col("_v") >= F.col("_a")) & (F.col("_v") <= F.col("_b"))).alias("_inside"),
    )
    ranked = joined.where((F.col("_v") >= F.col("_a")) & (F.col("_v") <= F.col("_b"))).withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group).orderBy("_v")) - 1
    )
    picked = (
        ranked.alias("r")
        .join(below.alias("c"), _on(group, "r", "c"))
        .select(*[F.col(f"r.{k}").alias(k) for k in group], "r._v", "r._n", "r._lo", "r._hi",
                (F.col("c._below") + F.col("r._r")).alias("_pos"))
        .where((F.col("_pos") == F.col("_lo")) | (F.col("_pos") == F.col("_hi")))
        .groupBy(*group)
        .agg(
            F.first("_n").alias("_n"),
            F.max(F.when(F.col("_pos") == F.col("_lo"), F.col("_v"))).alias("_vlo"),
            F.max(F.when(F.col("_pos") == F.col("_hi"), F.col("_v"))).alias("_vhi"),
            F.first("_lo").alias("_lo"),
        )
        .where(F.col("_vlo").isNotNull() & F.col("_vhi").isNotNull())
    )
    frac = F.lit(q) * (F.col("_n") - 1) - F.col("_lo")
    fast = picked.select(*group, ((F.lit(1.0) - frac) * F.col("_vlo") + frac * F.col("_vhi")).alias(name))
    # Safety net: groups whose band missed, computed with the exact aggregate.
    missed = stats.alias("s").join(fast.alias("f"), _on(group, "s", "f"), "left_anti").select(
        *[F.col(f"s.{k}").alias(k) for k in group]
    )
    slow = (
        v.alias("v").join(missed.alias("m"), _on(group, "v", "m"), "left_semi")
        .groupBy(*group)
        .agg(F.percentile("_v", q).alias(name))
    )
    return fast.unionByName(slow)
