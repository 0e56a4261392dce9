"""Contiguous shards of nearly equal size, cut from global prefix sums.

Rows are range-partitioned and sorted by their key. Each partition's total is
summed first; the running sum of the totals (one row per partition) gives every
partition its offset, and a sum within the partition gives every row its place
in the whole. The total is cut at equal targets, so shards follow the key order
and differ in size by about one row. Only the key and the size take part: texts
are never shuffled, and no window holds more than one partition's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.session import materialize


def balanced_shards(rows: DataFrame, order: Sequence[str], size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (the row's place in its shard, from 0).

    ``size`` is a column of non-negative whole numbers; null counts as 0. Rows
    come in the order of the columns ``order`` (nulls first); rows equal in all
    of them may take either place. A row belongs to the shard in which its middle
    falls, so one larger than a target leaves neighbouring shards short or empty.
    Sizes that are all 0 put every row in shard 0. An empty table stays empty.
    ``rows`` must not have columns beginning with ``_shard_``.
    """
    part = materialize(
        rows.repartitionByRange(*order).withColumn("_shard_part", F.spark_partition_id()), "shards"
    )
    weight = F.coalesce(F.col(size), F.lit(0)).cast("long")
    before = Window.orderBy("_shard_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = part.groupBy("_shard_part").agg(F.sum(weight).alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select(
        "_shard_part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_shard_bytes"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_shard_rows"),
        F.sum("bytes").over(Window.partitionBy()).alias("_shard_total"),
    )
    inside = Window.partitionBy("_shard_part").orderBy(*order)
    upto = F.sum(weight).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    placed = part.withColumns({
        "_shard_upto": upto,
        "_shard_row": F.row_number().over(inside),
    }).join(offsets, "_shard_part")
    middle = (F.col("_shard_bytes") + F.col("_shard_upto")).cast("decimal(38,0)") * 2 - weight
    cut = F.floor(middle * F.lit(shards) / (F.greatest("_shard_total", F.lit(1)) * F.lit(2)))
    placed = placed.withColumns({
        "shard": F.least(cut, F.lit(shards - 1)).cast("int"),
        "_shard_row": F.col("_shard_row") + F.col("_shard_rows") - 1,
    })
    # One row per shard and partition, then one per shard: where each shard begins.
    first = placed.groupBy("shard").agg(F.min("_shard_row").alias("_shard_first"))
    return placed.join(F.broadcast(first), "shard").select(
        *rows.columns, "shard", (F.col("_shard_row") - F.col("_shard_first")).cast("long").alias("slot")
    )


def document_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Shards of documents, in the order of their ids, with nearly equal bytes of text.

    A document's size is its text's UTF-8 bytes and one for its end; a null text
    has no bytes and the checksum of an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    sized = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return balanced_shards(sized, ["doc_id", "text_crc32", "size"], "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
