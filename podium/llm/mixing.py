"""Mixing sources by temperature: flatter shares for small sources, without losing a document.

A source's weight is its share of all tokens to the power of an exponent between 0
(all alike) and 1 (as they are), normalised. The exponent is bisected until the
weights reach a target entropy, or as near to it as a limit on repetition allows.

The budget is the smallest that gives every document at least once at these
weights. Each source is read in epochs. An epoch is a permutation of the source's
blocks, which hold a bounded number of tokens each; the last epoch ends within the
block that uses up the source's budget. Sums over blocks decide where, so no
source is ever sorted or summed as one group of documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import materialize

BLOCK_TOKENS = 1 << 20


def word_count(text: str) -> Column:
    """Words of a text between spaces and line ends; 1 at least, so that every document has a weight."""
    return F.greatest(F.size(F.split(F.coalesce(text, F.lit("")), "\\s+")), F.lit(1)).cast("long")


def mixing_exponent(totals: DataFrame, target_entropy: float, most_repeats: float, precision: float = 1e-3) -> float:
    """The exponent for the table ``totals`` (source, tokens).

    ``target_entropy`` is a share of the highest entropy, that of equal weights.
    With an exponent a, the source of n tokens is read (N / n) ** (1 - a) times
    while the largest, of N tokens, is read once. Without two sources it is 1.
    """
    row = totals.agg(F.count("*").alias("n"), F.max("tokens").alias("most"), F.min("tokens").alias("least")).first()
    if row.n < 2 or row.most == row.least:
        return 1.0
    lowest = max(0.0, 1 - math.log(most_repeats) / math.log(row.most / row.least))

    def entropy(exponent: float) -> float:
        # With p = x / s, the entropy is log(s) - sum(x log(x)) / s.
        x = F.pow(F.col("tokens") / F.lit(row.most), F.lit(exponent))
        s, t = totals.agg(F.sum(x), F.sum(x * F.log(x))).first()
        return (math.log(s) - t / s) / math.log(row.n)

    if entropy(1.0) >= target_entropy:
        return 1.0
    if entropy(lowest) <= target_entropy:
        return lowest
    low, high = lowest, 1.0
    while high - low > precision:
        middle = (low + high) / 2
        low, high = (middle, high) if entropy(middle) >= target_entropy else (low, middle)
    return low


def mix_sources(documents: DataFrame, target_entropy: float = 0.95, most_repeats: float = 2.0,
                block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``documents`` as often as the mix reads them, with four more columns.

    ``mix_tokens`` is the document's size in words, ``mix_weight`` the source's
    weight, ``mix_epoch`` counts the readings from 0, and ``mix_progress`` (0 to 1)
    is the place in the mix: in its order, every stretch has the sources at about
    their weights. Every document is read in epoch 0. A null source is a source
    like any other. Null and empty texts count one word. Equal rows are read each
    for itself. An empty table stays empty. ``documents`` needs doc_id, text and
    source, and no column beginning with ``mix_``.
    """
    # Small tables are written first, so that Spark knows their sizes when it plans the joins.
    sized = documents.select(F.col("source").alias("mix_source"), F.xxhash64("doc_id", "text").alias("mix_key"),
                             word_count("text").alias("mix_tokens"))
    sized = materialize(sized, "mixing")
    totals = materialize(sized.groupBy(F.col("mix_source").alias("source")).agg(
        F.sum("mix_tokens").alias("tokens")), "mixing")
    exponent = mixing_exponent(totals, target_entropy, most_repeats)
    most, scale = totals.agg(
        F.max("tokens"), F.sum(F.pow(F.col("tokens").cast("double"), F.lit(exponent)))).first()
    sources = materialize(totals.select(
        F.col("source").alias("mix_source"),
        F.col("tokens").alias("mix_total"),
        (F.pow(F.col("tokens").cast("double"), F.lit(exponent)) / F.lit(scale)).alias("mix_weight"),
        F.pow(F.lit(most) / F.col("tokens"), F.lit(1 - exponent)).alias("mix_readings"),
        F.ceil(F.col("tokens") / F.lit(block_tokens)).alias("mix_blocks"),
    ), "mixing")

    def in_blocks(rows: DataFrame) -> DataFrame:
        same = rows["mix_source"].eqNullSafe(sources["mix_source"])
        block = F.pmod(F.col("mix_key"), F.col("mix_blocks"))
        return rows.join(sources, same).drop(sources["mix_source"]).withColumn("mix_block", block)

    # Blocks in the order of each epoch, with the tokens before them.
    order = Window.partitionBy("mix_source", "mix_epoch").orderBy(F.xxhash64("mix_block", "mix_epoch"), "mix_block")
    blocks = in_blocks(sized).groupBy("mix_source", "mix_block", "mix_total", "mix_readings").agg(
        F.sum("mix_tokens").alias("tokens"))
    blocks = blocks.withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.ceil("mix_readings").cast("int") - 1)))
    blocks = blocks.withColumn("before", F.sum("tokens").over(order) - F.col("tokens"))
    blocks = blocks.withColumns({
        "mix_start": F.col("mix_epoch") * F.col("mix_total") + F.col("before"),
        "budget": F.col("mix_readings") * F.col("mix_total"),
    }).where(F.col("mix_start") < F.col("budget"))
    # The share of the block that is still within the budget; a document's key says whether it is in it.
    blocks = blocks.groupBy("mix_source", "mix_block").agg(F.sort_array(F.collect_list(F.struct(
        "mix_epoch", (F.col("mix_start") / F.col("budget")).alias("start"), (F.col("tokens") / F.col("budget")).alias("length"),
        F.least((F.col("budget") - F.col("mix_start")) / F.col("tokens"), F.lit(1.0)).alias("part"),
    ))).alias("mix_readings"))
    blocks = materialize(blocks.withColumnsRenamed({"mix_source": "of_source", "mix_block": "of_block"}), "mixing")

    rows = documents.withColumns({"mix_source": F.col("source"), "mix_key": F.xxhash64("doc_id", "text"),
                                  "mix_tokens": word_count("text")})
    rows = in_blocks(rows).drop("mix_readings")
    rows = rows.join(blocks, rows["mix_source"].eqNullSafe(blocks["of_source"]) & (F.col("mix_block") == F.col("of_block")))
    rows = rows.withColumn("mix_reading", F.explode("mix_readings"))
    # Where in its block a document comes, from 0 to 1, anew in each epoch.
    place = F.pmod(F.xxhash64("mix_key", "mix_reading.mix_epoch"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return rows.where(place < F.col("mix_reading.part")).select(
        *documents.columns, "mix_tokens", "mix_weight", F.col("mix_reading.mix_epoch").alias("mix_epoch"),
        F.least(F.col("mix_reading.start") + place * F.col("mix_reading.length"), F.lit(1.0)).alias("mix_progress"),
    )
