"""Packing tokenised documents into fixed-length sequences by length patterns.

Only the histogram of piece lengths decides the packing, so its cost doesn't
depend on the number of documents:

1. Patterns of two to four lengths that fill a sequence exactly are enumerated.
2. Non-negative least squares fits how often each pattern is used, so that
   together they use up the histogram. Repeats are rounded down.
3. What is left over is packed best fit first, longest first, again by counts.

The result is a plan: ranges of pieces of one length, by rank, and the sequences
and offsets they go to. Every piece gets its rank among the pieces of its length
from counts per partition, and looks its place up in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.tokens import word_encoder
from podium.session import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PARTNERS = 5
FIT_ROUNDS = 300
RANK_BITS = 45


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Cut each document's ids, followed by ``end_id``, into pieces of at most ``capacity``.

    A null or empty text has one piece that holds only ``end_id``.
    """
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode_all(batch["text"].tolist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInPandas(cut, PIECES)


def _patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of up to four present lengths, largest first, that add up to the capacity; 0 stands for none."""
    has = np.zeros(capacity + 1, bool)
    has[present] = True
    rows = {(int(a), int(capacity - a), 0, 0) for a in present if 2 * a >= capacity and has[capacity - a]}
    for a in present.tolist():
        for b in _spread(present, min(a, capacity - a)):
            left = capacity - a - b
            if 0 < left <= b and has[left]:
                rows.add((a, b, left, 0))
            for c in _spread(present, min(b, left)):
                if 0 < left - c <= c and has[left - c]:
                    rows.add((a, b, c, left - c))
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _spread(present: np.ndarray, most: int) -> list[int]:
    """A few of the lengths up to ``most``, evenly spaced."""
    n = int(np.searchsorted(present, most, "right"))
    return sorted({int(present[i]) for i in np.linspace(0, n - 1, PARTNERS).astype(int)}) if n else []


def _fit(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each pattern: least squares by multiplicative steps, which stay non-negative.

    Errors count by the square of their length, as a long piece left over is hardest to place.
    """
    weight = np.arange(len(counts), dtype=float) ** 2

    def used(x: np.ndarray) -> np.ndarray:
        total = np.bincount(patterns.ravel(), np.repeat(x, 4), len(counts))
        total[0] = 0
        return total

    x = np.ones(len(patterns))
    wanted = (weight * counts)[patterns].sum(axis=1)
    for _ in range(FIT_ROUNDS):
        x *= wanted / np.maximum((weight * used(x))[patterns].sum(axis=1), 1e-9)
    # No length may be used more often than it occurs.
    share = np.ones(len(counts))
    total = used(x)
    np.divide(counts, total, share, where=total > counts)
    return np.floor(x * share[patterns].min(axis=1) + 1e-9).astype(np.int64)


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """(repeats, lengths) of sequences that hold all counted pieces, each put where it leaves least room."""
    room: dict[int, list[tuple[int, list[int]]]] = {}
    free: list[int] = []  # the keys of room, sorted

    def put(left: int, repeats: int, lengths: list[int]) -> None:
        if left not in room:
            room[left] = []
            insort(free, left)
        room[left].append((repeats, lengths))

    for length in range(capacity, 0, -1):
        n = int(counts[length])
        while n:
            at = bisect_left(free, length)
            if at == len(free):
                each = min(n, capacity // length)
                put(capacity - each * length, n // each, [length] * each)
                n %= each
                continue
            left = free[at]
            repeats, lengths = room[left].pop()
            if not room[left]:
                del room[left], free[at]
            each = min(n, left // length)
            filled = min(repeats, n // each)
            put(left - each * length, filled, lengths + [length] * each)
            if repeats > filled:
                put(left, repeats - filled, lengths)
            n -= filled * each
    return [group for groups in room.values() for group in groups]


def packing_plan(counts: np.ndarray, capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go: those ranked from ``rank`` on, ``repeats`` of them, go one each
    to the sequences from ``sequence_id`` on, at ``offset``. ``counts[n]`` is the number of pieces of length n."""
    counts = counts.astype(np.int64)
    left = counts.copy()
    groups: list[tuple[int, list[int]]] = []
    patterns = _patterns(np.flatnonzero(counts[:capacity]), capacity)
    if len(patterns):
        repeats = _fit(patterns, counts.astype(float))
        for n, lengths in zip(repeats.tolist(), patterns.tolist()):
            if n:
                groups.append((n, [x for x in lengths if x]))
        left -= np.bincount(patterns.ravel(), np.repeat(repeats, 4), len(counts)).astype(np.int64)
        left[0] = 0
    groups += _best_fit(left, capacity)

    rows, ranks, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for n, lengths in groups:
        offset = 0
        for length in lengths:
            rows.append((length, int(ranks[length]), n, sequence, offset))
            ranks[length] += n
            offset += length
        sequence += n
    return pd.DataFrame(rows, columns=["length", "rank", "repeats", "sequence_id", "offset"], dtype="int64")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    Only documents longer than ``capacity`` are cut. Rows with equal doc_id are
    documents of their own. An empty table gives no rows. Other columns of
    ``documents`` are not read.
    """
    spark = documents.sparkSession
    pieces = token_pieces(documents, tokenizer_path, capacity, end_id)
    pieces = materialize(pieces.withColumn("part", F.spark_partition_id()), "packing")

    # A length can hold a third of all pieces: ranks are taken per partition and shifted by counts.
    tallies = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = tallies.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(inside) - 1).join(shifts, ["length", "part"])

    counts = np.zeros(capacity + 1, np.int64)
    for row in tallies.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length at most
        counts[row.length] = row.n
    # The plan's size depends on the capacity, not on the number of documents.
    plan = packing_plan(counts, capacity).sort_values(["length", "rank"], ignore_index=True)
    shared = spark.sparkContext.broadcast({k: plan[k].to_numpy() for k in plan})

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plan = shared.value
        keys = (plan["length"] << RANK_BITS) + plan["rank"]
        for batch in batches:
            rank = batch.pop("rank").to_numpy() + batch.pop("shift").to_numpy()
            at = np.searchsorted(keys, (batch["length"].to_numpy() << RANK_BITS) + rank, "right") - 1
            yield batch.assign(sequence_id=plan["sequence_id"][at] + rank - plan["rank"][at], offset=plan["offset"][at])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*columns, F.col("rank").cast("long"), "shift").mapInPandas(
        place, PIECES + ", sequence_id long, offset long"
    )
