"""Streaming work on sorted groups inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def whole_groups(batches: Iterator[pd.DataFrame], by: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Each group's rows as one frame, from batches in which equal values of ``by`` follow one another.

    Holds one batch and one group at a time, so groups must be of bounded size.
    """
    held: list[pd.DataFrame] = []
    last = None
    for batch in batches:
        if batch.empty:
            continue
        keys = [batch[c].to_numpy() for c in by]
        new = np.zeros(len(batch), bool)
        for values in keys:
            new[1:] |= values[1:] != values[:-1]
        starts = [0, *np.flatnonzero(new).tolist(), len(batch)]
        first = tuple(values[0] for values in keys)
        if held and first != last:
            yield pd.concat(held, ignore_index=True)
            held = []
        for start, end in zip(starts, starts[1:]):
            if start and held:
                yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
                held = []
            held.append(batch.iloc[start:end])
        last = tuple(values[-1] for values in keys)
    if held:
        yield pd.concat(held, ignore_index=True)


def batches_of_whole_groups(batches: Iterator[pd.DataFrame], by: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Frames of many groups each, none of them split; equal values of ``by`` follow one another in ``batches``.

    Holds one batch and one group at a time, so groups must be of bounded size.
    """
    held = None
    for batch in batches:
        if batch.empty:
            continue
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        last = np.ones(len(batch), bool)
        for c in by:
            values = batch[c].to_numpy()
            last &= values == values[-1]
        start = int(np.argmax(last))
        if start:
            yield batch.iloc[:start]
        held = batch.iloc[start:]
    if held is not None:
        yield held


def linked_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` things, the first one that it is linked to by any chain of the links (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def in_groups(rows: DataFrame, by: Sequence[str], *then: str) -> DataFrame:
    """Bring the rows of each group together, sorted, for ``whole_groups``.

    The number of partitions is given, because Spark would otherwise merge small
    ones: here a few bytes can mean much work.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, *by).sortWithinPartitions(*by, *then)
