"""Finding and cutting passages that repeat across documents.

A passage can stand anywhere, between other words on either side. So each text gives
seeds: of every few consecutive runs of twelve words, the one with the smallest hash.
Two texts that share 25 words in a row share a seed among them, whatever surrounds
these words. A passage of over 50 words has that many in a row in common with each
copy of it that differs in no more than a fifth of all five-word shingles.

Every occurrence of a seed is compared with the first one. From the seed, the match is
extended word by word to both sides and over changed words. Matching runs are joined
to one passage where, with the changed words between them, they are similar enough.
So the work grows with the number of occurrences, not with that of their pairs.
The first occurrence of a passage stays and the others are removed; short repeats,
such as a licence line, stay too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.groups import in_groups
from podium.llm.words import shingle_hashes, word_hashes
from podium.session import materialize

SEED_WORDS = 12
SEED_RUNS = 14
AROUND = 48
HOP = 8
SEEDS = "doc_id long, content long, word int, at int, before int, after int"
MATCHES = ("doc_id long, start int, end int, word int, until int, "
           "first_id long, first_start int, first_end int, first_word int, first_until int")
PASSAGES = "doc_id long, removed boolean, start int, end int, words long, first_id long"


def _located(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes, and the character with which each begins, followed by the text's length."""
    data = text.encode("utf-8", "replace")
    first, _, words = word_hashes(data)
    if len(data) != len(text):
        first = first - np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) == 0x80)[first]
    return words, np.append(first, len(text))


def seeds(text: str) -> tuple[np.ndarray, ...] | None:
    """(content, word, at, before, after) of each seed.

    ``word`` and ``at`` are its first word and character; ``before`` and ``after``
    say how many characters the words around it reach to either side of ``at``.
    """
    words, at = _located(text)
    if len(words) < SEED_WORDS:
        return None
    runs = shingle_hashes(words, SEED_WORDS)
    width = min(SEED_RUNS, len(runs))
    lowest = np.lib.stride_tricks.sliding_window_view(runs, width).argmin(axis=1)
    word = np.unique(lowest + np.arange(len(lowest)))
    before = at[word] - at[np.maximum(word - AROUND, 0)]
    after = at[np.minimum(word + SEED_WORDS + AROUND, len(words))] - at[word]
    return runs[word].view(np.int64), word, at[word], before, after


def _all_seeds(documents: DataFrame) -> DataFrame:
    names = ["content", "word", "at", "before", "after"]

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [(doc_id, seeds(text)) for doc_id, text in zip(batch["doc_id"], batch["text"]) if text]
            parts = [(doc_id, found) for doc_id, found in parts if found]
            if parts:
                ids = np.repeat([doc_id for doc_id, _ in parts], [len(found[0]) for _, found in parts])
                columns = [np.concatenate(column) for column in zip(*(found for _, found in parts))]
                yield pd.DataFrame({"doc_id": ids, **dict(zip(names, columns))})

    return documents.select("doc_id", "text").mapInPandas(divide, SEEDS)


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words the two have in common from their start."""
    n, done = min(len(a), len(b)), 0
    while done < n:
        differs = a[done : min(done + 256, n)] != b[done : min(done + 256, n)]
        if differs.any():
            return done + int(differs.argmax())
        done += len(differs)
    return n


def _onward(a: np.ndarray, b: np.ndarray, size: int, hop: int) -> list[tuple[int, int, int]]:
    """Equal runs (place in a, place in b, words) from the start of both on, over a few changed words at a time."""
    runs, i, j = [], 0, 0
    while True:
        n = _equal_words(a[i:], b[j:])
        runs.append((i, j, n))
        i, j = i + n, j + n
        if not hop or min(len(a) - i, len(b) - j) < size:
            return runs
        left, right = (shingle_hashes(x[: hop + size], size) for x in (a[i:], b[j:]))
        x, y = np.nonzero(left[:, None] == right[None, :])
        if not len(x):
            return runs
        nearest = int((x + y).argmin())
        i, j = i + int(x[nearest]), j + int(y[nearest])


def common_passages(a: np.ndarray, b: np.ndarray, anchors: list[tuple[int, int]], size: int,
                    threshold: float) -> list[tuple[int, int, int, int]]:
    """(start in a, end in a, start in b, end in b) of the passages that two texts' words share around ``anchors``.

    A passage is one equal run, or several with changed words between them if of all
    shingles of both sides at least ``threshold`` are in the runs. Above 1, only equal runs count.
    """
    hop = HOP if threshold <= 1 else 0
    chains: list[list[tuple[int, int, int]]] = []
    i_end = j_end = 0
    for i, j in sorted(anchors):
        if i < i_end:
            continue
        if j < j_end:  # the other text has this part earlier: nothing joins it to what came before
            j_end = 0
            chains.append([])
        back = _onward(a[i_end:i][::-1], b[j_end:j][::-1], size, hop)
        runs = [(i - x - n, j - y - n, n) for x, y, n in reversed(back) if n]
        ahead = [(i + x, j + y, n) for x, y, n in _onward(a[i:], b[j:], size, hop)]
        if runs and runs[-1][0] + runs[-1][2] == i and runs[-1][1] + runs[-1][2] == j:
            x, y, n = runs.pop()
            ahead[0] = (x, y, n + ahead[0][2])
        if not chains:
            chains.append([])
        chains[-1] += runs + ahead
        i_end, j_end = (ahead[-1][k] + ahead[-1][2] for k in (0, 1))

    found = []
    todo = [np.array(chain) for chain in chains if chain]
    while todo:
        runs = todo.pop()
        if len(runs) == 1:
            i, j, n = runs[0].tolist()
            found.append((i, i + n, j, j + n))
            continue
        i, j, n = runs.T
        shared = np.concatenate(([0], np.cumsum(np.maximum(n - size + 1, 0))))
        common = shared[None, 1:] - shared[:-1, None]  # of the runs from one (row) to another (column)
        both = (i + n)[None, :] - i[:, None] + (j + n)[None, :] - j[:, None] - 2 * (size - 1)
        fits = (common >= threshold * (both - common)) & (np.arange(len(n))[:, None] <= np.arange(len(n)))
        np.fill_diagonal(fits, True)
        first, last = np.unravel_index(np.where(fits, both, -2 * size).argmax(), fits.shape)
        found.append((int(i[first]), int(i[last] + n[last]), int(j[first]), int(j[last] + n[last])))
        todo += [part for part in (runs[:first], runs[last + 1 :]) if len(part)]
    return found


def _matches(documents: DataFrame, least_words: int, threshold: float, size: int) -> DataFrame:
    """Each passage beside the earlier one that it repeats; see ``MATCHES``."""
    found = materialize(_all_seeds(documents), "passages")
    shared = found.groupBy("content").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    # Written first, so that Spark can divide the join where one seed has very many places.
    shared = materialize(shared.where("first_id != last_id").drop("last_id"), "passages")
    places = materialize(found.join(shared, "content"), "passages")
    firsts = materialize(places.where("doc_id = first_id").groupBy("content").agg(
        F.min(F.struct("word", "at", "before", "after")).alias("first")), "passages")
    links = places.join(firsts, "content").where("doc_id != first_id or word != first.word")

    # Seeds that are close to each other in both documents are looked at together.
    in_order = Window.partitionBy("doc_id", "first_id").orderBy("word")
    apart = (F.col("word") - F.lag("word").over(in_order) > AROUND) | (
        F.abs(F.col("first.word") - F.lag("first.word").over(in_order)) > AROUND)
    links = links.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    links = links.withColumn("part", F.sum("apart").over(in_order))
    by = ["doc_id", "first_id", "part"]
    asked = materialize(links.groupBy(*by).agg(
        F.min(F.col("at") - F.col("before")).alias("low"), F.max(F.col("at") + F.col("after")).alias("high"),
        F.min(F.col("first.at") - F.col("first.before")).alias("first_low"),
        F.max(F.col("first.at") + F.col("first.after")).alias("first_high"),
        F.collect_list(F.struct("word", "at", F.col("first.word").alias("first_word"), F.col("first.at").alias("first_at"))
                       ).alias("seeds")), "passages")
    sides = asked.select(*by, F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("doc_id").alias("of"), "low", "high", "seeds"),
        F.struct(F.lit(1).alias("side"), F.col("first_id").alias("of"), F.col("first_low").alias("low"),
                 F.col("first_high").alias("high"), F.lit(None).alias("seeds")))).alias("s")).select(*by, "s.*")
    texts = documents.select(F.col("doc_id").alias("of"), "text").join(sides, "of").select(
        *by, "side", "low", F.expr("substring(text, low + 1, high - low)").alias("text"),
        *(F.col(f"seeds.{c}").alias(c) for c in ("word", "at", "first_word", "first_at")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in MATCHES.split(", ")]
        rows, key, owns = [], None, []
        for batch in batches:
            # The own texts of a pair come first, and stay for the other document's in the rows that follow.
            for *pair, side, low, text, word, at, first_word, first_at in zip(*(batch[c] for c in batch.columns)):
                if pair != key:
                    key, owns = pair, []
                if side == 0:
                    owns.append((low, *_located(text), word, at, first_word, first_at))
                    continue
                b, b_at = _located(text)
                # A document's own repeats must be equal: over changed words, a text would soon match itself.
                least = threshold if pair[0] != pair[1] else np.inf
                for own_low, a, a_at, word, at, first_word, first_at in owns:
                    i, j = np.searchsorted(a_at, at - own_low), np.searchsorted(b_at, first_at - low)
                    a_word, b_word = word[0] - i[0], first_word[0] - j[0]
                    for start, end, of, to in common_passages(a, b, list(zip(i.tolist(), j.tolist())), size, least):
                        if end - start >= least_words:
                            rows.append((
                                pair[0], own_low + a_at[start], own_low + a_at[end], a_word + start, a_word + end,
                                pair[1], low + b_at[of], low + b_at[to], b_word + of, b_word + to))
            if rows:
                yield pd.DataFrame(rows, columns=names)
                rows = []

    return in_groups(texts, by, "side").mapInPandas(compare, MATCHES)


def _joined(rows: list[tuple]) -> list[tuple]:
    """One document's (removed, start, end, word, until, first_id), sorted by start, as stretches that do not overlap.

    Rows that overlap or touch are joined, and what is removed anywhere is not kept.
    """
    gone: list[list] = []
    stay: list[list] = []
    for removed, *row in rows:
        joined = gone if removed else stay
        if joined and row[0] <= joined[-1][1]:
            if row[1] > joined[-1][1]:
                joined[-1][1], joined[-1][3] = row[1], row[3]
        else:
            joined.append(row)
    found, at = [(True, *row) for row in gone], 0
    for start, end, word, until, first_id in stay:
        while at < len(gone) and gone[at][1] <= start:
            at += 1
        cut = at
        while cut < len(gone) and gone[cut][0] < end:
            if gone[cut][0] > start:
                found.append((False, start, gone[cut][0], word, gone[cut][2], first_id))
            start, word = gone[cut][1], gone[cut][3]
            cut += 1
        if start < end:
            found.append((False, start, end, word, until, first_id))
    return found


def _stretches(rows: DataFrame) -> DataFrame:
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", "removed", "start", "end", "words", "first_id"]
        key, held = None, []

        def done() -> list[tuple]:
            return [(key, removed, start, end, until - word, of) for removed, start, end, word, until, of in _joined(held)]

        for batch in batches:
            found = []
            for doc_id, *row in zip(*(batch[c].tolist() for c in batch.columns)):
                if doc_id != key:
                    found += done()
                    key, held = doc_id, []
                held.append(row)
            if found:
                yield pd.DataFrame(found, columns=names)
        if held:
            yield pd.DataFrame(done(), columns=names)

    return in_groups(rows, ["doc_id"], "start", "first_id").mapInPandas(join, PASSAGES)


def repeated_passages(documents: DataFrame, least_words: int = 20, threshold: float = 0.8,
                      shingle_words: int = 5) -> DataFrame:
    """A row for each stretch of a document that other documents repeat.

    Columns: doc_id, start and end (offsets in characters), words, ``removed``
    (false for the first occurrence, which stays), and ``first_id``, the document
    with the first occurrence of the stretch's beginning. A passage counts if it has
    ``least_words`` words; below 25, some that short are not found. Documents without
    repeats, with a null text or without words have no rows. Rows under one doc_id
    are taken as one document. Columns other than doc_id and text are not read.
    """
    matches = materialize(_matches(documents, least_words, threshold, shingle_words), "passages")
    removed = matches.select("doc_id", F.lit(True).alias("removed"), "start", "end", "word", "until", "first_id")
    # One row for each place where a match begins: a passage can have any number of copies.
    kept = matches.groupBy("first_id", "first_start", "first_word").agg(
        F.max("first_end").alias("end"), F.max("first_until").alias("until")).select(
        F.col("first_id").alias("doc_id"), F.lit(False).alias("removed"), F.col("first_start").alias("start"), "end",
        F.col("first_word").alias("word"), "until", "first_id")
    return _stretches(removed.union(kept))


def without_repeats(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``documents`` with every removed stretch of ``passages`` cut from its text.

    A document of which nothing but white space is left is dropped; others keep
    all their columns, and ``n_chars``, where present, follows the new text.
    """
    cuts = passages.where("removed").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    joined = documents.join(cuts, "doc_id", "left")
    # What lies between one cut's end and the next one's start stays.
    left = F.expr("""array_join(transform(sequence(0, size(_cuts)), i ->
        substring(text, coalesce(get(_cuts, i - 1).end, 0) + 1,
                  coalesce(get(_cuts, i).start, length(text)) - coalesce(get(_cuts, i - 1).end, 0))), '')""")
    cut = F.col("_cuts").isNotNull()
    result = joined.withColumn("text", F.when(cut, left).otherwise(F.col("text")))
    result = result.where(~cut | F.col("text").rlike("[^ \\t-\\r]"))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        result = result.withColumn("n_chars", F.when(cut, F.length("text")).otherwise(F.col("n_chars")).cast(kind))
    return result.select(*documents.columns)
