"""Similarity join of whole texts: Jaccard similarity of their five-word shingles.

Candidates come from a MinHash LSH forest. A text has one label in each of several
trees, made of the first bits of a MinHash per level. The labels of a tree form a
trie, in which similar texts share long prefixes. The prefix that two texts must
share starts at the full label and is shortened until pairs at the threshold are
found with the target recall. All texts with a common prefix are compared, however
many they are. Pairs whose labels agree in too few levels over all trees are passed
over; what is left joins texts to families.

All pairs of texts within a family are then compared exactly. Large families, like
large groups with a common prefix, are split into blocks, and each pair of blocks is
a task's bounded group. Tasks return how many links each text has and which texts
they connect, never the pairs. Equal texts are compared once and counted as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.groups import batches_of_whole_groups, in_groups, linked_roots, whole_groups
from podium.llm.words import min_hashes, mix, shingle_set
from podium.operators.components import connected_components
from podium.session import materialize

TREES = 12
LEVELS = 8
FEW_TEXTS = 16
BLOCK_LABELS = 4096
BLOCK_TEXTS = 256


def prefix_levels(threshold: float, recall: float) -> int:
    """The longest prefix at which a pair at the threshold meets in one of the trees with chance ``recall``.

    If even one level is too long for that, it is one level.
    """
    levels = LEVELS
    while levels > 1 and 1 - (1 - threshold**levels) ** TREES < recall:
        levels -= 1
    return levels


def tree_labels(shingles: np.ndarray) -> np.ndarray:
    """A text's label in each tree: a byte for each level, the first in the highest bits."""
    levels = (mix(min_hashes(shingles, TREES * LEVELS)) >> np.uint64(56)).astype(np.uint8)
    return levels.reshape(TREES, LEVELS).view(">u8").astype(np.uint64).ravel()


def _labelled(documents: DataFrame, words: int) -> DataFrame:
    """(doc_id, key, labels) of texts that have a word; equal texts have equal keys."""
    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [tree_labels(s).tobytes() if len(s) else None for s in (shingle_set(t, words) for t in batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "key": batch["key"], "labels": found})

    rows = documents.select("doc_id", F.unhex(F.md5("text")).alias("key"), "text")
    return rows.mapInPandas(label, "doc_id long, key binary, labels binary").where(F.col("labels").isNotNull())


def _block_pairs(rows: DataFrame) -> DataFrame:
    """A row for each pair of blocks (low, high) that a row's ``block`` is part of.

    Rows are dealt by ``key`` to as many blocks as ``blocks`` says. Two rows of one group meet in some pair.
    """
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    rows = rows.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
    return rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")


def alike_roots(levels: np.ndarray, agreement: float) -> np.ndarray:
    """For each row, the first one that a chain of rows leads to, neighbours in which agree in that share of columns.

    Rows that were reached are not compared with each other again, so many similar rows cost little.
    """
    root = np.arange(len(levels))
    left, rest = root.copy(), np.ascontiguousarray(levels.T)
    while len(left):
        first, reached = left[0], [left[0]]
        left, rest = left[1:], rest[:, 1:]
        for at in reached:  # grows while it is read
            if not len(left):
                break
            near = (rest == levels[at][:, None]).sum(axis=0, dtype=np.uint8) >= agreement * levels.shape[1]
            if near.any():
                root[left[near]] = first
                reached.extend(left[near])
                left, rest = left[~near], rest[:, ~near]
    return root


def _bucket_links(group: np.ndarray, levels: np.ndarray, agreement: float) -> np.ndarray:
    """For each row, the first one of its group that a chain of similar rows leads to; ``group`` is sorted."""
    start = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    size = np.diff(np.append(start, len(group)))
    place = np.arange(len(group)) - np.repeat(start, size)
    few = np.repeat(size <= FEW_TEXTS, size)
    links = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for back in range(1, FEW_TEXTS):  # all pairs of many small groups at once
        at = np.flatnonzero(few & (place >= back))
        if not len(at):
            break
        at = at[(levels[at] == levels[at - back]).mean(axis=1) >= agreement]
        links.append((at, at - back))
    root = linked_roots(len(group), *(np.concatenate(side) for side in zip(*links)))
    for first, n in zip(start[size > FEW_TEXTS], size[size > FEW_TEXTS]):
        root[first : first + n] = first + alike_roots(levels[first : first + n], agreement)
    return root


def prefix_links(texts: DataFrame, levels: int, agreement: float) -> DataFrame:
    """Links (a, b) that connect all texts with a common prefix in a tree whose labels agree in enough levels."""
    drop = np.uint64(64 - 8 * levels)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            labels = np.frombuffer(b"".join(batch["labels"]), np.uint64).reshape(-1, TREES)
            yield pd.DataFrame({
                "tree": np.tile(np.arange(TREES, dtype=np.int32), len(batch)),
                "prefix": (labels.ravel() >> drop).view(np.int64),
                "key": np.repeat(batch["key"].to_numpy(), TREES),
                "labels": np.repeat(batch["labels"].to_numpy(), TREES),
            })

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches_of_whole_groups(batches, by):
            all_levels = np.frombuffer(b"".join(batch["labels"]), np.uint8).reshape(len(batch), -1)
            new = np.zeros(len(batch), bool)
            for c in by:
                values = batch[c].to_numpy()
                new[1:] |= values[1:] != values[:-1]
            root, key = _bucket_links(np.cumsum(new), all_levels, agreement), batch["key"].to_numpy()
            # One link for each text says as much about families as all of them.
            at = np.flatnonzero(root != np.arange(len(batch)))
            yield pd.DataFrame({"a": key[at], "b": key[root[at]]})

    by = ["tree", "prefix", "low", "high"]
    entries = texts.mapInPandas(cut, "tree int, prefix long, key binary, labels binary")
    # Few prefixes have more texts than a block: far fewer than there are texts.
    large = entries.groupBy("tree", "prefix").count().where(F.col("count") > BLOCK_LABELS).select(
        "tree", "prefix", F.ceil(F.col("count") / BLOCK_LABELS).alias("blocks"))
    entries = entries.join(F.broadcast(large), ["tree", "prefix"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    entries = _block_pairs(entries).select(*by, "key", "labels")
    return in_groups(entries, by, "key").mapInPandas(compare, "a binary, b binary").distinct()


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each pair of sets has in common."""
    n = len(sets)
    common = np.zeros((n, n), np.float32)
    if n <= 6:
        for i in range(n):
            for j in range(i):
                common[i, j] = common[j, i] = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        return common
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    # Only shingles of several sets count; they are numbered anew and taken in slices.
    several = times > 1
    number = np.cumsum(several) - 1
    row, column = row[several[column]], number[column[several[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(several.sum()), 4096):
        part = slice(*np.searchsorted(column, (start, start + 4096)))
        present = np.zeros((n, 4096), np.float32)
        present[row[part], column[part] - start] = 1
        common += present @ present.T
    return common


def _verified(texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """(key, links, root) from each block pair of ``texts`` (family, blocks, key, copies, text)."""
    rows = _block_pairs(texts)
    by = ["family", "low", "high"]

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, by):
            sets = [shingle_set(text, words) for text in group["text"]]
            sizes = np.array([len(s) for s in sets], np.float32)
            common = shared_shingles(sets)
            linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
            np.fill_diagonal(linked, False)
            block = group["block"].to_numpy()
            if group["low"].iloc[0] != group["high"].iloc[0]:  # pairs within a block have a group of their own
                linked &= block[:, None] != block[None, :]
            links = linked @ group["copies"].to_numpy()
            near, root = linked | np.eye(len(sets), dtype=bool), np.arange(len(sets))
            while True:
                lower = np.where(near, root[None, :], len(sets)).min(axis=1)
                if (lower == root).all():
                    break
                root = lower
            key = group["key"].to_numpy()
            some = links > 0
            yield pd.DataFrame({"key": key[some], "links": links[some], "root": key[root[some]]})

    return in_groups(rows.select(*by, "block", "key", "copies", "text"), by, "key").mapInPandas(
        verify, "key binary, links long, root binary")


def similar_documents(documents: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.999) -> DataFrame:
    """One row per document: doc_id, class_id, links and key.

    ``links`` is the number of other documents whose texts share at least
    ``threshold`` of all shingles the two have. Linked documents are in one class,
    named after its smallest doc_id. A text of fewer than ``words`` words is one
    shingle. A document whose text is null or has no word is a class of its own
    without links. Rows are documents of their own even where they are equal;
    ``key`` (a digest of the text) tells texts apart under one doc_id. An empty
    table gives no rows. Columns other than doc_id and text are not read.
    """
    labelled = materialize(_labelled(documents, words), "neardup")
    texts = labelled.groupBy("key").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.first("labels").alias("labels"))
    edges = prefix_links(texts.select("key", "labels"), prefix_levels(threshold, recall), threshold - 0.2)
    families = connected_components(edges).withColumnsRenamed({"v": "key", "label": "family"})
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    members = materialize(
        texts.drop("labels").join(families, "key").join(sizes, "family"), "neardup")

    # One document stands for all with the same text. Members grow with the corpus: a merge join costs
    # alike on either side of the size up to which Spark would broadcast them.
    chosen = documents.select(F.col("doc_id").alias("first_id"), F.unhex(F.md5("text")).alias("key"), "text")
    chosen = chosen.join(members.hint("merge"), ["first_id", "key"]).dropDuplicates(["first_id", "key"])
    verified = materialize(_verified(chosen, words, threshold), "neardup")
    classes = connected_components(verified.select(F.col("key").alias("a"), F.col("root").alias("b")))

    links = verified.groupBy("key").agg(F.sum("links").alias("others"))
    texts = texts.drop("labels").join(links, "key", "left").join(classes.withColumnRenamed("v", "key"), "key", "left")
    texts = materialize(texts.withColumn("label", F.coalesce("label", "key")), "neardup")
    named = texts.groupBy("label").agg(F.min("first_id").alias("class_id"))
    texts = texts.join(named, "label").select(
        "key", "class_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"))
    keyed = documents.select("doc_id", F.unhex(F.md5("text")).alias("key"))
    return keyed.join(texts, "key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), "key")


def one_of_each_class(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``documents`` that give their classes (of ``similar_documents``) the name; equal rows once.

    Documents without a word are classes of their own, and all stay.
    """
    # Only documents that go are looked up: they are fewer than those that stay.
    named = F.col("doc_id") == F.col("class_id")
    keyed = documents.withColumn("_key", F.unhex(F.md5("text")))
    extra = classes.where(~named).select("doc_id", F.col("key").alias("_key")).distinct()
    repeated = classes.where(named & F.col("key").isNotNull()).groupBy("doc_id", "key").count().where("count > 1")
    kept = keyed.join(extra, ["doc_id", "_key"], "left_anti")
    if repeated.isEmpty():
        return kept.drop("_key")
    return kept.dropDuplicates(["doc_id", "_key"]).drop("_key")
