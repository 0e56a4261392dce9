"""Token counts that follow edits without encoding whole texts again.

A text is divided into leaves of a few hundred characters, each ending after a
space. Tokens never span a space, so a text has the tokens of its leaves. The
counts of the leaves are kept with all sums over pairs, pairs of pairs and so on
(a segment tree), whose top is the text's count. An edit touches a few leaves. Only
these are encoded again, with the leaf after them if the edit took away the space
between, and only the sums above them change.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.tokens import WordEncoder, by_size, word_encoder

LEAF_CHARS = 512
TREE = "leaves array<int>, sums array<long>"


def leaf_sizes(text: str) -> list[int]:
    """Characters of each leaf; all but the last end after a space."""
    sizes, at = [], 0
    while at < len(text):
        end = text.find(" ", at + LEAF_CHARS) + 1 or len(text)
        sizes.append(end - at)
        at = end
    return sizes


def build_trees(texts: Sequence[str | None], encoder: WordEncoder) -> Iterator[tuple[list[int], list[int]]]:
    """(leaves, sums) of each text: node i of ``sums`` is the sum of nodes 2i and 2i + 1, and node 1 is the whole."""
    for some in by_size(texts):
        sizes = [leaf_sizes(text or "") for text in some]
        parts = [text[end - size : end] for text, leaves in zip(some, sizes) for size, end in zip(leaves, accumulate(leaves))]
        counts = (len(ids) // 4 for ids in encoder.encode_all(parts))
        for leaves in sizes:
            width = 1 << max(len(leaves) - 1, 0).bit_length()
            sums = [0] * width + list(islice(counts, len(leaves))) + [0] * (width - len(leaves))
            for i in range(width - 1, 0, -1):
                sums[i] = sums[2 * i] + sums[2 * i + 1]
            yield leaves, sums


def edit_tree(text: str, leaves: list[int], sums: list[int], edits: Sequence[tuple[int, int, str]],
              encoder: WordEncoder) -> tuple[str, list[int], list[int], int]:
    """Apply (start, removed, inserted) edits; returns the new text, leaves and sums, and the characters encoded.

    Starts and lengths are in characters of the text as it was; parts beyond its
    end are ignored, and of overlapping edits the later one begins where the
    earlier one ended. The text and insertions before an edit's leaf stay as they are.
    """
    leaves, sums, width = list(leaves) or [0], list(sums), len(sums) // 2
    edits = sorted((min(max(start, 0), len(text)), max(removed, 0), inserted or "") for start, removed, inserted in edits)
    parts, encoded, leaf, leaf_start, at, i = [], 0, 0, 0, 0, 0
    while i < len(edits):
        # Leaves before the next edit keep their counts. An edit at the very end belongs to the last leaf.
        while leaf < len(leaves) - 1 and leaf_start + leaves[leaf] <= edits[i][0]:
            leaf_start += leaves[leaf]
            leaf += 1
        parts.append(text[at:leaf_start])
        first, at, end, region = leaf, leaf_start, leaf_start + leaves[leaf], []
        while True:
            while i < len(edits) and (edits[i][0] < end or end == len(text)):
                start, removed, inserted = edits[i]
                start = max(start, at)
                region += [text[at:start], inserted]
                at = min(max(start, edits[i][0] + removed), len(text))
                i += 1
            region.append(text[at:end])
            at = max(at, end)
            joined = "".join(region)
            if leaf == len(leaves) - 1 or at == end and joined.endswith(" "):
                break
            leaf += 1  # the next leaf is touched as well, or follows without a space
            end += leaves[leaf]
        new = [len(joined)] + [0] * (leaf - first)
        counts = [len(encoder.encode(joined)) // 4] + [0] * (leaf - first)
        for k, (size, count) in enumerate(zip(new, counts), first):
            leaves[k], node, change = size, width + k, count - sums[width + k]
            while node and change:
                sums[node] += change
                node //= 2
        encoded += len(joined)
        parts.append(joined)
        leaf_start, leaf, at = end, leaf + 1, end
        if leaf == len(leaves):
            break
    parts.append(text[at:])
    return "".join(parts), leaves, sums, encoded


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``documents`` with ``tree`` (leaves, sums) and ``n_tokens``; a null text has no tokens."""
    @F.pandas_udf(TREE)
    def build(texts: pd.Series) -> pd.DataFrame:
        encoder = word_encoder(tokenizer_path)
        return pd.DataFrame(build_trees(texts.tolist(), encoder), columns=["leaves", "sums"])

    return documents.withColumn("tree", build("text")).withColumn("n_tokens", F.element_at("tree.sums", 2))


def recount_tokens(counted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply the edits of each row of ``count_tokens`` and bring its counts up to date.

    ``edits`` is an array of (start, removed, inserted). It is replaced by
    ``encoded_chars``, the number of characters that had to be encoded again; text,
    tree and n_tokens become those of the edited text. Null or empty edits change
    nothing, and a null text is edited like an empty one.
    """
    @F.pandas_udf(f"text string, {TREE}, encoded_chars long")
    def edit(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_path)
        for texts, trees, edits in batches:
            rows = []
            for text, leaves, sums, changes in zip(texts, trees["leaves"], trees["sums"], edits):
                if changes is None or not len(changes):
                    rows.append((text, leaves, sums, 0))
                    continue
                changes = [(c["start"], c["removed"], c["inserted"]) for c in changes]
                rows.append(edit_tree(text or "", leaves, sums, changes, encoder))
            yield pd.DataFrame(rows, columns=["text", "leaves", "sums", "encoded_chars"])

    edited = counted.withColumn("_edited", edit("text", "tree", "edits"))
    return edited.withColumns({
        "text": F.col("_edited.text"),
        "tree": F.struct("_edited.leaves", "_edited.sums"),
        "n_tokens": F.element_at("_edited.sums", 2),
        "encoded_chars": F.col("_edited.encoded_chars"),
    }).drop("_edited", "edits")
