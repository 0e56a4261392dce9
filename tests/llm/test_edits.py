import os
import random

import pytest

from podium.llm.edits import build_trees, count_tokens, edit_tree, recount_tokens
from podium.llm.tokens import word_encoder


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_those_of_the_edited_text(path):
    rng, encoder = random.Random(3), word_encoder(path)
    words = ["alpha", "beta,", "Gamma", "déjà", "x" * 700, "12", "end.\n", ""]
    for _ in range(300):
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(0, 400)))
        leaves, sums = next(build_trees([text], encoder))
        assert sum(leaves) == len(text) and sums[1] == len(encoder.encode(text)) // 4
        for _ in range(3):
            # Edits that don't overlap, some of them at the ends.
            cuts = sorted(rng.randrange(0, len(text) + 1) for _ in range(2 * rng.randrange(1, 4)))
            edits = [(a, b - a if rng.random() < 0.5 else min(b - a, 5), rng.choice(["", " ", "new", " two words "]))
                     for a, b in zip(cuts[::2], cuts[1::2])]
            expected, at = "", 0
            for start, removed, inserted in sorted(edits):
                expected, at = expected + text[at:start] + inserted, start + removed
            expected += text[at:]
            text, leaves, sums, _ = edit_tree(text, leaves, sums, edits, encoder)
            assert text == expected
            assert sum(leaves) == len(text) and sums[1] == len(encoder.encode(text)) // 4


def test_only_touched_leaves_are_encoded(path):
    encoder = word_encoder(path)
    text = "some words " * 5000
    leaves, sums = next(build_trees([text], encoder))
    assert edit_tree(text, leaves, sums, [(20000, 4, "other")], encoder)[3] < 2000


def test_odd_rows(spark, path):
    rows = [(1, None, [(0, 5, "a b")]), (2, "", None), (3, "one two", []), (4, "one two", [(3, 1, ""), (99, 9, " end")])]
    df = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start int, removed int, inserted string>>")
    found = {r.doc_id: r for r in recount_tokens(count_tokens(df, path), path).collect()}
    assert [found[i].text for i in (1, 2, 3, 4)] == ["a b", "", "one two", "onetwo end"]
    encoder = word_encoder(path)
    assert all(r.n_tokens == len(encoder.encode(r.text)) // 4 for r in found.values())
    assert recount_tokens(count_tokens(df.limit(0), path), path).count() == 0
