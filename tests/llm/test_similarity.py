"""Similarity join and repeated passages against brute force on invented words."""

import random

import numpy as np
import pytest

from podium.llm.neardup import LEVELS, TREES, one_of_each_class, prefix_links, similar_documents
from podium.llm.passages import repeated_passages, without_repeats
from podium.llm.words import shingle_set, word_hashes

COLUMNS = "doc_id long, text string, key string, label string, n_chars int"


def _text(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(n))


def _changed(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = _text(rng, 1)
    return " ".join(words)


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "k", "l", len(t or "")) for i, t in enumerate(texts)], COLUMNS)


def _classes(texts):
    """{doc: (class, links)} by comparing all pairs."""
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in ((t or "").split() for t in texts)]
    near = [[j for j in range(len(sets)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
            for i in range(len(sets))]
    label = {}
    for start in range(len(sets)):
        stack = [start]
        while stack:
            i = stack.pop()
            if i not in label:
                label[i] = start
                stack += near[i]
    return {i: (label[i], len(near[i])) for i in label}


def test_join_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("podium.llm.neardup.BLOCK_TEXTS", 20)
    rng = random.Random(11)
    base = [_text(rng, 150) for _ in range(12)]
    texts = [_changed(rng, rng.choice(base), rng.randrange(0, 7)) for _ in range(80)]
    # One large group of near copies, exact copies, short, empty and missing texts.
    texts += [_changed(rng, base[0], 2) for _ in range(60)] + [base[1]] * 5 + ["one two", "one two", "", "  ", None, None, "x"]
    df = _frame(spark, texts)
    classes = similar_documents(df)
    found = {r.doc_id: (r.class_id, r.links) for r in classes.collect()}
    assert found == _classes(texts)
    kept = one_of_each_class(df, classes)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {c for c, _ in found.values()}


@pytest.mark.parametrize("block", [30, 4096])
def test_similar_texts_meet_however_many_share_their_prefix(spark, monkeypatch, block):
    monkeypatch.setattr("podium.llm.neardup.BLOCK_LABELS", block)
    levels = np.random.default_rng(3).integers(1, 255, (100, TREES, LEVELS), dtype=np.uint8)
    levels[:, :, :3] = 7  # one prefix for all
    levels[1] = levels[0]
    levels[:2, :, 3] = [[0], [255]]  # in order of their labels, all others stand between these two
    texts = spark.createDataFrame([(bytes([i]), bytearray(x[:, ::-1].tobytes())) for i, x in enumerate(levels)], "key binary, labels binary")
    assert {frozenset(map(bytes, r)) for r in prefix_links(texts, 3, 0.6).collect()} == {frozenset([b"\0", b"\1"])}


def test_join_of_nothing(spark):
    assert similar_documents(_frame(spark, ["a"]).limit(0)).count() == 0


def test_shingles_follow_words_only():
    assert np.array_equal(shingle_set("a b\tc\nd  e f", 5), shingle_set(" a b c d e f ", 5))
    assert len(shingle_set("a b c d e f", 5)) == 2 and len(shingle_set(None, 5)) == 0
    text = "déjà vu x " + "y" * 5000
    first, last, _ = word_hashes(text.encode())
    assert [text.encode()[a:b].decode() for a, b in zip(first, last)] == text.split(" ")


def test_passages_are_found_anywhere_and_kept_once(spark):
    rng = random.Random(4)
    passages = [_text(rng, 60 + 10 * i) for i in range(6)]
    line = _text(rng, 9)  # too short to count, like a licence line
    clean = [f"{_text(rng, 120)}\n{line}" for _ in range(20)]
    hosts = [f"{_text(rng, rng.randrange(1, 90))} é {passages[i % 6]} {_text(rng, 70)}" for i in range(24)]
    circle = "go round " * 300
    texts = clean + hosts + [circle + _text(rng, 30), circle + _text(rng, 30), None, "", passages[0]]
    df = _frame(spark, texts)
    found = repeated_passages(df)
    rows = found.collect()
    assert {r.doc_id for r in rows} == set(range(20, 46)) | {48}
    assert all(df_text[r.start:r.end].strip() for r in rows for df_text in [texts[r.doc_id]])
    after = {r.doc_id: r for r in without_repeats(df, found).collect()}
    assert all(after[i].text == texts[i] for i in (*range(20), 46, 47))
    for passage in passages:
        middle = " ".join(passage.split(" ")[25:-25])
        assert sum(middle in (r.text or "") for r in after.values()) == 1
    assert all(r.n_chars == len(r.text or "") for r in after.values())


def _left(spark, texts):
    df = _frame(spark, texts)
    return {r.doc_id: r.text for r in without_repeats(df, repeated_passages(df)).collect()}


def test_near_copied_passages_are_cut_as_a_whole(spark):
    rng = random.Random(5)
    texts, alone = [], []
    for i in range(60):
        passage = _text(rng, 60 if i % 2 else 100).split(" ")
        copy = list(passage)
        for at in rng.sample(range(6, len(copy) - 6), 1 if i % 2 else 2):
            copy[at] = "changed"
        for words in (passage, copy):
            alone.append((f"{_text(rng, 40)} end{len(alone)}", f"start{len(alone)} {_text(rng, 40)}"))
            texts.append(" ".join((alone[-1][0], *words, alone[-1][1])))
    left = _left(spark, texts)
    for i in range(0, len(texts), 2):
        assert left[i] == texts[i]
        assert left[i + 1] == " ".join(alone[i + 1])


def test_every_exact_copy_of_just_over_fifty_words_is_cut(spark):
    rng = random.Random(6)
    passages = [_text(rng, 51) for _ in range(150)]
    alone = [(f"{_text(rng, 30)} end{i}", f"start{i} {_text(rng, 30)}") for i in range(300)]
    texts = [f"{a} {passages[i % 150]} {b}" for i, (a, b) in enumerate(alone)]
    left = _left(spark, texts)
    assert all(left[i] == texts[i] for i in range(150))
    assert all(left[i] == " ".join(alone[i]) for i in range(150, 300))


def test_every_variant_of_a_template_is_cut(spark):
    rng = random.Random(7)
    template = _text(rng, 100).split(" ")
    alone = [f"{_text(rng, 40)} end{i}" for i in range(300)]
    texts = [f"{a} {' '.join(template[:50] + [_text(rng, 1)] + template[51:])}" for a in alone]
    left = _left(spark, texts)
    assert left[0] == texts[0]
    assert all(left[i].strip() == alone[i] for i in range(1, 300))
