"""Every stage of the corpus pipeline on odd rows. All texts are made up for the test."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from podium.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, note string"
ENGLISH = "the house stood near water and people often walked there after work to talk about what had happened".split()
GERMAN = "das haus stand am wasser und die leute gingen oft nach der arbeit dorthin um über alles zu reden".split()


def documents(spark, labelled=True):
    rng = random.Random(12)
    text = lambda words, n: " ".join(rng.choice(words) + str(rng.randrange(40)) * (rng.random() < 0.3) for _ in range(n))
    rows = []
    for i in range(60):
        lang, words = ("en", ENGLISH) if i % 3 else ("de", GERMAN)
        rows.append((i, text(words, 90), lang if labelled and i % 5 else None, rng.choice(["web", "books", None]), 5, None))
    english, shared = "en" if labelled else None, text(ENGLISH, 70)
    rows += [rows[0], rows[0], (60, rows[1][1], english, "web", 5, "a copy"), (61, rows[2][1] + " indeed", english, "web", 5, None)]
    rows += [(i, text(ENGLISH, 80) + " " + shared, english, "web", None, None) for i in (62, 63)]
    if labelled:
        rows += [(70, None, None, None, None, None), (71, "", "en", "web", 0, None), (None, "12 34 ...", None, "web", 0, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_stages_keep_what_they_should(spark):
    docs = given = documents(spark)
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""), "pipeline_test")
        kept.append(docs.collect())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == given.columns, name
    known, single, cut, mixed, packed = kept
    # Texts without letters go; everything else has a language.
    assert {r.doc_id for r in known} == set(range(64)) and {r.lang for r in known} == {"en", "de"}
    assert all(r.lang == ("en" if r.doc_id % 3 else "de") for r in known if r.doc_id < 60)
    assert Counter(r.doc_id for r in single) == Counter(set(range(64)) - {60, 61})
    texts = {r.doc_id: r.text for r in single}
    shorter = {r.doc_id for r in cut if len(r.text) < len(texts[r.doc_id])}
    assert {r.doc_id for r in cut} == set(texts) and shorter == {63}
    assert {r.doc_id for r in mixed} == set(texts)
    assert {r.doc_id for r in packed} == set(texts)


@pytest.mark.parametrize("rows", ["unlabelled", "none"])
def test_without_labels_or_rows(spark, rows):
    docs = documents(spark, labelled=False)
    if rows == "none":
        docs = docs.limit(0)
    _, first = corpus_pipeline.STAGES[0]
    assert sorted(map(str, first(spark, docs, "").collect())) == sorted(map(str, docs.collect()))
    if rows == "none":
        for name, stage in corpus_pipeline.STAGES[1:]:
            assert stage(spark, docs, "").count() == 0, name
