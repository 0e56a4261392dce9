"""Fill-in-the-middle against a version that works on plain strings. All texts are made up for the test."""

import hashlib
import random
import re

import zstandard

from podium.llm.infill import fill_in_middle, infill, infill_digests, restored, to_frames


def plain_version(doc_id, text, seed=1):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or three % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if four % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def read(output):
    return b"".join(zstandard.ZstdDecompressor().decompress(frame) for frame in output).decode()


def test_small_frames_cut_like_strings():
    rng = random.Random(4)
    parts = ["word", "É", "日本", " ", "\n", "a", "<", "<P", ">", "<M>", "1", "😀", "longerword"]
    for doc_id in range(1500):
        text = "".join(rng.choice(parts if doc_id % 9 else [*parts[:8], "x"]) for _ in range(rng.randrange(25)))
        *found, output = infill(to_frames(text, size=rng.choice([3, 5, 16, 1000])), doc_id)
        assert (*found, read(output)) == plain_version(doc_id, text)
        assert b"".join(restored(output, found[1])).decode() == text


def test_output_is_one_compressed_text():
    text = "one two three. " * 20_000
    doc_id = next(i for i in range(100) if plain_version(i, text)[1] == "psm")
    frames = to_frames(text)
    *_, output = infill(frames, doc_id)
    with zstandard.ZstdDecompressor().stream_reader(b"".join(output), read_across_frames=True) as reader:
        assert reader.read().decode() == plain_version(doc_id, text)[4]
    assert len({f[3] for f in frames} & set(output)) >= len(frames) - 2  # only the cut frames were made anew


def test_rows_of_every_kind(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "no id here", "x"), (3, "twice told", "x"), (3, "twice told", "x"),
            (3, "another text", "x"), (4, "has <S> in it", "x"), (5, "w" * 200_000, "x")]
    rows += [(i, f"text number {i}: é", None) for i in range(10, 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = fill_in_middle(df).withColumn("digests", infill_digests("output", "form")).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc_id, text, _ in rows:
        *start, output = plain_version(doc_id, text)
        expected.append((doc_id, *start, sha(output), sha(text or "")))
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, *r.digests) for r in found), key=str) == sorted(
        expected, key=str)
    assert fill_in_middle(df.limit(0)).count() == 0
