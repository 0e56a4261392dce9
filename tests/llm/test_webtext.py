"""Main text of web pages. All pages are made up for the test."""

import random
import time

from podium.llm.webtext import extract_main_text, main_text

AROUND = [
    '<nav><ul><li><a href="/a">Home</a></li><li>About us</li></ul></nav>', "<header><p>Daily News</p></header>",
    '<aside><p>Read this as well, it is a long and winding tale.</p></aside>', '<div class="ad">Buy one, get one free!</div>',
    '<div id="cookie-notice"><p>We use cookies.</p></div>', "<form>Your name<input><p>Send</p></form>",
    "<script>var p = '<p>not text</p>';</script>", "<style>p{margin:0}</style>", "<!-- <p>hidden</p> -->",
    '<section class="comments"><article><p>First!</p></article></section>', "<footer>&copy; 2001</footer>",
]


def test_keeps_the_article_and_nothing_else():
    rng = random.Random(3)
    words = ["plain", "café", "&amp;", "<b>bold</b>", "x<i>y</i>z", "&lt;tag&gt;", '<a href="a>b">link</a>', "\n", "  "]
    shown = ["plain", "café", "&", "bold", "xyz", "<tag>", "link", "", ""]
    for _ in range(300):
        blocks, expected = [], []
        for _ in range(rng.randrange(1, 12)):
            picks = [rng.randrange(len(words)) for _ in range(rng.randrange(0, 30))]
            text = " ".join(words[i] for i in picks)
            blocks.append(rng.choice(["<p>{}</p>", "<p>{}", "<h2>{}</h2>", "<div><p>{}</div>", "<ul><li>{}</ul>"]).format(text))
            expected.append(" ".join(shown[i] for i in picks if shown[i]))
            if rng.random() < 0.3:
                blocks.append(rng.choice(AROUND))
        page = "".join(["<html><body>", *rng.sample(AROUND, 4), "<article>", *blocks, "</article>", *rng.sample(AROUND, 4)])
        if not any("<header>" in block for block in blocks):  # a header within the article is its own
            assert main_text(page) == "\n".join(x for x in expected if x)


def test_finds_the_surge_where_no_element_marks_the_article():
    menu = "<div><div><a href='/'>Home</a></div><div><a href='/b'>Blog</a></div></div>" + "<div></div>" * 6
    body = "".join(f"<p>Paragraph {i} tells something about the matter at hand, at length.</p>" for i in range(6))
    end = "<div></div>" * 6 + "<div>Imprint</div>"
    assert main_text(menu + body + end).split("\n") == [
        f"Paragraph {i} tells something about the matter at hand, at length." for i in range(6)]


def test_rows_of_every_kind(spark):
    rows = [(1, None, "u"), (2, "", "u"), (3, "no markup, 1 < 2", None), (3, "<p>again", "v"), (3, "<p>again", "v"),
            (None, "<article><p>" + "long " * 100_000 + "</article>", "w")]
    df = spark.createDataFrame([(*r, "old", 5) for r in rows], "page_id long, html string, url string, text string, n_chars int")
    found = extract_main_text(df)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(((r.page_id or 0, r.text[:20], r.n_chars) for r in found.collect())) == [
        (0, "long long long long ", 499_999), (1, "", 0), (2, "", 0), (3, "again", 5), (3, "again", 5), (3, "no markup, 1 < 2", 16)]
    assert extract_main_text(df.limit(0)).count() == 0


def test_hostile_markup_takes_linear_time():
    started = time.monotonic()
    for part in ("<!--", '<a x="', "<div>", "<p><b>", "</b>", "<script>", "<svg ", "=<"):
        main_text(part * 50_000)
    assert time.monotonic() - started < 30
