"""Text quality by weak supervision: rules vote or abstain, and their votes are weighed.

No rule decides alone. Each votes for a good text, for a bad one, or not at all,
from counts over the whole text. Expectation-maximisation then estimates, without
labels, how often good and bad texts get each vote, and a text is kept if it is
good with a probability of at least one half. The votes have few patterns (three to
the power of the rules), so each round works on their counts, not on the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.session import materialize

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Each rule's measure, with the range that is good and the one outside which a text is bad.
RULES = {
    "symbols_per_word": ((0.0, 0.02), (0.0, 0.1)),
    "repeated_words": ((0.0, 0.15), (0.0, 0.35)),
    "repeated_lines": ((0.0, 0.15), (0.0, 0.4)),
    "word_length": ((4.0, 7.5), (3.0, 10.0)),
    "different_words": ((0.4, 1.0), (0.15, 1.0)),
    "capitals": ((0.0, 0.1), (0.0, 0.3)),
    "finished_lines": ((0.8, 1.0), (0.4, 1.0)),
}

FALSE_ALARMS = 0.01
MISSES = 0.9


def _without(text: str, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_counts(documents: DataFrame) -> DataFrame:
    """Counts over each whole text, with doc_id; all 0 for a text that is null or has no word."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select(
        "doc_id", "text",
        F.filter(F.split("text", "[ \\t-\\r]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike("[^ \\t-\\r]")).alias("lines"),
    )
    # A number for each window of three words; windows with equal numbers are equal.
    rows = rows.withColumn("windows", F.expr(
        "transform(sequence(0, greatest(size(words) - 3, 0)), i -> xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)))"
    ))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("sorted", F.when(repeats, F.expr("sort_array(transform(windows, (w, i) -> struct(w, i)))")))
    rows = rows.withColumn("places", F.expr(
        "array_sort(transform(filter(sorted, (x, k) -> x.w = get(sorted, k - 1).w or x.w = get(sorted, k + 1).w), x -> x.i))"
    ))
    # A repeated window adds three words, or as many as lie before the next repeated window.
    covered = F.expr("aggregate(transform(places, (p, k) -> least(3, coalesce(get(places, k + 1) - p, 3))), 0, (a, x) -> a + x)")
    count = {
        "n_words": F.size("words"),
        "word_chars": _without("text", SPACES),
        "n_symbols": F.length("text") - _without("text", SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("lines"),
        "n_finished_lines": F.size(F.filter("lines", lambda x: x.rlike("[.!?][\"')]*[ \\t-\\r]*$"))),
        "n_different_words": F.size(F.array_distinct("words")),
        "n_capitals": F.length("text") - _without("text", CAPITALS),
    }
    return rows.select("doc_id", *(c.cast("long").alias(name) for name, c in count.items()))


def _votes() -> dict[str, Column]:
    """1 for good, 0 for bad, null for no vote."""
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    measures = {
        "symbols_per_word": share("n_symbols", "n_words"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "word_length": share("word_chars", "n_words"),
        "different_words": share("n_different_words", "n_words"),
        "capitals": share("n_capitals", "word_chars"),
        "finished_lines": share("n_finished_lines", "n_lines"),
    }
    return {
        name: F.when(measures[name].between(*good), 1).when(~measures[name].between(*fair), 0)
        for name, (good, fair) in RULES.items()
    }


def _posterior(prior: float, good: dict[str, float], bad: dict[str, float]) -> Column:
    """Probability that a text with these votes is good, for votes that are independent given its quality."""
    def likelihood(share: float, chances: dict[str, float]) -> Column:
        total = F.lit(share)
        for name, p in chances.items():
            total *= F.when(F.col(name) == 1, p).when(F.col(name) == 0, 1 - p).otherwise(1.0)
        return total

    yes, no = likelihood(prior, good), likelihood(1 - prior, bad)
    return yes / (yes + no)


def fit_votes(votes: DataFrame, tolerance: float = 1e-4) -> tuple[float, dict[str, float], dict[str, float]]:
    """The share of good texts, and each rule's chance to vote good on good and on bad texts.

    ``votes`` has a column per rule. Spark counts the patterns of votes, of which
    there are 3 ** 7 at most, and the rounds work on these counts. Two bounds keep
    "good" to its meaning where texts have mostly one fault each, so that the other
    rules outvote the one that sees it: a rule finds fault with at most one good
    text in a hundred (``FALSE_ALARMS``), and passes at most nine bad texts in ten
    (``MISSES``). Rounds end when no number moves by more than ``tolerance``.
    """
    rules = list(RULES)
    patterns = votes.groupBy(*rules).count().collect()
    prior, good, bad = 0.8, dict.fromkeys(rules, 1 - FALSE_ALARMS), dict.fromkeys(rules, 0.5)
    moved = 1.0
    while moved > tolerance:
        # Expected votes (bad, good) of each rule on each side, from one of either kind.
        sides = {side: {r: [1.0, 1.0] for r in rules} for side in ("good", "bad")}
        sizes = {"good": 1.0, "bad": 1.0}
        for pattern in patterns:
            cast = {r: pattern[r] for r in rules if pattern[r] is not None}
            yes, no = prior, 1 - prior
            for r, vote in cast.items():
                yes *= good[r] if vote else 1 - good[r]
                no *= bad[r] if vote else 1 - bad[r]
            for side, part in (("good", yes / (yes + no)), ("bad", no / (yes + no))):
                sizes[side] += part * pattern["count"]
                for r, vote in cast.items():
                    sides[side][r][vote] += part * pattern["count"]
        old = [prior, *good.values(), *bad.values()]
        prior = sizes["good"] / sum(sizes.values())
        good = {r: min(max(n[1] / sum(n), 1 - FALSE_ALARMS), 1 - 1e-6) for r, n in sides["good"].items()}
        bad = {r: max(min(n[1] / sum(n), MISSES), 1e-6) for r, n in sides["bad"].items()}
        moved = max(abs(x - y) for x, y in zip(old, [prior, *good.values(), *bad.values()]))
    return prior, good, bad


def judge_quality(documents: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``quality`` (a probability) and ``kept``.

    Texts of under 50 words, or with over half of their words in repeated windows
    of three, fail outright; the model learns from the others only. Null and empty
    texts fail. Rows with equal doc_id are judged each for itself. An empty table
    gives no rows. Columns other than doc_id and text are not read.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = text_counts(documents).withColumn("base_failed", failed).withColumns(_votes())
    counts = materialize(counts, "quality")
    model = fit_votes(counts.where(~F.col("base_failed")))
    return counts.withColumn("quality", _posterior(*model)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"), "quality",
    )
