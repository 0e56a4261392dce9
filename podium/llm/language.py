"""Language identification by the nearest centroid of character n-grams.

A text is a vector of its three-byte sequences, over letters in lower case: the
logarithm of each count, times how rare the sequence is among the training texts,
scaled to length one. Each language has a few centroids, found by clustering its
training texts, because a language can come in several kinds of text. A text
gets the language of the centroid with the highest cosine. It is rejected if it is
farther from that centroid than nearly all training texts of the language are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 4096
UNKNOWN = "und"
_LETTER = np.full(256, 32, np.uint32)  # every other ASCII character counts as a space
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def ngram_counts(text: str) -> np.ndarray:
    """How often each slot's three-byte sequences occur in the whole text."""
    b = _LETTER[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    b = b[np.concatenate(([True], (b[1:] != 32) | (b[:-1] != 32)))]  # runs of spaces count once
    if len(b) < 3:
        return np.zeros(SLOTS, np.float32)
    codes = ((b[:-2] << 16) | (b[1:-1] << 8) | b[2:]) * np.uint32(0x9E3779B1)
    return np.bincount(codes >> np.uint32(20), minlength=SLOTS).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    """Centroids with their languages, the weight of each slot, and each centroid's lowest accepted cosine."""

    languages: list[str]
    centroids: np.ndarray
    rarity: np.ndarray
    lowest: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, cosine, rejected); ``und``, 0 and rejected for a text that is null or has no letter.

        A model that has learned nothing knows no text from another, and rejects none.
        """
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, bool(self.languages)
        vector = np.log1p(ngram_counts(text)) * self.rarity
        scores = self.centroids @ (vector / max(float(np.linalg.norm(vector)), 1e-9))
        best = int(scores.argmax())
        score = float(min(max(scores[best], 0.0), 1.0))
        return self.languages[best], score, score < self.lowest[best]


def _centres(own: np.ndarray, clusters: int, rounds: int) -> np.ndarray:
    # Begin with the text nearest to the mean, then those farthest from all chosen so far.
    chosen = [int((own @ own.mean(axis=0)).argmax())]
    while len(chosen) < min(clusters, len(own)):
        chosen.append(int((own @ own[chosen].T).max(axis=1).argmin()))
    centres = own[chosen]
    for _ in range(rounds):
        nearest = (own @ centres.T).argmax(axis=1)
        centres = np.stack([
            _unit(own[nearest == i].mean(axis=0)) if (nearest == i).any() else c for i, c in enumerate(centres)
        ])
    return centres


def fit_languages(counts: np.ndarray, languages: list[str], clusters: int = 3, rounds: int = 10,
                  outliers: float = 0.01) -> LanguageModel:
    """Cluster each language's texts, given as rows of ``ngram_counts``.

    All but a share of ``outliers`` of a language's own texts reach some cosine, each half
    measured against centroids of the other half; all but that share of every other
    language's texts stay below another. The lowest accepted cosine is in the middle, or
    the first of the two if that is lower. A language without others to compare with
    accepts a third of the first.
    """
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    rows, labels = _unit(np.log1p(counts) * rarity), np.array(languages)
    names, centroids, lowest = [], [], []
    known = sorted(set(languages))
    for language in known:
        own = rows[labels == language]
        centres = _centres(own, clusters, rounds)
        halves = (own[::2], own[1::2]) if len(own) > 1 else (own, own)
        reached = np.concatenate([
            (half @ _centres(other, clusters, rounds).T).max(axis=1) for half, other in (halves, halves[::-1])])
        limit = float(np.quantile(reached, outliers))
        others = [float(np.quantile((rows[labels == other] @ centres.T).max(axis=1), 1 - outliers))
                  for other in known if other != language]
        names += [language] * len(centres)
        centroids.append(centres)
        lowest += [min(limit, (limit + max(others)) / 2) if others else limit / 3] * len(centres)
    return LanguageModel(names, np.concatenate(centroids) if names else np.zeros((0, SLOTS), np.float32),
                         rarity, np.array(lowest))


def learn_languages(labelled: DataFrame, texts_per_language: int = 500) -> LanguageModel:
    """Fit the model on a sample of ``labelled`` (text, lang) of bounded size.

    At most ``texts_per_language`` texts of each language are used, chosen by a
    hash of the text, and each as a row of counts: that bounds what the driver
    holds. Rows without text, letters or language teach nothing.
    """
    usable = labelled.where(F.col("text").rlike("\\p{L}") & F.col("lang").isNotNull())
    sizes = labelled.where(F.col("lang").isNotNull()).groupBy("lang").count().collect()  # a row per language
    if not sizes:
        return fit_languages(np.zeros((0, SLOTS), np.float32), [])
    # A hash below the language's share picks a few more texts than needed, before any text is moved.
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, 2 * texts_per_language / r["count"]))])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    picked = usable.select("text", "lang", place.alias("place")).where(
        F.col("place") < F.element_at(share, F.col("lang")) * (1 << 30)
    )
    best = Window.partitionBy("lang").orderBy("place", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [ngram_counts(text).astype("<f4").tobytes() for text in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "counts": counts})

    sample = picked.withColumn("n", F.row_number().over(best)).where(F.col("n") <= texts_per_language)
    rows = sample.select("text", "lang").mapInPandas(count, "lang string, counts binary").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["counts"])))
    counts = np.stack([np.frombuffer(r["counts"], "<f4") for r in rows]) if rows else np.zeros((0, SLOTS), np.float32)
    return fit_languages(counts, [r["lang"] for r in rows])


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    The prediction depends on nothing but the whole text. Columns of these names
    are replaced. A model that has learned nothing rejects no text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # some 100 KB for each language
    added = {"lang_pred": "string", "score": "double", "rejected": "boolean"}

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in added.items()))
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=list(added))

    # Spark copies a deterministic function into every later filter on its result, and would predict twice.
    return documents.withColumn("_language", predict.asNondeterministic()("text")).withColumns(
        {name: F.col("_language")[name] for name in added}).drop("_language")
