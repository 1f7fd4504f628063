"""Language identification by nearest centroids of character n-grams.

A text becomes a vector of its letter trigrams (word ends included), weighted by
frequency and rarity and brought to length one. Spherical k-means gives each
language several centroids, since one language has several kinds of text. A text
takes the language of the centroid with the highest cosine; it is rejected if
it lies much farther from that centroid than nearly all texts that its language was
learned from. The few left out may be wrongly labelled, and get no centroid of their own.

The model is fitted on a bounded sample of labelled texts, the same for every
run; a few hundred texts per language fix the trigram statistics. Prediction
covers every whole text in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table
from starmart.operators.ranking import top_n_per_group

BUCKETS = 8192
CENTROIDS_PER_LANGUAGE = 4
# Labelled texts per language that the model is fitted on, at most.
SAMPLE_PER_LANGUAGE = 300
# Share of a language's labelled texts that may be in another language.
WRONG_LABELS = 0.05
# A text is rejected below this share of the lowest closeness that its language was learned from, wrong labels aside.
REACH = 0.4
# Different trigrams from which on a text can come as close as any other.
FULL_TRIGRAMS = 400
UNDETERMINED = "und"
PREDICTION = "language string, score double, rejected boolean"
_ROUNDS = 12
_TEXTS_AT_ONCE = 256


@cache
def letter_codes() -> np.ndarray:
    """For each code point a code of its lower-case letter, 0 for everything else."""
    codes = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            codes[c] = ord(chr(c).lower()[0])
    return codes


def trigram_counts(text: str) -> np.ndarray | None:
    """Trigrams of letters per bucket, runs of other characters read as one space; None without a letter."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = letter_codes()[points]
    keep = codes > 0
    if not keep.any():
        return None
    keep[1:] |= keep[:-1]
    codes = np.concatenate([np.zeros(1, np.uint32), codes[keep], np.zeros(1, np.uint32)])
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA6B) + codes[2:]
    buckets = (mixed * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    return np.bincount(buckets, minlength=BUCKETS)


def closeness(cosines: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Cosines set against what texts with so many different trigrams can reach."""
    return cosines / np.sqrt(np.minimum((counts > 0).sum(axis=1), FULL_TRIGRAMS))


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids in rows, with each one's language and lowest accepted closeness."""

    rarity: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        out: list = [(UNDETERMINED, 0.0, True)] * len(texts)
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            found = [(i, c) for i, t in enumerate(texts[at:at + _TEXTS_AT_ONCE], at)
                     if t and (c := trigram_counts(t)) is not None]
            if not found or not self.languages:
                continue
            counts = np.array([c for _, c in found], np.float32)
            cosines = unit_rows(np.log1p(counts) * self.rarity) @ self.centroids.T
            nearest, scores = cosines.argmax(axis=1), cosines.max(axis=1)
            far = closeness(scores, counts) < self.floors[nearest]
            for (i, _), lang, score, rejected in zip(found, nearest, scores, far):
                out[i] = (self.languages[lang], min(1.0, max(0.0, float(score))), bool(rejected))
        return out


def _cluster(rows: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from the first rows; they come in random order."""
    centres = rows[:k]
    for _ in range(_ROUNDS):
        own = (rows @ centres.T).argmax(axis=1)
        centres = unit_rows(np.array([rows[own == c].sum(axis=0) if (own == c).any() else centres[c]
                                      for c in range(len(centres))]))
    return centres


def fit(samples: dict[str, list[str]]) -> LanguageModel:
    """Fit the model on texts by language; texts without a letter are left out."""
    counts = {lang: np.array(rows, np.float32) for lang, texts in sorted(samples.items())
              if (rows := [c for t in texts if (c := trigram_counts(t)) is not None])}
    if not counts:
        return LanguageModel(np.ones(BUCKETS, np.float32), np.zeros((0, BUCKETS), np.float32), [], np.zeros(0))
    n = sum(map(len, counts.values()))
    holding = sum((rows > 0).sum(axis=0) for rows in counts.values())
    rarity = np.log((1 + n) / (1 + holding)).astype(np.float32) + 1
    centroids, languages, floors = [], [], []
    for lang, found in counts.items():
        rows = unit_rows(np.log1p(found) * rarity)
        centres = _cluster(rows, CENTROIDS_PER_LANGUAGE)
        members = np.bincount((rows @ centres.T).argmax(axis=1), minlength=len(centres))
        centres = centres[members > WRONG_LABELS * len(rows)]
        cosines = rows @ centres.T
        close = closeness(cosines.max(axis=1), found)
        for centre in centres:
            centroids.append(centre)
            languages.append(lang)
            floors.append(REACH * float(np.quantile(close, WRONG_LABELS, method="lower")))
    return LanguageModel(rarity, np.array(centroids, np.float32), languages, np.array(floors))


def fit_on(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
           label_column: str = "lang") -> LanguageModel:
    """Fit on ``SAMPLE_PER_LANGUAGE`` labelled texts of each language.

    The rows with the lowest hashes of their ids are taken, so the sample doesn't
    depend on partitions. They are chosen without reading any text. NULL texts,
    ids and labels are left out.
    """
    row_id, label = F.col(f"`{id_column}`").alias("id"), F.col(f"`{label_column}`").alias("label")
    labelled = documents.select(row_id, label).filter("id is not null and label is not null")
    chosen = top_n_per_group(labelled.withColumn("place", F.xxhash64("id")), ["label"],
                             [F.col("place"), F.col("id")], SAMPLE_PER_LANGUAGE)
    ids = [r["id"] for r in chosen.select("id").collect()]
    texts = (documents.select(row_id, label, F.col(f"`{text_column}`").alias("text"))
             .filter(F.col("id").isin(ids)).filter("text is not null and label is not null"))
    samples: dict[str, list[str]] = {}
    for r in texts.orderBy(F.xxhash64("id"), "text").collect():
        samples.setdefault(r["label"], []).append(r["text"])
    return fit(samples)


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """Struct of language, cosine (0 to 1) and whether the text is rejected.

    A NULL text or one without a letter is ``und``, scores 0 and is rejected; so
    is every text when nothing was learned.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            columns = zip(*shared.value.predict(texts.to_pylist())) if len(texts) else ([], [], [])
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()))],
                ["language", "score", "rejected"])

    return predict(text)


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of the ids, by checksum, that is never learned from."""
    return F.coalesce(F.crc32(F.col(f"`{id_column}`").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text of ``documents``, learned from the rows that aren't held out."""
    documents = read_table(spark, folder, "documents")
    model = fit_on(documents.filter(~held_out()))
    return (documents.select("doc_id", held_out().alias("held_out"),
                             predicted_language(model, F.col("text")).alias("p"))
            .select("doc_id", "held_out", F.col("p.language").alias("lang_pred"),
                    F.col("p.score").alias("score"), F.col("p.rejected").alias("rejected")))
