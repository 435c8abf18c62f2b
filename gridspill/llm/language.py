"""Identify the language of texts with a string kernel.

Two texts are as similar as the share of character sequences (one to three
letters long) that both contain. The kernel is approximated from landmark texts
(Nystroem), and ridge regression in that space learns one score per language
against all others. The kernel is linear in the presence of sequences, so the
landmarks fold into one matrix, and a batch of texts is scored by one matrix
product. Long texts are read window by window: in training, the windows of a text
share its weight, and its score is their average.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspill.llm.sampling import chosen, share_per_class
from gridspill.llm.shipping import ship_code
from gridspill.sources.store import cut_lineage

# Hash buckets for character sequences.
BUCKET_BITS = 14
WINDOW_CHARS = 4096
# Labelled texts per language that training reads at most, and landmarks among them.
MAX_LABELLED = 500
LANDMARKS = 256
RIDGE = 1e-2
UNKNOWN = "und"
SPACE = 32
# Windows scored in one matrix product.
ROWS = 256
# Labelled texts that a training task sums up.
TEXTS_PER_TASK = 1000


@cache
def letters() -> np.ndarray:
    """For each code point, itself if it is a letter and a space otherwise."""
    points = np.arange(0x110000, dtype=np.uint32)
    letter = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    return np.where(letter, points, SPACE)


def code_points(text: str) -> np.ndarray:
    """The lower-case text with everything but letters turned to spaces."""
    return letters()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")]


def presence(points: np.ndarray, out: np.ndarray) -> None:
    """Mark in ``out`` the buckets of all sequences of one to three characters."""
    spread, shift = np.uint32(0x9E3779B1), np.uint32(32 - BUCKET_BITS)
    code = points * spread
    out[code >> shift] = 1
    for before in (1, 2):
        code = (code[:-1] ^ (code[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + points[before:]
        out[(code * spread) >> shift] = 1


def windows(points: np.ndarray) -> list[np.ndarray]:
    """Cut a text evenly into windows of at most ``WINDOW_CHARS``."""
    return np.array_split(points, -(-len(points) // WINDOW_CHARS) or 1)


@dataclass
class LanguageModel:
    """One column of ``weights`` per language: the folded landmarks."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The best language of each text, and its score from 0 to 1."""
        cut, owner, size = [], [], []
        for k, text in enumerate(texts):
            points = code_points(text or "")
            if self.languages and (points != SPACE).any():
                for part in windows(points):
                    cut.append(part)
                    owner.append(k)
                    size.append(len(part))
        scores = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(cut), ROWS):
            seen = np.zeros((len(cut[at:at + ROWS]), 1 << BUCKET_BITS), np.float32)
            for row, part in zip(seen, cut[at:at + ROWS], strict=True):
                presence(part, row)
            values = (seen @ self.weights) / np.sqrt(seen.sum(axis=1, keepdims=True))
            weight = np.array(size[at:at + ROWS])[:, None]
            np.add.at(scores, owner[at:at + ROWS], values * weight)
        total = np.bincount(owner, size, len(texts)) if owner else np.zeros(len(texts))
        best = scores.argmax(axis=1) if self.languages else np.zeros(len(texts), int)
        return ([self.languages[b] if n else UNKNOWN for b, n in zip(best, total, strict=True)],
                [float(np.clip((1 + scores[k, b] / n) / 2, 0, 1)) if n else 0.0
                 for k, (b, n) in enumerate(zip(best, total, strict=True))])


def marks(texts: list[np.ndarray]) -> np.ndarray:
    """A row of unit length for each window: which character sequences it contains."""
    seen = np.zeros((len(texts), 1 << BUCKET_BITS), np.float32)
    for row, part in zip(seen, texts, strict=True):
        presence(part, row)
    return seen / np.sqrt(np.maximum(seen.sum(axis=1, keepdims=True), 1))


def train(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> LanguageModel:
    """Learn from ``labelled(doc_id, text, lang)``; rows without id, text or language are left out.

    At most about ``max_labelled`` texts per language are read, picked by a hash of the id, and all of each.
    The tasks add up products with the landmarks, so the driver holds a small matrix per task and a row per
    language, however long the texts. Without rows, every text is ``und``.
    """
    ship_code(labelled.sparkSession)
    named = labelled.where("lang is not null and text is not null and doc_id is not null")
    shares = share_per_class(named.select("lang"), "lang", max_labelled)
    picked = cut_lineage(named.where(chosen(F.col("doc_id"), F.col("lang"), shares)).select("doc_id", "text", "lang"))
    counts = {r["lang"]: r["count"] for r in picked.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32))

    # Landmarks: one window of each of some texts, as many from every language.
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "text")
    chosen_texts = (picked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= LANDMARKS)
                    .select("place", "lang", F.xxhash64("doc_id").alias("draw"), "text"))

    def window(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [windows(code_points(text)) for text in batch["text"]]
            yield batch[["place", "lang"]].assign(
                text=["".join(map(chr, p[draw % len(p)])) for p, draw in zip(parts, batch["draw"], strict=True)])

    landmarks = chosen_texts.mapInPandas(window, "place int, lang string, text string").orderBy(
        "place", "lang").limit(LANDMARKS).toPandas()["text"]
    beside = marks([code_points(text) for text in landmarks])
    values, vectors = np.linalg.eigh((beside @ beside.T).astype(float))
    usable = values > 1e-6 * values.max()
    root = vectors[:, usable] / np.sqrt(values[usable])
    size, texts = root.shape[1], list(landmarks)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        beside, square, sums = marks([code_points(text) for text in texts]), np.zeros((size, size)), {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                parts = windows(code_points(text))
                # Every language weighs the same, and every text of a language.
                weight = 1 / counts[lang] / len(parts)
                for at in range(0, len(parts), ROWS):
                    features = (marks(parts[at:at + ROWS]) @ beside.T) @ root
                    square += features.T @ features * weight
                    sums[lang] = sums.get(lang, 0) + features.sum(axis=0) * weight
        yield pd.DataFrame({"lang": [None, *sums], "total": [square.tobytes(), *(v.tobytes() for v in sums.values())]})

    square, sums = np.zeros((size, size)), {lang: np.zeros(size) for lang in languages}
    tasks = -(-sum(counts.values()) // TEXTS_PER_TASK)
    for row in picked.repartition(tasks).mapInPandas(add, "lang string, total binary").toLocalIterator():
        total = np.frombuffer(row["total"])
        if row["lang"] is None:
            square += total.reshape(size, size)
        else:
            sums[row["lang"]] += total
    # One language against the rest: targets are 1 for its texts and -1 for all others.
    targets = np.stack([2 * sums[lang] for lang in languages], axis=1) - sum(sums.values())[:, None]
    solved = np.linalg.solve(square + RIDGE * np.eye(size) / sum(counts.values()), targets)
    return LanguageModel(languages, (beside.T @ (root @ solved)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` per row of ``docs``, over whole texts.

    Missing texts and texts without a letter are ``und`` with score 0. Repeated
    rows are judged alike; an empty table gives no rows.
    """
    ship_code(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = [], []
            for at in range(0, len(texts), ROWS):
                found = model.predict(texts.iloc[at:at + ROWS].tolist())
                names += found[0]
                scores += found[1]
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return docs.select("doc_id", judge(docs["text"]).alias("judged")).select("doc_id", "judged.*")
