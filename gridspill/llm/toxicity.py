"""Find toxic passages and score documents by them.

Words are read in pieces of a few letters, so that an ending weighs apart from its
stem; every letter is in a piece. Training compares how many toxic and clean labelled texts
each piece occurs in: log-odds with a Dirichlet prior taken from their overall frequency.
Scoring walks over a text once and finds every maximal-scoring passage, a run
of pieces that no longer or shorter run beats. Long texts have high passages by
chance, so passages are judged as extreme values: a passage of score s among n
pieces has K n exp(-lambda s) chance equals. The evidence of all passages
rarer than chance, summed, is turned into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspill.llm.sampling import chosen, share_per_class
from gridspill.llm.shipping import ship_code
from gridspill.llm.tables import text_key
from gridspill.sources.store import cut_lineage

# A word is read in pieces of at most 5 letters, from its start on.
PIECE = re.compile(r"\w{1,5}")
# Runs of letters without word starts to count from: scripts written without spaces (Thai, Lao, Burmese,
# Khmer, Japanese, Chinese), and words too long to be one.
LONG_WORD = 40
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]+|\w{%d,}" % LONG_WORD)
# Finds texts that may have a run in such a script, much faster.
FAR_SCRIPT = re.compile("[\u0e00-\u9fff]")
# Labelled documents per class that training reads at most.
MAX_LABELLED = 10_000
# Pieces the model keeps at most, those furthest from chance first.
MAX_PIECES = 20_000
# Standard errors taken off a piece's log-odds.
CAUTION = 2.0
# Weight of the prior against the counts.
PRIOR = 0.1
# Subtracted for each piece without significant log-odds.
DRIFT = 0.05


def lowered(text: str | None) -> str:
    """The text in lower case, with every letter at its place."""
    low = (text or "").lower()
    return low if len(low) == len(text or "") else "".join(c.lower()[0] for c in text)


def places(text: str) -> list[tuple[int, int]]:
    """Where the pieces of a lower-case text start and end.

    Runs without word starts give a piece at every letter: pairs in scripts without spaces, else five letters.
    """
    found, at = [], 0
    for run in UNSPACED.finditer(text):
        found += [m.span() for m in PIECE.finditer(text, at, run.start())]
        at, width = run.end(), 5 if run[0][0] < "\u0e00" else 2
        found += [(k, min(k + width, at)) for k in range(run.start(), max(run.start() + 1, at - width + 1))]
    return found + [m.span() for m in PIECE.finditer(text, at)]


def pieces(text: str | None) -> list[str]:
    """All pieces of a text, in order."""
    text = lowered(text)
    if (not text.isascii() and FAR_SCRIPT.search(text)) or max(map(len, text.split()), default=0) >= LONG_WORD:
        return [text[a:b] for a, b in places(text)]
    return PIECE.findall(text)


def passages(scores: np.ndarray, drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs of ``scores`` as ``(start, end, score)``, in linear time.

    A zero counts as ``-drift``. Each found run keeps the running total at its
    left and right edge; a new positive word joins the earlier runs that its
    total outgrows.
    """
    found: list[tuple[int, int, float, float]] = []
    total, last = 0.0, 0
    for at in np.flatnonzero(scores).tolist():
        total -= drift * (at - last)
        value, last = float(scores[at]), at + 1
        if value < 0:
            total += value
            continue
        run = (at, at + 1, total, total + value)
        total += value
        while found:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= run[2]:
                k -= 1
            if k < 0 or found[k][3] >= run[3]:
                break
            run = (found[k][0], run[1], found[k][2], run[3])
            del found[k:]
        found.append(run)
    return [(a, b, right - left) for a, b, left, right in found]


@dataclass
class ToxicityModel:
    """Log-odds by piece, the constants of chance scores, and the final calibration."""

    weights: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of pieces and the maximal passages, counted in pieces."""
        words = pieces(text)
        if self.weights.keys().isdisjoint(words):
            return len(words), []
        scores = np.fromiter((self.weights.get(w, 0.0) for w in words), float, len(words))
        return len(words), passages(scores)

    def evidence(self, n_words: int, scores: list[float]) -> float:
        """How far the passages exceed chance: the sum of -log(expected chance equals), where positive."""
        offset = log(self.rate * max(n_words, 1))
        return sum(max(0.0, self.decay * s - offset) for s in scores)

    def probability(self, evidence: float) -> float:
        z = self.intercept + self.slope * evidence
        return 1 / (1 + exp(-min(max(z, -30.0), 30.0)))

    def score(self, text: str | None) -> float:
        n_words, found = self.scan(text)
        return self.probability(self.evidence(n_words, [s for _, _, s in found]))


def log_odds(counts: pd.DataFrame, totals: tuple[int, int], prior: float = PRIOR) -> pd.DataFrame:
    """Add ``weight`` and ``z`` to pieces with counts ``toxic`` and ``clean``.

    The weight is the end of the log-odds' error range that is nearer to zero,
    so pieces seen in few texts count less.

    The Dirichlet prior adds to either class what ``prior`` times all texts
    would bring if toxic and clean texts used the same words.
    """
    n_toxic, n_clean = totals
    prior_words = prior * (n_toxic + n_clean)
    prior = prior_words * (counts.toxic + counts.clean) / (n_toxic + n_clean)
    toxic, clean = counts.toxic + prior, counts.clean + prior
    weight = (np.log(toxic / (n_toxic + prior_words - toxic))
              - np.log(clean / (n_clean + prior_words - clean)))
    error = np.sqrt(1 / toxic + 1 / clean)
    cautious = np.sign(weight) * np.maximum(0, np.abs(weight) - CAUTION * error)
    return counts.assign(weight=cautious, z=weight / error)


def chance_decay(kept: pd.DataFrame, n_clean: int) -> float:
    """Lambda: the positive root of E[exp(lambda * score)] = 1 over pieces of clean texts."""
    share = (kept.clean.to_numpy() + 0.5) / (n_clean + 0.5 * len(kept) + 1)
    weight = kept.weight.to_numpy()

    def excess(x: float) -> float:
        return float((share * np.exp(np.minimum(x * weight, 700))).sum()
                     + (1 - share.sum()) * exp(-x * DRIFT) - 1)

    low, high = 0.0, 8.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return max(low, 1e-3)


def logistic_fit(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> tuple[float, float]:
    """Slope and intercept of a penalised logistic regression; classes weigh the same."""
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    rows = np.stack([x, np.ones_like(x)], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weight * (p - y)) + penalty * beta
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + penalty * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta -= step / max(1.0, sqrt(float(step @ step)))
    return float(beta[0]), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from ``labels(doc_id, toxic)`` and the texts of ``docs``.

    At most about ``max_labelled`` documents of each class are read; a hash of
    the id picks them. A document labelled both toxic and clean counts as toxic. At
    most 20,000 pieces are kept, those that tell the classes apart best. Without labels
    of both classes every text scores 0.
    """
    ship_code(docs.sparkSession)
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        "doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    shares = share_per_class(labels, "toxic", max_labelled)
    if len(shares) < 2:
        return ToxicityModel(intercept=-30.0)
    picked = labels.where(chosen(F.col("doc_id"), F.col("toxic"), shares))
    # About 2 * max_labelled ids, whatever the size of the corpus.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                seen[toxic].update(set(pieces(text)))
            words = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"piece": words, "toxic": [seen[1][w] for w in words],
                                "clean": [seen[0][w] for w in words]})

    counts = cut_lineage(sample.mapInPandas(count, "piece string, toxic long, clean long")
                         .groupBy("piece").agg(F.sum("toxic").alias("toxic"),
                                              F.sum("clean").alias("clean")))
    n_pieces, n_toxic, n_clean = counts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0)),
                                           F.coalesce(F.sum("clean"), F.lit(0))).first()
    if not n_toxic or not n_clean:
        return ToxicityModel(intercept=-30.0)
    # The pieces most typical of toxic texts, then those most typical of clean ones.
    gap = F.col("toxic") / n_toxic - F.col("clean") / n_clean
    spread = F.sqrt((F.col("toxic") + F.col("clean")) / (n_toxic + n_clean))
    typical = counts.orderBy(F.desc(F.abs(gap / spread)), "piece").limit(MAX_PIECES).toPandas()
    # Among so many pieces, the largest of as many chance values would lie near this.
    significant = sqrt(2 * log(n_pieces))
    kept = log_odds(typical, (n_toxic, n_clean)).query("abs(z) >= @significant")
    model = ToxicityModel(dict(zip(kept.piece, kept.weight.astype(float), strict=True)),
                          chance_decay(kept, n_clean))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scanned = [model.scan(t) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "n_words": [n for n, _ in scanned],
                                "scores": [[s for _, _, s in found] for _, found in scanned]})

    seen = sample.mapInPandas(scan, "toxic int, n_words int, scores array<double>").toPandas()
    clean = seen[seen.toxic == 0]
    best = np.array([max(s, default=0.0) for s in clean.scores])
    chance = float((np.maximum(clean.n_words, 1) * np.exp(-model.decay * best)).sum())
    model.rate = len(clean) / max(chance, 1e-9)
    evidence = np.array([model.evidence(n, s) for n, s in zip(seen.n_words, seen.scores, strict=True)])
    model.slope, model.intercept = logistic_fit(evidence, seen.toxic.to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, text_key, score, predicted, passages)`` per row of ``docs``, over whole texts.

    ``passages`` lists the toxic passages as ``start`` and ``end`` in characters (the end
    excluded) and their ``score``. Missing and empty texts have no passage and score as texts
    without evidence do. Repeated rows score alike; an empty table gives no rows.
    """
    ship_code(docs.sparkSession)
    @F.pandas_udf("score double, passages array<struct<start: int, end: int, score: double>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            scores, found = [], []
            for text in texts:
                n_words, runs = model.scan(text)
                scores.append(model.probability(model.evidence(n_words, [s for _, _, s in runs])))
                runs = [run for run in runs if model.evidence(n_words, [run[2]]) > 0]
                at = places(lowered(text)) if runs else []
                found.append([{"start": at[a][0], "end": at[b - 1][1], "score": s} for a, b, s in runs])
            yield pd.DataFrame({"score": scores, "passages": found})

    judged = docs.select("doc_id", text_key(docs["text"]).alias("text_key"),
                         judge(docs["text"]).alias("judged"))
    return judged.select("doc_id", "text_key", "judged.score",
                         (F.col("judged.score") >= 0.5).cast("int").alias("predicted"),
                         "judged.passages")


def add_prediction(docs: DataFrame, model: ToxicityModel, name: str) -> DataFrame:
    """``docs`` with one more column: 1 for texts that are likelier toxic than not, else 0."""
    ship_code(docs.sparkSession)

    @F.pandas_udf("int")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([int(model.score(t) >= 0.5) for t in texts])

    return docs.withColumn(name, predict(docs["text"]))
