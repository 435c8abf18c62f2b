"""Mix documents so that sources, languages and topics reach target weights.

Documents form cells by source, language and topic. Iterative proportional
fitting rakes the tokens of the cells: it scales them to the target of each
source, then of each language, then of each topic, and again until all fit.
The scaled tokens over the present ones give each cell's sampling rate. No rate
exceeds 1, so cells that would need more give all they have, and the fitting
covers what their source, language and topic still lack from other cells.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from gridspill.llm.line_frequency import words
from gridspill.llm.tables import text_key
from gridspill.sources.store import cut_lineage

# For each dimension, the power its token shares are raised to: 1 leaves the
# mixture as it is, 0 gives every value the same weight.
TEMPER = {"source": 0.7, "lang": 0.7, "topic": 1.0}
# Tokens to keep, as a share of all; fewer where targets need it.
KEEP = 0.8
# Largest relative distance from a target that ends the fitting.
CLOSE = 0.01
# Fitting also ends when a round changes no relative distance by more than this.
STILL = 1e-7


def text_form(text: Column) -> Column:
    """A coarse topic for tables without one: how a text is built."""
    bars = F.char_length(text) - F.char_length(F.replace(text, F.lit("|"), F.lit("")))
    return (F.when(bars * 100 > F.char_length(text), "table")
            .when(F.char_length(text) < 500, "note")
            .when(F.char_length(text) < 5000, "article").otherwise("report"))


def tempered_targets(cells: list[Row], temper: dict[str, float]) -> dict[str, dict]:
    """Per dimension, the goal of each value: its tokens after tempering."""
    targets = {}
    for name, power in temper.items():
        sums: Counter = Counter()
        for cell in cells:
            sums[cell[name]] += cell["tokens"]
        targets[name] = {value: float(tokens) ** power for value, tokens in sums.items()}
    return targets


@dataclass
class Margin:
    """One dimension: the number of each cell's value, and the share of tokens each value shall have."""

    code: np.ndarray
    goal: np.ndarray

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        return np.bincount(self.code, weights=amounts, minlength=len(self.goal))

    def off(self, amounts: np.ndarray) -> np.ndarray:
        """Relative distance of each value's share from its goal."""
        return self.sums(amounts) / (self.goal * amounts.sum()) - 1


def margins(cells: list[Row], targets: dict[str, dict]) -> list[Margin]:
    """Dimensions with goals that sum to 1 over the values that ``cells`` have."""
    found = []
    for name, target in targets.items():
        numbers: dict = {}
        code = np.array([numbers.setdefault(cell[name], len(numbers)) for cell in cells], dtype=int)
        goal = np.array([target[value] for value in numbers], dtype=float)
        found.append(Margin(code, goal / goal.sum()))
    return found


def scales(tokens: np.ndarray, rates: np.ndarray, dim: Margin, wanted: np.ndarray, most: float) -> np.ndarray:
    """Per value, the factor for its rates, cut at ``most``, to keep the wanted number of tokens."""
    scale = np.zeros(len(wanted))
    while True:
        whole = rates * scale[dim.code] >= most
        rest = dim.sums(np.where(whole, 0.0, tokens * rates))
        lacking = wanted - dim.sums(np.where(whole, tokens, 0.0))
        better = np.divide(lacking, rest, out=scale.copy(), where=rest > 0)
        if (better <= scale * (1 + 1e-9)).all():
            return scale
        scale = np.maximum(scale, better)


def rake(tokens: np.ndarray, dims: list[Margin], keep: float = 1.0, most: float = np.inf,
         start: np.ndarray | None = None, close: float = CLOSE) -> tuple[np.ndarray, float]:
    """Rates, to be cut at ``most``, that keep a share ``keep`` of tokens and match all goals; and the largest gap.

    Cells at ``most`` give all they can, and the others of the same value make
    up for them. Targets that contradict each other can't all be met. Then
    fitting ends when a round moves no value's share any more.
    """
    rates, before = np.ones(len(tokens)) if start is None else start, np.inf
    total = keep * tokens.sum()
    while True:
        for dim in dims:
            rates = rates * scales(tokens, rates, dim, dim.goal * total, most)[dim.code]
            rates = np.clip(rates, 1e-200, 1e200)
        kept = tokens * np.minimum(rates, most)
        off = np.concatenate([dim.sums(kept) / (dim.goal * total) - 1 for dim in dims]
                             + [dim.off(kept) for dim in dims])
        gap = float(np.abs(off).max())
        if gap <= close or np.abs(off - before).max() <= STILL:
            return rates, gap
        before = off


def sampling_rates(tokens: np.ndarray, dims: list[Margin], keep: float = KEEP) -> np.ndarray:
    """Rates of at most 1 that match the goals and keep a share ``keep`` of tokens, or the most that can.

    A value can't give more tokens than it has, so a scarce one with a high
    goal lowers the share that is kept.
    """
    rates, gap = rake(tokens, dims)
    # Contradicting targets are met no better by keeping less.
    enough = max(CLOSE, 1.01 * gap)
    low = min(keep, 1 / rates.max())
    rates = rates * low
    # No value can give more than all its tokens.
    high = max(low, min(keep, *(float((dim.sums(tokens) / dim.goal).min() / tokens.sum()) for dim in dims)))
    tried = high
    while high > low * (1 + CLOSE / 2):
        found, gap = rake(tokens, dims, tried, 1.0, rates)
        if gap <= enough:
            low, rates = tried, found
        else:
            high = tried
        tried = (low + high) / 2
    return np.minimum(rates, 1)


def rate_cells(cells: DataFrame, targets: dict[str, DataFrame] | None, temper: dict[str, float],
               keep: float) -> DataFrame:
    """``cells`` with ``rate``, and ``target_gap``: how far the cell's values are off their targets.

    Cells are counts per combination of values, so their number doesn't grow
    with the documents and they are fitted in one place.
    """
    found = cells.collect()
    if targets is None:
        goals = tempered_targets(found, temper)
    else:
        goals = {name: {r["value"]: r["goal"] for r in t.collect()} for name, t in targets.items()}
    # Values without a target are left out.
    wanted = [all((goals[n].get(cell[n]) or 0) > 0 for n in goals) for cell in found]
    fitted = [cell for cell, yes in zip(found, wanted, strict=True) if yes]
    rates, gaps = np.zeros(len(found)), np.zeros(len(found))
    if fitted:
        tokens, dims = np.array([float(cell["tokens"]) for cell in fitted]), margins(fitted, goals)
        rate = sampling_rates(tokens, dims, keep)
        gap = np.zeros(len(fitted))
        for dim, (name, goal) in zip(dims, goals.items(), strict=True):
            # A target without documents is missed by those that take its share.
            present = sum(goal[v] for v in {cell[name] for cell in fitted}) / sum(goal.values())
            gap = np.maximum(gap, np.abs((dim.off(tokens * rate) + 1) / present - 1)[dim.code])
        rates[wanted], gaps[wanted] = rate, gap
    schema = StructType([*cells.schema, StructField("rate", DoubleType()), StructField("target_gap", DoubleType())])
    columns = {name: [cell[name] for cell in found] for name in cells.columns} | {"rate": rates, "target_gap": gaps}
    return cells.sparkSession.createDataFrame(pa.table(columns, schema=to_arrow_schema(schema)), schema)


def mix_documents(docs: DataFrame, topic: Column | None = None, temper: dict[str, float] | None = None,
                  targets: dict[str, DataFrame] | None = None, keep: float = KEEP,
                  seed: int = 0) -> DataFrame:
    """Sample ``docs`` to target weights; one row per row of ``docs`` tells whether it is taken.

    Targets are ``(value, goal)`` tables for ``source``, ``lang`` and ``topic``,
    or else the present shares raised to the powers in ``temper``. ``topic``
    defaults to the form of the text. Tokens are counted as words. Returns
    ``doc_id, text_key, source, lang, topic, tokens, rate, sampled, target_gap``;
    the last is the largest relative distance that the row's source, language
    and topic keep from their targets, as when targets contradict each other.

    A missing source, language or text is a value like any other. Empty texts
    count as one token, so they are sampled like their cell. A hash of id, text
    and ``seed`` decides, so reruns and repeated rows agree. An empty table
    gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text_key(text).alias("text_key"), "source", "lang",
                       (text_form(text) if topic is None else topic).alias("topic"),
                       F.greatest(F.size(words(text)), F.lit(1)).cast("long").alias("tokens"))
    rows = cut_lineage(rows)
    names = list(temper or TEMPER)
    cells = cut_lineage(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    rated = rate_cells(cells, targets, temper or TEMPER, keep)
    rated = F.broadcast(rated.select(*(F.col(n).alias(f"cell_{n}") for n in names), "rate", "target_gap"))
    same = F.lit(True)
    for n in names:
        same = same & rows[n].eqNullSafe(rated[f"cell_{n}"])
    draw = F.pmod(F.xxhash64("doc_id", "text_key", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    return rows.join(rated, same, "left").select(
        "doc_id", "text_key", "source", "lang", "topic", "tokens", "rate",
        (draw < F.col("rate")).alias("sampled"), "target_gap")
