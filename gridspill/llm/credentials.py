"""Find credentials in texts: by fixed patterns, and by formats learnt from what the patterns find.

The patterns name three kinds of credentials. Their matches are the labelled
examples from which a probabilistic automaton is inferred for each kind: a
prefix tree of the examples whose statistically compatible states are merged.
Every other string in the texts that could be a credential is then scored by
how much likelier an automaton makes it than ordinary strings are.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import log, sqrt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspill.llm.shipping import ship_code
from gridspill.sources.store import cut_lineage

# Kinds in the order of their spans: pattern, group that holds the credential, its least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
LEARNT = "format"
# Runs long enough for a hex credential; shorter ones need no look.
LONG_HEX = re.compile(r"[0-9a-f]{32,}")
HINT = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
# Any run of the characters and least length that the kinds allow could be a credential; a last dot ends a sentence.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{7,}[A-Za-z0-9+/_=-]")
# Examples per kind that an automaton learns from.
EXAMPLES = 400
# Longest string that an automaton learns from, and whose gain is remembered; longer ones are still found and scored.
LONGEST = 512
# Significance of the test by which states are told apart.
ALPHA = 0.05
# Least gain in log-likelihood per character over ordinary strings.
GAIN = 0.25


def classes(text: str) -> str:
    """The text with each character replaced by its class: digit, hex letter, other letter, symbol."""
    return text.translate(CLASSES)


CLASSES = {c: ("0" if chr(c).isdigit() else "a" if chr(c) in "abcdef" else "z" if chr(c).islower()
               else "A" if chr(c) in "ABCDEF" else "Z" if chr(c).isupper() else "-") for c in range(128)}


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Matches of the fixed patterns as ``(start, end, kind)``, by start, then kind."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        if (kind == "assign" and not HINT.search(text)) or (kind == "access" and "AKIA" not in text):
            continue
        for match in (LONG_HEX if kind == "hex" else pattern).finditer(text):
            if len(match[group]) >= least:
                found.append((match.start(), rank, match.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


class Automaton:
    """A probabilistic automaton inferred from example strings."""

    def __init__(self, examples: list[str], alpha: float = ALPHA):
        self.visits, self.ends = [0], [0]
        self.edges: list[dict[str, list[int]]] = [{}]  # symbol -> [times taken, next state]
        for text in sorted(examples):
            state = 0
            for symbol in text:
                self.visits[state] += 1
                edge = self.edges[state].setdefault(symbol, [0, len(self.visits)])
                if edge[1] == len(self.visits):
                    self.visits.append(0)
                    self.ends.append(0)
                    self.edges.append({})
                edge[0] += 1
                state = edge[1]
            self.visits[state] += 1
            self.ends[state] += 1
        self.bound = sqrt(log(2 / alpha) / 2)
        self.merge_states()

    def differ(self, a: int, n: int, b: int, m: int) -> bool:
        """Hoeffding's test: whether shares ``a / n`` and ``b / m`` can't come from one rate."""
        return abs(a / n - b / m) > self.bound * (1 / sqrt(n) + 1 / sqrt(m))

    def compatible(self, p: int, q: int) -> bool:
        waiting = [(p, q)]
        while waiting:
            p, q = waiting.pop()
            n, m = self.visits[p], self.visits[q]
            if self.differ(self.ends[p], n, self.ends[q], m):
                return False
            for symbol in self.edges[p].keys() | self.edges[q].keys():
                one, other = self.edges[p].get(symbol), self.edges[q].get(symbol)
                if self.differ(one[0] if one else 0, n, other[0] if other else 0, m):
                    return False
                if one and other:
                    waiting.append((one[1], other[1]))
        return True

    def fold(self, p: int, q: int) -> None:
        """Add the tree below ``q`` to ``p``."""
        waiting = [(p, q)]
        while waiting:
            p, q = waiting.pop()
            self.visits[p] += self.visits[q]
            self.ends[p] += self.ends[q]
            for symbol, (times, after) in self.edges[q].items():
                if symbol in self.edges[p]:
                    self.edges[p][symbol][0] += times
                    waiting.append((self.edges[p][symbol][1], after))
                else:
                    self.edges[p][symbol] = [times, after]

    def merge_states(self) -> None:
        """Merge each state next to the kept ones into the first compatible one, or keep it."""
        kept = [0]
        while True:
            edge = next((e for p in kept for e in self.edges[p].values() if e[1] not in kept), None)
            if edge is None:
                break
            state = edge[1]
            match = next((p for p in kept if self.compatible(p, state)), None)
            if match is None:
                kept.append(state)
            else:
                edge[1] = match
                self.fold(match, state)
        self.usual = max(kept, key=self.visits.__getitem__)

    def log_likelihood(self, text: str) -> float:
        """Natural logarithm of the text's probability; unseen steps and ends count as half an example.

        After an unseen step the text goes on from the state that examples visit most.
        """
        state, total = 0, 0.0
        for symbol in text:
            times, after = self.edges[state].get(symbol, (0.5, self.usual))
            total += log(times / (self.visits[state] + 1))
            state = after
        return total + log((self.ends[state] or 0.5) / (self.visits[state] + 1))


@dataclass
class Formats:
    """The automata by kind, and how often ordinary candidates have each pair of classes."""

    automata: dict[str, Automaton]
    ordinary: Counter

    def gain(self, text: str) -> float:
        """Log-likelihood per character that the best automaton has over ordinary strings."""
        return self.gain_of_classes(classes(text))

    def gain_of_classes(self, seen: str) -> float:
        plain = sum(log((self.ordinary[a + b] + 1) / (self.ordinary[a] + 8)) for a, b in zip("^" + seen, seen + "$"))
        best = max((a.log_likelihood(seen) for a in self.automata.values()), default=float("-inf"))
        return (best - plain) / len(seen)


def pairs_of_classes(forms: Counter) -> Counter:
    """How often strings have each class, and each pair of classes; ``^`` starts a string and ``$`` ends it.

    ``forms`` tells how often each string of classes occurs.
    """
    pairs: Counter = Counter()
    for seen, times in forms.items():
        for a, b in zip("^" + seen, seen + "$"):
            pairs[a + b] += times
            pairs[a] += times
    return pairs


def learn_formats(examples: dict[str, list[str]], others: Iterable[str] | Counter) -> Formats:
    """Infer an automaton for each kind with at least ten examples; ``others`` are ordinary strings or their pairs."""
    return Formats({kind: Automaton([classes(t) for t in texts]) for kind, texts in examples.items()
                    if len(texts) >= 10}, others if isinstance(others, Counter)
                   else pairs_of_classes(Counter(map(classes, others))))


def candidates(text: str, base: list[tuple[int, int, str]]) -> list[re.Match]:
    """Strings outside the base spans, which are sorted by start, that could be credentials."""
    outside, at, covered = [], 0, 0
    for m in CANDIDATE.finditer(text):
        # Candidates follow each other, so a base span that starts before this one's end only matters by where it ends.
        while at < len(base) and base[at][0] < m.end():
            covered = max(covered, base[at][1])
            at += 1
        if covered <= m.start():
            outside.append(m)
    return outside


def survey(texts: Iterable[str | None]) -> list[tuple[str, str, bytes, int]]:
    """``(kind, value, digest, times)`` of the labelled credentials, and of all other candidates' class pairs.

    The value of a credential is its classes, and a short digest tells credentials apart: what was found in
    clear text never leaves the task. Class pairs have no kind and no digest.
    """
    labelled, others = Counter(), Counter()
    for text in texts:
        base = base_spans(text or "")
        for a, b, kind in base:
            pattern, group, _ = KINDS[kind]
            value = pattern.match(text[a:b])[group]
            if len(value) <= LONGEST:
                labelled[kind, classes(value), hashlib.sha256(value.encode()).digest()[:8]] += 1
        others.update(classes(m[0]) for m in candidates(text or "", base))
    return [(*k, n) for k, n in labelled.items()] + [("", pair, b"", n) for pair, n in pairs_of_classes(others).items()]


def draw_examples(labelled: DataFrame, examples: int) -> dict[str, list[str]]:
    """Up to ``examples`` strings of each kind, taken in turn from each format so that rare ones are among them.

    A format is which of digits, small letters, capitals and symbols a string
    has, and its length to a power of two. Within a format the order is that of
    a hash over all columns but the kind.
    """
    value = F.col("value")
    drawn = F.xxhash64(*(c for c in labelled.columns if c != "kind"))
    form = [value.rlike(c) for c in ("[0-9]", "[a-z]", "[A-Z]", "[^0-9A-Za-z]")] + [F.length(F.bin(F.length(value)))]
    turn = F.row_number().over(Window.partitionBy("kind", *form).orderBy(drawn, "value"))
    turns = cut_lineage(labelled.withColumn("turn", turn).where(F.col("turn") <= examples))
    return {kind: [r.value for r in turns.where(F.col("kind") == kind)
                   .orderBy("turn", drawn, "value").limit(examples).collect()] for kind in KINDS}


def find_credentials(docs: DataFrame, examples: int = EXAMPLES, gain: float = GAIN) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base_sha256, spans)`` per row of ``docs``, over whole texts.

    ``spans`` joins ``kind:start:end`` of all credentials by commas, in code
    points with the end excluded, ordered by start and kind; ``base_sha256``
    is the hash of those that the fixed patterns found. Strings that only a
    learnt format found have kind ``format``. Each automaton learns from at most
    ``examples`` strings of up to 512 characters, picked by their format and hash.

    Missing and empty texts have no spans. Repeated rows are scanned each, and
    an empty table gives no rows.
    """
    ship_code(docs.sparkSession)

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(survey(batch["text"]), columns=["kind", "value", "digest", "times"])

    # Small rows: texts are left behind, only the forms of labelled strings and counts go on.
    found = cut_lineage(docs.select("text").mapInPandas(look, "kind string, value string, digest binary, times long")
                        .groupBy("kind", "value", "digest").agg(F.sum("times").alias("times")))
    some = draw_examples(found.where("kind != ''").select("kind", "value", "digest"), examples)
    # One row per pair of classes, under a hundred.
    pairs = Counter({r.value: r.times for r in found.where("kind = ''").collect()})
    formats = learn_formats(some, pairs)

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # The gain depends on the classes only, which many strings share.
        known_gain = lru_cache(1 << 16)(formats.gain_of_classes)

        def fits(seen: str) -> bool:
            return (known_gain if len(seen) <= LONGEST else formats.gain_of_classes)(seen) >= gain

        for texts in batches:
            rows = []
            for text in texts:
                base = base_spans(text or "")
                spans = [(a, list(KINDS).index(kind), f"{kind}:{a}:{b}") for a, b, kind in base]
                digest = hashlib.sha256(",".join(t for _, _, t in sorted(spans)).encode()).hexdigest()
                kinds = Counter(kind for _, _, kind in base)
                spans += [(m.start(), len(KINDS), f"{LEARNT}:{m.start()}:{m.end()}")
                          for m in candidates(text or "", base) if fits(classes(m[0]))]
                rows.append((kinds["assign"], kinds["access"], kinds["hex"], digest,
                             ",".join(t for _, _, t in sorted(spans))))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", judge("text").alias("judged")).select("doc_id", "judged.*")
