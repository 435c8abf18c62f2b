"""Count tokens by merging the words of many texts at once in numpy.

The words of a batch of texts, each as its byte tokens, lie end to end in one
array. In every round each word finds its pair of neighbours with the lowest
merge rank and joins all its occurrences, for all words simultaneously. When no
word has a known pair left, the surviving symbols are the tokens.

A very long word needs thousands of rounds. Its pairs are therefore kept by
rank, so that a round only touches the symbols it joins and their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from gridspill.llm.shipping import ship_code
from gridspill.llm.words import (PRE_TOKEN, WordMemory, byte_symbols, default_tokenizer, parse,
                                 read_rules, words_are_independent)

MAX_TOKENS = 1024
NO_RANK = np.iinfo(np.int64).max
# Bytes merged at a time.
BATCH_BYTES = 1 << 20
# Words of more bytes are merged one by one.
LONG_WORD = 2048


class Merger:
    """The merge rules of a byte-level tokenizer as sorted arrays."""

    def __init__(self, rules: dict):
        vocab, merges = rules["model"]["vocab"], rules["model"]["merges"]
        self.of_byte = np.array([vocab[s] for s in byte_symbols()], np.int64)
        self.size = max(vocab.values()) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        joined = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.joined = keys[order], order, joined
        self.split = regex.compile(PRE_TOKEN)
        special = [regex.escape(t["content"]) for t in rules.get("added_tokens", [])]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK)

    def survivors(self, words: list[bytes]) -> np.ndarray:
        """How many symbols each non-empty word keeps."""
        counts = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), counts)
        while len(symbols) > 1:
            rank = np.full(len(symbols), NO_RANK)
            together = owner[:-1] == owner[1:]
            rank[:-1][together] = self.pair_ranks(symbols[:-1][together], symbols[1:][together])
            starts = np.flatnonzero(np.concatenate(([True], ~together)))
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            active = lowest != NO_RANK
            if not active.any():
                break
            symbols, owner, rank = symbols[active], owner[active], rank[active]
            first = rank == lowest[active]
            # In a run such as "aaa" every second pair is free to join.
            place = np.arange(len(first))
            run = np.maximum.accumulate(np.where(first, -1, place))
            first &= (place - run) % 2 == 1
            at = np.flatnonzero(first)
            symbols[at] = self.joined[rank[at]]
            counts -= np.bincount(owner[at], minlength=len(counts))
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            symbols, owner = symbols[stays], owner[stays]
        return counts

    def survivors_of_long(self, word: bytes) -> int:
        """How many symbols one very long word keeps."""
        n = len(word)
        # The last place stands for the end on either side and pairs with nothing.
        symbols = np.append(self.of_byte[np.frombuffer(word, np.uint8)], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[n], before[0] = n, n
        waiting: dict[int, list[np.ndarray]] = {}

        def ranks_at(places: np.ndarray) -> np.ndarray:
            left, right = symbols[places], symbols[after[places]]
            return np.where((left < 0) | (right < 0), NO_RANK, self.pair_ranks(left, right))

        def by_rank(places: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
            ranks = ranks_at(places)
            places, ranks = places[ranks != NO_RANK], ranks[ranks != NO_RANK]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1))
            return zip(ranks[cuts].tolist(), np.split(places, cuts[1:]) if len(cuts) else [])

        for rank, places in by_rank(np.arange(n)):
            waiting[rank] = [places]
        lowest = list(waiting)
        heapify(lowest)
        while lowest:
            rank = heappop(lowest)
            places = np.unique(np.concatenate(waiting.pop(rank)))
            places = places[ranks_at(places) == rank]  # the others were joined otherwise since
            if not len(places):
                continue
            # In a run such as "aaa" every second pair is free to join.
            index = np.arange(len(places))
            starts = np.append(True, after[places[:-1]] != places[1:])
            places = places[(index - np.maximum.accumulate(np.where(starts, index, 0))) % 2 == 0]
            gone = after[places]
            symbols[places] = self.joined[rank]
            symbols[gone] = -1
            after[places] = after[gone]
            before[after[places]] = places
            n -= len(places)
            for other, found in by_rank(np.unique(np.concatenate([places, before[places]]))):
                if other not in waiting:
                    waiting[other] = []
                    heappush(lowest, other)
                waiting[other].append(found)
        return n

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token inside a text counts as one."""
        totals, numbers, owners, words = np.zeros(len(texts), np.int64), {}, [], []
        for k, text in enumerate(texts):
            spans = [text]
            if self.special and self.special.search(text):
                spans = self.special.split(text)
                totals[k] += len(spans) - 1
            for span in spans:
                for word in self.split.findall(span):
                    owners.append(k)
                    words.append(numbers.setdefault(word, len(numbers)))
        if words:
            totals += np.bincount(owners, self.distinct(list(numbers))[words], len(texts)).astype(np.int64)
        return totals.tolist()

    def distinct(self, words: list[str]) -> np.ndarray:
        """Symbols kept by each of ``words``, some bytes at a time."""
        data = [w.encode("utf-8") for w in words]
        long = {k: self.survivors_of_long(w) for k, w in enumerate(data) if len(w) > LONG_WORD}
        if long:
            kept = np.zeros(len(data), np.int64)
            kept[list(long)] = list(long.values())
            short = [k for k in range(len(data)) if k not in long]
            if short:
                kept[short] = self.distinct([words[k] for k in short])
            return kept
        ends = np.cumsum(np.fromiter(map(len, data), np.int64, len(data)))
        cuts = np.searchsorted(ends, np.arange(BATCH_BYTES, ends[-1], BATCH_BYTES))
        edges = np.unique([0, *cuts, len(data)])
        return np.concatenate([self.survivors(data[a:b]) for a, b in zip(edges[:-1], edges[1:])])


_counters: dict[int, WordMemory] = {}


def word_counter(rules: str) -> WordMemory:
    key = hash(rules)
    if key not in _counters:
        _counters[key] = WordMemory(Merger(parse(rules)).count)
    return _counters[key]


def count_tokens(docs: DataFrame, tokenizer: str | None = None,
                 max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` per row of ``docs``, over whole texts.

    ``tokenizer`` is a byte-level tokenizer's JSON file (default: the one in
    ``TOKENIZER_DIR``); others are refused. No begin or end tokens are added.
    ``over_limit`` tells whether a text has more than ``max_tokens`` tokens.

    A missing text counts as empty: no bytes, no tokens. Repeated rows are
    counted each, and an empty table gives no rows.
    """
    rules = read_rules(tokenizer or default_tokenizer())
    if not words_are_independent(parse(rules)):
        raise ValueError("token counts need a byte-level tokenizer without a normalizer")
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(rules)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_counter(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            tokens = [n for at in range(0, len(texts), 1024)
                      for n in map(sum, memory.values(texts[at:at + 1024]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.encode("utf-8")) for t in texts], pa.int64()),
                 pa.array(tokens, pa.int64()),
                 pa.array([n > max_tokens for n in tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
