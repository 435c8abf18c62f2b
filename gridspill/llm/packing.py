"""Pack tokenised documents into training sequences of a fixed length.

A document is cut into full windows and one tail. Tails are combined so that
they fill windows exactly: the combinations of two and three tail lengths that
add up to a window are listed, non-negative least squares finds how often to
use each so that together they use up the histogram of tail lengths, and the
rounded counts are filled with real tails. What is left over is poured into
windows one after another, longest first, and cut where a window ends.

Each task packs its own partition, some thousand documents at a time, so
nothing is shuffled and memory is bounded. Only the last few tokens of a
partition fill no window. They are cut into sequences whose lengths are powers
of two, which need no padding.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gridspill.llm.shipping import ship_code
from gridspill.llm.words import (PRE_TOKEN, WordIds, byte_symbols, default_tokenizer, parse,
                                 read_rules, words_are_independent)

WINDOW = 1024
END_ID = 0
# Tails that one histogram covers: enough for nearly exact fills, a few MB of ids.
TAILS = 16_384
# Length combinations given to the solver, those with the most tails first.
COMBINATIONS = 4096
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")

_encoders: dict[int, object] = {}


def word_encoder(rules: dict):
    """The tokenizer's rules in tiktoken, which encodes single words several times faster.

    Its ids are the same where ids follow the order of the merges, as they do in
    byte-level vocabularies; otherwise there is no such encoder.
    """
    vocab, merges = rules["model"]["vocab"], rules["model"]["merges"]
    made = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in merges]
    if not words_are_independent(rules) or any(a >= b for a, b in zip(made, made[1:])):
        return None
    import tiktoken

    byte = {symbol: b for b, symbol in enumerate(byte_symbols())}
    special = {t["content"]: t["id"] for t in rules.get("added_tokens", [])}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocab.items() if token not in special}
    library = tiktoken.Encoding("rules", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=special)

    has_special = re.compile("|".join(map(re.escape, special)) or r"(?!)").search

    def encode(word: str) -> bytes:
        if has_special(word):
            return array("I", library.encode(word, allowed_special="all")).tobytes()
        return array("I", library.encode_ordinary(word)).tobytes()

    return encode


def id_encoder(rules: str):
    """A function from texts to their ids, as little-endian unsigned 32-bit integers in bytes.

    The ids are those that the tokenizers library gives.
    """
    key = hash(rules)
    if key not in _encoders:
        by_word = word_encoder(parse(rules))
        if by_word:
            memory = WordIds(by_word)
            _encoders[key] = lambda texts: list(map(memory.of_text, texts))
        else:
            from tokenizers import Tokenizer

            library = Tokenizer.from_str(rules)
            _encoders[key] = lambda texts: [
                array("I", e.ids).tobytes()
                for e in library.encode_batch_fast(texts, add_special_tokens=False)]
    return _encoders[key]


def fillings(supply: np.ndarray, window: int, limit: int = COMBINATIONS) -> np.ndarray:
    """Two or three present lengths that add up to ``window``, as rows padded with zero.

    ``supply[n]`` is the number of tails of length ``n``. Rows with the most
    tails to draw on come first; at most ``limit`` rows are returned.
    """
    present = np.flatnonzero(supply)
    a, b = (x.ravel() for x in np.meshgrid(present, present, indexing="ij"))
    c = window - a - b
    fits = (a <= b) & (c >= 0) & ((c == 0) | (c >= b))
    a, b, c = a[fits], b[fits], c[fits]
    fits = (c == 0) | (supply[c] > 0)
    rows = np.stack([a[fits], b[fits], c[fits]], axis=1)
    least = np.where(rows > 0, supply[rows], supply.max(initial=0)).min(axis=1)
    order = np.lexsort((-least, rows[:, 2] > 0))
    return rows[order[:limit]]


def repeat_counts(rows: np.ndarray, supply: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares: how often to use each row so that ``supply`` is used up.

    Accelerated projected gradient on ``|A x - supply|^2``, where column j of A
    counts the lengths in row j.
    """
    size, used = len(supply), rows > 0
    which = np.repeat(np.arange(len(rows)), used.sum(axis=1))
    lengths = rows[used]
    columns = np.bincount(lengths, minlength=size)
    step = 1.0 / max(1, 3 * columns.max(initial=1))  # bounds the largest eigenvalue of A'A
    x = y = np.zeros(len(rows))
    for k in range(steps):
        error = np.bincount(lengths, y[which], size) - supply
        better = np.maximum(0.0, y - step * np.bincount(which, error[lengths], len(rows)))
        y = better + k / (k + 3) * (better - x)
        x = better
    return x


class Packer:
    """Packs the documents of one partition; yields pieces ``(doc, start, ids, total, sequence, offset)``."""

    def __init__(self, partition: int, window: int = WINDOW, tails: int = TAILS):
        self.window, self.limit = window, tails
        self.sequence = partition << 33
        self.tails: list[tuple] = []

    def whole(self) -> int:
        self.sequence += 1
        return self.sequence - 1

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        total, window = len(ids), self.window
        for start in range(0, total - window + 1, window):
            yield doc_id, start, ids[start:start + window], total, self.whole(), 0
        if total % window:
            self.tails.append((doc_id, total - total % window, ids[total - total % window:], total))
        if len(self.tails) >= self.limit:
            yield from self.pack()

    def pack(self, last: bool = False) -> Iterator[tuple]:
        """Fill windows with the waiting tails; unless ``last``, what fills none waits on."""
        supply = np.bincount([len(t[2]) for t in self.tails], minlength=self.window + 1)
        by_length: dict[int, list] = {}
        for tail in self.tails:
            by_length.setdefault(len(tail[2]), []).append(tail)
        rows = fillings(supply, self.window)
        wanted = np.rint(repeat_counts(rows, supply)).astype(int)
        for j in np.argsort(-wanted, kind="stable"):
            lengths = [n for n in rows[j].tolist() if n]
            for _ in range(wanted[j]):
                if any(len(by_length[n]) < lengths.count(n) for n in lengths):
                    break
                sequence, offset = self.whole(), 0
                for n in lengths:
                    yield *by_length[n].pop(), sequence, offset
                    offset += n
        rest = [t for n in sorted(by_length, reverse=True) for t in by_length[n]]
        yield from self.pour(rest, last)

    def pour(self, rest: list[tuple], last: bool) -> Iterator[tuple]:
        """Put tails end to end and cut at the window's end; the remainder waits or ends the partition."""
        left = sum(len(t[2]) for t in rest)
        self.tails, room, offset = [], 0, 0
        for doc_id, start, ids, total in rest:
            while len(ids):
                if not room:
                    if left < self.window and not last:
                        self.tails.append((doc_id, start, ids, total))
                        left -= len(ids)
                        break
                    room = self.window if left >= self.window else 1 << (left.bit_length() - 1)
                    sequence, offset = self.whole(), 0
                piece, ids = ids[:room], ids[room:]
                yield doc_id, start, piece, total, sequence, offset
                start, offset = start + len(piece), offset + len(piece)
                room, left = room - len(piece), left - len(piece)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW,
                   end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents, each placed in a sequence of at most ``window`` tokens.

    ``tokenizer`` is a JSON file of the tokenizers library (default: the one in
    ``TOKENIZER_DIR``). ``end_id`` follows each document. Returns ``doc_id,
    start, length, doc_tokens, sequence_id, offset, ids``: ``ids`` holds the
    piece's token ids as little-endian unsigned 32-bit integers. Each token
    lies in exactly one piece, and a sequence has no gaps. A sequence is full,
    or its length is a power of two.

    A missing text counts as empty and gives its end token. Repeated rows are
    packed as separate documents. An empty table gives no pieces.
    """
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_rules(tokenizer or default_tokenizer()))
    names = [field.split()[0] for field in PIECES.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = id_encoder(shared.value), Packer(TaskContext.get().partitionId(), window)
        end = np.array([end_id], "<u4").tobytes()

        def rows(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            held: list[tuple] = []
            for doc_id, start, ids, total, sequence, offset in pieces:
                held.append((doc_id, start, len(ids), total, sequence, offset, ids.tobytes()))
                if len(held) == 4096:
                    yield table(held)
                    held = []
            if held:
                yield table(held)

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for at in range(0, len(ids), 256):
                    found = encode([t or "" for t in texts[at:at + 256]])
                    for doc_id, tokens in zip(ids[at:at + 256], found, strict=True):
                        yield from packer.add(doc_id, np.frombuffer(tokens + end, "<u4"))
            yield from packer.pack(last=True)

        yield from rows(pieces())

    kinds = [pa.int64()] * 6 + [pa.binary()]

    def table(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*held), kinds, strict=True)], names)

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(pack, PIECES)
