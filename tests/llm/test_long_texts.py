"""Very long texts, and the scan for credentials, against plain versions.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from gridspill.llm import credentials, packing, token_counts, words

PATTERNS = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
            ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]


def plain_spans(text):
    """Every match of the fixed patterns, by start, then kind."""
    found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, pattern, group, least) in
             enumerate(PATTERNS) for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least]
    return ",".join(span for _, _, span in sorted(found))


def made_up_text(draw):
    pieces = ["token=", "secret: ", "Password = '", "AKIA", "api_key=", " ", "\n", "é", "plain words ", "x.",
              "deadbeef" * 4, "0123456789abcdef" * 3, "QWERTY12345678ZX", "kX3.pQ9z_L.w7"]
    return "".join(draw.choices(pieces, k=draw.randrange(30)))


@pytest.fixture(scope="module")
def rules():
    return words.read_rules(words.default_tokenizer())


@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshrdlucmfwyp", "日本語é"])
def test_long_words_have_the_tokens_of_the_library(rules, letters):
    from tokenizers import Tokenizer

    text = "".join(random.Random(4).choices(letters, k=200_000))
    expected = Tokenizer.from_str(rules).encode(text, add_special_tokens=False).ids
    merger = token_counts.Merger(words.parse(rules))
    start = time.monotonic()
    assert merger.count([text, "short one", text[:5]])[0] == len(expected)
    assert time.monotonic() - start < 30
    assert packing.id_encoder(rules)([text])[0] == b"".join(i.to_bytes(4, "little") for i in expected)


def test_long_and_short_words_are_merged_alike(rules, monkeypatch):
    draw = random.Random(7)
    texts = ["".join(draw.choices("aabeinrst日é", k=draw.randrange(1, 80))) for _ in range(400)]
    merger = token_counts.Merger(words.parse(rules))
    expected = merger.count(texts)
    monkeypatch.setattr(token_counts, "LONG_WORD", 0)
    assert merger.count(texts) == expected


def test_long_words_are_not_remembered():
    memory = words.WordIds(lambda word: word.encode())
    assert memory.of_text("a " + "b" * 10_000 + " c") == b"a " + b"b" * 10_000 + b" c"
    assert set(memory) == {"c"}
    memory = words.WordMemory(lambda found: [len(w) for w in found])
    assert memory.values(["a " + "b" * 10_000 + " c"]) == [[1, 10_001, 2]]
    assert set(memory.spaced) == {"c"}


def test_candidates_lie_outside_all_base_spans():
    draw = random.Random(3)
    for _ in range(2000):
        text = made_up_text(draw)
        base = credentials.base_spans(text)
        expected = [m.span() for m in credentials.CANDIDATE.finditer(text)
                    if not any(a < m.end() and m.start() < b for a, b, _ in base)]
        assert [m.span() for m in credentials.candidates(text, base)] == expected


def test_a_credential_in_every_line_takes_linear_time():
    text = "\n".join(f"line-number-{i} token={hashlib.md5(str(i).encode()).hexdigest()}" for i in range(100_000))
    start = time.monotonic()
    found = credentials.survey([text])
    assert time.monotonic() - start < 30
    assert sum(times for kind, _, _, times in found if kind == "assign") == 100_000


def test_credentials_never_leave_a_task_in_clear_text():
    found = credentials.survey(["token=kX3pQ9zLw7Jd and more-ordinary-strings", None, ""])
    assert [(kind, form) for kind, form, _, _ in found if kind] == [("assign", "zZ0zZ0zZz0Za")]
    assert not any("kX3pQ9" in form for _, form, _, _ in found)


def test_base_spans_of_odd_rows(spark):
    draw = random.Random(9)
    rows = [(i, made_up_text(draw), "x", 1) for i in range(300)] + [(300, None, "y", 2), (301, "", None, None), (None, "a", "", 3)]
    rows += [rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, n_hex int")
    found = credentials.find_credentials(docs).collect()
    assert len(found) == len(rows)
    texts = {row[0]: row[1] for row in rows}
    for r in found:
        base = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert ",".join(s for s in r.spans.split(",") if s and not s.startswith("format:")) == base
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(base.count(f"{kind}:") for kind, *_ in PATTERNS)
