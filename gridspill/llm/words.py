"""Cut texts into words that byte-level tokenizers treat independently.

A byte-level tokenizer never merges across the start of a word, and a space
followed by a visible character always starts one. So the tokens of a text are
those of its words, each with the space before it, and words seen before need
no second encoding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable

# How byte-level tokenizers split text before merging.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words remembered by each Python worker before it starts afresh.
MEMORY_WORDS = 600_000
# Longer words, such as embedded images, are encoded each time they occur.
LONGEST_WORD = 128


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_rules(path: str) -> str:
    """The text of a tokenizer file; the driver sends it to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def words_are_independent(rules: dict) -> bool:
    """Whether the tokenizer splits as byte-level tokenizers do and changes no text first."""
    pre = rules.get("pre_tokenizer") or {}
    plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"]) and " " not in t["content"]
                for t in rules.get("added_tokens", []))
    return (plain and rules.get("normalizer") is None and rules.get("post_processor") is None
            and pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space")
            and pre.get("use_regex", True))


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


def cut(text: str) -> list[str]:
    """``text`` cut before each space that a visible character follows; that space is left out."""
    parts = text.split(" ")
    words = parts[:1]
    for part in parts[1:]:
        if not part or part[0].isspace():
            words[-1] += " " + part
        else:
            words.append(part)
    return words


class WordMemory:
    """Remembers what ``encode`` gives for each word: a list of values for a list of words."""

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = MEMORY_WORDS):
        self.encode, self.limit = encode, limit
        self.spaced: dict[str, object] = {}

    def values(self, texts: list[str]) -> list[list]:
        """For each text, the value of each of its words."""
        split, firsts, fresh = [], [], set()
        if len(self.spaced) > self.limit:
            self.spaced.clear()
        for text in texts:
            words = text.split(" ")
            firsts.append(words[0])
            new = set(words[1:]).difference(self.spaced)
            if any(not w or w[0].isspace() for w in new):
                words = cut(text)
                firsts[-1] = words[0]
                new = set(words[1:]).difference(self.spaced)
            fresh |= new
            split.append(words[1:])
        fresh = list(fresh)
        self.spaced.update(zip(fresh, self.encode([" " + w for w in fresh]), strict=True))
        get = self.spaced.__getitem__
        found = [[first, *map(get, words)]
                 for first, words in zip(self.encode(firsts), split, strict=True)]
        for word in fresh:
            if len(word) > LONGEST_WORD:
                del self.spaced[word]
        return found


class UnusualSpace(Exception):
    """A space that starts no word."""


class WordIds(dict):
    """The encoded ids of each word met so far; ``encode`` is asked once per word."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = MEMORY_WORDS):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise UnusualSpace
        ids = self.encode(" " + word)
        if len(word) <= LONGEST_WORD:
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if len(self) > self.limit:
            self.clear()
        first, *words = text.split(" ")
        try:
            return self.encode(first) + b"".join(map(self.__getitem__, words))
        except UnusualSpace:
            first, *words = cut(text)
            return self.encode(first) + b"".join(map(self.__getitem__, words))


def parse(rules: str) -> dict:
    return json.loads(rules)
