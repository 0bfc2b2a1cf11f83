"""Token ids of text columns from a ``tokenizers`` file, each distinct word encoded once."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CACHED_WORDS = 250_000
# Letters that no tokenizer splits or composes, and that have one lower case each.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"


class WordTokenizer:
    """Encodes whole texts with a tokenizer that drops white space and never joins words.

    Such a tokenizer gives a text the ids of its words one after the other, so
    every distinct word of a batch is encoded once and remembered; the memory
    is emptied when it holds 250,000 words.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        if any(self._tokenizer.encode(a).ids != self._tokenizer.encode(b).ids for a, b in (("É Ab,", "é ab ,"), (" a\n b", "a b"))):
            raise ValueError(f"{path} tells upper from lower case, or keeps white space or punctuation with words")
        # The model itself takes words in the letters that stand for their bytes.
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._written = {ord(c): "".join(part for part, _ in split(c)) for c in map(chr, range(0xDF, 0x100)) if c != "÷"}
        self._clear()

    def _clear(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._ends = np.zeros(1, dtype=np.int64)

    def _add(self, words: list[str]) -> None:
        if not words:
            return
        plain, simple = self._tokenizer.model.tokenize, re.compile("[a-zß-öø-ÿ]+").fullmatch
        written = self._written
        found = [[t.id for t in plain(w if w.isascii() else w.translate(written))] if simple(w)
                 else self._tokenizer.encode(w, add_special_tokens=False).ids for w in words]
        ends = self._ends[-1] + np.cumsum([len(x) for x in found])
        if ends[-1] > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(max(len(self._ids), int(ends[-1])), np.uint32)])
        self._ids[self._ends[-1]:ends[-1]] = np.fromiter((i for x in found for i in x), np.uint32)
        self._known.update(zip(words, range(len(self._ends) - 1, len(self._ends) - 1 + len(words))))
        self._ends = np.concatenate([self._ends, ends])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin; null counts as empty."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        coded = split.flatten().dictionary_encode()
        # Lower case and a final stop or comma make most of the words that occur once.
        words = coded.dictionary
        simple = pc.or_(pc.string_is_ascii(words), pc.match_substring_regex(words, f"^{_LETTERS}[.,]?$"))
        words = pc.if_else(simple, pc.utf8_lower(words), words)
        ended = pc.match_substring_regex(words, f"^{_LETTERS}[.,]$")
        stems = pc.if_else(ended, pc.utf8_slice_codeunits(words, 0, -1), words).dictionary_encode()
        if len(self._known) > _CACHED_WORDS:
            self._clear()
        own = stems.dictionary.to_pylist()
        self._add([w for w in {".": 0, ",": 0} | dict.fromkeys(own) if w not in self._known])
        known = self._known
        stem = np.fromiter(map(known.__getitem__, own), np.int64, len(own))[stems.indices.to_numpy()]
        tail = np.where(pc.ends_with(words, ".").to_numpy(zero_copy_only=False), known["."], known[","])
        tail[~ended.to_numpy(zero_copy_only=False)] = -1
        used = coded.indices.to_numpy()
        parts = np.stack([stem[used], tail[used]], axis=1).ravel()
        first = np.asarray(split.offsets, dtype=np.int64) * 2
        real = parts >= 0
        starts, sizes = self._ends[parts[real]], (self._ends[1:] - self._ends[:-1])[parts[real]]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
        before = np.r_[0, np.cumsum(real)][first - first[0]]
        return self._ids[places], np.r_[0, ends][before]


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once in each Python process."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
