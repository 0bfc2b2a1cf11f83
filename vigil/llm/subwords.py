"""Subword encoding with varied segmentations, and its exact inverse.

Pieces and scores come from a SentencePiece BPE model. Encoding keeps an agenda
of adjacent pairs that form a piece and merges the best first; with dropout, a
keyed hash skips some candidates, so the same word comes out in different
pieces. Any segmentation decodes to the same text.

The key of a skip is (seed, variant, word, place, pair). Every occurrence of a
word draws one of a fixed number of variants by a hash of its document's id and
its place, so results repeat exactly, and texts that are encoded together share
the variants of their words. No words are kept from one group of texts to the next.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.llm.wordhash import flat_text, mixed, text_slices

_SPACE = "▁"
_AT_ONCE = 1 << 21  # bytes of texts whose words are merged together
_IN_STEP = 8192
_LONG = 64
_NONE = _FILLER = np.iinfo(np.int32).max
_MERGED = -1
_ALL = (1 << 64) - 1
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class SubwordModel:
    """Merges with dropout over the pieces of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        unused = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(len(pieces))]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if model.is_byte(i)}
        self.raw = [b"" if unused[i] else bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(_SPACE, " ").encode()
                    for i, p in enumerate(pieces)]
        whole = {p: i for i, p in enumerate(pieces) if not unused[i] and not model.is_byte(i)}
        # Words end at a newline too, unless a piece reaches over it.
        self.ends_at_newline = not any("\n" in p for p in whole)

        # Symbols are pieces, characters that occur in pieces without being one, and behind these all others by code point.
        self.n_pieces = len(pieces)
        symbols = whole | {c: len(pieces) + i for i, c in enumerate(sorted({c for p in whole for c in p} - whole.keys()))}
        self.n_symbols = len(pieces) + len(symbols)
        self.of_char = self.n_symbols + np.arange(0x110000, dtype=np.int32)
        # A character that stands for blanks in the model is spelled in bytes, so that it survives decoding.
        chars = {" " if c == _SPACE else c: i for c, i in symbols.items() if len(c) == 1 and c != " "}
        self.of_char[[ord(c) for c in chars]] = list(chars.values())
        self.char_of = np.zeros(self.n_symbols, np.uint32)
        self.char_of[list(chars.values())] = [ord(c) for c in chars]

        self.order = np.full(len(pieces) + 1, _NONE, np.int32)
        self.order[list(whole.values())] = np.unique([-model.get_score(i) for i in whole.values()], return_inverse=True)[1]
        pairs = {symbols[p[:i]] * self.n_symbols + symbols[p[i:]]: own for p, own in whole.items()
                 for i in range(1, len(p)) if p[:i] in symbols and p[i:] in symbols}
        # A pair is at the place of its hash, or else before the next gap.
        self.unused_bits = np.uint64(62 - len(pairs).bit_length())
        places = self._place(np.array([*pairs], np.int64)).tolist()
        self.pairs = np.full((1 << 64 - int(self.unused_bits)) + len(pairs) + 1, -1, np.int64)
        self.joined = np.full(len(self.pairs), self.n_pieces, np.int32)
        for (pair, own), place in zip(pairs.items(), places):
            while self.pairs[place] >= 0:
                place += 1
            self.pairs[place], self.joined[place] = pair, own

    def _place(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * _SPREAD >> self.unused_bits).view(np.int64)

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols forms, or n_pieces."""
        pair = left * np.int64(self.n_symbols) + right
        # With a right number of n_symbols or more, the sum could be that of another pair.
        pair[right >= self.n_symbols] = -2
        place = self._place(pair)
        found = self.pairs.take(place)
        piece = self.joined.take(place)
        other = found != pair
        piece[other] = self.n_pieces
        more = np.flatnonzero(other & (found >= 0))
        pair, place = pair.ravel()[more], place.ravel()[more]
        while len(more):
            place += 1
            found = self.pairs.take(place)
            same = found == pair
            piece.ravel()[more[same]] = self.joined.take(place[same])
            going = ~same & (found >= 0)
            more, pair, place = more[going], pair[going], place[going]
        return piece

    def _costs(self, piece: np.ndarray, at: np.ndarray, key: np.ndarray, limit: int) -> np.ndarray:
        """The place of each piece in the order of merges: _NONE if there is none, or if its merge is skipped."""
        cost = self.order.take(piece)
        if limit:
            draw = mixed(key + (at * np.int64(self.n_symbols) + piece).view(np.uint64) * _SPREAD) >> np.uint64(32)
            cost[draw < np.uint64(limit)] = _NONE
        return cost

    def _merge_short(self, symbols: np.ndarray, keys: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge many words in step, each a column of ``symbols`` between fillers; gives the columns that are done.

        A row of ``cost`` is for the pairs of a row of symbols and the next one. Every
        step merges the first best pair of each word, so all lose one symbol.
        """
        words = np.arange(symbols.shape[1])
        at = np.repeat(np.arange(-1, len(symbols) - 1, dtype=np.int32)[:, None], len(words), axis=1)
        cost = np.full((len(symbols) - 1, len(words)), _NONE, np.int32)
        cost[1:-1] = self._costs(self._joined(symbols[1:-2], symbols[2:-1]), at[1:-2], keys, limit)
        while len(words):
            best = cost.min(axis=0)
            more = best < _NONE
            if not more.all():
                yield words[~more], symbols[:, ~more]
                more = np.flatnonzero(more)
                words, keys, best = words[more], keys[more], best[more]
                symbols, at, cost = (x.take(more, axis=1) for x in (symbols, at, cost))
            before = np.logical_and.accumulate(cost != best, axis=0)
            left, column = before.sum(axis=0), np.arange(len(words))
            place, joined = at[left, column], self._joined(symbols[left, column], symbols[left + 1, column])
            symbols, at = (np.where(before, x[:-1], x[1:]) for x in (symbols, at))
            cost = np.where(before[:-1], cost[:-1], cost[1:])
            symbols[left, column], at[left, column] = joined, place
            pairs = np.stack([left - 1, left])
            cost[pairs, column] = self._costs(
                self._joined(symbols[pairs, column], symbols[pairs + 1, column]), at[pairs, column], keys, limit)

    def _merge_long(self, symbols: np.ndarray, key: np.ndarray, limit: int) -> np.ndarray:
        """Final symbols of one word of any length, with a heap as its agenda."""
        n, symbols = len(symbols), symbols.copy()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        piece = self._joined(symbols[:-1], symbols[1:])
        cost = self._costs(piece, np.arange(n - 1), key, limit)
        agenda = [(int(cost[i]), int(i), int(i) + 1, int(symbols[i]), int(symbols[i + 1]), int(piece[i]))
                  for i in np.flatnonzero(cost < _NONE)]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, a, b, joined = heapq.heappop(agenda)
            if symbols[left] != a or symbols[right] != b or after[left] != right:
                continue
            symbols[left], symbols[right], after[left] = joined, _MERGED, after[right]
            if after[left] < n:
                before[after[left]] = left
            near = np.array([i for i in (before[left], left, after[left]) if 0 <= i < n])
            own = self._joined(symbols[near[:-1]], symbols[near[1:]])
            for place, i, j, a, b, joined in zip(self._costs(own, near[:-1], key, limit).tolist(), near.tolist(), near[1:].tolist(),
                                                 symbols[near].tolist(), symbols[near[1:]].tolist(), own.tolist()):
                if place < _NONE:
                    heapq.heappush(agenda, (place, i, j, a, b, joined))
        return symbols[symbols != _MERGED]

    def _merged(self, words: pa.Array, own: np.ndarray, variant: np.ndarray, seed: int, dropout: float):
        """Ids of words, each in a variant, in a row; and where those of each begin and end."""
        limit = int(dropout * (1 << 32))
        spelled = words.to_pylist()
        checksums = np.fromiter(map(zlib.crc32, spelled), np.uint64, len(spelled))
        keys = mixed(checksums[own] | variant.astype(np.uint64) << np.uint64(32)) + mixed(np.array([seed & _ALL], np.uint64))
        chars = self.of_char[np.frombuffer(b"".join(spelled).decode().encode("utf-32-le"), np.uint32)]
        sizes = pc.utf8_length(words.cast(pa.large_string())).to_numpy()
        first, sizes = (np.cumsum(sizes) - sizes)[own], sizes[own]
        order = np.argsort(sizes, kind="stable")
        short = int(np.searchsorted(sizes[order], _LONG, side="right"))
        done, found, counts = [], [], []
        for i in range(0, short, _IN_STEP):
            some = order[i:min(i + _IN_STEP, short)]
            place = np.arange(-1, sizes[some[-1]] + 1)[:, None]
            inside = (place >= 0) & (place < sizes[some])
            symbols = np.where(inside, chars.take(first[some] + place, mode="clip"), _FILLER)
            for columns, ended in self._merge_short(symbols, keys[some], limit):
                real = ended.T != _FILLER
                done.append(some[columns])
                found.append(ended.T[real])
                counts.append(real.sum(axis=1))
        for i in order[short:]:
            done.append(np.array([i]))
            found.append(self._merge_long(chars[first[i]:first[i] + sizes[i]], keys[i:i + 1], limit))
            counts.append(np.array([len(found[-1])]))
        ids, ends = self._in_bytes(np.concatenate(found), np.cumsum(np.concatenate(counts)))
        begin, end = np.empty((2, len(own)), np.int64)
        begin[np.concatenate(done)], end[np.concatenate(done)] = np.r_[0, ends[:-1]], ends
        return ids, begin, end

    def _in_bytes(self, symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spell the characters that are no pieces in bytes; ``ends`` moves along."""
        odd = symbols >= self.n_pieces
        if not odd.any():
            return symbols, ends
        char = symbols[odd]
        char = np.where(char < self.n_symbols, self.char_of.take(char, mode="clip"), char - self.n_symbols).astype(np.uint32)
        sizes = np.ones(len(symbols), np.int64)
        sizes[odd] += (char >= 0x80).astype(np.int64) + (char >= 0x800) + (char >= 0x10000)
        ids = np.repeat(symbols, sizes)
        ids[np.repeat(odd, sizes)] = [self.bytes[b] for b in char.tobytes().decode("utf-32-le").encode()]
        return ids, np.cumsum(sizes)[ends - 1]

    def encode_all(self, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, seed: int = 0, dropout: float = 0.0,
                   variants: int = 8) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts ``data[offsets[d]:offsets[d + 1]]`` in a row, and where each text's begin.

        As in SentencePiece, a blank is put before each text. An empty text has no ids.
        """
        full = np.diff(offsets) > 0
        if not full.any():
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        data = np.insert(data, offsets[:-1][full], ord(" "))
        offsets = offsets + np.r_[0, np.cumsum(full)]
        # A word starts at the first of the blanks before it.
        blank, opens = data == ord(" "), np.zeros(len(data), bool)
        opens[1:] = blank[1:] & ~blank[:-1]
        if self.ends_at_newline:
            newline = data == ord("\n")
            opens |= newline
            opens[1:] |= newline[:-1]
        opens[offsets[:-1][full]] = True
        starts = np.flatnonzero(opens)
        first = np.searchsorted(starts, offsets)
        where = pa.py_buffer(np.r_[starts, len(data)])
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, where, pa.py_buffer(data)]).dictionary_encode()

        used = words.indices.to_numpy().astype(np.int64) * variants
        if dropout:
            counts = np.diff(first)
            draws = mixed(keys.astype(np.uint64)) + mixed(np.array([seed & _ALL], np.uint64)) - first[:-1].astype(np.uint64)
            draws = mixed(np.repeat(draws, counts) + np.arange(len(starts), dtype=np.uint64))
            used += (draws % np.uint64(variants)).astype(np.int64)
        needed = np.zeros(len(words.dictionary) * variants, bool)
        needed[used] = True
        ids, begin, end = self._merged(words.dictionary, *np.divmod(np.flatnonzero(needed), variants), seed, dropout)
        used = (np.cumsum(needed) - 1)[used]
        begin, sizes = begin[used], (end - begin)[used]
        ends = np.cumsum(sizes)
        return ids[np.arange(ends[-1]) + np.repeat(begin - (ends - sizes), sizes)], np.r_[0, ends][first]

    def encode(self, text: str, key: int = 0, seed: int = 0, dropout: float = 0.0) -> list[int]:
        """Ids of one text."""
        return self.encode_all(*flat_text(pa.array([text])), np.array([key & _ALL], np.uint64), seed, dropout)[0].tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of any segmentation: its pieces in a row without the blank put before it."""
        raw = self.raw
        return b"".join([raw[i] for i in ids])[1:].decode("utf-8", "replace")


_loaded: dict[str, SubwordModel] = {}


def _model(path: str) -> SubwordModel:
    """The model of a file, loaded once in each Python process."""
    if path not in _loaded:
        _loaded[path] = SubwordModel(path)
    return _loaded[path]


def _path(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(text: str | Column, key: str | Column, model: str | None = None, seed: int = 0, dropout: float = 0.1) -> Column:
    """Ids of each text, an array of int; ``key`` (long) varies the segmentation between rows.

    ``model`` is the path of a SentencePiece BPE model, by default
    piece_bpe_32k.model in $TOKENIZER_DIR. A null text has null ids, an empty one
    none; a null key counts as 0.
    """
    path = _path(model)

    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        own, ids, sizes = _model(path), [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        rows = pa.record_batch({"text": texts, "key": pc.fill_null(keys, 0)})
        for some, data, offsets in text_slices([rows], "text", _AT_ONCE):
            found, first = own.encode_all(data, offsets, some.column("key").to_numpy(), seed, dropout)
            ids.append(found)
            sizes.append(np.diff(first))
        ends = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids), pa.int32()), mask=texts.is_null())

    # Declared so that Spark encodes once where the ids are used twice, as beside their decoded text.
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text, key)


def decoded(ids: str | Column, model: str | None = None) -> Column:
    """The text of each array of ids; null stays null."""
    path = _path(model)

    def decode(column: pa.Array) -> pa.Array:
        own = _model(path)
        return pa.array([None if not x.is_valid else own.decode(x.values.to_numpy().tolist()) for x in column], pa.string())

    return F.arrow_udf(decode, "string")(ids)
