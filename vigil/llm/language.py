"""Language identification with a Bloom filter for every language, bit-sliced into one table.

Each table entry is a bitmask with one bit a language, in as many words as it
takes. An n-gram looks up a
few entries and combines them by AND, which gives every language that contains
it at once. A text's n-grams are counted per language; the share that a filter
of that fill would report by chance is taken off, and the language with the
largest share left wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.wordhash import mixed, text_slices

UNKNOWN = "und"
_BITS = 21
_GRAMS = (2, 3, 4, 5)
_SLICE = 1 << 18

# Bytes as n-grams see them: ASCII letters in lower case, letters beyond ASCII as they are, all else a blank.
_FOLDED = np.full(256, 32, dtype=np.uint64)
_FOLDED[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLDED[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLDED[128:] = np.arange(128, 256)


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash and text number of every byte n-gram that holds no blank except at its start."""
    folded = _FOLDED[data]
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    code, joined = folded.copy(), np.ones(len(data), dtype=bool)
    for n in range(2, max(_GRAMS) + 1):
        if len(data) < n:
            return
        code = (code[:-1] << np.uint64(8)) | folded[n - 1:]
        joined = joined[:-1] & (folded[n - 1:] != 32) & (text[n - 1:] == text[:len(text) - n + 1])
        if n in _GRAMS:
            yield mixed(code[joined] + (np.uint64(n) << np.uint64(56))), text[:len(joined)][joined]


def _entries(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << _BITS) - 1)
    return (hashes & mask).astype(np.int64), (hashes >> np.uint64(32) & mask).astype(np.int64)


@dataclass
class LanguageFilters:
    """``masks[l // 32, i]`` has bit l % 32 set if entry i of language l's filter is; ``chance`` is each filter's false-positive rate."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text and language, the share of n-grams that the language contains, less those found by chance."""
        texts, n = len(offsets) - 1, len(self.languages)
        total, found = np.zeros(texts), np.zeros((texts, n))
        for hashes, text in _ngrams(data, offsets):
            a, b = _entries(hashes)
            total += np.bincount(text, minlength=texts)
            for word, masks in enumerate(self.masks):
                held = masks[a] & masks[b]
                for bit in range(min(32, n - 32 * word)):
                    found[:, 32 * word + bit] += np.bincount(text[(held >> np.uint32(bit) & np.uint32(1)).astype(bool)], minlength=texts)
        share = found / np.maximum(total, 1)[:, None]
        return np.clip((share - self.chance) / (1 - self.chance), 0, 1)


def fit_languages(docs: DataFrame, per_language: int = 2000) -> LanguageFilters:
    """Learn filters from text and lang of ``docs``.

    Reads at most ``per_language`` different texts of each language, chosen by a hash of
    the text, so that copies of one text do not crowd out the others. An n-gram belongs to a language if at least one in a hundred of its texts has
    it, or two texts where there are fewer, so that foreign words in a few texts
    do not count. Rows without text or lang are left out.
    """
    labelled = docs.where("text is not null and lang is not null").select("lang", "text")
    order = Window.partitionBy("lang").orderBy("h", "text")
    # A hash threshold keeps the ranked rows few even where one language has most of the corpus.
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("n")).collect()}
    languages = sorted(counts)
    shares = {x: (2.0 * per_language + 100) / n for x, n in counts.items() if n > 2 * per_language + 100}
    share = F.lit(1.0)
    if shares:
        share = F.coalesce(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")], share)
    drawn = (labelled.withColumn("h", F.xxhash64("text"))
             .where(F.pmod("h", F.lit(1 << 30)) < share * (1 << 30)).dropDuplicates(["lang", "h"])
             .withColumn("r", F.row_number().over(order)).where(F.col("r") <= per_language))
    number = {x: i for i, x in enumerate(languages)}
    size = 1 << _BITS

    def learn(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(size, dtype=np.int32), 0
        for batch, data, offsets in text_slices(batches, "text", _SLICE):
            texts += batch.num_rows
            for hashes, text in _ngrams(data, offsets):
                pairs = np.unique(hashes >> np.uint64(64 - _BITS) | text.astype(np.uint64) << np.uint64(_BITS))
                seen += np.bincount((pairs & np.uint64(size - 1)).astype(np.int64), minlength=size).astype(np.int32)
        often = seen >= max(2 if texts > 10 else 1, texts // 100)
        yield pa.RecordBatch.from_pydict({"lang": [key[0].as_py()], "often": [np.packbits(often).tobytes()]})

    def insert(frequent: dict[str, bytes]):
        def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            often = np.unpackbits(np.frombuffer(frequent[key[0].as_py()], np.uint8)).astype(bool)
            bits = np.zeros(size, dtype=bool)
            for _, data, offsets in text_slices(batches, "text", _SLICE):
                for hashes, _ in _ngrams(data, offsets):
                    for entries in _entries(hashes[often[(hashes >> np.uint64(64 - _BITS)).astype(np.int64)]]):
                        bits[entries] = True
            yield pa.RecordBatch.from_pydict({"lang": [key[0].as_py()], "bits": [np.packbits(bits).tobytes()]})

        return run

    frequent = {r["lang"]: bytes(r["often"]) for r in drawn.select("lang", "text").groupBy(
        "lang").applyInArrow(learn, "lang string, often binary").toLocalIterator()}
    masks, chance = np.zeros((-(-len(languages) // 32), size), dtype=np.uint32), np.zeros(len(languages))
    for r in drawn.select("lang", "text").groupBy("lang").applyInArrow(insert(frequent), "lang string, bits binary").toLocalIterator():
        bits = np.unpackbits(np.frombuffer(r["bits"], np.uint8)).astype(bool)
        masks[number[r["lang"]] // 32, bits] |= np.uint32(1 << number[r["lang"]] % 32)
        chance[number[r["lang"]]] = bits.mean() ** 2
    return LanguageFilters(languages, masks, chance)


def predicted_language(filters, text: str | Column) -> Column:
    """Language and score of each text by broadcast ``filters``: a struct of lang and score (0 to 1).

    The language is ``und`` with score 0 if the text is null or has no letter.
    """
    def predict(texts: pa.Array) -> pa.Array:
        model: LanguageFilters = filters.value
        langs, scores = [], []
        for batch, data, offsets in text_slices([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", _SLICE):
            shares = model.shares(data, offsets) if model.languages else np.zeros((batch.num_rows, 1))
            lettered = np.diff(np.r_[0, np.cumsum(_FOLDED[data] != 32)][offsets]) > 0
            for share, some, own in zip(shares, lettered, batch.column("text")):
                if some and model.languages and any(c.isalpha() for c in own.as_py()):
                    langs.append(model.languages[int(share.argmax())])
                    scores.append(float(share.max()))
                else:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    # Spark would repeat a deterministic function for a filter on its result, in a second Python process.
    return F.arrow_udf(predict, "struct<lang:string,score:double>").asNondeterministic()(text)
