"""Fill-in-the-middle training texts: cut each text in three and move its middle to the end.

Cuts count characters (code points), but texts are stored as UTF-8, where a
character takes one to four bytes. Only the characters of several bytes are
indexed, with their positions and the bytes they have beyond one; a binary search in this
short list turns any position into a byte offset, and plain text between them costs
nothing. The texts of a batch lie one after the other in one buffer, so
one index and one search serve all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.llm.wordhash import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"

_FIELDS = [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
           ("output", pa.string())]


class WideCharacters:
    """Positions of the characters of several bytes in a UTF-8 buffer, and the bytes they have beyond one."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        self.excess = np.r_[0, np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))]
        self.chars = self.bytes - self.excess[:-1]

    def to_chars(self, offsets: np.ndarray) -> np.ndarray:
        """Characters before each byte offset (which must not lie inside a character)."""
        return offsets - self.excess[np.searchsorted(self.bytes, offsets)]

    def to_bytes(self, positions: np.ndarray) -> np.ndarray:
        """Byte offset of each character position."""
        return positions + self.excess[np.searchsorted(self.chars, positions)]


def draws(key: str | Column, seed: int = 1) -> Column:
    """Four numbers below 2**32 that depend on ``key`` and ``seed`` alone, so that a repeated run cuts alike."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(text: str | Column, numbers: str | Column, percent: int = 90, suffix_first: int = 20) -> Column:
    """Each text in the form that a model learns to fill gaps from: a struct of n, form, prefix_chars, middle_chars, output.

    ``numbers`` holds four numbers a row, as :func:`draws` gives: two place the cuts, each of the
    n + 1 places being possible, one picks ``percent`` of the texts, and one those of them in which the suffix
    comes first (``suffix_first`` percent, form ``spm``, others ``psm``). The
    rest stays as it is (``plain``, without cuts), and so do empty and null texts, and
    texts that hold one of the marks themselves. Texts of any length are cut whole.
    """
    def transform(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        drawn = np.asarray(pc.list_flatten(numbers), dtype=np.int64).reshape(-1, 4)
        out, done = [], 0
        for batch, data, offsets in text_slices([pa.RecordBatch.from_arrays([texts], names=["text"])], "text"):
            own = drawn[done:done + batch.num_rows]
            done += batch.num_rows
            index = WideCharacters(data)
            starts = index.to_chars(offsets)
            n = np.diff(starts)
            cuts = np.sort(own[:, :2] % (n + 1)[:, None], axis=1)
            places = index.to_bytes(starts[:-1, None] + cuts)
            marked = pc.fill_null(pc.match_substring_regex(batch.column("text"), MARKS), False).to_numpy(zero_copy_only=False)
            plain = (n == 0) | marked | (own[:, 2] % 100 >= percent)
            spm = own[:, 3] % 100 < suffix_first
            raw, rows = data.tobytes(), []
            for a, (b, c), d, whole, turned in zip(offsets[:-1], places, offsets[1:], plain, spm):
                if whole:
                    rows.append(raw[a:d])
                elif turned:
                    rows.append(b"".join((b"<S>", raw[c:d], b"<P>", raw[a:b], b"<M>", raw[b:c])))
                else:
                    rows.append(b"".join((b"<P>", raw[a:b], b"<S>", raw[c:d], b"<M>", raw[b:c])))
            form = np.where(plain, "plain", np.where(spm, "spm", "psm"))
            out.append(pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(form.tolist(), pa.string()), pa.array(cuts[:, 0], pa.int64(), mask=plain),
                 pa.array(cuts[:, 1] - cuts[:, 0], pa.int64(), mask=plain), pa.array(rows, pa.binary()).cast(pa.string())],
                names=[name for name, _ in _FIELDS]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct(_FIELDS))

    kind = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"
    return F.arrow_udf(transform, kind)(text, numbers)


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that :func:`fill_in_middle` was given, from its output and form."""
    output, form = (F.col(x) if isinstance(x, str) else x for x in (output, form))
    part = F.split(output, MARKS, -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
