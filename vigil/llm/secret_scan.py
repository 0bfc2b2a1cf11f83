"""Find and mask credentials in texts.

All rules are compiled into one deterministic automaton that reads every text
once, byte by byte. Where it reports the start of a match, the rule's own
expression confirms the match and gives its exact extent.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.llm.automaton import compiled, scan
from vigil.llm.wordhash import text_slices


@dataclass(frozen=True)
class Rule:
    """``seed`` is the start of a match, which the automaton looks for, as short as is still rare.

    ``pattern`` gives the extent of a match; its group ``value`` has ``least`` characters at least.
    With ``until``, a match goes on over line ends to the next match of that expression, or to the end of the text.
    """

    kind: str
    seed: str
    pattern: str
    value: int = 0
    least: int = 1
    until: str = ""


def _either_case(word: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)


_NAMES = "|".join(_either_case(x) for x in ("password", "passwd", "secret", "token", "api_?key"))
_SIGN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGN = f"({_NAMES}){_SIGN}"
# Names that go on behind "secret", as secret_access_key and secretKey do; a secretary is none.
_SECRET = _either_case("secret")
_LONGER = f"({_SECRET}[_-]|[sS]ecret[A-Z]|{_SECRET}{_either_case('key')})"

RULES = (
    Rule("assign", _ASSIGN + "[A-Za-z0-9+/_.=-]", _ASSIGN + "([A-Za-z0-9+/_.=-]+)", value=2, least=6),
    Rule("access", "AKIA[A-Z0-9]", "AKIA[A-Z0-9]+", least=20),
    Rule("hex", "[0-9a-f]{24}", "[0-9a-f]+", least=24),
    Rule("github", "gh[pousr]_[A-Za-z0-9]", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("key_block", "-----BEGIN [A-Z]", "-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----",
         until="-----END (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----"),
    # The name starts at its last "secret", so that a long run of them is read once.
    Rule("named_secret", f"{_LONGER}[A-Za-z0-9_-]*{_SIGN}[A-Za-z0-9+/_.=-]",
         f"{_LONGER}(?:(?!{_SECRET})[A-Za-z0-9_-])*{_SIGN}([A-Za-z0-9+/_.=-]+)", value=2, least=6),
)
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _characters(data: np.ndarray) -> int:
    """Number of characters that start in these bytes of UTF-8."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def secret_spans(text: str | Column, rules: tuple[Rule, ...] = RULES, with_text: bool = False) -> Column:
    """Matches in each text as an array of (kind, start, end) by start, then in the order of ``rules``.

    Positions count characters, the end is exclusive. Matches of one kind do not
    overlap; those of different kinds may. A null text has none. The time taken is in proportion
    to the text, however long it is and however many matches it holds.
    ``with_text`` gives a struct of text and spans, which ``masked`` takes.
    """
    automaton = compiled([r.seed for r in rules])
    patterns = [re.compile(r.pattern.encode()) for r in rules]
    closing = [re.compile(r.until.encode()) if r.until else None for r in rules]

    def spans(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for batch, data, offsets in text_slices([pa.RecordBatch.from_arrays([texts], names=["text"])], "text"):
            rows: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
            reached = [0] * len(rules)  # where the last match that went on over line ends stopped
            last, at, count = -1, 0, 0  # the text in hand, a place in it, and the characters before that place
            for a, b, found in scan(automaton, data, offsets):
                row = int(np.searchsorted(offsets, a, side="right")) - 1
                if row != last:
                    last, at, count = row, int(offsets[row]), 0
                at, count = a, count + _characters(data[at:a])
                piece = data[a:b].tobytes()
                before = count + np.r_[0, np.cumsum((data[a:b] & 0xC0) != 0x80)]
                for i, (rule, pattern) in enumerate(zip(rules, patterns)):
                    for m in pattern.finditer(piece) if found >> i & 1 else ():
                        if len(m[rule.value]) >= rule.least and a + m.start() >= reached[i]:
                            start, end = int(before[m.start()]), int(before[m.end()])
                            if closing[i]:
                                close = closing[i].search(data, a + m.end(), int(offsets[row + 1]))
                                reached[i] = close.end() if close else int(offsets[row + 1])
                                end += _characters(data[a + m.end():reached[i]])
                            rows[row].append((start, i, end))
            out += [[{"kind": rules[i].kind, "start": a, "end": b} for a, i, b in sorted(row)] for row in rows]
        return pa.array(out, _SPANS)

    kind = "array<struct<kind:string,start:bigint,end:bigint>>"
    if with_text:
        return F.arrow_udf(lambda texts: pa.StructArray.from_arrays([texts, spans(texts)], names=["text", "spans"]),
                           f"struct<text:string,spans:{kind}>")(text)
    return F.arrow_udf(spans, kind)(text)


def masked(text: str | Column, spans: str | Column | None = None, mask: str = "[SECRET]") -> Column:
    """``text`` with every run of overlapping spans replaced by ``mask``; other texts stay as they are.

    Without ``spans``, ``text`` is a struct of both. Given straight from ``secret_spans``, it is
    masked in the Python process that found the spans, where two columns take a second process for each task.
    """
    def cover(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for own, cuts in zip(texts, found.to_pylist()):
            if cuts:
                old, parts, at, end = own.as_py(), [], 0, 0
                for cut in cuts:
                    if cut["start"] >= end:
                        parts += [old[at:cut["start"]], mask]
                    at = end = max(end, cut["end"])
                own = pa.scalar("".join(parts) + old[at:])
            out.append(own.as_py())
        return pa.array(out, pa.string())

    if spans is None:
        return F.arrow_udf(lambda both: cover(both.field("text"), both.field("spans")), "string")(text)
    return F.when(F.size(spans) > 0, F.arrow_udf(cover, "string")(text, spans)).otherwise(F.col(text) if isinstance(text, str) else text)
