"""Metric classification of monitoring items by name.

An item's class comes from keywords found in its name, ignoring letter case.
Keywords are plain substrings, so ``ram`` also matches "Running programs";
that is the documented behaviour and is kept. When a name holds keywords of
several classes, disk wins over memory and memory over cpu.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class keywords, checked in this order: the first class with a matching
# keyword names the item.
DEFAULT_CLASS_KEYWORDS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("disk", ("disk", "fs")),
    ("memory", ("memory", "ram", "available")),
    ("cpu", ("cpu", "processor")),
)

METRIC_CLASSES = tuple(name for name, _ in DEFAULT_CLASS_KEYWORDS)


def metric_class(name: Column | str,
                 keywords: Sequence[tuple[str, Sequence[str]]] | Mapping[str, Sequence[str]]
                 = DEFAULT_CLASS_KEYWORDS) -> Column:
    """Class of an item name: ``disk``, ``memory``, ``cpu`` or NULL."""
    pairs = list(keywords.items()) if isinstance(keywords, Mapping) else list(keywords)
    lowered = F.lower(F.col(name) if isinstance(name, str) else name)
    expr = None
    for cls, words in pairs:
        hit = None
        for word in words:
            term = lowered.contains(word.lower())
            hit = term if hit is None else (hit | term)
        expr = F.when(hit, F.lit(cls)) if expr is None else expr.when(hit, F.lit(cls))
    return expr.otherwise(F.lit(None).cast("string"))


def name_mentions(name: Column | str, pattern: str) -> Column:
    """Case-insensitive substring test, as SQL ``ILIKE '%pattern%'``."""
    col = F.col(name) if isinstance(name, str) else name
    return F.lower(col).contains(pattern.lower())
