"""Exact decimal arithmetic for report figures.

Reports read each stored sample as its nearest four-decimal number and round
results to two decimals, halves away from zero. Averages of four-decimal
values often land exactly on a half, so a double average passed to ``round``
can go either way. These helpers keep sums as integers (the value times
10,000, held as ``decimal``) and do the final rounding with exact integer
division, so every group rounds the same way in Spark and in any SQL engine.

Per-row work is a cast; the sums are ordinary ``sum`` aggregates, so partial
aggregation before the shuffle still applies. Only the one-row-per-group
finish uses the formulas below.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 10_000  # four decimal places

FOUR_DECIMALS = "decimal(24,4)"
SCALED_INT = "decimal(28,0)"
BIG_INT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def four_decimals(value: Column | str) -> Column:
    """The value as its nearest four-decimal number (half away from zero).

    Null for 10**20 or more, where doubles have no decimals left; see :func:`extreme`.
    """
    return _col(value).try_cast(FOUR_DECIMALS)


def scaled(value: Column | str) -> Column:
    """The four-decimal value times 10,000, as an exact integer."""
    return (four_decimals(value) * F.lit(SCALE)).cast(SCALED_INT)


def extreme(value: Column | str) -> Column:
    """The value where :func:`four_decimals` cannot hold it, else 0."""
    return F.when(four_decimals(value).isNull() & _col(value).isNotNull(), _col(value)).otherwise(0.0)


def round2(value: Column | str) -> Column:
    """A value read as four decimals, rounded to two, halves away from zero."""
    return F.coalesce(F.round(four_decimals(value), 2).cast("double"), _col(value).cast("double"))


def exact_sum(value: Column | str) -> Column:
    """Aggregate: the sum of values as a struct of an exact part, times 10,000, and the sum of extreme values."""
    return F.struct(F.coalesce(F.sum(scaled(value)), F.lit(0)).cast(BIG_INT).alias("scaled"), F.sum(extreme(value)).alias("extreme"))


def mean_of(total: Column, count: Column) -> Column:
    """Mean of an :func:`exact_sum` as a double; it decides only where extreme values leave no exact one."""
    return (total["extreme"] + total["scaled"].cast("double") / SCALE) / count


def round2_mean(total: Column, count: Column) -> Column:
    """Mean of an :func:`exact_sum`, rounded to two decimals, halves away from zero."""
    return F.when(total["extreme"] == 0, round2_scaled(total["scaled"], count)).otherwise(F.round(mean_of(total, count), 2))


def floor_div(a: Column, b: Column) -> Column:
    """``floor(a / b)`` for non-negative exact integers ``a`` and ``b > 0``.

    ``a - a % b`` is a multiple of ``b``, so the decimal division is exact.
    """
    a = a.cast(BIG_INT)
    b = b.cast(BIG_INT)
    return ((a - a % b) / b).cast(BIG_INT)


def round2_scaled(total: Column, count: Column) -> Column:
    """``total / count / 10,000`` rounded to two decimals, halves away from zero.

    ``total`` is a sum of :func:`scaled` values and ``count`` a positive
    integer. With ``t = |total|`` the rounded hundredths are
    ``(2t + 100n) div (200n)``; the sign is applied afterwards. NULL when
    ``count`` is 0 or NULL.
    """
    t = F.abs(total).cast(BIG_INT)
    n = count.cast(BIG_INT)
    k = floor_div(t * F.lit(2) + n * F.lit(100), n * F.lit(200))
    signed = F.when(total < 0, -k).otherwise(k)
    return F.when(count > 0, signed.cast("double") / F.lit(100.0))


def round2_difference(a: Column | str, b: Column | str) -> Column:
    """``a - b`` of two values read as four decimals, rounded to two decimals."""
    return F.coalesce(F.round(four_decimals(a) - four_decimals(b), 2).cast("double"), _col(a) - _col(b))


_HALF = 10**12  # splits a scaled value into two numbers of twelve digits


def sum_of_squares(value: Column | str) -> Column:
    """Aggregate: the sum of the squares of :func:`scaled` values, for :func:`stddev_round2`.

    A square can have 48 digits, more than a decimal holds, so each value is
    split in two and the three kinds of product are summed apart.
    """
    x = F.abs(scaled(value))
    high, low = floor_div(x, F.lit(_HALF)).cast("decimal(12,0)"), (x % F.lit(_HALF)).cast("decimal(12,0)")
    return F.struct(F.sum(high * high).cast(BIG_INT).alias("high"), F.sum(high * low).cast(BIG_INT).alias("mixed"),
                    F.sum(low * low).cast(BIG_INT).alias("low"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _wide(parts: Column) -> Column:
    """An integer of any length: ``parts`` is an array that counts units of 1, 10**12, 10**24 and so on.

    A part may be as large as a decimal holds, or negative; what exceeds twelve
    digits is carried on. Three parts are added for the last carries, so two integers
    made of equally many parts compare by their reversed arrays.
    """
    def carry(done: Column, part: Column) -> Column:
        own = F.pmod(done["over"] + part, F.lit(_HALF).cast(BIG_INT)).cast(BIG_INT)
        over = ((done["over"] + part - own) / F.lit(_HALF)).cast(BIG_INT)
        return F.struct(over.alias("over"), F.concat(done["parts"], F.array(own)).alias("parts"))

    none = F.struct(_zero().alias("over"), F.array().cast(f"array<{BIG_INT}>").alias("parts"))
    return F.aggregate(F.concat(parts, F.array_repeat(_zero(), 3)), none, carry)["parts"]


def _product(a: Column, b: Column, parts: int = 6) -> Column:
    """The first parts of the product of two wide integers, not yet carried."""
    def part(k: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(0), k), _zero(), lambda total, i: (
            total + F.coalesce((F.get(a, i) * F.get(b, k - i)).cast(BIG_INT), _zero())).cast(BIG_INT))

    return F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), part)


def _zero() -> Column:
    return F.lit(0).cast(BIG_INT)


def _parts(*values: Column) -> Column:
    return F.array(*[v.cast(BIG_INT) for v in values])


def stddev_round2(count: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation rounded to two decimals, halves away from zero.

    ``total`` is the sum of ``count`` :func:`scaled` values and ``squares``
    their :func:`sum_of_squares`. The variance can have more digits than a decimal,
    so it is computed in parts of twelve digits. Below 10**10, its root as a double is
    at most one hundredth off and is set right by comparing squares; a larger
    result is as near as a double can be. A single sample has deviation 0; none has a null one.
    """
    def deviation(x: Column) -> Column:
        spread = F.zip_with(_product(x["squares"], F.array(x["n"])), _product(x["total"], x["total"]), lambda a, b: ((a - b) * 4).cast(BIG_INT))
        return _let(F.struct(_wide(spread).alias("four"), F.greatest(x["n"] * (x["n"] - 1), F.lit(1)).cast(BIG_INT).alias("pairs")), root)

    def root(x: Column) -> Column:
        """From four times (count * squares - total**2), and count * (count - 1)."""
        size = F.aggregate(F.reverse(x["four"]), F.lit(0.0), lambda s, part: s * float(_HALF) + part.cast("double"))
        near = F.round(F.sqrt(size / 4 / x["pairs"].cast("double")) / 100)

        def add(k: Column, half: Column) -> Column:
            """One more if the deviation is ``half`` + 1/2 hundredths or more."""
            odd = _wide(_parts(half * 2 + 1))
            limit = _wide(_product(_wide(_product(odd, odd, 3)), _wide(_parts(x["pairs"] * SCALE))))
            return (k + F.when((half < 0) | (F.reverse(x["four"]) >= F.reverse(limit)), 1).otherwise(0)).cast(BIG_INT)

        exact = _let(near.cast(BIG_INT), lambda k: F.aggregate(_parts(k - 1, k), (k - 1).cast(BIG_INT), add))
        return F.when(near < 1e12, exact.cast("double")).otherwise(near) / 100

    wide = F.struct(count.cast(BIG_INT).alias("n"), _wide(_parts(F.abs(total))).alias("total"),
                    _wide(_parts(squares["low"], squares["mixed"] * 2, squares["high"])).alias("squares"))
    return F.when(count == 1, 0.0).when(count > 1, _let(wide, deviation))


def shortest_text(value: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double, never in
    exponent form and with at least one digit after the point (40 -> '40.0')."""
    v = _col(value)
    text = v.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(v.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.when(text.contains("E"), plain).otherwise(text)


def order_key(clock: Column | str, ns: Column | str, tie: Column | None = None) -> Column:
    """(clock, ns[, tie]) as one exact decimal that orders the same way.

    ``clock * 10^10 + ns * 10 + tie`` with ns < 10^9 and tie in 0..9. A
    fixed-width ordering key keeps ``max``/``max_by`` in hash aggregation
    (a struct key forces a sort-based aggregate).
    """
    key = _col(clock).cast(BIG_INT) * F.lit(10_000_000_000) + _col(ns).cast(BIG_INT) * F.lit(10)
    if tie is not None:
        key = key + tie.cast(BIG_INT)
    return key.cast(BIG_INT)


def key_clock(key: Column | str) -> Column:
    """The clock of an :func:`order_key`."""
    return floor_div(_col(key), F.lit(10_000_000_000)).cast("long")


def key_ns(key: Column | str) -> Column:
    """The ns of an :func:`order_key`."""
    return floor_div(_col(key) % F.lit(10_000_000_000), F.lit(10)).cast("int")


def key_tie(key: Column | str) -> Column:
    """The tie digit of an :func:`order_key`."""
    return (_col(key) % F.lit(10)).cast("int")


def clock_item_key(clock: Column | str, itemid: Column | str, ns: Column | str) -> Column:
    """(clock, itemid, ns) as one exact decimal(38,0) that orders the same way.

    ``clock * 10^28 + itemid * 10^9 + ns`` for non-negative ids below 10^19,
    ns below 10^9 and clocks below 10^10; used like :func:`order_key`.
    """
    return (_col(clock).cast(BIG_INT) * F.lit(Decimal(10) ** 28).cast(BIG_INT)
            + _col(itemid).cast(BIG_INT) * F.lit(10**9)
            + _col(ns).cast(BIG_INT)).cast(BIG_INT)
