"""Exact rounding helpers agree with Python's decimal arithmetic, halves included."""

import math
import random
import statistics
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from vigil.functions.exact import round2, round2_scaled, scaled, shortest_text, stddev_round2, sum_of_squares


def _groups(seed=7, groups=60):
    rnd = random.Random(seed)
    rows = []
    for g in range(groups):
        n = rnd.choice([1, 2, 3, 4, 8, 40, 400])
        for _ in range(n):
            # quarters and four-decimal values make exact halves common
            v = rnd.choice([rnd.randint(0, 400) / 4, rnd.randint(0, 1_000_000) / 10_000,
                            -rnd.randint(0, 4000) / 8])
            rows.append((g, float(v)))
    return rows


def _half_up(x: Decimal, places="0.01") -> float:
    return float(x.quantize(Decimal(places), rounding=ROUND_HALF_UP))


def test_an_extreme_reading_leaves_other_hosts_alone(spark):
    df = spark.createDataFrame([("a", 1e21), ("a", 2.0), ("b", 3.0)], "host string, value double")
    got = {r.host: r.t for r in df.groupBy("host").agg(F.sum(scaled("value")).alias("t")).collect()}
    assert got == {"a": 20_000, "b": 30_000}


def test_mean_and_stddev_match_decimal(spark):
    data = _groups()
    df = spark.createDataFrame(data, "g int, value double")
    agg = (df.groupBy("g")
           .agg(F.count(F.lit(1)).alias("n"), F.sum(scaled("value")).alias("t"),
                sum_of_squares("value").alias("q"))
           .select("g", round2_scaled(F.col("t"), F.col("n")).alias("mean"),
                   stddev_round2(F.col("n"), F.col("t"), F.col("q")).alias("sd2")))
    got = {r.g: (r.mean, r.sd2) for r in agg.collect()}
    by_group = {}
    for g, v in data:
        by_group.setdefault(g, []).append(Decimal(str(v)).quantize(Decimal("0.0001"),
                                                                   rounding=ROUND_HALF_UP))
    for g, values in by_group.items():
        n = len(values)
        mean = sum(values) / n
        want_mean = float((abs(mean)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) * (
            1 if mean >= 0 else -1)
        if n == 1:
            want_sd = 0.0
        else:
            var = (sum(v * v for v in values) * n - sum(values) ** 2) / (n * (n - 1))
            # compare exactly: k is the integer with (k - 1/2)^2 <= 10^4 var < (k + 1/2)^2
            k = math.isqrt(int(var * 40000))
            k = (k + 1) // 2
            want_sd = k / 100
        assert got[g][0] == want_mean, (g, got[g], want_mean)
        assert got[g][1] == want_sd, (g, got[g], want_sd)


def test_round2_is_half_away_from_zero(spark):
    values = [0.005, 0.015, 0.025, 1.005, 2.675, -0.005, -2.675, 80.125, 12.34565]
    df = spark.createDataFrame([(v,) for v in values], "value double")
    got = [r[0] for r in df.select(round2("value")).collect()]
    want = [_half_up(Decimal(str(v)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
            if v >= 0 else -_half_up(-Decimal(str(v)).quantize(Decimal("0.0001"),
                                                                rounding=ROUND_HALF_UP))
            for v in values]
    assert got == want


def test_shortest_text(spark):
    values = [40.0, 70.0, 12.3457, 0.1, 100.0, 1e-05, 123456789.5, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "value double")
    got = [r[0] for r in df.select(shortest_text("value")).collect()]
    want = ["40.0", "70.0", "12.3457", "0.1", "100.0", "0.00001", "123456789.5", "0.0"]
    assert got == want


def test_deviation_is_exact_for_values_of_any_size(spark):
    groups = {1: [1999998.995, 2000000.0, 2000001.005], 2: [1.8446744073709552e19, 1.0, 5.0], 3: [7.0], 4: [-3e15, 3e15]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g int, value double")
    agg = df.groupBy("g").agg(F.count("*").alias("n"), F.sum(scaled("value")).alias("t"), sum_of_squares("value").alias("q"))
    got = {r.g: r.sd for r in agg.select("g", stddev_round2(F.col("n"), F.col("t"), F.col("q")).alias("sd")).collect()}
    assert got[1] == 1.01 and got[3] == 0.0
    for g in (2, 4):
        assert math.isclose(got[g], statistics.stdev(Decimal(v) for v in groups[g]), rel_tol=1e-15)
