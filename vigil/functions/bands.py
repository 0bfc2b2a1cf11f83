"""Band and status rules that label samples and aggregates.

Each rule is a ``when`` chain evaluated inside Spark, so it stays in
whole-stage code generation. Bounds and labels are the documented ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Average above which a (host, class) is in alert: cpu 70, memory 80, disk 85.
CLASS_ALERT_THRESHOLDS = {"cpu": 70, "memory": 80, "disk": 85}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def class_status(metric_class: Column | str, average: Column | str,
                 thresholds: dict[str, float] = CLASS_ALERT_THRESHOLDS) -> Column:
    """'alert' when the average exceeds its class threshold, else 'ok'."""
    cls, avg = _col(metric_class), _col(average)
    over = None
    for name, limit in thresholds.items():
        term = (cls == name) & (avg > F.lit(limit))
        over = term if over is None else (over | term)
    return F.when(over, F.lit("alert")).otherwise(F.lit("ok"))


def disk_status(maximum: Column | str) -> Column:
    """Disk item status by its maximum: > 85 critical, > 70 alert, else ok."""
    m = _col(maximum)
    return (F.when(m > 85, F.lit("critical"))
            .when(m > 70, F.lit("alert"))
            .otherwise(F.lit("ok")))


def cpu_load_band(value: Column | str) -> Column:
    """Load band: > 80 critical, > 60 high, > 40 medium, > 20 low, else idle."""
    v = _col(value)
    return (F.when(v > 80, F.lit("critical"))
            .when(v > 60, F.lit("high"))
            .when(v > 40, F.lit("medium"))
            .when(v > 20, F.lit("low"))
            .otherwise(F.lit("idle")))


def cpu_health_band(value: Column | str) -> Column:
    """Health band: < 20 idle, <= 50 healthy, <= 80 attention, <= 95 critical, else saturated."""
    v = _col(value)
    return (F.when(v < 20, F.lit("idle"))
            .when(v <= 50, F.lit("healthy"))
            .when(v <= 80, F.lit("attention"))
            .when(v <= 95, F.lit("critical"))
            .otherwise(F.lit("saturated")))


def memory_free_band(free_percent: Column | str) -> Column:
    """Free memory band: > 50 healthy, >= 30 acceptable, else critical."""
    f = _col(free_percent)
    return (F.when(f > 50, F.lit("healthy"))
            .when(f >= 30, F.lit("acceptable"))
            .otherwise(F.lit("critical")))


def disk_usage_band(used_percent: Column | str) -> Column:
    """Disk used band: < 70 ok, <= 85 cleanup, else critical."""
    u = _col(used_percent)
    return (F.when(u < 70, F.lit("ok"))
            .when(u <= 85, F.lit("cleanup"))
            .otherwise(F.lit("critical")))


def trend_label(first: Column | str, last: Column | str) -> Column:
    """'rising' when last > first, 'falling' when smaller, else 'stable'."""
    a, b = _col(first), _col(last)
    return (F.when(b > a, F.lit("rising"))
            .when(b < a, F.lit("falling"))
            .otherwise(F.lit("stable")))
