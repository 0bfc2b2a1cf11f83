"""Column expressions shared by the operators."""

from vigil.functions.bands import (
    CLASS_ALERT_THRESHOLDS,
    class_status,
    cpu_health_band,
    cpu_load_band,
    disk_status,
    disk_usage_band,
    memory_free_band,
    trend_label,
)
from vigil.functions.classify import DEFAULT_CLASS_KEYWORDS, metric_class, name_mentions
from vigil.functions.exact import (
    four_decimals,
    round2,
    round2_difference,
    round2_scaled,
    scaled,
    shortest_text,
    stddev_round2,
)
from vigil.functions.timeutil import DAY, HOUR, WEEK, after, epoch_ts, hour_floor, utc_day

__all__ = [
    "CLASS_ALERT_THRESHOLDS", "DAY", "DEFAULT_CLASS_KEYWORDS", "HOUR", "WEEK", "after",
    "class_status", "cpu_health_band", "cpu_load_band", "disk_status", "disk_usage_band",
    "epoch_ts", "four_decimals", "hour_floor", "memory_free_band", "metric_class",
    "name_mentions", "round2", "round2_difference", "round2_scaled", "scaled",
    "shortest_text", "stddev_round2", "trend_label", "utc_day",
]
