"""Plan shapes: filters reach the scan, the item dimension is broadcast, no Python in the
hot path and no cartesian products."""

from vigil.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sample_window_is_pushed_and_dimension_broadcast(spark, sf0001):
    plan = _plan(jobs.samples_by_class(spark, sf0001))
    assert "PushedFilters: [IsNotNull(clock), GreaterThan(clock,1795996800)" in plan
    assert "BroadcastHashJoin" in plan


def test_reports_stay_in_the_jvm(spark, sf0001):
    for name in ["fleet_health", "cpu_stats_by_host", "cpu_trend", "host_load_comparison",
                 "executive_summary", "cpu_breach_episodes", "capacity_alerts", "item_trends"]:
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.recent_sample_count(spark, sf0001))
    assert "ReadSchema: struct<itemid:bigint,clock:bigint,ns:int>" in plan


def test_large_dimension_falls_back_to_shuffle_join(spark, odd):
    broadcast = sorted(map(tuple, jobs.fleet_health(spark, odd).collect()))
    spark.conf.set("vigil.broadcast.maxBytes", "1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.samples_by_class(spark, odd, days=None)
        plan = _plan(df)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin LeftSemi" not in plan
        shuffled = sorted(map(tuple, jobs.fleet_health(spark, odd).collect()))
    finally:
        spark.conf.unset("vigil.broadcast.maxBytes")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffled == broadcast


def test_repartitioned_input_gives_the_same_report(spark, odd):
    from vigil.operators.reports import cpu_stats_by_host
    from vigil.plans.jobs import classified
    from vigil.sources.reader import Sources

    samples = classified(Sources(spark, odd))
    once = sorted(map(tuple, cpu_stats_by_host(samples).collect()))
    skewed = samples.repartition(3, "host")  # every host's rows in one partition
    assert sorted(map(tuple, cpu_stats_by_host(skewed).collect())) == once
