"""Physical-plan properties that matter at scale."""

from hirebase import entrypoints as E
from hirebase.operators.joins import checked_broadcast, is_small


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_parquet_scan(spark, data_dir):
    plan = _plan(E.quarterly_hires_all_years(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    df = E.quarterly_hires_by_ids(spark, f"{data_dir}/sf0.001")
    text = _plan(df)
    assert "PushedFilters: [IsNotNull(datetime), GreaterThanOrEqual(datetime,2021-01-01T00:00)" in text


def test_dimension_joins_are_broadcast_and_fact_is_pre_aggregated(spark, data_dir):
    from hirebase.plans.reports import quarterly_hires
    from hirebase.sources.tables import read_hiring_tables
    t = read_hiring_tables(spark, f"{data_dir}/sf0.001")
    text = _plan(quarterly_hires(t["employees"], t["departments"], t["jobs"]))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert text.index("HashAggregate") >= 0


def test_no_python_in_landing_plans(spark, data_dir):
    for name in ("classify_landing_lines", "migrate_loaded_employees", "redelivered_batches", "late_landing_hires"):
        text = _plan(getattr(E, name)(spark, f"{data_dir}/sf0.001"))
        assert "Python" not in text, name


def test_checked_broadcast_refuses_large_sides(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert is_small(small, 10) and not is_small(big, 999)
    labels = small.selectExpr("repeat('x', 100) label", "id")
    assert is_small(labels, 10, 1000) and not is_small(labels, 10, 999)
    assert is_small(labels.limit(0), 10, 0)
    assert "broadcast" not in checked_broadcast(big, 999)._jdf.queryExecution().analyzed().toString().lower()


def test_parsing_is_spread_at_the_scan_and_classification_adds_no_shuffle(spark, data_dir):
    from hirebase.operators.classify import classify_lines
    from hirebase.sources.landing import read_landing_lines
    spread = read_landing_lines(spark, f"{data_dir}/sf0.001")
    assert spread.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    # without a line that leaves a quote open, every line is a record of its own
    shuffled = read_landing_lines(spark, f"{data_dir}/sf0.001", spread=False).where("line not like '%\"%'").repartition(3, "batch_id")
    assert _plan(classify_lines(shuffled)).count("Exchange") == 1


def test_lines_are_parsed_before_the_generator_which_is_interpreted(spark, data_dir):
    from hirebase.operators.classify import classify_lines
    from hirebase.sources.landing import read_landing_lines
    lines = read_landing_lines(spark, f"{data_dir}/sf0.001")
    generators = [step for step in _plan(classify_lines(lines)).splitlines() if "Generate inline" in step]
    assert generators and not any(word in step.lower() for step in generators for word in ("rlike", "regexp", "split("))
