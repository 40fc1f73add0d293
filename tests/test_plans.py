"""Plan checks: work stays in the JVM, scans are pruned, skewed sums combine early."""

from recordflow.plans import postings, service, traffic, words


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_queries_run_without_python(spark, tables_dir):
    for q in (words.word_count, traffic.traffic_totals, postings.salary_levels,
              service.days_to_repair, postings.paired_records, traffic.traffic_late_records):
        plan = _plan(q(spark, tables_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, q.__name__


def test_scan_reads_only_needed_columns(spark, tables_dir):
    plan = _plan(traffic.traffic_totals(spark, tables_dir))
    assert "ReadSchema: struct<file:string,byte_offset:bigint,value:string>" in plan


def test_per_phone_sum_is_combined_before_the_shuffle(spark, tables_dir):
    plan = _plan(traffic.traffic_totals(spark, tables_dir))
    assert "partial_sum" in plan


def test_header_filter_reaches_the_scan(spark, tables_dir):
    plan = _plan(service.repair_days(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(byte_offset), GreaterThan(byte_offset,0)]" in plan


def test_row_level_queries_never_gather_into_one_partition(spark, tables_dir):
    for q in (words.word_count, words.line_numbers, traffic.traffic_totals,
              traffic.traffic_daily_totals, postings.paired_records, service.repair_days):
        df = q(spark, tables_dir)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan, q.__name__
