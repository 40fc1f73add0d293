"""Each query compared with an equivalent DuckDB SQL statement over the sample tables."""

import datetime
import decimal
import glob
import os
from collections import Counter

import duckdb
import pytest

from recordflow.plans import audience, billing, files, service, traffic, usage, words

CASES = [
    (words.word_count, words.WORD_COUNT_SQL),
    (words.word_count_no_empty, words.WORD_COUNT_NO_EMPTY_SQL),
    (words.word_count_by_file, words.WORD_COUNT_BY_FILE_SQL),
    (words.word_document_frequency, words.WORD_DOCUMENT_FREQUENCY_SQL),
    (words.token_positions_query, words.TOKEN_POSITIONS_SQL),
    (words.line_numbers, words.LINE_NUMBERS_SQL),
    (traffic.traffic_totals, traffic.TRAFFIC_TOTALS_SQL),
    (traffic.traffic_by_prefix, traffic.TRAFFIC_BY_PREFIX_SQL),
    (traffic.traffic_log_fields, traffic.TRAFFIC_LOG_FIELDS_SQL),
    (traffic.traffic_malformed_lines, traffic.TRAFFIC_MALFORMED_LINES_SQL),
    (traffic.traffic_file_quality, traffic.TRAFFIC_FILE_QUALITY_SQL),
    (traffic.traffic_totals_distinct_records, traffic.TRAFFIC_TOTALS_DISTINCT_RECORDS_SQL),
    (traffic.traffic_daily_totals, traffic.TRAFFIC_DAILY_TOTALS_SQL),
    (traffic.traffic_hourly_volume, traffic.TRAFFIC_HOURLY_VOLUME_SQL),
    (traffic.traffic_status_counts, traffic.TRAFFIC_STATUS_COUNTS_SQL),
    (traffic.traffic_phone_activity, traffic.TRAFFIC_PHONE_ACTIVITY_SQL),
    (traffic.traffic_late_records, traffic.TRAFFIC_LATE_RECORDS_SQL),
    (traffic.traffic_prefix_daily, traffic.TRAFFIC_PREFIX_DAILY_SQL),
    (traffic.traffic_bucket_summary, traffic.TRAFFIC_BUCKET_SUMMARY_SQL),
    (traffic.traffic_top_phones, traffic.TRAFFIC_TOP_PHONES_SQL),
    (service.days_to_repair, service.DAYS_TO_REPAIR_SQL),
    (service.days_to_repair_last_tie, service.DAYS_TO_REPAIR_LAST_TIE_SQL),
    (service.days_to_repair_carry, service.DAYS_TO_REPAIR_CARRY_SQL),
    (service.repair_days, service.REPAIR_DAYS_SQL),
    (service.repair_days_by_brand_type, service.REPAIR_DAYS_BY_BRAND_TYPE_SQL),
    (service.repair_monthly_trend, service.REPAIR_MONTHLY_TREND_SQL),
    (service.service_rejects, service.SERVICE_REJECTS_SQL),
    (service.service_fields, service.SERVICE_FIELDS_SQL),
    (service.lenient_dates, service.LENIENT_DATES_SQL),
    (service.repeated_service_records, service.REPEATED_SERVICE_RECORDS_SQL),
    (service.repair_survival_by_brand, service.REPAIR_SURVIVAL_BY_BRAND_SQL),
    (usage.traffic_sessions, usage.TRAFFIC_SESSIONS_SQL),
    (usage.traffic_quota_reached, usage.TRAFFIC_QUOTA_REACHED_SQL),
    (usage.traffic_usage_spikes, usage.TRAFFIC_USAGE_SPIKES_SQL),
    (billing.traffic_charges, billing.TRAFFIC_CHARGES_SQL),
    (audience.traffic_shared_audience, audience.TRAFFIC_SHARED_AUDIENCE_SQL),
    (files.file_inventory, files.FILE_INVENTORY_SQL),
    (files.file_inventory_recursive, files.FILE_INVENTORY_RECURSIVE_SQL),
    (files.folder_sizes, files.FOLDER_SIZES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


# the sample tables, and a small copy with nulls, repeated rows and repeated keys
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in glob.glob(os.path.join(path, "*.parquet")):
        name = os.path.basename(table)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table}')")
    yield path, con
    con.close()


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_statement(spark, folder, query, sql):
    path, duck = folder
    df = query(spark, path)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(_norm(x) for x in r) for r in duck.execute(sql).fetchall())
    assert got == want
