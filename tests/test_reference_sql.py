"""The Spark jobs against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest

from tillpace import jobs
from tillpace.operators import reference_sql as sql
from tillpace.sources.pos import POS_TABLES

CASES = {
    "comparable_days": sql.COMPARABLE_DAYS_SQL,
    "classify_days": sql.CLASSIFY_DAYS_SQL,
    "assign_shift": sql.ASSIGN_SHIFT_SQL,
    "daily_traffic": sql.DAILY_TRAFFIC_SQL,
    "traffic_baseline": sql.TRAFFIC_BASELINE_SQL,
    "open_tabs": sql.OPEN_TABS_SQL,
    "settled_checks": sql.SETTLED_CHECKS_SQL,
    "covers": sql.COVERS_SQL,
    "sale_mode_summary": sql.SALE_MODE_SUMMARY_SQL,
    "gross_sales": sql.GROSS_SALES_SQL,
    "discount_total": sql.DISCOUNT_TOTAL_SQL,
    "category_quantities": sql.CATEGORY_QUANTITIES_SQL,
    "discount_classes": sql.DISCOUNT_CLASSES_SQL,
    "month_to_date": sql.MONTH_TO_DATE_SQL,
    "period_discount_total": sql.PERIOD_DISCOUNT_TOTAL_SQL,
    "net_revenue": sql.NET_REVENUE_SQL,
    "cover_projection": sql.COVER_PROJECTION_SQL,
    "projected_revenue": sql.PROJECTED_REVENUE_SQL,
    "daily_net_revenue": sql.DAILY_NET_REVENUE_SQL,
    "net_revenue_baseline": sql.NET_REVENUE_BASELINE_SQL,
    "partner_visit_baseline": sql.PARTNER_VISIT_BASELINE_SQL,
    "food_baselines": sql.FOOD_BASELINES_SQL,
    "food_per_cover": sql.FOOD_PER_COVER_SQL,
    "revenue_from_paid_average": sql.REVENUE_FROM_PAID_AVERAGE_SQL,
    "attach_day_total": sql.ATTACH_DAY_TOTAL_SQL,
    "party_size_distribution": sql.PARTY_SIZE_DISTRIBUTION_SQL,
    "unpaid_closed_sales": sql.UNPAID_CLOSED_SALES_SQL,
    "archive_live_overlap": sql.ARCHIVE_LIVE_OVERLAP_SQL,
    "payment_method_mix": sql.PAYMENT_METHOD_MIX_SQL,
    "holiday_effect": sql.HOLIDAY_EFFECT_SQL,
    "weekday_hour_profile": sql.WEEKDAY_HOUR_PROFILE_SQL,
    "cancellation_rates": sql.CANCELLATION_RATES_SQL,
    "business_date_drift": sql.BUSINESS_DATE_DRIFT_SQL,
    "discount_mix_monthly": sql.DISCOUNT_MIX_MONTHLY_SQL,
    "daily_food_per_cover": sql.DAILY_FOOD_PER_COVER_SQL,
    "store_day_close": sql.STORE_DAY_CLOSE_SQL,
    "latest_sample_per_minute": sql.LATEST_SAMPLE_PER_MINUTE_SQL,
    "occupancy_until_close": sql.OCCUPANCY_UNTIL_CLOSE_SQL,
    "service_hours_samples": sql.SERVICE_HOURS_SAMPLES_SQL,
    "tab_sessions": sql.TAB_SESSIONS_SQL,
    "stale_open_tabs": sql.STALE_OPEN_TABS_SQL,
    "open_tabs_series": sql.OPEN_TABS_SERIES_SQL,
    "kpi_snapshot": sql.KPI_SNAPSHOT_SQL,
    "minute_rollup": sql.MINUTE_ROLLUP_SQL,
    "repeated_rows_report": sql.REPEATED_ROWS_REPORT_SQL,
    "ingest_pos_tables": sql.INGEST_POS_TABLES_SQL,
    "write_occupancy_log": sql.WRITE_OCCUPANCY_LOG_SQL,
    "occupancy_grid": sql.OCCUPANCY_GRID_SQL,
    "trend_vs_previous": sql.TREND_VS_PREVIOUS_SQL,
    "trend_vs_baseline": sql.TREND_VS_BASELINE_SQL,
}


def _norm(v):
    return v.normalize() if isinstance(v, Decimal) else v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in POS_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, folder, duck, name):
    df = getattr(jobs, name)(spark, folder)
    want = duck.sql(CASES[name])
    assert df.columns == want.columns
    assert _rows(df.collect()) == _rows(want.fetchall())


def test_series_ordered_keeps_date_order(spark, folder, duck):
    df = jobs.daily_series_ordered(spark, folder)
    want = duck.sql(sql.DAILY_SERIES_ORDERED_SQL).fetchall()
    assert [tuple(_norm(x) for x in r) for r in df.collect()] == [tuple(_norm(x) for x in r) for r in want]
