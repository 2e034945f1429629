"""Runnable jobs: each reads the POS tables under ``root`` and returns one result DataFrame.

Every function takes (spark, root), where root is a folder holding one
``<table>.parquet`` per POS table. Jobs that write durable output put it in a
new folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillpace.config import DEFAULT_CONFIG
from tillpace.operators import calendar, checks, occupancy, profiles, registers, tabs, trends
from tillpace.operators.measures import AnchorFrames
from tillpace.plans import backtest, hourly, models, rollup, series, shift
from tillpace.session import run_dir, ship_package, work_dir
from tillpace.operators import reports
from tillpace.sources import ingest, sinks
from tillpace.sources.schemas import SCHEMAS
from tillpace.streaming import alerts as s_alerts
from tillpace.streaming import ingest as s_ingest
from tillpace.streaming import occupancy as s_occupancy
from tillpace.streaming import snapshots as s_snapshots
from tillpace.streaming import tabs as s_tabs
from tillpace.streaming import totals as s_totals
from tillpace.streaming import trends as s_trends
from tillpace.streaming.common import landed_stream, run_until_done
from tillpace.sources.pos import read_pos_tables

# Span of business days covered by the calendar and occupancy reports.
CALENDAR_START = dt.date(2016, 12, 1)
CALENDAR_END = dt.date(2017, 3, 31)
GRID_START = dt.date(2017, 3, 4)
GRID_END = dt.date(2017, 3, 31)


def _frames(spark: SparkSession, root: str) -> AnchorFrames:
    return AnchorFrames(read_pos_tables(spark, root), DEFAULT_CONFIG)


# -- calendar -------------------------------------------------------------------------------
def classify_days(spark: SparkSession, root: str) -> DataFrame:
    """Working-day calendar of the business span: weekday, holiday flags, bridge days; it picks each anchor's cohort."""
    return calendar.classify_days(read_pos_tables(spark, root).holidays, CALENDAR_START, CALENDAR_END)


def comparable_days(spark: SparkSession, root: str) -> DataFrame:
    """For each anchor, the history dates its baselines compare with."""
    t = read_pos_tables(spark, root)
    return calendar.comparable_days(t.anchors, t.holidays, DEFAULT_CONFIG)


def assign_shift(spark: SparkSession, root: str) -> DataFrame:
    """Lunch or evening shift bounds of each anchor."""
    return calendar.assign_shift(read_pos_tables(spark, root).anchors, DEFAULT_CONFIG)


# -- guests -----------------------------------------------------------------------------------
def open_tabs(spark: SparkSession, root: str) -> DataFrame:
    """Tabs open at each anchor, from the status log."""
    return _frames(spark, root).open_tabs()


def open_tabs_series(spark: SparkSession, root: str) -> DataFrame:
    """Open tabs at every minute of the service day for each asked store-day."""
    t = read_pos_tables(spark, root)
    return tabs.open_tabs_series(t.tab_events, t.anchors, DEFAULT_CONFIG)


def tab_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits rebuilt from the status log: when each reused tab card was opened and closed."""
    return tabs.tab_sessions(read_pos_tables(spark, root).tab_events, DEFAULT_CONFIG)


def stale_open_tabs(spark: SparkSession, root: str) -> DataFrame:
    """Tabs shown open long after their last change, which inflate open tabs and guests."""
    t = read_pos_tables(spark, root)
    return tabs.stale_open_tabs(t.tab_events, t.anchors, DEFAULT_CONFIG)


def settled_checks(spark: SparkSession, root: str) -> DataFrame:
    """Today's settled sales per anchor, one check per origin and operation."""
    return checks.settled_checks(read_pos_tables(spark, root), DEFAULT_CONFIG)


def sale_mode_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per anchor and sale mode: guests paid so far, takings and takings per guest."""
    return checks.sale_mode_summary(read_pos_tables(spark, root), DEFAULT_CONFIG)


def covers(spark: SparkSession, root: str) -> DataFrame:
    """Guests so far per anchor: open tabs plus guests of settled checks."""
    return _frames(spark, root).covers()


def party_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Settled checks per store, sale mode and party size over all days."""
    return checks.party_size_distribution(read_pos_tables(spark, root), DEFAULT_CONFIG)


def unpaid_closed_sales(spark: SparkSession, root: str) -> DataFrame:
    """Closed, uncancelled sales without a usable payment, which vanish from paid guests."""
    return checks.unpaid_closed_sales(read_pos_tables(spark, root), DEFAULT_CONFIG)


def archive_live_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Operations present in both sources, counted twice, with their closed state on each side."""
    return checks.archive_live_overlap(read_pos_tables(spark, root))


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Monthly takings per store and payment method."""
    return checks.payment_method_mix(read_pos_tables(spark, root))


def consolidate_operations(spark: SparkSession, root: str) -> DataFrame:
    """Live and archive copies merged into one history by business day, so that no sale counts twice."""
    history = registers.consolidate_operations(read_pos_tables(spark, root))
    return sinks.write_operations_history(history, run_dir(spark, "operations_history"))


def register_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What sales should have brought in against what the register took; also writes the list of gaps."""
    work_dir(spark)
    dues = registers.sale_dues(read_pos_tables(spark, root), DEFAULT_CONFIG).checkpoint()
    dues.where("gap IS NOT NULL").write.parquet(run_dir(spark, "register_gaps"))
    return registers.register_totals(dues)


# -- traffic and baselines ----------------------------------------------------------------------
def daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Tickets and their value per comparable day, split at the anchor's time of day."""
    return _frames(spark, root).daily_traffic()


def traffic_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Usual tickets by this time of day and after it: integer mean, minimum, maximum."""
    return _frames(spark, root).traffic_baseline().drop("before_days", "after_days")


def approx_traffic_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of comparable days' tickets before the cut."""
    return _frames(spark, root).approx_traffic_quantiles()


def cover_projection(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day guest forecast and pace against the usual and the best day."""
    return _frames(spark, root).cover_projection()


def daily_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per comparable day: ticket revenue up to the cut minus that day's discounts."""
    return _frames(spark, root).daily_net_revenue()


def net_revenue_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Mean, minimum and maximum net revenue of comparable days up to this time of day."""
    return _frames(spark, root).net_revenue_baseline()


def revenue_standing(spark: SparkSession, root: str) -> DataFrame:
    """Where today's net revenue stands among all comparable days, also those without discounts."""
    return _frames(spark, root).revenue_standing()


def daily_series_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue to the cut and whole-day discounts per comparable day, in date order."""
    return _frames(spark, root).daily_series_ordered()


def partner_visit_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Usual number of partner visits by this time of day."""
    return _frames(spark, root).partner_visit_baseline()


def food_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Usual food weight by this time of day, and usual food weight per ticket."""
    return _frames(spark, root).food_baselines()


# -- today's money --------------------------------------------------------------------------------
def gross_sales(spark: SparkSession, root: str) -> DataFrame:
    """Value of today's valid item lines per anchor."""
    return _frames(spark, root).gross_sales()


def category_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Today's drinks, food (kg), desserts and confectionery per anchor."""
    return _frames(spark, root).category_quantities()


def discount_total(spark: SparkSession, root: str) -> DataFrame:
    """Today's valid discounts per anchor."""
    return _frames(spark, root).discount_total()


def discount_classes(spark: SparkSession, root: str) -> DataFrame:
    """Today's partner, partner-visit and other named discounts per anchor."""
    return _frames(spark, root).discount_classes()


def period_discount_total(spark: SparkSession, root: str) -> DataFrame:
    """All valid discounts since the base date per anchor, any weekday."""
    return _frames(spark, root).period_discount_total()


def month_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue from the first of the month through the anchor."""
    return _frames(spark, root).month_to_date()


def net_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Today's net revenue and average ticket per guest per anchor."""
    return _frames(spark, root).net_revenue()


def projected_revenue(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day revenue forecast: average ticket times projected guests."""
    return _frames(spark, root).projected_revenue()


def food_per_cover(spark: SparkSession, root: str) -> DataFrame:
    """Today's food weight per guest so far."""
    return _frames(spark, root).food_per_cover()


def revenue_from_paid_average(spark: SparkSession, root: str) -> DataFrame:
    """Alternative revenue estimate: takings per paid guest times today's guests."""
    return _frames(spark, root).revenue_from_paid_average()


def attach_day_total(spark: SparkSession, root: str) -> DataFrame:
    """Each valid item line with its store's total valid sales of that business day."""
    return profiles.attach_day_total(read_pos_tables(spark, root).sale_items)


# -- flagship and trends ----------------------------------------------------------------------------
def kpi_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The flagship: every measure of every anchor in one wide row, no NULL values."""
    return _frames(spark, root).kpi_snapshot()


def trend_vs_previous(spark: SparkSession, root: str) -> DataFrame:
    """Up, flat or down of five headline metrics against the store's previous snapshot."""
    return trends.trend_vs_previous(kpi_snapshot(spark, root))


def trend_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Today's food weight and food per guest against their comparable-day means."""
    return trends.trend_vs_baseline(kpi_snapshot(spark, root))


# -- occupancy --------------------------------------------------------------------------------------
def service_hours_samples(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy samples taken within service hours."""
    return occupancy.service_hours_samples(read_pos_tables(spark, root).occupancy_samples, DEFAULT_CONFIG)


def latest_sample_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """One open-tab reading per store and minute: the latest poll wins."""
    return occupancy.latest_sample_per_minute(read_pos_tables(spark, root).occupancy_samples)


def occupancy_until_close(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy samples of each store-day up to its first empty reading from the closing hour."""
    return occupancy.occupancy_until_close(read_pos_tables(spark, root).occupancy_samples, DEFAULT_CONFIG)


def audit_occupancy_samples(spark: SparkSession, root: str) -> DataFrame:
    """Polled open-tab counts checked against the status log, to find days where either lost data."""
    t = read_pos_tables(spark, root)
    return occupancy.audit_occupancy_samples(t.occupancy_samples, t.tab_events, DEFAULT_CONFIG)


def occupancy_grid(spark: SparkSession, root: str) -> DataFrame:
    """The occupancy matrix: a row per service minute and a column per day, per store."""
    samples = read_pos_tables(spark, root).occupancy_samples
    log = occupancy.occupancy_log_cells(samples, DEFAULT_CONFIG)
    return occupancy.occupancy_grid(log, GRID_START, GRID_END, DEFAULT_CONFIG)


# -- profiles and reports ------------------------------------------------------------------------------
def discount_partner_monthly_visits(spark: SparkSession, root: str) -> DataFrame:
    """Partner staff visits per store and month against the same month of the other stores."""
    t = read_pos_tables(spark, root)
    return profiles.partner_monthly_visits(t.discounts, t.operations, DEFAULT_CONFIG)


def holiday_effect(spark: SparkSession, root: str) -> DataFrame:
    """Average daily tickets per store on working days, Saturdays, Sundays, holidays and bridge days."""
    t = read_pos_tables(spark, root)
    return profiles.holiday_effect(t.tickets, t.holidays)


def weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Typical tickets per hour for each weekday and store."""
    return profiles.weekday_hour_profile(read_pos_tables(spark, root).tickets)


def cancellation_rates(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cancellations per store for tickets, item lines and discounts."""
    return profiles.cancellation_rates(read_pos_tables(spark, root))


def business_date_drift(spark: SparkSession, root: str) -> DataFrame:
    """Item and discount rows whose business date differs from their timestamp's date."""
    return profiles.business_date_drift(read_pos_tables(spark, root))


def discount_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly discount amounts per store by class."""
    return profiles.discount_mix_monthly(read_pos_tables(spark, root).discounts, DEFAULT_CONFIG)


def daily_food_per_cover(spark: SparkSession, root: str) -> DataFrame:
    """Food weight per ticket for each store and day."""
    return profiles.daily_food_per_cover(read_pos_tables(spark, root), DEFAULT_CONFIG)


def store_day_close(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day close per store and business day."""
    return profiles.store_day_close(read_pos_tables(spark, root), DEFAULT_CONFIG)


def repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Exactly repeated rows per source table."""
    return profiles.repeated_rows_report(read_pos_tables(spark, root))


def approx_ticket_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile ticket value per store and month."""
    return profiles.approx_ticket_value_quantiles(read_pos_tables(spark, root).tickets)


def approx_distinct_items(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct items sold per store and month."""
    return profiles.approx_distinct_items(read_pos_tables(spark, root).sale_items)


def approx_visit_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile minutes a tab stays open, per store and month."""
    return profiles.approx_visit_duration_quantiles(read_pos_tables(spark, root).tab_events, DEFAULT_CONFIG)


# -- plans --------------------------------------------------------------------------------------------
def snapshot_series(spark: SparkSession, root: str) -> DataFrame:
    """The flagship at every minute of the service day for each asked store-day (backfill)."""
    return series.snapshot_series(read_pos_tables(spark, root), DEFAULT_CONFIG)


def projection_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Each minute's projections against the values its day ended with."""
    return backtest.projection_backtest(snapshot_series(spark, root), DEFAULT_CONFIG)


def pace_ranking(spark: SparkSession, root: str) -> DataFrame:
    """At each requested instant, the five stores furthest ahead of their usual pace."""
    return backtest.pace_ranking(read_pos_tables(spark, root), DEFAULT_CONFIG)


def shift_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The flagship with facts limited to the anchor's shift hours."""
    return shift.shift_snapshot(read_pos_tables(spark, root), DEFAULT_CONFIG)


def minute_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Persist the per-store, per-day, per-minute rollup of tickets, sales and discounts."""
    return rollup.write_minute_rollup(read_pos_tables(spark, root), run_dir(spark, "minute_rollup"), DEFAULT_CONFIG)


# -- outputs ------------------------------------------------------------------------------------------
def render_reports(spark: SparkSession, root: str) -> DataFrame:
    """Fill the dashboard template once per snapshot row."""
    return reports.render_reports(kpi_snapshot(spark, root))


def publish_latest(spark: SparkSession, root: str) -> DataFrame:
    """Publish each store's newest report, replacing only that store's document."""
    return sinks.publish_latest(render_reports(spark, root), run_dir(spark, "published"))


def write_occupancy_log(spark: SparkSession, root: str) -> DataFrame:
    """Build or extend the per-minute occupancy log after the closing latch."""
    samples = read_pos_tables(spark, root).occupancy_samples
    return sinks.write_occupancy_log(samples, run_dir(spark, "occupancy_log"), DEFAULT_CONFIG)


def ingest_pos_tables(spark: SparkSession, root: str) -> DataFrame:
    """Validate the raw POS files and write typed tables, quarantining bad rows."""
    return ingest.ingest_pos_tables(spark, root, run_dir(spark, "pos_tables"))


# -- streams ------------------------------------------------------------------------------------------
def _stream_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return landed_stream(spark, root, name, SCHEMAS[name])


def stream_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Streaming last open-tab reading per store and minute window."""
    out = run_dir(spark, "stream_occupancy")
    run_until_done(s_occupancy.stream_occupancy(_stream_source(spark, root, "occupancy_samples"), f"{out}/table", f"{out}/checkpoint"))
    return s_occupancy.read_occupancy_windows(spark, f"{out}/table")


def stream_until_close(spark: SparkSession, root: str) -> DataFrame:
    """Streaming closing latch per store and day."""
    out = run_dir(spark, "stream_until_close")
    q = s_occupancy.stream_until_close(_stream_source(spark, root, "occupancy_samples"), f"{out}/table", f"{out}/checkpoint")
    run_until_done(q)
    return s_occupancy.read_until_close(spark, f"{out}/table")


def stream_open_tabs(spark: SparkSession, root: str) -> DataFrame:
    """Streaming open-tab count per store from the status log."""
    out = run_dir(spark, "stream_open_tabs")
    run_until_done(s_tabs.stream_open_tabs(_stream_source(spark, root, "tab_events"), f"{out}/table", f"{out}/checkpoint"))
    return s_tabs.read_open_tab_counts(spark, f"{out}/table")


def stream_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Streaming gross sales, discounts and net per store and business day."""
    out = run_dir(spark, "stream_daily_totals")
    q = s_totals.stream_daily_totals(
        _stream_source(spark, root, "sale_items"), _stream_source(spark, root, "discounts"),
        f"{out}/table", f"{out}/checkpoint",
    )
    run_until_done(q)
    return s_totals.read_daily_totals(spark, f"{out}/table")


def stream_trends(spark: SparkSession, root: str) -> DataFrame:
    """Streaming trend marks with the previous values kept per store."""
    out = run_dir(spark, "stream_trends")
    source = f"{out}/snapshots"
    snaps = kpi_snapshot(spark, root)
    snaps.write.mode("overwrite").parquet(source)
    stream = spark.readStream.schema(snaps.schema).parquet(source)
    run_until_done(s_trends.stream_trends(stream, f"{out}/table", f"{out}/checkpoint"))
    return s_trends.read_trends(spark, f"{out}/table")


def stream_ingest_pos_tables(spark: SparkSession, root: str) -> DataFrame:
    """Continuous, exactly-once ingestion of landed POS files with quarantine."""
    out = run_dir(spark, "stream_ingest")
    return s_ingest.stream_ingest_pos_tables(spark, root, f"{out}/tables", f"{out}/checkpoints")


def stream_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Streaming refresh of the flagship as POS rows arrive, upserted per anchor."""
    out = run_dir(spark, "stream_snapshots")
    t = read_pos_tables(spark, root)
    sources = {name: _stream_source(spark, root, name) for name in s_snapshots.FACT_STREAMS}
    static = {name: getattr(t, name) for name in s_snapshots.STATIC_TABLES}
    run_until_done(s_snapshots.stream_snapshots(spark, sources, static, f"{out}/table", f"{out}/checkpoint"))
    return s_snapshots.read_snapshots(spark, f"{out}/table")


def stream_pace_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for stores that fall five guests behind their usual pace during service hours."""
    out = run_dir(spark, "stream_pace_alerts")
    t = read_pos_tables(spark, root)
    sources = {name: _stream_source(spark, root, name) for name in s_alerts.PACE_STREAMS}
    run_until_done(s_alerts.stream_pace_alerts(spark, sources, t.sale_modes, t.holidays, f"{out}/table", f"{out}/checkpoint"))
    return s_alerts.read_pace_alerts(spark, f"{out}/table")


# -- learned models -----------------------------------------------------------------------------------
def end_of_day_covers_model(spark: SparkSession, root: str) -> DataFrame:
    """Learned end-of-day guests per anchor, trained on earlier days' minute series."""
    return models.end_of_day_covers_model(read_pos_tables(spark, root), DEFAULT_CONFIG)


def end_of_day_revenue_model(spark: SparkSession, root: str) -> DataFrame:
    """Learned end-of-day net revenue per anchor, trained on earlier days' minute series."""
    return models.end_of_day_revenue_model(read_pos_tables(spark, root), DEFAULT_CONFIG)


def hourly_covers_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Guests of each remaining hour of the day per anchor, for staffing and kitchen."""
    return hourly.hourly_covers_forecast(read_pos_tables(spark, root), DEFAULT_CONFIG)


def month_ahead_traffic_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily tickets of each store for the coming month, for rosters and purchasing."""
    t = read_pos_tables(spark, root)
    return models.month_ahead_traffic_forecast(t.tickets, t.holidays)


def store_intraday_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Stores grouped by the shape of their intraday ticket curve (k-means)."""
    return models.store_intraday_clusters(read_pos_tables(spark, root).tickets)
