"""Approximate distributions against exact brute force, the backtest law, and the chain ranking."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tillpace import jobs
from tillpace.operators import reference_sql as sql
from tillpace.plans.series import snapshot_series
from tillpace.sources.pos import POS_TABLES


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in POS_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def accepted(values, q, got) -> bool:
    """The returned value equals some x_j with |j - ceil(q k)| <= 0.01 k + 1 (1-based, sorted)."""
    xs = sorted(values)
    k = len(xs)
    r = math.ceil(q * k)
    return any(xs[j - 1] == got for j in range(1, k + 1) if abs(j - r) <= 0.01 * k + 1)


def test_ticket_value_quantiles(spark, folder, duck):
    got = jobs.approx_ticket_value_quantiles(spark, folder).collect()
    values = duck.sql("""SELECT store_id, CAST(date_trunc('month', opened_at) AS DATE) AS month, subtotal FROM tickets
                         WHERE cancelled = false AND subtotal IS NOT NULL""").fetchall()
    groups = {}
    for s, m, v in values:
        groups.setdefault((s, m), []).append(v)
    assert len(got) == len(groups)
    for r in got:
        xs = groups[(r.store_id, r.month)]
        assert r.tickets == len(xs)
        assert accepted(xs, 0.5, r.p50) and accepted(xs, 0.9, r.p90)


def test_traffic_quantiles(spark, folder, duck):
    got = jobs.approx_traffic_quantiles(spark, folder).collect()
    before = duck.sql(f"WITH {sql._ANCHORS}, {sql._TRAFFIC} SELECT store_id, as_of, n FROM dt WHERE side = 'before'").fetchall()
    groups = {}
    for s, a, n in before:
        groups.setdefault((s, a), []).append(n)
    for r in got:
        xs = groups.get((r.store_id, r.as_of), [])
        assert r.days == len(xs)
        if xs:
            assert accepted(xs, 0.5, r.median_before) and accepted(xs, 0.9, r.p90_before)
        else:
            assert r.median_before is None and r.p90_before is None


def test_visit_duration_quantiles(spark, folder, duck):
    got = jobs.approx_visit_duration_quantiles(spark, folder).collect()
    sessions = duck.sql(f"WITH s AS ({sql.TAB_SESSIONS_SQL}) SELECT store_id, CAST(date_trunc('month', opened_at) AS DATE), "
                        "epoch_us(closed_at - opened_at) / 60000000.0 FROM s WHERE closed_at IS NOT NULL").fetchall()
    groups = {}
    for s, m, v in sessions:
        groups.setdefault((s, m), []).append(round(v, 9))
    assert len(got) == len(groups)
    for r in got:
        xs = groups[(r.store_id, r.month)]
        assert r.sessions == len(xs)
        assert accepted(xs, 0.5, round(r.p50_minutes, 9)) and accepted(xs, 0.9, round(r.p90_minutes, 9))


def test_distinct_items_within_five_percent(spark, folder, duck):
    got = {(r.store_id, r.month): r for r in jobs.approx_distinct_items(spark, folder).collect()}
    exact = duck.sql("""SELECT store_id, CAST(date_trunc('month', business_date) AS DATE), count(*), count(DISTINCT item_code)
                        FROM sale_items WHERE cancelled = false AND transferred = false GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for s, m, lines, distinct in exact:
        r = got[(s, m)]
        assert r.lines == lines and abs(r.distinct_items - distinct) <= 0.05 * distinct


def test_pace_ranking_against_every_store(spark, folder, duck):
    got = [(r.as_of, r.rank, r.store_id, r.covers, r.covers_vs_avg) for r in jobs.pace_ranking(spark, folder).collect()]
    con = duckdb.connect()
    for name in POS_TABLES:
        if name != "anchors":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    con.execute(f"""CREATE VIEW anchors AS SELECT s.store_id, i.as_of
                    FROM (SELECT DISTINCT store_id FROM tickets) s,
                         (SELECT DISTINCT as_of FROM '{folder}/anchors.parquet') i""")
    want = con.sql(f"""WITH k AS ({sql.KPI_SNAPSHOT_SQL}),
        r AS (SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY covers_vs_avg DESC, store_id) AS rank,
                     store_id, covers, covers_vs_avg FROM k)
        SELECT * FROM r WHERE rank <= 5""").fetchall()
    assert sorted(got) == sorted(want)
