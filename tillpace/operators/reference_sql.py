"""DuckDB SQL that states what the pacing measures return, written independently of the Spark plans.

Each constant is a complete query over views named after the POS tables.
The tests run them on small tables and compare with the Spark jobs. They use
the default parameters: base date 2017-01-02, partner PARTNER TV, keyword
PARTNER, food group 12, drinks 9, desserts 4, confectionery 11.
In DuckDB dayofweek is 0 for Sunday to 6 for Saturday.
"""

# Distinct anchors with date, cut and whether the anchor's date is a working day.
_ANCHORS = """
a AS (
  SELECT DISTINCT store_id, as_of, CAST(as_of AS DATE) AS a_date, CAST(as_of AS TIME) AS cut FROM anchors
),
h AS (SELECT DISTINCT day FROM holidays WHERE day IS NOT NULL),
ac AS (
  SELECT a.*, NOT (
    dayofweek(a_date) IN (0, 6)
    OR a_date IN (SELECT day FROM h)
    OR (dayofweek(a_date) = 5 AND CAST(a_date - INTERVAL 1 DAY AS DATE) IN (SELECT day FROM h))
    OR (dayofweek(a_date) = 1 AND CAST(a_date + INTERVAL 1 DAY AS DATE) IN (SELECT day FROM h))
  ) AS working
  FROM a
),
cd AS (
  SELECT ac.store_id, ac.as_of, ac.a_date, ac.cut, CAST(g.d AS DATE) AS day
  FROM ac, generate_series(TIMESTAMP '2017-01-03', CAST(ac.a_date AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
  WHERE (dayofweek(g.d) = 6) = (NOT ac.working)
)"""

COMPARABLE_DAYS_SQL = f"WITH {_ANCHORS} SELECT store_id, as_of, day FROM cd"

CLASSIFY_DAYS_SQL = """
WITH h AS (SELECT DISTINCT day FROM holidays WHERE day IS NOT NULL),
d AS (SELECT CAST(g.d AS DATE) AS day FROM generate_series(TIMESTAMP '2016-12-01', TIMESTAMP '2017-03-31', INTERVAL 1 DAY) AS g(d)),
f AS (
  SELECT day, dayofweek(day) + 1 AS weekday,
    day IN (SELECT day FROM h) AS is_holiday,
    CAST(day - INTERVAL 1 DAY AS DATE) IN (SELECT day FROM h) AS holiday_before,
    CAST(day + INTERVAL 1 DAY AS DATE) IN (SELECT day FROM h) AS holiday_after
  FROM d
)
SELECT *, NOT (weekday IN (1, 7) OR is_holiday OR (weekday = 6 AND holiday_before) OR (weekday = 2 AND holiday_after))
  AS is_working_day
FROM f
"""

ASSIGN_SHIFT_SQL = """
SELECT DISTINCT store_id, as_of,
  CASE WHEN CAST(as_of AS TIME) > TIME '18:00:00' THEN '17:30' ELSE '11:00' END AS shift_start,
  CASE WHEN CAST(as_of AS TIME) > TIME '18:00:00' THEN '23:59' ELSE '17:00' END AS shift_end
FROM anchors
"""

# Per anchor, comparable day and side: ticket count and subtotal.
_TRAFFIC = """
sides AS (
  SELECT cd.store_id, cd.as_of, cd.day, t.subtotal,
    CASE WHEN CAST(t.opened_at AS TIME) < cd.cut THEN 'before'
         WHEN CAST(t.opened_at AS TIME) > cd.cut THEN 'after' END AS side
  FROM cd JOIN tickets t ON t.store_id = cd.store_id AND CAST(t.opened_at AS DATE) = cd.day
  WHERE t.opened_at <= cd.as_of
),
dt AS (
  SELECT store_id, as_of, day, side, count(*) AS n, CAST(sum(subtotal) AS DECIMAL(19,4)) AS subtotal
  FROM sides WHERE side IS NOT NULL GROUP BY ALL
),
tb AS (
  SELECT a.store_id, a.as_of,
    CAST(coalesce(sum(n) FILTER (WHERE side = 'before') // nullif(count(n) FILTER (WHERE side = 'before'), 0), 0) AS BIGINT) AS before_avg,
    CAST(coalesce(min(n) FILTER (WHERE side = 'before'), 0) AS BIGINT) AS before_min,
    CAST(coalesce(max(n) FILTER (WHERE side = 'before'), 0) AS BIGINT) AS before_max,
    CAST(coalesce(sum(n) FILTER (WHERE side = 'after') // nullif(count(n) FILTER (WHERE side = 'after'), 0), 0) AS BIGINT) AS after_avg,
    CAST(coalesce(min(n) FILTER (WHERE side = 'after'), 0) AS BIGINT) AS after_min,
    CAST(coalesce(max(n) FILTER (WHERE side = 'after'), 0) AS BIGINT) AS after_max,
    count(n) FILTER (WHERE side = 'before') AS before_days,
    count(n) FILTER (WHERE side = 'after') AS after_days
  FROM a LEFT JOIN dt ON dt.store_id = a.store_id AND dt.as_of = a.as_of
  GROUP BY a.store_id, a.as_of
)"""

DAILY_TRAFFIC_SQL = f"WITH {_ANCHORS}, {_TRAFFIC} SELECT * FROM dt"

TRAFFIC_BASELINE_SQL = f"""WITH {_ANCHORS}, {_TRAFFIC}
SELECT store_id, as_of, before_avg, before_min, before_max, after_avg, after_min, after_max FROM tb"""

# Open tabs per anchor: latest change of each tab at or before as_of.
_OPEN_TABS = """
latest AS (
  SELECT a.store_id, a.as_of, e.status,
    row_number() OVER (PARTITION BY a.store_id, a.as_of, e.tab_id ORDER BY e.changed_at DESC, e.change_id DESC) AS rn
  FROM a JOIN tab_events e ON e.store_id = a.store_id AND e.changed_at <= a.as_of
),
ot AS (
  SELECT a.store_id, a.as_of, CAST(count(l.status) AS BIGINT) AS open_tabs
  FROM a LEFT JOIN latest l ON l.store_id = a.store_id AND l.as_of = a.as_of AND l.rn = 1
    AND lower(rtrim(l.status)) = 'open'
  GROUP BY a.store_id, a.as_of
)"""

OPEN_TABS_SQL = f"WITH {_ANCHORS}, {_OPEN_TABS} SELECT * FROM ot"

# Today's settled checks per anchor; then paid guests and covers per anchor.
_CHECKS = """
pay AS (
  SELECT store_id, operation_id, origin, sum(coalesce(amount, 0)) AS total
  FROM payments WHERE coalesce(cancelled, false) = false GROUP BY ALL
),
sc AS (
  SELECT a.store_id, a.as_of, o.origin, o.operation_id, s.sale_mode_id, upper(m.name) AS mode_name,
    s.party_size, CAST(p.total AS DECIMAL(19,4)) AS total
  FROM a
  JOIN operations o ON o.store_id = a.store_id AND o.business_date = a.a_date AND o.op_type = 'sale' AND o.cancelled = false
  JOIN sale_operations s ON s.store_id = o.store_id AND s.operation_id = o.operation_id AND s.origin = o.origin
    AND s.closed AND s.closed_at <= a.as_of
  JOIN sale_modes m ON m.sale_mode_id = s.sale_mode_id
  JOIN pay p ON p.store_id = o.store_id AND p.operation_id = o.operation_id AND p.origin = o.origin
)"""

_PAID = """
pc AS (
  SELECT a.store_id, a.as_of, CAST(coalesce(sum(sc.party_size), 0) AS BIGINT) AS paid_covers,
    CAST(coalesce(sum(sc.total), 0) AS DECIMAL(19,4)) AS paid_total
  FROM a LEFT JOIN sc ON sc.store_id = a.store_id AND sc.as_of = a.as_of
  GROUP BY a.store_id, a.as_of
),
cv AS (
  SELECT ot.store_id, ot.as_of, ot.open_tabs, pc.paid_covers, ot.open_tabs + pc.paid_covers AS covers, pc.paid_total
  FROM ot JOIN pc ON pc.store_id = ot.store_id AND pc.as_of = ot.as_of
)"""

SETTLED_CHECKS_SQL = f"WITH {_ANCHORS}, {_CHECKS} SELECT * FROM sc"

COVERS_SQL = f"WITH {_ANCHORS}, {_OPEN_TABS}, {_CHECKS}, {_PAID} SELECT store_id, as_of, open_tabs, paid_covers, covers FROM cv"

SALE_MODE_SUMMARY_SQL = f"""WITH {_ANCHORS}, {_CHECKS}
SELECT store_id, as_of, sale_mode_id, min(mode_name) AS mode_name,
  CASE WHEN sale_mode_id IN (3, 4) THEN 'people' ELSE 'services' END AS unit,
  CAST(sum(party_size) AS BIGINT) AS paid_covers, CAST(sum(total) AS DECIMAL(19,4)) AS total,
  CAST((CAST(sum(total) * 100 AS HUGEINT) // nullif(sum(party_size), 0)) / 100 AS DECIMAL(19,4)) AS avg_spend
FROM sc GROUP BY store_id, as_of, sale_mode_id"""

# Today's items and discounts per anchor, and month to date.
_TODAY = """
vi AS (SELECT * FROM sale_items WHERE cancelled = false AND transferred = false),
vd AS (SELECT * FROM discounts WHERE amount > 0 AND cancelled = false),
it AS (
  SELECT a.store_id, a.as_of,
    CAST(coalesce(sum(i.amount) FILTER (WHERE i.business_date = a.a_date), 0) AS DECIMAL(19,4)) AS gross_sales,
    CAST(coalesce(sum(i.qty) FILTER (WHERE i.business_date = a.a_date AND i.group_id = 9), 0) AS BIGINT) AS drinks,
    CAST(coalesce(sum(i.qty) FILTER (WHERE i.business_date = a.a_date AND i.group_id = 12), 0) AS DECIMAL(15,3)) AS food_kg,
    CAST(coalesce(sum(i.qty) FILTER (WHERE i.business_date = a.a_date AND i.group_id = 4), 0) AS BIGINT) AS desserts,
    CAST(coalesce(sum(i.qty) FILTER (WHERE i.business_date = a.a_date AND i.group_id = 11), 0) AS BIGINT) AS confectionery,
    CAST(coalesce(sum(i.amount), 0) AS DECIMAL(19,4)) AS month_items
  FROM a LEFT JOIN vi i ON i.store_id = a.store_id AND i.sold_at <= a.as_of
    AND i.business_date BETWEEN date_trunc('month', a.a_date) AND a.a_date
  GROUP BY a.store_id, a.as_of
),
ds AS (
  SELECT a.store_id, a.as_of,
    CAST(coalesce(sum(x.amount) FILTER (WHERE x.business_date = a.a_date), 0) AS DECIMAL(19,4)) AS discount_total,
    CAST(coalesce(sum(x.amount) FILTER (WHERE x.business_date = a.a_date AND upper(rtrim(x.name)) = 'PARTNER TV'), 0) AS DECIMAL(19,4)) AS partner_amount,
    CAST(count(*) FILTER (WHERE x.business_date = a.a_date AND upper(rtrim(x.name)) = 'PARTNER TV') AS BIGINT) AS partner_count,
    CAST(count(*) FILTER (WHERE x.business_date = a.a_date AND contains(upper(rtrim(x.name)), 'PARTNER')) AS BIGINT) AS partner_visits,
    CAST(coalesce(sum(x.amount) FILTER (WHERE x.business_date = a.a_date AND upper(rtrim(x.name)) <> 'PARTNER TV'), 0) AS DECIMAL(19,4)) AS other_amount,
    CAST(count(*) FILTER (WHERE x.business_date = a.a_date AND upper(rtrim(x.name)) <> 'PARTNER TV') AS BIGINT) AS other_count,
    CAST(coalesce(sum(x.amount), 0) AS DECIMAL(19,4)) AS month_discounts
  FROM a LEFT JOIN vd x ON x.store_id = a.store_id AND x.received_at <= a.as_of
    AND x.business_date BETWEEN date_trunc('month', a.a_date) AND a.a_date
  GROUP BY a.store_id, a.as_of
)"""

GROSS_SALES_SQL = f"WITH {_ANCHORS}, {_TODAY} SELECT store_id, as_of, gross_sales FROM it"
DISCOUNT_TOTAL_SQL = f"WITH {_ANCHORS}, {_TODAY} SELECT store_id, as_of, discount_total FROM ds"
CATEGORY_QUANTITIES_SQL = f"""WITH {_ANCHORS}, {_TODAY}
SELECT store_id, as_of, drinks, food_kg, desserts, confectionery FROM it"""
DISCOUNT_CLASSES_SQL = f"""WITH {_ANCHORS}, {_TODAY}
SELECT store_id, as_of, partner_amount, partner_count, partner_visits, other_amount, other_count FROM ds"""
MONTH_TO_DATE_SQL = f"""WITH {_ANCHORS}, {_TODAY}
SELECT it.store_id, it.as_of, CAST(it.month_items - ds.month_discounts AS DECIMAL(19,4)) AS month_to_date
FROM it JOIN ds ON ds.store_id = it.store_id AND ds.as_of = it.as_of"""

PERIOD_DISCOUNT_TOTAL_SQL = f"""WITH {_ANCHORS}
SELECT a.store_id, a.as_of, CAST(coalesce(sum(x.amount), 0) AS DECIMAL(19,4)) AS period_discounts
FROM a LEFT JOIN discounts x ON x.store_id = a.store_id AND x.amount > 0 AND x.cancelled = false
  AND x.business_date > DATE '2017-01-02' AND x.received_at <= a.as_of
GROUP BY a.store_id, a.as_of"""

# Net revenue and average ticket per anchor.
_NET = """
nr AS (
  SELECT it.store_id, it.as_of, it.gross_sales, ds.discount_total,
    CAST(it.gross_sales - ds.discount_total AS DECIMAL(19,4)) AS net_revenue, cv.covers,
    CAST(coalesce(
      (sign(it.gross_sales - ds.discount_total) * (abs(CAST((it.gross_sales - ds.discount_total) * 10000 AS HUGEINT)) // nullif(cv.covers, 0)))
      / 10000, 0) AS DECIMAL(19,4)) AS average_ticket
  FROM it JOIN ds USING (store_id, as_of) JOIN cv USING (store_id, as_of)
)"""

NET_REVENUE_SQL = f"""WITH {_ANCHORS}, {_OPEN_TABS}, {_CHECKS}, {_PAID}, {_TODAY}, {_NET}
SELECT store_id, as_of, gross_sales, discount_total, net_revenue, average_ticket FROM nr"""

_PROJECTION = """
cp AS (
  SELECT cv.store_id, cv.as_of, cv.covers,
    CAST(CASE WHEN tb.after_days > 0 THEN cv.covers + tb.after_avg ELSE 0 END AS BIGINT) AS projected_covers,
    CAST(CASE WHEN tb.before_days > 0 THEN cv.covers - tb.before_avg ELSE 0 END AS BIGINT) AS covers_vs_avg,
    CAST(CASE WHEN tb.before_days > 0 THEN cv.covers - tb.before_max ELSE 0 END AS BIGINT) AS covers_vs_max
  FROM cv JOIN tb USING (store_id, as_of)
)"""

COVER_PROJECTION_SQL = f"""WITH {_ANCHORS}, {_TRAFFIC}, {_OPEN_TABS}, {_CHECKS}, {_PAID}, {_PROJECTION} SELECT * FROM cp"""

PROJECTED_REVENUE_SQL = f"""WITH {_ANCHORS}, {_TRAFFIC}, {_OPEN_TABS}, {_CHECKS}, {_PAID}, {_TODAY}, {_NET}, {_PROJECTION}
SELECT store_id, as_of, CAST(nr.average_ticket * cp.projected_covers AS DECIMAL(19,4)) AS projected_revenue
FROM nr JOIN cp USING (store_id, as_of)"""

# History of net revenue, partner visits and food per comparable day.
_HISTORY = """
rev AS (
  SELECT cd.store_id, cd.as_of, cd.day, CAST(round(sum(t.subtotal), 2) AS DECIMAL(15,2)) AS revenue
  FROM cd JOIN tickets t ON t.store_id = cd.store_id AND CAST(t.opened_at AS DATE) = cd.day
  WHERE t.opened_at <= cd.as_of AND CAST(t.opened_at AS TIME) < cd.cut AND t.cancelled = false
  GROUP BY ALL
),
dis AS (
  SELECT cd.store_id, cd.as_of, cd.day, CAST(sum(x.amount) AS DECIMAL(19,4)) AS discounts
  FROM cd JOIN discounts x ON x.store_id = cd.store_id AND x.business_date = cd.day
  WHERE x.received_at <= cd.as_of AND x.amount > 0 AND x.cancelled = false
  GROUP BY ALL
),
dnr AS (
  SELECT store_id, as_of, day, revenue, discounts, CAST(revenue - discounts AS DECIMAL(19,4)) AS net
  FROM rev JOIN dis USING (store_id, as_of, day)
),
nrb AS (
  SELECT a.store_id, a.as_of,
    CAST(coalesce(sign(sum(net)) * ((abs(CAST(sum(net) * 10000 AS HUGEINT)) * 2 + count(net)) // (2 * nullif(count(net), 0))) / 10000, 0) AS DECIMAL(19,4)) AS revenue_avg,
    CAST(coalesce(min(net), 0) AS DECIMAL(19,4)) AS revenue_min,
    CAST(coalesce(max(net), 0) AS DECIMAL(19,4)) AS revenue_max
  FROM a LEFT JOIN dnr ON dnr.store_id = a.store_id AND dnr.as_of = a.as_of
  GROUP BY a.store_id, a.as_of
),
pv AS (
  SELECT cd.store_id, cd.as_of, cd.day, count(*) AS n
  FROM cd JOIN discounts x ON x.store_id = cd.store_id AND x.business_date = cd.day
  WHERE x.received_at <= cd.as_of AND CAST(x.received_at AS TIME) < cd.cut AND x.amount > 0 AND x.cancelled = false
    AND contains(upper(rtrim(x.name)), 'PARTNER')
  GROUP BY ALL
),
pvb AS (
  SELECT a.store_id, a.as_of, CAST(coalesce(sum(n) // nullif(count(n), 0), 0) AS BIGINT) AS partner_visits_avg
  FROM a LEFT JOIN pv ON pv.store_id = a.store_id AND pv.as_of = a.as_of
  GROUP BY a.store_id, a.as_of
)"""

DAILY_NET_REVENUE_SQL = f"WITH {_ANCHORS}, {_HISTORY} SELECT * FROM dnr"
NET_REVENUE_BASELINE_SQL = f"WITH {_ANCHORS}, {_HISTORY} SELECT * FROM nrb"
PARTNER_VISIT_BASELINE_SQL = f"WITH {_ANCHORS}, {_HISTORY} SELECT * FROM pvb"

# Food weight baselines and per-guest measures.
_FOOD = """
kgd AS (
  SELECT cd.store_id, cd.as_of, cd.day, sum(i.qty) AS kg
  FROM cd JOIN sale_items i ON i.store_id = cd.store_id AND i.business_date = cd.day
  WHERE i.sold_at <= cd.as_of AND CAST(i.sold_at AS TIME) < cd.cut AND i.group_id = 12
    AND i.cancelled = false AND i.transferred = false
  GROUP BY ALL
),
fb AS (
  SELECT a.store_id, a.as_of,
    CAST(coalesce((CAST(sum(x.kg) * 2000 AS HUGEINT) + count(x.kg)) // nullif(2 * count(x.kg), 0) / 1000, 0)
      AS DECIMAL(15,3)) AS food_kg_avg,
    CAST(coalesce(
      ((sum(r18) * 2 + count(r18)) // nullif(2 * count(r18), 0) + 500000000000000) // 1000000000000000 / 1000, 0)
      AS DECIMAL(15,3)) AS food_per_cover_avg
  FROM a LEFT JOIN (
    SELECT kgd.store_id, kgd.as_of,
      -- kg per ticket in units of 1e-18, rounded half up
      (CAST(kgd.kg * 1000 AS HUGEINT) * 2000000000000000 + dt.n) // (2 * dt.n) AS r18, kgd.kg
    FROM kgd LEFT JOIN dt ON dt.store_id = kgd.store_id AND dt.as_of = kgd.as_of AND dt.day = kgd.day
      AND dt.side = 'before'
  ) x ON x.store_id = a.store_id AND x.as_of = a.as_of
  GROUP BY a.store_id, a.as_of
)"""

FOOD_BASELINES_SQL = f"WITH {_ANCHORS}, {_TRAFFIC}, {_FOOD} SELECT * FROM fb"

FOOD_PER_COVER_SQL = f"""WITH {_ANCHORS}, {_OPEN_TABS}, {_CHECKS}, {_PAID}, {_TODAY}
SELECT it.store_id, it.as_of,
  CAST(coalesce((CAST(it.food_kg * 2000 AS HUGEINT) + cv.covers) // nullif(2 * cv.covers, 0) / 1000, 0)
    AS DECIMAL(15,3)) AS food_per_cover
FROM it JOIN cv USING (store_id, as_of)"""

REVENUE_FROM_PAID_AVERAGE_SQL = f"""WITH {_ANCHORS}, {_OPEN_TABS}, {_CHECKS}, {_PAID},
sp AS (
  SELECT store_id, as_of, covers,
    CAST(coalesce((CAST(paid_total * 100 AS HUGEINT) // nullif(paid_covers, 0)) / 100, 0) AS DECIMAL(19,4)) AS paid_spend
  FROM cv
)
SELECT store_id, as_of, paid_spend, CAST(paid_spend * covers AS DECIMAL(19,4)) AS revenue_estimate FROM sp"""

DAILY_SERIES_ORDERED_SQL = f"""WITH {_ANCHORS}, {_HISTORY}
SELECT store_id, as_of, day, rev.revenue, dis.discounts
FROM rev FULL JOIN dis USING (store_id, as_of, day)
ORDER BY store_id, as_of, day"""

ATTACH_DAY_TOTAL_SQL = """
SELECT line_id, store_id, business_date, amount,
  CAST(sum(amount) OVER (PARTITION BY store_id, business_date) AS DECIMAL(19,4)) AS day_total
FROM sale_items WHERE cancelled = false AND transferred = false
"""

# Settled checks on any day, each origin on its own.
_ALL_CHECKS = """
pay AS (
  SELECT store_id, operation_id, origin, sum(coalesce(amount, 0)) AS total
  FROM payments WHERE coalesce(cancelled, false) = false GROUP BY ALL
),
chk AS (
  SELECT o.store_id, o.origin, o.operation_id, o.business_date, s.sale_mode_id, s.party_size, p.total
  FROM operations o
  JOIN sale_operations s ON s.store_id = o.store_id AND s.operation_id = o.operation_id AND s.origin = o.origin AND s.closed
  JOIN sale_modes m ON m.sale_mode_id = s.sale_mode_id
  JOIN pay p ON p.store_id = o.store_id AND p.operation_id = o.operation_id AND p.origin = o.origin
  WHERE o.op_type = 'sale' AND o.cancelled = false
)"""

PARTY_SIZE_DISTRIBUTION_SQL = f"""WITH {_ALL_CHECKS}
SELECT store_id, sale_mode_id, party_size, count(*) AS checks FROM chk GROUP BY ALL"""

UNPAID_CLOSED_SALES_SQL = """
SELECT o.origin, o.operation_id, o.store_id, o.business_date, s.sale_mode_id, s.party_size
FROM operations o
JOIN sale_operations s ON s.store_id = o.store_id AND s.operation_id = o.operation_id AND s.origin = o.origin AND s.closed
WHERE o.op_type = 'sale' AND o.cancelled = false
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.store_id = o.store_id AND p.operation_id = o.operation_id
                  AND p.origin = o.origin AND coalesce(p.cancelled, false) = false)
"""

ARCHIVE_LIVE_OVERLAP_SQL = """
SELECT l.store_id, l.operation_id, l.business_date, sa.closed AS closed_archive, sl.closed AS closed_live,
  sa.closed IS DISTINCT FROM sl.closed AS states_differ
FROM operations l
JOIN operations r ON r.store_id = l.store_id AND r.operation_id = l.operation_id AND r.origin = 'archive'
LEFT JOIN sale_operations sa ON sa.store_id = l.store_id AND sa.operation_id = l.operation_id AND sa.origin = 'archive'
LEFT JOIN sale_operations sl ON sl.store_id = l.store_id AND sl.operation_id = l.operation_id AND sl.origin = 'live'
WHERE l.origin = 'live'
"""

PAYMENT_METHOD_MIX_SQL = """
SELECT p.store_id, CAST(date_trunc('month', o.business_date) AS DATE) AS month, p.method,
  count(*) AS payments, CAST(sum(coalesce(p.amount, 0)) AS DECIMAL(19,4)) AS amount
FROM payments p JOIN operations o ON o.store_id = p.store_id AND o.operation_id = p.operation_id AND o.origin = p.origin
WHERE coalesce(p.cancelled, false) = false
GROUP BY ALL
"""

HOLIDAY_EFFECT_SQL = """
WITH h AS (SELECT DISTINCT day FROM holidays WHERE day IS NOT NULL),
d AS (SELECT store_id, CAST(opened_at AS DATE) AS day, count(*) AS n FROM tickets GROUP BY ALL),
c AS (
  SELECT d.*, dayofweek(day) AS wd,
    day IN (SELECT day FROM h) AS hol,
    CAST(day - INTERVAL 1 DAY AS DATE) IN (SELECT day FROM h) AS hb,
    CAST(day + INTERVAL 1 DAY AS DATE) IN (SELECT day FROM h) AS ha
  FROM d
)
SELECT store_id,
  CASE WHEN hol THEN 'holiday'
       WHEN (wd = 5 AND hb) OR (wd = 1 AND ha) THEN 'bridge'
       WHEN wd = 6 THEN 'saturday' WHEN wd = 0 THEN 'sunday' ELSE 'working' END AS day_class,
  count(*) AS days, sum(n) AS tickets, sum(n) / count(*) AS avg_tickets
FROM c GROUP BY ALL
"""

WEEKDAY_HOUR_PROFILE_SQL = """
WITH days AS (
  SELECT store_id, dayofweek(CAST(opened_at AS DATE)) + 1 AS weekday, count(DISTINCT CAST(opened_at AS DATE)) AS days
  FROM tickets GROUP BY ALL
)
SELECT t.store_id, dayofweek(t.opened_at) + 1 AS weekday, CAST(hour(t.opened_at) AS INTEGER) AS hour, count(*) AS tickets,
  min(days.days) AS days, count(*) / min(days.days) AS avg_tickets
FROM tickets t JOIN days ON days.store_id = t.store_id AND days.weekday = dayofweek(t.opened_at) + 1
GROUP BY t.store_id, dayofweek(t.opened_at) + 1, hour(t.opened_at)
"""

CANCELLATION_RATES_SQL = """
WITH t AS (SELECT store_id, CAST(date_trunc('month', opened_at) AS DATE) AS month, count(*) AS tickets,
             count(*) FILTER (WHERE cancelled) AS cancelled_tickets FROM tickets GROUP BY ALL),
i AS (SELECT store_id, CAST(date_trunc('month', business_date) AS DATE) AS month, count(*) AS item_lines,
             count(*) FILTER (WHERE cancelled) AS cancelled_lines FROM sale_items GROUP BY ALL),
d AS (SELECT store_id, CAST(date_trunc('month', business_date) AS DATE) AS month, count(*) AS discount_rows,
             count(*) FILTER (WHERE cancelled) AS cancelled_discounts FROM discounts GROUP BY ALL)
SELECT store_id, month, coalesce(tickets, 0) AS tickets, coalesce(cancelled_tickets, 0) AS cancelled_tickets,
  coalesce(item_lines, 0) AS item_lines, coalesce(cancelled_lines, 0) AS cancelled_lines,
  coalesce(discount_rows, 0) AS discount_rows, coalesce(cancelled_discounts, 0) AS cancelled_discounts
FROM t FULL JOIN i USING (store_id, month) FULL JOIN d USING (store_id, month)
"""

BUSINESS_DATE_DRIFT_SQL = """
SELECT 'sale_items' AS table_name, store_id, count(*) AS total_rows,
  count(*) FILTER (WHERE business_date <> CAST(sold_at AS DATE)) AS drifted_rows,
  CAST(min(hour(sold_at)) FILTER (WHERE business_date <> CAST(sold_at AS DATE)) AS INTEGER) AS earliest_hour_drifted
FROM sale_items GROUP BY store_id
UNION ALL
SELECT 'discounts', store_id, count(*),
  count(*) FILTER (WHERE business_date <> CAST(received_at AS DATE)),
  CAST(min(hour(received_at)) FILTER (WHERE business_date <> CAST(received_at AS DATE)) AS INTEGER)
FROM discounts GROUP BY store_id
"""

DISCOUNT_MIX_MONTHLY_SQL = """
SELECT store_id, CAST(date_trunc('month', business_date) AS DATE) AS month,
  CAST(coalesce(sum(amount) FILTER (WHERE upper(rtrim(name)) = 'PARTNER TV'), 0) AS DECIMAL(19,4)) AS partner_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE contains(upper(rtrim(name)), 'PARTNER')), 0) AS DECIMAL(19,4)) AS keyword_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE upper(rtrim(name)) <> 'PARTNER TV'), 0) AS DECIMAL(19,4)) AS other_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE name IS NULL), 0) AS DECIMAL(19,4)) AS unnamed_amount,
  CAST(sum(amount) AS DECIMAL(19,4)) AS total_amount
FROM discounts WHERE amount > 0 AND cancelled = false
GROUP BY ALL
"""

DAILY_FOOD_PER_COVER_SQL = """
WITH f AS (SELECT store_id, business_date AS day, sum(qty) AS food FROM sale_items
           WHERE cancelled = false AND transferred = false AND group_id = 12 GROUP BY ALL),
t AS (SELECT store_id, CAST(opened_at AS DATE) AS day, count(*) AS n FROM tickets GROUP BY ALL)
SELECT store_id, day, CAST(coalesce(food, 0) AS DECIMAL(15,3)) AS food_kg, coalesce(n, 0) AS tickets,
  CAST((CAST(coalesce(food, 0) * 2000 AS HUGEINT) + n) // nullif(2 * n, 0) / 1000 AS DECIMAL(15,3)) AS food_per_ticket
FROM f FULL JOIN t USING (store_id, day)
"""

STORE_DAY_CLOSE_SQL = f"""WITH {_ALL_CHECKS},
k AS (
  SELECT store_id, CAST(opened_at AS DATE) AS day FROM tickets
  UNION SELECT store_id, business_date FROM sale_items
  UNION SELECT store_id, business_date FROM discounts
  UNION SELECT store_id, business_date FROM operations
),
t AS (SELECT store_id, CAST(opened_at AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE cancelled) AS c
      FROM tickets GROUP BY ALL),
i AS (SELECT store_id, business_date AS day, sum(amount) AS gross, sum(qty) FILTER (WHERE group_id = 12) AS food
      FROM sale_items WHERE cancelled = false AND transferred = false GROUP BY ALL),
d AS (SELECT store_id, business_date AS day, sum(amount) AS disc FROM discounts
      WHERE amount > 0 AND cancelled = false GROUP BY ALL),
p AS (SELECT store_id, business_date AS day, sum(party_size) AS guests FROM chk GROUP BY ALL)
SELECT k.store_id, k.day, coalesce(t.n, 0) AS tickets, coalesce(t.c, 0) AS cancelled_tickets,
  CAST(coalesce(i.gross, 0) AS DECIMAL(19,4)) AS gross_sales, CAST(coalesce(d.disc, 0) AS DECIMAL(19,4)) AS discounts,
  CAST(coalesce(i.gross, 0) - coalesce(d.disc, 0) AS DECIMAL(19,4)) AS net_revenue,
  CAST(coalesce(p.guests, 0) AS BIGINT) AS paid_covers, CAST(coalesce(i.food, 0) AS DECIMAL(15,3)) AS food_kg
FROM k LEFT JOIN t USING (store_id, day) LEFT JOIN i USING (store_id, day)
  LEFT JOIN d USING (store_id, day) LEFT JOIN p USING (store_id, day)
"""

LATEST_SAMPLE_PER_MINUTE_SQL = """
SELECT store_id, CAST(sampled_at AS DATE) AS day, strftime(sampled_at, '%H:%M') AS minute,
  arg_max(open_tabs, sampled_at) AS open_tabs
FROM occupancy_samples GROUP BY ALL
"""

OCCUPANCY_UNTIL_CLOSE_SQL = """
WITH c AS (SELECT store_id, CAST(sampled_at AS DATE) AS day, min(sampled_at) AS close FROM occupancy_samples
           WHERE hour(sampled_at) >= 17 AND open_tabs = 0 GROUP BY ALL)
SELECT DISTINCT s.store_id, s.sampled_at, s.open_tabs
FROM occupancy_samples s LEFT JOIN c ON c.store_id = s.store_id AND c.day = CAST(s.sampled_at AS DATE)
WHERE c.close IS NULL OR s.sampled_at <= c.close
"""

SERVICE_HOURS_SAMPLES_SQL = """
SELECT store_id, sampled_at, open_tabs FROM occupancy_samples
WHERE CAST(sampled_at AS TIME) > TIME '11:30:00' AND CAST(sampled_at AS TIME) <= TIME '18:59:00'
"""

TAB_SESSIONS_SQL = """
WITH e AS (
  SELECT DISTINCT change_id, store_id, tab_id, changed_at, lower(rtrim(status)) = 'open' AS is_open
  FROM tab_events WHERE lower(rtrim(status)) IN ('open', 'closed')
),
s AS (
  SELECT *, coalesce(lag(is_open) OVER (PARTITION BY store_id, tab_id ORDER BY changed_at, change_id), false) AS prev
  FROM e
),
turns AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY store_id, tab_id ORDER BY changed_at, change_id) AS next_at
  FROM s WHERE is_open <> prev
)
SELECT store_id, tab_id, changed_at AS opened_at, next_at AS closed_at FROM turns WHERE is_open
"""

STALE_OPEN_TABS_SQL = f"""WITH {_ANCHORS},
latest AS (
  SELECT a.store_id, a.as_of, e.tab_id, e.status, e.changed_at,
    row_number() OVER (PARTITION BY a.store_id, a.as_of, e.tab_id ORDER BY e.changed_at DESC, e.change_id DESC) AS rn
  FROM a JOIN tab_events e ON e.store_id = a.store_id AND e.changed_at <= a.as_of
)
SELECT store_id, as_of, tab_id, changed_at AS last_change FROM latest
WHERE rn = 1 AND lower(rtrim(status)) = 'open' AND changed_at < as_of - INTERVAL 12 HOUR
"""

OPEN_TABS_SERIES_SQL = """
WITH p AS (SELECT DISTINCT store_id, CAST(as_of AS DATE) AS day FROM anchors),
ticks AS (
  SELECT p.store_id, CAST(p.day AS TIMESTAMP) + to_minutes(CAST(g.m AS BIGINT)) AS tick
  FROM p, range(691, 1140) AS g(m)
),
latest AS (
  SELECT t.store_id, t.tick, e.status,
    row_number() OVER (PARTITION BY t.store_id, t.tick, e.tab_id ORDER BY e.changed_at DESC, e.change_id DESC) AS rn
  FROM ticks t JOIN tab_events e ON e.store_id = t.store_id AND e.changed_at <= t.tick
)
SELECT t.store_id, t.tick, count(l.status) AS open_tabs
FROM ticks t LEFT JOIN latest l ON l.store_id = t.store_id AND l.tick = t.tick AND l.rn = 1
  AND lower(rtrim(l.status)) = 'open'
GROUP BY t.store_id, t.tick
"""

MINUTE_ROLLUP_SQL = """
WITH t AS (
  SELECT store_id, CAST(opened_at AS DATE) AS day, CAST(hour(opened_at) * 60 + minute(opened_at) AS INTEGER) AS minute,
    count(*) AS tickets,
    count(*) FILTER (WHERE CAST(opened_at AS TIME) = make_time(hour(opened_at), minute(opened_at), 0)) AS tickets_on_minute,
    sum(subtotal) FILTER (WHERE NOT cancelled) AS ticket_revenue
  FROM tickets GROUP BY ALL
),
i AS (
  SELECT store_id, business_date AS day, CAST(hour(sold_at) * 60 + minute(sold_at) AS INTEGER) AS minute,
    sum(amount) AS item_amount, sum(qty) FILTER (WHERE group_id = 12) AS food_kg
  FROM sale_items WHERE cancelled = false AND transferred = false GROUP BY ALL
),
d AS (
  SELECT store_id, business_date AS day, CAST(hour(received_at) * 60 + minute(received_at) AS INTEGER) AS minute,
    sum(amount) AS discount_amount, count(*) FILTER (WHERE contains(upper(rtrim(name)), 'PARTNER')) AS partner_visits
  FROM discounts WHERE amount > 0 AND cancelled = false GROUP BY ALL
)
SELECT store_id, day, minute, coalesce(tickets, 0) AS tickets, coalesce(tickets_on_minute, 0) AS tickets_on_minute,
  CAST(coalesce(ticket_revenue, 0) AS DECIMAL(19,4)) AS ticket_revenue,
  CAST(coalesce(item_amount, 0) AS DECIMAL(19,4)) AS item_amount, CAST(coalesce(food_kg, 0) AS DECIMAL(15,3)) AS food_kg,
  CAST(coalesce(discount_amount, 0) AS DECIMAL(19,4)) AS discount_amount, coalesce(partner_visits, 0) AS partner_visits
FROM t FULL JOIN i USING (store_id, day, minute) FULL JOIN d USING (store_id, day, minute)
"""

KPI_SNAPSHOT_SQL = f"""WITH {_ANCHORS}, {_TRAFFIC}, {_OPEN_TABS}, {_CHECKS}, {_PAID}, {_TODAY}, {_NET}, {_PROJECTION},
{_HISTORY}, {_FOOD}
SELECT cp.store_id, cp.as_of, cp.covers, cp.projected_covers, cp.covers_vs_avg, cp.covers_vs_max,
  tb.before_avg, tb.before_min, tb.before_max, tb.after_avg, tb.after_min, tb.after_max,
  nr.net_revenue, nrb.revenue_avg, nrb.revenue_min, nrb.revenue_max, nr.average_ticket, ds.discount_total,
  ds.partner_amount, ds.partner_count, ds.other_amount, ds.other_count, ds.partner_visits, pvb.partner_visits_avg,
  it.drinks, it.food_kg, it.desserts, it.confectionery, cv.open_tabs,
  CAST(it.month_items - ds.month_discounts AS DECIMAL(19,4)) AS month_to_date,
  fb.food_kg_avg,
  CAST(coalesce((CAST(it.food_kg * 2000 AS HUGEINT) + cv.covers) // nullif(2 * cv.covers, 0) / 1000, 0)
    AS DECIMAL(15,3)) AS food_per_cover,
  fb.food_per_cover_avg, CAST(nr.average_ticket * cp.projected_covers AS DECIMAL(19,4)) AS projected_revenue
FROM cp JOIN tb USING (store_id, as_of) JOIN nr USING (store_id, as_of) JOIN nrb USING (store_id, as_of)
  JOIN ds USING (store_id, as_of) JOIN pvb USING (store_id, as_of) JOIN it USING (store_id, as_of)
  JOIN cv USING (store_id, as_of) JOIN fb USING (store_id, as_of)
"""

_TABLE_COLUMNS = {
    "tickets": "ticket_id, store_id, opened_at, subtotal, cancelled",
    "operations": "operation_id, store_id, origin, business_date, op_type, cancelled",
    "sale_operations": "operation_id, store_id, origin, sale_mode_id, party_size, closed, closed_at",
    "payments": "payment_id, operation_id, store_id, origin, method, amount, cancelled",
    "sale_modes": "sale_mode_id, name",
    "tab_events": "change_id, store_id, tab_id, changed_at, status",
    "sale_items": "line_id, store_id, operation_id, business_date, sold_at, group_id, item_code, description, qty, "
                  "amount, cancelled, transferred",
    "discounts": "discount_id, store_id, operation_id, business_date, received_at, name, amount, cancelled",
    "holidays": "day, label",
    "anchors": "store_id, as_of",
    "occupancy_samples": "store_id, sampled_at, open_tabs",
}

REPEATED_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {c} FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {c} FROM {t})) AS repeated_rows"
    for t, c in _TABLE_COLUMNS.items()
)

# Columns each table promises never to leave NULL; a row with one of them NULL is quarantined.
_NOT_NULL = {
    "tickets": "ticket_id, store_id, opened_at, cancelled",
    "operations": "operation_id, store_id, origin, business_date, op_type, cancelled",
    "sale_operations": "operation_id, store_id, origin, sale_mode_id, closed",
    "payments": "payment_id, operation_id, store_id, origin, method",
    "sale_modes": "sale_mode_id, name",
    "tab_events": "change_id, store_id, tab_id, changed_at, status",
    "sale_items": "line_id, store_id, operation_id, business_date, sold_at, item_code, description, qty, amount, cancelled",
    "discounts": "discount_id, store_id, operation_id, business_date, received_at, amount",
    "holidays": "day",
    "anchors": "store_id, as_of",
    "occupancy_samples": "store_id, sampled_at, open_tabs",
}


def _ingest_counts(tables) -> str:
    parts = []
    for t in tables:
        bad = " OR ".join(f"{c.strip()} IS NULL" for c in _NOT_NULL[t].split(","))
        parts.append(
            f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE {bad}) AS rows_quarantined, "
            f"count(*) FILTER (WHERE NOT ({bad})) AS rows_written FROM {t}"
        )
    return "\nUNION ALL\n".join(parts)


INGEST_POS_TABLES_SQL = _ingest_counts(_TABLE_COLUMNS)
STREAM_INGEST_POS_TABLES_SQL = _ingest_counts(
    ("tickets", "operations", "sale_operations", "payments", "tab_events", "sale_items", "discounts", "occupancy_samples")
)

WRITE_OCCUPANCY_LOG_SQL = f"""
WITH kept AS ({OCCUPANCY_UNTIL_CLOSE_SQL})
SELECT store_id, CAST(sampled_at AS DATE) AS day, strftime(sampled_at, '%H:%M') AS minute,
  arg_max(open_tabs, sampled_at) AS open_tabs
FROM kept GROUP BY ALL
"""


def _grid_sql() -> str:
    import datetime as dt

    days = [dt.date(2017, 3, 4) + dt.timedelta(days=i) for i in range(28)]
    quote = '"'
    cells = ", ".join(
        f"max(open_tabs) FILTER (WHERE day = DATE '{x.isoformat()}') AS {quote}{x.strftime('%y%m%d')}{quote}"
        for x in days
    )
    return f"""
WITH log AS ({WRITE_OCCUPANCY_LOG_SQL}),
grid AS (
  SELECT s.store_id, strftime(TIMESTAMP '2000-01-01' + to_minutes(CAST(g.m AS BIGINT)), '%H:%M') AS minute
  FROM (SELECT DISTINCT store_id FROM log) s, range(691, 1140) AS g(m)
)
SELECT grid.store_id, grid.minute, {cells}
FROM grid LEFT JOIN log ON log.store_id = grid.store_id AND log.minute = grid.minute
GROUP BY grid.store_id, grid.minute
"""


OCCUPANCY_GRID_SQL = _grid_sql()

STREAM_OCCUPANCY_SQL = """
SELECT store_id, date_trunc('minute', sampled_at) AS window_start, arg_max(open_tabs, sampled_at) AS open_tabs
FROM occupancy_samples GROUP BY ALL
"""

STREAM_UNTIL_CLOSE_SQL = OCCUPANCY_UNTIL_CLOSE_SQL

STREAM_OPEN_TABS_SQL = """
WITH latest AS (
  SELECT store_id, tab_id, status,
    row_number() OVER (PARTITION BY store_id, tab_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM tab_events
)
SELECT store_id, count(*) FILTER (WHERE rn = 1 AND lower(rtrim(status)) = 'open') AS open_tabs
FROM latest GROUP BY store_id
"""

STREAM_DAILY_TOTALS_SQL = """
WITH i AS (SELECT store_id, business_date, sum(amount) AS g FROM sale_items
           WHERE cancelled = false AND transferred = false GROUP BY ALL),
d AS (SELECT store_id, business_date, sum(amount) AS x FROM discounts WHERE amount > 0 AND cancelled = false GROUP BY ALL)
SELECT store_id, business_date, CAST(coalesce(g, 0) AS DECIMAL(19,4)) AS gross_sales,
  CAST(coalesce(x, 0) AS DECIMAL(19,4)) AS discounts, CAST(coalesce(g, 0) - coalesce(x, 0) AS DECIMAL(19,4)) AS net
FROM i FULL JOIN d USING (store_id, business_date)
"""

STREAM_SNAPSHOTS_SQL = KPI_SNAPSHOT_SQL

TREND_VS_PREVIOUS_SQL = f"""
WITH k AS ({KPI_SNAPSHOT_SQL}),
m AS (
  SELECT store_id, as_of, metric, CAST(value AS DECIMAL(19,4)) AS value FROM k
  UNPIVOT (value FOR metric IN (projected_revenue, average_ticket, projected_covers, covers_vs_avg, covers_vs_max))
),
p AS (
  SELECT *, CAST(coalesce(lag(value) OVER (PARTITION BY store_id, metric ORDER BY as_of), 0) AS DECIMAL(19,4)) AS previous
  FROM m
)
SELECT store_id, as_of, metric, value, previous,
  CASE WHEN value > previous THEN 'up' WHEN value = previous THEN 'flat' ELSE 'down' END AS direction
FROM p
"""

STREAM_TRENDS_SQL = TREND_VS_PREVIOUS_SQL

TREND_VS_BASELINE_SQL = f"""
WITH k AS ({KPI_SNAPSHOT_SQL}),
m AS (
  SELECT store_id, as_of, 'food_kg' AS metric, food_kg AS value, food_kg_avg AS baseline FROM k
  UNION ALL
  SELECT store_id, as_of, 'food_per_cover', food_per_cover, food_per_cover_avg FROM k
)
SELECT *, CASE WHEN value > baseline THEN 'up' WHEN value = baseline THEN 'flat' ELSE 'down' END AS direction FROM m
"""
