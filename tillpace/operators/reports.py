"""Dashboard reports: one filled template per snapshot row.

A template is text with ``{{name}}`` placeholders. It is split once on the
driver into literal pieces and placeholder names, and becomes a single
``concat`` of literals and formatted columns, evaluated by Spark on every
row; no Python runs per row. Decimals use a comma and no thousands
separator. Trend placeholders show the value, a green up or red down mark
against the store's previous snapshot (none when equal), and the compared
value in brackets.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpace.functions.columns import MONEY, WEIGHT
from tillpace.operators.trends import BASELINE_PAIRS, TREND_METRICS

PLACEHOLDER = re.compile(r"\{\{\s*([a-z_]+)\s*\}\}")

DEFAULT_TEMPLATE = """<html><head><meta charset="utf-8"><meta http-equiv="refresh" content="60">
<title>Store {{store_id}}</title></head><body>
<h1>Store {{store_id}} on {{date}} at {{time}}</h1>
<table>
<tr><td>Guests so far</td><td>{{covers}}</td><td>open tabs {{open_tabs}}</td></tr>
<tr><td>Projected guests</td><td>{{trend_projected_covers}}</td></tr>
<tr><td>Against the usual pace</td><td>{{trend_covers_vs_avg}}</td><td>against the best day {{trend_covers_vs_max}}</td></tr>
<tr><td>Usual guests by now</td><td>{{before_min}} / {{before_avg}} / {{before_max}}</td></tr>
<tr><td>Usual guests still to come</td><td>{{after_min}} / {{after_avg}} / {{after_max}}</td></tr>
<tr><td>Net revenue</td><td>{{net_revenue}}</td><td>usual {{revenue_min}} / {{revenue_avg}} / {{revenue_max}}</td></tr>
<tr><td>Average ticket</td><td>{{trend_average_ticket}}</td></tr>
<tr><td>Projected revenue</td><td>{{trend_projected_revenue}}</td></tr>
<tr><td>Month to date</td><td>{{month_to_date}}</td></tr>
<tr><td>Discounts</td><td>{{discount_total}}</td></tr>
<tr><td>Partner</td><td>{{partner_amount}} ({{partner_count}})</td><td>visits {{partner_visits}}, usual {{partner_visits_avg}}</td></tr>
<tr><td>Other discounts</td><td>{{other_amount}} ({{other_count}})</td></tr>
<tr><td>Food (kg)</td><td>{{trend_food_kg}}</td></tr>
<tr><td>Food per guest (kg)</td><td>{{trend_food_per_cover}}</td></tr>
<tr><td>Drinks, desserts, sweets</td><td>{{drinks}}, {{desserts}}, {{confectionery}}</td></tr>
</table></body></html>
"""

UP = '<span style="color:green">&#9650;</span>'
DOWN = '<span style="color:red">&#9660;</span>'


def split_template(template: str) -> list[tuple[str, str]]:
    """The template as ('text', literal) and ('field', name) pieces in order."""
    pieces, pos = [], 0
    for m in PLACEHOLDER.finditer(template):
        if m.start() > pos:
            pieces.append(("text", template[pos:m.start()]))
        pieces.append(("field", m.group(1)))
        pos = m.end()
    if pos < len(template):
        pieces.append(("text", template[pos:]))
    return pieces


def comma_decimal(c: Column, scale: int) -> Column:
    """Fixed decimals with a comma separator and no thousands separator; 0 for NULL."""
    fixed = F.coalesce(c, F.lit(0)).cast(f"decimal(38,{scale})").cast("string")
    return F.translate(fixed, ".", ",")


def _scale_of(dtype: str) -> int | None:
    m = re.match(r"decimal\(\d+,(\d+)\)", dtype)
    return int(m.group(1)) if m else None


def format_column(df: DataFrame, name: str) -> Column:
    """A snapshot column as report text: money with 2 decimals, weights with 3, integers as they are."""
    dtype = dict(df.dtypes)[name]
    scale = _scale_of(dtype)
    if scale is not None:
        return comma_decimal(F.col(name), 2 if scale == 4 else scale)
    return F.coalesce(F.col(name).cast("string"), F.lit("0"))


def _trend_text(value: Column, other: Column, scale: int) -> Column:
    mark = F.when(value > other, F.lit(UP)).when(value < other, F.lit(DOWN)).otherwise(F.lit(""))
    return F.concat(comma_decimal(value, scale), F.lit(" "), mark, F.lit(" ("), comma_decimal(other, scale), F.lit(")"))


def render_reports(snapshots: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """One report per snapshot row: (store_id, as_of, report).

    Trend fields compare the five headline metrics with the same store's
    previous snapshot (0 before the first) and food measures with their
    comparable-day means.
    """
    w = Window.partitionBy("store_id").orderBy("as_of")
    types = dict(snapshots.dtypes)

    def trend_field(name: str) -> Column | None:
        for m in TREND_METRICS:
            if name == f"trend_{m}":
                prev = F.coalesce(F.lag(F.col(m)).over(w), F.lit(0)).cast(MONEY)
                scale = 0 if types[m] in ("bigint", "int") else 2
                return _trend_text(F.col(m).cast(MONEY), prev, scale)
        for v, b in BASELINE_PAIRS:
            if name == f"trend_{v}":
                return _trend_text(F.col(v).cast(WEIGHT), F.col(b).cast(WEIGHT), 3)
        return None

    fixed = {
        "date": F.date_format("as_of", "dd/MM/yyyy"),
        "time": F.date_format("as_of", "HH:mm:ss"),
    }
    parts = []
    for kind, value in split_template(template):
        trend = trend_field(value) if kind == "field" else None
        if kind == "text":
            parts.append(F.lit(value))
        elif trend is not None:
            parts.append(trend)
        elif value in fixed:
            parts.append(fixed[value])
        elif value in snapshots.columns:
            parts.append(format_column(snapshots, value))
        else:
            raise ValueError(f"unknown placeholder {{{{{value}}}}}")
    return snapshots.select("store_id", "as_of", F.concat(*parts).alias("report"))
