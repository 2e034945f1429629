"""Import of an export with names and codes of its own, made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest

from conftest import d, money
from tillpace.sources.imports import TableMapping, import_pos_export
from tillpace.sources.pos import read_table

PAYMENTS = TableMapping(
    relations={"till_now": {"origin": "live"}, "till_old": {"origin": "archive"}},
    columns={"payment_id": "no", "amount": "in"},
    values={"method": {"C": "cash"}, "cancelled": {0: False, 1: True}},
)
OPERATIONS = TableMapping({"ops": {"origin": "live"}}, {"business_date": "Acct Date"}, {"cancelled": {"N": False, "Y": True}})


def export(spark, folder, flag=1):
    schema = "no int, operation_id long, store_id long, method string, in decimal(9,2), cancelled int, note string"
    now = [(1, 5, 1, "C", money(3), None, "x"), (1, 5, 1, "C", money(3), None, "x"), (2, 5, 1, None, None, 0, None)]
    old = [(1, 5, 1, " c", money(3), flag, "x")]
    spark.createDataFrame(now, schema).write.parquet(f"{folder}/till_now.parquet")
    spark.createDataFrame(old, schema).write.parquet(f"{folder}/till_old.parquet")
    ops = [(5, 1, d("2017-03-08"), "sale", "N"), (6, 1, None, "Sale ", "Y")]
    spark.createDataFrame(ops, "operation_id long, store_id long, `Acct Date` date, op_type string, cancelled string").write.parquet(f"{folder}/ops.parquet")


def test_rows_arrive_under_our_names_types_and_values(spark, tmp_path):
    export(spark, tmp_path / "export")
    target = str(tmp_path / "tables")
    mappings = {"payments": PAYMENTS, "operations": OPERATIONS}
    for _ in range(2):  # a second import replaces the first
        report = import_pos_export(spark, str(tmp_path / "export"), target, mappings)
    payments = read_table(spark, target, "payments", suffix=False)
    assert Counter(map(tuple, payments.collect())) == Counter([
        (1, 5, 1, "live", "cash", money(3), None), (1, 5, 1, "live", "cash", money(3), None),
        (2, 5, 1, "live", None, None, False), (1, 5, 1, "archive", " c", money(3), True),
    ])
    operations = read_table(spark, target, "operations", suffix=False)
    assert {tuple(r) for r in operations.collect()} == {(5, 1, "live", d("2017-03-08"), "sale", False), (6, 1, "live", None, "Sale ", True)}
    found = {(r.table_name, r.column_name): (r.source_column, r.rows, r.nulls) for r in report.collect()}
    assert found["payments", "origin"] == (None, 4, 0)
    assert found["payments", "payment_id"] == ("no", 4, 0)
    assert found["payments", "cancelled"] == ("cancelled", 4, 2)
    assert found["operations", "business_date"] == ("Acct Date", 2, 1)


def test_an_unknown_flag_stops_the_import(spark, tmp_path):
    export(spark, tmp_path / "export", flag=7)
    with pytest.raises(Exception, match="without a mapping"):
        import_pos_export(spark, str(tmp_path / "export"), str(tmp_path / "tables"), {"payments": PAYMENTS})
