"""Shared fixtures: one local Spark session and builders for small hand-made POS tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from tillpace.sources.pos import POS_TABLES, PosTables
from tillpace.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillpace-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillpace-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.0001"))


def kg(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.001"))


def make_tables(spark, **rows) -> PosTables:
    """PosTables from lists of tuples in schema order; tables not given are empty."""
    frames = {}
    for name in POS_TABLES:
        frames[name] = spark.createDataFrame(rows.get(name, []), SCHEMAS[name])
    return PosTables(**frames)
