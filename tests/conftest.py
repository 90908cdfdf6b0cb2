"""Shared fixtures: one local Spark session and the feed table folders.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and the
small ``odd`` folder comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfline-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("shelfline-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    if not session.conf.get("spark.shelfline.jdbc.url", None):
        session.conf.set("spark.shelfline.jdbc.url", "jdbc:derby:memory:shelfline_tests;create=true")
    session.conf.set("spark.shelfline.job.runs", "2")  # restartable jobs show that a restart changes nothing
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(df) -> Counter:
    """A Spark DataFrame's rows as a multiset of tuples."""
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


FEED = ["product_id", "location_id", "selling_channel", "prod_description", "retail_price",
        "onhand_quantity", "create_date", "promotion_eligibility"]


def duck_rows(sql: str, folder: str, tables=("feed_rows",), feed_views=None) -> tuple[list[str], Counter]:
    """DuckDB's result of ``sql`` over the named Parquet tables in ``folder``
    and over ``feed_views``: name -> rows of the eight feed columns."""
    import duckdb
    import pandas as pd

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for name, rows in (feed_views or {}).items():
        frame = pd.DataFrame(list(rows), columns=FEED, dtype="object")
        con.register(f"{name}_frame", frame)
        cols = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in FEED)
        con.execute(f"CREATE VIEW {name} AS SELECT {cols} FROM {name}_frame")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())


def assert_same_rows(df, sql: str, folder: str, tables=("feed_rows",), feed_views=None):
    names, expected = duck_rows(sql, folder, tables, feed_views)
    assert df.columns == names, (df.columns, names)
    got = rows_of(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}"
    )
