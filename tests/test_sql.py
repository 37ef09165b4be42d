"""Each query with expected-result SQL matches DuckDB over the same tables."""

import datetime
import decimal
import math

import duckdb
import pytest
from tillroll.operators import backtest as bt
from tillroll.plans import publish, recommend, shops

TABLES = ["receipt_lines", "product_catalog", "receipt_csv_files", "receipt_workbooks"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def test_recommendation_backtest_matches_sql_but_for_the_model(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.sql(f"CREATE VIEW receipt_lines AS SELECT * FROM '{root}/receipt_lines.parquet'")
    found = recommend.recommendation_backtest(spark, root).collect()
    assert _rows(r[:4] for r in found) == _rows(con.sql(bt.RECOMMENDATION_BACKTEST_SQL).fetchall())
    assert all(0 <= r.model_hits <= min(10, r.new_products) for r in found)
