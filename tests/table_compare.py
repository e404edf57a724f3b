"""Comparing Spark results with DuckDB over the same tables."""

import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = (
    "sale_line_feed", "status_feed", "seller_feed", "invoice_feed", "login_feed",
    "product_feed", "catalog_feed", "territory_feed", "offer_type_feed", "status_code_feed",
    "offer_params", "slot_rules", "mixed_feed",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_for(directory: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(directory, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (Decimal, float, int)) and not isinstance(v, bool):
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object)
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, con, sql: str):
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got, list(got.columns)), rows_of(want, list(got.columns))
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs reference {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"first differing row:\n spark     {a}\n reference {b}"
