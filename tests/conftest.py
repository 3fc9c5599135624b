from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from shopmarts.session import build_session

SOURCE_TABLES = ["shop_orders", "order_lines", "shipment_lines", "return_lines", "traffic_daily",
                 "ad_spend", "affiliate_commissions", "store_groups", "group_views", "store_views",
                 "date_parts"]


RUN_DATE = dt.date(2025, 1, 15)  # the day the test extract was taken
os.environ["SHOPMARTS_RUN_DATE"] = RUN_DATE.isoformat()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="shopmarts-tests-")
    session = build_session(master="local[4]", shuffle_partitions=4, checkpoint_dir=work,
                            extra={"spark.sql.debug.maxToStringFields": "1000",
                                   "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="shopmarts-warehouse-")})
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, decimal.Decimal)):
        d = decimal.Decimal(v)
        return ("n", "0" if d == 0 else format(d.normalize(), "f"))
    if isinstance(v, float):
        return ("f", "nan" if math.isnan(v) else float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if v is None:
        return ("null", "")
    return ("s", str(v))


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duckdb_rows(sql: str, data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(df, sql: str, data_dir: str, float_tol: float = 1e-6):
    cols, expected = duckdb_rows(sql, data_dir)
    actual = [tuple(r) for r in df.collect()]
    assert list(df.columns) == list(cols), f"columns differ: {df.columns} vs {cols}"
    a, e = normalized_rows(actual), normalized_rows(expected)
    assert len(a) == len(e), f"row counts differ: spark {len(a)} vs sql {len(e)}"
    if a != e:
        missing = [r for r in e if r not in set(a)][:5]
        extra = [r for r in a if r not in set(e)][:5]
        raise AssertionError(f"rows differ; in sql only: {missing}; in spark only: {extra}")
