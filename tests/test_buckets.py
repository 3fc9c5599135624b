"""Change logs in buckets: the same current rows, without shuffles."""

from __future__ import annotations

import uuid

import pytest

from shopmarts.operators.versions import latest_by_key
from shopmarts.sources.buckets import store_in_buckets
from shopmarts.sources.schemas import VERSIONED_KEYS
from shopmarts.sources.tables import CatalogSources, Sources
from tests.conftest import normalized_rows, scale_dir


@pytest.fixture(scope="module")
def stored(spark):
    database = f"buckets_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    store_in_buckets(Sources(spark, scale_dir("sf0.001")), database, 4)
    return CatalogSources(spark, database)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", VERSIONED_KEYS)
def test_current_rows_need_no_shuffle(spark, stored, name):
    current = latest_by_key(stored[name], VERSIONED_KEYS[name])
    assert "Exchange" not in plan(current)
    expected = latest_by_key(Sources(spark, scale_dir("sf0.001"))[name], VERSIONED_KEYS[name])
    assert normalized_rows(current.collect()) == normalized_rows(expected.collect())


def test_a_join_on_the_key_needs_no_shuffle(stored):
    key = list(VERSIONED_KEYS["shop_orders"])
    current = latest_by_key(stored["shop_orders"], key)
    versions = stored["shop_orders"].select(*key, "version").hint("merge")
    assert "Exchange" not in plan(versions.join(current.select(*key, "status"), key))
