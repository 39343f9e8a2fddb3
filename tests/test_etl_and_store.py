"""The ETL run, the reporting store's upsert and append loads, and the gates."""

import tempfile

import pytest
from pyspark.sql import functions as F

from souk.plans.etl import GateFailed, run_etl
from souk.plans.storage import Store, upsert
from tests import fixture
from tests.conftest import data_dir


def test_two_runs_change_only_the_snapshot_log(spark):
    root = data_dir("sf0.01")
    store = tempfile.mkdtemp(prefix="souk-store-")
    first = {r.table_name: r.row_count for r in run_etl(spark, root, store, "2025-01-01 00:00:00").collect()}
    second = {r.table_name: r.row_count for r in run_etl(spark, root, store, "2025-01-02 00:00:00").collect()}
    assert first["marketplace_statistics"] == 1 and second["marketplace_statistics"] == 2
    assert {k: v for k, v in first.items() if k != "marketplace_statistics"} == {
        k: v for k, v in second.items() if k != "marketplace_statistics"
    }
    s = Store(spark, store)
    kept = s.read("user_statistics").agg(F.min("updated_at"), F.max("updated_at")).first()
    assert str(kept[0]) == str(kept[1]) == "2025-01-01 00:00:00"
    ids = sorted(r.id for r in s.read("marketplace_statistics").collect())
    assert ids == [1, 2]
    assert s.read("etl_runs").filter("status = 'success'").count() == 2


def test_upsert_overwrites_with_nulls_and_never_deletes(spark):
    old = spark.createDataFrame([(1, "a", 5), (2, "b", 6)], "k bigint, v string, n bigint")
    old = upsert(None, old, ["k"], "2025-01-01 00:00:00")
    new = spark.createDataFrame([(2, None, 7), (3, "c", 8)], "k bigint, v string, n bigint")
    out = {r.k: (r.v, r.n, str(r.updated_at)) for r in upsert(old, new, ["k"], "2025-02-01 00:00:00").collect()}
    assert out == {
        1: ("a", 5, "2025-01-01 00:00:00"),
        2: (None, 7, "2025-01-01 00:00:00"),
        3: ("c", 8, "2025-02-01 00:00:00"),
    }


def test_empty_snapshot_fails_before_publishing(spark):
    folder = tempfile.mkdtemp(prefix="souk-empty-")
    for name, df in fixture.tables(spark).items():
        df.limit(0).write.parquet(f"{folder}/{name}.parquet")
    store = tempfile.mkdtemp(prefix="souk-store-")
    with pytest.raises(GateFailed):
        run_etl(spark, folder, store)
    assert Store(spark, store).read("user_statistics") is None


def test_replace_mode_drops_stale_keys(spark):
    root = data_dir("sf0.01")
    store = tempfile.mkdtemp(prefix="souk-store-")
    fixture_root = fixture.write(spark, tempfile.mkdtemp(prefix="souk-fixture-"))
    run_etl(spark, root, store, "2025-01-01 00:00:00")
    kept = {r.table_name: r.row_count for r in run_etl(spark, fixture_root, store, "2025-01-02 00:00:00").collect()}
    replaced = {r.table_name: r.row_count for r in run_etl(spark, fixture_root, store, "2025-01-03 00:00:00", "replace").collect()}
    assert kept["user_statistics"] > 2
    assert replaced["user_statistics"] == 2 and replaced["top_sellers"] == 2
    assert replaced["marketplace_statistics"] == 3
