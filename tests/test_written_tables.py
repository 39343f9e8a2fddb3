"""Tables that the write jobs leave behind hold every row and every declared column."""

import pytest

from souk.plans import write_jobs
from souk.sources.tables import Tables
from tests.conftest import data_dir


@pytest.mark.parametrize(
    "job,names",
    [
        (write_jobs.patch_listings, ["marketplace_items"]),
        (write_jobs.patch_categories, ["marketplace_categories"]),
        (write_jobs.patch_seller_profiles, ["seller_profiles"]),
    ],
)
def test_patches_write_whole_tables(spark, tmp_path, job, names):
    root, out = data_dir("sf0.001"), f"{tmp_path}/out"
    job(spark, root, out)
    for name in names:
        before, after = Tables(spark, root).records(name), spark.read.parquet(f"{out}/tables/{name}")
        assert after.dtypes == before.dtypes
        touched = spark.read.parquet(f"{out}/outcome").filter("accepted").selectExpr("target_id as id")
        rest = before.join(touched, "id", "left_anti")
        assert after.count() == before.count() and set(rest.collect()) <= set(after.select(rest.columns).collect())


@pytest.mark.parametrize(
    "job,name",
    [
        (write_jobs.ingest_messages, "messages"),
        (write_jobs.ingest_chats, "chats"),
        (write_jobs.ingest_categories, "marketplace_categories"),
        (write_jobs.convert_to_listings, "marketplace_items"),
    ],
)
def test_appends_are_read_with_the_stored_rows(spark, tmp_path, job, name):
    root, out = data_dir("sf0.01"), f"{tmp_path}/out"
    accepted = job(spark, root, out).filter("accepted").count()
    before, after = Tables(spark, root).records(name), write_jobs.with_appended(spark, root, out, name)
    assert accepted > 0 and after.dtypes == before.dtypes
    assert after.count() == after.select("id").distinct().count() == before.count() + accepted
