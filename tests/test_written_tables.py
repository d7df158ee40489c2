"""Jobs write the tables they promise, and running them again changes nothing."""

import pytest
from pyspark.sql import functions as F

from cinesift.plans import harvest, ingest, sources
from cinesift.sources.api_records import upsert_details
from cinesift.sources.records import upsert_records
from cinesift.sources.written import job_folder, newest

from .compare import _norm


def _rows(df):
    return sorted(repr(tuple(_norm(v) for v in r)) for r in df.collect())


@pytest.mark.parametrize("job", [sources.latest_details_upsert, ingest.raw_submission_ingest])
def test_a_second_run_gives_the_same_rows(spark, odd, job):
    first = _rows(job(spark, odd))
    assert first and _rows(job(spark, odd)) == first


@pytest.mark.parametrize("merge, table, time", [
    (upsert_records, "catalog_records", "submitted_at"), (upsert_details, "film_details", "fetched_at"),
])
def test_batches_in_any_order_give_the_whole_table(spark, odd, tmp_path, merge, table, time):
    rows = spark.read.parquet(f"{odd}/{table}.parquet")
    middle = rows.agg(F.percentile_approx(F.unix_seconds(time), 0.5)).first()[0]
    late = F.coalesce(F.unix_seconds(time) > middle, F.lit(False))
    merge(rows.where(late), str(tmp_path / "parts"))
    merge(rows.where(~late), str(tmp_path / "parts"))
    merged = merge(rows.where(~late), str(tmp_path / "parts"))
    assert _rows(merged) == _rows(merge(rows, str(tmp_path / "whole")))


def test_ledger_holds_each_file_once(spark, odd):
    folder = f"{job_folder(spark, 'ingest_ledger_summary', odd)}/ledger"
    sources.ingest_ledger_summary(spark, odd)
    entries = spark.read.parquet(folder).count()
    sources.ingest_ledger_summary(spark, odd)
    assert spark.read.parquet(folder).count() == entries > 0


def test_candidates_are_written_by_run(spark, odd):
    found = harvest.discover_run_merge(spark, odd)
    written = newest(spark, f"{job_folder(spark, 'discover_run_merge', odd)}/candidates")
    assert _rows(written.select(found.columns)) == _rows(found.withColumn("run_id", F.col("run_id").cast("int")))
