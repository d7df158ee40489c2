"""The end-to-end preparation writes its outputs, and its report row agrees
with what was written: issue and validation rows, train and test feature
rows, and the feature catalog."""

from cinesift.operators.features import EXPORT_FEATURES
from cinesift.plans.prep import run_catalog_prep


def test_prep_outputs_match_report(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path / "prep")
    (report,) = run_catalog_prep(spark, root, out).collect()
    read = spark.read
    assert read.parquet(f"{out}/issues").count() == report.issues
    validation = read.parquet(f"{out}/validation")
    assert validation.count() == report.records
    assert validation.where("valid").count() == report.valid_records
    train = read.parquet(f"{out}/features/train/parquet")
    test = read.parquet(f"{out}/features/test/parquet")
    assert train.count() == report.train and test.count() == report.test
    assert train.join(test, "movie_id").count() == 0
    assert report.train + report.test == report.items <= report.valid_records
    valid = {r.movie_id for r in validation.where("valid").collect()}
    assert {r.movie_id for r in train.union(test).collect()} <= valid
    assert read.option("header", True).csv(f"{out}/features/test/csv").count() == report.test
    assert read.json(f"{out}/features/train/feature_catalog").count() == len(EXPORT_FEATURES)
    (verdict,) = read.parquet(f"{out}/compliance").where("analysis = 'overall'").collect()
    assert verdict.severity == report.compliance
    assert read.parquet(f"{out}/report").count() == 1
