import pytest

from strata.__main__ import main, resolve
from strata.plans import outlet


def test_resolve_names_a_job():
    assert resolve("outlet.outlet_scorecard") is outlet.outlet_scorecard
    with pytest.raises(SystemExit):
        resolve("outlet_scorecard")


def test_runs_a_job_and_writes_its_result(spark, sf01, tmp_path):
    out = str(tmp_path / "scorecard")
    assert main(["outlet.outlet_scorecard", "--data", sf01, "--out", out], spark=spark) == 0
    written = spark.read.parquet(out)
    assert sorted(written.columns) == sorted(outlet.outlet_scorecard(spark, sf01).columns)
    assert written.count() == outlet.outlet_scorecard(spark, sf01).count()
