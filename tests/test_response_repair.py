"""Repairing lines whose fields are only spelled differently."""

from __future__ import annotations

import os

from pairlens.plans import responses
from pairlens.sources import tables


def test_repaired_log_needs_no_further_repair(spark, tmp_path):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    first = responses.response_repair(spark, root).toPandas()
    paths = responses.run_repair_job(spark, root, str(tmp_path))
    spark.read.parquet(paths["log"]).write.parquet(str(tmp_path / "again/responses.parquet"))
    again = responses.response_repair(spark, str(tmp_path / "again")).toPandas()
    assert set(again.status) == {"clean"} and len(again) == (first.status != "quarantined").sum() > 0
    merged = first.merge(again, on="line_id")
    assert all((merged[f"{c}_x"] == merged[f"{c}_y"]).all() for c in ("evaluation", "amendment_type", "prompt_kind"))
    quarantined = spark.read.parquet(paths["quarantine"])
    assert quarantined.columns == tables.responses(spark, root).columns
    assert quarantined.count() == (first.status == "quarantined").sum() > 0
