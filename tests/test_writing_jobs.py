"""The jobs that write tables: what they store agrees with the queries, and nothing stored before is replaced."""

import pytest
from pyspark.errors import AnalysisException

from pairlens.plans import responses
from pairlens.sources import tables
from tests.conftest import table_roots


def test_validation_job_splits_the_log(spark, tmp_path):
    root = table_roots()[0]
    paths = responses.run_validation_job(spark, root, str(tmp_path))
    bad, good = (spark.read.parquet(paths[name]) for name in ("quarantine", "clean"))
    bad_ids, good_ids = ([r.line_id for r in df.select("line_id").collect()] for df in (bad, good))
    listed = {r.line_id for r in responses.response_validation(spark, root).select("line_id").collect()}
    every = {r.line_id for r in tables.responses(spark, root).select("line_id").distinct().collect()}
    assert set(bad_ids) == listed and set(good_ids) == every - listed
    assert len(bad_ids) + len(good_ids) == len(every)
    assert "violations" in bad.columns and "violations" not in good.columns
    with pytest.raises(AnalysisException):
        responses.run_validation_job(spark, root, str(tmp_path))


def test_unified_log_is_written_by_partition(spark, tmp_path):
    root, out = table_roots()[0], str(tmp_path / "unified")
    responses.write_unified(tables.responses(spark, root), out)
    assert [p for p in (tmp_path / "unified").glob("model=*/dataset=*/variant=*/*.parquet")]
    assert spark.read.parquet(out).count() == responses.unified_responses(spark, root).count()
