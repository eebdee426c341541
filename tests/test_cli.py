"""The command line runs a job and writes its result."""

import os

from floodready.__main__ import JOBS, main


def test_cli_writes_a_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "summary")
    main(["platform_summary", os.path.join(data_root, "sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == 1
    assert {"ward_readiness_ranking", "validate_tables", "stream_daily_rainfall"} <= set(JOBS)
