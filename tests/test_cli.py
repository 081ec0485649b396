"""The command-line runner finds the jobs and writes a result."""

import pyarrow.parquet as pq

from barwise.__main__ import jobs, main


def test_runner_writes_a_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["distinct_tickers", sf001, out]) == 0
    assert pq.read_table(out).num_rows == spark.read.parquet(f"{sf001}/daily_bars.parquet").select("ticker").distinct().count()
