"""The command line runs a job over a folder of tables and writes its result."""

import os

from pricelake import cli


def test_cli_writes_result(spark, data_root, scratch):
    out = f"{scratch}/late"
    assert cli.main(["late_delivery_report", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["order_id", "delivery_days", "reason"]
