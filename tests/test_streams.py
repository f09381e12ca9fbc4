"""Request streams over a table that receives new part files: exactly-once across restarts."""

import os

from pyspark.sql import functions as F

from pricelake.operators import requests as req
from pricelake.plans import streams


def test_validate_stream_restart(spark, data_root, scratch):
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "price_requests.parquet"))
    table = f"{scratch}/tables/price_requests.parquet"
    first = source.filter(F.col("request_id") % 2 == 0)
    first.write.parquet(table)
    lake = f"{scratch}/lake"
    tables_dir = f"{scratch}/tables"
    streams.validate_request_stream(spark, tables_dir, lake=lake)
    # The rest arrives later, with every earlier request sent again as a retry.
    source.filter(F.col("request_id") % 2 == 1).unionByName(first).write.mode("append").parquet(table)
    quarantine = streams.validate_request_stream(spark, tables_dir, lake=lake)
    expected = req.with_validation(req.distinct_requests(source)).filter("NOT valid").drop("valid")
    assert quarantine.count() == expected.count()
    assert quarantine.exceptAll(expected.select(*quarantine.columns)).count() == 0
    scoring_input = spark.read.parquet(f"{lake}/streams/validate_requests/scoring_input")
    valid = req.with_validation(req.distinct_requests(source)).filter("valid").count()
    assert scoring_input.count() == valid
    assert scoring_input.select("request_id").distinct().count() == valid


def test_bounded_dedupe_matches_batch(spark, data_root, scratch):
    # With a lateness far beyond the table's span, the watermark drops no retry.
    tables_dir = os.path.join(data_root, "sf0.001")
    quarantine = streams.validate_request_stream(spark, tables_dir, lake=f"{scratch}/lake", lateness="3650 days")
    source = spark.read.parquet(os.path.join(tables_dir, "price_requests.parquet"))
    expected = req.with_validation(req.distinct_requests(source)).filter("NOT valid").drop("valid")
    assert quarantine.count() == expected.count()
    assert quarantine.exceptAll(expected.select(*quarantine.columns)).count() == 0
