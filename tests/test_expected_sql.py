"""Every job with expected SQL returns exactly what the SQL states, on two scales and the odd tables."""

import os

import pytest

from pricelake.cli import JOBS
from pricelake.plans import expected_sql

from .compare import assert_same, duck

SCALES = ["sf0.001", "odd"]
CASES = [(name, scale) for scale in SCALES for name in expected_sql.names() if name in JOBS]


@pytest.mark.parametrize("name,scale", CASES)
def test_job_matches_expected_sql(spark, data_root, name, scale):
    tables_dir = os.path.join(data_root, scale)
    df = JOBS[name](spark, tables_dir)
    assert_same(df, duck(tables_dir), expected_sql.load(name), f"{name}@{scale}")
