"""Where the jobs write: an explicit root, the lake setting, or the shared checkpoint folder."""

from pricelake import session


def test_lake_root_resolution(spark):
    assert session.lake_root(spark, "s3a://lake/x/") == "s3a://lake/x"
    spark.conf.set(session.LAKE_ROOT_KEY, "s3a://lake/configured")
    try:
        assert session.lake_root(spark) == "s3a://lake/configured"
    finally:
        spark.conf.unset(session.LAKE_ROOT_KEY)
    shared = session.checkpoint_dir(spark)
    assert session.lake_root(spark).startswith(f"{shared}/pricelake/")


def test_source_lakes_are_separate(spark):
    a = session.source_lake(spark, "/data/a")
    b = session.source_lake(spark, "/data/b")
    assert a != b and a == session.source_lake(spark, "/data/a/../a")
    assert session.source_lake(spark, "/data/a", "s3a://explicit") == "s3a://explicit"
