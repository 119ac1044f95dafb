import pytest
from pyspark.sql import functions as F
from tablekit.session import scratch_path
from tablekit.sources.versions import publish_version, read_current


def state(df):
    return sorted((r["show_id"], r["title"], r["director"] or "", r["change"]) for r in df.collect())


def test_readers_keep_the_version_they_opened(spark):
    path = scratch_path(spark, "version-test")
    publish_version(spark.range(3), path)
    opened = read_current(spark, path)
    publish_version(spark.range(5), path)
    assert (opened.count(), read_current(spark, path).count()) == (3, 5)
