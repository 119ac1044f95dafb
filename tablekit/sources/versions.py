"""Tables that are replaced as a whole while others read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

RELEASES = "number bigint, folder string"


def releases(spark: SparkSession, path: str) -> DataFrame:
    """``number`` and ``folder`` of every version published under ``path``."""
    try:
        return spark.read.schema(RELEASES).json(f"{path}/releases")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RELEASES)


def publish_version(df: DataFrame, path: str) -> None:
    """Make ``df`` the current version of the table at ``path``.

    Rows go to a new folder first. Only when all are written does one small file name that
    folder as the latest release, so readers see the old version or the new one and never a
    part; a failed attempt leaves the old one current. Earlier versions stay until their
    owner removes them. One job may publish at a time.
    """
    spark = df.sparkSession
    number = releases(spark, path).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
    folder = f"version-{number}-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    (spark.createDataFrame([(number, folder)], RELEASES).coalesce(1).write.mode("append")
     .json(f"{path}/releases"))


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The version published last, or None if there is none yet."""
    last = releases(spark, path).orderBy(F.desc("number")).first()
    return spark.read.parquet(f"{path}/{last['folder']}") if last else None
