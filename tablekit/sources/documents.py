"""Document stores. The connection URI, database and collection come from the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def mongodb_options(uri: str, database: str, collection: str) -> dict[str, str]:
    """Options of the MongoDB Spark connector (10.x) for one collection."""
    return {"connection.uri": uri, "database": database, "collection": collection}


def write_mongodb(df: DataFrame, uri: str, database: str, collection: str,
                  mode: str = "overwrite") -> None:
    """Write one document per row; ``overwrite`` replaces the collection. Needs the
    MongoDB Spark connector on the class path."""
    df.write.format("mongodb").mode(mode).options(**mongodb_options(uri, database, collection)).save()


def read_mongodb(spark: SparkSession, uri: str, database: str, collection: str,
                 schema=None) -> DataFrame:
    """Documents of a collection; the store's own ``_id`` is dropped."""
    reader = spark.read.format("mongodb").options(**mongodb_options(uri, database, collection))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load()
    return df.drop("_id") if "_id" in df.columns else df
