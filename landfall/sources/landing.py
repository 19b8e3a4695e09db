"""Landing raw records as a Parquet copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def land_parquet(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet copy at `path` by the rows and return the rows read back from it.

    Parquet keeps doubles (NaN included), nulls and text exactly; reading
    with the written schema keeps the column order and types.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
