"""Reading raw and cleaned arrival records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.model import CLEANED_SCHEMA, RAW_ARRIVAL_SCHEMA
from landfall.operators.cleaning import check_schema


def read_raw_arrivals(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read raw arrival Parquet files, combining their columns by name, and check the schema.

    One scan covers every file (no per-file union), and `mergeSchema` lets
    files written with different column orders combine by name.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    return check_schema(df, RAW_ARRIVAL_SCHEMA)


def scan_parquet_folder(spark: SparkSession, folder: str, name_glob: str = "*parquet") -> DataFrame:
    """Read, in one scan, the entries of one folder whose names match the glob.

    Entries may be Parquet files or folders of part files; entries deeper
    down are not matched, and other entries are ignored.
    """
    return spark.read.option("mergeSchema", "true").parquet(f"{folder.rstrip('/')}/{name_glob}")


def combine_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """All raw arrival records of a folder of Parquet deliveries, combined by column name.

    `delivery` is the number that ends the entry's name, as in `arrivals-03.parquet`.
    """
    rows = scan_parquet_folder(spark, folder)
    entry = F.regexp_extract(F.col("_metadata.file_path"), r"/[^/]*?(\d+)\.parquet(/[^/]*)?$", 1)
    numbered = rows.withColumn("delivery", entry.try_cast("int"))
    return numbered.select("delivery", *RAW_ARRIVAL_SCHEMA.fieldNames())


def read_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Read the cleaned, year/month/date-partitioned dataset with its declared types.

    An explicit schema keeps `date` as text (partition discovery would read
    it back as an int) and lets filters on year, month and date prune folders.
    """
    return spark.read.schema(CLEANED_SCHEMA).option("basePath", root).parquet(root)
