"""Text sources: code lists, the label dictionary and the airline CSV as numbered lines.

Line-oriented parsing needs each line's position. A whole-text read gives one
row per file, which `posexplode` turns into (file, line_no, line) rows; the
work therefore spreads by file, and each file is read by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files as (file, line_no, line), line numbers 1-based, CR kept in the line.

    A final newline does not add an empty last line.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    whole = spark.read.text(paths, wholetext=True).select(
        F.input_file_name().alias("file"), F.col("value")
    )
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    return whole.select("file", F.posexplode(F.split(body, "\n")).alias("pos", "line")).select(
        "file", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def read_headed_lines(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """The column names in the first line of one comma-separated text file, and all its numbered lines."""
    lines = read_text_lines(spark, path)
    header = lines.where("line_no = 1").select("line").first()
    if header is None:
        raise ValueError(f"{path} has no header line")
    return [name.strip() for name in header.line.split(",")], lines
