"""Landed files on disk (or any Hadoop file system) as landing lines.

`landed_lines` turns a folder of landed text files into the landing layout (`file_name`
relative to the folder, `line_no` from 1, `line` without its line break, `arrived_at` =
the file's modification time), so every loader in `spokeline.sources.landing` works the
same on real files as on a landing table.

Line numbers: the text reader gives each line a monotonically increasing id that grows
with its position inside a split; ordering a file's lines by (split start, id) restores
file order. The numbering window sends each file to one task, which suits landed feed
files; a very large file would instead take per-split offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def qualified(spark: SparkSession, path: str) -> str:
    """The path as the file system names it (the form `_metadata.file_path` uses)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def text_with_origin(text: DataFrame) -> DataFrame:
    """Text lines with the file they came from, its split and modification time."""
    return text.select("value",
                       F.col("_metadata.file_path").alias("__path"),
                       F.col("_metadata.file_block_start").alias("__split"),
                       F.col("_metadata.file_modification_time").alias("arrived_at"))


def number_lines(text: DataFrame, base: str) -> DataFrame:
    """Landing lines from `text_with_origin` rows (a batch DataFrame, not a stream)."""
    order = Window.partitionBy("__path").orderBy("__split", "__id")
    return (text.withColumn("__id", F.monotonically_increasing_id())
            .select(F.substring(F.col("__path"), len(base) + 1, 1 << 20).alias("file_name"),
                    F.row_number().over(order).cast("bigint").alias("line_no"),
                    F.col("value").alias("line"),
                    "arrived_at"))


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    base = qualified(spark, root) + "/"
    text = spark.read.option("recursiveFileLookup", "true").text(root)
    return number_lines(text_with_origin(text), base)
