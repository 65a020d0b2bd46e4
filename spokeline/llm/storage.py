"""Intermediate tables in the cluster's shared folder, and texts in bounded batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from spokeline.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table under spark.checkpoint.dir and read it back.

    What follows no longer depends on executors that computed it, and rereads no input.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """A stored table whose folder, made here, is removed again at the end of the block. What is
    derived from it has to be written by then."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Python workers get rows in batches of about this size from what is run inside the block.

    Each core holds a batch several times over, in Spark and in Python, and a job of many steps
    keeps that memory from one step to the next.
    """
    option = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(option)
    spark.conf.set(option, size)
    try:
        yield
    finally:
        spark.conf.set(option, before)


def text_batches(texts: pd.Series, chars: int = 2_000_000) -> Iterator[list[str]]:
    """The texts in order, null ones as empty, in lists of about `chars` characters or one text."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part
