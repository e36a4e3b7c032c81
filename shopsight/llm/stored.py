"""Intermediate tables of the training-data jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopsight.runtime import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps read the files instead of computing ``df`` again, and a lost
    executor costs only the tasks it was running.  Every call uses a new folder.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
