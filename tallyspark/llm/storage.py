"""Intermediate tables in the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.session import job_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared storage, and read back.

    Cuts the lineage: after a lost executor, later steps restart from these
    files. It also fixes values that a recomputation could change, such as
    generated row numbers.
    """
    path = f"{job_folder(df.sparkSession, name)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as tell it from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_row_number(df: DataFrame, name: str = "row") -> DataFrame:
    """``df`` with a unique long per row; store the result before reading it twice."""
    from pyspark.sql import functions as F

    return df.withColumn(name, F.monotonically_increasing_id())
