"""Intermediate results in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cadenza.session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """Write a result as Parquet below the shared folder and read it from there.

    Like a checkpoint it ends the lineage and outlives lost executors, but it
    is compressed by column, and later steps read only the columns they use.
    """
    path = f"{shared_dir(df.sparkSession)}/step-{uuid.uuid4().hex}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """A side of a join that grows with the documents, to be shuffled and never gathered on the driver.

    Spark guesses a stored result's size from its files, which can be a small
    part of what its rows take in memory, so it would broadcast too large ones.
    """
    return df.hint("merge")
