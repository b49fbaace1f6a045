"""Intermediate results that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder that all executors share."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
