"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from estate_analytics.operators.lineage import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as compressed Parquet beside the checkpoints, and read it from there."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
