"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from dinerlake.sources.tables import shared_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder and read it back.

    This cuts lineage: once written, a lost executor costs nothing, and a
    table read several times is computed once.
    """
    path = f"{shared_folder(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
