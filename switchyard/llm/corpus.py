"""Shared access to the corpus tables and to the checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.session import checkpoint_root, run_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def keep(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, so a
    lost executor never forces its inputs to be computed again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """``df`` written once as a compressed table in the shared checkpoint
    folder and read from there."""
    path = run_folder(df.sparkSession, "corpus")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)
