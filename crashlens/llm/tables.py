"""Reading the text tables, and tables kept in the shared folder between steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.sink import delete_own_folder, scratch_folder

#: Rows of keys that are sent to every executor at most (about 16 bytes each); more keys are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table `name` of the extract in `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Scratch:
    """Tables of one run, written to the folder that all executors share.

    A written table survives the loss of an executor and cuts the plan that made it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = scratch_folder(spark, name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table saved by this object."""
        delete_own_folder(self.spark, f"{self.folder}/{name}")


def with_keys(df: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """Semi-join or anti-join of `df` with a written table of keys.

    The keys are counted first: up to BROADCAST_ROWS of them go to every
    executor, so that wide rows need no shuffle; more are joined by a shuffle.
    """
    keys = keys.select(key)
    return df.join(F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys, key, how)
