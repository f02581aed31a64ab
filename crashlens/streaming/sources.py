"""Crash tables read as streams, and running a stream to the end of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from crashlens.schema import spec
from crashlens.sources.sink import path_is_file
from crashlens.sources.tables import table_path


def read_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table `name` of the extract at `root` as a stream of its files, declared schema.

    Parquet columns are matched by name.  A table stored as one file is picked
    up from its folder with a file-name filter, so new files named like it
    (`<name>.parquet`) are read as they appear.
    """
    t = spec(name)
    path = table_path(root, name)
    reader = spark.readStream.schema(t.struct).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path_is_file(spark, path):
        folder, file_name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).load(folder)
    return reader.load(path)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many batches as needed, then stop.

    Progress lives in `checkpoint`: running again after a stop resumes from the
    last committed batch.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")
