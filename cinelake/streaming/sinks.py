"""Running bounded stream queries into lake tables."""

from __future__ import annotations

import json
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

def run_available(writer: DataStreamWriter) -> None:
    """Process every available input in micro-batches, then stop; raises if the query fails."""
    writer.trigger(availableNow=True).start().awaitTermination()


def read_appended(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """A table that streams append to, with the rows that it had before them."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(table_path)


def append_to_files(stream: DataFrame, table_path: str, checkpoint: str) -> DataStreamWriter:
    """Append each micro-batch to a file table, which is created if absent.

    A batch has a folder of its own, named after the stream and the batch, so a
    replayed batch replaces itself.  Rows that the table had before stay.
    """
    spark = stream.sparkSession
    try:
        spark.read.option("recursiveFileLookup", "true").parquet(table_path)
    except AnalysisException:
        spark.createDataFrame([], stream.schema).write.mode("append").parquet(table_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        batch.write.mode("overwrite").parquet(f"{table_path}/{stream_id}/{batch_id}")

    return per_batch_folders(stream, checkpoint, write)


def per_batch_folders(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Hand each micro-batch with its id to ``handle``.

    ``handle`` must be idempotent per batch id (for example by overwriting a
    folder named after the id), since a batch is replayed after a failure.
    """
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
