"""Streaming sources: a broker topic, or a folder of message or line files."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources.raw import LINE_SCHEMA, MESSAGE_SCHEMA, REQUEST_SCHEMA


@dataclass(frozen=True)
class StreamSource:
    """Where a stream reads from.

    Either Parquet files (``folder``, which may be a path pattern) or a Kafka topic (``kafka_options`` with ``subscribe`` and
    ``kafka.bootstrap.servers``; needs the Kafka connector on the classpath).
    """

    folder: str | None = None
    max_files_per_trigger: int | None = None
    kafka_options: dict = field(default_factory=dict)


def _file_stream(spark: SparkSession, source: StreamSource, schema: str) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    return reader.parquet(source.folder)


def read_topic(spark: SparkSession, source: StreamSource) -> DataFrame:
    """Messages as ``key, value, topic, partition, offset, timestamp, timestamp_type``.

    A topic is read from its earliest offset on the first start; afterwards
    the query's checkpoint decides where to resume.
    """
    if source.kafka_options:
        stream = (
            spark.readStream.format("kafka")
            .option("startingOffsets", "earliest")
            .options(**source.kafka_options)
            .load()
        )
        return stream.select(
            "key", "value", "topic", "partition", "offset", "timestamp",
            F.col("timestampType").alias("timestamp_type"),
        )
    return _file_stream(spark, source, MESSAGE_SCHEMA)


def read_line_files(spark: SparkSession, source: StreamSource) -> DataFrame:
    """Raw text lines ``file_name, line_no, line`` as they are added."""
    return _file_stream(spark, source, LINE_SCHEMA)


def read_requests(spark: SparkSession, source: StreamSource) -> DataFrame:
    """Recommendation requests as they are added."""
    return _file_stream(spark, source, REQUEST_SCHEMA)


def raw_table_source(folder: str, name: str, max_files_per_trigger: int | None = None) -> StreamSource:
    """A stream over one raw table of a landing folder."""
    # The brackets make the path a pattern, which matches a single file and a folder of part files.
    return StreamSource(folder=f"{folder.rstrip('/')}/{name}.parque[t]", max_files_per_trigger=max_files_per_trigger)
