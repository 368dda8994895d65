"""Access to the raw input tables of a landing folder.

A landing folder holds one Parquet table per raw input:

* ``movie_lines``, ``member_lines``, ``tag_lines``: ``(file_name, line_no, line)``
  with the bytes of each text line as found on disk;
* ``rating_messages``: the ratings topic as delivered by the broker
  (``key, value, topic, partition, offset, timestamp, timestamp_type``);
* ``tag_labels``: hand-labelled sentiment for some tag lines;
* ``rec_requests``: recommendation requests to answer in batch;
* ``account_export``: the text export of a relational table, lines as above.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = (
    "movie_lines",
    "member_lines",
    "tag_lines",
    "rating_messages",
    "tag_labels",
    "rec_requests",
)

MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestamp_type int"
)
LINE_SCHEMA = "file_name string, line_no bigint, line binary"
REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, user_id int, top_n int"


def raw_table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table; fails loudly if it cannot be read."""
    return spark.read.parquet(raw_table_path(folder, name))


@dataclass(frozen=True)
class RawInputs:
    """The raw tables of one landing folder, read lazily."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    def movie_lines(self) -> DataFrame:
        return self.table("movie_lines")

    def member_lines(self) -> DataFrame:
        return self.table("member_lines")

    def tag_lines(self) -> DataFrame:
        return self.table("tag_lines")

    def rating_messages(self) -> DataFrame:
        return self.table("rating_messages")

    def tag_labels(self) -> DataFrame:
        return self.table("tag_labels")

    def rec_requests(self) -> DataFrame:
        return self.table("rec_requests")


def input_fingerprint(spark: SparkSession, folder: str, names: list[str]) -> dict[str, str]:
    """Digest of path, length and modification time of each raw table's files.

    One Spark job folds the listings of all tables into a number each; file contents are not read.
    """
    files = spark.read.format("binaryFile").load([raw_table_path(folder, name) for name in names])
    of = F.coalesce(*[F.when(F.col("path").contains(f"/{name}.parquet"), name) for name in names])
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    found = files.where("length > 0").groupBy(of.alias("name")).agg(F.concat_ws(":", F.count("*"), digest).alias("digest"))
    return dict.fromkeys(names, "0") | {row["name"]: row["digest"] for row in found.collect()}
