"""Reading a relational table beside the lake, split into parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC.

    With ``partition_column`` and its bounds, Spark issues ``num_partitions``
    range queries in parallel (one per task); without them the table is read
    by a single query.
    """
    options = dict(properties or {})
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=options,
        )
    return spark.read.jdbc(url, table, properties=options)
