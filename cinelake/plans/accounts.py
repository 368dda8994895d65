"""Jobs over the accounts of a relational database beside the lake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import star
from cinelake.plans.inputs import Inputs
from cinelake.sources.exports import ACCOUNT_SCHEMA, parse_export
from cinelake.sources.ingest import TAG_COLUMNS

#: Account ids that share a partition.
RANGE_IDS = 1_000_000
ACCOUNT_COLUMNS = [field.split()[0] for field in ACCOUNT_SCHEMA.split(", ")]


def id_range(range_ids: int) -> Column:
    return F.floor(F.col("account_id") / range_ids).alias("id_range")


def import_relational_table(spark: SparkSession, folder: str, range_ids: int = RANGE_IDS) -> DataFrame:
    """Import the text export of the accounts table as a typed table, split into ranges of ids."""
    i = Inputs(spark, folder)
    rows = parse_export(i.raw.table("account_export"), ACCOUNT_SCHEMA).select("*", id_range(range_ids))
    ordered = rows.repartitionByRange("account_id").sortWithinPartitions("account_id")
    written = i.lake.overwrite(ordered, "silver", "accounts", partition_by=["id_range"])
    i.lake.record_inputs("accounts", {"range_ids": str(range_ids)})
    return written.select(*ACCOUNT_COLUMNS)


def accounts_between(spark: SparkSession, folder: str, first: int, last: int) -> DataFrame:
    """Accounts with ids from ``first`` to ``last`` of the imported table; other ranges are not read."""
    lake = Inputs(spark, folder).lake
    range_ids = int(lake.recorded_inputs("accounts")["range_ids"])
    in_range = F.col("id_range").between(first // range_ids, last // range_ids)
    return lake.read("silver", "accounts").where(in_range & F.col("account_id").between(first, last)).select(*ACCOUNT_COLUMNS)


def closed_users(accounts: DataFrame) -> DataFrame:
    """``user_id`` of users all of whose accounts are closed; an unknown state isn't closed."""
    closed = F.bool_and(F.coalesce(~F.col("active"), F.lit(False)))
    return accounts.where("user_id IS NOT NULL").groupBy("user_id").agg(closed.alias("closed")).where("closed").select("user_id")


def erase_closed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Store all tables with user ids, then erase the users who closed their accounts from each.

    The versions that still hold them become unreadable, and their files go.  Returns the
    rows of each table before and after, and the rows and users erased.
    """
    i = Inputs(spark, folder)
    lake, layer = i.lake, "erasable"
    gone = lake.overwrite(closed_users(import_relational_table(spark, folder)), layer, "erased_users")
    users = lake.overwrite(i.users(), layer, "users")
    ratings = lake.overwrite(i.parsed_ratings(), layer, "rating")
    tables = {
        "users": users,
        "rating": ratings,
        "tags": lake.overwrite(i.tags().select(*TAG_COLUMNS), layer, "tags"),
        "dim_users": lake.overwrite(star.dim_users(users), layer, "dim_users"),
        "fact_ratings": lake.overwrite(star.fact_ratings(ratings, i.movies(), users), layer, "fact_ratings"),
        "stored_lists": lake.overwrite(i.raw.table("stored_lists"), layer, "stored_lists"),
    }
    report = []
    for name, rows in tables.items():
        before = rows.count()
        erased = rows.join(gone, "user_id", "left_semi").agg(F.count("*"), F.count_distinct("user_id")).first()
        after = lake.overwrite(rows.join(gone, "user_id", "left_anti").select(*rows.columns), layer, name).count()
        report.append((name, before, erased[0], after, erased[1]))
        lake.expire(layer, name, keep=1)
    return spark.createDataFrame(
        report, "table_name string, rows_before long, erased_rows long, rows_after long, erased_users long"
    )
