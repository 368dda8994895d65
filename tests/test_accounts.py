"""The import of a relational export, and the erasure of closed accounts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cinelake.operators import star
from cinelake.plans import accounts
from cinelake.plans.inputs import Inputs
from cinelake.sources.exports import ACCOUNT_SCHEMA, parse_export
from tests.conftest import assert_same_rows, scale_folder

LINES = "file_name string, line_no bigint, line binary"
TABLES = ["users", "rating", "tags", "dim_users", "fact_ratings", "stored_lists"]


def decoded_by_hand(line: bytes) -> tuple:
    """The row of a line, read character by character."""
    def text(field):
        if field == r"\N":
            return None
        found, escaped = "", False
        for character in field:
            if escaped:
                found += {"t": "\t", "n": "\n", "r": "\r"}.get(character, character)
            elif character != "\\":
                found += character
            escaped = character == "\\" and not escaped
        return found

    account, user, name, fee, active, created = map(text, line.decode().split("\t"))
    if created is not None:
        created = dt.datetime.fromisoformat(created).replace(tzinfo=None)
    return int(account), user and int(user), name, fee and Decimal(fee), {"t": True, "f": False, None: None}[active], created


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_value_is_imported(spark, scale):
    folder = scale_folder(scale)
    lines = spark.read.parquet(os.path.join(folder, "account_export.parquet")).collect()
    assert_same_rows(accounts.import_relational_table(spark, folder).collect(), [decoded_by_hand(r.line) for r in lines])


def test_escapes_and_nulls(spark):
    # Made-up names that hold what the export escapes.
    names = {r"\N": None, r"\\N": r"\N", r"a\tb\nc\rd": "a\tb\nc\rd", r"\\t\\\t": "\\t\\\t", r"\\\\": "\\\\", "": "", "é😀": "é😀"}
    lines = [("a", k, bytearray(f"{k}\t\\N\t{name}\t-1.50\tf\t2025-01-31 08:15:00.25+00".encode())) for k, name in enumerate(names)]
    rows = parse_export(spark.createDataFrame(lines, LINES), ACCOUNT_SCHEMA).orderBy("account_id").collect()
    assert [r.display_name for r in rows] == list(names.values())
    assert tuple(rows[0])[3:] == (Decimal("-1.50"), False, dt.datetime(2025, 1, 31, 8, 15, 0, 250000)) and rows[0].user_id is None


@pytest.mark.parametrize("line", [b"1\t2\tx\t1.00\tt", b"x\t2\tx\t1.00\tt\t\\N", b"1\t2\tx\t1.00\tyes\t\\N"])
def test_damaged_lines_fail_the_import(spark, line):
    with pytest.raises(Exception, match="expected 6 fields|no .* for"):
        parse_export(spark.createDataFrame([("a", 1, bytearray(line))], LINES), ACCOUNT_SCHEMA).collect()


def test_a_range_of_ids_reads_its_files_only(spark):
    folder = scale_folder("sf0.01")
    whole = accounts.import_relational_table(spark, folder, range_ids=100)
    found = accounts.accounts_between(spark, folder, 150, 290)
    assert_same_rows(found.collect(), whole.where("account_id BETWEEN 150 AND 290").collect())
    read = found.select(F.input_file_name()).distinct().collect()
    assert read and all("id_range=1/" in f[0] or "id_range=2/" in f[0] for f in read)
    assert "PartitionFilters: [isnotnull(id_range" in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_closed_accounts_leave_every_table(spark, scale):
    folder = scale_folder(scale)
    states = {}
    for line in spark.read.parquet(os.path.join(folder, "account_export.parquet")).collect():
        _, user, _, _, active, _ = decoded_by_hand(line.line)
        states.setdefault(user, []).append(active)
    closed = {user for user, found in states.items() if user is not None and all(a is False for a in found)}
    i = Inputs(spark, folder)
    before = {"users": i.users(), "rating": i.parsed_ratings(), "tags": i.tags(), "dim_users": star.dim_users(i.users()),
              "fact_ratings": i.built_fact(), "stored_lists": i.raw.table("stored_lists")}
    report = {r.table_name: r for r in accounts.erase_closed_accounts(spark, folder).collect()}
    assert set(report) == set(TABLES)
    for name, rows in before.items():
        ids = [r.user_id for r in rows.select("user_id").collect()]
        erased = [u for u in ids if u in closed]
        assert tuple(report[name])[1:] == (len(ids), len(erased), len(ids) - len(erased), len(set(erased)))
        left = i.lake.read("erasable", name)
        assert len(i.lake.versions("erasable", name)) == 1
        kept = rows.where(~F.coalesce(F.col("user_id").isin(list(closed)), F.lit(False)))
        assert_same_rows(left.collect(), kept.select(*left.columns).collect())
    assert closed and report["users"].erased_rows
    rebuilt = star.fact_ratings(i.lake.read("erasable", "rating"), i.movies(), i.lake.read("erasable", "dim_users"))
    assert_same_rows(i.lake.read("erasable", "fact_ratings").collect(), rebuilt.collect())
