"""Sharding, hard negatives and conversation repair against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.llm import conversation_repair, hard_negatives, sharding

# -- shards ------------------------------------------------------------------------


def test_shards_have_equal_length_and_the_same_mixture(spark):
    # Made-up sources of very different size, one null, and columns named like results and helpers.
    docs = spark.range(5000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 50 == 1, None).otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
        F.lit("x").alias("shard"), F.lit("y").alias("section"), F.lit("z").alias("of"),
    )
    rows = sharding.assign_shards(docs, shards=7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(5000))
    assert {(r.section, r.of) for r in rows} == {("y", "z")}
    shards = {k: [r for r in rows if r["shard"] == k] for k in range(7)}
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    whole = Counter(r.source for r in rows)
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
        found = Counter(r.source for r in members)
        assert all(abs(found[source] - count / 7) <= 3 for source, count in whole.items())
    again = sharding.assign_shards(docs.repartition(3), shards=7).collect()
    assert {r.doc_id: (r["shard"], r.slot) for r in again} == {r.doc_id: (r["shard"], r.slot) for r in rows}


def test_sources_of_one_row_spread_over_all_shards(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("source"))
    sections = sharding.assign_shards(docs, shards=4).where("doc_id < 1000").groupBy("shard").count().collect()
    assert len(sections) == 4 and min(r["count"] for r in sections) > 150


def test_shards_of_odd_rows(spark):
    schema = "doc_id long, source string, text string"
    assert sharding.assign_shards(spark.createDataFrame([], schema), 16).count() == 0
    same = [(None, None, None)] * 5 + [(1, "", "a")] * 4
    rows = sharding.assign_shards(spark.createDataFrame(same, schema), 16).collect()
    assert Counter(r["shard"] for r in rows).most_common(1)[0][1] == 1 and len(rows) == 9


def test_written_shards_keep_their_order(spark, tmp_path):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("source"))
    placed = sharding.assign_shards(docs, shards=3)
    sharding.write_shards(placed, f"{tmp_path}/shards")
    for k in range(3):
        found = spark.read.parquet(f"{tmp_path}/shards/shard={k}")
        assert found.orderBy("slot").collect() == placed.where(F.col("shard") == k).drop("shard").select(*found.columns).orderBy("slot").collect()


# -- hard negatives ------------------------------------------------------------------


def mined_plainly(rows, is_anchor, scale, positives, negatives, low, high):
    whole = [
        (k, vec_id, label, [int(np.floor(scale * x)) for x in vector])
        for k, (vec_id, label, vector) in enumerate(rows)
        if None not in (vec_id, label, vector) and all(x is not None and np.isfinite(x) for x in vector)
    ]
    found = []
    for k, anchor_id, label, vector in whole:
        if not is_anchor(anchor_id):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, of == label) for n, i, of, other in whole if n != k)
        for down, positive_id, _ in [s for s in scored if s[2]][:positives]:
            hard = [(-d, i) for d, i, same in scored if not same and low * -down <= 100 * -d <= high * -down][:negatives]
            found += [(anchor_id, positive_id, rank, i, -down, score) for rank, (score, i) in enumerate(hard, 1)]
    return Counter(found)


@pytest.mark.parametrize("wave_values", [2**21, 30])
def test_hard_negatives_equal_plain_sorting(spark, wave_values):
    draw = random.Random(5)
    rows = [(k, draw.randrange(3), [draw.gauss(0.3, 1) for _ in range(4)]) for k in range(300)]
    # Made-up odd rows: copies, repeated ids, ties at zero, nulls and infinite numbers.
    rows += [(300, 1, rows[10][2])] * 3 + [(20, 2, rows[30][2]), (301, 0, [0.0] * 4), (302, 1, [0.0] * 4), (310, 1, [0.5])]
    rows += [(None, 1, [1.0] * 4), (303, None, [1.0] * 4), (304, 1, None), (305, 1, [1.0, None, 1.0, 1.0]), (306, 1, [float("inf")] * 4)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("row", F.lit("x"))
    found = hard_negatives.mine_hard_negatives(vectors, lambda ids: ids % 10 == 0, wave_values=wave_values)
    wanted = mined_plainly(rows, lambda i: i % 10 == 0, 256, 5, 3, 50, 95)
    assert Counter(map(tuple, found.collect())) == wanted and len(wanted) > 300


def test_hard_negatives_of_an_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(vectors, lambda ids: ids % 2 == 0).count() == 0


def test_inner_products_beyond_doubles_are_exact():
    left, right = np.array([[2.0**31 + 1, 3.0]]), np.array([[2.0**31 - 1, 5.0], [2.0**40, 2.0**40]])
    assert hard_negatives.inner_products(left, right).tolist() == [[2**62 - 1 + 15, 2**63 - 1]]


# -- conversation repair ---------------------------------------------------------------


def cheapest_plainly(codes):
    """Try every edit at every turn, with at most two inserts before each."""

    @cache
    def best(row, state, inserts):
        ways = []
        if row == len(codes) and state in (0, 3):
            ways.append((0, ""))
        steps = []
        if inserts < 2:
            steps.append(("I", 3, row, 3 if state == 2 else 2, inserts + 1))
        if row < len(codes):
            role, fault = codes[row] & 3, codes[row] >> 2
            steps.append(("D", 4, row + 1, state, 0))
            if fault < 2:
                if {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}[state].count(role):
                    steps.append(("K", 3 * fault, row + 1, role, 0))
                steps.append(("R", 3 + 3 * fault, row + 1, 3 if state == 2 else 2, 0))
        for edit, cost, *to in steps:
            onward = best(*to)
            if onward:
                ways.append((cost + onward[0], edit + onward[1]))
        return min(ways, default=None)

    return best(0, 0, 0)


def test_searched_edits_are_the_cheapest_and_least():
    draw = random.Random(3)
    for _ in range(1500):
        codes = bytes(draw.choice([1, 2, 2, 3, 3, 0, 6, 7, 10, 14]) for _ in range(draw.randrange(12)))
        wanted = cheapest_plainly(codes)
        assert conversation_repair.repair(codes) == wanted == conversation_repair.repair(codes, part_turns=3)


def test_repaired_conversations(spark):
    # Made-up chats: sound, empty texts, unknown roles, repeated turns, null numbers, and one of many turns.
    chats = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(0, "user", "Same?"), (0, "user", "Same?"), (5, "assistant", " \t"), (6, None, "Cut off")],
        3: [(None, "assistant", "First."), (None, "assistant", None), (3, "tool", "x.")],
        4: [(k, "user" if k % 2 == 0 else "assistant", f"Turn {k}{'.' if k % 9 else ''}") for k in range(3000)],
        None: [(1, "user", "No id here?"), (2, "assistant", "None.")],
    }
    rows = [(i, *turn, "x") for i, turns in chats.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, code string").repartition(5)
    audits = conversation_repair.audit_conversations(turns).collect()
    found = {a.conv_id: tuple(a)[1:] for a in audits}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK") and found[None] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[2][:5] == (4, 1, 1, 1, 2)
    assert found[4][:5] == (0, 0, 0, 334, 0) and len(found[4][6]) == 3000
    batches = conversation_repair.repaired_turns(turns, spark.createDataFrame(audits)).orderBy("conv_id", "place").collect()
    for i in chats:
        repaired = [r for r in batches if r.conv_id == i]
        assert [r.place for r in repaired] == list(range(len(repaired)))
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in repaired))
    assert conversation_repair.repair_report(turns.limit(0)).count() == 0
