"""Vector searches against brute force, and roles of small transcripts."""

from __future__ import annotations

import numpy as np
import pytest

from cinelake.llm import chat_roles, cover_tree, hilbert_search
from cinelake.llm.vectors import usable


@pytest.fixture(scope="module")
def embeddings(spark):
    """Clustered vectors with copies, a short one, a zero one, one without id, nulls and non-finite values."""
    random = np.random.default_rng(1)
    table = random.standard_normal((12, 16))[random.integers(0, 12, 700)] + 0.3 * random.standard_normal((700, 16))
    table[100:130] = table[100]
    rows = [(k, row.tolist()) for k, row in enumerate(table)]
    rows += [(None, [1.0] * 16), (700, None), (800, [1.0, None]), (900, [float("nan")] * 16), (1000, [float("inf")] * 16), (1100, [0.0] * 16), (1200, [1.0, 2.0]), rows[5]]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def usable_matrix(embeddings):
    rows = {r.vec_id: r.embedding for r in embeddings.collect() if r.vec_id is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()}
    ids = np.array(sorted(rows))
    return ids, np.stack([np.pad(rows[k], (0, 16 - len(rows[k]))) for k in ids])


def test_exact_top_k_equals_brute_force(embeddings, monkeypatch):
    monkeypatch.setattr(cover_tree, "BLOCK_ROWS", 100)
    monkeypatch.setattr(cover_tree, "LEAF_ROWS", 16)
    monkeypatch.setattr(cover_tree, "WAVE_VALUES", 100)
    whole = usable(embeddings).selectExpr("vec_id", "transform(vector, x -> cast(floor(1024 * x) as double)) AS vector")
    found = cover_tree.exact_top_k(whole, whole.where("vec_id % 50 = 0"), 10).collect()
    ids, table = usable_matrix(embeddings)
    table = np.floor(1024 * table)
    wanted = set()
    for k in np.flatnonzero(ids % 50 == 0):
        scores = table @ table[k]
        order = [n for n in np.lexsort((ids, -scores)) if n != k][:10]
        wanted |= {(ids[k], rank, ids[n], scores[n]) for rank, n in enumerate(order, 1)}
    assert {tuple(r) for r in found} == wanted


def test_top_k_scores_are_exact_beyond_double_precision(spark):
    rows = [(k, [float(2**31 - k), float(2**30 + 3 * k), -1.0]) for k in range(60)]
    whole = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = cover_tree.exact_top_k(whole, whole.where("vec_id % 20 = 0"), 5).collect()
    wanted = set()
    for query in (0, 20, 40):
        scores = {n: sum(int(a) * int(b) for a, b in zip(rows[query][1], row)) for n, row in rows if n != query}
        best = sorted(scores, key=lambda n: (-scores[n], n))[:5]
        wanted |= {(query, rank, n, scores[n]) for rank, n in enumerate(best, 1)}
    assert {tuple(r) for r in found} == wanted


def test_hilbert_windows_find_the_neighbours(embeddings, monkeypatch):
    monkeypatch.setattr(hilbert_search, "BLOCK_ROWS", 50)
    found = hilbert_search.nearest_neighbours(usable(embeddings), lambda ids: ids % 20 == 0, 5).collect()
    ids, table = usable_matrix(embeddings)
    ids, table = ids[ids != 1100], table[ids != 1100]
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    wanted = {}
    for k in np.flatnonzero(ids % 20 == 0):
        near = np.round(unit @ unit[k], 12)
        wanted |= {(ids[k], ids[n]): near[n] for n in [n for n in np.lexsort((ids, -near)) if n != k][:5]}
    got = {(r.query_id, r.vec_id): r.score for r in found}
    assert len(got) == len(wanted) and len(got.keys() & wanted.keys()) > 0.9 * len(wanted)
    assert all(abs(got[pair] - wanted[pair]) < 1e-9 for pair in got.keys() & wanted.keys())


def test_neighbouring_cells_follow_each_other_on_the_curve():
    cells = np.stack(np.meshgrid(*[range(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_search.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_searches_of_an_empty_table(embeddings):
    none = usable(embeddings.limit(0))
    assert cover_tree.exact_top_k(none, none).count() == 0
    assert hilbert_search.nearest_neighbours(none, lambda ids: ids > 0).count() == 0


# The chats below are made up for the test.
@pytest.mark.parametrize(
    "transcript, expected",
    [
        ("User: hi\nAssistant: hello\nhow are you?", [("user", "hi"), ("assistant", "hello\nhow are you?")]),
        ("[system] Be brief.\n[human] Why?\n[ai] So.", [("system", "Be brief."), ("user", "Why?"), ("assistant", "So.")]),
        ("Anna: one?\nBen: two\nAnna: three?\nBen: Note: four", [("user", "one?"), ("assistant", "two"), ("user", "three?"), ("assistant", "Note: four")]),
        ("Q: what is it?\n\nIt is a long story.", [("user", "what is it?"), ("assistant", "It is a long story.")]),
        ("", []),
        (None, []),
        (" \n\n", []),
    ],
)
def test_roles_of_transcripts(transcript, expected):
    assert chat_roles.turns(transcript) == expected


def test_formatting_keeps_rows_and_columns(spark):
    rows = [(1, "User: hi\nAssistant: yo", "a"), (None, None, None), (1, "User: hi\nAssistant: yo", "a")]
    found = chat_roles.format_chats(spark.createDataFrame(rows, "conv_id long, transcript string, extra string"))
    assert found.columns == ["conv_id", "extra", "roles", "chat"] and found.count() == 3
    assert found.first()["chat"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyo<|im_end|>\n"
    assert found.limit(0).count() == 0


def test_parts_keep_the_roles_of_their_conversation(spark):
    # The chat is made up for the test; its second part opens with the second speaker.
    lines = ["System: Be brief.", *(f"{'Ben' if k % 2 else 'Anna'}: line {k}" for k in range(9))]
    rows = [((conv, part), "\n".join(lines[4 * part : 4 * part + 4])) for conv in (1, None) for part in range(3)]
    parts = spark.createDataFrame(rows, "place struct<conv: long, part: long>, transcript string")
    found = chat_roles.format_parts(parts).orderBy("place").collect()
    roles = ["system", *(("user", "assistant") * 5)[:9]]
    assert [r for row in found for r in row.roles] == 2 * roles
    assert "".join(row.chat for row in found[3:]) == chat_roles.render(chat_roles.turns("\n".join(lines)))
