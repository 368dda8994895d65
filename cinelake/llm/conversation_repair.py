"""Find faults in conversations and the cheapest edits that restore the order of roles.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn.
Iterative-deepening A* looks for the edits: depth-first search, edits in ASCII order, under a cost bound
that rises until a path fits.  A table of failed states keeps it from searching one twice.  So the first path
found is the cheapest and, among equals, the least in ASCII order.

Long conversations are searched in parts of a few turns, for every state of the order of roles that a part
can begin and end in; the cheapest chain of parts is the answer for the whole.  Equal parts are searched
once.  Memory holds some bytes for each turn of one conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinelake.llm.storage import stored

#: Turns searched at once.
PART_TURNS = 8
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: What a conversation ends with so far; it may stop at START and ASSISTANT.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
#: Roles by their initials.
ROLE_CODES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Which state a turn of some role leads to.
AFTER = {(START, SYSTEM): SYSTEM, (START, USER): USER, (SYSTEM, USER): USER, (USER, ASSISTANT): ASSISTANT, (ASSISTANT, USER): USER}
#: Inserts that complete a conversation.
ENDINGS = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
#: A turn's code is its role (0 for unknown ones) plus 4 times its fault.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
WHITE_SPACE = " \t\n\x0b\x0c\r"

AUDIT_SCHEMA = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def wanted(state: int) -> int:
    """The role of an inserted or changed turn after ``state``: only one of user and assistant fits."""
    return ASSISTANT if state == USER else USER


def cheapest_edits(codes: bytes, entry: int, leave: int) -> tuple[int, str] | None:
    """Cost and edits that lead from state ``entry`` to ``leave`` over some turns, the last edit being no insert."""
    forced = {SOUND: 0, TRUNCATED: TRUNCATED_COST, BLANK: DELETE_COST, DUPLICATE: DELETE_COST}
    least = [0]  # what the turns from here on cost at least
    for code in reversed(codes):
        least.insert(0, least[0] + forced[code >> 2])
    dearest = DELETE_COST * len(codes) + 2 * INSERT_COST
    path: list[str] = []

    def options(row: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        role, fault = codes[row] & 3, codes[row] >> 2
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        yield DELETE, DELETE_COST, row + 1, state
        yield INSERT, INSERT_COST, row, AFTER[state, wanted(state)]
        if fault in (SOUND, TRUNCATED):
            if (state, role) in AFTER:
                yield KEEP, extra, row + 1, AFTER[state, role]
            yield REROLE, REROLE_COST + extra, row + 1, AFTER[state, wanted(state)]

    bound = least[0]
    while bound <= dearest:
        failed: dict[tuple[int, int], int] = {}
        beyond = dearest + 1

        def search(row: int, state: int, left: int) -> bool:
            nonlocal beyond
            if leave < min(state, USER):  # no turn leads back to START or SYSTEM
                return False
            if least[row] > left:
                beyond = min(beyond, bound - left + least[row])
                return False
            if row == len(codes):
                return state == leave
            if failed.get((row, state), -1) >= left:
                return False
            for edit, cost, next_row, next_state in options(row, state):
                path.append(edit)
                if search(next_row, next_state, left - cost):
                    return True
                path.pop()
            failed[row, state] = left
            return False

        if search(0, entry, bound):
            return bound, "".join(path)
        bound = beyond
    return None


@lru_cache(maxsize=2**16)
def routes(codes: bytes, entry: int) -> tuple[tuple[int, str, int], ...]:
    """Cost, edits and last state of the cheapest ways over a part of a conversation."""
    found = [(cheapest_edits(codes, entry, leave), leave) for leave in STATES]
    return tuple((*edits, leave) for edits, leave in found if edits)


def repair(codes: bytes, part_turns: int = PART_TURNS) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a whole conversation, the least in ASCII order among equals."""
    # Deleted turns are alike whatever their role and fault.
    codes = bytes(BLANK * 4 if code >> 2 >= BLANK else code for code in codes)
    costs = {state: INSERT_COST * len(ENDINGS[state]) for state in STATES}
    chosen = []
    for first in reversed(range(0, len(codes), part_turns)):
        part = codes[first : first + part_turns]
        ways = {}
        for entry in STATES if first else (START,):
            # Two different ways never begin alike and end there, so their own edits decide between them.
            ways[entry] = min((cost + costs[leave], edits, leave) for cost, edits, leave in routes(part, entry))
        chosen.append(ways)
        costs = {entry: way[0] for entry, way in ways.items()}
    state, audit = START, []
    for ways in reversed(chosen):
        _, edits, state = ways[state]
        audit.append(edits)
    return costs[START], "".join(audit) + ENDINGS[state]


def audit_row(codes: np.ndarray, turns: np.ndarray) -> tuple:
    """The figures of :data:`AUDIT_SCHEMA` for a conversation; a turn of ``-2**63`` is null."""
    known = turns[turns > -(2**63)]
    gaps = int(known[-1]) - int(known[0]) + 1 - len(np.unique(known)) if len(known) else 0
    roles, faults = codes & 3, codes >> 2
    legal = np.isin(roles[:-1] * 4 + roles[1:], [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
    counts = [int((faults == fault).sum()) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    return (gaps, *counts, int((~legal).sum()), *repair(codes.tobytes()))


def audit_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A row for each conversation of the sorted turns ``conv_id, turn, code, first``."""
    conv_id, held, done = None, [], []

    def finish() -> None:
        if held:
            done.append((conv_id, *audit_row(*(np.concatenate(parts) for parts in zip(*held)))))
            held.clear()

    for batch in batches:
        codes, turns = batch["code"].to_numpy(), batch["turn"].to_numpy()
        starts = np.flatnonzero(batch["first"].to_numpy(zero_copy_only=False))
        for number, (start, end) in enumerate(pairwise([0, *starts, len(batch)])):
            if number:  # what comes before the first start belongs to the conversation of the last batch
                finish()
                conv_id = batch["conv_id"][start].as_py()
            if start < end:
                held.append((codes[start:end].copy(), turns[start:end].copy()))
        yield from record_batch(done, schema)
        done.clear()
    finish()
    yield from record_batch(done, schema)


def record_batch(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def edited_turns(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Apply edits to sorted rows ``conv_id, is_turn, role, text``; each conversation's edits come before its turns."""
    roles = {USER: "user", ASSISTANT: "assistant"}
    conv_id, edits, state, place, done = None, iter(""), START, 0, []

    def add(role: str, text: str, after: int) -> None:
        nonlocal state, place
        done.append((conv_id, place, role, text))
        state, place = after, place + 1

    def next_edit() -> str | None:
        """The next edit that is no insert, with the inserts before it made."""
        for edit in edits:
            if edit != INSERT:
                return edit
            add(roles[wanted(state)], "", wanted(state))
        return None

    for batch in batches:
        for next_id, is_turn, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "is_turn", "role", "text"))):
            edit = next_edit()
            if not is_turn:
                conv_id, edits, state, place = next_id, iter(text), START, 0
                # The first edit belongs to the first turn.
            elif edit == KEEP:
                add(role, text, AFTER[state, ROLE_CODES[role[0]]])
            elif edit == REROLE:
                add(roles[wanted(state)], text, wanted(state))
        yield from record_batch(done, schema)
        done.clear()
    next_edit()
    yield from record_batch(done, schema)


def digest_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lines ``role:text`` of each conversation of the sorted rows ``conv_id, place, role, text``."""
    conv_id, digest, done = None, None, []
    for batch in batches:
        for next_id, place, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "place", "role", "text"))):
            if place == 0:
                if digest:
                    done.append((conv_id, digest.hexdigest()))
                conv_id, digest = next_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield from record_batch(done, schema)
        done.clear()
    if digest:
        yield from record_batch([(conv_id, digest.hexdigest())], schema)


def in_arrow(rows: DataFrame, function, fields: str) -> DataFrame:
    """``mapInArrow`` for functions that need the Arrow schema of ``conv_id`` and the given fields."""
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(fields)])
    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(lambda batches: function(batches, arrow), schema)


def normal_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, digest``, with a space for null roles and texts and the least number for null turns."""
    role, text = (F.coalesce(F.col(name), F.lit(" ")) for name in ("role", "text"))
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63)))
    return turns.select("conv_id", turn.alias("turn"), role.alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns are taken in their order, null
    first, turns of one number by role and a digest of the text.  Null roles and texts count as one
    space, and a null ``conv_id`` as a conversation.  Returns ``conv_id`` and:

    * ``gaps``: missing numbers between the least and the greatest turn
    * ``blank``, ``duplicate``, ``truncated``: turns whose first fault is white space only, role and text of an
      earlier turn, or an end other than ``.``, ``!`` and ``?``
    * ``illegal``: neighbours other than system and user, user and assistant, assistant and user
    * ``cost`` and ``audit``: the cheapest edits, as initials of keep, rerole, delete and insert

    A new role or an insert costs 3, a deletion 4, a truncated turn that stays 3.  Blank and duplicate turns must go.
    """
    codes = F.create_map(*[F.lit(x) for pair in ROLE_CODES.items() for x in pair])
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    marked = normal_turns(turns).select(
        "conv_id", "turn", "role", "digest",
        F.coalesce(codes[F.left("role", F.lit(1))], F.lit(0)).alias("role_code"),
        F.when(body == "", BLANK).when(F.right(body, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED).alias("end"),
    )
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    order = ["turn", "role", "digest"]
    coded = (
        marked.repartition("conv_id")
        .withColumn("again", F.row_number().over(copies) > 1)
        .withColumn("fault", F.when((F.col("end") != BLANK) & F.col("again"), DUPLICATE).otherwise(F.col("end")))
        .withColumn("first", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)) == 1)
        .sortWithinPartitions("conv_id", *order)
        .select("conv_id", "turn", (F.col("role_code") + 4 * F.col("fault")).cast("byte").alias("code"), "first")
    )
    return in_arrow(coded, audit_batches, AUDIT_SCHEMA)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The conversations after the edits of :func:`audit_conversations`: ``conv_id, place, role, text``.

    Places count from 0.  Inserted turns have an empty text.  Rows of a conversation follow each other in
    their order within a partition.
    """
    texts = normal_turns(turns).withColumn("is_turn", F.lit(True))
    edits = audits.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    rows = (
        texts.unionByName(edits, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "is_turn", "turn", "role", "digest")
        .select("conv_id", "is_turn", "role", "text")
    )
    return in_arrow(rows, edited_turns, "place long, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The audit of each conversation with ``repaired_sha256``, the digest of its repaired lines ``role:text``."""
    audits = stored(audit_conversations(turns), "conversation-audits")
    digests = in_arrow(repaired_turns(turns, audits), digest_batches, "repaired_sha256 string")
    digests = digests.withColumnRenamed("conv_id", "of")
    empty = hashlib.sha256().hexdigest()
    joined = audits.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    return joined.fillna({"repaired_sha256": empty})
