"""Turn plain chat transcripts into turns with roles, and render them in one form.

Transcripts mark speakers in many ways, or not at all.  A hidden Markov model has the role
of each line as its state.  It sees the line's speaker marker, its length, whether it asks
something and whether a blank line comes before it; Viterbi's algorithm finds the likeliest roles.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
MARKER = re.compile(r"^[\s>*#\-\[(<|]*([A-Za-z][\w .]{0,23}?)[\s\])>|*]*(?::|(?<=[\])>]))[*\s]*")
SPEAKERS = {
    "system": "system", "instructions": "system", "system prompt": "system",
    "user": "user", "human": "user", "customer": "user", "client": "user", "question": "user", "q": "user", "me": "user", "prompter": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "agent": "assistant", "support": "assistant", "answer": "assistant", "a": "assistant", "model": "assistant", "response": "assistant",
}
#: What a line's marker says: nothing, a role, or a name, counted by first appearance.
SIGNS = ["none", "system", "user", "assistant", "first name", "further name"]
#: Chance of each sign for a system, user and assistant line.
SIGN_CHANCES = np.array([[0.50, 0.46, 0.01, 0.01, 0.01, 0.01], [0.45, 0.005, 0.35, 0.005, 0.17, 0.02], [0.45, 0.005, 0.005, 0.35, 0.02, 0.17]])
#: Chance that a line of each role ends with a question mark, and that it is long.
ASKS = np.array([0.02, 0.30, 0.06])
LONG = np.array([0.30, 0.12, 0.45])
LONG_FROM = 200
START = np.log([0.2, 0.7, 0.1])
#: Role to role, for a line with a marker, one after a blank line (and a question), and any other line.
MOVES = {
    "marked": np.log([[0.05, 0.90, 0.05], [0.02, 0.08, 0.90], [0.02, 0.90, 0.08]]),
    "after blank": np.log([[0.60, 0.38, 0.02], [0.001, 0.70, 0.299], [0.001, 0.299, 0.70]]),
    "after question": np.log([[0.30, 0.68, 0.02], [0.001, 0.20, 0.799], [0.001, 0.799, 0.20]]),
    "other": np.log([[0.98, 0.015, 0.005], [0.001, 0.98, 0.019], [0.001, 0.019, 0.98]]),
}


def speaker(line: str) -> tuple[str | None, str]:
    """The line's possible speaker in lower case, and the line without the marker."""
    found = MARKER.match(line)
    return (found[1].strip().lower(), line[found.end() :]) if found else (None, line)


def likeliest(scores: np.ndarray, moves: list[np.ndarray]) -> list[int]:
    """Viterbi's path: ``scores`` are log chances by line and role, ``moves`` lead to each line."""
    best, back = START + scores[0], []
    for score, move in zip(scores[1:], moves[1:]):
        ways = best[:, None] + move
        back.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + score
    path = [int(best.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def looks(transcript: str | None) -> tuple[list[str | None], list[int]]:
    """Each line's possible speaker, and what else its role depends on, as bits.

    1: blank; 2: asks something; 4: long without its marker; 8: long with it.
    """
    names, bits = [], []
    for line in (transcript or "").split("\n"):
        name, rest = speaker(line)
        names.append(name)
        bits.append((not line.strip()) + 2 * line.rstrip().endswith("?") + 4 * (len(rest) >= LONG_FROM) + 8 * (len(line) >= LONG_FROM))
    return names, bits


def line_roles(found: list[str | None], bits: list[int]) -> list[int]:
    """The place in ``ROLES`` of each line's role, plus 3 if a marker begins the line, or -1 for a blank line.

    A name that is no known speaker word marks a turn if it begins several lines, or if it is one
    word and the transcript opens with a marker too; so a lone "Note: ..." stays text.
    """
    names = Counter(found)
    opened = found[0] is not None
    others = [n for n in names if n and n not in SPEAKERS and (names[n] > 1 or opened and " " not in n)]
    order = {name: k for k, name in enumerate(others)}
    signs, kinds, asks, long, blank, asked = [], [], [], [], False, False
    for name, seen in zip(found, bits):
        if seen & 1:
            blank = True
            continue
        known = SPEAKERS.get(name) or (None if name not in order else SIGNS[4 + min(order[name], 1)])
        signs.append(SIGNS.index(known or "none"))
        kinds.append("marked" if known else "other" if not blank else "after question" if asked else "after blank")
        blank, asked = False, bool(seen & 2)
        asks.append([asked])
        long.append([bool(seen & (4 if known else 8))])
    if not signs:
        return [-1] * len(bits)
    scores = np.log(SIGN_CHANCES[:, signs].T * np.where(asks, ASKS, 1 - ASKS) * np.where(long, LONG, 1 - LONG))
    roles = iter([role + 3 * (sign > 0) for role, sign in zip(likeliest(scores, [MOVES[kind] for kind in kinds]), signs)])
    return [-1 if seen & 1 else next(roles) for seen in bits]


def turns(transcript: str | None, roles: list[int] | None = None) -> list[tuple[str, str]]:
    """Role and text of each turn, from the ``line_roles`` of its lines, found here if not given.

    Blank lines end no turn by themselves.  A null or blank transcript has no turns.
    """
    made: list[tuple[str, list[str]]] = []
    for line, role in zip((transcript or "").split("\n"), line_roles(*looks(transcript)) if roles is None else roles):
        if role >= 0 and (role >= 3 or not made or made[-1][0] != ROLES[role]):
            made.append((ROLES[role % 3], []))
        if made:
            made[-1][1].append("" if role < 0 else speaker(line)[1] if role >= 3 else line)
    return [(role, "\n".join(parts).strip()) for role, parts in made]


def render(found: list[tuple[str, str]]) -> str:
    """Turns in the canonical form: a header with the role, the text and an end mark for each."""
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in found)


def format_chats(transcripts: DataFrame) -> DataFrame:
    """Add ``roles`` (an array) and ``chat`` (the canonical text) to rows with a ``transcript``.

    Every row stays, with all columns but ``transcript``.
    """
    return formatted(transcripts.drop("line_roles"))


def formatted(transcripts: DataFrame) -> DataFrame:
    """The rows of ``format_chats``, by the column ``line_roles`` if there is one."""
    rest = transcripts.drop("transcript", "roles", "chat", "line_roles")
    names = rest.columns
    given = [n for n in transcripts.columns if n == "line_roles"]

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(map(turns, *(batch[n].to_pylist() for n in ["transcript", *given])))
            roles = pa.array([[role for role, _ in t] for t in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), roles, pa.array(map(render, found), pa.string())], names=[*names, "roles", "chat"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema]
    return transcripts.select(*names, "transcript", *given).mapInArrow(form, ", ".join([*columns, "roles array<string>", "chat string"]))


def format_parts(parts: DataFrame) -> DataFrame:
    """``format_chats`` for long conversations cut into parts, whose roles are found as if they were whole.

    ``place`` is a struct of the conversation and the part's number in it, and no two rows share one.
    Only speakers and a few bits of each line meet in one task, never the texts of a conversation.
    """
    place = parts.schema["place"].dataType
    kind = place.simpleString()

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, bits = zip(*map(looks, batch["transcript"].to_pylist())) if len(batch) else ([], [])
            yield pa.RecordBatch.from_arrays([batch["place"], pa.array(names, pa.list_(pa.string())), pa.array(bits, pa.list_(pa.int8()))], names=["place", "names", "bits"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for names, bits in zip(batch["names"].to_pylist(), batch["bits"].to_pylist()):
                roles = iter(line_roles([n for part in names for n in part], [b for part in bits for b in part]))
                found.append([[next(roles) for _ in part] for part in bits])
            yield pa.RecordBatch.from_arrays([batch["places"], pa.array(found, pa.list_(pa.list_(pa.int8())))], names=["places", "roles"])

    seen = parts.select("place", "transcript").mapInArrow(look, f"place {kind}, names array<string>, bits array<tinyint>")
    whole = seen.groupBy(F.col("place")[place.names[0]]).agg(F.array_sort(F.collect_list(F.struct("place", "names", "bits"))).alias("parts"))
    decoded = whole.select(F.col("parts.place").alias("places"), "parts.names", "parts.bits").mapInArrow(decode, f"places array<{kind}>, roles array<array<tinyint>>")
    roles = decoded.select(F.inline(F.arrays_zip("places", "roles")).alias("place", "line_roles"))
    return formatted(parts.join(roles, "place"))
