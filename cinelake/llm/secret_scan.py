"""Find credentials in text, with a random forest that sorts out look-alikes.

Every long run of key characters that is no plain word or number is a candidate, and so is every
value that a secret word names, as in ``password = "..."``, or that stands where passwords do in addresses,
commands, tags and sentences, whatever its length and characters.  The
forest judges its length, character transitions, how much of it dictionary words cover, whether
it is part of a path, and the words beside it.  It learns from labelled findings: a
user's own, or the starter set made here.
"""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHORTEST = 12
#: Characters before and after a candidate in which neighbouring words count.
REACH = 32
#: Characters before a value in which the secret word of its name counts.
NAME_REACH = 96
MASK = "[SECRET]"
KEY_BYTES = np.isin(np.arange(256), np.frombuffer(f"{string.ascii_letters}{string.digits}+/_-".encode(), np.uint8))
SECRET_WORDS = re.compile(r"(?i)secret|token|passw|pass.?phrase|pwd|api.?key|access.?key|private|credential|auth(?!or)|bearer|client.?key")
HARMLESS_WORDS = re.compile(r"(?i)sha\d*|md5|commit|hash|checksum|digest|integrity|uuid|guid|revision|order|invoice|example|placeholder|isbn|image|\bid\b")
#: A secret word, the rest of the name it stands in, and the sign that gives the name a value.
NAME = rf"""(?i:{SECRET_WORDS.pattern.removeprefix("(?i)")})[^\n=:,;(){{}}"'`]*[\\"'`\])]*\s*[=:]"""
NAME_END = re.compile(rf"{NAME}\Z".encode())
NAMED = re.compile(rf"""({NAME})[=:]*>?\s*(?:(?i:bearer|basic)\s+)?[\\"'`]*\Z""")
#: From the sign on: a value in quotes on one line, or else all up to the next white space.
VALUE = re.compile(rb"""[=:]+>?\s*(?:(?i:bearer|basic)\s+)?(?:(\\?["'`])(?!\1)(.+?)(?<!\\)\1|[\\"'`]*(\S+))""")
#: Where a value without quotes ends before white space: at the next named value or a closing tag.
VALUE_END = re.compile(rb"""[&;,]["']?[\w.-]+["']?[=:]|</""")
#: The password in an address, before ``@host``.
IN_ADDRESS = r"""://[^\s/:@"'<>]{0,64}:"""
ADDRESS_VALUE = re.compile(rb"""%b([^\s/@"'<>]+)@""" % IN_ADDRESS.encode())
#: What announces a password in commands, tags and sentences.
ANNOUNCED = (
    r"""\s(?:-u|--user)[ =]?[^\s:@/"']{1,64}:|\b(?:mysql\w{0,8}|sshpass)\b[^\n]{0,60}?\s-p ?"""
    r"""|<[\w:.-]{0,32}(?i:passw|pwd|secret|token|api.?key)[\w:.-]{0,16}>|(?i:passw(?:or)?d|passphrase|passcode|pwd)\s+(?i:is|was)\s+["'`]?"""
)
ANNOUNCED_VALUE = re.compile(rb"""(?:%b)([^\s"'`<>]+)""" % ANNOUNCED.encode())
PLACED = re.compile(rf"(?:{ANNOUNCED})\Z"), re.compile(rf"{IN_ADDRESS}\Z")
#: Names whose values people choose, so that these may be words or numbers.
CHOSEN = re.compile(r"(?i)pass|pwd|secret")
#: Values that stand for none, for a type or for another value.
STAND_IN = re.compile(r"""(?i)(none|null|nil|undefined|true|false|yes|no|on|off|str|string|bytes|int|any|text|required|optional|empty|missing|invalid|incorrect|wrong|expired|unknown|hidden|redacted|change.?me\d*|n/a|(.)\2*|\[?[a-z_][\w.]*[(\[].*|(self|this|os|env|process|config|settings|args|request)\.[\w.]+|[$%]?[{<(\[].*|\$[a-z_]+|%\w+%?|[\w-]+:)""")
FINDING_COLUMNS = "doc_id long, start int, length int, score double"
#: Trees are (feature, threshold, tree if at most that, tree if above) or a vote of 0 or 1.
Tree = float | tuple


def named_values(text: bytes) -> Iterator[tuple[int, int]]:
    """Spans of all values that a secret word and ``=`` or ``:`` announce."""
    signs = [m.start() for m in re.finditer(rb"[=:]", text) if NAME_END.search(text, max(0, m.start() - NAME_REACH), m.end())]
    for sign, following in zip(signs, [*signs[1:], len(text)]):
        if not (found := VALUE.match(text, sign)):
            continue
        if found[2]:
            yield found.span(2)
            continue
        # a named value inside this one is a candidate of its own
        start, end = found.start(3), min(found.end(3), max(following, found.start(3)))
        cut = VALUE_END.search(text, start, end)
        value = text[start : cut.start() if cut else end].rstrip(b"""\\"'`,;.)]}>""")
        if value:
            yield start, start + len(value)


def placed_values(text: bytes) -> Iterator[tuple[int, int]]:
    """Spans of all values that stand where addresses, commands, tags and sentences have a password."""
    for found in ADDRESS_VALUE.finditer(text):
        yield found.span(1)
    for found in ANNOUNCED_VALUE.finditer(text):
        if value := found[1].rstrip(b".,;:)"):
            yield found.start(1), found.start(1) + len(value)


def candidates(text: bytes) -> list[tuple[int, int]]:
    """Spans of named and placed values, and of long runs of key characters with letters and digits, mixed case or 16 capitals.

    They are sorted by start, and a span comes before those inside it.
    """
    inside = np.concatenate([[False], KEY_BYTES[np.frombuffer(text, np.uint8)], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    spans = edges[edges[:, 1] - edges[:, 0] >= SHORTEST].tolist()
    runs = {(a, b) for a, b in spans if re.search(rb"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]|[a-z][A-Z]|[A-Z]{16}", text[a:b])}
    return sorted(runs.union(named_values(text), placed_values(text)), key=lambda span: (span[0], -span[1]))


def features(before: str, found: str, after: str, dictionary: frozenset[str]) -> list[float]:
    """What the forest sees of a candidate and the text on either side of it."""
    kinds = [0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 for c in found]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    counts = np.unique(list(found), return_counts=True)[1] / len(found)
    covered = sum(len(w) for w in re.findall(r"[a-z]{4,}", re.sub(r"([A-Z])", r" \1", found).lower()) if w in dictionary or w.rstrip("s") in dictionary)
    announced, in_address = (place.search(before) is not None for place in PLACED)
    named, before = NAMED.search(before), before[-REACH:]
    assigned = re.search(r"""[=:]\s*["']?$""", before) is not None
    return [
        float(len(found)),
        changes / len(found),
        float(-(counts * np.log2(counts)).sum()),
        *(kinds.count(k) / len(found) for k in range(4)),
        float(re.fullmatch(r"[0-9a-fA-F-]+", found) is not None),
        covered / len(found),
        float(found.count("/") + found.count("_") + found.count("-")),
        float(re.search(r"(://|[\w.]/|\.)$", before) is not None or re.match(r"/|\.\w|@", after) is not None),
        float(assigned),
        float(SECRET_WORDS.search(before) is not None),
        float(HARMLESS_WORDS.search(before) is not None or HARMLESS_WORDS.search(found) is not None),
        float(re.match(r"(AKIA|ASIA|gh[pousr]_|sk[-_]|xox[abp]-|AIza|glpat-|eyJ)", found) is not None),
        float(named is not None),
        float(named is not None and CHOSEN.search(named[1]) is not None),
        float(re.search(r"""["'`]$""", before) is not None),
        float(len(found.split())),
        float(STAND_IN.fullmatch(found) is not None),
        float(announced or (in_address and after.startswith("@"))),
        float("base64," in before),
    ]


def starter_findings(dictionary: frozenset[str], each: int = 150, seed: int = 0) -> list[tuple[str, str, str, int]]:
    """Labelled findings ``(before, candidate, after, 1 if secret)`` drawn from known formats.

    All values are random, so none is a real credential.
    """
    rng = np.random.default_rng(seed)
    words = np.array(sorted(dictionary) or ["word"])

    def some(letters: str, low: int, high: int) -> str:
        return "".join(rng.choice(list(letters), rng.integers(low, high + 1)))

    def prose() -> str:
        return " ".join(rng.choice(words, 4))

    def word() -> str:
        return str(rng.choice(words)) if rng.random() < known else "".join(some("bcdfghklmnprstvw", 1, 1) + some("aeiou", 1, 1) + some("lnrst", 0, 1) for _ in range(rng.integers(2, 5)))

    def password(quoted: bool) -> str:
        """A value as people choose it; only one in quotes has spaces or is a single word."""
        several = [word() for _ in range(rng.integers(3, 7))]
        return rng.choice([
            word() + some(string.digits, 1, 4) + some(string.ascii_lowercase + "!?$.", 0, 2),
            word().title() + some("!@#$%&*.-_", 1, 2) + some(string.digits, 1, 4) + some("!?$", 0, 1),
            some(mixed + "!@#$%^&*.?-_+(", 6, 20),
            some(string.ascii_lowercase, 8, 14) if not quoted else word(),
            some(string.digits, 4, 10),
            "".join(several),
            rng.choice(["-", "_", ".", " " if quoted else "-"]).join(several),
            " ".join(several) if quoted else "".join(several),
        ])

    def remark() -> str:
        """A value that a secret word names but that keeps nothing secret."""
        return rng.choice([
            rng.choice(["None", "null", "true", "false", "str", "string", "required", "optional", "missing", "invalid", "changeme", "********", "..."]),
            rng.choice(["get_", "read_", "self.", "os.", "config."]) + word() + rng.choice(["()", "(", "(x)"]),
            rng.choice(["self.", "config.", "args."]) + word(),
            rng.choice(["${", "{{", "<", "{"]) + rng.choice([str.lower, str.upper])(word()) + rng.choice(["}", ">", ""]),
            word() + ":",
        ])

    hexes, mixed, upper = "0123456789abcdef", string.ascii_letters + string.digits, string.ascii_uppercase + string.digits
    found = []
    for _ in range(each):
        known = rng.random()  # share of words that the dictionary has
        name = rng.choice(["token", "secret", "api_key", "password", "passwd", "access_key", "auth_token", "client_secret", "TOKEN", "PASSWORD"])
        sign = rng.choice(["=", " = ", ": ", '="', ' = "', ': "'])
        secrets = [
            (f"{prose()} {name}{sign}", some(hexes, 16, 64)),
            (f"{prose()} {name}{sign}", some(hexes.upper(), 16, 64)),
            (f"{prose()} {name}{sign}", some(mixed + "+/_-", 14, 64)),
            (f"{prose()} ", "AKIA" + some(rng.choice([upper, string.ascii_uppercase]), 16, 16)),
            (f"{prose()} ", rng.choice(["ghp_", "gho_", "glpat-", "sk-", "sk_live_", "xoxb-", "AIza"]) + some(mixed, 20, 40)),
            (f"{prose()} Authorization: Bearer ", some(mixed + "_-", 24, 64)),
        ]
        harmless = [
            (f"{prose()} {rng.choice(['commit', 'sha1', 'sha256', 'md5', 'revision', 'checksum'])}{rng.choice([' ', ': ', '='])}", some(hexes, 32, 64)),
            (f"{prose()} {rng.choice(['id', 'uuid', ''])}{rng.choice([' ', '=', ': '])}", str(uuid.UUID(bytes=rng.bytes(16)))),
            (f"{prose()} /", "/".join(rng.choice(words, 3)) + some(string.digits, 1, 4)),
            (f"{prose()} https://", "/".join(rng.choice(words, 3)) + "/" + some(string.digits, 4, 8)),
            (f"{prose()} ", "".join(w.title() for w in rng.choice(words, 3)) + some(string.digits, 0, 2)),
            (f"{prose()} ", "_".join(rng.choice(words, 3)) + some(string.digits, 1, 3)),
            (f"{prose()} ", "".join(rng.choice(words, 4)).upper()),
            (f"{prose()} {name}{sign}", rng.choice(["YOUR_TOKEN_HERE1", "xxxxxxxxxxxxxxxx1", "example-password-1", "changeme-changeme1"])),
            (f"{prose()} order ", some(upper, 3, 4) + "-" + some(string.digits, 8, 12)),
            (f"{prose()} ", some(string.digits, 2, 4) + "-" + some(string.digits, 2, 4) + "-" + some(string.digits, 4, 8) + "T" + some(string.digits, 6, 6)),
        ]
        chosen = rng.choice(["password", "passwd", "passphrase", "pwd", "DB_PASSWORD", "secret", "Password", "Password for " + word()])
        other = rng.choice(["token", "tokens", "max_tokens", "auth", "private", "token_type", "credentials", "Authentication"])
        bare, quote = rng.choice(["=", " = ", ": "]), rng.choice(['="', ' = "', ': "', '": "', "='", " = '"])
        near = rng.choice(["", "", "id ", "order ", "image "])
        secrets += [(f"{prose()} {name}{sign}", some(letters, 8, 24)) for letters in (hexes, mixed)]
        secrets += [(f"{prose()} {near}{chosen}{quote}", password(True)) for _ in range(3)]
        secrets += [(f"{prose()} {near}{chosen}{bare}", password(False)) for _ in range(3)]
        secrets += [(f"{prose()} {near}{chosen}{quote}", " ".join(word() for _ in range(count))) for count in (1, 1, *rng.integers(3, 7, 2))]
        harmless += [
            (f"{prose()} {rng.choice([chosen, other])}{rng.choice([bare, quote])}", remark()),
            (f"{prose()} {rng.choice([chosen, other])}{bare}", remark()),
            *((f"{prose()} {chosen}{bare}", case(word())) for case in (str.lower, str.lower, str.title)),
            (f"{prose()} {other}{rng.choice([bare, quote])}", rng.choice([str.lower, str.title])(word())),
            (f"{prose()} {other}{bare}", some(string.digits, 1, 7)),
            (f"{prose()} {rng.choice([chosen, other])}{quote}", " ".join([word().title(), some(string.ascii_lowercase, 2, 3), *(word() for _ in range(rng.integers(1, 6)))]) + rng.choice(["", ".", "?"])),
            (f"{prose()} {other}{quote}", " ".join(word() for _ in range(rng.integers(2, 6)))),
        ]
        site = f"@{word()}.{rng.choice(['local', 'org', 'com', 'net'])}"
        plain = re.sub("[@/<> ]", "", password(False))
        places = [  # what stands before and after a password
            (f"{prose()} {rng.choice(['postgres', 'https', 'mysql', 'redis', 'ftp'])}://{word()}:", site),
            (f"{prose()} {rng.choice(['curl -u', 'curl --user', 'wget --user'])} {word()}:", " "),
            (f"{prose()} {rng.choice(['mysql', 'mysqldump', 'mysql -u root', 'mysql -h db'])} -p", f" {word()}"),
            (f"{prose()} <{chosen.replace(' ', '')}>", "</"),
            (f"{prose()} the {rng.choice(['password', 'passphrase', 'Password'])} is ", rng.choice([" ", ". ", ", "])),
        ]
        found += [(before, plain if rng.random() < 0.5 else word() + some(string.digits, 1, 4) + some("abcxyz!?", 0, 2), after, 1) for before, after in places]
        idle = ["wrong", "required", "not", "too", "stored", "a", "the", "hashed", "sent", "reset", "case-sensitive", "valid", "correct", word(), word()]
        found += [(places[-1][0], str(rng.choice(idle)), " " + prose(), 0) for _ in range(3)]
        found += [(before, remark(), after, 0) for before, after in places[:4]]
        found += [(places[0][0], str(rng.choice(["password", "pass", "PASSWORD", "xxxx", "****", "secret"])), site, 0)]
        titled = "-".join([*rng.choice(["secret", "token", "private", "auth", word()], 1), *(word() for _ in range(3))])
        harmless += [
            (f"{prose()} data:{rng.choice(['image/png', 'image/gif', 'font/woff', 'image/jpeg'])};base64,", some(mixed + "+/", 40, 400)),
            (f"{prose()} {rng.choice(['Author', 'By', 'Title', 'Tag', 'Page', 'from'])}: ", f"{titled}-{some(string.digits, 1, 4)}"),
        ]
        close = rng.choice(["", '"', " "])
        found += [(before, value, f"{close} {prose()}", 1) for before, value in secrets]
        found += [(before, value, f"{close} {prose()}", 0) for before, value in harmless]
    return [(str(a), str(b), str(c), d) for a, b, c, d in found]


def common_words(docs: DataFrame, share: float = 0.0015) -> frozenset[str]:
    """Words of 4 to 12 ASCII letters that 3 documents and a ``share`` of all documents have.

    Their number stays below the mean number of distinct words in a document, divided by ``share``, so the
    dictionary does not grow with the corpus.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{4,12}\b"), F.lit(0)))
    found = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    return frozenset(r["word"] for r in found.where(F.col("count") >= max(3, docs.count() * share)).collect())


def read_tree(lines: Iterator[str]) -> Tree:
    """One tree from the lines of a forest's printed form."""
    line = next(lines)
    if "Predict:" in line:
        return float(line.split("Predict:")[1])
    feature, threshold = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    low = read_tree(lines)
    next(lines)
    return int(feature), float(threshold), low, read_tree(lines)


def votes(tree: Tree, rows: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(rows), tree)
    feature, threshold, low, high = tree
    return np.where(rows[:, feature] <= threshold, votes(low, rows), votes(high, rows))


@dataclass
class SecretForest:
    trees: list[Tree]
    dictionary: frozenset[str]
    least_votes: float = 0.5

    def scan(self, text: str | None) -> list[tuple[int, int, float]]:
        """Byte spans of the secrets in a text, with the share of trees that voted for each."""
        data = (text or "").encode()
        spans = candidates(data) if data else []
        if not spans:
            return []
        rows = np.array([
            features(data[max(0, a - NAME_REACH) : a].decode(errors="ignore"), data[a:b].decode(), data[b : b + REACH].decode(errors="ignore"), self.dictionary)
            for a, b in spans
        ])
        scores = np.mean([votes(tree, rows) for tree in self.trees], axis=0)
        found, end = [], 0
        for (a, b), score in zip(spans, scores):
            if score > self.least_votes and b > end:
                found.append((max(a, end), b, float(score)))
                end = b
        return found


def fit(spark: SparkSession, findings: list[tuple[str, str, str, int]], dictionary: frozenset[str], trees: int = 40) -> SecretForest:
    """Train on labelled findings ``(before, candidate, after, 1 if secret)`` of both labels."""
    rows = [(features(before[-NAME_REACH:], found, after[:REACH], dictionary), float(label)) for before, found, after, label in findings]
    table = spark.createDataFrame(rows, "features array<double>, label double").withColumn("features", array_to_vector("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=7, featureSubsetStrategy="sqrt").fit(table.coalesce(1))
    lines = iter([line for line in forest.toDebugString.splitlines()[1:] if line.strip()])
    found = []
    for line in lines:
        if line.strip().startswith("Tree"):
            found.append(read_tree(lines))
    return SecretForest(found, dictionary)


def default_forest(docs: DataFrame) -> SecretForest:
    """A forest of the starter findings, with the common words of ``docs`` as dictionary."""
    dictionary = common_words(docs)
    return fit(docs.sparkSession, starter_findings(dictionary), dictionary)


def find_secrets(docs: DataFrame, forest: SecretForest) -> DataFrame:
    """A row per secret: ``doc_id``, its place and length in characters, and its score."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                for a, b, score in forest.scan(text):
                    data = text.encode()
                    rows.append((doc_id, len(data[:a].decode()), len(data[a:b].decode()), score))
            columns = zip(*rows) if rows else [[]] * 4
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "start", "length", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, FINDING_COLUMNS)


def mask_secrets(docs: DataFrame, forest: SecretForest) -> DataFrame:
    """All rows and columns of ``docs``, with ``[SECRET]`` in place of each secret in ``text``."""

    def masked(text: str) -> str:
        data = text.encode()
        for a, b, _ in reversed(forest.scan(text)):
            data = data[:a] + MASK.encode() + data[b:]
        return data.decode()

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([None if t is None else masked(t) for t in batch["text"].to_pylist()], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    return docs.mapInArrow(mask, docs.schema)
