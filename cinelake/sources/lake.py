"""Lake tables: layer-qualified Parquet tables with versions, under one root folder.

A :class:`Lake` keeps the table ``<root>/<layer>/<name>`` as data folders and small manifests.  A
manifest is one version: its schema, and for each partition the folder that holds it.  So a new version
writes only the partitions that changed and shares the others with those before it.  The newest
manifest is found by listing a folder, without a Spark job.

A version is published once its data can be read.  Jobs may replace a table while others, or their own plan,
still read an older version.  Jobs that replace a whole table may run side by side, the last one wins; those
that change single partitions need to take turns.  The root is a shared location (object store
or distributed file system on a cluster).
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.sources.files import SharedFiles

LAKE_ROOT_CONF = "cinelake.lake.root"
#: Names the data folder of a partition; tables may not have such a column.
BUILD = "lake_build"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Data folders that this process made.  Clean-up removes nothing else.
_made_here: set[str] = set()


def default_lake_root(spark: SparkSession, source_folder: str) -> str:
    """Lake root for jobs over one landing folder.

    Taken from the session setting ``cinelake.lake.root`` when present, else
    placed under the session's warehouse directory (Spark's shared location
    for managed tables).  Each landing folder gets its own sub-folder so
    lakes built from different inputs never mix.
    """
    base = spark.conf.get(LAKE_ROOT_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = source_folder.rstrip("/")
    label = folder.rsplit("/", 1)[-1] or "root"
    digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:10]
    return f"{base.rstrip('/')}/cinelake/{label}-{digest}"


def _new_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    root: str

    @classmethod
    def for_source(cls, spark: SparkSession, source_folder: str) -> "Lake":
        return cls(spark, default_lake_root(spark, source_folder))

    @cached_property
    def files(self) -> SharedFiles:
        return SharedFiles(self.spark)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    # -- folders with a current version: models, and tables that streams append to

    def new_folder(self, layer: str, name: str) -> str:
        """A folder for the next version; nothing is there yet."""
        return f"{self.path(layer, name)}/{_new_id()}"

    def publish_folder(self, layer: str, name: str, folder: str) -> None:
        """Make a complete folder the current version."""
        self._publish(layer, name, {"folder": folder})

    def current_folder(self, layer: str, name: str) -> str | None:
        versions = self.versions(layer, name)
        return self._manifest(layer, name, versions[-1])["folder"] if versions else None

    # -- versions

    def versions(self, layer: str, name: str) -> list[str]:
        """Readable versions, the current one last."""
        names = self.files.names(f"{self.path(layer, name)}/manifests")
        oldest = max((n.removesuffix(".oldest") for n in names if n.endswith(".oldest")), default="")
        return [n.removesuffix(".json") for n in names if n.endswith(".json") and n >= oldest]

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.versions(layer, name))

    def _manifest(self, layer: str, name: str, version: str) -> dict:
        return json.loads(self.files.read(f"{self.path(layer, name)}/manifests/{version}.json"))

    def _publish(self, layer: str, name: str, manifest: dict) -> None:
        self.files.write(f"{self.path(layer, name)}/manifests/{_new_id()}.json", json.dumps(manifest))

    def read(self, layer: str, name: str, version: str | None = None) -> DataFrame:
        """The current version, or the one named."""
        versions = self.versions(layer, name)
        if not versions or (version or versions[-1]) not in versions:
            raise FileNotFoundError(f"the lake has no table {layer}/{name} {version or ''}".rstrip())
        return self._load(layer, name, self._manifest(layer, name, version or versions[-1]))

    def _load(self, layer: str, name: str, manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        data = f"{self.path(layer, name)}/data"
        builds = {place.split("/")[0] for place in manifest["parts"].values()}
        if not builds:  # partitioned, and without rows
            return self.spark.createDataFrame([], schema)
        if len(builds) == 1 and manifest["whole"]:
            rows = self.spark.read.schema(schema).parquet(f"{data}/{builds.pop()}")
        else:
            with_build = StructType([*schema.fields]).add(BUILD, "string")
            places = [f"{data}/{place}" for place in manifest["parts"].values()]
            rows = self.spark.read.schema(with_build).option("basePath", data).parquet(*places)
        return rows.select(*schema.names)

    # -- writing

    def overwrite(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new version of a table and return it, read back."""
        return self._write(df, layer, name, partition_by or [], kept={}, digests={})

    def replace_partitions(
        self, df: DataFrame, layer: str, name: str, partition_by: list[str], gone: list[str] = ()
    ) -> DataFrame:
        """A new version in which the partitions of ``df`` replace their like, and those in ``gone`` are left out.

        All others stay as they are stored.  Columns that only ``df`` has read as NULL there.
        """
        versions = self.versions(layer, name)
        kept = self._manifest(layer, name, versions[-1])["parts"] if versions else {}
        kept = {part: place for part, place in kept.items() if part not in gone}
        return self._write(df, layer, name, partition_by, kept, digests={})

    def overwrite_changes(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Like :meth:`overwrite`, but store only partitions whose rows differ from the current version.

        Digests of all rows tell them apart, whatever the order of rows.  Without any
        difference the new version stores no rows.
        """
        partition_by = partition_by or []
        versions = self.versions(layer, name)
        before = self._manifest(layer, name, versions[-1]) if versions else {}
        if before.get("schema") != json.loads(df.schema.json()):
            before = {}
        digests = row_digests(df, partition_by)
        old = before.get("digests", {})
        changed = [part for part, digest in digests.items() if old.get(part) != digest]
        kept = {part: place for part, place in before.get("parts", {}).items() if part in digests and part not in changed}
        if before and not changed:
            manifest = before | {"parts": kept, "digests": digests}
            self._publish(layer, name, manifest)
            return self._load(layer, name, manifest)
        rows = df.where(partition_name(partition_by).isin(changed)) if partition_by and kept else df
        return self._write(rows, layer, name, partition_by, kept, digests)

    def _write(
        self, df: DataFrame, layer: str, name: str, partition_by: list[str], kept: dict[str, str], digests: dict[str, str]
    ) -> DataFrame:
        build = f"{BUILD}={_new_id()}"
        folder = f"{self.path(layer, name)}/data/{build}"
        _made_here.add(folder)
        df.write.partitionBy(*partition_by).parquet(folder)
        written = {unquote(place): f"{build}/{place}" if place else build for place in self._partitions(folder, len(partition_by))}
        parts = kept | written
        whole = all(place.startswith(build) for place in parts.values())
        manifest = {"schema": json.loads(df.schema.json()), "parts": parts, "whole": whole, "digests": digests}
        rows = self._load(layer, name, manifest)
        self._publish(layer, name, manifest)
        return rows

    def _partitions(self, folder: str, depth: int) -> list[str]:
        """Partition folders, relative to ``folder``; a table without partitions has one, named ''."""
        places = [""]
        for _ in range(depth):
            inner = [(place, n) for place in places for n in self.files.names(f"{folder}/{place}") if "=" in n]
            places = [f"{place}/{n}".lstrip("/") for place, n in inner]
        return places

    def expire(self, layer: str, name: str, keep: int) -> list[str]:
        """Make all but the newest ``keep`` versions unreadable and free what only they used.

        Folders are removed only if this run made them.  The others are returned; remove
        them with the tools of the storage once no job reads them.
        """
        versions = self.versions(layer, name)
        dropped, kept = versions[:-keep], versions[-keep:]
        if not dropped:
            return []
        table = self.path(layer, name)
        self.files.write(f"{table}/manifests/{kept[0]}.oldest", "")
        used = {place for version in kept for place in self._manifest(layer, name, version)["parts"].values()}
        free = {place for version in dropped for place in self._manifest(layer, name, version)["parts"].values()} - used
        left = []
        for place in sorted(free):
            if f"{table}/data/{place.split('/')[0]}" in _made_here:
                self.files.remove(f"{table}/data/{place}")
            else:
                left.append(f"{table}/data/{place}")
        return left

    # -- what tables were built from

    def record_inputs(self, name: str, fingerprint: dict[str, str]) -> None:
        """Record which raw inputs a set of tables was built from."""
        self.files.write(f"{self.path('inputs', name)}/{_new_id()}.json", json.dumps(fingerprint))

    def forget_inputs(self, name: str) -> None:
        """Mark a set of tables as not current (before rebuilding them)."""
        self.record_inputs(name, {})

    def recorded_inputs(self, name: str) -> dict[str, str]:
        """What :meth:`record_inputs` last recorded for ``name``."""
        folder = self.path("inputs", name)
        records = [n for n in self.files.names(folder) if n.endswith(".json")]
        return json.loads(self.files.read(f"{folder}/{records[-1]}")) if records else {}

    def built_from(self, name: str, fingerprint: dict[str, str]) -> bool:
        """True when the recorded inputs of ``name`` equal ``fingerprint``."""
        return bool(fingerprint) and self.recorded_inputs(name) == fingerprint

    def register_views(self, layer: str, names: list[str]) -> list[str]:
        """Expose tables of a layer to ``spark.sql`` by their unqualified names."""
        for name in names:
            self.read(layer, name).createOrReplaceTempView(name)
        return names


def partition_name(partition_by: list[str]) -> Column:
    """The folder of a row's partition, such as ``year=2024/month=1``; '' without partitions."""
    values = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(NULL_PARTITION))) for c in partition_by]
    return F.concat_ws("/", *values) if values else F.lit("")


def row_digests(df: DataFrame, partition_by: list[str]) -> dict[str, str]:
    """For each partition, the number of its rows and two sums of their hashes."""
    # Hashes skip nulls, so where these are is hashed too.
    values = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (1, 2)]
    digests = df.groupBy(partition_name(partition_by).alias("part")).agg(F.concat_ws(":", F.count("*"), *sums).alias("digest"))
    found = {row["part"]: row["digest"] for row in digests.collect()}
    return found or ({} if partition_by else {"": "0"})
