"""Crash-safe, versioned state storage.

Nothing is overwritten or deleted. Each change is written to a new numbered folder and becomes
visible only once its manifest is committed. Concurrent writers to a folder are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.sources import files

_MANIFEST = "_manifest.json"
_VERSION_NAME_PATTERN = re.compile(r"v\d{8}")


@dataclass(frozen=True)
class Version:
    """A numbered version folder and, once committed, its manifest."""

    path: str
    manifest: dict | None = None

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of versions. Readers use the latest committed version."""

    spark: SparkSession
    root: str

    def _names(self) -> list[str]:
        return list(
            filter(
                _VERSION_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.root)
            )
        )

    def begin(self) -> Version:
        """Create the folder for the next version."""
        names = self._names()
        version = Version(f"{self.root}/v{int(names[-1][1:]) + 1 if names else 1:08d}")
        files.make_folder(self.spark, version.path)
        return version

    def commit(self, version: Version, **manifest) -> Version:
        """Commit a version by writing its manifest atomically."""
        files.write_text_atomically(
            self.spark, f"{version.path}/{_MANIFEST}", json.dumps(manifest)
        )
        return Version(version.path, manifest)

    def open(self, name: str) -> Version | None:
        """Return the named version, or None if it has not been committed."""
        path = f"{self.root}/{name}"
        if not files.exists(self.spark, f"{path}/{_MANIFEST}"):
            return None
        return Version(
            path, json.loads(files.read_text(self.spark, f"{path}/{_MANIFEST}"))
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(filter(None, map(self.open, reversed(self._names()))), None)

    def last_begun(self) -> Version | None:
        """Return the most recently started version, or None if it has not been committed."""
        names = self._names()
        return self.open(names[-1]) if names else None


class IncrementalTable:
    """A Parquet table written in atomic increments.

    With ``keys``, each increment is upserted. Only changed rows are written until there are more
    than ``max_parts`` parts, which are then compacted into one. Without ``keys``, increments are
    appended, and every ``max_parts`` parts in a tier are compacted into one part in the next tier,
    so readers open a logarithmic number of parts. Readers need only the root path.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] = (),
        max_parts: int = 8,
    ) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, root)
        self.keys = list(keys)
        self.max_parts = max_parts

    def progress(self) -> dict:
        """Return the progress metadata of the latest commit, or an empty dict for a new table."""
        latest = self.folder.latest()
        return latest.manifest["progress"] if latest else {}

    def add(self, df: DataFrame, **progress) -> None:
        """Atomically commit ``df`` together with the writer's progress metadata."""
        latest = self.folder.latest()
        version = self.folder.begin()
        df.write.parquet(f"{version.path}/rows")
        parts = [*(latest.manifest["parts"] if latest else []), f"{version.name}/rows"]
        increments = (latest.manifest["increments"] if latest else 0) + 1
        if (n_to_merge := self._parts_to_merge(len(parts), increments)) > 1:
            merged_df = self._combine(parts[-n_to_merge:], df.schema, self.keys)
            merged_df.write.parquet(f"{version.path}/merged")
            parts[-n_to_merge:] = [f"{version.name}/merged"]
        self.folder.commit(
            version,
            parts=parts,
            increments=increments,
            schema=df.schema.jsonValue(),
            keys=self.keys,
            progress=progress,
        )

    def read(self) -> DataFrame:
        """Read the table as of its latest committed increment."""
        latest = self.folder.latest()
        if latest is None:
            raise FileNotFoundError(f"nothing is stored in {self.folder.root} yet")
        schema = StructType.fromJson(latest.manifest["schema"])
        return self._combine(latest.manifest["parts"], schema, latest.manifest["keys"])

    def _parts_to_merge(self, n_parts: int, increments: int) -> int:
        """Return the number of trailing parts to compact; 1 means no compaction.

        For append-only tables, each carry of ``increments`` in base ``max_parts`` compacts a tier.
        """
        if self.keys:
            return n_parts if n_parts > self.max_parts else 1
        n_to_merge = 1
        while increments % self.max_parts == 0 and n_to_merge < n_parts:
            n_to_merge = n_to_merge + max(1, self.max_parts - 1)
            increments = increments // self.max_parts
        return n_to_merge

    def _combine(
        self, parts: Sequence[str], schema: StructType, keys: Sequence[str]
    ) -> DataFrame:
        paths = [f"{self.folder.root}/{part}" for part in parts]
        if not keys or len(paths) == 1:
            return self.spark.read.schema(schema).parquet(*paths)
        part_dfs = (
            self.spark.read.schema(schema)
            .parquet(path)
            .withColumn("_part", F.lit(part_index))
            for part_index, path in enumerate(paths)
        )
        newest_first = Window.partitionBy(*keys).orderBy(F.desc("_part"))
        return (
            reduce(DataFrame.union, part_dfs)
            .withColumn("_age", F.row_number().over(newest_first))
            .where("_age = 1")
            .select(*schema.names)
        )
