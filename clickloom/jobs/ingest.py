"""Ingest raw log files into a typed table and quarantine invalid lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.plans.lookup import SizedTable, lookup_join, materialize_and_measure
from clickloom.plans.ranking import add_exclusive_prefix_sum
from clickloom.plans.reshape import create_local_df
from clickloom.schema import IMPRESSION_SCHEMA, LOG_LINES_SCHEMA, validate_schema
from clickloom.sources import files
from clickloom.sources.delimited import folder_of, parse_lines, read_headers, read_lines
from clickloom.sources.tables import write_table
from clickloom.sources.versions import Version, VersionedFolder

_STORED_SCHEMA = StructType([*LOG_LINES_SCHEMA, *IMPRESSION_SCHEMA]).add(
    "reason", "string"
)

_CHECKPOINT_SCHEMA = "path string, read_to bigint, digest bigint"


class FileChangedError(ValueError):
    """Raised when the previously ingested lines of a file have changed."""


class LogArchive:
    """A folder of accepted impressions and quarantined lines.

    Each file has a checkpoint, keyed by full path, with the last line read and a digest of the
    lines up to it. Reloading a file ingests only appended lines, and a file whose ingested lines
    have changed is rejected. Each load is atomic.

    Lines read from files get sequential IDs across the whole archive. Lines passed as a DataFrame
    keep their own IDs, which must be unique across all such loads.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, root)

    def loads(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        latest = self.folder.latest()
        return latest.manifest["loads"] if latest else []

    def load(self, source: DataFrame | str, folder: str = "") -> bool:
        """Ingest a folder of files or a DataFrame of lines, and return whether any were new.

        Passing lines with the ``folder`` they were just read from is equivalent to loading it.
        """
        if isinstance(source, str):
            source, folder = read_lines(self.spark, source), source
        lines = validate_schema(source, LOG_LINES_SCHEMA, "lines").select(
            *LOG_LINES_SCHEMA.names
        )
        latest = self.folder.latest()
        pending_files, checkpoints = self._pending(
            lines, folder and folder_of(self.spark, folder), latest
        )
        if pending_files.rows == 0:
            return False

        highest_id = latest.manifest["highest_id"] if latest else 0
        is_valid = F.isnull("reason")
        parsed_df = parse_lines(lines, pending_files)
        if folder:
            parsed_df = _assign_line_ids(parsed_df, pending_files, highest_id)
        outcome_columns = {
            "line_text": F.when(~is_valid, F.col("line_text")),
            "outcome": F.when(is_valid, "accepted").otherwise("rejected"),
        }
        version = self.folder.begin()
        stored_df = write_table(
            parsed_df.withColumns(outcome_columns), f"{version.path}/lines", "outcome"
        )
        checkpoints.write.parquet(f"{version.path}/marks")
        highest_id = stored_df.agg(
            F.greatest(F.max("line_id"), F.lit(highest_id))
        ).first()[0]
        self.folder.commit(
            version, loads=[*self.loads(), version.name], highest_id=highest_id
        )
        return True

    def accepted(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Return the typed impressions from the given loads, or from all loads by default."""
        return self._read("accepted", loads).drop("line_text", "reason")

    def quarantined(self) -> DataFrame:
        """Return the rejected lines with their source file, raw text and rejection reason."""
        return self._read("rejected", None).select(*LOG_LINES_SCHEMA.names, "reason")

    def _pending(
        self, lines: DataFrame, folder: str, latest: Version | None
    ) -> tuple[SizedTable, DataFrame]:
        """Return the pending files with their resume offsets, and checkpoints for all files."""
        headers = read_headers(lines)
        path = F.concat(F.lit(f"{folder}/"), "file_name").alias("path")
        checkpoints = _compute_checkpoints(lines, path)
        if latest is None:
            return (
                materialize_and_measure(_filter_pending_files(headers.frame)),
                checkpoints,
            )

        stored_checkpoints = self.spark.read.schema(_CHECKPOINT_SCHEMA).parquet(
            f"{latest.path}/marks"
        )
        input_files = materialize_and_measure(
            headers.frame.select("*", path).join(stored_checkpoints, "path", "left")
        )
        known_files = input_files.where(F.col("read_to").isNotNull())
        known_file_lines = lookup_join(
            lines, known_files.select("file_name", "read_to"), ["file_name"]
        )
        recomputed_df = _compute_checkpoints(
            known_file_lines.where(F.col("line_id") <= F.col("read_to")), path
        )
        if changed_file := known_files.frame.join(
            recomputed_df, recomputed_df.columns, "left_anti"
        ).first():
            raise FileChangedError(
                f"{changed_file['path']} differs from what was loaded from it"
            )
        other_checkpoints = stored_checkpoints.join(
            input_files.frame, "path", "left_anti"
        )
        resume_offsets = input_files.frame.withColumn(
            "data_after", F.greatest("data_after", "read_to")
        )
        return materialize_and_measure(
            _filter_pending_files(resume_offsets)
        ), checkpoints.union(other_checkpoints)

    def _read(self, outcome: str, loads: Sequence[str] | None) -> DataFrame:
        load_names = self.loads() if loads is None else loads
        paths = [
            f"{self.folder.root}/{name}/lines/outcome={outcome}" for name in load_names
        ]
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return create_local_df(self.spark, [], _STORED_SCHEMA.toDDL())
        return self.spark.read.schema(_STORED_SCHEMA).parquet(*existing_paths)


def _compute_checkpoints(lines: DataFrame, path: Column) -> DataFrame:
    digest = F.bit_xor(F.xxhash64("line_id", "line_text")).alias("digest")
    return lines.groupBy(path).agg(F.max("line_id").alias("read_to"), digest)


def _filter_pending_files(headers: DataFrame) -> DataFrame:
    return headers.where(F.col("last_line_id") > F.col("data_after"))


def _assign_line_ids(
    parsed_df: DataFrame, pending_files: SizedTable, highest_id: int
) -> DataFrame:
    """Assign sequential IDs to new lines in file name order, starting at ``highest_id + 1``."""
    unread_counts = pending_files.frame.withColumn(
        "n_unread", F.col("last_line_id") - F.col("data_after")
    )
    id_offset = (highest_id + F.col("before") - F.col("data_after")).alias("shift")
    file_offsets = add_exclusive_prefix_sum(
        unread_counts, ["file_name"], "n_unread", "before"
    ).select("file_name", id_offset)
    joined_df = lookup_join(parsed_df, file_offsets, ["file_name"])
    return joined_df.withColumn("line_id", F.col("line_id") + F.col("shift")).drop(
        "shift"
    )
