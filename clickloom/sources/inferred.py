"""Schema inference for TSV files. Every column is kept and its type is inferred from all rows.

Spark's built-in inference assumes one header for all files and a single null marker. Here each file
has its own schema, and all files are profiled in one aggregation over their distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.plans.lookup import lookup_join, materialize_and_measure
from clickloom.plans.scratch import materialize_to_parquet
from clickloom.sources.delimited import NULL_SPELLINGS, read_headers, read_lines
from clickloom.sources.tables import write_table

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = (
    r"\A[+-]?(?=[0-9]*[.eE])(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
)
_BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"

_METADATA_COLUMNS = ("_file_name", "_line_id")


class InferredTables:
    """A directory of tables with inferred schemas, plus a column profile report.

    Files with the same column types (layout) share a Parquet table, so the number of writes scales
    with the number of layouts rather than the number of files.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def load(self, source: DataFrame | str) -> None:
        """Ingest a directory of TSV files, or a DataFrame of their lines, into a new ``root``.

        Empty lines, repeated headers and lines with more fields than the header are dropped.
        """
        lines_df = read_lines(self.spark, source) if isinstance(source, str) else source
        headers = read_headers(lines_df).select("file_name", "data_after", "names")
        is_data_row = (F.col("fields") != F.col("names")) & (
            F.size("fields") <= F.size("names")
        )
        values = F.transform(
            "fields", lambda text: F.when(~text.isin(*NULL_SPELLINGS), text)
        )
        rows_df = (
            lookup_join(
                lines_df.where(F.col("line_text") != ""), headers, ["file_name"]
            )
            .withColumn("fields", F.split("line_text", "\t"))
            .where((F.col("line_id") > F.col("data_after")) & is_data_row)
            .select("file_name", "line_id", values.alias("fields"))
        )
        report_df = write_table(
            _infer_column_types(headers.frame, rows_df), f"{self.root}/columns"
        )

        types = F.sort_array(F.collect_list(F.struct("column_no", "column_type")))[
            "column_type"
        ]
        layouts = materialize_and_measure(
            report_df.groupBy("file_name").agg(
                types.alias("types"), _layout_id(types).alias("layout")
            )
        )
        staged_df = lookup_join(
            rows_df, layouts.select("file_name", "layout"), ["file_name"]
        )
        staged_df = materialize_to_parquet(staged_df, partition_by="layout")
        for layout, dtypes in (
            layouts.frame.select("layout", "types").distinct().toLocalIterator()
        ):
            typed_columns = (
                F.get("fields", i).cast(dtype).alias(f"c{i}")
                for i, dtype in enumerate(dtypes)
            )
            layout_df = staged_df.where(F.col("layout") == layout).select(
                "file_name", "line_id", *typed_columns
            )
            layout_df.write.parquet(f"{self.root}/{layout}")

    def report(self) -> DataFrame:
        """Return the name, type, and row, null and distinct counts for each file's columns."""
        return self.spark.read.parquet(f"{self.root}/columns")

    def table(self, file_name: str) -> DataFrame:
        """Return a file's typed rows, with ``_file_name`` and ``_line_id`` as the first columns.

        Empty or duplicate column names are suffixed with the column index.
        """
        profiles = (
            self.report()
            .where(F.col("file_name") == file_name)
            .orderBy("column_no")
            .collect()
        )
        if not profiles:
            raise FileNotFoundError(f"{file_name} has no header in {self.root}")
        dtypes = [column["column_type"] for column in profiles]
        path = f"{self.root}/{self.spark.range(1).select(_layout_id(F.lit(dtypes))).first()[0]}"
        rows_df = self.spark.read.parquet(path).where(F.col("file_name") == file_name)
        return rows_df.toDF(
            *_deduplicate_column_names([column["column_name"] for column in profiles])
        )


def _layout_id(types: Column) -> Column:
    return F.concat(F.lit("layout-"), F.md5(F.array_join(types, ",")))


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    names = list(_METADATA_COLUMNS)
    used_names = {"", *_METADATA_COLUMNS}
    for i, name in enumerate(header):
        while name.lower() in used_names:
            name = f"{name}_{i}"
        names.append(name)
        used_names.add(name.lower())
    return names


def _infer_column_types(headers_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Assign each column the first of bigint, double, boolean or string that fits all values."""
    text = F.col("text")
    parsed_integer = F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
    casts_by_type = {
        "bigint": parsed_integer,
        "double": F.when(
            parsed_integer.isNotNull() | text.rlike(_DECIMAL_PATTERN),
            text.try_cast("double"),
        ),
        "boolean": F.when(text.rlike(_BOOLEAN_PATTERN), text.try_cast("boolean")),
    }
    can_cast = {dtype: F.count(dtype) == F.count("*") for dtype in casts_by_type}
    profiles_df = (
        rows_df.select("file_name", F.posexplode("fields").alias("column_no", "text"))
        .dropna(subset="text")
        .groupBy("file_name", "column_no", "text")
        .agg(F.count("*").alias("filled_rows"))
        .withColumns(casts_by_type)
        .groupBy("file_name", "column_no")
        .agg(
            F.sum("filled_rows").alias("filled_rows"),
            F.coalesce(
                *(F.when(can_cast[t], t) for t in can_cast), F.lit("string")
            ).alias("column_type"),
            F.coalesce(
                *(F.when(can_cast[t], F.count_distinct(t)) for t in can_cast),
                F.count("*"),
            ).alias("n_values"),
        )
    )
    columns_df = headers_df.dropna(subset="data_after").select(
        "file_name", F.posexplode("names").alias("column_no", "column_name")
    )
    row_counts_df = rows_df.groupBy("file_name").agg(F.count("*").alias("n_rows"))
    return (
        columns_df.join(row_counts_df, "file_name", "left")
        .join(profiles_df, ["file_name", "column_no"], "left")
        .fillna({"column_type": "double", "n_rows": 0, "filled_rows": 0, "n_values": 0})
        .withColumn("null_rows", F.col("n_rows") - F.col("filled_rows"))
        .select(*columns_df.columns, "column_type", "n_rows", "null_rows", "n_values")
    )
