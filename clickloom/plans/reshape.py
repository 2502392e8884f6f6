"""Wide-to-long reshaping, so that many columns can share a single shuffle or join."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.functions.values import category_value

VALUE_KEY = ("column_name", "category_value")


def melt_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``(column_name, category_value)`` row per input row and column."""
    string_cols = [category_value(df, column).alias(column) for column in columns]
    return df.unpivot(list(keep), string_cols, *VALUE_KEY)


def melt_keys(
    df: DataFrame,
    keys: Mapping[int, Sequence[str]],
    output_cols: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and composite key.

    ``output_cols`` names the key ID column, followed by a string column for each key component.
    Keys with fewer components are padded with empty strings.
    """
    id_col, *value_cols = output_cols
    columns = list(dict.fromkeys(chain.from_iterable(keys.values())))
    values = F.array(*(category_value(df, column) for column in columns), F.lit(""))

    # Each column is cast once and accessed by index, which keeps the generated code short
    # enough for the JIT compiler regardless of the number of keys.
    def build_struct_sql(key_id: int, key: Sequence[str]) -> str:
        indices = [columns.index(column) for column in key]
        indices += [len(columns)] * (len(value_cols) - len(key))
        return f"struct({key_id}, {', '.join(map(str, indices))})"

    key_structs = F.expr(
        f"array({', '.join(build_struct_sql(key_id, key) for key_id, key in keys.items())})"
    )
    return (
        df.select(*keep, values.alias("_values"))
        .select(*keep, "_values", F.inline(key_structs).alias(*output_cols))
        .select(
            *keep,
            id_col,
            *(F.col("_values")[F.col(name)].alias(name) for name in value_cols),
        )
    )


def literal_array(items: Iterable[str | float], item_type: str) -> Column:
    """Build a number or string array literal. Unlike ``lit``, it is one JVM call at any length."""
    # Hexadecimal literals need no escaping, regardless of the string contents.
    hex_literals = (f"X'{str(item).encode().hex()}'" for item in items)
    return F.expr(
        f"array({', '.join(hex_literals)})::array<string>::array<{item_type}>"
    )


def literal_map(mapping: Mapping) -> Column:
    """Convert a small Python dict to a map column."""
    return F.create_map(*(F.lit(item) for item in chain.from_iterable(mapping.items())))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def fill_missing_groups(
    report: DataFrame, column: str, values: Iterable, zeros: Sequence[str]
) -> DataFrame:
    """Add zero-count rows for ``values`` missing from a report with at most one row per value."""
    data_type = report.schema[column].dataType.simpleString()
    expected_df = create_local_df(
        report.sparkSession, zip(values), f"{column} {data_type}"
    )
    return expected_df.join(F.broadcast(report), column, "left").fillna(0, list(zeros))
