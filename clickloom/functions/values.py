"""Column expressions for categorical values, tags and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from clickloom.schema import MISSING

# A token is a run of two or more Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def category_value(df: DataFrame, column: str) -> Column:
    """Cast any scalar column to its exact string value, mapping booleans to 1/0 and null to -1."""
    bool_cast = "::int" if isinstance(df.schema[column].dataType, BooleanType) else ""
    return F.expr(f"coalesce(`{column}`{bool_cast}::string, '{MISSING}')")


def tokens(column: str) -> Column:
    """Split a text column into lowercase tokens, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(column), F.lit(TOKEN_PATTERN), 0)


def explode_distinct_tokens(column: str) -> Column:
    """Generate one row per distinct token of a text."""
    return F.explode(F.array_distinct(tokens(column)))


def is_labelled() -> Column:
    """Return whether a row has a click label."""
    return F.col("label") != MISSING


def is_clicked() -> Column:
    """Return whether a row is labelled as clicked."""
    return F.col("label") == 1


def split_name() -> Column:
    """Return ``train`` for labelled rows and ``score`` for unlabelled rows."""
    return F.when(is_labelled(), "train").otherwise("score")
