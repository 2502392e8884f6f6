"""Schemas for the impression logs and related tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TRAIN_LOG = "train_log"
SCORE_LOG = "score_log"

# Sentinel for null values and unknown click labels.
MISSING = -1

# Unique row key. instance_id is not unique because impressions can be delivered twice.
ROW_KEY = ("log_name", "row_no")

# ROW_KEY with the high-cardinality column first, which Spark sorts much faster.
SORT_KEY = ("row_no", "log_name")

# An impression missing any of these values is invalid.
REQUIRED_COLUMNS = ("instance_id", "time", "creative_width", "creative_height")


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Schema of a raw impression file.
IMPRESSION_SCHEMA = _build_schema(
    instance_id=LongType(),
    time=LongType(),
    adid=LongType(),
    advert_id=LongType(),
    orderid=LongType(),
    advert_industry_inner=StringType(),
    advert_name=StringType(),
    campaign_id=LongType(),
    creative_id=LongType(),
    creative_type=LongType(),
    creative_tp_dnf=LongType(),
    creative_has_deeplink=BooleanType(),
    creative_is_jump=BooleanType(),
    creative_is_download=BooleanType(),
    creative_width=IntegerType(),
    creative_height=IntegerType(),
    app_cate_id=LongType(),
    f_channel=StringType(),
    app_id=LongType(),
    inner_slot_id=StringType(),
    city=LongType(),
    carrier=LongType(),
    province=LongType(),
    nnt=LongType(),
    devtype=LongType(),
    osv=StringType(),
    os=LongType(),
    make=StringType(),
    model=StringType(),
    user_tags=StringType(),
    click=IntegerType(),
)

TRAIN_LOG_SCHEMA = StructType([StructField("row_no", LongType()), *IMPRESSION_SCHEMA])
SCORE_LOG_SCHEMA = StructType(
    [field for field in TRAIN_LOG_SCHEMA if field.name != "click"]
)
LOG_LINES_SCHEMA = _build_schema(
    line_id=LongType(), file_name=StringType(), line_text=StringType()
)
FOLD_SCORES_SCHEMA = _build_schema(
    instance_id=LongType(),
    run_name=StringType(),
    fold=IntegerType(),
    score=DoubleType(),
)


class SchemaError(ValueError):
    """Raised when an expected input column is missing or has the wrong type."""


def validate_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Return ``df``, or raise :class:`SchemaError` listing all missing or mistyped columns."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df
