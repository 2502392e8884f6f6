"""Convert feature indices and values to and from MLlib vectors."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_VECTOR_WRAPPER_SCHEMA = StructType([StructField("vector", VectorUDT())])
_SPARSE_VECTOR_TYPE = 0


def to_sparse_vector(cells: Column, num_features: int) -> Column:
    """Build a sparse vector from ``feature_idx`` and ``feature_value`` in ascending index order.

    ``cells`` is an array of structs with these fields, or a struct of two such arrays.

    Spark has no built-in function for this, but its JSON reader supports ``VectorUDT``. That keeps
    the conversion in the JVM, and the cost scales with the number of cells, not ``num_features``.
    """
    wrapper = F.struct(to_vector_struct(cells, num_features).alias("vector"))
    return F.from_json(F.to_json(wrapper), _VECTOR_WRAPPER_SCHEMA)["vector"]


def to_vector_struct(cells: Column, num_features: int) -> Column:
    """Build the struct that represents a sparse vector in Parquet; see :func:`read_vectors`."""
    if num_features >= 2**31:
        raise ValueError(
            f"{num_features} features do not fit the 32-bit indexes of an MLlib vector"
        )
    return F.struct(
        F.lit(_SPARSE_VECTOR_TYPE).cast("tinyint").alias("type"),
        F.lit(num_features).alias("size"),
        cells["feature_idx"].cast("array<int>").alias("indices"),
        cells["feature_value"].alias("values"),
    )


def vector_cells(column: str) -> list[Column]:
    """Extract the ``indices`` and ``values`` of a sparse or dense vector."""
    vector = F.unwrap_udt(column)
    # Dense vectors do not store indices, so generate them.
    indices = F.ifnull(
        vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    )
    return [indices.alias("indices"), vector["values"].alias("values")]


def read_vectors(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read a Parquet table with ``column`` as vectors, whether written as vectors or structs."""
    stored_schema = spark.read.parquet(path).schema
    fields = [
        StructField(column, VectorUDT()) if f.name == column else f
        for f in stored_schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)
