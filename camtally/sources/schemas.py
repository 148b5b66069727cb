"""Schemas declared in configuration as column names and type names."""

from collections.abc import Mapping

from pyspark.sql import types as T
from pyspark.sql.types import StructField, StructType

# Spark SQL type names supported in configuration.
TYPE_NAMES = (
    "LongType",
    "StringType",
    "IntegerType",
    "FloatType",
    "DoubleType",
    "BooleanType",
    "TimestampType",
    "TimestampNTZType",
    "DateType",
)


class SchemaError(ValueError):
    """Raised when data does not match the declared schema."""


def build_schema(columns: Mapping[str, str]) -> StructType:
    """Build a schema of non-nullable columns from `{column name: type name}`."""
    unknown_types = {
        column: type_name
        for column, type_name in columns.items()
        if type_name not in TYPE_NAMES
    }
    if unknown_types:
        raise ValueError(
            f"Unknown column types {unknown_types}; choose from {', '.join(TYPE_NAMES)}"
        )
    return StructType(
        [
            StructField(column, getattr(T, type_name)(), False)
            for column, type_name in columns.items()
        ]
    )


def build_schemas(datasets: Mapping[str, Mapping[str, str]]) -> dict[str, StructType]:
    return {dataset: build_schema(columns) for dataset, columns in datasets.items()}


def require_columns(
    actual_schema: StructType, expected_schema: StructType, dataset: str
) -> None:
    """Raise `SchemaError` on missing columns or type mismatches. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{dataset}: {'; '.join(mismatches)}")
