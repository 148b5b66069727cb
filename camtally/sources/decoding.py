"""Strict decoding of CSV lines and JSON payloads, with a validation result for each record.

Spark's built-in readers are permissive: they accept unclosed quotes, coerce the number 5 to the
string "5" and ignore trailing text after a JSON object. These decoders use the same parsers but
reject such records, so they can be quarantined with a reason instead of being counted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_csv,
    from_json,
    instr,
    is_variant_null,
    isnull,
    json_array_length,
    length,
    lit,
    schema_of_variant,
    struct,
    substring_index,
    trim,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from camtally.functions.casts import parse_text
from camtally.functions.rules import any_of, first_failed_rule

REASON = "reason"

# Fallback parsers by field name, for JSON strings found where the schema declares another type.
TextParsers = Mapping[str, Callable[[Column], Column]]

_QUOTED_FIELD_PREFIX_PATTERN = r'"(?:[^"\\]++|\\.?)*+'
_COMPLETE_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PREFIX_PATTERN}"|(?!"))[^,]*+,'
_UNCLOSED_QUOTE_PATTERN = (
    rf"(?s)\A(?:{_COMPLETE_FIELD_PATTERN})*+{_QUOTED_FIELD_PREFIX_PATTERN}\z"
)

_CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": "_broken"}
_STRICT_JSON_OPTIONS = {
    **_CORRUPT_RECORD_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Maps the SQL type of a parsed value to its JSON type.
_JSON_TYPES = {
    "BIGINT": "integer",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}


def decode_csv(
    lines: DataFrame, text: str, schema: StructType, header: Sequence[str] | None = None
) -> DataFrame:
    """Parse CSV lines, adding the typed columns of `schema` and a `reason` (null if valid).

    `header` lists the CSV fields in order and defaults to the schema's columns.
    Rejection reasons are `blank`, `field_count`, `null_field` and `bad_number`.
    """
    header = list(header or schema.names)
    schema_ddl = ", ".join([f"_{position} string" for position in range(len(header))])
    line, fields = col(text), col("_fields")
    parsed_df = _evaluate_once(
        lines,
        "_fields",
        from_csv(line, lit(f"{schema_ddl}, _broken string"), _CORRUPT_RECORD_OPTIONS),
    )
    raw_values = {name: fields[f"_{header.index(name)}"] for name in schema.names}
    typed_values = {
        field.name: parse_text(raw_values[field.name], field.dataType)
        for field in schema
    }
    rules = {
        "blank": line.isNull() | (trim(line) == ""),
        "field_count": fields["_broken"].isNotNull()
        | (line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)),
        "null_field": any_of(value.isNull() for value in raw_values.values()),
    }
    return _with_validation_result(
        parsed_df, lines.columns, typed_values, rules, "bad_number"
    )


def decode_json(
    payloads: DataFrame,
    text: str,
    schema: StructType,
    from_text: TextParsers | None = None,
) -> DataFrame:
    """Parse JSON payloads, adding the typed columns of `schema` and a `reason` (null if valid).

    Fields not in the schema are ignored. Rejection reasons are `empty`, `not_object`,
    `missing_field` and `wrong_type`.
    """
    variant_schema = StructType(
        [StructField(name, VariantType()) for name in schema.names]
    )
    payload, fields = col(text), col("_members")
    parsed_df = parse_json_objects(payloads, text, variant_schema, "_members")
    typed_values = {
        field.name: _cast_json_value(fields[field.name], field.dataType)
        for field in schema
    }
    for name, parser in (from_text or {}).items():
        typed_values[name] = coalesce(
            typed_values[name], parser(_cast_json_value(fields[name], StringType()))
        )
    rules = {
        "empty": payload.isNull() | (payload == ""),
        "not_object": fields.isNull(),
        "missing_field": any_of(
            fields[name].isNull() | is_variant_null(fields[name])
            for name in schema.names
        ),
    }
    return _with_validation_result(
        parsed_df, payloads.columns, typed_values, rules, "wrong_type"
    )


def parse_json_objects(
    payloads: DataFrame, text: str, data_type: DataType, output_col: str
) -> DataFrame:
    """Parse each payload into `output_col` as `data_type`; null unless exactly one JSON object.

    The parser stops after the first value, so the payload is parsed twice: wrapped in braces and
    wrapped in brackets. Trailing text cannot be valid in both. In the common case of a flat object
    whose only closing brace is its last character, there is no trailing text and one parse suffices.
    """
    payload, wrapped = col(text), col("_wrapped")
    parsed_wrapper = from_json(
        concat(lit('{"value":'), payload, lit("}")),
        StructType().add("value", data_type).add("_broken", StringType()),
        _STRICT_JSON_OPTIONS,
    )
    is_single_value = json_array_length(concat(lit("["), payload, lit("]"))) == 1
    is_flat = payload.startswith("{") & (instr(payload, "}") == length(payload))
    valid_object = when(
        wrapped["_broken"].isNull() & (is_flat | is_single_value), wrapped["value"]
    )
    parsed_df = _evaluate_once(payloads, "_wrapped", parsed_wrapper)
    return _evaluate_once(parsed_df, output_col, valid_object).drop("_wrapped")


def get_json_type(value: Column) -> Column:
    """Return the JSON type name of a parsed value. Integers beyond 64 bits count as `number`."""
    sql_type = substring_index(
        substring_index(schema_of_variant(value), "<", 1), "(", 1
    )
    map_entries = ", ".join(
        f"'{name}', '{json_type}'" for name, json_type in _JSON_TYPES.items()
    )
    return try_element_at(F.expr(f"map({map_entries})"), sql_type)


def _cast_json_value(value: Column, target_type: DataType) -> Column:
    """Cast a parsed JSON value to `target_type`, returning null on a type mismatch."""
    actual_type = schema_of_variant(value)
    if isinstance(target_type, IntegralType):
        is_compatible = actual_type == "BIGINT"
    elif isinstance(target_type, FractionalType):
        is_compatible = get_json_type(value).isin("integer", "number")
    else:
        is_compatible = actual_type == (
            "BOOLEAN" if isinstance(target_type, BooleanType) else "STRING"
        )
    return when(is_compatible, value.try_cast(target_type))


def _with_validation_result(
    parsed_df: DataFrame,
    passthrough_cols: Sequence[str],
    typed_values: Mapping[str, Column],
    rules: Mapping[str, Column],
    cast_failure_reason: str,
) -> DataFrame:
    """Apply `rules`, then reject rows with a null typed value. Rejected rows get null values."""
    typed_struct = col("_typed")
    reason = first_failed_rule(
        {
            **rules,
            cast_failure_reason: any_of(
                typed_struct[name].isNull() for name in typed_values
            ),
        }
    )
    validated_df = _evaluate_once(
        parsed_df,
        "_typed",
        struct(*(value.alias(name) for name, value in typed_values.items())),
    ).withColumn(REASON, reason)
    is_valid = isnull(REASON)
    return validated_df.select(
        *passthrough_cols,
        REASON,
        *(when(is_valid, typed_struct[name]).alias(name) for name in typed_values),
    )


def _evaluate_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column via a generator so later filters do not re-evaluate an expensive `expr`."""
    return df.withColumn(output_col, explode(array(expr)))
