"""Sources and sinks for Parquet, CSV and JSON Lines files."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from camtally.sources.decoding import REASON, decode_csv, decode_json
from camtally.sources.schemas import SchemaError, require_columns

FORMATS = ("parquet", "csv", "json")
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")

FILE_POSITION = "file_position"
LINE = "line_text"

_WRITE_OPTIONS = {
    "csv": {
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
# Gzip is not splittable, so capping rows per file limits the size of each read task.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 1_000_000,
}
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def validate_choice(value: str, allowed: tuple[str, ...], option_name: str) -> str:
    """Return `value` in lowercase, raising `ValueError` if it is not an allowed choice."""
    if value.lower() not in allowed:
        raise ValueError(
            f"Unknown {option_name} {value!r}; choose from {', '.join(allowed)}"
        )
    return value.lower()


@dataclass(frozen=True)
class Source:
    """A file source. `options` are passed to Spark's reader."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        object.__setattr__(
            self, "format", validate_choice(self.format, FORMATS, "file format")
        )

    @property
    def is_text(self) -> bool:
        return self.format != "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read without a schema: CSV columns are strings named by the header; JSON is inferred."""
        reader = spark.read.format(self.format).option("header", True)
        return reader.options(**self.options).load(self.path)

    def read_declared(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the columns of `schema`, plus `file_position`, `reason` and `line_text`.

        Invalid CSV or JSON lines get a rejection reason and retain their raw text. Parquet files
        are already typed, so a schema mismatch affects the whole input and raises `SchemaError`.
        """
        if not self.is_text:
            df = self.read(spark)
            require_columns(df.schema, schema, self.path)
            null_string = lit(None).cast("string")
            return df.select(
                *schema.names,
                _file_position(),
                null_string.alias(REASON),
                null_string.alias(LINE),
            )
        lines = spark.read.options(**self.options).text(self.path)
        lines = lines.select(_file_position(), col("value").alias(LINE))
        if self.format == "csv":
            decoded_df = self._decode_below_header(spark, lines, schema)
        else:
            decoded_df = decode_json(lines, LINE, schema)
        rejected_text = when(isnotnull(REASON), col(LINE)).alias(LINE)
        return decoded_df.select(*schema.names, FILE_POSITION, REASON, rejected_text)

    def _decode_below_header(
        self, spark: SparkSession, lines: DataFrame, schema: StructType
    ) -> DataFrame:
        header = self.read(spark).columns or schema.names
        missing_cols = [name for name in schema.names if name not in header]
        if missing_cols:
            raise SchemaError(
                f"{self.path}: the header lacks {', '.join(missing_cols)}"
            )
        is_header = replace(LINE, lit('"')) == ",".join(header)
        # Drop only the first header in each file. Repeated headers count as invalid data lines.
        file_window = Window.partitionBy(f"{FILE_POSITION}.file_path").orderBy(
            FILE_POSITION
        )
        header_lines = lines.filter(is_header).withColumn(
            "number", row_number().over(file_window)
        )
        data_lines = lines.filter(~is_header).union(
            header_lines.filter("number > 1").drop("number")
        )
        return decode_csv(data_lines, LINE, schema, header)


@dataclass(frozen=True)
class Sink:
    """A file sink. `gzip_text` compresses CSV and JSON; Parquet is already compressed."""

    path: str
    format: str = "parquet"
    mode: str = "overwrite"
    gzip_text: bool = False

    def __post_init__(self):
        object.__setattr__(
            self, "format", validate_choice(self.format, FORMATS, "file format")
        )
        object.__setattr__(
            self, "mode", validate_choice(self.mode, SAVE_MODES, "save mode")
        )

    def write(self, df: DataFrame) -> None:
        """Write `df` losslessly, preserving CSV headers, whitespace and microsecond precision."""
        options = {**_TIMESTAMP_FORMAT_OPTIONS, **_WRITE_OPTIONS.get(self.format, {})}
        if self.gzip_text and self.format != "parquet":
            options |= _GZIP_OPTIONS
        df.write.format(self.format).mode(self.mode).options(**options).save(self.path)

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` and read the output back."""
        self.write(df)
        return self.read_back(df.sparkSession, df.schema)

    def read_back(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the written rows back with their exact values."""
        reader = spark.read.format(self.format).schema(schema)
        if self.format == "csv":
            # An unquoted empty field is always null. Using a null marker that matches no value
            # preserves quoted empty fields as empty strings.
            reader = reader.options(
                header=True, multiLine=True, nullValue=uuid.uuid4().hex
            )
        return reader.load(self.path)


def _file_position() -> Column:
    """Build a sort key that orders rows by file path, then by position within the file."""
    return struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    ).alias(FILE_POSITION)
