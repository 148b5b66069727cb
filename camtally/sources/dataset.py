"""Access to the six input tables, each stored in the data folder as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from camtally import model


@dataclass(frozen=True)
class DataFolder:
    """Reads the input tables with explicit schemas to avoid inferring them from file footers."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def as_stored(self, table: str) -> DataFrame:
        """Read a table with schema inference, for checks that need the actual file schema."""
        return self.spark.read.parquet(self.path(table))

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def detections(self) -> DataFrame:
        """Read the batch archive, with one row per camera report."""
        return self._read("detections", model.DETECTION_SCHEMA)

    def feed(self) -> DataFrame:
        """Read the decoded live feed, with one row per delivery."""
        return self._read("detection_feed", model.FEED_SCHEMA)

    def messages(self) -> DataFrame:
        """Read the raw bus messages, with one row per delivery."""
        return self._read("detection_messages", model.MESSAGE_SCHEMA)

    def csv_lines(self) -> DataFrame:
        """Read the captured CSV exports, with one row per line."""
        return self._read("detection_csv_lines", model.CSV_LINE_SCHEMA)

    def locations(self) -> DataFrame:
        """Read the current lookup table of location names."""
        return self._read("locations", model.LOCATION_SCHEMA)

    def location_versions(self) -> DataFrame:
        """Read all published versions of the location lookup table."""
        return self._read("location_versions", model.LOCATION_VERSION_SCHEMA)
