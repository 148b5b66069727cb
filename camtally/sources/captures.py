"""Restore captured lines and payloads to the text files that jobs read.

Each task writes its own file, so a large export never bottlenecks on a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    when,
)

from camtally.model import DETECTION_FIELDS
from camtally.sources.files import Source

_LINE_SEPARATOR_OPTIONS = {"lineSep": "\n"}


def restore_csv_files(lines: DataFrame, path: str) -> Source:
    """Write captured CSV lines to one or more files, each starting with the header."""
    header = lit(",".join(DETECTION_FIELDS))
    # Spark skips lines with only control characters, so append a delimiter to preserve them.
    line = regexp_replace(
        coalesce("line_text", lit("")), r"\A *+[\x00-\x20]++\z", "$0,"
    )
    # The lower 33 bits of this ID are the zero-based row index within the partition.
    is_first_row = monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    text_df = lines.filter("line_no != 1").select(
        concat_ws("\n", when(is_first_row, header), line)
    )
    header_df = lines.sparkSession.range(1, numPartitions=1).select(header)
    header_df.union(text_df).write.option("maxRecordsPerFile", 0).text(path)
    return Source(path, "csv", _LINE_SEPARATOR_OPTIONS)


def restore_json_files(messages: DataFrame, path: str) -> Source:
    """Write message payloads as JSON Lines files.

    Line breaks are replaced with tabs. This does not affect validity, because JSON allows both
    in exactly the same places.
    """
    line = col("payload")
    for line_break in "\r\n":
        line = replace(line, lit(line_break), lit("\t"))
    messages.select(line).write.text(path)
    return Source(path, "json")
