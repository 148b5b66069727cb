"""Build a web archive capture index with an external merge sort.

Each archive file produces a run of capture lines, sorted by URL key and timestamp and stored in
blocks. Each pass merges up to `fan_in` runs into one, until a single run remains. A pass
range-partitions the key space using sampled lines and merges each range in a separate task. Lines
are unique, so even the captures of a single hot URL are distributed across tasks.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, split, xxhash64

from camtally.llm import loser_tree
from camtally.llm.parcels import map_buckets
from camtally.llm.tasks import Batches, map_partitions
from camtally.session import get_shuffle_partitions
from camtally.sources.workspace import scratch_tables

RUN_SCHEMA = "run long, first string, last string, lines binary"
BLOCK_LINES = 128
BLOCKS_PER_TASK = 4096

_OVERSAMPLING = 8
_URL_PATTERN = re.compile(
    r"""(?:(?P<scheme>\w[\w+.-]*)://)? (?:[^/?#@]*@)? (?P<host>[^/?#]*?) (?::(?P<port>\d*))?
        (?P<path>/[^?#]*)? (?:\?(?P<query>[^#]*))? (?:\#.*)?""",
    re.VERBOSE,
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


class Capture(NamedTuple):
    """An archive record. Fields contain no tabs, so serialized lines sort like the tuples."""

    url_key: str
    timestamp: str
    record_id: str
    record_type: str
    payload_digest: str
    archive: str
    offset: int
    length: int

    def line(self) -> str:
        return "\t".join(map(str, self))


def url_key(url: str) -> str:
    """Return a SURT key that sorts by site: `http://www.A.org/b?y&x#c` becomes `org,a)/b?x&y`."""
    scheme, host, port, path, query = _URL_PATTERN.fullmatch(url.lower()).groups("")
    labels = re.sub(r"^www\d*\.", "", host).strip(".").split(".")
    port = f":{port}" if port and port != _DEFAULT_PORTS.get(scheme) else ""
    query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(reversed(labels))}{port}){path.rstrip('/') or '/'}{query}"


def serialize_run(run: int, sorted_lines: Iterable[str]) -> Batches:
    """Serialize consecutive lines of a run into compressed blocks matching `RUN_SCHEMA`."""
    blocks = (
        {
            "run": run,
            "first": lines[0],
            "last": lines[-1],
            "lines": zstandard.compress("\n".join(lines).encode(), 1),
        }
        for lines in batched(sorted_lines, BLOCK_LINES)
    )
    return (pa.RecordBatch.from_pylist(list(rows)) for rows in batched(blocks, 256))


def merge_runs(runs: DataFrame, path: str, fan_in: int = 256) -> DataFrame:
    """Merge materialized runs into a single index, write it to `path` and return it.

    The index contains the `Capture` fields, ordered by `index_part` and `index_line`. The output
    files and the rows within them follow the same order.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    spark = runs.sparkSession
    with scratch_tables(spark) as checkpoint:
        while (
            n_output_runs := -(-runs.select("run").distinct().count() // fan_in)
        ) > 1:
            runs = checkpoint(
                _merge_pass(runs, n_output_runs, _emit_blocks, RUN_SCHEMA)
            )
        lines = _merge_pass(
            runs, 1, _emit_rows, "index_part int, index_line long, line string"
        )
        fields = [
            split("line", "\t")[i].alias(name) for i, name in enumerate(Capture._fields)
        ]
        index = lines.select("index_part", "index_line", *fields).withColumns(
            {name: col(name).cast("long") for name in ("offset", "length")}
        )
        index.write.parquet(path)
    return spark.read.schema(index.schema).parquet(path)


def _emit_blocks(run: int, _: int, lines: Iterator[str]) -> Batches:
    return serialize_run(run, lines)


def _emit_rows(_: int, part: int, lines: Iterator[str]) -> Batches:
    for chunk in batched(enumerate(lines), 8192):
        line_numbers, texts = zip(*chunk)
        parts = pa.repeat(pa.scalar(part, pa.int32()), len(texts))
        yield pa.record_batch(
            {"index_part": parts, "index_line": line_numbers, "line": texts}
        )


def _compute_range_boundaries(
    blocks: DataFrame, n_output_runs: int
) -> list[tuple[int, str]]:
    """Return the sorted (output run, line) lower bounds of the range partitions."""
    per_task = min(
        blocks.count() // get_shuffle_partitions(blocks.sparkSession) + 1,
        BLOCKS_PER_TASK,
    )
    stride = min(per_task, _OVERSAMPLING)
    sampled_blocks = blocks.filter(
        pmod(xxhash64("first"), lit(per_task // stride)) == 0
    )
    sample_keys = sorted(map(tuple, sampled_blocks.select("merged", "first").collect()))
    return sorted(
        [*((run, "") for run in range(n_output_runs)), *sample_keys[stride::stride]]
    )


def _merge_pass(runs: DataFrame, n_output_runs: int, emit, schema: str) -> DataFrame:
    """Merge into `n_output_runs` runs, calling `emit(run, range_id, sorted_lines)` per range."""
    blocks = runs.withColumn("merged", pmod("run", lit(n_output_runs)))
    range_starts = _compute_range_boundaries(blocks, n_output_runs)
    bounds_bc = runs.sparkSession.sparkContext.broadcast(
        [*range_starts, (n_output_runs, "")]
    )

    def assign_buckets(batches: Batches) -> Batches:
        for batch in batches:
            block_bounds = zip(
                *(batch[name].to_pylist() for name in ("merged", "first", "last"))
            )
            bucket_spans = [
                range(
                    *(
                        bisect_right(bounds_bc.value, (run, line))
                        for line in (first, last)
                    )
                )
                for run, first, last in block_bounds
            ]
            buckets = [[span.start - 1, *span] for span in bucket_spans]
            yield batch.append_column(
                "buckets", pa.array(buckets, pa.list_(pa.int32()))
            )

    def merge_bucket(bucket: int, bucket_blocks: Iterator[dict]) -> Batches:
        start, stop = bounds_bc.value[bucket : bucket + 2]
        by_run = defaultdict(list)
        for block in sorted(bucket_blocks, key=itemgetter("first")):
            by_run[block["run"]].append(block["lines"])

        def read_range(compressed: bytes) -> list[str]:
            lines = zstandard.decompress(compressed).decode().split("\n")
            return [line for line in lines if start <= (start[0], line) < stop]

        sources = [
            chain.from_iterable(map(read_range, payloads))
            for payloads in by_run.values()
        ]
        return emit(start[0], bucket, loser_tree.merge(sources))

    bucketed = map_partitions(
        blocks, assign_buckets, f"{RUN_SCHEMA}, merged long, buckets array<int>"
    )
    exploded = bucketed.select(
        explode("buckets").alias("bucket"), "run", "first", "lines"
    )
    return map_buckets(
        exploded, len(range_starts), merge_bucket, schema, buckets_per_task=1
    )
