"""Synthetic text data for tests. Generated words, including the toxic ones, are meaningless."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()
TOXIC_WORDS = "zzork zzlug zzpim".split()

# Null, empty, blank and non-ASCII texts, a very long word, a null ID and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "12 345 ?!"),
    (9005, "Ünïcode ＷＩＤＥ 漢字 🚲 \x00 \x1c end"),
    (9006, "x" * 50_000),
    (None, "a row without any id at all"),
    (9007, "the same row twice"),
    (9007, "the same row twice"),
    (-(2**63), "least"),
    (2**63 - 1, "greatest"),
]

# Column names the operators use themselves, which could collide with input columns.
CONFLICTING_COLUMNS = (
    "words seed place item item_id bucket variant spans row cut n_words n_removed score "
    "toxic_score kept group root node fingerprint digest response payload page count"
).split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def split(text: str | None, fold_case: bool = False) -> list[bytes]:
    """Split text on ASCII whitespace, independently of the library under test."""
    data = (text or "").encode()
    return re.findall(rb"[^\x20\x09-\x0D]+", data.lower() if fold_case else data)


def table(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Create a DataFrame with the rows in three partitions and extra columns to test name collisions."""
    df = spark.createDataFrame([], schema)
    columns = dict(zip(df.columns, zip(*rows)))
    if columns:
        df = spark.createDataFrame(pa.table(columns), df.schema).repartition(3)
    extra_columns = [
        f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def brute_force_components(ids, edges) -> dict:
    """Map each ID to the minimum ID in its connected component using label propagation."""
    labels = {node: node for node in ids}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
