import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from camtally.model import DETECTION, DETECTION_SCHEMA, ITEM
from camtally.operators.quality import enforce_schema
from camtally.plans.ingest import (
    collect_dead_letters,
    discover_json_fields,
    export_detections,
    load_csv_lines,
)
from camtally.sources.decoding import decode_csv, decode_json
from camtally.sources.files import FORMATS, Sink, Source
from camtally.sources.schemas import (
    TYPE_NAMES,
    SchemaError,
    build_schema,
    build_schemas,
)
from camtally.sources.workspace import materialize, shared_folder
from tests.compare import collect_multiset
from tests.made_up import (
    CSV_HEADER,
    LABELS,
    LONG_MAX,
    epoch_to_datetime,
    create_df,
    make_payload,
)


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_values_in_all_formats(spark, folder, file_format):
    rows = [
        (label, n or None, epoch_to_datetime(n + 0.123456))
        for n, label in enumerate(LABELS)
    ]
    schema = "label string, n long, time timestamp"
    df = spark.createDataFrame([*rows, (None, None, None)], schema)
    assert collect_multiset(
        Sink(folder, file_format.upper()).store(df)
    ) == collect_multiset(df)


def test_text_exports_are_compressed_losslessly(spark, tmp_path):
    rows = [(1, 2, n or None, LABELS[n % len(LABELS)], n) for n in range(2_000)]
    detections_df = create_df(spark, "detections", rows).coalesce(1)
    compressed_df = export_detections(detections_df, f"{tmp_path}/packed")
    uncompressed_df = export_detections(
        detections_df, f"{tmp_path}/plain", gzip_text=False
    )
    assert collect_multiset(compressed_df) == collect_multiset(uncompressed_df) and set(
        collect_multiset(compressed_df.drop("file_format")).values()
    ) == {3}
    for ext in ("csv", "json"):
        (gzip_file,), (text_file,) = tmp_path.glob(
            f"packed/*/*.{ext}.gz"
        ), tmp_path.glob(f"*/*/*.{ext}")
        assert gzip.decompress(gzip_file.read_bytes()) == text_file.read_bytes()
        assert gzip_file.stat().st_size < text_file.stat().st_size / 3


def test_save_modes(spark, folder):
    path, df = f"{folder}/out", spark.range(3)
    assert [Sink(path).store(df).count() for _ in range(2)] == [3, 3]
    assert Sink(path, mode="append").store(df).count() == 6
    assert Sink(path, mode="ignore").store(df).count() == 6
    with pytest.raises(Exception, match="already exists"):
        Sink(path, mode="error").write(df)


def test_unknown_formats_modes_and_types_are_rejected():
    for invalid_call in (
        lambda: Source("in", "avro"),
        lambda: Sink("out", "orc"),
        lambda: Sink("out", mode="upsert"),
        lambda: build_schema({"tags": "MapType"}),
    ):
        with pytest.raises(ValueError, match="Unknown"):
            invalid_call()


def test_declared_schema_fields_are_non_nullable():
    schemas = build_schemas(
        {"all": {name.lower(): name for name in TYPE_NAMES}, "none": {}}
    )
    assert [type(field.dataType).__name__ for field in schemas["all"]] == list(
        TYPE_NAMES
    )
    assert not any(field.nullable for field in schemas["all"])


def test_read_without_schema_keeps_csv_as_strings_and_infers_json_types(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("id,label\n007,car\n")
    (tmp_path / "a.json").write_text('{"id": 7, "label": "car"}\n')
    assert collect_multiset(Source(f"{tmp_path}/a.csv", "CSV").read(spark)) == {
        ("007", "car"): 1
    }
    assert collect_multiset(Source(f"{tmp_path}/a.json", "Json").read(spark)) == {
        (7, "car"): 1
    }


def test_declared_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'"label",note,id\r\ncar,,7\r\nbus,x,seven\r\n')
    source = Source(str(tmp_path), "csv")
    df = source.read_declared(
        spark, build_schema({"id": "LongType", "label": "StringType"})
    )
    assert set(collect_multiset(df, "id", "label", "reason", "line_text")) == {
        (7, "car", None, None),
        (None, None, "bad_number", "bus,x,seven"),
    }
    with pytest.raises(SchemaError, match="colour"):
        source.read_declared(spark, build_schema({"colour": "StringType"}))


def test_parquet_schema_mismatch_raises_error(spark, folder):
    Sink(folder).write(spark.range(1))
    for columns in ({"id": "StringType"}, {"other": "LongType"}):
        with pytest.raises(SchemaError):
            Source(folder).read_declared(spark, build_schema(columns))


def test_decode_csv_reports_rejection_reasons(spark):
    # Synthetic malformed lines for this test.
    expected_reasons = {
        '+1,02,-3,"a \\"b\\", c",5': None,
        "  ": "blank",
        '1,2,3,car,"5': "field_count",
        '1,2,3,car,"5\\"': "field_count",
        '1,2,3,"car,5': "field_count",
        f'1,2,3,"{"x," * 50_000}': "field_count",
        "1,,3,car,5,": "field_count",
        'x,2,3,"",5': "null_field",
        "1,2,3,car,5 ": "bad_number",
        "1,2,3,car,5\n": "bad_number",
        f"1,2,{LONG_MAX + 1},car,5": "bad_number",
    }
    lines_df = spark.createDataFrame(
        [(line,) for line in expected_reasons], "line string"
    )
    decoded_df = decode_csv(lines_df, "line", DETECTION_SCHEMA)
    assert dict(decoded_df.select("line", "reason").collect()) == expected_reasons
    assert collect_multiset(decoded_df.drop("line", "reason").dropna(how="all")) == {
        (1, 2, -3, 'a "b", c', 5): 1
    }


def test_decode_json_reports_rejection_reasons(spark):
    # Synthetic malformed payloads for this test.
    expected_reasons = {
        make_payload()[:-1] + ', "detection_oid": 9, "x": {"a": 1, "a": 2}}': None,
        make_payload()[:-1] + ', "detection_oid": null}': "missing_field",
        make_payload()[:-1] + ",}": "not_object",
        make_payload(score=float("nan")): "not_object",
        make_payload().replace("3", "03"): "not_object",
        make_payload().replace("car", "c\tar"): "not_object",
        make_payload() + ', "other": 1': "not_object",
        make_payload().replace("3", "3e0"): "wrong_type",
        make_payload(item_name=5, detection_oid=None): "missing_field",
    }
    payloads_df = spark.createDataFrame(
        [(text,) for text in expected_reasons], "text string"
    )
    decoded_df = decode_json(payloads_df, "text", DETECTION_SCHEMA)
    assert dict(decoded_df.select("text", "reason").collect()) == expected_reasons
    assert collect_multiset(decoded_df.filter("reason IS NULL"), DETECTION, ITEM) == {
        (9, "car"): 1
    }


def test_decoders_support_integer_double_boolean_and_date_types(spark):
    schema = build_schema(
        {"a": "IntegerType", "b": "DoubleType", "c": "BooleanType", "d": "DateType"}
    )
    text_by_decoder = {
        decode_csv: "1,2,true,2025-03-01",
        decode_json: '{"a":1,"b":2,"c":true,"d":"2025-03-01"}',
    }
    for decode, text in text_by_decoder.items():
        decoded_df = decode(
            spark.range(1).select(lit(text).alias("text")), "text", schema
        )
        assert collect_multiset(decoded_df, *schema.names) == {
            (1, 2.0, True, date(2025, 3, 1)): 1
        }


def test_enforce_schema_rejects_lossy_casts(spark):
    df = spark.createDataFrame(
        [(1, 2.0), (2**40, 2.0), (None, 2.5)], "a long, b double"
    )
    valid_df, rejected_df = enforce_schema(
        df, build_schema({"a": "IntegerType", "b": "LongType"})
    )
    assert valid_df.dtypes == [("a", "int"), ("b", "bigint")] and collect_multiset(
        valid_df
    ) == {(1, 2): 1}
    assert set(collect_multiset(rejected_df)) == {(2**40, 2.0, "a"), (None, 2.5, "a,b")}


def test_quarantined_lines_retain_source_metadata(spark, folder):
    lines = [
        (1, "a.csv", 1, CSV_HEADER),
        (2, "a.csv", 2, "1,2,3,car,5"),
        (3, "a.csv", 3, "1,2"),
    ]
    load_csv_lines(
        create_df(spark, "detection_csv_lines", lines), DETECTION_SCHEMA, folder
    )
    assert collect_multiset(spark.read.parquet(f"{folder}/loaded")) == {
        (2, 1, 2, 3, "car", 5): 1
    }
    quarantined_df = spark.read.parquet(f"{folder}/quarantine")
    assert collect_multiset(quarantined_df) == {
        (3, "a.csv", 3, "1,2", "field_count"): 1
    }


def test_dead_letter_queue_depth_counts_distinct_messages(spark, folder):
    payloads = [(1, ""), (1, ""), (2, None), (3, "[]"), (4, make_payload())]
    messages = [
        (message_id, epoch_to_datetime(0), payload) for message_id, payload in payloads
    ]
    collect_dead_letters(create_df(spark, "detection_messages", messages), folder)
    depth_df = spark.read.parquet(f"{folder}/depth")
    assert set(collect_multiset(depth_df, "reason", "n_messages")) == {
        ("empty", 2),
        ("not_object", 1),
    }


def test_schema_discovery_keeps_rare_duplicate_and_case_variant_fields(spark, tmp_path):
    lines = ['{"id": 1}'] * 50
    lines += [
        '{"id": 1, "id": "x", "ID": 2.5, "rare": {"a": 1, "a": 2}, "void": null, "bare": {}}'
    ]
    lines += ["{"]
    (tmp_path / "in.json").write_text("\n".join(lines))
    report_df = discover_json_fields(spark, f"{tmp_path}/in.json", f"{tmp_path}/out")
    assert set(collect_multiset(report_df)) == {
        ("id", "integer", 50),
        ("id", "string", 1),
        ("ID", "number", 1),
        ("rare", "object", 1),
        ("void", "null", 1),
        ("bare", "object", 1),
        (None, "corrupt", 1),
    }
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    objects_df = case_sensitive_spark.read.parquet(f"{tmp_path}/out/objects")
    assert (
        sorted(objects_df.columns) == ["ID", "bare", "id", "rare", "void"]
        and objects_df.count() == 51
    )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        Path(checkpoint_dir).as_uri() in uri
        for uri in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
