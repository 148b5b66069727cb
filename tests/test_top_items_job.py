import copy
import json
from datetime import date

import pytest
from pyspark.sql.functions import expr, lit, unix_seconds

from camtally import cli
from camtally.config import DEFAULT_SCHEMAS, JobConfig
from camtally.model import CAMERA, DETECTED, DETECTION, ITEM, LOCATION, NAME
from camtally.operators.quality import QualityError
from camtally.operators.skew import SkewPolicy
from camtally.plans.quality import QualityGate, write_with_schema_enforcement
from camtally.plans.scheduled_rankings import IncrementalRanking, write_daily_rankings
from camtally.plans.top_items_job import run_top_items
from camtally.queries import ranking_sql
from camtally.sources.dataset import DataFolder
from camtally.sources.files import FORMATS, Sink
from camtally.sources.schemas import SchemaError, build_schema
from tests.compare import assert_matches_sql, collect_multiset, stop_at
from tests.made_up import APRIL_1, SECONDS_PER_DAY, CSV_HEADER, create_df

DETECTIONS = [
    (1, 10, 1, "tram", 100),
    (1, 11, 1, "van", 101),
    (1, 11, 2, "tram", 102),
    (1, 11, 3, "cat", 103),
    (2, 20, 4, "cat", 104),
    (3, 30, 5, "fox", 105),
]
LOCATIONS = [(1, "Old name"), (2, "Quay"), (1, " Market, north ")]
EXPECTED_RANKING = {
    (" Market, north ", 1, "tram"): 1,
    (" Market, north ", 2, "cat"): 1,
    ("Quay", 1, "cat"): 1,
    ("Unknown", 1, "fox"): 1,
}


@pytest.fixture
def settings(spark, folder):
    def write_inputs(file_format="parquet", detections=DETECTIONS, locations=LOCATIONS):
        locations_df = spark.createDataFrame(
            locations, f"{LOCATION} long, {NAME} string"
        )
        Sink(f"{folder}/detections", file_format).write(
            create_df(spark, "detections", detections)
        )
        Sink(f"{folder}/locations", file_format).write(locations_df)
        return {
            "pipeline_name": "nightly",
            "inputs": {
                "detection_data": {
                    "file_path": f"{folder}/detections",
                    "format": file_format,
                },
                "location_data": {
                    "file_path": f"{folder}/locations",
                    "format": file_format,
                },
            },
            "output": {"output_path": f"{folder}/top", "format": file_format.upper()},
            "processing": {
                "dedup_columns": [DETECTION],
                "groupby_columns": [LOCATION],
                "rank_column": ITEM,
                "count_column": DETECTION,
            },
            "schemas": copy.deepcopy(DEFAULT_SCHEMAS),
        }

    return write_inputs


@pytest.mark.parametrize("file_format", FORMATS)
def test_job_is_idempotent_in_every_format(spark, settings, folder, file_format):
    config = JobConfig.from_mapping(settings(file_format))
    assert [collect_multiset(run_top_items(spark, config)) for _ in range(2)] == [
        EXPECTED_RANKING,
        EXPECTED_RANKING,
    ]
    assert collect_multiset(
        spark.read.parquet(f"{folder}/top_audit/repeated_keys")
    ) == {(1, 2, 1): 1}


def test_rows_with_nulls_are_quarantined_without_reranking(spark, settings, folder):
    detections = [
        (1, 1, 1, None, 0),
        (1, 1, 2, None, 0),
        (1, 1, 3, "cat", 0),
        (2, 1, 4, "fox", 0),
    ]
    locations = [(1, "Quay"), (2, None)]
    config = JobConfig.from_mapping(
        settings(detections=detections, locations=locations)
    )
    assert collect_multiset(run_top_items(spark, config)) == {("Quay", 2, "cat"): 1}
    quarantined_df = spark.read.parquet(f"{folder}/top_audit/withheld")
    assert set(collect_multiset(quarantined_df, LOCATION, "bad_columns")) == {
        (1, ITEM),
        (2, NAME),
    }


@pytest.mark.parametrize("skew", [{}, {"sample_fraction": 1.0, "skew_threshold": 0.5}])
def test_group_keys_output_columns_and_save_mode_are_configurable(
    spark, settings, skew
):
    raw_config = settings()
    raw_config["processing"].update(
        groupby_columns=[CAMERA, LOCATION], dedup_columns=[], top_x=1, **skew
    )
    output_schema = {
        CAMERA: "IntegerType",
        ITEM: "StringType",
        "n_detections": "LongType",
    }
    raw_config["schemas"]["output"] = output_schema
    raw_config["output"]["mode"] = "append"
    run_top_items(spark, JobConfig.from_mapping(raw_config))
    assert collect_multiset(
        run_top_items(spark, JobConfig.from_mapping(raw_config))
    ) == {
        (10, "tram", 1): 2,
        (11, "cat", 1): 2,
        (20, "cat", 1): 2,
        (30, "fox", 1): 2,
    }


def test_config_defaults():
    raw_config = {
        "inputs": {
            "detection_data": {"file_path": "a"},
            "location_data": {"file_path": "b"},
        },
        "output": {"output_path": "c"},
        "processing": {"groupby_columns": [LOCATION], "rank_column": ITEM},
    }
    config = JobConfig.from_mapping(raw_config)
    assert config.detections.format == "parquet"
    assert config.output == Sink("c", "parquet", "overwrite")
    assert (config.ranking.top_x, config.ranking.dedup_columns) == (10, (LOCATION,))
    assert config.skew is None
    raw_config["processing"]["salt_factor"] = 10
    assert JobConfig.from_mapping(raw_config).skew == SkewPolicy(0.1, 3.0, 10)


@pytest.mark.parametrize(
    "section, key, value",
    [
        ("output", "format", "avro"),
        ("processing", "groupby_columns", None),
        ("processing", "rank_column", None),
        ("processing", "rank_column", "colour"),
        ("schemas", "output", {ITEM: "MapType"}),
        ("schemas", "output", {"colour": "StringType"}),
    ],
)
def test_invalid_config_is_rejected_on_load(settings, section, key, value):
    raw_config = settings()
    raw_config[section][key] = value
    with pytest.raises(ValueError):
        JobConfig.from_mapping(raw_config)


def test_cli_runs_job_from_config_file(spark, settings, tmp_path, monkeypatch):
    monkeypatch.setattr("camtally.commands.ranking.create_session", lambda *_: spark)
    (tmp_path / "job.json").write_text(json.dumps(settings()))
    cli.main(["top-items", "--config", f"{tmp_path}/job.json"])
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/top")) == EXPECTED_RANKING


@pytest.mark.parametrize(
    "column, damage, failed",
    [
        ("item_rank", "item_rank + 1", "rank_sequence"),
        ("item_rank", "1", "rank_sequence"),
        ("item_rank", "item_rank + 10", "rank_range, rank_sequence"),
        (ITEM, f"nullif({ITEM}, 'cat')", "null_item"),
    ],
)
def test_failed_quality_check_preserves_previous_output(
    spark, folder, monkeypatch, column, damage, failed
):
    input_dfs = create_df(spark, "detections", DETECTIONS), create_df(
        spark, "locations", [(1, 1, "Quay")]
    )
    quality_gate = QualityGate(spark, folder)
    published_rows = collect_multiset(quality_gate.run(*input_dfs))
    invalid_df = quality_gate.rank(*input_dfs).withColumn(column, expr(damage))
    monkeypatch.setattr(quality_gate, "rank", lambda *_: invalid_df)
    with pytest.raises(QualityError, match=f"breaks {failed}$"):
        quality_gate.run(*input_dfs)
    assert (
        collect_multiset(
            QualityGate(spark, folder).published.read().drop("is_known_location")
        )
        == published_rows
    )


def test_quality_gate_quarantines_rows_with_reason_and_validates_types(spark, folder):
    detections_df = create_df(
        spark, "detections", [*DETECTIONS, (1, None, 8, "a", 0), (1, 1, 9, "a", -1)]
    )
    locations_df = create_df(spark, "locations", [(1, 1, "Quay"), (2, 1, None)])
    quality_gate = QualityGate(spark, folder)
    quality_gate.run(detections_df, locations_df)
    read_parquet = spark.read.parquet
    assert set(
        collect_multiset(
            read_parquet(f"{folder}/quarantine/detections"), DETECTION, "reason"
        )
    ) == {
        (8, f"null_{CAMERA}"),
        (9, "time_range"),
    }
    assert collect_multiset(
        read_parquet(f"{folder}/quarantine/locations"), "reason"
    ) == {(f"null_{NAME}",): 1}
    assert [
        read_parquet(f"{folder}/reports/{name}").count() for name in ("input", "output")
    ] == [12, 6]
    with pytest.raises(SchemaError, match=ITEM):
        quality_gate.check_inputs(detections_df.withColumn(ITEM, lit(1)), locations_df)


def test_schema_enforcement_accounts_for_all_rows_and_raises_in_strict_mode(
    spark, awkward_dir, folder
):
    detections_df = DataFolder(spark, awkward_dir).detections()
    schema = build_schema(
        {**DEFAULT_SCHEMAS["detection_data"], DETECTED: "TimestampType"}
    )
    sinks = Sink(f"{folder}/written"), Sink(f"{folder}/refused")
    rejected_rows = collect_multiset(
        write_with_schema_enforcement(detections_df, schema, *sinks).drop("bad_columns")
    )
    with pytest.raises(QualityError):
        write_with_schema_enforcement(
            detections_df.limit(600), schema, *sinks, strict=True
        )
    written_df = spark.read.parquet(f"{folder}/written")
    assert [field.dataType for field in written_df.schema] == [
        field.dataType for field in schema
    ]
    assert collect_multiset(
        written_df.withColumn(DETECTED, unix_seconds(DETECTED))
    ) + rejected_rows == collect_multiset(detections_df)


def test_daily_runs_do_not_rewrite_or_duplicate_existing_partitions(
    spark, awkward_dir, folder
):
    detections_df = DataFolder(spark, awkward_dir).detections()
    cutoff_date = date(2025, 3, 11)
    initial_history = write_daily_rankings(
        detections_df, folder, end=cutoff_date, mode="overwrite"
    )
    write_daily_rankings(detections_df, folder, start=cutoff_date)
    history = write_daily_rankings(detections_df, folder)
    assert history.folders(initial_history.dates()) == initial_history.folders()
    assert_matches_sql(history.read(), ranking_sql.DAILY_TOP_ITEMS, awkward_dir)
    overwritten_history = write_daily_rankings(
        detections_df, folder, end=cutoff_date, mode="overwrite"
    )
    assert overwritten_history.dates() == initial_history.dates()


def test_partial_day_requires_explicit_backfill(spark, folder):
    initial_rows = [
        (1, 1, 0, "car", APRIL_1),
        (1, 1, 1, "car", APRIL_1 + SECONDS_PER_DAY),
    ]
    complete_df = create_df(
        spark,
        "detections",
        initial_rows + [(1, 1, n, "bus", APRIL_1 + SECONDS_PER_DAY) for n in (2, 3)],
    )
    first_day_folder = write_daily_rankings(
        create_df(spark, "detections", initial_rows), folder
    ).folders()[0]
    with pytest.raises(ValueError, match="2025-04-02 differs"):
        write_daily_rankings(complete_df, folder)
    history = write_daily_rankings(
        complete_df, folder, start=date(2025, 4, 2), end=date(2025, 4, 3)
    )
    assert collect_multiset(history.read(), ITEM, "n_detections") == {
        ("car", 1): 2,
        ("bus", 2): 1,
    }
    assert first_day_folder in history.folders()


def test_repeated_csv_header_is_audited(spark, settings, tmp_path):
    config = JobConfig.from_mapping(settings("csv"))
    (tmp_path / "detections/joined.csv").write_text(
        f"{CSV_HEADER}\n{CSV_HEADER}\n1,2\n{CSV_HEADER}\n"
    )
    assert collect_multiset(run_top_items(spark, config)) == EXPECTED_RANKING
    audit_sink = config.audit("unusable_detection_data")
    malformed_df = audit_sink.read_back(
        spark, "file_path string, line_text string, reason string"
    )
    expected = {(CSV_HEADER, "bad_number"): 2, ("1,2", "field_count"): 1}
    assert collect_multiset(malformed_df, "line_text", "reason") == expected


def test_incremental_update_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, folder
):
    dataset = DataFolder(spark, awkward_dir)
    job = IncrementalRanking(spark, folder)
    job.start_from(dataset.detections())
    with stop_at(job.counts, "publish"):
        job.update(dataset.feed(), dataset.detections())
    for _ in range(2):
        job = IncrementalRanking(spark, folder)
        job.start_from(dataset.detections())
        job.update(dataset.feed(), dataset.detections())
        assert_matches_sql(
            job.ranking.read(), ranking_sql.TOP_ITEMS_WITH_FEED, awkward_dir
        )
