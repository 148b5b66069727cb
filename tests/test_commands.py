"""Test the CLI as a scheduler would call it. Jobs that maintain tables are run twice."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from camtally import cli
from camtally.model import NAME, VERSION
from camtally.operators.versions import get_version_timestamps
from camtally.plans.layers import Layers
from camtally.plans.live_dashboard import LiveDashboard
from camtally.plans.merges import CorrectedHourlyCounts
from camtally.queries import (
    dashboard_sql,
    layers_sql,
    locations_sql,
    ranking_sql,
    streams_sql,
)
from camtally.queries.catalog import get_queries
from camtally.sources.dataset import DataFolder
from camtally.sources.tables import SnapshotTable
from tests.compare import (
    assert_matches_sql,
    collect_multiset,
    reset_written_files,
    run_sql,
)

REPO_ROOT = Path(__file__).parents[1]


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda: spark)
    return lambda line: cli.main(line.split())


def assert_table_matches(spark, path, sql, data_dir):
    columns = run_sql(sql, data_dir).column_names
    assert_matches_sql(
        SnapshotTable(spark, path).read().select(*columns), sql, data_dir
    )


EXPECTED_TABLES_BY_COMMAND = {
    "gated-top-items": ("/ranking", ranking_sql.TOP_ITEMS_FROM_VALID_ROWS),
    "daily-rankings": ("", ranking_sql.DAILY_TOP_ITEMS),
    "update-ranking": ("/ranking", ranking_sql.TOP_ITEMS_WITH_FEED),
    "backfill": ("/raw", streams_sql.RAW_TABLE),
    "dashboard": ("", dashboard_sql.PANELS),
    "hourly-rollup": ("", dashboard_sql.HOURLY_COUNTS),
    "merge-feed": ("", layers_sql.MERGED_DETECTIONS),
    "location-history": ("", locations_sql.NAME_HISTORY),
}


@pytest.mark.parametrize("command", EXPECTED_TABLES_BY_COMMAND)
def test_command_is_idempotent(spark, run, awkward_dir, folder, command):
    table_suffix, sql = EXPECTED_TABLES_BY_COMMAND[command]
    for _ in range(2):
        run(f"{command} --data {awkward_dir} --folder {folder}")
    assert_table_matches(spark, folder + table_suffix, sql, awkward_dir)


def test_late_rows_are_merged_once(spark, run, awkward_dir, folder):
    for _ in range(2):
        run(f"merge-late --data {awkward_dir} --folder {folder}")
    hourly_df = CorrectedHourlyCounts(spark, folder).read()
    assert_matches_sql(hourly_df, layers_sql.CORRECTED_HOURLY_COUNTS, awkward_dir)


def test_incremental_refreshes_match_full_rebuild(spark, run, awkward_dir, folder):
    for cutoff_option in ("--up-to 2025-04-03T00:00", ""):
        run(f"refresh --data {awkward_dir} --folder {folder} {cutoff_option}")
    rebuild_sql = (
        f"SELECT * EXCLUDE (refresh_no) FROM ({layers_sql.ENRICHED_BY_REFRESH})"
    )
    assert_table_matches(spark, f"{folder}/enriched", rebuild_sql, awkward_dir)


def test_stream_ingestion_monitoring_replay_and_retention(
    spark, run, awkward_dir, tmp_path, capsys
):
    input_dir = tmp_path / "inbox"
    layers_dir = f"{tmp_path}/layers"
    input_dir.mkdir()
    shutil.copy(f"{awkward_dir}/detection_feed.parquet", input_dir)
    lookup_path = f"{awkward_dir}/locations.parquet"
    for _ in range(2):
        run(
            f"stream --job layers --inbox {input_dir} --folder {layers_dir} --lookup {lookup_path} --once"
        )
    assert_table_matches(
        spark, f"{layers_dir}/enriched", streams_sql.ENRICHED_TABLE, awkward_dir
    )
    with pytest.raises(SystemExit, match="lag_alert"):
        run(f"health --folder {layers_dir}")

    run(f"live-dashboard --folder {layers_dir} --once")
    panels_df = LiveDashboard(spark, f"{layers_dir}/dashboard").panels()
    assert_matches_sql(panels_df, dashboard_sql.PANELS_OF_ON_TIME_ROWS, awkward_dir)

    run(
        f"replay --folder {layers_dir} --derived {tmp_path}/new --first 2025-04-01 --last 2025-04-02"
    )
    replayed_table = SnapshotTable(spark, f"{tmp_path}/new")
    assert replayed_table.dates() == [date(2025, 4, 1), date(2025, 4, 2)]

    processed_rows = collect_multiset(
        Layers(spark, layers_dir).processed.read().filter("event_date > '2024-05-04'")
    )
    reset_written_files()
    run(f"tidy --folder {layers_dir}")
    assert min(Layers(spark, layers_dir).raw.dates()) == date(2025, 4, 4)
    run(f"tidy --folder {layers_dir} --as-of 2025-05-04")
    layers = Layers(spark, layers_dir)
    cold_table = SnapshotTable(spark, f"{layers_dir}/processed_cold")
    assert max(cold_table.dates()) == date(2025, 4, 4) and not layers.raw.dates()
    assert (
        collect_multiset(layers.processed.read()) + collect_multiset(cold_table.read())
        == processed_rows
    )
    assert "ingest_date=2025-04-01" in capsys.readouterr().out


def test_rollback_matches_fresh_load_of_same_version(spark, run, awkward_dir, folder):
    timestamps = get_version_timestamps(
        DataFolder(spark, awkward_dir).location_versions(), VERSION
    )
    old_version = timestamps[0].isoformat()
    new_version = timestamps[-1].isoformat()
    run(
        f"name-archive --data {awkward_dir} --folder {folder}/loaded --version {old_version}"
    )
    run(
        f"name-archive --data {awkward_dir} --folder {folder}/restored --version {new_version}"
    )
    run(
        f"rollback --data {awkward_dir} --folder {folder}/restored --version {old_version}"
    )
    run(f"read-table --table {folder}/restored --output {folder}/copy --format JSON")
    loaded_df = SnapshotTable(spark, f"{folder}/loaded").read()
    assert collect_multiset(
        spark.read.json(f"{folder}/copy"), NAME
    ) == collect_multiset(loaded_df, NAME)


def test_drill_down_applies_filter_options(spark, run, awkward_dir, folder):
    run(
        f"drill-down --data {awkward_dir} --group-by geographical_location_oid hour_of_day"
        f" --items pedestrian --start 2025-03-10 --end 2025-03-17 --output {folder}/slice"
    )
    output_df = spark.read.parquet(f"{folder}/slice")
    assert_matches_sql(output_df, dashboard_sql.WEEK_PEDESTRIAN_COUNTS, awkward_dir)


def test_example_config_produces_expected_ranking(
    spark, run, awkward_dir, folder, monkeypatch
):
    monkeypatch.setattr("camtally.commands.ranking.create_session", lambda *_: spark)
    example_config = (REPO_ROOT / "examples/top_items.json").read_text()
    job_config = example_config.replace('"data/', f'"{awkward_dir}/').replace(
        '"out/', f'"{folder}/'
    )
    Path(folder, "job.json").write_text(job_config)
    run(f"top-items --config {folder}/job.json")
    output_df = spark.read.parquet(f"{folder}/top_items")
    assert_matches_sql(output_df, ranking_sql.TOP_ITEMS, awkward_dir)


def test_every_query_is_documented():
    query_docs = (REPO_ROOT / "docs/queries.md").read_text()
    assert [name for name in get_queries() if f"`{name}`" not in query_docs] == []


def test_lists_and_runs_queries_without_overwriting_output(
    run, awkward_dir, tmp_path, capsys
):
    run("list-queries")
    assert "feed_backlog: Minute by minute" in capsys.readouterr().out
    run(f"query --name feed_backlog --data {awkward_dir}")
    assert "oldest_wait_s" in capsys.readouterr().out
    (tmp_path / "kept.txt").touch()
    with pytest.raises(Exception, match="already exists"):
        run(f"query --name feed_backlog --data {awkward_dir} --output {tmp_path}")
    assert (tmp_path / "kept.txt").exists()


@pytest.mark.parametrize(
    "line",
    [
        "query --name nothing --data d",
        "stream --job nothing --inbox i --folder f",
        "stream --job layers --inbox i --folder f",
        "tidy --folder f --as-of yesterday",
    ],
)
def test_exits_on_invalid_options(run, line):
    with pytest.raises(SystemExit):
        run(line)
