"""Tests for incrementally loaded output tables and the history tables built on them."""

from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, day

from skyrisk.operators.picking import keep_max_by
from skyrisk.plans.history.country_days import DailyCountryStats
from skyrisk.plans.history.flights import EnrichedHistory, write_position_history
from skyrisk.plans.history.weather_cells import CellHistory
from skyrisk.sources.folders import Folder
from skyrisk.sources.outputs import AppendTable, MergeTable, open_append_table
from skyrisk.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    archive,
    at,
    enriched_record,
    create_dataframe,
    observation,
    state,
)
from tests.compare import assert_matches_definition, assert_rows

SCHEMA = "key int, value int, part int"


def rows(spark, values: str):
    return spark.sql(f"VALUES {values}").toDF("key", "value", "part")


def newest(merged):
    return keep_max_by(merged, ["key"], ["is_change"])


def list_load_partitions(table_dir: Path) -> list[str]:
    return sorted(path.name for path in table_dir.glob("load=*"))


def test_append_is_idempotent_per_load_label(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    for label in ("batch-1", "1", "batch-1"):
        table.append(rows(spark, "(1, 2, 3)"), label)
    assert table.read().count() == spark.read.parquet(str(tmp_path)).count() == 2


def test_failed_load_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(spark, "(1, 1, 1)"), "first")
    failing_df = spark.range(9).selectExpr(
        "id AS key", "1 / (id - 8) AS value", "1 AS part"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, "second")
    assert_rows(table.read(), [(1, 1, 1)])

    table.replace(rows(spark, "(2, 2, 2)"), "second")
    assert_rows(table.read(), [(2, 2, 2)])


def test_latest_load_and_label_lookups_avoid_directory_listing(
    spark, tmp_path, monkeypatch
):
    MergeTable(spark, str(tmp_path), SCHEMA).replace(rows(spark, "(1, 1, 1)"), "first")
    monkeypatch.delattr(Folder, "_glob")
    table = MergeTable(spark, str(tmp_path), SCHEMA)
    for label in ("second", "first"):
        table.replace(rows(spark, f"({len(label)}, 0, 0)"), label)
    assert_rows(table.read(), [(6, 0, 0)])


def test_load_interrupted_before_rename_is_not_committed(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "rename")
        table.append(rows(spark, "(1, 1, 1)"), "first")
    assert table.load_count() == 0 and not table.has_load("first")
    table.append(rows(spark, "(2, 2, 2)"), "first")
    assert_rows(table.read(), [(2, 2, 2)])


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_compaction_merges_small_files_and_preserves_load_history(
    spark, tmp_path, partition_by
):
    table = AppendTable(spark, str(tmp_path / "old"), SCHEMA, partition_by)
    for key in range(3):
        table.append(rows(spark, f"({key}, 0, 7)"), f"batch-{key}")
    open_append_table(spark, table.folder.path).compact_into(str(tmp_path / "new"))
    assert len(list((tmp_path / "new").rglob("part-*"))) == 1

    compacted = AppendTable(spark, str(tmp_path / "new"), SCHEMA, partition_by)
    for key in (2, 3):
        compacted.append(rows(spark, f"({key}, 0, 7)"), f"batch-{key}")
    assert_rows(compacted.read(), [(key, 0, 7) for key in range(4)])
    assert compacted.load_count() == 4


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, partition_by="part")
    table.merge(rows(spark, "(1, 0, 1), (2, 0, 2), (3, 0, 2), (4, 0, NULL)"), newest)
    table.merge(rows(spark, "(2, 9, 2), (5, 9, NULL)"), newest)

    assert_rows(
        table.read(), [(1, 0, 1), (2, 9, 2), (3, 0, 2), (4, 0, None), (5, 9, None)]
    )
    assert not (tmp_path / list_load_partitions(tmp_path)[-1] / "part=1").exists()


def test_cleanup_removes_only_outdated_loads_from_current_run(spark, tmp_path):
    MergeTable(spark, str(tmp_path), SCHEMA, "part").replace(
        rows(spark, "(0, 0, 1)"), "earlier"
    )
    table = MergeTable(spark, str(tmp_path), SCHEMA, "part")
    table.replace(rows(spark, "(1, 0, 2)"), "untouched")
    for label in ("outdated", "previous", "current"):
        table.replace(rows(spark, "(2, 0, 1)"), label)

    labels = [name.partition("-")[2] for name in list_load_partitions(tmp_path)]
    assert labels == ["earlier", "untouched", "previous", "current"]
    assert [path.rpartition("-")[2] for path in table.outdated_loads()] == [
        "earlier",
        "previous",
    ]
    assert_rows(table.read(), [(1, 0, 2), (2, 0, 1)])


def test_late_observation_shortens_or_replaces_interval_across_midnight(
    spark, tmp_path
):
    history = CellHistory(spark, str(tmp_path))
    for observation_id, seconds in [(1, -600), (2, 300), (3, -600), (2, 300)]:
        history.load(
            create_dataframe(
                spark, "weather_observations", [observation(observation_id, seconds)]
            )
        )
    assert_rows(
        history.read().select("observation_id", "valid_from", "valid_to"),
        [(3, at(-600), at(300)), (2, at(300), at(3900))],
    )


def test_cell_history_is_independent_of_batching_and_load_order(
    spark, awkward_data, tmp_path
):
    observations = generate_edge_case_tables()["weather_observations"]
    observations.sort(key=lambda row: row["fetch_time"])
    batches = [
        observations[start : start + 175] for start in range(0, len(observations), 175)
    ]
    for batch in Random(6).sample(batches, len(batches)):
        CellHistory(spark, str(tmp_path)).load(
            create_dataframe(spark, "weather_observations", batch)
        )
    history = CellHistory(spark, str(tmp_path)).read()
    assert_matches_definition(history, "weather_cell_history", awkward_data)


def test_late_snapshot_updates_daily_stats_exactly_once(spark, tmp_path):
    on_time = [state(10, velocity=100.0), state(10, 1, icao24="b00002", velocity=None)]
    next_day = [state(20, velocity=300.0, fetch_time=at(90_000)), state(90_000)]
    for batch in (on_time, next_day, next_day, on_time):
        DailyCountryStats(spark, str(tmp_path)).load(
            create_dataframe(spark, "flight_states", batch)
        )

    daily_stats = DailyCountryStats(spark, str(tmp_path)).read()
    assert_rows(
        daily_stats.select(
            "flight_date", "flight_count", "aircraft", col("avg_speed_mph") / 2.23694
        ),
        [(date(2025, 3, 1), 3, 2, 200.0), (date(2025, 3, 2), 1, 1, 200.0)],
    )


def test_full_or_partial_snapshot_reload_keeps_counts_and_other_partitions(
    spark, tmp_path
):
    stats = DailyCountryStats(spark, str(tmp_path))
    first_day = [state(10), state(10, 1), state(70)]
    for batch in ([*first_day, state(90_000)], first_day[:2], first_day[:1]):
        stats.load(create_dataframe(spark, "flight_states", batch))
        assert_rows(
            stats.read().select(day("flight_date"), "flight_count"), [(1, 3), (2, 1)]
        )
    for table_dir in (tmp_path / "shares", tmp_path / "statistics"):
        rewritten = (table_dir / list_load_partitions(table_dir)[-1]).glob(
            "flight_date=*"
        )
        assert [path.name for path in rewritten] == ["flight_date=2025-03-01"]


def test_position_history_compaction_is_idempotent(spark, awkward_data, tmp_path):
    states = read_table(spark, awkward_data, "flight_states")
    write_position_history(states, str(tmp_path))
    write_position_history(states, str(tmp_path))
    history = write_position_history(
        states, str(tmp_path), since=date(2025, 3, 2)
    ).read()
    assert_matches_definition(history, "position_history_compaction", awkward_data)


def test_incremental_load_merges_new_archives_and_reports_unreadable_files(
    spark, tmp_path
):
    def save_and_load(*archives: dict) -> EnrichedHistory:
        for archive_file in archives:
            (tmp_path / archive_file["file_name"]).write_text(archive_file["file_text"])
        history = EnrichedHistory(spark, str(tmp_path / "history"))
        history.load_folder(str(tmp_path))
        return history

    rerun_records = [enriched_record(level="HIGH"), enriched_record(level="MEDIUM")]
    # The truncated file is synthetic and is rewritten in full before the second load.
    initial_history = save_and_load(
        archive(200, rerun_records), archive(300, "[{"), archive(400, "")
    )
    assert_rows(
        initial_history.unreadable_files(),
        [(f"enriched_flights_{n}.json",) for n in (300, 400)],
    )

    older_records = [enriched_record(), enriched_record(callsign=None)]
    history = save_and_load(
        archive(100, older_records), archive(300, [enriched_record(86_400)])
    )
    records = history.records.read()
    assert_rows(
        records.select("callsign", day("flight_date"), "delay_assessment.risk_level"),
        [("TST1", 1, "HIGH"), (None, 1, "LOW"), ("TST1", 2, "LOW")],
    )
    assert_rows(history.unreadable_files(), [("enriched_flights_400.json",)])
