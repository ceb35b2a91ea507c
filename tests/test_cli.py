"""The command line, from polls to reports."""

from inspect import signature

import pytest

from skyrisk import cli
from skyrisk.catalog import named_queries
from skyrisk.cli.commands import STREAM_COMMANDS
from skyrisk.models.risk_level import train_on_archives
from skyrisk.sources.tables import read_table, table_path
from skyrisk.sources.topics import KAFKA_PACKAGE
from skyrisk.streaming.job import StreamingJob


@pytest.fixture
def skyrisk(spark, monkeypatch, awkward_data, tmp_path):
    """Run a command line in which `@name` is an input table and `+name` a new path."""
    monkeypatch.setattr(cli, "build_session", lambda app_name, settings: spark)

    def expand(word: str) -> str:
        paths = {"@": table_path(awkward_data, word[1:]), "+": str(tmp_path / word[1:])}
        return paths.get(word[0], word)

    return lambda line: cli.main([expand(word) for word in line.split()])


@pytest.fixture(scope="module")
def saved_model(spark, awkward_data, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("saved") / "model")
    return train_on_archives(read_table(spark, awkward_data, "archive_files"), path)


def test_list_names_every_query(skyrisk, capsys):
    skyrisk("list")
    listed = [line.partition(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == list(named_queries())


def test_a_query_is_saved(skyrisk, spark, awkward_data, tmp_path):
    skyrisk(f"query --name risk_totals --data {awkward_data} --output +totals")
    assert spark.read.parquet(str(tmp_path / "totals")).first().total_flights > 0


@pytest.mark.parametrize(
    "line",
    [
        "query --name nothing --data +data",
        "collect-snapshots --polls @state_payloads --output +out --box 2,1,0,0",
        "collect-snapshots --polls @state_payloads --output +out --box 1,2",
        "land --raw kafka://host --folder +job",
    ],
)
def test_bad_options_are_refused(skyrisk, line):
    with pytest.raises(SystemExit):
        skyrisk(line)


@pytest.mark.parametrize(
    "topic, wanted",
    [
        ("/topics/raw", {}),
        ("kafka://one:9092/raw", {"spark.jars.packages": KAFKA_PACKAGE}),
    ],
)
def test_the_kafka_connector_is_requested_only_for_a_kafka_topic(
    monkeypatch, topic, wanted
):
    def stop_before_starting(app_name, settings):
        raise SystemExit(settings)

    monkeypatch.setattr(cli, "build_session", stop_before_starting)
    with pytest.raises(SystemExit) as stopped:
        cli.main(["land", "--raw", topic, "--folder", "unused"])
    assert stopped.value.code == wanted


def test_training_without_examples_saves_no_model(skyrisk, tmp_path):
    with pytest.raises(SystemExit, match="no records"):
        skyrisk("train-risk-model --archives +runs --model +model")
    assert not (tmp_path / "model").exists()


def test_a_collected_dataset_feeds_the_other_jobs(skyrisk, spark, tmp_path):
    inputs = "--polls @state_payloads --weather @weather_observations"
    skyrisk(f"collect-dataset {inputs} --output +runs --box none --sample-size 5")
    skyrisk("republish --archives +runs --enriched +topic")
    skyrisk("load-archives --archives +runs --folder +history")
    skyrisk("train-risk-model --archives +runs --model +model")
    skyrisk("score --enriched +topic --model +model --folder +scores --once")
    skyrisk("export-features --enriched +topic --output +features")

    (archive,) = (tmp_path / "runs").glob("enriched_flights_*.json")
    keyed = spark.read.json(str(archive)).dropna(subset="icao24").count()
    assert (
        keyed
        == spark.read.parquet(str(tmp_path / "scores" / "predictions")).count()
        > 0
    )
    assert list((tmp_path / "history").glob("records/load=*/flight_date=*"))


@pytest.mark.parametrize(
    "line",
    [
        "collect-snapshots --polls @state_payloads --output +out",
        "check-airports --airports @airports --answers @weather_payloads --output +out",
        "publish --states @flight_states --raw +out",
        "compact-positions --states @flight_states --folder +out --since 2025-03-01",
        "load-weather --weather @weather_observations --folder +out",
        "load-country-days --states @flight_states --folder +out",
        "load-sketches --states @flight_states --folder +out",
    ],
    ids=lambda line: line.split()[0],
)
def test_batch_command_writes_its_output(skyrisk, tmp_path, line):
    skyrisk(line)
    assert list((tmp_path / "out").rglob("part-*"))


@pytest.mark.parametrize("command", STREAM_COMMANDS)
def test_stream_command_starts_its_job(skyrisk, monkeypatch, saved_model, command):
    started = []

    def note_flows(job, interval):
        started.extend(job.flows())
        return []

    monkeypatch.setattr(StreamingJob, "start", note_flows)
    values = {
        "polls": "@state_payloads",
        "weather": "@weather_observations",
        "states": "@flight_states",
        "raw": "@flight_messages",
        "enriched": "@enriched_messages",
        "plans": "@flight_plans",
        "airports": "@airports",
        "model": saved_model,
        "folder": "+job",
    }
    options = [
        f"--{name} {values[name]}"
        for name in signature(command).parameters & values.keys()
    ]
    skyrisk(" ".join([command.__name__.replace("_", "-"), *options]))
    assert started
