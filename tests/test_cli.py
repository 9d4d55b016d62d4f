"""End-to-end CLI tests, from ingesting a message log to printing counts."""

import pytest

from biotally import schemas
from biotally.cli import main
from biotally.plans.catalog import JOBS
from biotally.sources.topics import FileTopics
from tests.helpers import make_df, make_message


@pytest.fixture
def biotally(spark, capsys):
    """Return a function that runs a CLI command and returns its stdout lines."""

    def run(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.splitlines()

    return run


def test_ingest_report_and_count(spark, tmp_path, biotally):
    log_dir, table_dir, reports_dir = (
        tmp_path / name for name in ("log", "table", "reports")
    )
    messages = [
        make_message(1, {"kingdom": "Fungi", "species": "a"}, "obis"),
        make_message(2, {"kingdom": "Plantae"}, "gbif", seconds=130),
    ]
    FileTopics(str(log_dir)).publish(make_df(spark, messages, schemas.MESSAGES))
    stream_args = ("--checkpoint", tmp_path / "progress", "--start", "earliest")
    biotally("ingest", "--log", log_dir, "--table", table_dir, *stream_args)
    assert biotally("sources", "--table", table_dir) == ["obis", "gbif"]
    assert biotally("count", "source", "--output", reports_dir) == []

    biotally("report", "--narrow", "--table", table_dir, "--output", reports_dir)
    assert biotally("count", "source", "--output", reports_dir) == ["obis 1", "gbif 1"]
    assert biotally("count", "totalSpecies", "--output", reports_dir) == ["species 1"]
    assert biotally("count", "kingdom", "--output", reports_dir) == [
        *("plantae 0", "animalia 0", "fungi 1"),
        *("plantae 1", "animalia 0", "fungi 0"),
    ]
    biotally("report", "--table", table_dir, "--output", reports_dir)
    assert (
        (reports_dir / "final/gbif_table.csv")
        .read_text()
        .endswith("12:02,12:04,gbif,1,0,0,0,1\n")
    )


def test_lists_jobs_and_runs_job_by_name(spark, data_dir, tmp_path, biotally):
    assert [line.split()[0] for line in biotally("jobs")] == list(JOBS)
    biotally("run", "list_sources", "--data", data_dir, "--save", tmp_path / "result")
    assert spark.read.parquet(f"{tmp_path}/result").count() >= 3


@pytest.mark.parametrize(
    "command",
    [
        "count species --output x",
        "harvest GBIF --log x --checkpoint y",
        "run x --data y",
    ],
)
def test_rejects_unknown_count_type_source_or_job(biotally, command):
    with pytest.raises(SystemExit):
        biotally(*command.split())
