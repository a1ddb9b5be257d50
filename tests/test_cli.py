"""Tests for the CLI commands as documented in the README."""

import json
import shutil

import pyarrow.parquet as pq
import pytest

from tests.helpers import frame, rows_of
from viewmill.cli import main
from viewmill.plans.consent.state import ConsentState
from viewmill.plans.viewing.daily import DailyViewing
from viewmill.sources.markets import RAW_TRACKER_SCHEMA
from viewmill.sources.tables import read_table
from viewmill.streaming.consent import LatestConsent


@pytest.fixture
def inputs(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command, asserts success and returns its stdout."""

    def run_command(command):
        assert main(command.split()) == 0
        return capsys.readouterr().out

    return run_command


def test_lists_and_runs_queries(run, inputs):
    assert "installation_histogram" in run("list")
    assert "equal to 1" in run(f"query installation_histogram --inputs {inputs}")
    assert "true" not in run(f"query new_users --inputs {inputs} --as-of 2030-01-01")


def test_publishes_profile_table_for_downstream_commands(spark, run, inputs, tmp_path):
    table = tmp_path / "profiles"
    source_args = f"--inputs {inputs} --as-of 2024-10-31"
    report = json.loads(run(f"refresh-profiles {source_args} --table {table}"))
    assert report["status"] == "published"
    assert (
        json.loads(run(f"check-keys --table {table}"))["total_rows"] == report["rows"]
    )
    assert "wt_last_90d" in run(f"describe --table {table}")
    assert run(f"preview --table {table} --rows 3").count("JNDE-") == 3
    assert (
        json.loads(run(f"export --profiles {table} --folder {tmp_path}/out"))["braze"]
        > 0
    )

    rule_args = "--flag braze --days 90 --min-seconds 1"
    run(
        f"audience {source_args} --profiles {table} {rule_args} --output {tmp_path}/audience"
    )
    audience_df = read_table(spark, f"{tmp_path}/audience")
    assert len(audience_df.columns) == 76 and not audience_df.isEmpty()
    merge_output = run(
        f"merge-profiles {source_args} --table {table} --changes {tmp_path}/changes"
    )
    assert json.loads(merge_output)["update"] > 0


def test_loads_and_merges_inputs(spark, run, inputs, tmp_path, capsys):
    run(
        f"load-consent --inputs {inputs} --table {tmp_path}/consent --quarantine {tmp_path}/bad"
    )
    run(f"upsert-consent --inputs {inputs} --folder {tmp_path}/state")
    assert len(ConsentState(spark, f"{tmp_path}/state").applied()) == 1
    run(f"merge-views --inputs {inputs} --folder {tmp_path}/daily --batch 3")
    assert DailyViewing(spark, f"{tmp_path}/daily").applied() == [3]
    backfill_output = run(
        f"backfill 2024-10-03 --inputs {inputs} --folder {tmp_path}/backfill"
    )
    assert json.loads(backfill_output) == {"written": ["2024-10-03"]}

    conflicting_cmd = f"load-views --inputs {inputs} --table {tmp_path}/consent --quarantine {tmp_path}/bad"
    assert main(conflicting_cmd.split()) == 1
    assert "exists already" in capsys.readouterr().err


def test_computes_reach_from_stored_summaries(run, inputs, tmp_path):
    run(f"summarise-reach --inputs {inputs} --folder {tmp_path}")
    assert "|ott" in run(f"reach --folder {tmp_path} --as-of 2024-10-31")


def test_load_markets_tags_each_source_with_its_market(spark, run, tmp_path):
    frame(spark, RAW_TRACKER_SCHEMA, [("u", "d", "u", None)]).write.parquet(
        f"{tmp_path}/raw"
    )
    run(f"load-markets AT={tmp_path}/raw CH={tmp_path}/raw --table {tmp_path}/all")
    assert rows_of(read_table(spark, f"{tmp_path}/all"), "market") == [("AT",), ("CH",)]


def test_tuning_and_lapse_runs_share_a_registry(run, inputs, tmp_path):
    run(f"tune --table {inputs}/passengers.parquet --registry {tmp_path} --depths 1")
    run(f"train-lapse --inputs {inputs} --registry {tmp_path} --cut-off 2024-10-17")
    runs_output = run(f"runs --registry {tmp_path}")
    assert "tune_depth" in runs_output and "train_lapse_model" in runs_output


def test_sql_files_accept_parameters(run, inputs, tmp_path):
    (tmp_path / "a.sql").write_text(
        "SELECT market FROM tracker_views WHERE market <> :skip"
    )
    (tmp_path / "b.sql").write_text(
        "SELECT max(country) AS last_country FROM countries"
    )
    file_args = f"{tmp_path}/a.sql=countries:country {tmp_path}/b.sql"
    assert "|CH" in run(
        f"sql {file_args} --inputs {inputs} --use tracker_views --set skip=DE"
    )


def test_trains_model_from_csv_and_scores_table(spark, run, inputs, tmp_path):
    lines = pq.read_table(inputs / "passenger_lines.parquet")["csv_line"].to_pylist()
    (tmp_path / "train.csv").write_text("\n".join(lines), encoding="utf-8")
    report = json.loads(
        run(f"train {tmp_path}/train.csv --registry {tmp_path}/runs --trees 5")
    )
    assert report["model"] in run(f"runs --registry {tmp_path}/runs")
    table = f"{inputs}/passengers.parquet"
    run(f"score --model {report['model']} --table {table} --output {tmp_path}/scores")
    assert (
        read_table(spark, f"{tmp_path}/scores").count()
        == read_table(spark, table).count()
    )


def test_stream_processes_available_data_and_terminates(spark, run, inputs, tmp_path):
    (tmp_path / "consent_events").mkdir()
    shutil.copyfile(
        inputs / "consent_events.parquet", tmp_path / "consent_events" / "1.parquet"
    )
    run(f"stream latest-consent --landing {tmp_path} --folder {tmp_path}/job")
    assert not LatestConsent(spark, f"{tmp_path}/job").read().isEmpty()
