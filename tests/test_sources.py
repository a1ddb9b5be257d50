"""Tests for reading inputs, publishing tables and applying batches, including partial failures."""

import csv
import io
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr
from pyspark.sql.types import LongType, StringType

from tests.helpers import inject_task_failure, frame, rows_of, setting
from viewmill.sources import filesystem
from viewmill.sources.batches import BatchLog, KeyedTable, RangePartitionedLog
from viewmill.sources.csv_text import parse_lines, read_csv, read_csv_file
from viewmill.sources.inputs import read_input
from viewmill.sources.markets import RAW_TRACKER_SCHEMA, load_markets
from viewmill.sources.schemas import SchemaError
from viewmill.sources.scratch import ScratchSlot, create_scratch_folder, scratch_scope
from viewmill.sources.sql_files import SqlFile, StatementError, run_sql_files
from viewmill.sources.tables import (
    TableExistsError,
    create_table,
    preview_table,
    read_table,
    replace_table,
    table_exists,
)


@pytest.fixture
def database(spark, tmp_path):
    name = f"test_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}'")
    return name


@pytest.fixture(params=["folder", "catalog"])
def table(request, tmp_path):
    """Return the path or catalog name of a table yet to be created under ``tmp_path``."""
    if request.param == "folder":
        return f"{tmp_path}/numbers"
    return f"{request.getfixturevalue('database')}.numbers"


def test_read_input_rejects_missing_or_mistyped_columns(spark, tmp_path):
    frame(spark, "asset_id int, extra string", []).write.parquet(
        f"{tmp_path}/asset_genres.parquet"
    )
    with pytest.raises(
        SchemaError, match="asset_id is int, not string.*genre_name is missing"
    ):
        read_input(spark, tmp_path, "asset_genres")


def test_read_input_from_database_drops_extra_columns(spark, database):
    source_df = frame(
        spark, "extra int, GENRE_NAME string, asset_id string", [(1, "News", "a")]
    )
    source_df.write.saveAsTable(f"{database}.asset_genres")
    genres = read_input(spark, database, "asset_genres")
    assert [row.asDict() for row in genres.collect()] == [
        {"asset_id": "a", "genre_name": "News"}
    ]


def test_replace_table_removes_old_files(spark, table, tmp_path):
    replace_table(spark.range(5), table)
    replace_table(
        read_table(spark, table).select((col("id") + 10).alias("shifted")), table
    )
    assert read_table(spark, table).columns == ["shifted"]
    assert preview_table(spark, table, 2).count() == 2
    all_files = [str(file) for file in tmp_path.rglob("*.parquet")]
    assert rows_of(spark.read.parquet(*all_files)) == [
        (number,) for number in range(10, 15)
    ]


def test_replace_table_accepts_empty_dataframe(spark, table):
    replace_table(spark.range(5), table)
    replace_table(spark.range(5).filter("id < 0"), table)
    assert rows_of(read_table(spark, table), "id") == []


def test_failed_replace_preserves_existing_table(spark, table):
    replace_table(spark.range(2), table)
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(inject_task_failure(spark.range(100), col("id") == 99), table)
    assert rows_of(read_table(spark, table)) == [(0,), (1,)]
    replace_table(spark.range(1), table)
    assert rows_of(read_table(spark, table)) == [(0,)]


@pytest.mark.parametrize("steps_done", range(3))
def test_replace_table_is_atomic_when_any_commit_step_fails(
    spark, tmp_path, monkeypatch, steps_done
):
    table, calls = f"{tmp_path}/numbers", []
    replace_table(spark.range(2), table)

    def inject_failure(step):
        def wrapper(*args):
            calls.append(step)
            if len(calls) > steps_done:
                raise RuntimeError("made-up stop")
            step(*args)

        return wrapper

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(
            DataFrameWriter, "parquet", inject_failure(DataFrameWriter.parquet)
        )
        patch.setattr(filesystem, "mark", inject_failure(filesystem.mark))
        replace_table(spark.range(5, 8), table)
    assert read_table(spark, table).count() == (3 if steps_done == 2 else 2)

    replace_table(spark.range(5, 8), table)
    all_files = [str(file) for file in tmp_path.rglob("*.parquet")]
    assert rows_of(spark.read.parquet(*all_files)) == [(5,), (6,), (7,)]


def test_failed_initial_write_creates_no_table(spark, table):
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(inject_task_failure(spark.range(100), col("id") == 99), table)
    assert not table_exists(spark, table)


def test_replace_table_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(TableExistsError):
        replace_table(spark.range(1), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_replace_table_rejects_catalog_table_created_elsewhere(spark, database):
    spark.range(3).write.saveAsTable(f"{database}.theirs")
    with pytest.raises(TableExistsError):
        replace_table(spark.range(1), f"{database}.theirs")
    assert spark.table(f"{database}.theirs").count() == 3


def test_create_table_is_atomic_and_rejects_existing_table(spark, table):
    df = spark.range(100).withColumn("part", col("id") % 2)
    with pytest.raises(Exception, match="made-up failure"):
        create_table(inject_task_failure(df, col("id") == 99), table, ["part"])
    assert not table_exists(spark, table)
    create_table(df, table, ["part"])
    with pytest.raises(TableExistsError):
        create_table(df.limit(1), table)
    assert read_table(spark, table).count() == 100


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    assert log.read().isEmpty()
    log.append(0, spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        log.append(1, inject_task_failure(spark.range(100), col("id") == 99))
    assert log.applied() == [0]
    log.append(1, spark.range(2, 3))
    log.append(0, spark.range(50))
    assert (log.applied(), log.next_number()) == ([0, 1], 2)
    assert rows_of(log.read()) == [(0,), (1,), (2,)]


def test_keyed_table_upserts_match_reference_dict_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], snapshot_every=2
    )
    batches = [
        {"a": 1, None: 2},
        {"a": None, "b": 3},
        {"b": 4},
        {"a": 5, None: None},
        {"c": None},
    ]
    expected, history = {}, []
    for batch_id, changes in enumerate(batches):
        df = frame(spark, "key string, value int", changes.items())
        table.upsert(batch_id, df.withColumn("stays", df.value > 0), present="stays")
        expected = {
            key: value for key, value in {**expected, **changes}.items() if value
        }
        history.append(expected)
        assert dict(table.read().collect()) == expected
    assert [
        dict(table.read(through=batch_id).collect()) for batch_id in range(5)
    ] == history
    assert rows_of(table.lookup(frame(spark, "key string", [("a",), (None,)]))) == [
        ("a", 5)
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_keyed_table_rejects_out_of_order_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(5, spark.range(1))
    with pytest.raises(ValueError, match="batch 3"):
        table.upsert(3, spark.range(1))


def test_lookup_prunes_range_partitions_by_key(spark, tmp_path):
    # The table keeps its initial eight range partitions even when reopened with more.
    layout = {
        "schema": "id bigint",
        "keys": ["id"],
        "ranged_by": ["id"],
        "snapshot_every": 3,
    }
    for batch_id in range(6):
        table = KeyedTable(spark, str(tmp_path), **layout, ranges=8 + batch_id)
        table.upsert(batch_id, spark.range(100 * batch_id, 100 * batch_id + 100))
    result = table.lookup(spark.range(1))
    assert rows_of(result) == [(0,)] and table.read().count() == 600
    assert len({Path(file).parent.name for file in result.inputFiles()}) == 1
    assert 8 * len(result.inputFiles()) == len(table.read().inputFiles())


def test_range_log_prunes_partitions_and_ignores_uncommitted_writes(spark, tmp_path):
    log = RangePartitionedLog(spark, str(tmp_path), "id bigint", expr("id div 100"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(filesystem, "mark", lambda *_: None)
        log.append(0, spark.range(7))
    for batch_id in [*range(8), 3]:
        log.append(batch_id, spark.range(100 * batch_id, 100 * batch_id + 100))
    pruned = log.read({0, 7, 8})
    assert (pruned.count(), len(pruned.inputFiles()), log.read().count()) == (
        200,
        2,
        800,
    )


def test_finds_latest_batch_without_listing_all_batches(spark, tmp_path, monkeypatch):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    batch_ids = [-3, 5, 99, 100, 10_001, 10**13]
    for batch_id in batch_ids:
        log.append(batch_id, spark.range(1))
    assert log.applied() == batch_ids
    listed_names = []
    original_list_names = filesystem.list_names

    def list_names_spy(*args):
        listed_names.extend(names := original_list_names(*args))
        return names

    monkeypatch.setattr(filesystem, "list_names", list_names_spy)
    assert log.next_number() == 10**13 + 1 and log.has(100)
    assert sum(name.startswith("batch") for name in listed_names) == 2


def test_scratch_slot_keeps_only_latest_result(spark):
    with ScratchSlot() as slot:
        first = slot.replace(spark.range(3))
        second = slot.replace(first.filter("id > 0"))
        assert second.count() == 2 and not filesystem.exists(
            spark, first.inputFiles()[0]
        )
    assert not filesystem.exists(spark, second.inputFiles()[0])


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer = create_scratch_folder(spark, "outer")
    with scratch_scope():
        inner = create_scratch_folder(spark, "inner")
        assert filesystem.exists(spark, inner)
    assert filesystem.exists(spark, outer) and not filesystem.exists(spark, inner)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    # Stub a cluster session with no checkpoint directory configured.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_markets_are_loaded_into_one_table(spark, tmp_path):
    sources = {market: f"{tmp_path}/{market}" for market in ("DE", "CH")}
    frame(spark, RAW_TRACKER_SCHEMA, [("u", "d", "u", None)] * 2).write.parquet(
        sources["DE"]
    )
    frame(spark, RAW_TRACKER_SCHEMA, [(None, "d", "d", None)]).write.parquet(
        sources["CH"]
    )
    for _ in range(2):
        load_markets(spark, sources, f"{tmp_path}/all")
        loaded = rows_of(
            read_table(spark, f"{tmp_path}/all"), "market", "user_id", "device_id"
        )
        assert loaded == [("CH", None, "d"), ("DE", "u", "d"), ("DE", "u", "d")]
    with pytest.raises(SchemaError, match=r"\$user_id is missing"):
        load_markets(spark, {"AT": f"{tmp_path}/all"}, f"{tmp_path}/other")


def test_sql_file_can_query_earlier_result(spark, tmp_path):
    (tmp_path / "first.sql").write_text("SELECT id, id * :factor FROM range(30);")
    (tmp_path / "second.sql").write_text(
        "SELECT product FROM multiples ORDER BY number DESC"
    )
    first = SqlFile(tmp_path / "first.sql", "multiples", ["number", "product"])
    result = run_sql_files(
        spark, [first, SqlFile(tmp_path / "second.sql")], {"factor": 2}
    )
    assert [row.product for row in result.collect()] == list(range(58, -1, -2))


@pytest.mark.parametrize("statement", ["SELEC 1", "SELECT 1 / id FROM range(2)", None])
def test_sql_failure_reports_file_name_and_aborts_run(spark, tmp_path, statement):
    if statement:
        (tmp_path / "bad.sql").write_text(statement)
    (tmp_path / "later.sql").write_text("SELECT 1")
    files = [
        SqlFile(tmp_path / "bad.sql"),
        SqlFile(tmp_path / "later.sql", "never_made"),
    ]
    with pytest.raises(StatementError, match="bad.sql"):
        run_sql_files(spark, files)
    assert not spark.catalog.tableExists("never_made")


def test_read_csv_infers_schema_and_unescapes_quotes(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('Id,Name,Fare\n1,"Doe, ""J""",7.5\n2,,\n')
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [("Id", "int"), ("Name", "string"), ("Fare", "double")]
    assert rows_of(df) == [(1, 'Doe, "J"', 7.5), (2, None, None)]


def test_multiline_csv_fields_are_preserved_across_partitions(spark, tmp_path):
    names = [
        "Doe,\nJ",
        'two\r\n"lines"\n',
        "\n\n",
        " 007 ",
        "",
        "x\n" * 200,
        "#ü\\",
    ] * 20
    with (tmp_path / "rows.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [("Name", "Id"), *((name, i) for i, name in enumerate(names))]
        )
    path = str(tmp_path / "rows.csv")
    column_types = {"Id": LongType(), "Name": StringType()}
    with setting(spark, "spark.sql.files.maxPartitionBytes", 300):
        rows = rows_of(read_csv_file(spark, path, column_types))
    assert rows == [(i, name or None) for i, name in enumerate(names)]
    assert rows_of(read_csv(spark, path, multi_line=True), "Id", "Name")[0] == (
        0,
        "Doe,\nJ",
    )
    with pytest.raises(SchemaError, match="Fare is missing"):
        read_csv_file(spark, path, {"Fare": StringType()})


def test_parse_lines_assigns_status_to_every_line(spark):
    # Synthetic lines, most of them deliberately malformed.
    expected_statuses = {
        '"1","0.5"," 007 "': "typed",
        ',"",': "typed",
        "": "skipped",
        "Id,Fare,Name": "skipped",
        '1,2,"Doe': "unclosed_quote",
        "1,2": "field_count",
        "1,2,x,": "field_count",
        " ": "field_count",
        "," * 30_000: "field_count",
        '1,"12,50",x': "bad_value",
        "1,30d,x": "bad_value",
        "1.5,1,x": "bad_value",
        "99999999999,1,x": "bad_value",
        "#1,1,x": "bad_value",
    }
    lines = frame(spark, "passenger_lines", enumerate(expected_statuses))
    parsed = parse_lines(lines, "id int, fare double, name string", "Id,")
    assert dict(rows_of(parsed, "csv_line", "status")) == expected_statuses
    valid_rows = rows_of(parsed.filter("status = 'typed'"), "id", "fare", "name")
    assert valid_rows == [(1, 0.5, " 007 "), (None, None, None)]


CSV_FIELD_STRATEGY = st.text(alphabet="a0 ,\"\\'#\tü", max_size=5)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(CSV_FIELD_STRATEGY, CSV_FIELD_STRATEGY, CSV_FIELD_STRATEGY),
        min_size=50,
        max_size=150,
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = frame(spark, "passenger_lines", enumerate(buffer.getvalue().splitlines()))
    parsed = parse_lines(lines, "a string, b string, c string", "Header,")
    expected = [
        (i, "typed", *(field or None for field in row)) for i, row in enumerate(records)
    ]
    assert rows_of(parsed, "line_no", "status", "a", "b", "c") == expected
