"""Tests for staged writes and the sync job. Derby runs in-process and opens no port."""

import json
import re

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.comparison import assert_same_rows
from tests.metrics import count_scanned_rows, count_shuffled_rows
from tests.rows import (
    NOW,
    at,
    channel,
    columns,
    make_statistics_item,
    make_df,
    make_response,
    make_snapshot,
    values,
    video,
)
from tests.stops import restart_until_done
from viewtrail import cli
from viewtrail.analytics.quality import find_orphan_rows
from viewtrail.jobs import extraction, sync
from viewtrail.plans.common import blank
from viewtrail.sources.database import DatabaseTable
from viewtrail.tables import CHANNELS, RESPONSES, SNAPSHOTS, VIDEOS, WATCH_LISTS

OLD_TABLES = {
    CHANNELS: [channel("c", country="LK"), channel("only there")],
    VIDEOS: [video("same", tags=["a", None]), video("v", tags=["a", "b"], title="t")],
    SNAPSHOTS: [
        make_snapshot(1, "v", at(days=-2), 1),
        make_snapshot(900_000, "v", NOW, 9),
    ],
}
NEW_TABLES = {
    CHANNELS: [channel("c", total_views=7, created_at=NOW), channel("new")],
    VIDEOS: [
        video("same", tags=["a", None], created_at=NOW),
        video("v", tags=["b", "a"], title="t "),
        video("w", "new"),
    ],
    SNAPSHOTS: [
        make_snapshot(1, "v", at(days=-2), 5),
        make_snapshot(2, "w", at(days=-1), 3),
    ],
}
CHANGES = [
    ("channel_stats", "c", "updated", "country,total_views", at(days=-1), 7),
    ("channel_stats", "new", "inserted", None, at(days=-1), 100),
    ("videos", "v", "updated", "tags,title", NOW, None),
    ("videos", "w", "inserted", None, NOW, None),
    ("view_timeseries", "w", "inserted", None, at(days=-1), 3),
]


@pytest.fixture
def url(monkeypatch, tmp_path) -> str:
    jdbc_url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    monkeypatch.setenv(cli.DATABASE_URL_VARIABLE, jdbc_url)
    return jdbc_url


@pytest.fixture
def counters(spark, url) -> DatabaseTable:
    """A pre-existing table with upper-case identifiers, a primary key and a check constraint."""
    table = DatabaseTable(url, "app.counters")
    table.execute(
        spark,
        "CREATE TABLE counters "
        "(id VARCHAR(9) PRIMARY KEY, n BIGINT CHECK (n >= 0), origin VARCHAR(9), note VARCHAR(9))",
        "INSERT INTO counters VALUES ('a', 1, 'first', 'mine'), ('b', 2, 'first', 'mine')",
    )
    return table


def read_table_rows(spark, table: DatabaseTable) -> list[tuple]:
    user_tables_query = (
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') AS own"
    )
    assert values(
        DatabaseTable(table.url, user_tables_query).read(spark), "tablename"
    ) == ["COUNTERS"]
    return values(table.read(spark), "id", "n", "origin", "note")


def test_upsert_writes_nulls_and_preserves_insert_only_and_omitted_columns(
    spark, counters
):
    updates_df = columns(spark, id=["b", "c"], n=[None, 3], origin=["second", "second"])
    for _ in range(2):
        counters.upsert(updates_df, ["id"], insert_only=["origin"])
    assert read_table_rows(spark, counters) == [
        ("a", 1, "first", "mine"),
        ("b", None, "first", "mine"),
        ("c", 3, "second", None),
    ]


@pytest.mark.parametrize(
    "write", [DatabaseTable.replace, lambda target, df: target.upsert(df, ["id"])]
)
def test_failed_write_preserves_existing_rows(spark, counters, monkeypatch, write):
    original_rows = read_table_rows(spark, counters)
    valid_df = columns(spark, id=list("acde"), n=[5, 6, 7, 8])
    for invalid_key in "abcde":
        invalid_df = columns(
            spark,
            id=list("abcde"),
            n=[-1 if key == invalid_key else 5 for key in "abcde"],
        )
        with pytest.raises(Py4JJavaError, match="check constraint"):
            write(counters, invalid_df.repartition(2))
    with pytest.raises(PySparkException):
        write(counters, valid_df.withColumn("note", raise_error("id").cast("string")))

    original_save = DatabaseTable._save
    monkeypatch.setattr(
        DatabaseTable,
        "_save",
        lambda *args: [original_save(*args), original_save(*args)],
    )
    with pytest.raises(RuntimeError, match="staged twice"):
        write(counters, valid_df)
    assert read_table_rows(spark, counters) == original_rows


def test_postgresql_merge_sql_upserts_on_compatible_database():
    table = DatabaseTable("jdbc:postgresql://made.up/tracker", "counters")
    quoted_columns = {name: f'"{name}"' for name in ("id", "n", "origin")}
    with duckdb.connect() as connection:
        connection.execute(
            "CREATE TABLE counters (id TEXT PRIMARY KEY, n INT, origin TEXT);"
            "INSERT INTO counters VALUES ('a', 1, 'first');"
            "CREATE TABLE staged AS FROM (VALUES ('a', 2, 'x'), ('b', 3, 'x')) AS _(id, n, origin)"
        )
        connection.execute(
            *table.merge_sql("staged", quoted_columns, ["id"], ["n", "origin"])
        )
        assert connection.sql("SELECT sum(n) FROM counters").fetchall() == [(4,)]
        connection.execute(
            *table.merge_sql("staged", quoted_columns, ["id"], ["origin"])
        )
        actual_rows = connection.sql("FROM counters ORDER BY id").fetchall()
    assert actual_rows == [("a", 2, "first"), ("b", 3, "x")]


def test_extraction_creates_and_updates_database_table(spark, warehouse_of, url):
    warehouse = warehouse_of({WATCH_LISTS: [{"list_id": 1, "channel_ids": "a"}]})
    for hours, country in ((0, "LK"), (6, "US")):
        items = [make_statistics_item("a", hours) | {"snippet": {"country": country}}]
        responses_df = make_df(
            spark, RESPONSES, [make_response("r", "extract", "channels", ["a"], items)]
        )
        target = DatabaseTable(url, "channels")
        channels_df = extraction.extract_to_table(
            warehouse, responses_df, at(hours=hours), target=target
        ).rows
    assert values(
        channels_df, "country", "total_views", "processed_at", "created_at"
    ) == [("LK", 6, at(hours=6), NOW)]
    assert not warehouse.writes(CHANNELS)


def test_sync_to_database_with_foreign_keys_is_idempotent(
    spark, warehouse_of, url, capsys
):
    source = warehouse_of(NEW_TABLES)
    targets = {table: DatabaseTable(url, table.name) for table in OLD_TABLES}
    for table, parent in zip(OLD_TABLES, [None, CHANNELS, VIDEOS]):
        ddl_clauses = [re.sub("array<string>|string", "VARCHAR(99)", table.schema)]
        ddl_clauses += [f"PRIMARY KEY ({table.key[0]})"]
        ddl_clauses += (
            [f"FOREIGN KEY ({parent.key[0]}) REFERENCES {parent.name}"]
            if parent
            else []
        )
        targets[table].execute(
            spark, f"CREATE TABLE {table.name} ({', '.join(ddl_clauses)})"
        )
        targets[table].upsert(make_df(spark, table, OLD_TABLES[table]), table.key)

    changes_df = sync.sync_tracker(source, targets).rows
    assert values(changes_df, *changes_df.columns) == CHANGES
    assert values(targets[SNAPSHOTS].read(spark), "view_count") == [1, 3, 9]
    assert values(targets[CHANNELS].read(spark), "created_at") == [at(days=-9)] * 3

    table_args = "--channels-table channel_stats --videos-table videos --snapshots-table view_timeseries"
    cli.main(["sync", "--input", source.output, *table_args.split()])
    assert (
        list(json.loads(capsys.readouterr().out).values())
        == [{"inserted": 0, "updated": 0}] * 3
    )


def test_interrupted_warehouse_sync_leaves_no_orphans_and_matches_uninterrupted_run(
    spark, warehouse_of
):
    source = warehouse_of(NEW_TABLES)
    uninterrupted = blank(spark)
    interrupted = blank(spark)
    for target in (uninterrupted, interrupted):
        for table, rows in OLD_TABLES.items():
            target.replace(table, make_df(spark, table, rows))
    result = sync.sync_tracker(source, dict.fromkeys(OLD_TABLES, uninterrupted))
    assert values(result.rows, *result.rows.columns) == CHANGES
    assert [tuple(counts.values()) for counts in result.report.values()] == [
        (1, 1),
        (1, 1),
        (1, 0),
    ]

    def assert_no_orphans_and_sync() -> None:
        assert find_orphan_rows(*map(interrupted.read, OLD_TABLES)).isEmpty()
        sync.sync_tracker(source, dict.fromkeys(OLD_TABLES, interrupted))

    assert restart_until_done(assert_no_orphans_and_sync)[1] == 3
    for table in OLD_TABLES:
        assert_same_rows(interrupted.read(table), uninterrupted.read(table))
    assert interrupted.run("poll", NOW).last_id(SNAPSHOTS) == 900_000


def test_preserved_columns_are_configurable(spark, warehouse_of):
    source = warehouse_of({CHANNELS: NEW_TABLES[CHANNELS][:1]})
    target = blank(spark)
    target.replace(CHANNELS, make_df(spark, CHANNELS, OLD_TABLES[CHANNELS]))
    changes_df = sync.sync_tracker(
        source, dict.fromkeys(OLD_TABLES, target), keep=["country"]
    ).rows
    assert values(changes_df, "changed_columns") == ["created_at,total_views"]
    with pytest.raises(ValueError, match="no column colour"):
        sync.sync_tracker(source, dict.fromkeys(OLD_TABLES, target), keep=["colour"])


def test_shuffles_only_mismatched_id_blocks(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sync, "BLOCK_BITS", 8)
    null_columns = (
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in SNAPSHOTS.fields[1:]
    )
    history_df = spark.range(-50_000, 50_000).selectExpr("id", *null_columns)
    missing_df = sync.find_missing_snapshots(
        history_df, history_df.filter("id != -777 AND id < 49998")
    )
    assert count_shuffled_rows(missing_df) < 1_000
    assert values(missing_df, "id") == [-777, 49_998, 49_999]


def test_rescans_only_files_that_may_contain_mismatched_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sync, "BLOCK_BITS", 8)
    null_columns = (
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in SNAPSHOTS.fields[1:]
    )
    spark.range(20_000, numPartitions=20).selectExpr("id", *null_columns).write.parquet(
        f"{tmp_path}/ids"
    )
    history_df = spark.read.parquet(f"{tmp_path}/ids")
    missing_df = sync.find_missing_snapshots(
        history_df, history_df.filter("id < 19998")
    )
    assert count_scanned_rows(missing_df) <= 2_000
    assert values(missing_df, "id") == [19_998, 19_999]
    assert count_scanned_rows(sync.find_missing_snapshots(history_df, history_df)) == 0


@pytest.mark.parametrize(
    "ids", [[None, None], [-(2**63), 2**63 - 1], [65_535, 65_536, 65_536]]
)
def test_missing_snapshots_include_extreme_and_duplicate_ids_but_exclude_nulls(
    spark, ids
):
    target_rows = [make_snapshot(1, "v", NOW, 1)]
    source_rows = target_rows + [make_snapshot(row_id, "v", NOW, 2) for row_id in ids]
    missing_df = sync.find_missing_snapshots(
        *(make_df(spark, SNAPSHOTS, rows) for rows in (source_rows, target_rows))
    )
    assert values(missing_df, "id") == [row_id for row_id in ids if row_id is not None]


def test_warehouse_sync_reads_back_only_written_rows(spark, warehouse_of):
    edge_case_rows = {
        CHANNELS: [channel(None)],
        VIDEOS: [],
        SNAPSHOTS: [make_snapshot(900_001, None, None, 4)] * 2,
    }
    source = warehouse_of(
        {table: NEW_TABLES[table] + edge_case_rows[table] for table in NEW_TABLES}
    )
    target = blank(spark)
    for table, rows in OLD_TABLES.items():
        target.replace(table, make_df(spark, table, rows))
    rows = sync.sync_tracker(source, dict.fromkeys(OLD_TABLES, target)).rows
    duplicate_changes = [("view_timeseries", None, "inserted", None, None, 4)] * 4
    assert values(rows, *rows.columns) == CHANGES + duplicate_changes
    assert count_scanned_rows(rows) <= 8
