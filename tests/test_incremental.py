import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.support import create_arrow_table, create_df, collect_sorted_rows
from wellqueue.incremental.production import ProductionStore, split_into_monthly_batches
from wellqueue.incremental.progress import catch_up
from wellqueue.incremental.status_periods import StatusHistoryStore
from wellqueue.incremental.work_orders import WorkOrderStore
from wellqueue.operators import hot_keys
from wellqueue.sources import appended
from wellqueue.sources.appended import DerivedTable, make_key_filter
from wellqueue.sources.schemas import INT, TABLE_SCHEMAS, TEXT, build_schema
from wellqueue.sources.stored import StoredTable


def january(day):
    return datetime(2024, 1, day)


def test_stored_table_rewrites_only_affected_partitions(spark, tmp_path):
    schema = build_schema(key=INT, note=TEXT)
    table = StoredTable(spark, f"{tmp_path}/notes", schema, "key % 3")
    assert collect_sorted_rows(table.read()) == []
    table.overwrite(create_df(spark, schema, [(0, "a"), (1, "b"), (2, "c"), (4, "d")]))
    unaffected_files = set(tmp_path.glob("notes/part=2/*"))

    table.revise(
        [1],
        lambda df: df.filter("key != 1").union(create_df(spark, schema, [(1, None)])),
    )
    table.revise([0], lambda df: df.filter("key != 0"), may_empty=True)
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "c"), (4, "d")]
    assert set(tmp_path.glob("notes/part=2/*")) == unaffected_files


def test_interrupted_partition_swap_recovers_without_data_loss(
    spark, tmp_path, monkeypatch
):
    schema = build_schema(key=INT)
    table = StoredTable(spark, f"{tmp_path}/keys", schema, "key % 2")
    table.append(create_df(spark, schema, [(0,), (1,)]))

    def truncate_partition_and_fail(self, df, mode):
        df.limit(0).write.parquet(f"{self.path}/part=0", "overwrite")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoredTable, "_write", truncate_partition_and_fail)
        table.revise([0], create_df(spark, schema, [(2,)]).union)
    assert collect_sorted_rows(table.read()) == [(1,)]
    table.append(create_df(spark, schema, [(3,)]))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,), (3,)]


def test_uncommitted_files_from_killed_append_do_not_create_duplicates(spark, tmp_path):
    schema = build_schema(key=INT)
    table = StoredTable(spark, f"{tmp_path}/keys", schema, "key % 2")
    task_output_dir = tmp_path / "keys/_temporary/0/task_0_0000_m_000000/part=0"
    task_output_dir.mkdir(parents=True)
    pq.write_table(
        create_arrow_table(schema, [(2,)]), task_output_dir / "left-behind.parquet"
    )
    table.append_new(create_df(spark, schema, [(1,), (2,)]), "key")
    assert collect_sorted_rows(table.read()) == [(1,), (2,)]


def test_catch_up_resumes_from_failed_batch(spark, tmp_path):
    batch_ids = []
    checkpoint_path = f"{tmp_path}/progress.json"

    def merge(batch):
        batch_ids.append([row_id for (row_id,) in collect_sorted_rows(batch)])
        if len(batch_ids) == 2:
            raise ConnectionError

    with pytest.raises(ConnectionError):
        catch_up(spark.range(6), "id", merge, checkpoint_path, batches=3)
    assert catch_up(spark.range(7), "id", merge, checkpoint_path) == 3
    assert catch_up(spark.range(7), "id", merge, checkpoint_path) == 0
    assert batch_ids == [[0, 1], [2, 3], [2, 3], [4, 5], [6]]


def test_catch_up_merges_late_rows_with_lower_ids_and_skips_processed_files(
    spark, tmp_path
):
    schema = build_schema(id=INT)
    merged = []
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()

    def write_and_ingest(name, *ids):
        pq.write_table(
            create_arrow_table(schema, [(row_id,) for row_id in ids]),
            landing_dir / f"{name}.parquet",
        )
        source_df = spark.read.schema(schema).parquet(str(landing_dir)).select("id")
        catch_up(
            source_df,
            "id",
            lambda batch: merged.append(collect_sorted_rows(batch)),
            f"{tmp_path}/progress.json",
        )

    write_and_ingest("night 1", 5, 9)
    processed_file = landing_dir / "night 1.parquet"
    original_stat = processed_file.stat()
    # Corrupt the file so that any job that reads it again fails.
    processed_file.write_bytes(b"x" * original_stat.st_size)
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_and_ingest("night 2", 2, 9, 10)
    write_and_ingest("night 2", 1, 2, 9, 10)
    assert merged == [[(5,), (9,)], [(2,), (10,)], [(1,)]]


def test_work_order_merge_writes_only_changed_rows(spark, tmp_path):
    def create_changes_df(order_ids, day):
        records = [
            {"change_id": day, "work_order_id": order_id, "changed_at": january(day)}
            for order_id in order_ids
        ]
        return create_df(spark, TABLE_SCHEMAS["work_order_changes"], records)

    store = WorkOrderStore(spark, str(tmp_path))
    store.merge(create_changes_df(range(3000), 1))
    files_before = set(tmp_path.rglob("*.parquet"))
    store.merge(create_changes_df(range(0, 3000, 100), 2))
    files_after = set(tmp_path.rglob("*.parquet"))
    assert files_before < files_after
    assert (
        sum(pq.read_metadata(path).num_rows for path in files_after - files_before)
        == 30
    )
    assert collect_sorted_rows(
        store.orders.read().groupBy("change_id", "opened_at").count()
    ) == [
        (1, january(1), 2970),
        (2, january(1), 30),
    ]


def test_derived_table_appends_only_changes_until_compaction(
    spark, tmp_path, monkeypatch
):
    schema = build_schema(key=INT, note=TEXT)
    table = DerivedTable(StoredTable(spark, f"{tmp_path}/notes", schema, "0"))

    def replace_and_count_log_rows(*rows):
        table.replace(
            make_key_filter(create_df(spark, "key int", [(1,), (None,)])),
            create_df(spark, schema, rows),
        )
        assert collect_sorted_rows(table.read()) == list(rows)
        return table.log.read().count()

    assert replace_and_count_log_rows((None, "a"), (1, None)) == 2
    assert replace_and_count_log_rows((None, "a"), (1, None)) == 2
    assert replace_and_count_log_rows((1, None)) == 3
    monkeypatch.setattr(appended, "FEW_WRITES", 2)
    assert replace_and_count_log_rows((None, "a")) == 1
    assert replace_and_count_log_rows() == 2


def test_production_merge_is_idempotent_and_keeps_latest_restatement_in_any_order(
    spark, tmp_path
):
    day = date(2023, 12, 30)
    loads = [
        (1, "W1", day, 100.0, datetime(2023, 12, 31)),
        (2, None, day, 5.0, datetime(2023, 12, 31)),
        (3, "W1", day, 90.0, january(1)),
        (4, "W1", day, None, january(1)),
    ]
    december_batch, january_batch = split_into_monthly_batches(
        create_df(spark, TABLE_SCHEMAS["daily_gas"], loads * 2)
    )
    store = ProductionStore(spark, str(tmp_path))
    for batch in (january_batch, december_batch, december_batch):
        store.merge(batch)
    assert collect_sorted_rows(store.volumes.read()) == [
        ("W1", day, None, 4, january(1), datetime(2023, 12, 31))
    ]
    assert collect_sorted_rows(store.quarantine.read()) == [loads[1]]


@pytest.mark.parametrize("hot_key_rows", [0, 100], ids=["sliced", "whole"])
def test_backdated_codings_split_and_merge_periods(
    spark, tmp_path, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", hot_key_rows)
    store = StatusHistoryStore(spark, str(tmp_path), buckets=2)

    def merge_and_read_periods(*codings):
        records = [
            {
                "coding_id": coding_id,
                "apinumber": "1",
                "choke_status_date": january(day),
                "choke_status_type": status,
            }
            for coding_id, day, status in codings
        ]
        store.merge(create_df(spark, TABLE_SCHEMAS["well_codings"], records))
        periods = collect_sorted_rows(
            store.periods.read(),
            "valid_from",
            "valid_to",
            "choke_status_type",
            "codings",
        )
        return [(start.day, end and end.day, *rest) for start, end, *rest in periods]

    assert merge_and_read_periods((1, 1, None), (2, 9, None)) == [(1, None, None, 2)]
    assert merge_and_read_periods((3, 5, "Down")) == [
        (1, 5, None, 1),
        (5, 9, "Down", 1),
        (9, None, None, 1),
    ]
    assert merge_and_read_periods((4, 5, None), (3, 5, "Down")) == [(1, None, None, 3)]
