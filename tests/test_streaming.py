"""Streaming job tests. To simulate crash recovery, jobs restart for each delivery and process each batch twice."""

from datetime import date, datetime, timedelta
from itertools import count
from math import nan

import pyarrow.parquet as pq
import pytest

from tests.support import create_arrow_table, collect_sorted_rows, write_extract
from wellqueue.sources.extract import get_extract_locations
from wellqueue.sources.schemas import TABLE_SCHEMAS
from wellqueue.streaming.archive import TelemetryArchive
from wellqueue.streaming.comms_windows import AreaCommsWindows
from wellqueue.streaming.field import (
    DefermentTotals,
    FloodEscalations,
    WellStatus,
    WorkQueue,
)
from wellqueue.streaming.job import read_stream
from wellqueue.streaming.rtu import DoubleFaults, LowBatterySessions, RtuAlerts

DAY = date(2024, 1, 10)
API = "0000000001"


def timestamp_at(hours):
    return datetime(2024, 1, 10) + timedelta(hours=hours)


def make_reading(reading_id, hours, value, well="W1"):
    """Build a telemetry row for the well with a null meter name."""
    return reading_id, well, None, timestamp_at(hours), value, timestamp_at(hours)


class StreamHarness:
    def __init__(self, spark, base_dir, job_class):
        class ReplayingJob(job_class):
            def store(self, batch_df, batch_id):
                super().store(batch_df, batch_id)
                super().store(batch_df, batch_id)

        wells = [
            {"corp_id": well, "api": API + "0000", "area": "North"}
            for well in ("W2", "W1")
        ]
        averages = [
            {"corp_id": "W1", "clean_avg_gas": 100.0, "clean_avg_lower_bound_gas": 80.0}
        ]
        lookups = get_extract_locations(
            write_extract(base_dir, wells=wells, clean_averages=averages)
        )
        self.job = ReplayingJob(spark, f"{base_dir}/job", lookups, buckets=2)
        self._folder = base_dir
        self._numbers = count()

    def deliver(self, *rows_per_stream):
        """Write one input file per stream, run the job, and return its sorted result rows."""
        streams = []
        for name, rows in zip(self.job.streams, rows_per_stream, strict=True):
            landing_dir = self._folder / name
            landing_dir.mkdir(exist_ok=True)
            pq.write_table(
                create_arrow_table(TABLE_SCHEMAS[name], rows),
                landing_dir / f"{next(self._numbers)}.parquet",
            )
            streams.append(read_stream(self.job.spark, name, str(landing_dir)))
        query = self.job.start(*streams, state_partitions=2)
        query.awaitTermination()
        # State must stay bounded: at most one row (the single test meter) for RtuAlerts, and none for other jobs.
        assert sum(
            state.numRowsTotal for state in query.lastProgress.stateOperators
        ) <= isinstance(self.job, RtuAlerts)
        return collect_sorted_rows(self.job.result())


@pytest.fixture
def rig(spark, tmp_path):
    return lambda job_class: StreamHarness(spark, tmp_path, job_class)


def test_archive_deduplicates_readings(rig):
    archive = rig(TelemetryArchive)
    first_batch = [
        make_reading(1, 0, " 12.5 "),
        make_reading(1, 0, " 12.5 "),
        make_reading(2, 0, "12,4"),
        make_reading(3, 0, "12", well=None),
    ]
    archive.deliver(first_batch, [])
    assert archive.deliver(
        [*first_batch, make_reading(4, 1, "1")], [make_reading(1, 0, "90")]
    ) == [
        ("battery", DAY, "archived", 2, 1, 13.5),
        ("battery", DAY, "no_key", 1, 0, None),
        ("battery", DAY, "no_number", 1, 1, None),
        ("comms", DAY, "archived", 1, 1, 90.0),
    ]
    assert collect_sorted_rows(
        archive.job.quarantine("battery").read(), "raw_value"
    ) == [("12",), ("12,4",)]


def test_archive_handles_clock_reset_to_min_timestamp(rig):
    reset_reading = (1, "W1", None, datetime.min, "12", timestamp_at(0))
    assert rig(TelemetryArchive).deliver([reset_reading], []) == [
        ("battery", date.min, "archived", 1, 1, 12.0)
    ]


def test_rtu_alerts_are_raised_updated_and_cleared(rig):
    alerts = rig(RtuAlerts)
    assert alerts.deliver([make_reading(1, 5, "11")], []) == [
        ("W1", None, 3, 11.0, None)
    ]
    assert alerts.deliver([make_reading(2, 4, "13")], [make_reading(1, 5, "70")]) == [
        ("W1", None, 5, 11.0, 70.0)
    ]
    assert alerts.deliver([make_reading(3, 5, "N/A")], [make_reading(2, 6, "76")]) == []
    assert collect_sorted_rows(alerts.job.events(), "batch", "event") == [
        (0, "raised"),
        (1, "changed"),
        (2, "cleared"),
    ]


def test_late_reading_updates_all_six_sliding_windows(rig):
    windows = rig(AreaCommsWindows)
    windows.deliver([make_reading(1, 6, "100")])
    late_batch = [make_reading(1, 6, "100"), make_reading(2, 1.99, "50")]
    assert windows.deliver(late_batch) == [
        *(
            ("North", timestamp_at(start), timestamp_at(start + 6), 1, 1, 1, 50.0)
            for start in range(-4, 1)
        ),
        ("North", timestamp_at(1), timestamp_at(7), 2, 1, 1, 75.0),
        *(
            ("North", timestamp_at(start), timestamp_at(start + 6), 1, 0, 0, 100.0)
            for start in range(2, 7)
        ),
    ]


@pytest.mark.parametrize("arrivals", [(23, 24), (24, 23)])
def test_windows_span_weekly_partition_boundary(rig, arrivals):
    windows = rig(AreaCommsWindows)
    for hour in arrivals:
        windows.deliver([make_reading(hour, hour, "100")])
    counts = collect_sorted_rows(windows.job.result(), "window_start", "readings")
    assert counts == [
        (timestamp_at(18), 1),
        *((timestamp_at(start), 2) for start in range(19, 24)),
        (timestamp_at(24), 1),
    ]
    assert (
        len({path.rsplit("/", 2)[1] for path in windows.job.result().inputFiles()}) == 2
    )


def test_double_faults_match_across_batches(rig):
    faults = rig(DoubleFaults)
    assert (
        faults.deliver([], [make_reading(1, 3.9, "70"), make_reading(2, 4, "10")]) == []
    )
    assert faults.deliver([make_reading(1, 3, "11")], []) == [
        ("W1", None, timestamp_at(3), 11.0, 70.0, True)
    ]
    assert faults.deliver([], [make_reading(3, 3.5, "50")]) == [
        ("W1", None, timestamp_at(3), 11.0, 50.0, False)
    ]


def test_late_low_battery_reading_merges_two_sessions(rig):
    sessions = rig(LowBatterySessions)
    assert (
        len(
            sessions.deliver(
                [
                    make_reading(1, 0, "11"),
                    make_reading(2, 48, "10.5"),
                    make_reading(3, 20, "12"),
                ]
            )
        )
        == 2
    )
    assert sessions.deliver(
        [make_reading(4, 24, "10.9"), make_reading(1, 0, "11")]
    ) == [("W1", None, timestamp_at(0), timestamp_at(48), 3, 10.5)]


def test_extending_session_preserves_earlier_weeks(rig):
    sessions = rig(LowBatterySessions)
    sessions.deliver(
        [
            make_reading(-1, -25, "9"),
            *(make_reading(day, 24 * day, "11") for day in range(20)),
        ]
    )
    assert sessions.deliver([make_reading(20, 480, "10")]) == [
        ("W1", None, timestamp_at(-25), timestamp_at(-25), 1, 9.0),
        ("W1", None, timestamp_at(0), timestamp_at(480), 21, 10.0),
    ]


def test_backdated_coding_does_not_overwrite_newer_status(rig):
    def make_coding(coding_id, coded_at, status):
        return {
            "coding_id": coding_id,
            "apinumber": API,
            "choke_status_date": coded_at,
            "choke_status_type": status,
        }

    status = rig(WellStatus)
    current_rows = status.deliver([make_coding(1, timestamp_at(5), "Down - Weather")])
    assert current_rows == [
        (API, 1, timestamp_at(5), "Down - Weather", None, True, False)
    ]
    assert (
        status.deliver(
            [
                make_coding(2, timestamp_at(4), "Producing"),
                make_coding(3, None, "Producing"),
            ]
        )
        == current_rows
    )


def test_late_change_does_not_requeue_closed_order(rig):
    def make_change(change_id, hours, status):
        order = {"work_order_id": 7, "apinumber": API}
        return order | {
            "change_id": change_id,
            "changed_at": timestamp_at(hours),
            "work_order_status": status,
        }

    queue = rig(WorkQueue)
    assert queue.deliver([make_change(1, 1, "In Progress")]) == [
        (7, "W1", None, 5, None, None, timestamp_at(1))
    ]
    assert queue.deliver([make_change(2, 3, "Closed")]) == []
    assert queue.deliver([make_change(3, 2, "In Progress")]) == []


def test_restatement_retracts_previous_load_from_totals(rig):
    totals = rig(DefermentTotals)
    original_load = (1, "W1", DAY, 30.0, timestamp_at(26))
    assert totals.deliver([original_load, (2, "W9", DAY, 5.0, timestamp_at(26))]) == [
        (DAY, 2, 35.0, 1, 70.0)
    ]
    assert totals.deliver([(3, "W1", DAY, nan, timestamp_at(50)), original_load]) == [
        (DAY, 1, 5.0, 0, 0.0)
    ]


def test_late_forecast_retracts_escalation(rig):
    def make_forecast(forecast_id, issued_hour, hours_until_flood):
        return {
            "forecast_id": forecast_id,
            "api": API + "0100",
            "issued_at": timestamp_at(issued_hour),
            "hours_until_flood": hours_until_flood,
        }

    escalations = rig(FloodEscalations)
    assert escalations.deliver(
        [
            make_forecast(1, 0, 80.0),
            make_forecast(2, 48, 30.0),
            make_forecast(3, 97, 30.0),
        ]
    ) == [
        (API, timestamp_at(0), 80.0, 4, None),
        (API, timestamp_at(48), 30.0, 2, 4),
        (API, timestamp_at(97), 30.0, 2, None),
    ]
    assert escalations.deliver([make_forecast(4, 0, 24.0)]) == [
        (API, timestamp_at(0), 24.0, 2, None),
        (API, timestamp_at(97), 30.0, 2, None),
    ]
