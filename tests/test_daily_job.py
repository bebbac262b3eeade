import json
import shutil
import uuid
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from wellqueue import cli
from wellqueue.alerts.inputs import RawTables
from wellqueue.alerts.rules import Rules
from wellqueue.alerts.runs import DEFAULT_RUN_TIME
from wellqueue.definitions import load_sql_definition
from wellqueue.incremental.production import ProductionStore
from wellqueue.sources.locations import CsvFiles, Files

YESTERDAY = DEFAULT_RUN_TIME - timedelta(days=1)
FLOODS_ONLY = Rules(families=("flood",))
EXAMPLES = Path(__file__).parent.parent / "examples"


class UnreachableSink(Files):
    def replace(self, rows):
        raise ConnectionError


def values(location, spark, column):
    return {value for (value,) in collect_sorted_rows(location.read(spark), column)}


def write_settings_file(output_dir, extract_dir, extra_toml=""):
    path = output_dir / "job.toml"
    targets_toml = f'[targets]\ndetail = {{ path = "{output_dir}/detail" }}\nfeed = {{ path = "{output_dir}/feed", format = "csv" }}'
    path.write_text(f'extract = "{extract_dir}"\n{targets_toml}\n{extra_toml}')
    return str(path)


def test_cli_runs_configured_daily_job(spark, awkward, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    rules_toml = '[rules]\nfamilies = ["flood"]\nrouting = []\n[rules.flood]\nbands = [{ below = inf, level = 7 }]'
    settings_path = write_settings_file(tmp_path, awkward, rules_toml)
    cli.main(
        [
            "daily",
            settings_path,
            "--run-time",
            "2024-01-31T06:00",
            "--site-manager",
            "on_duty",
        ]
    )
    report = json.loads(capsys.readouterr().out)
    assert report == {
        "run_time": "2024-01-31 06:00:00",
        "resumed": False,
        "skipped_families": {},
    }
    feed_df = CsvFiles(f"{tmp_path}/feed").read(spark)
    actual = set(
        collect_sorted_rows(feed_df, "PriorityLevel", "Grouper", "Person_assigned")
    )
    assert actual == {("7", None, "on_duty"), (None, None, "on_duty")}


def test_cli_merges_only_new_batches(spark, awkward, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    for expected in (2, 0):
        cli.main(
            [
                "merge",
                write_settings_file(tmp_path, awkward),
                "daily_gas",
                f"{tmp_path}/store",
                "--batches",
                "2",
            ]
        )
        assert json.loads(capsys.readouterr().out) == {"batches_merged": expected}
    stored_df = (
        ProductionStore(spark, f"{tmp_path}/store")
        .volumes.read()
        .select("corp_id", "production_date", "gas")
    )
    assert_same_rows(stored_df, run_sql(awkward, load_sql_definition("daily_volumes")))


def test_cli_imports_csv_with_custom_date_format(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    csv_lines = [
        "InspectionID,APINumber,InspectionDate,Inspector",
        "1,42,29.02.2024,x",
        "2,42,30.02.2024,x",
        "3,42,,x",
    ]
    (tmp_path / "export.csv").write_text("\n".join(csv_lines))
    source_toml = f'{{ path = "{tmp_path}/export.csv", format = "csv", date_format = "dd.MM.yyyy" }}'
    targets_toml = '[targets]\ndetail = { table = "detail" }\nfeed = { table = "feed" }'
    (tmp_path / "job.toml").write_text(
        f"[tables]\nsite_inspections = {source_toml}\n{targets_toml}"
    )
    cli.main(["import", f"{tmp_path}/job.toml", f"{tmp_path}/extract"])
    assert json.loads(capsys.readouterr().out) == {
        "table": "site_inspections",
        "accepted": 1,
        "quarantined": 2,
    }
    accepted_df = RawTables.in_folder(f"{tmp_path}/extract").table(
        spark, "site_inspections"
    )
    assert collect_sorted_rows(accepted_df) == [(1, "42", date(2024, 2, 29), "x")]
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/extract/quarantine/site_inspections.parquet"
    )
    assert collect_sorted_rows(quarantined_df, "inspection_id", "raw_date") == [
        (2, "30.02.2024"),
        (3, None),
    ]


def test_cli_reports_unreadable_source(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    with pytest.raises(SystemExit, match="wells.parquet"):
        cli.main(["daily", write_settings_file(tmp_path, tmp_path)])
