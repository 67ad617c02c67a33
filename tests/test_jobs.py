"""Tests for the end-to-end jobs, run through their entry points and the CLI."""

import json
import logging
from datetime import date
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from comeback import cli
from comeback.features import names
from comeback.incremental.features import CustomerFeatureStore
from comeback.plans.stages import StageStore, fingerprint_input
from comeback.streaming.aggregates import RepurchaseLabels
from tests.compare import rows_of
from tests.shops import (
    make_arrow_table,
    make_repurchase_lines,
    make_purchase,
    write_tables,
)


def modification_times(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_incomplete_stage_is_rerun_and_outputs_are_isolated_by_config(spark, tmp_path):
    def write_then_interrupt(output_dir):
        spark.range(99).write.parquet(output_dir)
        raise KeyboardInterrupt

    def count_stage_rows(depth, num_rows):
        stages = StageStore(spark, str(tmp_path), {"depth": depth})
        return stages.table("numbers", lambda: spark.range(num_rows)).count()

    with pytest.raises(KeyboardInterrupt):
        StageStore(spark, str(tmp_path), {"depth": 4}).run(
            "numbers", write_then_interrupt
        )
    assert [count_stage_rows(4, 1), count_stage_rows(4, 2), count_stage_rows(6, 3)] == [
        1,
        1,
        3,
    ]


def test_fingerprint_detects_input_changes(spark, tmp_path):
    (tmp_path / "orders.csv").write_text("order_id\n1\n")
    original_fingerprint = fingerprint_input(spark, str(tmp_path))
    assert fingerprint_input(spark, str(tmp_path)) == original_fingerprint
    (tmp_path / "orders.csv").write_text("order_id\n1\n2\n")
    assert fingerprint_input(spark, str(tmp_path)) != original_fingerprint


def test_ingest_command_reports_accepted_and_rejected_counts(spark, tmp_path, capsys):
    # The last record is intentionally malformed.
    (tmp_path / "orders.csv").write_text("customer_id\n1\n2\nguest\n")
    cli.main(["ingest", f"{tmp_path}/orders.csv", f"{tmp_path}/out/"])
    assert json.loads(capsys.readouterr().out) == {"accepted": 2, "rejected": 1}


def test_merge_command_refreshes_features(spark, tmp_path):
    change = make_purchase(
        2, 5, order_detail_id=1, change_id=1, changed_at="2014-02-01"
    )
    original = make_purchase(1, 5, order_detail_id=1)
    data_dir = write_tables(
        tmp_path, order_lines=[original], order_line_changes=[change]
    )
    init_args = ["--first-version", f"{data_dir}/order_lines.parquet"]
    cli.main(
        [
            "merge",
            f"{data_dir}/order_line_changes.parquet",
            f"{data_dir}/out",
            *init_args,
        ]
    )
    features = CustomerFeatureStore(
        spark, f"{data_dir}/out/customer_features"
    ).table.read()
    assert rows_of(features.select("customer_id", "freq_goods")) == [(2, 5)]


def test_stream_command_processes_available_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    rows = [make_purchase(1, 5, "2013-01-01"), make_purchase(1, 5, "2013-02-01")]
    pq.write_table(make_arrow_table(rows), tmp_path / "in/monday.parquet")
    options = ["--job", "labels", "--train-cutoff", "2013-02-01"]
    cli.main(["stream", f"{tmp_path}/in", f"{tmp_path}/out", *options])
    assert rows_of(
        RepurchaseLabels(spark, f"{tmp_path}/out").result().select("label")
    ) == [(1,)]
