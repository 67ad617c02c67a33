"""Tests for reading CSV exports. The malformed records are synthetic."""

import random
from datetime import datetime

import pytest
from comeback.schema import EXPORT_LINE
from comeback.sources.quarantine import ExportStore
from tests.compare import rows_of
from tests.shops import make_dataframe, write_tables

PARSING_CASES = {
    "bigint": {
        "12.0": 12,
        "+0012": 12,
        "-0.00": 0,
        "0" * 60 + "7." + "0" * 60: 7,
        "9007199254740993.0": 2**53 + 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "12.5", "1e3", " 1", "1\n", "１", "-", "."]
        ),
    },
    "int": {"2147483647": 2**31 - 1, "2147483648": None},
    "double": {
        "-1.50": -1.5,
        **dict.fromkeys(
            ["1e3", "Infinity", "nan", "1.0d", "12,50", "0x1p3", "9" * 400]
        ),
    },
    "timestamp_ntz": {
        "2012-02-29 23:59:59": datetime(2012, 2, 29, 23, 59, 59),
        "2013-03-10 02:30:00": datetime(2013, 3, 10, 2, 30),
        **dict.fromkeys(
            ["2013-02-29 00:00:00", "2013-07-03 24:00:00", "2013-07-03 23:59:60"]
        ),
        **dict.fromkeys(
            ["0000-01-01 00:00:00", "2013-7-3 01:02:03", "2013-07-03T01:02:03"]
        ),
    },
}


def evaluate(spark, texts, expression):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(rows_of(df.selectExpr("text", expression)))


def make_export_rows(*files):
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, raw_lines in enumerate(files)
        for line_no, text in enumerate(raw_lines)
    ]


def test_quarantine_replay_recovers_parsable_records_and_is_idempotent(spark, tmp_path):
    raw_timestamps = [
        "2013/07/03 10:00:00",
        "2013/02/30 10:00:00",
        "2013-07-04 10:00:00",
        "torn,off",
    ]
    store = ExportStore(spark, str(tmp_path))
    store.load(
        make_dataframe(
            spark,
            make_export_rows(*[["order_pay_time", *raw_timestamps]] * 2),
            EXPORT_LINE,
        )
    )
    for _ in range(2):
        store.replay("file_id = 1", "yyyy/MM/dd HH:mm:ss")
        accepted, quarantined = (
            sorted(rows_of(table.read().select("file_id", "line_no")))
            for table in (store.lines, store.quarantine)
        )
        assert accepted == [(0, 3), (1, 1), (1, 3)]
        assert quarantined == [(0, 1), (0, 2), (0, 4), (1, 2), (1, 4)]
    recovered_df = store.recovery_report().filter("recovered").select("order_pay_time")
    assert rows_of(recovered_df) == [(datetime(2013, 7, 3, 10),)]
