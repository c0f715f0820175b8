"""Line histories and CSV files of any columns, on small made-up rows."""

import datetime

import pytest

from tripkit.operators import trip_schema as ts
from tripkit.plans.registers import add_to_history
from tripkit.sources.headed_csv import read_headed_csv


def deliveries(spark, said):
    """Deliveries of line 2 of one file: (day, category)."""
    rows = [("a.csv", 2, datetime.datetime(2024, 1, day), None, None, text, None, None, None, 1.5) for day, text in said]
    return spark.createDataFrame(rows, ts.RECORD_SCHEMA)


def test_history_is_the_same_whatever_the_batches(spark, tmp_path):
    said = [(1, "A"), (2, "A"), (3, "B"), (3, "B"), (4, "A"), (5, None), (6, None)]
    whole = add_to_history(deliveries(spark, said), f"{tmp_path}/whole").collect()
    assert [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.CATEGORIA) for r in sorted(whole)] == [
        (1, 1, 3, "A"), (2, 3, 4, "B"), (3, 4, 5, "A"), (4, 5, None, None),
    ]
    for part in (said[:2], said[2:5], said[2:5], said[:6], said[5:]):  # some are added again, as after a stop
        stepwise = add_to_history(deliveries(spark, part), f"{tmp_path}/steps")
    assert sorted(stepwise.collect()) == sorted(whole)


def test_a_late_delivery_is_refused(spark, tmp_path):
    path = f"{tmp_path}/history"
    stored = add_to_history(deliveries(spark, [(1, "A"), (3, "A")]), path)
    with pytest.raises(ValueError, match="older"):
        add_to_history(deliveries(spark, [(2, "B")]), path)
    assert [r.CATEGORIA for r in stored.collect()] == ["A"]
    assert add_to_history(deliveries(spark, [(1, "A"), (4, "B")]), path).count() == 2


def test_headed_csv_takes_columns_from_each_file(spark, tmp_path):
    long = "x;" * 50_000
    (tmp_path / "a.csv").write_bytes(f'﻿id|note\r\n1| "a|""b" \r\n\r\n2|"{long}"\r\nid|note\r\n'.encode())
    (tmp_path / "b.csv").write_text("only\n7\n\n")
    (tmp_path / "c.txt").write_text("not|read\n")
    got = {(r.file_name, r.row_id, r.position, r.column, r.value) for r in read_headed_csv(spark, str(tmp_path), "|").collect()}
    assert got == {
        ("a.csv", "1", 0, "id", "1"), ("a.csv", "1", 1, "note", ' a|"b '), ("a.csv", "2", 0, "id", "2"),
        ("a.csv", "2", 1, "note", long), ("a.csv", "id", 0, "id", "id"), ("a.csv", "id", 1, "note", "note"),
        ("b.csv", "7", 0, "only", "7"), ("b.csv", None, 0, "only", None),
    }


def test_headed_csv_fails_without_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_headed_csv(spark, str(tmp_path))
