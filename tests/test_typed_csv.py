"""Types found for the columns of any headed CSV file, and line numbers without moving lines."""

import math

import pytest

from tripkit.sources import headed_csv

# Made-up values: each column is named after the type that all its values fit.
COLUMNS = {
    "int": ["1", "-7", "", "0012"], "bigint": ["1", "3000000000", "", ""], "double": ["1", "2.5e3", "NaN", "-Infinity"],
    "date": ["2024-02-29", "", "", "2023-01-01"], "timestamp": ["2024-02-29 01:02:03.000004", "", "", ""],
    "boolean": ["true", "", "false", ""], "text": ["1", "2", "3", "x"], "day": ["2023-02-29", "", "", ""],
    "spaced": ["1", " 2", "", ""], "empty": ["", "", "", ""], "huge": ["9" * 30, "", "", ""],
}
TYPES = dict(zip(COLUMNS, ["int", "bigint", "double", "date", "timestamp", "boolean", "string", "string", "string", "string", "double"]))


def write(folder, name, rows, sep="|"):
    (folder / name).write_text("\n".join(sep.join(r) for r in rows), encoding="utf-8")


def test_columns_get_their_narrowest_type(spark, tmp_path):
    write(tmp_path, "all.csv", [COLUMNS, *zip(*COLUMNS.values())])
    write(tmp_path, "twice.csv", [["a", "A", "b"], ["1", "x", "2.5"], ["2"], ["3", "y", "1", "beyond"]])
    write(tmp_path, "header.csv", [["only", "names"]])
    tables = headed_csv.read_typed_csv(spark, str(tmp_path), "|")
    assert dict(tables["all.csv"].dtypes) == TYPES
    rows = {r.int: r for r in tables["all.csv"].collect()}
    first, last = rows[1], rows[12]
    assert (first.int, first.bigint, first.day, first.huge) == (1, 1, "2023-02-29", 1e30) and (last.int, last.double) == (12, -math.inf)
    assert tables["twice.csv"].dtypes == [("a_0", "int"), ("A_1", "string"), ("b", "double")]
    assert sorted(map(tuple, tables["twice.csv"].collect())) == [(1, "x", 2.5), (2, None, None), (3, "y", 1.0)]
    assert tables["header.csv"].dtypes == [("only", "string"), ("names", "string")] and tables["header.csv"].count() == 0
    with pytest.raises(FileNotFoundError):
        headed_csv.read_typed_csv(spark, str(tmp_path), "|", "*.txt")


def test_stored_tables_are_described_as_read_back(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    write(source, "all.csv", [COLUMNS, *zip(*COLUMNS.values())], ";")
    rows = {r.column: r for r in headed_csv.typed_csv_job(spark, str(source), str(tmp_path / "out")).collect()}
    assert {c: r.data_type for c, r in rows.items()} == TYPES
    assert all(r.rows == 4 and r.filled == sum(v != "" for v in COLUMNS[c]) for c, r in rows.items())
    assert (rows["int"].min_number, rows["int"].max_number) == (-7, 12)
    assert (rows["double"].min_number, rows["double"].max_number) == (-math.inf, 2500) and rows["text"].max_number is None
