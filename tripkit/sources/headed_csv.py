"""CSV files of any columns: each file's own header names its fields, and their contents give their types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.sources.delivered_csv import file_splits, number_lines, open_lines, split_fields

DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: Types from narrow to wide, with what a text must look like; it must also convert.
TYPES = {
    "int": "^-?[0-9]+$",
    "bigint": "^-?[0-9]+$",
    "double": f"{DECIMAL}|^(NaN|-?Infinity)$",
    "date": "^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}$",
    "boolean": "^(true|false)$",
}


def _rows(lines: DataFrame, splits: DataFrame, sep: str) -> DataFrame:
    """(file_name, header, value) for every data row, with fields as text; an empty field is null."""
    rows = number_lines(lines, splits).where("line_no > 1 and (line <> '' or size(header) = 1)")
    value = F.transform(split_fields(F.col("line"), sep), lambda field: F.nullif(field, F.lit("")))
    return rows.select("file_name", "header", value.alias("value"))


def _fields(rows: DataFrame) -> DataFrame:
    return rows.select(
        "file_name", F.get("value", F.lit(0)).alias("row_id"),
        F.posexplode(F.arrays_zip(F.col("header").alias("column"), "value")).alias("position", "field"),
    ).select("file_name", "row_id", "position", "field.column", "field.value")


def read_headed_csv(spark: SparkSession, folder: str, sep: str = ";", glob: str = "*.csv") -> DataFrame:
    """(file_name, row_id, position, column, value) for every field of every matching file in ``folder``.

    One line is one row.  ``row_id`` is the text of the row's first field, ``position`` counts columns
    from 0, and an empty field is null.  A row with fewer fields than its header has nulls for the rest;
    one with more has fields without a column name.  Blank lines are skipped, unless the file has a single
    column, where they are nulls.  Rows stay where they are read.  Fails clearly when no file matches.
    """
    lines = open_lines(spark, folder, glob)
    return _fields(_rows(lines, file_splits(lines, sep), sep))


def _converted(text: Column, data_type: str) -> Column:
    """``text`` as ``data_type``, null where it isn't written like one."""
    return text if data_type == "string" else F.when(text.rlike(TYPES[data_type]), text.try_cast(data_type))


def column_types(fields: DataFrame) -> DataFrame:
    """(file_name, position, column, data_type) of ``fields``, as ``read_headed_csv`` gives them.

    The type is the first of TYPES that all values of a column in a file fit,
    else string, as for columns without values.  Fields beyond the header
    have no column and no type.
    """
    found = fields.where("column is not null").groupBy("file_name", "position", "column").agg(
        *[F.every(F.col("value").isNull() | _converted(F.col("value"), t).isNotNull()).alias(t) for t in TYPES],
        F.count("value").alias("_filled"),
    )
    narrowest = F.coalesce(*[F.when(F.col(t) & (F.col("_filled") > 0), t) for t in TYPES], F.lit("string"))
    return found.select("file_name", "position", "column", narrowest.alias("data_type"))


def read_typed_csv(spark: SparkSession, folder: str, sep: str = ";", glob: str = "*.csv") -> dict[str, DataFrame]:
    """A table for each matching file in ``folder`` by file name, with the columns of its header in their narrowest types.

    All contents decide on the types, in one pass over all files: a column of
    numbers with one text in it is text.  Columns that a header names twice
    get their position behind the name.  Fields beyond the header are left
    out.  Fails clearly when no file matches.
    """
    lines = open_lines(spark, folder, glob)
    splits = file_splits(lines, sep)
    headers = splits.where("block = 0").select("file_name", "header").collect()  # a row for each file
    found = column_types(_fields(_rows(lines, splits, sep))).collect()  # and for each column
    types = {(r.file_name, r.position): r.data_type for r in found}
    tables = {}
    for file, header in sorted(headers):
        own = open_lines(spark, f"{folder.rstrip('/')}/{file}", glob)
        lower = [c.lower() for c in header]
        tables[file] = _rows(own, file_splits(own, sep), sep).select(*[
            _converted(F.get("value", F.lit(i)), types.get((file, i), "string"))
            .alias(c if lower.count(c.lower()) == 1 else f"{c}_{i}") for i, c in enumerate(header)
        ])
    return tables


def describe_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """For each column of ``tables`` its type, rows, values that aren't null, and a number's smallest and largest value but NaN."""
    described = []
    for source, df in tables.items():
        def measures(position: int, column: str, data_type: str) -> Column:
            value = F.col(f"`{column}`")
            number = value.cast("double") if data_type in ("int", "bigint", "double") else F.lit(None).cast("double")
            number = F.when(~F.isnan(number), number)
            return F.struct(
                F.lit(position).alias("position"), F.lit(column).alias("column"), F.lit(data_type).alias("data_type"),
                F.count("*").alias("rows"), F.count(value).alias("filled"), F.min(number).alias("min_number"), F.max(number).alias("max_number"),
            )

        columns = [measures(i, c, t) for i, (c, t) in enumerate(df.dtypes)]
        described.append(df.agg(F.array(*columns).alias("c")).select(F.lit(source).alias("source"), F.inline("c")))
    return reduce(DataFrame.union, described)


def typed_csv_job(spark: SparkSession, folder: str, target: str, sep: str = ";") -> DataFrame:
    """Store each CSV file in ``folder`` as a typed table below ``target``, and describe the columns of all as read back."""
    tables = {}
    for file, df in read_typed_csv(spark, folder, sep).items():
        name = file.rsplit(".", 1)[0]
        df.write.parquet(f"{target.rstrip('/')}/{name}")
        tables[name] = spark.read.parquet(f"{target.rstrip('/')}/{name}")
    return describe_tables(tables)
