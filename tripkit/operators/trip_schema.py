"""Column names of the ride log, its layers and its gold summary."""

from __future__ import annotations

from pyspark.sql import types as T

START = "DATA_INICIO"
END = "DATA_FIM"
CATEGORY = "CATEGORIA"
PICKUP = "LOCAL_INICIO"
DROPOFF = "LOCAL_FIM"
PURPOSE = "PROPOSITO"
DISTANCE = "DISTANCIA"
REF_DATE = "DT_REFE"

SOURCE_COLUMNS = (START, END, CATEGORY, PICKUP, DROPOFF, PURPOSE, DISTANCE)
FILLED_COLUMNS = (PURPOSE, PICKUP, DROPOFF)
LINE_KEY = ("file_name", "line_no")

# Business values compared with the lower-cased text (accents and spaces matter).
BUSINESS = "negocio"
PERSONAL = "pessoal"
MEETING = "reunião"

GOLD_COLUMNS = (
    REF_DATE, "QT_CORR", "QT_CORR_NEG", "QT_CORR_PESS", "VL_MAX_DIST",
    "VL_MIN_DIST", "VL_AVG_DIST", "QT_CORR_REUNI", "QT_CORR_NAO_REUNI",
)

SOURCE_SCHEMA = T.StructType([
    T.StructField(START, T.StringType()),
    T.StructField(END, T.StringType()),
    T.StructField(CATEGORY, T.StringType()),
    T.StructField(PICKUP, T.StringType()),
    T.StructField(DROPOFF, T.StringType()),
    T.StructField(PURPOSE, T.StringType()),
    T.StructField(DISTANCE, T.DoubleType()),
])

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
    + SOURCE_SCHEMA.fields
)

RAW_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField(REF_DATE, T.DateType())])

SILVER_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.TimestampType()) if f.name in (START, END) else f
        for f in RAW_SCHEMA.fields
    ]
)

GOLD_SCHEMA = T.StructType(
    [T.StructField(REF_DATE, T.DateType())]
    + [
        T.StructField(c, T.DoubleType() if c.startswith("VL_") else T.LongType())
        for c in GOLD_COLUMNS[1:]
    ]
)
