"""DuckDB SQL stating what the trip reports return, used to test them.

Each constant runs over the ride-log table registered as the view
``trip_records``.  ``TRIP_BASE`` parses the start time the same way the
Spark code does (whole-text shape, then a calendar-checked parse) and fills
the purpose and place columns.  Means are computed on whole units with
integer arithmetic so the half-up rounding is exact in both engines.
"""

TRIP_BASE = r"""
WITH t AS (
  SELECT *,
    CASE WHEN regexp_full_match(DATA_INICIO, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(DATA_INICIO, '%m-%d-%Y %H:%M') END AS ts_start,
    CASE WHEN regexp_full_match(DATA_FIM, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(DATA_FIM, '%m-%d-%Y %H:%M') END AS ts_end,
    CASE WHEN PROPOSITO IS NULL OR lower(PROPOSITO) IN ('unknown location', 'unk', 'n/a')
         THEN 'não_registrado' ELSE PROPOSITO END AS purpose_filled,
    CASE WHEN LOCAL_INICIO IS NULL OR lower(LOCAL_INICIO) IN ('unknown location', 'unk', 'n/a')
         THEN 'não_registrado' ELSE LOCAL_INICIO END AS pickup_filled,
    CASE WHEN LOCAL_FIM IS NULL OR lower(LOCAL_FIM) IN ('unknown location', 'unk', 'n/a')
         THEN 'não_registrado' ELSE LOCAL_FIM END AS dropoff_filled,
    CAST(DISTANCIA AS DECIMAL(28,10)) AS dist
  FROM trip_records
), r AS (SELECT *, CAST(ts_start AS DATE) AS DT_REFE FROM t)
"""

GOLD_BODY = r"""
, agg AS (
  SELECT DT_REFE,
    count(*) AS n_all,
    count_if(coalesce(lower(CATEGORIA) = 'negocio', false)) AS n_neg,
    count_if(coalesce(lower(CATEGORIA) = 'pessoal', false)) AS n_pess,
    max(dist) AS d_max, min(dist) AS d_min, sum(dist) AS d_sum, count(dist) AS d_n,
    count_if(coalesce(lower(purpose_filled) = 'reunião', false)) AS n_reuni,
    count_if(coalesce(lower(purpose_filled) <> 'reunião', false)) AS n_nao
  FROM r GROUP BY DT_REFE
), units AS (
  SELECT *, CAST(abs(d_sum) * 10000000000 AS HUGEINT) AS u,
         CAST(d_n AS HUGEINT) * 1000000000 AS step FROM agg
), gold AS (
  SELECT DT_REFE,
    CAST(n_all AS BIGINT) AS QT_CORR,
    CAST(n_neg AS BIGINT) AS QT_CORR_NEG,
    CAST(n_pess AS BIGINT) AS QT_CORR_PESS,
    CAST(round(d_max, 1) AS DOUBLE) AS VL_MAX_DIST,
    CAST(round(d_min, 1) AS DOUBLE) AS VL_MIN_DIST,
    CASE WHEN d_n > 0 THEN
      CAST((u // step + CASE WHEN 2 * (u - (u // step) * step) >= step THEN 1 ELSE 0 END)
           * sign(d_sum) AS DOUBLE) / 10 END AS VL_AVG_DIST,
    CAST(n_reuni AS BIGINT) AS QT_CORR_REUNI,
    CAST(n_nao AS BIGINT) AS QT_CORR_NAO_REUNI
  FROM units
)
"""

DAILY_SUMMARY_SQL = TRIP_BASE + GOLD_BODY + "SELECT * FROM gold"

MONTHLY_BODY = r"""
, monthly AS (
  SELECT CAST(date_trunc('month', DT_REFE) AS DATE) AS mes,
    CAST(sum(QT_CORR) AS BIGINT) AS QT_CORR,
    CAST(sum(QT_CORR_REUNI) AS BIGINT) AS QT_CORR_REUNI,
    CAST(sum(QT_CORR_NAO_REUNI) AS BIGINT) AS QT_CORR_NAO_REUNI,
    CAST(sum(QT_CORR_NEG) AS BIGINT) AS QT_CORR_NEG,
    CAST(sum(QT_CORR_PESS) AS BIGINT) AS QT_CORR_PESS,
    CAST(sum(CAST(VL_AVG_DIST AS DECIMAL(20,1))) AS DOUBLE) / count(VL_AVG_DIST) AS VL_AVG_DIST,
    max(VL_MAX_DIST) AS VL_MAX_DIST,
    min(VL_MIN_DIST) AS VL_MIN_DIST
  FROM gold WHERE DT_REFE IS NOT NULL GROUP BY 1
)
"""

GOLD_MONTHLY_REPORT_SQL = TRIP_BASE + GOLD_BODY + MONTHLY_BODY + "SELECT * FROM monthly ORDER BY mes"
MONTHLY_TRIPS_SQL = TRIP_BASE + GOLD_BODY + MONTHLY_BODY + "SELECT mes, QT_CORR FROM monthly ORDER BY mes"
MONTHLY_PURPOSE_SQL = (
    TRIP_BASE + GOLD_BODY + MONTHLY_BODY
    + "SELECT mes, QT_CORR_REUNI, QT_CORR_NAO_REUNI FROM monthly ORDER BY mes"
)
MONTHLY_CATEGORY_SQL = (
    TRIP_BASE + GOLD_BODY + MONTHLY_BODY
    + "SELECT mes, QT_CORR_NEG, QT_CORR_PESS FROM monthly ORDER BY mes"
)
MONTHLY_DISTANCE_SQL = (
    TRIP_BASE + GOLD_BODY + MONTHLY_BODY
    + "SELECT mes, VL_AVG_DIST, VL_MAX_DIST, VL_MIN_DIST FROM monthly ORDER BY mes"
)
MONTH_KEY_SQL = (
    TRIP_BASE + GOLD_BODY
    + "SELECT DT_REFE, CAST(date_trunc('month', DT_REFE) AS DATE) AS mes FROM gold"
)
DAY_LOOKUP_SQL = TRIP_BASE + GOLD_BODY + "SELECT * FROM gold WHERE DT_REFE = DATE '2024-03-15'"

REFERENCE_DATE_SQL = TRIP_BASE + "SELECT file_name, line_no, loaded_at, DATA_INICIO, DT_REFE FROM r"

CAST_COLUMNS_SQL = (
    TRIP_BASE
    + "SELECT file_name, line_no, loaded_at, ts_start AS DATA_INICIO, ts_end AS DATA_FIM FROM r"
)

FILL_MISSING_SQL = (
    TRIP_BASE
    + "SELECT file_name, line_no, loaded_at, purpose_filled AS PROPOSITO, "
    "pickup_filled AS LOCAL_INICIO, dropoff_filled AS LOCAL_FIM FROM r"
)

LAYER_ROWS_SQL = (
    TRIP_BASE
    + "SELECT file_name, line_no, loaded_at, DATA_INICIO, DATA_FIM, CATEGORIA, LOCAL_INICIO, "
    "LOCAL_FIM, PROPOSITO, DISTANCIA, DT_REFE FROM r"
)

NULL_ROWS_SQL = r"""
SELECT c AS column_name, file_name, line_no, loaded_at FROM (
  SELECT 'DATA_INICIO' AS c, file_name, line_no, loaded_at FROM trip_records WHERE DATA_INICIO IS NULL
  UNION ALL SELECT 'DATA_FIM', file_name, line_no, loaded_at FROM trip_records WHERE DATA_FIM IS NULL
  UNION ALL SELECT 'LOCAL_INICIO', file_name, line_no, loaded_at FROM trip_records WHERE LOCAL_INICIO IS NULL
  UNION ALL SELECT 'LOCAL_FIM', file_name, line_no, loaded_at FROM trip_records WHERE LOCAL_FIM IS NULL
  UNION ALL SELECT 'PROPOSITO', file_name, line_no, loaded_at FROM trip_records WHERE PROPOSITO IS NULL
)
"""

INVALID_MEASURE_ROWS_SQL = r"""
SELECT file_name, line_no, loaded_at, DISTANCIA FROM trip_records
WHERE DISTANCIA IS NULL OR DISTANCIA <= 0
"""

TABLE_PROFILE_SQL = r"""
SELECT CAST(p.position AS INTEGER) AS position, p.column_name, p.data_type,
       (SELECT CAST(count(*) AS BIGINT) FROM trip_records) AS row_count
FROM (VALUES (1, 'file_name', 'string'), (2, 'line_no', 'bigint'), (3, 'loaded_at', 'timestamp'),
             (4, 'DATA_INICIO', 'string'), (5, 'DATA_FIM', 'string'), (6, 'CATEGORIA', 'string'),
             (7, 'LOCAL_INICIO', 'string'), (8, 'LOCAL_FIM', 'string'), (9, 'PROPOSITO', 'string'),
             (10, 'DISTANCIA', 'double')) AS p(position, column_name, data_type)
ORDER BY position
"""

_PROFILED_LONG = r"""
WITH longv AS (
  SELECT 'CATEGORIA' AS column_name, CATEGORIA AS value FROM trip_records
  UNION ALL SELECT 'LOCAL_INICIO', LOCAL_INICIO FROM trip_records
  UNION ALL SELECT 'LOCAL_FIM', LOCAL_FIM FROM trip_records
  UNION ALL SELECT 'PROPOSITO', PROPOSITO FROM trip_records
), counts AS (
  SELECT column_name, value, CAST(count(*) AS BIGINT) AS trips FROM longv GROUP BY ALL
)
"""

VALUE_COUNTS_SQL = _PROFILED_LONG + "SELECT column_name, value, trips FROM counts"

TOP_VALUES_SQL = _PROFILED_LONG + r"""
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name
                               ORDER BY trips DESC, value ASC NULLS LAST) AS rank
  FROM counts) WHERE rank <= 20
"""

SOURCE_PROFILE_REPORT_SQL = r"""
WITH longv AS (
  SELECT 'DATA_INICIO' AS column_name, 'string' AS data_type, DATA_INICIO AS value, DISTANCIA FROM trip_records
  UNION ALL SELECT 'DATA_FIM', 'string', DATA_FIM, DISTANCIA FROM trip_records
  UNION ALL SELECT 'CATEGORIA', 'string', CATEGORIA, DISTANCIA FROM trip_records
  UNION ALL SELECT 'LOCAL_INICIO', 'string', LOCAL_INICIO, DISTANCIA FROM trip_records
  UNION ALL SELECT 'LOCAL_FIM', 'string', LOCAL_FIM, DISTANCIA FROM trip_records
  UNION ALL SELECT 'PROPOSITO', 'string', PROPOSITO, DISTANCIA FROM trip_records
  UNION ALL SELECT 'DISTANCIA', 'double', CAST(DISTANCIA AS VARCHAR), DISTANCIA FROM trip_records
)
SELECT column_name, data_type, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) - count(value) AS BIGINT) AS null_count,
  CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
  CASE WHEN column_name = 'DISTANCIA'
       THEN CAST(count_if(coalesce(DISTANCIA IS NULL OR DISTANCIA <= 0, false)) AS BIGINT) END AS invalid_measure
FROM longv GROUP BY column_name, data_type
"""

DUPLICATE_ROW_REPORT_SQL = r"""
WITH per_row AS (
  SELECT file_name, line_no, loaded_at, DATA_INICIO, DATA_FIM, CATEGORIA, LOCAL_INICIO, LOCAL_FIM,
         PROPOSITO, DISTANCIA, count(*) AS n
  FROM trip_records GROUP BY ALL
), per_line AS (
  SELECT file_name, line_no, sum(n) AS rows, count(*) AS distinct_rows,
    count(DISTINCT (DATA_INICIO, DATA_FIM, CATEGORIA, LOCAL_INICIO, LOCAL_FIM, PROPOSITO, DISTANCIA)) AS contents
  FROM per_row GROUP BY ALL
), deliveries AS (
  SELECT file_name, count(DISTINCT loaded_at) AS deliveries FROM trip_records GROUP BY ALL
)
SELECT d.file_name, CAST(d.deliveries AS BIGINT) AS deliveries, CAST(sum(rows) AS BIGINT) AS rows,
  CAST(sum(distinct_rows) AS BIGINT) AS distinct_rows,
  CAST(sum(rows) - sum(distinct_rows) AS BIGINT) AS repeat_rows,
  CAST(count_if(coalesce(contents > 1, false)) AS BIGINT) AS changed_lines
FROM deliveries d JOIN per_line l USING (file_name) GROUP BY d.file_name, d.deliveries
"""

LATEST_DELIVERY_DEDUP_SQL = r"""
SELECT DISTINCT file_name, line_no, loaded_at, DATA_INICIO, DATA_FIM, CATEGORIA, LOCAL_INICIO,
       LOCAL_FIM, PROPOSITO, DISTANCIA
FROM trip_records
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY file_name, line_no)
"""

LATE_ROW_REPORT_SQL = TRIP_BASE + r"""
SELECT CAST(loaded_at AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DT_REFE) AS BIGINT) AS dated_rows,
  CAST(count_if(coalesce(DT_REFE < CAST(loaded_at AS DATE) - INTERVAL 2 DAY, false)) AS BIGINT) AS late_rows,
  CAST(max(CAST(loaded_at AS DATE) - DT_REFE) AS INTEGER) AS max_days_late
FROM r GROUP BY 1
"""

UNPARSABLE_TIME_REPORT_SQL = TRIP_BASE + r"""
SELECT file_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count_if(coalesce(DATA_INICIO IS NULL, false)) AS BIGINT) AS start_missing,
  CAST(count_if(coalesce(DATA_INICIO IS NOT NULL AND ts_start IS NULL, false)) AS BIGINT) AS start_unparsable,
  CAST(count_if(coalesce(DATA_FIM IS NULL, false)) AS BIGINT) AS end_missing,
  CAST(count_if(coalesce(DATA_FIM IS NOT NULL AND ts_end IS NULL, false)) AS BIGINT) AS end_unparsable,
  CAST(count_if(coalesce(ts_end < ts_start, false)) AS BIGINT) AS end_before_start
FROM r GROUP BY file_name
"""

TRIP_DURATION_SQL = TRIP_BASE + r"""
SELECT file_name, line_no, loaded_at,
  CAST(date_diff('minute', ts_start, ts_end) AS BIGINT) AS duration_minutes,
  date_diff('minute', ts_start, ts_end) < 0 AS end_before_start
FROM r
"""

HOUR_WEEKDAY_COUNTS_SQL = TRIP_BASE + r"""
SELECT CAST(isodow(ts_start) AS INTEGER) AS weekday, CAST(hour(ts_start) AS INTEGER) AS hour,
  CAST(count(*) AS BIGINT) AS trips,
  CAST(count_if(coalesce(lower(CATEGORIA) = 'negocio', false)) AS BIGINT) AS business_trips
FROM r WHERE ts_start IS NOT NULL GROUP BY 1, 2
"""

ROUTE_COUNTS_SQL = TRIP_BASE + r"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, LOCAL_INICIO, LOCAL_FIM) AS INTEGER) AS rank,
  LOCAL_INICIO, LOCAL_FIM, trips, total_km FROM (
  SELECT pickup_filled AS LOCAL_INICIO, dropoff_filled AS LOCAL_FIM,
    CAST(count(*) AS BIGINT) AS trips, CAST(sum(dist) AS DOUBLE) AS total_km
  FROM r GROUP BY 1, 2)
QUALIFY rank <= 100
"""

PLACE_DAILY_COUNTS_SQL = TRIP_BASE + r"""
SELECT DT_REFE, pickup_filled AS LOCAL_INICIO, CAST(count(*) AS BIGINT) AS trips,
  CAST(sum(dist) AS DOUBLE) AS total_km
FROM r GROUP BY 1, 2
"""

PREVIEW_SQL = TRIP_BASE + GOLD_BODY + "SELECT * FROM gold ORDER BY DT_REFE ASC NULLS FIRST LIMIT 3"

LAYER_RECONCILIATION_SQL = TRIP_BASE + r"""
SELECT DT_REFE, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS silver_rows,
  CAST(count(*) AS BIGINT) AS gold_trips, true AS matched
FROM r GROUP BY DT_REFE
"""

# Latest delivery of each file line (exact repeats collapse), then the trip rules.
_LATEST_BASE = TRIP_BASE.replace(
    "FROM trip_records",
    "FROM (SELECT DISTINCT * FROM trip_records "
    "QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY file_name, line_no))",
)

TRIP_INCREMENTAL_INGEST_SQL = _LATEST_BASE + GOLD_BODY + "SELECT * FROM gold"

SILVER_MERGE_UPSERT_SQL = _LATEST_BASE + r"""
SELECT file_name, line_no, loaded_at, ts_start AS DATA_INICIO, ts_end AS DATA_FIM, CATEGORIA,
  pickup_filled AS LOCAL_INICIO, dropoff_filled AS LOCAL_FIM, purpose_filled AS PROPOSITO,
  DISTANCIA, DT_REFE
FROM r
"""

MILEAGE_REPORT_SQL = _LATEST_BASE + r"""
, d AS (
  SELECT CAST(date_trunc('month', DT_REFE) AS DATE) AS month,
    CASE WHEN lower(CATEGORIA) IN ('negocio', 'pessoal') THEN lower(CATEGORIA) ELSE 'outra' END AS category,
    lower(purpose_filled) AS purpose, CASE WHEN dist > 0 THEN dist END AS km
  FROM r WHERE DT_REFE IS NOT NULL
)
SELECT CAST(3 - bit_count(grouping_id(month, category, purpose)) AS INTEGER) AS level, month, category, purpose,
  CAST(count(*) AS BIGINT) AS trips, CAST(count(*) - count(km) AS BIGINT) AS invalid_trips,
  CAST(coalesce(sum(km), 0) AS DOUBLE) AS total_km
FROM d GROUP BY ROLLUP (month, category, purpose)
"""

TRIP_HISTORY_JOB_SQL = r"""
WITH seen AS (SELECT DISTINCT * FROM trip_records), marked AS (
  SELECT *, row_number() OVER line = 1 OR
    (DATA_INICIO, DATA_FIM, CATEGORIA, LOCAL_INICIO, LOCAL_FIM, PROPOSITO, DISTANCIA) IS DISTINCT FROM
    (lag(DATA_INICIO) OVER line, lag(DATA_FIM) OVER line, lag(CATEGORIA) OVER line, lag(LOCAL_INICIO) OVER line,
     lag(LOCAL_FIM) OVER line, lag(PROPOSITO) OVER line, lag(DISTANCIA) OVER line) AS changed
  FROM seen WINDOW line AS (PARTITION BY file_name, line_no ORDER BY loaded_at)
)
SELECT file_name, line_no, CAST(row_number() OVER line AS INTEGER) AS version, loaded_at AS valid_from,
  lead(loaded_at) OVER line AS valid_to,
  DATA_INICIO, DATA_FIM, CATEGORIA, LOCAL_INICIO, LOCAL_FIM, PROPOSITO, DISTANCIA
FROM marked WHERE changed WINDOW line AS (PARTITION BY file_name, line_no ORDER BY loaded_at)
"""

PLACE_DIMENSION_JOB_SQL = TRIP_BASE + r"""
, ends AS (
  SELECT LOCAL_INICIO AS spelling, 1 AS pickup, DT_REFE FROM r UNION ALL SELECT LOCAL_FIM, 0, DT_REFE FROM r
), named AS (
  SELECT trim(regexp_replace(lower(nfc_normalize(spelling)), '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')) AS place, spelling,
    count(*) AS n, sum(pickup) AS pickups, min(DT_REFE) AS first_date, max(DT_REFE) AS last_date
  FROM ends WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT place, first(spelling ORDER BY n DESC, spelling) AS name, CAST(count(*) AS BIGINT) AS spellings,
  CAST(sum(pickups) AS BIGINT) AS pickups, CAST(sum(n) - sum(pickups) AS BIGINT) AS dropoffs,
  min(first_date) AS first_date, max(last_date) AS last_date
FROM named WHERE place NOT IN ('', 'unknown location', 'unk', 'n/a') GROUP BY place
"""
