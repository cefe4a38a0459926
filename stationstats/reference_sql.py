"""Reference SQL for the queries, written for DuckDB over the stored tables.

Each constant restates one query in plain SQL, independently of the Spark
code, over views named ``obs_lines``, ``prior_summaries`` and ``batch_log``.
Tests run both and compare. Queries whose result is an estimate (sketches,
clustering) have no constant here; their tests use a brute-force check
instead. Java-style number text is rebuilt from DuckDB's shortest digits.

The shared part classifies each distinct file line with the same rules as
:mod:`stationstats.functions.parsing`, in DuckDB's own functions.
"""

# Java's Double.parseDouble syntax (RE2 flavour, matched against the whole token).
_JAVA_DOUBLE = (
    r"[\x00-\x20]*[+-]?(NaN|Infinity"
    r"|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"
    r")[\x00-\x20]*"
)

CLASSIFIED_LINES_CTE = rf"""
file_lines AS (
    SELECT source_file, line_no, min(line) AS line
    FROM obs_lines
    GROUP BY source_file, line_no
),
split_lines AS (
    SELECT source_file, line_no, line, string_split(line, ',') AS f
    FROM file_lines
),
tested AS (
    SELECT source_file, line_no, line,
           f[1] AS station, f[2] AS date_text, f[3] AS element_raw,
           regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS token,
           coalesce(f[6], '') AS qflag,
           regexp_matches(line, '^([^,]*,){{3}},*[^,]') AS four,
           regexp_full_match(coalesce(f[4], ''), '{_JAVA_DOUBLE}') AS is_number,
           regexp_matches(coalesce(f[2], ''), '^([0-9]{{4}}|[+-][0-9]{{3}})') AS dated
    FROM split_lines
),
valued AS (
    SELECT *,
           CASE WHEN NOT four THEN 'missing_field'
                WHEN NOT is_number THEN 'bad_value'
                WHEN NOT dated THEN 'bad_date' END AS reason,
           CASE WHEN is_number THEN
                CASE WHEN regexp_full_match(token, '[+-]?NaN') THEN CAST('NaN' AS DOUBLE)
                     WHEN token IN ('Infinity', '+Infinity') THEN CAST('Infinity' AS DOUBLE)
                     WHEN token = '-Infinity' THEN CAST('-Infinity' AS DOUBLE)
                     WHEN regexp_matches(token, '^[+-]?0[xX]') THEN
                          (CASE WHEN starts_with(token, '-') THEN -1.0 ELSE 1.0 END)
                          * CAST(TRY_CAST('0x' || coalesce(nullif(
                                regexp_extract(token, '0[xX]([0-9a-fA-F]*)', 1)
                                || regexp_extract(token, '\.([0-9a-fA-F]*)', 1), ''), '0') AS HUGEINT) AS DOUBLE)
                          * pow(2.0, TRY_CAST(regexp_extract(token, '[pP]([+-]?[0-9]+)', 1) AS INTEGER)
                                     - 4 * length(regexp_extract(token, '\.([0-9a-fA-F]*)', 1)))
                     ELSE TRY_CAST(regexp_replace(token, '[fFdD]$', '') AS DOUBLE) END
           END AS parsed
    FROM tested
),
classified AS (
    SELECT source_file, line_no, line, reason,
           CASE WHEN reason IS NOT NULL THEN 'malformed'
                WHEN upper(element_raw) NOT IN ('TMAX', 'TMIN') THEN 'other_element'
                WHEN parsed = -9999 THEN 'missing'
                ELSE 'kept' END AS class,
           CASE WHEN reason IS NULL THEN station END AS station_id,
           CASE WHEN reason IS NULL THEN CAST(substr(date_text, 1, 4) AS INTEGER) END AS year,
           CASE WHEN reason IS NULL THEN upper(element_raw) END AS element,
           CASE WHEN reason IS NULL THEN parsed END AS value,
           CASE WHEN reason IS NULL THEN date_text END AS date_text,
           CASE WHEN reason IS NULL THEN element_raw END AS element_raw,
           CASE WHEN reason IS NULL THEN qflag END AS qflag
    FROM valued
),
parsed_lines AS (
    SELECT * FROM classified WHERE class <> 'malformed'
),
readings AS (
    SELECT * FROM classified WHERE class = 'kept'
),
station_year AS (
    SELECT station_id, year,
           avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
           avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax
    FROM readings
    GROUP BY station_id, year
),
station AS (
    SELECT station_id,
           avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
           avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax
    FROM readings
    GROUP BY station_id
)"""

_W = "WITH " + CLASSIFIED_LINES_CTE + "\n"


LINE_CLASSES_SQL = _W + """
SELECT source_file, line_no, line, class, reason, station_id, year, element, value
FROM classified"""

MALFORMED_RECORDS_SQL = _W + """
SELECT source_file, line_no, line, reason FROM classified WHERE class = 'malformed'"""

PARSE_OBSERVATIONS_SQL = _W + """
SELECT source_file, line_no, station_id, year, element, value FROM parsed_lines"""

FILTER_ELEMENTS_SQL = _W + """
SELECT source_file, line_no, station_id, year, element, value
FROM parsed_lines WHERE element IN ('TMAX', 'TMIN')"""

DROP_MISSING_SQL = _W + """
SELECT source_file, line_no, station_id, year, element, value
FROM parsed_lines WHERE NOT (value = -9999)"""

TEMPERATURE_READINGS_SQL = _W + """
SELECT source_file, line_no, station_id, year, element, value FROM readings"""

STATION_MEANS_SQL = _W + "SELECT station_id, mean_tmin, mean_tmax FROM station"

STATION_YEAR_MEANS_SQL = _W + "SELECT station_id, year, mean_tmin, mean_tmax FROM station_year"

STATION_TIME_SERIES_SQL = _W + """
SELECT station_id,
       list({'year': year, 'mean_tmin': mean_tmin, 'mean_tmax': mean_tmax} ORDER BY year) AS series
FROM station_year GROUP BY station_id"""

_SUMMARY_AGGS = """
       coalesce(sum(value) FILTER (WHERE element = 'TMIN'), 0.0) AS tmin_sum,
       count(value) FILTER (WHERE element = 'TMIN') AS tmin_count,
       coalesce(sum(value) FILTER (WHERE element = 'TMAX'), 0.0) AS tmax_sum,
       count(value) FILTER (WHERE element = 'TMAX') AS tmax_count"""

SUMMARIZE_STATION_SQL = _W + f"""
SELECT station_id,{_SUMMARY_AGGS}
FROM readings GROUP BY station_id"""

SUMMARIZE_STATION_YEAR_SQL = _W + f"""
SELECT station_id, year,{_SUMMARY_AGGS}
FROM readings GROUP BY station_id, year"""

SUMMARIZE_BY_FILE_SQL = _W + f"""
SELECT source_file, station_id,{_SUMMARY_AGGS}
FROM readings GROUP BY source_file, station_id"""

MERGE_SUMMARIES_SQL = """
SELECT station_id, year,
       sum(tmin_sum) AS tmin_sum, CAST(sum(tmin_count) AS BIGINT) AS tmin_count,
       sum(tmax_sum) AS tmax_sum, CAST(sum(tmax_count) AS BIGINT) AS tmax_count,
       CASE WHEN sum(tmin_count) > 0 THEN sum(tmin_sum) / sum(tmin_count) END AS mean_tmin,
       CASE WHEN sum(tmax_count) > 0 THEN sum(tmax_sum) / sum(tmax_count) END AS mean_tmax
FROM prior_summaries
GROUP BY station_id, year"""

_MEAN_AGGS = """
       avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
       avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax"""

MEANS_ROLLUP_SQL = _W + f"""
SELECT 'station_year' AS level, station_id, year,{_MEAN_AGGS}, count(*) AS readings
FROM readings GROUP BY station_id, year
UNION ALL
SELECT 'station' AS level, station_id, CAST(NULL AS INTEGER) AS year,{_MEAN_AGGS}, count(*) AS readings
FROM readings GROUP BY station_id
UNION ALL
SELECT 'all' AS level, CAST(NULL AS VARCHAR) AS station_id, CAST(NULL AS INTEGER) AS year,{_MEAN_AGGS},
       count(*) AS readings
FROM readings"""

COUNTRY_MEANS_SQL = _W + f"""
SELECT substr(station_id, 1, 2) AS country,{_MEAN_AGGS}, count(DISTINCT station_id) AS stations
FROM readings GROUP BY 1"""

DECADE_MEANS_SQL = _W + f"""
SELECT station_id, CAST(floor(year / 10.0) * 10 AS INTEGER) AS decade,{_MEAN_AGGS}
FROM readings GROUP BY 1, 2"""

STATION_MONTH_MEANS_SQL = _W + f"""
SELECT station_id, CAST(substr(date_text, 5, 2) AS INTEGER) AS month,{_MEAN_AGGS},
       count(*) AS readings
FROM readings
WHERE regexp_full_match(substr(date_text, 5, 2), '0[1-9]|1[0-2]')
GROUP BY 1, 2"""

YEAR_MEANS_SQL = _W + f"""
SELECT year,{_MEAN_AGGS}, count(DISTINCT station_id) AS stations
FROM readings GROUP BY year"""

DIURNAL_RANGE_SQL = _W + """
SELECT station_id, year, mean_tmax - mean_tmin AS dtr
FROM station_year WHERE mean_tmin IS NOT NULL AND mean_tmax IS NOT NULL"""

STATION_YEAR_EXTREMES_SQL = _W + """
SELECT station_id, year,
       min(value) FILTER (WHERE element = 'TMIN' AND NOT isnan(value)) AS lowest_tmin,
       max(value) FILTER (WHERE element = 'TMAX' AND NOT isnan(value)) AS highest_tmax
FROM readings GROUP BY station_id, year"""

FLAGGED_EXCLUDED_MEANS_SQL = _W + """
SELECT station_id,
       avg(value) FILTER (WHERE element = 'TMIN' AND qflag = '') AS mean_tmin,
       avg(value) FILTER (WHERE element = 'TMAX' AND qflag = '') AS mean_tmax,
       count(*) FILTER (WHERE qflag <> '') AS flagged
FROM readings GROUP BY station_id"""

STATIONS_MISSING_SIDE_SQL = _W + """
SELECT station_id, CASE WHEN mean_tmin IS NULL THEN 'TMIN' ELSE 'TMAX' END AS missing
FROM station WHERE (mean_tmin IS NULL) <> (mean_tmax IS NULL)"""

ONE_SIDED_YEARS_SQL = _W + """
SELECT station_id, year, CASE WHEN mean_tmin IS NULL THEN 'TMIN' ELSE 'TMAX' END AS missing
FROM station_year WHERE (mean_tmin IS NULL) <> (mean_tmax IS NULL)"""

STATION_YEAR_COVERAGE_SQL = _W + """
SELECT station_id, min(year) AS first_year, max(year) AS last_year, count(*) AS years,
       count(mean_tmin) AS tmin_years, count(mean_tmax) AS tmax_years,
       CAST(max(year) - min(year) + 1 - count(*) AS BIGINT) AS gap_years
FROM station_year GROUP BY station_id"""

SERIES_GAPS_SQL = _W + """,
spans AS (
    SELECT station_id, min(year) AS first_year, max(year) AS last_year FROM station_year GROUP BY 1
),
all_years AS (
    SELECT station_id, unnest(range(first_year + 1, last_year)) AS year FROM spans
)
SELECT a.station_id, list(a.year ORDER BY a.year) AS missing_years
FROM all_years a ANTI JOIN station_year s ON a.station_id = s.station_id AND a.year = s.year
GROUP BY a.station_id"""

WARMEST_STATIONS_TOP10_SQL = _W + """
SELECT CAST(row_number() OVER (ORDER BY mean_tmax DESC, station_id) AS INTEGER) AS rank,
       station_id, mean_tmax
FROM station WHERE isfinite(mean_tmax)
ORDER BY mean_tmax DESC, station_id LIMIT 10"""

_FINITE_YEARS = """,
finite_years AS (
    SELECT station_id, year, mean_tmax FROM station_year WHERE isfinite(mean_tmax)
)
"""

STATION_YEAR_RANK_SQL = _W + _FINITE_YEARS + """
SELECT station_id, year, mean_tmax,
       CAST(rank() OVER (PARTITION BY station_id ORDER BY mean_tmax DESC) AS INTEGER) AS rank
FROM finite_years"""

YEAR_OVER_YEAR_CHANGE_SQL = _W + _FINITE_YEARS + """
SELECT station_id, year,
       lag(year) OVER (PARTITION BY station_id ORDER BY year) AS prev_year,
       mean_tmax - lag(mean_tmax) OVER (PARTITION BY station_id ORDER BY year) AS change
FROM finite_years"""

MOVING_AVERAGE_TMAX_SQL = _W + _FINITE_YEARS + """
SELECT station_id, year,
       CAST(count(*) OVER w AS INTEGER) AS years_used,
       avg(mean_tmax) OVER w AS avg_tmax
FROM finite_years
WINDOW w AS (PARTITION BY station_id ORDER BY year RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)"""

TMAX_TREND_SQL = _W + _FINITE_YEARS + """
SELECT station_id, count(*) AS years,
       regr_slope(mean_tmax, year) AS slope, regr_intercept(mean_tmax, year) AS intercept
FROM finite_years GROUP BY station_id HAVING count(*) >= 10"""

TMAX_ANOMALIES_SQL = _W + _FINITE_YEARS + """
SELECT station_id, year,
       avg(mean_tmax) OVER (PARTITION BY station_id) AS normal,
       mean_tmax - avg(mean_tmax) OVER (PARTITION BY station_id) AS anomaly
FROM finite_years"""

MEAN_TMAX_HISTOGRAM_SQL = _W + """
SELECT CAST(floor(mean_tmax / 10) * 10 AS BIGINT) AS bin_low, count(*) AS stations
FROM station WHERE isfinite(mean_tmax) GROUP BY 1"""

STATION_MEDIAN_TMAX_SQL = _W + """
SELECT station_id, count(*) AS readings, median(value) AS median_tmax
FROM readings WHERE element = 'TMAX' AND NOT isnan(value)
GROUP BY station_id"""

TEMPERATURE_OUTLIERS_SQL = _W + """,
fin AS (SELECT * FROM readings WHERE isfinite(value)),
stats AS (
    SELECT station_id, element, avg(value) AS m, stddev_pop(value) AS s
    FROM fin GROUP BY station_id, element
    HAVING count(*) >= 10 AND stddev_pop(value) > 0
)
SELECT f.source_file, f.line_no, f.station_id, f.element, f.value, (f.value - s.m) / s.s AS z
FROM fin f JOIN stats s USING (station_id, element)
WHERE abs(f.value - s.m) > 5 * s.s"""

ANNUAL_RECORDS_SQL = _W + """,
fin AS (SELECT * FROM readings WHERE isfinite(value)),
best AS (
    SELECT year,
           max(value) FILTER (WHERE element = 'TMAX') AS highest_tmax,
           min(value) FILTER (WHERE element = 'TMIN') AS lowest_tmin
    FROM fin GROUP BY year
)
SELECT b.year, b.highest_tmax,
       coalesce(list(DISTINCT f.station_id ORDER BY f.station_id)
                FILTER (WHERE f.element = 'TMAX' AND f.value = b.highest_tmax), []) AS tmax_stations,
       b.lowest_tmin,
       coalesce(list(DISTINCT f.station_id ORDER BY f.station_id)
                FILTER (WHERE f.element = 'TMIN' AND f.value = b.lowest_tmin), []) AS tmin_stations
FROM best b JOIN fin f USING (year)
GROUP BY b.year, b.highest_tmax, b.lowest_tmin"""

RECORD_COUNTS_SQL = _W + """
SELECT count(*) AS n_lines,
       count(*) FILTER (WHERE class = 'malformed') AS n_malformed,
       count(*) FILTER (WHERE class = 'other_element') AS n_other_element,
       count(*) FILTER (WHERE class = 'missing') AS n_missing,
       count(*) FILTER (WHERE class = 'kept') AS n_kept,
       count(DISTINCT station_id) FILTER (WHERE class = 'kept') AS n_stations,
       count(DISTINCT (station_id, year)) FILTER (WHERE class = 'kept') AS n_station_years
FROM classified"""

MALFORMED_BY_REASON_SQL = _W + """
SELECT reason, count(*) AS lines, count(DISTINCT source_file) AS files
FROM classified WHERE class = 'malformed' GROUP BY reason"""

FILE_QUALITY_REPORT_SQL = _W + """
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE class = 'malformed') AS malformed,
       count(*) FILTER (WHERE class = 'other_element') AS other_element,
       count(*) FILTER (WHERE class = 'missing') AS missing,
       count(*) FILTER (WHERE class = 'kept') AS kept,
       count(DISTINCT station_id) FILTER (WHERE class = 'kept') AS stations
FROM classified GROUP BY source_file"""

ELEMENT_CENSUS_SQL = _W + """
SELECT element_raw AS element, upper(element_raw) AS element_upper, count(*) AS lines,
       count(*) FILTER (WHERE value = -9999) AS missing,
       upper(element_raw) IN ('TMAX', 'TMIN') AS temperature
FROM parsed_lines GROUP BY element_raw"""

YEAR_ELEMENT_COUNTS_SQL = _W + """
SELECT year, element, count(*) AS lines, count(*) FILTER (WHERE value = -9999) AS missing
FROM parsed_lines GROUP BY year, element"""

STATION_READING_COUNTS_SQL = _W + """
SELECT station_id, count(*) AS lines,
       count(*) FILTER (WHERE class = 'other_element') AS other_element,
       count(*) FILTER (WHERE class = 'missing') AS missing,
       count(*) FILTER (WHERE class = 'kept') AS kept,
       CASE WHEN count(*) FILTER (WHERE class IN ('missing', 'kept')) > 0
            THEN count(*) FILTER (WHERE class = 'missing')
                 / count(*) FILTER (WHERE class IN ('missing', 'kept')) END AS missing_share
FROM parsed_lines GROUP BY station_id"""

QUALITY_FLAG_CENSUS_SQL = _W + """
SELECT element, qflag, count(*) AS readings FROM readings GROUP BY element, qflag"""

DUPLICATE_READINGS_SQL = _W + """
SELECT station_id, date_text AS date, element, count(*) AS copies,
       count(DISTINCT value) AS distinct_values
FROM readings GROUP BY station_id, date_text, element HAVING count(*) > 1"""

CASE_COLLIDING_STATION_IDS_SQL = _W + r""",
folded AS (
    SELECT upper(regexp_replace(station_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS folded_id,
           station_id
    FROM readings
)
SELECT folded_id, list(DISTINCT station_id ORDER BY station_id) AS variants, count(*) AS readings
FROM folded GROUP BY folded_id HAVING count(DISTINCT station_id) >= 2"""

MIN_ABOVE_MAX_DAYS_SQL = _W + """,
days AS (
    SELECT station_id, date_text AS date,
           max(value) FILTER (WHERE element = 'TMIN') AS max_tmin,
           min(value) FILTER (WHERE element = 'TMAX') AS min_tmax
    FROM readings WHERE NOT isnan(value) GROUP BY station_id, date_text
)
SELECT * FROM days WHERE max_tmin > min_tmax"""

DEDUPE_DELIVERIES_SQL = """
SELECT source_file, line_no, min(line) AS line, min(received_at) AS received_at
FROM obs_lines GROUP BY source_file, line_no"""

DELIVERY_AUDIT_SQL = """
SELECT source_file, count(DISTINCT received_at) AS deliveries,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) AS rows, count(DISTINCT line_no) AS lines,
       count(*) - count(DISTINCT (line_no, received_at)) AS exact_repeats
FROM obs_lines GROUP BY source_file"""

LATE_READINGS_SQL = _W + """,
entered AS (SELECT source_file, min(received_at) AS entered FROM obs_lines GROUP BY 1),
file_max AS (SELECT source_file, max(year) AS max_year FROM readings GROUP BY 1),
per_file AS (
    SELECT e.source_file,
           (SELECT max(m.max_year) FROM entered e2 JOIN file_max m USING (source_file)
            WHERE e2.entered < e.entered) AS newest_year
    FROM entered e
)
SELECT r.source_file, r.line_no, r.station_id, r.year, p.newest_year,
       CAST(p.newest_year - r.year AS INTEGER) AS lag
FROM readings r JOIN per_file p USING (source_file)
WHERE r.year < p.newest_year"""

_BATCHES = """
WITH committed AS (
    SELECT DISTINCT batch_id FROM batch_log WHERE status = 'committed'
),
covered AS (
    SELECT DISTINCT unnest(source_files) AS source_file
    FROM batch_log WHERE status = 'started' AND batch_id IN (SELECT batch_id FROM committed)
),
committed_rows AS (
    SELECT DISTINCT * FROM prior_summaries WHERE batch_id IN (SELECT batch_id FROM committed)
),
compact AS (
    SELECT station_id, year,
           sum(tmin_sum) AS tmin_sum, CAST(sum(tmin_count) AS BIGINT) AS tmin_count,
           sum(tmax_sum) AS tmax_sum, CAST(sum(tmax_count) AS BIGINT) AS tmax_count,
           count(DISTINCT batch_id) AS n_batches
    FROM committed_rows GROUP BY station_id, year
)"""

COMPACT_SUMMARY_STORE_SQL = _BATCHES + "\nSELECT * FROM compact"

UNCOMMITTED_BATCHES_SQL = _BATCHES + """,
ids AS (SELECT batch_id FROM batch_log UNION SELECT batch_id FROM prior_summaries),
started AS (
    SELECT batch_id, sum(coalesce(len(source_files), 0)) AS files
    FROM (SELECT DISTINCT batch_id, status, source_files FROM batch_log WHERE status = 'started')
    GROUP BY batch_id
),
stored AS (SELECT batch_id, count(*) AS summary_rows FROM prior_summaries GROUP BY batch_id)
SELECT i.batch_id,
       CASE WHEN s.batch_id IS NOT NULL THEN 'started' ELSE 'unlogged' END AS state,
       coalesce(r.summary_rows, 0) AS summary_rows,
       CAST(coalesce(s.files, 0) AS BIGINT) AS files
FROM ids i LEFT JOIN started s USING (batch_id) LEFT JOIN stored r USING (batch_id)
WHERE i.batch_id NOT IN (SELECT batch_id FROM committed)"""

PENDING_FILES_SQL = _BATCHES + """
SELECT source_file, min(received_at) AS first_received_at,
       count(DISTINCT received_at) AS deliveries, count(DISTINCT line_no) AS lines
FROM obs_lines
WHERE source_file NOT IN (SELECT source_file FROM covered)
GROUP BY source_file"""

_UPSERT = _BATCHES.replace("WITH committed AS", "committed AS") + ",\n" + CLASSIFIED_LINES_CTE.replace(
    "FROM obs_lines", "FROM obs_lines WHERE source_file NOT IN (SELECT source_file FROM covered)"
) + f""",
fresh AS (
    SELECT station_id, year,{_SUMMARY_AGGS}
    FROM readings GROUP BY station_id, year
),
merged AS (
    SELECT station_id, year,
           sum(tmin_sum) AS tmin_sum, CAST(sum(tmin_count) AS BIGINT) AS tmin_count,
           sum(tmax_sum) AS tmax_sum, CAST(sum(tmax_count) AS BIGINT) AS tmax_count
    FROM (
        SELECT station_id, year, tmin_sum, tmin_count, tmax_sum, tmax_count FROM compact
        UNION ALL
        SELECT station_id, year, tmin_sum, tmin_count, tmax_sum, tmax_count FROM fresh
    ) GROUP BY station_id, year
),
store AS (
    SELECT *,
           CASE WHEN tmin_count > 0 THEN tmin_sum / tmin_count END AS mean_tmin,
           CASE WHEN tmax_count > 0 THEN tmax_sum / tmax_count END AS mean_tmax
    FROM merged
)"""

UPSERT_STATION_YEAR_STORE_SQL = "WITH " + _UPSERT + "\nSELECT * FROM store"

STORE_STATION_MEANS_SQL = "WITH " + _UPSERT + """
SELECT station_id,
       CASE WHEN sum(tmin_count) > 0 THEN sum(tmin_sum) / sum(tmin_count) END AS mean_tmin,
       CASE WHEN sum(tmax_count) > 0 THEN sum(tmax_sum) / sum(tmax_count) END AS mean_tmax
FROM store GROUP BY station_id"""

INCREMENTAL_TIME_SERIES_SQL = "WITH " + _UPSERT + """
SELECT station_id,
       list({'year': year, 'mean_tmin': mean_tmin, 'mean_tmax': mean_tmax} ORDER BY year) AS series
FROM store GROUP BY station_id"""


def _java_text_ctes(source: str, keys: str) -> str:
    """CTEs turning ``v`` of ``source`` (with key columns ``keys`` and ``side``)
    into ``txt``, Java's shortest text of a double, from DuckDB's shortest
    digits; the last CTE is ``texts``."""
    return f""",
t_digits AS (
    SELECT {keys}, side, v,
           split_part(CAST(abs(v) AS VARCHAR), 'e', 1) AS mant,
           CASE WHEN contains(CAST(abs(v) AS VARCHAR), 'e')
                THEN CAST(split_part(CAST(abs(v) AS VARCHAR), 'e', 2) AS INTEGER) ELSE 0 END AS e10
    FROM {source}
    WHERE v IS NOT NULL AND NOT isnan(v) AND isfinite(v) AND v <> 0
),
t_parts AS (
    SELECT *, split_part(mant, '.', 1) AS ip, split_part(mant, '.', 2) AS fp FROM t_digits
),
t_sig AS (
    SELECT *,
           rtrim(ltrim(ip || fp, '0'), '0') AS d,
           length(ip) - 1 - (length(ip || fp) - length(ltrim(ip || fp, '0'))) + e10 AS e
    FROM t_parts
),
t_text AS (
    SELECT {keys}, side,
           CASE WHEN v < 0 THEN '-' ELSE '' END ||
           CASE WHEN e >= 7 OR e < -3
                THEN substr(d, 1, 1) || '.' || CASE WHEN length(d) > 1 THEN substr(d, 2) ELSE '0' END
                     || 'E' || CAST(e AS VARCHAR)
                WHEN e >= 0
                THEN rpad(substr(d, 1, e + 1), CAST(e + 1 AS INTEGER), '0') || '.' ||
                     CASE WHEN length(d) > e + 1 THEN substr(d, e + 2) ELSE '0' END
                ELSE '0.' || repeat('0', CAST(-e - 1 AS INTEGER)) || d END AS txt
    FROM t_sig
),
texts AS (
    SELECT s.{keys.replace(', ', ', s.')}, s.side,
           coalesce(t.txt,
                    CASE WHEN s.v IS NULL THEN 'NULL'
                         WHEN isnan(s.v) THEN 'NaN'
                         WHEN s.v = CAST('Infinity' AS DOUBLE) THEN 'Infinity'
                         WHEN s.v = CAST('-Infinity' AS DOUBLE) THEN '-Infinity'
                         ELSE CAST(s.v AS VARCHAR) END) AS txt
    FROM {source} s LEFT JOIN t_text t USING ({keys}, side)
)"""


_STATION_SIDES = """,
station_sides AS (
    SELECT station_id, 'min' AS side, mean_tmin AS v FROM station
    UNION ALL
    SELECT station_id, 'max' AS side, mean_tmax AS v FROM station
)"""

FORMAT_MEANS_SQL = _W + _STATION_SIDES + _java_text_ctes("station_sides", "station_id") + """
SELECT station_id,
       station_id || ', ' || max(txt) FILTER (WHERE side = 'min')
                  || ', ' || max(txt) FILTER (WHERE side = 'max') AS line
FROM texts GROUP BY station_id"""

_YEAR_SIDES = """,
year_sides AS (
    SELECT station_id, year, 'min' AS side, mean_tmin AS v FROM station_year
    UNION ALL
    SELECT station_id, year, 'max' AS side, mean_tmax AS v FROM station_year
)"""

FORMAT_TIME_SERIES_SQL = _W + _YEAR_SIDES + _java_text_ctes("year_sides", "station_id, year") + """,
entries AS (
    SELECT station_id, year,
           '(' || CAST(year AS VARCHAR) || ', ' || max(txt) FILTER (WHERE side = 'min')
               || ', ' || max(txt) FILTER (WHERE side = 'max') || ')' AS entry
    FROM texts GROUP BY station_id, year
)
SELECT station_id, station_id || ', [' || string_agg(entry, ', ' ORDER BY year) || ']' AS line
FROM entries GROUP BY station_id"""

STATION_MEANS_REPORT_SQL = FORMAT_MEANS_SQL
STATION_TIME_SERIES_REPORT_SQL = FORMAT_TIME_SERIES_SQL

# The ingest job's observation table holds every line that is not malformed.
INGEST_OBSERVATIONS_SQL = PARSE_OBSERVATIONS_SQL

_LANDED_OBSERVATIONS = """,
first_landed AS (
    SELECT source_file, line_no, min(received_at) AS received_at FROM obs_lines GROUP BY source_file, line_no
)"""

DAILY_STATION_TABLE_SQL = _W + _LANDED_OBSERVATIONS + """,
dated AS (
    SELECT station_id, element, value, received_at, source_file, line_no,
           CASE WHEN regexp_full_match(date_text, '[0-9]{8}') THEN TRY_CAST(
                substr(date_text, 1, 4) || '-' || substr(date_text, 5, 2) || '-' || substr(date_text, 7, 2) AS DATE) END AS date
    FROM parsed_lines JOIN first_landed USING (source_file, line_no)
    WHERE NOT (value = -9999) AND element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD')
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_id, date, element ORDER BY received_at DESC, source_file DESC, line_no DESC) AS place
    FROM dated WHERE date IS NOT NULL
)
SELECT station_id, date,
       max(value) FILTER (WHERE element = 'TMAX') AS tmax,
       max(value) FILTER (WHERE element = 'TMIN') AS tmin,
       max(value) FILTER (WHERE element = 'PRCP') AS prcp,
       max(value) FILTER (WHERE element = 'SNOW') AS snow,
       max(value) FILTER (WHERE element = 'SNWD') AS snwd
FROM ranked WHERE place = 1 GROUP BY station_id, date"""

SCREEN_TEMPERATURE_READINGS_SQL = _W + """,
unflagged AS (
    SELECT * FROM readings WHERE qflag = '' AND NOT isnan(value) AND value >= -900 AND value <= 600
),
agreed AS (
    SELECT station_id, date_text, element FROM unflagged
    GROUP BY station_id, date_text, element HAVING count(DISTINCT value) = 1
),
consistent AS (
    SELECT u.* FROM unflagged u JOIN agreed USING (station_id, date_text, element)
),
inverted AS (
    SELECT station_id, date_text FROM consistent GROUP BY station_id, date_text
    HAVING max(value) FILTER (WHERE element = 'TMIN') > min(value) FILTER (WHERE element = 'TMAX')
),
upright AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, date_text, element ORDER BY source_file, line_no) AS place
    FROM consistent ANTI JOIN inverted USING (station_id, date_text)
),
verdicts AS (
    SELECT r.source_file, r.line_no, r.station_id, r.date_text AS date, r.element, r.value,
           CASE WHEN r.qflag <> '' THEN 'flagged'
                WHEN isnan(r.value) OR r.value < -900 OR r.value > 600 THEN 'impossible'
                WHEN c.line_no IS NULL THEN 'conflict'
                WHEN u.line_no IS NULL THEN 'inverted'
                WHEN u.place > 1 THEN 'repeat'
                ELSE 'accepted' END AS verdict
    FROM readings r
    LEFT JOIN consistent c ON c.source_file = r.source_file AND c.line_no = r.line_no
    LEFT JOIN upright u ON u.source_file = r.source_file AND u.line_no = r.line_no
)
SELECT * FROM verdicts"""

STATION_MEANS_HISTORY_SQL = _W + _LANDED_OBSERVATIONS + """,
landed AS (
    SELECT station_id, element, value, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS month
    FROM readings JOIN first_landed USING (source_file, line_no)
),
months AS (
    SELECT station_id, month, count(*) AS new_readings FROM landed GROUP BY station_id, month
)
SELECT m.station_id, m.month, m.new_readings, count(*) AS readings,
       avg(l.value) FILTER (WHERE l.element = 'TMIN') AS mean_tmin,
       avg(l.value) FILTER (WHERE l.element = 'TMAX') AS mean_tmax
FROM months m JOIN landed l ON l.station_id = m.station_id AND l.month <= m.month
GROUP BY m.station_id, m.month, m.new_readings"""

# Each file's text is put together and cut again at every kind of line end.
YEARLY_FOLDER_REPORTS_SQL = _W.replace("""file_lines AS (
    SELECT source_file, line_no, min(line) AS line
    FROM obs_lines
    GROUP BY source_file, line_no
)""", r"""stored_lines AS (
    SELECT source_file, line_no, min(line) AS line FROM obs_lines GROUP BY source_file, line_no
),
texts AS (
    SELECT source_file, string_agg(line || chr(10), '' ORDER BY line_no) AS text FROM stored_lines GROUP BY source_file
),
file_lines AS (
    SELECT source_file, 0 AS line_no, unnest(string_split_regex(text, '\r\n|\n|\r')) AS line FROM texts
)""") + r"""
SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS folder, station_id,
       avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
       avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax
FROM readings GROUP BY folder, station_id"""


MAINTAIN_SUMMARY_STORE_SQL = _BATCHES + """,
commits AS (
    SELECT batch_id, min(logged_at) AS committed_at FROM batch_log WHERE status = 'committed' GROUP BY batch_id
),
versions AS (
    SELECT row_number() OVER (ORDER BY committed_at, batch_id) AS version, batch_id, committed_at FROM commits
),
kept AS (
    SELECT * FROM versions
    WHERE epoch_us(committed_at) >= (SELECT epoch_us(max(committed_at)) FROM versions) - 60 * 86400000000
)
SELECT k.version, k.batch_id, k.committed_at,
       count(DISTINCT (r.station_id, r.year)) FILTER (WHERE r.station_id IS NOT NULL) AS station_years,
       coalesce(sum(r.tmin_sum), 0.0) AS tmin_sum, CAST(coalesce(sum(r.tmin_count), 0) AS BIGINT) AS tmin_count,
       coalesce(sum(r.tmax_sum), 0.0) AS tmax_sum, CAST(coalesce(sum(r.tmax_count), 0) AS BIGINT) AS tmax_count
FROM kept k JOIN versions v ON v.version <= k.version LEFT JOIN committed_rows r ON r.batch_id = v.batch_id
GROUP BY k.version, k.batch_id, k.committed_at"""

REPORT_CHANGES_SQL = "WITH " + _UPSERT + """,
old_report AS (
    SELECT station_id, true AS was,
           CASE WHEN sum(tmin_count) > 0 THEN sum(tmin_sum) / sum(tmin_count) END AS old_tmin,
           CASE WHEN sum(tmax_count) > 0 THEN sum(tmax_sum) / sum(tmax_count) END AS old_tmax
    FROM compact GROUP BY station_id
),
new_report AS (
    SELECT station_id, true AS is_new,
           CASE WHEN sum(tmin_count) > 0 THEN sum(tmin_sum) / sum(tmin_count) END AS new_tmin,
           CASE WHEN sum(tmax_count) > 0 THEN sum(tmax_sum) / sum(tmax_count) END AS new_tmax
    FROM store GROUP BY station_id
)
SELECT station_id, CASE WHEN was IS NULL THEN 'new' WHEN is_new IS NULL THEN 'gone' ELSE 'changed' END AS change,
       old_tmin, new_tmin, old_tmax, new_tmax
FROM old_report FULL JOIN new_report USING (station_id)
WHERE was IS NULL OR is_new IS NULL
   OR (old_tmin IS DISTINCT FROM new_tmin AND NOT coalesce(round(abs(old_tmin - new_tmin), 12) <= 0.000001, false))
   OR (old_tmax IS DISTINCT FROM new_tmax AND NOT coalesce(round(abs(old_tmax - new_tmax), 12) <= 0.000001, false))"""

UNIFY_STATION_IDS_SQL = _W + r""",
unified AS (
    SELECT *, translate(upper(regexp_replace(station_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                        'ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ', 'ABEZHIKMNOPTYX') AS unified_id
    FROM readings
)
SELECT unified_id, list_sort(list(DISTINCT station_id)) AS spellings, count(*) AS readings,
       avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
       avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax
FROM unified GROUP BY unified_id"""
