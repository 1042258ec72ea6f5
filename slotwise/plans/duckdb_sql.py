"""The jobs' results stated as DuckDB SQL, used to test the Spark plans.

Each constant is one query over the tables registered as views under their
own names (forecasts, observations, stations, published_hours). The SQL
states what a job returns in the most direct way, with no regard for
scale; the Spark plans are written for scale and must agree with it.
"""

from __future__ import annotations


def _trimmed(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def _instant(col: str) -> str:
    """ISO-8601 text with Z or a numeric offset as a naive UTC timestamp."""
    shape = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})"
    text = rf"regexp_replace(regexp_replace({col}, 'Z$', '+00:00'), '(\.\d{{1,6}})\d*', '\1')"
    formats = ("%Y-%m-%dT%H:%M:%S%z", "%Y-%m-%dT%H:%M:%S.%f%z", "%Y-%m-%dT%H:%M%z")
    # one format per call: the list form converts zones wrongly outside UTC sessions
    parsed = ", ".join(f"try_strptime({text}, '{f}')" for f in formats)
    return (
        f"(CASE WHEN regexp_full_match({col}, '{shape}') "
        f"AND try_cast(substr({col}, 1, 10) AS DATE) IS NOT NULL "
        f"AND try_cast(substr({col}, 12, 5) || ':00' AS TIME) IS NOT NULL "
        f"THEN coalesce({parsed}) AT TIME ZONE 'UTC' END)"
    )


def _direction(col: str) -> str:
    t = _trimmed(col)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]+') THEN try_cast({t} AS INTEGER) END)"


def _speed(col: str) -> str:
    t = _trimmed(col)
    plain = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{plain}') "
        f"THEN try_cast(printf('%.1f', {t}::FLOAT::DOUBLE) AS DECIMAL(3,1)) END)"
    )


def _layers(col: str) -> str:
    schema = """'[{"cover":"BIGINT","baseHeight":"BIGINT","type":"VARCHAR"}]'"""
    return (
        rf"(CASE WHEN regexp_matches({col}, '^\s*\[') AND json_valid({col}) "
        f"THEN try(from_json({col}, {schema})) END)"
    )


def _max_cover(layers: str) -> str:
    return f"list_max(list_transform({layers}, lambda l: l.cover))"


def _mean_base(layers: str) -> str:
    heights = f"list_filter(list_transform({layers}, lambda l: l.baseHeight), lambda h: h IS NOT NULL)"
    return f"(CASE WHEN len({heights}) > 0 THEN CAST(trunc(list_sum({heights})::DOUBLE / len({heights})) AS INTEGER) END)"


_HOUR = "strftime(slot, '%Y-%m-%d %H:%M:%S')"

# typed: every distinct record typed; records: the usable ones; cand: one
# row per (record, slot); won: the latest record per (station, slot).
def _base(source: str = "forecasts") -> str:
    return f"""
typed AS (
  SELECT seq, stationId,
         {_instant('issueTime')} AS issue_time,
         {_instant('forecastValidFrom')} AS valid_from,
         {_instant('forecastValidTo')} AS valid_to,
         {_direction('windDirection')} AS wind_direction,
         {_speed('windSpeed')} AS wind_speed,
         {_layers('cloudCoverage')} AS cloud_layers,
         type, receivedAt AT TIME ZONE 'UTC' AS receivedAt
  FROM (SELECT DISTINCT ON (seq) * FROM {source})
),
records AS (
  SELECT * FROM typed
  WHERE valid_from IS NOT NULL AND valid_to IS NOT NULL AND valid_to >= valid_from
),
cand AS (
  SELECT *, unnest(generate_series(valid_from, valid_to, INTERVAL 1 HOUR)) AS slot FROM records
),
won AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY stationId, slot ORDER BY issue_time DESC NULLS LAST, seq DESC) = 1
),
hourly AS (
  SELECT stationId, slot, {_HOUR} AS Hour,
         wind_speed AS Average_wind_speed,
         wind_direction AS Most_common_wind_direction,
         CAST({_max_cover('cloud_layers')} AS FLOAT) AS Maximum_cloud_coverage,
         {_mean_base('cloud_layers')} AS Average_cloud_base_height
  FROM won
)
"""


_BASE = _base()


def _with(body: str, source: str = "forecasts") -> str:
    return f"WITH {_base(source)}\n{body}"


FORECAST_SUMMARY_BY_STATION_SQL = _with(
    """SELECT stationId, Hour, Average_wind_speed, Most_common_wind_direction,
       Maximum_cloud_coverage, Average_cloud_base_height FROM hourly"""
)

FORECAST_SUMMARY_SQL = _with(
    f"""SELECT {_HOUR} AS Hour, wind_speed AS Average_wind_speed,
       wind_direction AS Most_common_wind_direction,
       CAST({_max_cover('cloud_layers')} AS FLOAT) AS Maximum_cloud_coverage,
       {_mean_base('cloud_layers')} AS Average_cloud_base_height
FROM cand
QUALIFY row_number() OVER (PARTITION BY slot ORDER BY issue_time DESC NULLS LAST, seq DESC) = 1"""
)

FORECAST_INGEST_SQL = _with(
    """SELECT seq, stationId, issue_time, valid_from, valid_to, wind_direction, wind_speed,
       cloud_layers, type, receivedAt FROM records"""
)

FORECAST_REJECTS_SQL = f"""
SELECT seq, stationId, issueTime, forecastValidFrom, forecastValidTo,
       CASE WHEN vf IS NULL OR vt IS NULL THEN 'missing_bound' ELSE 'end_before_start' END AS reason
FROM (SELECT DISTINCT ON (seq) *, {_instant('forecastValidFrom')} AS vf, {_instant('forecastValidTo')} AS vt
      FROM forecasts)
WHERE vf IS NULL OR vt IS NULL OR vt < vf
"""

TYPED_CAST_SQL = _with("SELECT seq, issue_time, valid_from, valid_to, wind_direction FROM typed")

QUANTIZE_SPEED_SQL = f"""
SELECT speed_text, {_speed('speed_text')} AS wind_speed FROM (
  SELECT windSpeed AS speed_text FROM forecasts WHERE windSpeed IS NOT NULL
  UNION
  SELECT windSpeed FROM observations WHERE windSpeed IS NOT NULL)
"""

ORDERED_RECORD_ID_SQL = _with(
    "SELECT seq, row_number() OVER (ORDER BY issue_time ASC NULLS FIRST, seq) - 1 AS record_id FROM typed"
)

EXPAND_INTERVALS_SQL = _with("SELECT seq, stationId, issue_time, slot, wind_direction, wind_speed FROM cand")

EXPAND_INTERVALS_HALF_OPEN_SQL = _with("SELECT seq, stationId, slot FROM cand WHERE slot < valid_to")

FLATTEN_CLOUD_LAYERS_SQL = _with(
    """SELECT seq, CAST(i - 1 AS INTEGER) AS layer_index, cloud_layers[i].cover AS cover,
       cloud_layers[i].baseHeight AS baseHeight, cloud_layers[i].type AS type
FROM (SELECT seq, cloud_layers, unnest(range(1, len(cloud_layers) + 1)) AS i FROM typed WHERE len(cloud_layers) > 0)
UNION ALL
SELECT seq, NULL, NULL, NULL, NULL FROM typed WHERE cloud_layers IS NULL OR len(cloud_layers) = 0"""
)

LATEST_PER_SLOT_SQL = _with(
    """SELECT stationId, slot, seq, issue_time, valid_from, valid_to, wind_direction, wind_speed, type FROM won"""
)

LATEST_ID_PER_SLOT_SQL = _with(
    """, ids AS (SELECT seq, row_number() OVER (ORDER BY issue_time ASC NULLS FIRST, seq) - 1 AS record_id FROM typed)
SELECT slot, arg_max(c.seq, record_id) AS seq, max(record_id) AS record_id
FROM cand c JOIN ids USING (seq) GROUP BY slot"""
)

_COUNTS = "SELECT stationId, slot, wind_direction, count(wind_direction) AS records FROM cand GROUP BY ALL"

DIRECTION_COUNTS_SQL = _with(_COUNTS)

RANK_DIRECTIONS_SQL = _with(
    f"""SELECT *, CAST(row_number() OVER (PARTITION BY stationId, slot
                   ORDER BY records DESC, wind_direction ASC NULLS LAST) AS INTEGER) AS rank
FROM ({_COUNTS})"""
)

MODE_PER_SLOT_SQL = _with(
    f"""SELECT stationId, slot, wind_direction, records FROM ({_COUNTS})
QUALIFY row_number() OVER (PARTITION BY stationId, slot ORDER BY records DESC, wind_direction ASC NULLS LAST) = 1"""
)

STATION_HOUR_CANDIDATES_SQL = _with(
    """SELECT c.stationId, c.slot, count(*) AS candidates, count(DISTINCT c.issue_time) AS issues,
       any_value(w.seq) AS winner_seq
FROM cand c JOIN won w ON c.stationId IS NOT DISTINCT FROM w.stationId AND c.slot = w.slot
GROUP BY c.stationId, c.slot"""
)

WINNER_LEAD_TIME_SQL = _with(
    """SELECT stationId, slot, seq,
       (epoch_us(slot) - epoch_us(issue_time)) / 3600000000.0 AS lead_hours FROM won"""
)

WINNERS_ISSUED_AFTER_HOUR_SQL = _with(
    "SELECT stationId, slot, seq, issue_time FROM won WHERE issue_time > slot"
)

SLOTS_PER_MONTH_SQL = _with(
    """SELECT strftime(slot, '%Y-%m') AS yearMonth, count(*) AS candidates,
       count(DISTINCT (coalesce(stationId, chr(0) || 'null'), slot)) AS station_slots,
       count(DISTINCT stationId) AS stations
FROM cand GROUP BY 1"""
)

EARLIEST_FORECASTS_SQL = _with(
    """SELECT CAST(row_number() OVER (ORDER BY issue_time, seq) AS INTEGER) AS rank, seq, stationId, issue_time
FROM typed WHERE issue_time IS NOT NULL ORDER BY issue_time, seq LIMIT 5"""
)

_HEIGHTS = "list_filter(list_transform(cloud_layers, lambda l: l.baseHeight), lambda h: h IS NOT NULL)"

SUMMARY_ALL_CANDIDATES_SQL = _with(
    f"""
, agg AS (
  SELECT stationId, slot,
         sum(CAST(wind_speed * 10 AS BIGINT)) AS s, count(wind_speed) AS n,
         max({_max_cover('cloud_layers')}) AS max_cloud_cover,
         sum(list_sum({_HEIGHTS})) AS base_sum, sum(len({_HEIGHTS})) AS base_count,
         count(*) AS candidates
  FROM cand GROUP BY stationId, slot
),
dir AS (
  SELECT stationId, slot, wind_direction FROM cand WHERE wind_direction IS NOT NULL
  GROUP BY stationId, slot, wind_direction
  QUALIFY row_number() OVER (PARTITION BY stationId, slot ORDER BY count(*) DESC, wind_direction) = 1
)
SELECT a.stationId, {_HOUR.replace('slot', 'a.slot')} AS Hour,
       CAST(CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) / 10.0 END AS DECIMAL(4,1)) AS avg_wind_speed,
       d.wind_direction AS mode_wind_direction, max_cloud_cover,
       CASE WHEN base_count > 0 THEN CAST(trunc(base_sum::DOUBLE / base_count) AS INTEGER) END AS avg_cloud_base,
       candidates
FROM agg a LEFT JOIN dir d ON a.stationId IS NOT DISTINCT FROM d.stationId AND a.slot = d.slot"""
)

UNKNOWN_STATION_FORECASTS_SQL = """
SELECT stationId, count(DISTINCT seq) AS records FROM forecasts f
WHERE stationId IS NULL OR stationId NOT IN (SELECT stationId FROM stations)
GROUP BY stationId
"""

DUPLICATE_DELIVERIES_SQL = "SELECT seq, count(*) AS copies FROM forecasts GROUP BY seq HAVING count(*) > 1"

LATE_ARRIVALS_SQL = _with(
    """SELECT seq, stationId, valid_to, receivedAt,
       (epoch_us(receivedAt) - epoch_us(valid_to)) / 3600000000.0 AS hours_late
FROM typed WHERE valid_to IS NOT NULL AND receivedAt > valid_to"""
)

PUBLISHED_DEDUPE_SQL = "SELECT DISTINCT * FROM published_hours"

_STATION_PERIOD = """
, per AS (SELECT *, {key} AS period FROM hourly),
agg AS (
  SELECT stationId, period, count(*) AS slots,
         CASE WHEN count(Average_wind_speed) > 0
              THEN sum(Average_wind_speed)::DOUBLE / count(Average_wind_speed) END AS mean_wind_speed,
         max(Average_wind_speed) AS max_wind_speed, max(Maximum_cloud_coverage) AS max_cloud_cover
  FROM per GROUP BY ALL
),
dir AS (
  SELECT stationId, period, Most_common_wind_direction AS d FROM per
  WHERE Most_common_wind_direction IS NOT NULL GROUP BY stationId, period, Most_common_wind_direction
  QUALIFY row_number() OVER (PARTITION BY stationId, period ORDER BY count(*) DESC, Most_common_wind_direction) = 1
)
SELECT a.stationId, a.period AS {name}, slots, mean_wind_speed, max_wind_speed, d AS prevailing_direction,
       max_cloud_cover
FROM agg a LEFT JOIN dir ON a.stationId IS NOT DISTINCT FROM dir.stationId AND a.period = dir.period"""

STATION_DAILY_SUMMARY_SQL = _with(_STATION_PERIOD.format(key="CAST(slot AS DATE)", name="day"))

STATION_MONTHLY_SUMMARY_SQL = _with(_STATION_PERIOD.format(key="strftime(slot, '%Y-%m')", name="yearMonth"))

WIND_ROSE_BY_STATION_SQL = _with(
    """SELECT stationId, CAST(floor(((Most_common_wind_direction + 15) % 360) / 30) * 30 AS INTEGER) AS sector,
       CASE WHEN Average_wind_speed < 5 THEN '0-5' WHEN Average_wind_speed < 10 THEN '5-10'
            WHEN Average_wind_speed < 20 THEN '10-20' ELSE '20+' END AS speed_band,
       count(*) AS hours
FROM hourly WHERE Most_common_wind_direction IS NOT NULL AND Average_wind_speed IS NOT NULL
GROUP BY ALL"""
)

SUMMARY_ENRICHED_SQL = _with(
    r"""SELECT h.stationId, h.Hour,
       CASE WHEN s.timeZone IS NOT NULL
            THEN strftime(timezone(s.timeZone, h.slot AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M:%S') END AS local_hour,
       regexp_replace(s.stationName, '^\s+|\s+$', '', 'g') AS stationName, s.latitude, s.longitude,
       h.Average_wind_speed, h.Most_common_wind_direction, h.Maximum_cloud_coverage, h.Average_cloud_base_height
FROM hourly h LEFT JOIN stations s ON h.stationId = s.stationId"""
)

_OBS = f"""
obs AS (
  SELECT stationId, date_trunc('hour', {_instant('obsTime')}) AS obs_hour, obsId,
         {_direction('windDirection')} AS wind_direction, {_speed('windSpeed')} AS wind_speed,
         {_max_cover(_layers('cloudCoverage'))} AS max_cloud_cover, isCorrection AS is_correction, receivedAt
  FROM observations WHERE {_instant('obsTime')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stationId, date_trunc('hour', {_instant('obsTime')})
                             ORDER BY receivedAt DESC, obsId DESC) = 1
)"""

OBSERVATION_INGEST_SQL = f"""WITH {_OBS}
SELECT stationId, obs_hour, obsId, wind_direction, wind_speed, max_cloud_cover, is_correction FROM obs"""

_PAIRS = f"""
pairs AS (
  SELECT w.stationId, w.slot, w.seq, o.obsId,
         (epoch_us(w.slot) - epoch_us(w.issue_time)) / 3600000000.0 AS lead_hours,
         w.wind_speed AS forecast_speed, o.wind_speed AS observed_speed,
         CAST(w.wind_speed - o.wind_speed AS DECIMAL(4,1)) AS speed_error,
         CAST(least(((w.wind_direction - o.wind_direction) % 360 + 360) % 360,
                    360 - ((w.wind_direction - o.wind_direction) % 360 + 360) % 360) AS INTEGER) AS direction_error,
         {_max_cover('w.cloud_layers')} - o.max_cloud_cover AS cover_error
  FROM won w JOIN obs o ON w.stationId = o.stationId AND w.slot = o.obs_hour
  WHERE date_trunc('hour', w.slot) = w.slot
)"""

FORECAST_VERIFICATION_SQL = f"WITH {_BASE}, {_OBS}, {_PAIRS}\nSELECT * FROM pairs"

VERIFICATION_BY_LEAD_TIME_SQL = f"""WITH {_BASE}, {_OBS}, {_PAIRS}
SELECT CAST(floor(lead_hours / 6) * 6 AS INTEGER) AS lead_bucket, count(*) AS pairs,
       sum(abs(speed_error))::DOUBLE / count(speed_error) AS mean_abs_error,
       sum(speed_error)::DOUBLE / count(speed_error) AS bias
FROM pairs WHERE speed_error IS NOT NULL AND lead_hours IS NOT NULL GROUP BY 1"""

VERIFICATION_BY_STATION_SQL = f"""WITH {_BASE}, {_OBS}, {_PAIRS}
SELECT stationId, count(*) AS pairs, count(speed_error) AS speed_pairs,
       CASE WHEN count(speed_error) > 0 THEN sum(speed_error)::DOUBLE / count(speed_error) END AS bias,
       CASE WHEN count(speed_error) > 0 THEN sum(abs(speed_error))::DOUBLE / count(speed_error) END AS mean_abs_error,
       avg(direction_error::DOUBLE) AS mean_direction_error
FROM pairs GROUP BY 1"""

_WHOLE = """
covered AS (
  SELECT DISTINCT stationId, slot FROM cand WHERE stationId IS NOT NULL AND date_trunc('hour', slot) = slot
)"""

COVERAGE_GAPS_SQL = f"""WITH {_BASE}, {_WHOLE}
SELECT stationId, prev + INTERVAL 1 HOUR AS gap_start, slot - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch(slot) - epoch(prev)) / 3600 - 1 AS BIGINT) AS hours
FROM (SELECT stationId, slot, lag(slot) OVER (PARTITION BY stationId ORDER BY slot) AS prev FROM covered)
WHERE slot - prev > INTERVAL 1 HOUR"""

WINNER_RUNS_SQL = _with(
    """SELECT stationId, min(slot) AS run_start, max(slot) AS run_end, seq, count(*) AS hours
FROM (SELECT stationId, slot, seq,
             epoch(slot) / 3600 - row_number() OVER (PARTITION BY stationId, seq ORDER BY slot) AS grp
      FROM won WHERE stationId IS NOT NULL AND date_trunc('hour', slot) = slot)
GROUP BY stationId, seq, grp"""
)

SUMMARY_CHANGES_VS_PUBLISHED_SQL = f"""WITH {_BASE},
new_rows AS (
  SELECT {_HOUR} AS Hour, wind_speed AS s, wind_direction AS d,
         CAST({_max_cover('cloud_layers')} AS FLOAT) AS c, {_mean_base('cloud_layers')} AS b
  FROM cand QUALIFY row_number() OVER (PARTITION BY slot ORDER BY issue_time DESC NULLS LAST, seq DESC) = 1
),
versions AS (SELECT DISTINCT * FROM published_hours)
SELECT n.Hour,
       CASE WHEN NOT EXISTS (SELECT 1 FROM versions v WHERE v.Hour = n.Hour) THEN 'new'
            WHEN EXISTS (SELECT 1 FROM versions v WHERE v.Hour = n.Hour
                           AND v.Average_wind_speed IS NOT DISTINCT FROM n.s
                           AND v.Most_common_wind_direction IS NOT DISTINCT FROM n.d
                           AND v.Maximum_cloud_coverage IS NOT DISTINCT FROM n.c
                           AND v.Average_cloud_base_height IS NOT DISTINCT FROM n.b) THEN 'same'
            ELSE 'changed' END AS status,
       (SELECT count(*) FROM versions v WHERE v.Hour = n.Hour) AS published_versions
FROM new_rows n"""

SUMMARY_AS_OF_SQL = _with(
    """SELECT stationId, Hour, Average_wind_speed, Most_common_wind_direction,
       Maximum_cloud_coverage, Average_cloud_base_height FROM hourly""",
    source="(SELECT * FROM forecasts WHERE receivedAt <= TIMESTAMPTZ '2024-07-01 00:00:00+00')",
)

REVISION_CHURN_SQL = _with(
    """SELECT stationId, slot, count(DISTINCT wind_speed) AS speeds,
       CAST(max(wind_speed) - min(wind_speed) AS DECIMAL(4,1)) AS speed_spread,
       CAST(sum(CASE WHEN prev IS NOT NULL AND prev <> wind_speed THEN 1 ELSE 0 END) AS BIGINT) AS changes
FROM (SELECT *, lag(wind_speed) OVER (PARTITION BY stationId, slot ORDER BY issue_time ASC NULLS FIRST, seq) AS prev
      FROM cand WHERE wind_speed IS NOT NULL)
GROUP BY stationId, slot"""
)

FORECAST_DETAIL_SQL = _with(
    """, layered AS (
  SELECT *, unnest(cloud_layers) AS layer FROM won WHERE len(cloud_layers) > 0
)
SELECT seq, stationId, issue_time AS issueTime, strftime(slot, '%Y-%m-%d %H:%M:%S') AS hourly_timestamps,
       strftime(slot, '%Y-%m') AS yearMonth, wind_direction AS windDirection, wind_speed AS windSpeed,
       layer.cover AS cloudCoverage_cover, layer.baseHeight AS cloudCoverage_baseHeight,
       layer.type AS cloudCoverage_type, type
FROM layered
UNION ALL
SELECT seq, stationId, issue_time, strftime(slot, '%Y-%m-%d %H:%M:%S'), strftime(slot, '%Y-%m'),
       wind_direction, wind_speed, NULL, NULL, NULL, type
FROM won WHERE cloud_layers IS NULL OR len(cloud_layers) = 0"""
)

SCHEMA_INGEST_SQL = """
SELECT seq, stationId, issueTime, forecastValidFrom, forecastValidTo, windDirection, windSpeed,
       cloudCoverage, type, receivedAt AT TIME ZONE 'UTC' AS receivedAt
FROM forecasts"""

LABELLED_SUMMARY_SQL = f"""
SELECT Hour, Average_wind_speed AS "Average wind speed (knots)",
       Most_common_wind_direction AS "Most common wind direction (degree)",
       Maximum_cloud_coverage AS "Maximum cloud coverage (%)",
       Average_cloud_base_height AS "Average cloud base height (feet)"
FROM ({FORECAST_SUMMARY_SQL})"""

LATEST_ACROSS_STATIONS_SQL = _with(
    """SELECT slot, seq, stationId, issue_time, valid_from, valid_to, wind_direction, wind_speed, type FROM cand
QUALIFY row_number() OVER (PARTITION BY slot ORDER BY issue_time DESC NULLS LAST, seq DESC) = 1"""
)

SORTED_SUMMARY_SQL = FORECAST_SUMMARY_BY_STATION_SQL + "\nORDER BY stationId, Hour"

STATION_MONTHLY_COVERAGE_SQL = _with(
    """, hours AS (
  SELECT DISTINCT stationId, slot FROM cand WHERE stationId IS NOT NULL AND date_trunc('hour', slot) = slot
),
per AS (SELECT stationId, strftime(slot, '%Y-%m') AS yearMonth, count(*) AS covered_hours FROM hours GROUP BY 1, 2)
SELECT stationId, yearMonth, covered_hours,
       CAST(24 * date_diff('day', CAST(yearMonth || '-01' AS DATE),
                           CAST(yearMonth || '-01' AS DATE) + INTERVAL 1 MONTH) AS INTEGER) AS month_hours,
       covered_hours / (24.0 * date_diff('day', CAST(yearMonth || '-01' AS DATE),
                                         CAST(yearMonth || '-01' AS DATE) + INTERVAL 1 MONTH)) AS coverage
FROM per"""
)

ISSUE_GROUPS_SQL = _with(
    """SELECT stationId, issue_time, count(*) AS groups,
       count(*) FILTER (WHERE upper(type) = 'INITIAL') AS initial_groups,
       count(*) FILTER (WHERE upper(type) = 'FM') AS fm_groups,
       count(*) FILTER (WHERE upper(type) = 'TEMPO') AS tempo_groups,
       min(valid_from) AS valid_from, max(valid_to) AS valid_to
FROM records WHERE issue_time IS NOT NULL GROUP BY stationId, issue_time"""
)

SUMMARY_LOCAL_LABEL_SQL = _with(
    f""", labelled AS (
  SELECT *, strftime(timezone('America/Vancouver', slot AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M:%S') AS label
  FROM cand
),
slots AS (SELECT label, count(DISTINCT slot) AS merged_slots FROM labelled GROUP BY label)
SELECT w.label AS Hour, wind_speed AS Average_wind_speed, wind_direction AS Most_common_wind_direction,
       CAST({_max_cover('cloud_layers')} AS FLOAT) AS Maximum_cloud_coverage,
       {_mean_base('cloud_layers')} AS Average_cloud_base_height, merged_slots
FROM (SELECT * FROM labelled
      QUALIFY row_number() OVER (PARTITION BY label ORDER BY issue_time DESC NULLS LAST, seq DESC) = 1) w
JOIN slots USING (label)"""
)

_NEWER = """(coalesce({a}.issue_time, TIMESTAMP '0001-01-01'), {a}.seq) > (coalesce({b}.issue_time, TIMESTAMP '0001-01-01'), {b}.seq)"""

FORECAST_VERSION_HISTORY_SQL = _with(
    f"""SELECT c.stationId, c.slot, c.seq, c.receivedAt AS known_from, min(l.receivedAt) AS known_to,
       c.wind_direction, c.wind_speed
FROM cand c LEFT JOIN cand l ON l.stationId IS NOT DISTINCT FROM c.stationId AND l.slot = c.slot AND {_NEWER.format(a='l', b='c')}
GROUP BY ALL
HAVING count(l.seq) = 0 OR min(l.receivedAt) > c.receivedAt"""
)

_LOWEST = "list_min(list_transform({layers}, lambda l: l.baseHeight))"

BASE_AND_TEMPORARY_CONDITIONS_SQL = _with(
    f""", base AS (
  SELECT * FROM cand WHERE upper(coalesce(type, '')) != 'TEMPO'
  QUALIFY row_number() OVER (PARTITION BY stationId, slot ORDER BY issue_time DESC NULLS LAST, seq DESC) = 1
)
SELECT b.stationId, b.slot, b.seq, b.issue_time, b.wind_direction, b.wind_speed, count(t.seq) AS tempo_groups,
       greatest(b.wind_speed, max(t.wind_speed)) AS worst_wind_speed,
       least({_LOWEST.format(layers='b.cloud_layers')}, min({_LOWEST.format(layers='t.cloud_layers')})) AS lowest_cloud_base
FROM base b LEFT JOIN cand t ON upper(t.type) = 'TEMPO' AND t.stationId IS NOT DISTINCT FROM b.stationId
  AND t.slot = b.slot AND t.issue_time = b.issue_time
GROUP BY b.stationId, b.slot, b.seq, b.issue_time, b.wind_direction, b.wind_speed, b.cloud_layers"""
)

_DISTANCE = """2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
  + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""

NEAREST_STATION_FILL_SQL = f"""WITH {_BASE}, {_WHOLE},
placed AS (SELECT * FROM stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
missing AS (
  SELECT stationId, strftime(unnest(generate_series(prev + INTERVAL 1 HOUR, slot - INTERVAL 1 HOUR, INTERVAL 1 HOUR)), '%Y-%m-%d %H:%M:%S') AS Hour
  FROM (SELECT stationId, slot, lag(slot) OVER (PARTITION BY stationId ORDER BY slot) AS prev FROM covered)
  WHERE slot - prev > INTERVAL 1 HOUR AND stationId IN (SELECT stationId FROM placed)
),
found AS (
  SELECT m.stationId, m.Hour, h.stationId AS source_station, {_DISTANCE} AS distance_km, h.* EXCLUDE (stationId, slot, Hour)
  FROM missing m JOIN hourly h ON h.Hour = m.Hour AND h.stationId != m.stationId
  JOIN placed a ON a.stationId = m.stationId JOIN placed b ON b.stationId = h.stationId
  QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY m.stationId, m.Hour) + 0.001
)
SELECT m.stationId, m.Hour, f.* EXCLUDE (stationId, Hour)
FROM missing m LEFT JOIN (
  SELECT * FROM found QUALIFY row_number() OVER (PARTITION BY stationId, Hour ORDER BY source_station) = 1
) f ON f.stationId = m.stationId AND f.Hour = m.Hour"""

FORECAST_SKILL_VS_PERSISTENCE_SQL = f"""WITH {_BASE}, {_OBS}, {_PAIRS},
guessed AS (
  SELECT p.stationId, p.slot, p.lead_hours, p.speed_error, p.observed_speed, arg_max(o.wind_speed, o.obs_hour) AS guess
  FROM pairs p JOIN won w ON w.stationId = p.stationId AND w.slot = p.slot
  JOIN obs o ON o.stationId = p.stationId AND o.obs_hour + INTERVAL 1 HOUR <= w.issue_time AND o.wind_speed IS NOT NULL
  WHERE p.speed_error IS NOT NULL AND p.lead_hours > 0
  GROUP BY ALL
)
SELECT CAST(floor(lead_hours / 6) * 6 AS INTEGER) AS lead_bucket, count(*) AS pairs,
       avg(abs(speed_error)) AS forecast_error, avg(abs(guess - observed_speed)) AS persistence_error,
       1 - avg(abs(speed_error)) / nullif(avg(abs(guess - observed_speed)), 0) AS skill
FROM guessed GROUP BY 1"""


def _field_counts(field: str, readable: str) -> str:
    missing = f"coalesce(regexp_full_match({field}, '\\s*'), true)"
    return f"""SELECT stationId, '{field}' AS field, count(*) AS records, count_if({missing}) AS missing,
       count_if(NOT {missing} AND NOT ({readable})) AS unreadable
FROM (SELECT DISTINCT ON (seq) * FROM forecasts) GROUP BY stationId"""


FEED_FIELD_QUALITY_SQL = "\nUNION ALL\n".join(
    [_field_counts(f, f"{_instant(f)} IS NOT NULL") for f in ("issueTime", "forecastValidFrom", "forecastValidTo")]
    + [
        _field_counts("windDirection", f"{_direction('windDirection')} IS NOT NULL OR {_trimmed('windDirection')} = 'VRB'"),
        _field_counts("windSpeed", f"{_speed('windSpeed')} IS NOT NULL"),
        _field_counts("cloudCoverage", f"{_layers('cloudCoverage')} IS NOT NULL"),
    ]
)

BEST_KNOWN_HOURS_SQL = f"""WITH {_BASE}, {_OBS},
whole AS (SELECT *, {_max_cover('cloud_layers')} AS cover FROM won WHERE date_trunc('hour', slot) = slot)
SELECT stationId, obs_hour AS hour, 'observed' AS source, obsId AS record_id, wind_direction, wind_speed, max_cloud_cover FROM obs
UNION ALL
SELECT stationId, slot, 'forecast', seq, wind_direction, wind_speed, cover FROM whole w
WHERE NOT EXISTS (SELECT 1 FROM obs o WHERE o.stationId IS NOT DISTINCT FROM w.stationId AND o.obs_hour = w.slot)"""

FORECAST_ACCURACY_AHEAD_SQL = f"""WITH {_BASE}, {_OBS},
wanted AS (
  SELECT stationId, obs_hour, wind_speed AS observed, CAST(unnest([1, 6, 12, 24]) AS INTEGER) AS horizon
  FROM obs WHERE wind_speed IS NOT NULL
),
held AS (
  SELECT w.stationId, w.obs_hour, w.horizon, c.wind_speed - w.observed AS error
  FROM wanted w JOIN cand c ON c.stationId = w.stationId AND c.slot = w.obs_hour
  WHERE c.receivedAt <= w.obs_hour - to_hours(w.horizon)
  QUALIFY row_number() OVER (PARTITION BY w.stationId, w.obs_hour, w.horizon ORDER BY c.issue_time DESC NULLS LAST, c.seq DESC) = 1
)
SELECT stationId, horizon, count(*) AS hours, count(error) AS forecasts,
       sum(error)::DOUBLE / nullif(count(error), 0) AS bias, sum(abs(error))::DOUBLE / nullif(count(error), 0) AS mean_abs_error
FROM wanted LEFT JOIN held USING (stationId, obs_hour, horizon) GROUP BY stationId, horizon"""

STRONG_WIND_NOTICE_SQL = f"""WITH {_OBS},
reports AS (
  SELECT stationId, obs_hour, wind_speed, wind_speed >= 20 AS strong, lag(obs_hour) OVER w AS before, lag(wind_speed) OVER w AS speed_before
  FROM obs WHERE wind_speed IS NOT NULL WINDOW w AS (PARTITION BY stationId ORDER BY obs_hour)
),
starts AS (
  SELECT stationId, obs_hour AS spell_start, lead(obs_hour) OVER (PARTITION BY stationId ORDER BY obs_hour) AS following
  FROM reports WHERE strong AND (before IS NULL OR speed_before < 20 OR obs_hour - before > INTERVAL 6 HOUR)
),
spells AS (
  SELECT s.stationId, spell_start, max(obs_hour) AS spell_end, max(wind_speed) AS peak_speed
  FROM starts s JOIN reports r ON r.stationId = s.stationId AND strong AND obs_hour >= spell_start AND (following IS NULL OR obs_hour < following)
  GROUP BY s.stationId, spell_start
),
versions AS (
  SELECT stationId, slot, known_from, coalesce(wind_speed >= 20, false) AS warns FROM ({FORECAST_VERSION_HISTORY_SQL}) WHERE known_from <= slot
),
series AS (
  SELECT stationId, slot, min(known_from) AS since FROM versions v
  WHERE NOT EXISTS (SELECT 1 FROM versions q WHERE q.stationId = v.stationId AND q.slot = v.slot AND q.known_from >= v.known_from AND NOT q.warns)
  GROUP BY stationId, slot
)
SELECT s.stationId, spell_start, spell_end, peak_speed, since IS NOT NULL AS warned,
       (epoch_us(spell_start) - epoch_us(since)) / 3600000000.0 AS notice_hours
FROM spells s LEFT JOIN series v ON v.stationId = s.stationId AND v.slot = s.spell_start"""


def _tidy(col: str) -> str:
    return f"translate({_trimmed(col)}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


STATION_CODE_CORRECTIONS_SQL = _with(
    f""", listed AS (
  SELECT {_tidy('stationId')} AS tidy, min(stationId) AS right_code FROM stations GROUP BY 1 HAVING count(DISTINCT stationId) = 1
),
codes AS (
  SELECT DISTINCT f.stationId AS filed_as, right_code FROM forecasts f JOIN listed ON tidy = {_tidy('f.stationId')}
  WHERE f.stationId NOT IN (SELECT stationId FROM stations)
),
corrected AS (
  SELECT coalesce(right_code, stationId) AS station, cand.* FROM cand LEFT JOIN codes ON filed_as = stationId
  QUALIFY row_number() OVER (PARTITION BY station, slot ORDER BY issue_time DESC NULLS LAST, seq DESC) = 1
)
SELECT c.station AS stationId, {_HOUR.replace('slot', 'c.slot')} AS Hour, c.stationId AS filed_as, c.seq, w.seq AS previous_seq,
       c.wind_speed AS Average_wind_speed, c.wind_direction AS Most_common_wind_direction,
       CAST({_max_cover('c.cloud_layers')} AS FLOAT) AS Maximum_cloud_coverage, {_mean_base('c.cloud_layers')} AS Average_cloud_base_height
FROM corrected c LEFT JOIN won w ON w.stationId = c.station AND w.slot = c.slot
WHERE c.stationId != c.station"""
)
