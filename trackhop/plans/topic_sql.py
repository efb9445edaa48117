"""DuckDB statements of what the topic jobs return, used as test oracles.

Each constant is a complete query over the landed table ``feed_messages``,
written independently of the Spark code: plain windows over whole groups
where the Spark jobs use bucketed scans.
"""

# White space trimmed from each field: space, tab, LF, VT, FF, CR.
WHITESPACE_SQL = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def field_sql(i: int) -> str:
    """Field ``i`` (0-based) of the split line ``f``, trimmed."""
    return f"trim(f[{i + 1}], {WHITESPACE_SQL})"


def finite_field_sql(i: int) -> str:
    """Field ``i`` as a finite double, else null."""
    d = f"try_cast({field_sql(i)} AS DOUBLE)"
    return f"CASE WHEN isfinite({d}) THEN {d} END"


PARSED_MESSAGES_SQL = f"""
WITH msg AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key, value, "timestamp"
  FROM feed_messages
), dec AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL
                 WHEN try(decode(value)) IS NULL THEN replace(decode(value, 'replace'), '?', chr(65533))
                 ELSE decode(value) END AS line
  FROM msg
), fld AS (
  SELECT *, string_split(line, ',') AS f FROM dec
), typed AS (
  SELECT *,
    coalesce(len(f), 0)::INTEGER AS n_fields,
    nullif({field_sql(0)}, '') AS user_id,
    nullif({field_sql(1)}, '') AS traj_id,
    {finite_field_sql(2)} AS lat,
    {finite_field_sql(3)} AS lon,
    {finite_field_sql(5)} AS alt,
    CASE WHEN regexp_full_match({field_sql(7)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
          AND regexp_full_match({field_sql(8)}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN epoch_ms(try_strptime({field_sql(7)} || ' ' || {field_sql(8)}, '%Y-%m-%d %H:%M:%S')) END AS ts_ms
  FROM fld
), parsed AS (
  SELECT *,
    CASE WHEN NOT coalesce(n_fields >= 9 AND user_id IS NOT NULL AND traj_id IS NOT NULL
                           AND lat IS NOT NULL AND lon IS NOT NULL AND alt IS NOT NULL
                           AND ts_ms IS NOT NULL AND ts_ms >= 0, false) THEN 'malformed'
         WHEN alt = -777 THEN 'invalid_altitude' END AS reason
  FROM typed
), valid AS (
  SELECT * FROM parsed WHERE reason IS NULL
)"""

HAVERSINE_SQL = """(2 * 6371000 * atan2(sqrt(least(greatest(power(sin(radians(lat - prev_lat) / 2), 2)
      + cos(radians(prev_lat)) * cos(radians(lat)) * power(sin(radians(lon - prev_lon) / 2), 2), 0), 1)),
      sqrt(1 - least(greatest(power(sin(radians(lat - prev_lat) / 2), 2)
      + cos(radians(prev_lat)) * cos(radians(lat)) * power(sin(radians(lon - prev_lon) / 2), 2), 0), 1))))"""

_PAIRED = """, paired AS (
  SELECT *,
    coalesce(lag(lat) OVER w, lat) AS prev_lat,
    coalesce(lag(lon) OVER w, lon) AS prev_lon,
    coalesce(lag(alt) OVER w, alt) AS prev_alt,
    coalesce(lag(ts_ms) OVER w, ts_ms) AS prev_ts_ms,
    row_number() OVER w = 1 AS is_first
  FROM valid
  WINDOW w AS (PARTITION BY user_id, traj_id ORDER BY ts_ms, partition, "offset")
)"""

SEGMENTS_CTE = (
    _PAIRED
    + f""", segments AS (
  SELECT traj_id || '|' || CAST(9223372036854775807 - ts_ms AS VARCHAR) AS row_key,
    user_id, traj_id, prev_lat, prev_lon, lat, lon, prev_ts_ms, ts_ms,
    {HAVERSINE_SQL} AS distance_m,
    greatest(ts_ms - prev_ts_ms, 0) AS elapsed_ms, partition, "offset"
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, traj_id, ts_ms, prev_ts_ms
                                     ORDER BY partition DESC, "offset" DESC) AS rn FROM paired)
  WHERE rn = 1
)"""
)

PARSE_FEED_LINES_SQL = PARSED_MESSAGES_SQL + """
SELECT partition, "offset", user_id, traj_id, lat, lon, alt, ts_ms, n_fields FROM parsed"""

TOPIC_QUARANTINE_SQL = PARSED_MESSAGES_SQL + """
SELECT topic, partition, "offset", line, reason FROM parsed WHERE reason IS NOT NULL"""

SPLIT_VALID_SUBSTRING_RULE_SQL = PARSED_MESSAGES_SQL + """
SELECT partition, "offset", line, NOT contains(line, '777') AS valid_by_substring,
       reason IS NULL AS valid_by_altitude
FROM parsed WHERE reason IS DISTINCT FROM 'malformed'"""

TOPIC_BATCH_READINGS_SQL = PARSED_MESSAGES_SQL + """
SELECT user_id || '|' || CAST(9223372036854775807 - ts_ms AS VARCHAR) AS row_key,
       user_id, traj_id, lat, lon, alt, ts_ms, partition, "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, ts_ms
                                   ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn
      FROM valid)
WHERE rn = 1"""

TOPIC_BATCH_SEGMENTS_SQL = PARSED_MESSAGES_SQL + SEGMENTS_CTE + """
SELECT * FROM segments"""

READINGS_WITH_PREVIOUS_POINT_SQL = PARSED_MESSAGES_SQL + _PAIRED + """
SELECT partition, "offset", user_id, traj_id, lat, lon, alt, ts_ms,
       prev_lat, prev_lon, prev_alt, prev_ts_ms, is_first
FROM paired"""

SEGMENTS_3D_DISTANCE_SQL = PARSED_MESSAGES_SQL + _PAIRED + f"""
SELECT partition, "offset", user_id, traj_id, ts_ms, d AS distance_m, c AS climb_m,
       sqrt(d * d + c * c) AS distance_3d_m
FROM (SELECT *, {HAVERSINE_SQL} AS d, (alt - prev_alt) * 0.3048 AS c FROM paired)"""

SEGMENTS_REFERENCE_MODE_SQL = PARSED_MESSAGES_SQL + f""", v32 AS (
  SELECT * REPLACE (CAST(CAST(lat AS FLOAT) AS DOUBLE) AS lat, CAST(CAST(lon AS FLOAT) AS DOUBLE) AS lon)
  FROM valid
), arr AS (
  SELECT *,
    coalesce(lag(lat) OVER w, lat) AS prev_lat,
    coalesce(lag(lon) OVER w, lon) AS prev_lon,
    coalesce(lag(ts_ms) OVER w, ts_ms) AS prev_ts_ms
  FROM v32
  WINDOW w AS (PARTITION BY traj_id ORDER BY "timestamp", partition, "offset")
)
SELECT traj_id || '|' || CAST(9223372036854775807 - ts_ms AS VARCHAR) AS row_key, user_id, traj_id,
       CAST(prev_lat AS FLOAT) AS prev_lat, CAST(prev_lon AS FLOAT) AS prev_lon,
       CAST(lat AS FLOAT) AS lat, CAST(lon AS FLOAT) AS lon, prev_ts_ms, ts_ms,
       {HAVERSINE_SQL} AS distance_m, greatest(ts_ms - prev_ts_ms, 0) AS elapsed_ms
FROM (SELECT *, row_number() OVER (PARTITION BY traj_id, ts_ms
                                   ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn FROM arr)
WHERE rn = 1"""

TOPIC_TOP_DISTANCE_SQL = PARSED_MESSAGES_SQL + SEGMENTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY distance_m DESC, user_id, traj_id) AS INTEGER) AS rank,
       user_id, traj_id, distance_m
FROM (SELECT user_id, traj_id, sum(distance_m) AS distance_m FROM segments GROUP BY ALL)
ORDER BY rank LIMIT 10"""

TOPIC_TOP_DURATION_SQL = PARSED_MESSAGES_SQL + SEGMENTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY duration_ms DESC, user_id, traj_id) AS INTEGER) AS rank,
       user_id, traj_id, duration_ms
FROM (SELECT user_id, traj_id, CAST(sum(elapsed_ms) AS BIGINT) AS duration_ms FROM segments GROUP BY ALL)
ORDER BY rank LIMIT 10"""

TOPIC_TOP_USERS_SQL = PARSED_MESSAGES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_trajectories DESC, user_id) AS INTEGER) AS rank,
       user_id, n_trajectories
FROM (SELECT user_id, count(DISTINCT traj_id) AS n_trajectories FROM valid GROUP BY ALL)
ORDER BY rank LIMIT 10"""

TOPIC_COLLECTION_PERIOD_SQL = PARSED_MESSAGES_SQL + """
SELECT user_id, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(*) AS n_readings,
       count(DISTINCT traj_id) AS n_trajectories
FROM valid GROUP BY user_id"""

TRAJECTORY_SUMMARY_SQL = PARSED_MESSAGES_SQL + SEGMENTS_CTE + """
SELECT *, CASE WHEN duration_ms <> 0 THEN distance_m / (duration_ms / 1000.0) END AS mean_speed_mps
FROM (SELECT user_id, traj_id, count(*) AS n_points, min(ts_ms) AS start_ts_ms, max(ts_ms) AS end_ts_ms,
             sum(distance_m) AS distance_m, CAST(sum(elapsed_ms) AS BIGINT) AS duration_ms
      FROM segments GROUP BY ALL)"""

USER_DAILY_DISTANCE_SQL = PARSED_MESSAGES_SQL + SEGMENTS_CTE + """
SELECT user_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, sum(distance_m) AS distance_m,
       CAST(sum(elapsed_ms) AS BIGINT) AS moving_ms, count(DISTINCT traj_id) AS n_trajectories
FROM segments GROUP BY ALL"""

SHARED_TRAJECTORY_IDS_SQL = PARSED_MESSAGES_SQL + """
SELECT traj_id, count(DISTINCT user_id) AS n_users, list_sort(list(DISTINCT user_id)) AS users,
       count(*) AS n_readings
FROM valid GROUP BY traj_id HAVING count(DISTINCT user_id) > 1"""

LATE_ARRIVALS_SQL = PARSED_MESSAGES_SQL + """
SELECT user_id, traj_id, count(*) FILTER (WHERE seen > ts_ms) AS n_late,
       max(seen - ts_ms) FILTER (WHERE seen > ts_ms) AS max_lateness_ms, count(*) AS n_readings
FROM (SELECT *, max(ts_ms) OVER (PARTITION BY user_id, traj_id ORDER BY "timestamp", partition, "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM valid)
GROUP BY ALL HAVING count(*) FILTER (WHERE seen > ts_ms) > 0"""

SAME_SECOND_FIXES_SQL = PARSED_MESSAGES_SQL + """
SELECT user_id, traj_id, ts_ms, count(*) AS n_messages, count(DISTINCT (lat, lon)) AS n_positions
FROM valid GROUP BY ALL HAVING count(*) > 1"""

DUPLICATE_DELIVERIES_SQL = """
WITH msg AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM feed_messages),
rows AS (SELECT partition, count(*) AS n_rows FROM feed_messages GROUP BY ALL),
msgs AS (SELECT partition, count(*) AS n_messages FROM msg GROUP BY ALL),
resent AS (
  SELECT m.partition, count(*) AS n_resent FROM msg m
  WHERE m.value IS NOT NULL AND EXISTS (
    SELECT 1 FROM msg o WHERE o.partition = m.partition AND o.key IS NOT DISTINCT FROM m.key
      AND o.value = m.value AND o."offset" < m."offset")
  GROUP BY ALL)
SELECT r.partition, n_rows, coalesce(n_messages, 0) AS n_messages, n_rows - coalesce(n_messages, 0) AS n_relanded,
       coalesce(n_resent, 0) AS n_resent
FROM rows r LEFT JOIN msgs USING (partition) LEFT JOIN resent USING (partition)"""

MESSAGE_KEY_SKEW_SQL = """
WITH msg AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM feed_messages),
k AS (
  SELECT CASE WHEN key IS NULL THEN NULL
              WHEN try(decode(key)) IS NULL THEN replace(decode(key, 'replace'), '?', chr(65533))
              ELSE decode(key) END AS key, partition FROM msg),
g AS (SELECT key, count(*) AS n_messages, count(DISTINCT partition) AS n_partitions FROM k GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n_messages DESC, key ASC NULLS LAST) AS INTEGER) AS rank, key, n_messages,
       n_messages / (SELECT sum(n_messages) FROM g) AS share, n_partitions
FROM g ORDER BY rank LIMIT 20"""

TOPIC_TO_FEED_SQL = PARSED_MESSAGES_SQL + f"""
SELECT row_number() OVER (ORDER BY ts_ms, user_id, traj_id, partition, "offset") AS position,
       concat_ws(',', {', '.join(field_sql(i) for i in range(9))}) AS line, user_id, traj_id, ts_ms
FROM valid"""

REKEY_TOPIC_SQL = PARSED_MESSAGES_SQL + f"""
SELECT user_id || '|' || traj_id AS key, concat_ws(',', {', '.join(field_sql(i) for i in range(9))}) AS value,
       row_number() OVER (PARTITION BY user_id, traj_id ORDER BY ts_ms, "timestamp", partition, "offset") AS key_seq
FROM valid"""

SEGMENT_SPEED_OUTLIERS_SQL = PARSED_MESSAGES_SQL + SEGMENTS_CTE + """
SELECT user_id, traj_id, ts_ms, prev_ts_ms, distance_m, elapsed_ms, speed_mps, partition, "offset"
FROM (SELECT *, CASE WHEN elapsed_ms > 0 THEN distance_m * 1000.0 / elapsed_ms END AS speed_mps FROM segments)
WHERE speed_mps > 70.0 OR (elapsed_ms = 0 AND distance_m > 70.0)"""

TRAJECTORY_GAPS_SQL = PARSED_MESSAGES_SQL + SEGMENTS_CTE + """
SELECT user_id, traj_id, prev_ts_ms, ts_ms, elapsed_ms AS gap_ms, distance_m
FROM segments WHERE elapsed_ms >= 300000"""

TRAJECTORY_STOPS_SQL = PARSED_MESSAGES_SQL + SEGMENTS_CTE + """, marked AS (
  SELECT *, coalesce(CASE WHEN elapsed_ms > 0 THEN distance_m * 1000.0 / elapsed_ms <= 1.0 END, distance_m = 0) AS still
  FROM segments
), runs AS (
  SELECT *, sum(CASE WHEN still THEN 0 ELSE 1 END) OVER (PARTITION BY user_id, traj_id ORDER BY ts_ms, partition, "offset"
                                                          ROWS UNBOUNDED PRECEDING) AS run
  FROM marked
), stops AS (
  SELECT user_id, traj_id, run, min(prev_ts_ms) AS start_ts_ms, max(ts_ms) AS end_ts_ms, count(*) AS n_segments,
         avg(lat) AS lat, avg(lon) AS lon, sum(distance_m) AS distance_m
  FROM runs WHERE still GROUP BY ALL
)
SELECT user_id, traj_id, start_ts_ms, end_ts_ms, end_ts_ms - start_ts_ms AS duration_ms, n_segments, lat, lon, distance_m
FROM stops WHERE end_ts_ms - start_ts_ms >= 120000"""
