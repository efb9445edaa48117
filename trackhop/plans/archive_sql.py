"""DuckDB statements of what the archive jobs return, used as test oracles."""

from trackhop.plans.topic_sql import PARSED_MESSAGES_SQL, HAVERSINE_SQL, WHITESPACE_SQL, finite_field_sql, field_sql

ARCHIVE_LINES_SQL = f"""
WITH files AS (
  SELECT path, regexp_extract(path, '(^|/)archive/([^/]+)/Trajectory/([^/]+)$', 2) AS user_id,
         substr(regexp_extract(path, '(^|/)archive/([^/]+)/Trajectory/([^/]+)$', 3), 1, 14) AS traj_id,
         string_split(content, chr(10)) AS s
  FROM track_files WHERE regexp_matches(path, '(^|/)archive/([^/]+)/Trajectory/([^/]+)$')
), raw AS (
  SELECT path, user_id, traj_id, unnest(s) AS raw, generate_subscripts(s, 1) AS line_no FROM files
), lines AS (
  SELECT path, CAST(line_no AS BIGINT) AS line_no, user_id, traj_id, regexp_replace(raw, '\\r$', '') AS line
  FROM raw WHERE line_no > 6
), data AS (
  SELECT *, user_id || ',' || traj_id || ',' || line AS feed FROM lines WHERE trim(line, {WHITESPACE_SQL}) <> ''
), fld AS (SELECT *, string_split(feed, ',') AS f FROM data),
typed AS (
  SELECT *, len(f) AS n_fields, {finite_field_sql(2)} AS lat, {finite_field_sql(3)} AS lon, {finite_field_sql(5)} AS alt,
    CASE WHEN regexp_full_match({field_sql(7)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
          AND regexp_full_match({field_sql(8)}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN epoch_ms(try_strptime({field_sql(7)} || ' ' || {field_sql(8)}, '%Y-%m-%d %H:%M:%S')) END AS ts_ms
  FROM fld
), parsed AS (
  SELECT *,
    CASE WHEN NOT coalesce(n_fields >= 9 AND nullif({field_sql(0)}, '') IS NOT NULL AND nullif({field_sql(1)}, '') IS NOT NULL
                           AND lat IS NOT NULL AND lon IS NOT NULL AND alt IS NOT NULL
                           AND ts_ms IS NOT NULL AND ts_ms >= 0, false) THEN 'malformed'
         WHEN alt = -777 THEN 'invalid_altitude' END AS reason
  FROM typed
), kept AS (SELECT * FROM parsed WHERE reason IS NULL)"""

ARCHIVE_TO_FEED_SQL = ARCHIVE_LINES_SQL + """
SELECT row_number() OVER (ORDER BY ts_ms, user_id, traj_id, path, line_no) AS position,
       feed AS line, user_id, traj_id, ts_ms
FROM kept"""

# The readings of the bulk load; where its key ranges begin is open.
BULK_LOADED_READINGS_SQL = ARCHIVE_LINES_SQL + """
SELECT user_id || '|' || CAST(9223372036854775807 - ts_ms AS VARCHAR) AS row_key, user_id, traj_id, lat, lon, alt, ts_ms
FROM kept QUALIFY row_number() OVER (PARTITION BY user_id, ts_ms ORDER BY traj_id DESC, path DESC, line_no DESC) = 1"""

ARCHIVE_REJECTS_SQL = ARCHIVE_LINES_SQL + """
SELECT path, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"""

ARCHIVE_TO_TOPIC_SQL = ARCHIVE_LINES_SQL + """
SELECT user_id || '|' || traj_id AS key, feed AS value,
       row_number() OVER (PARTITION BY user_id, traj_id ORDER BY ts_ms, path, line_no) AS key_seq
FROM kept"""

ARCHIVE_BATCH_SEGMENTS_SQL = ARCHIVE_LINES_SQL + f""", paired AS (
  SELECT *, coalesce(lag(lat) OVER w, lat) AS prev_lat, coalesce(lag(lon) OVER w, lon) AS prev_lon,
         coalesce(lag(ts_ms) OVER w, ts_ms) AS prev_ts_ms
  FROM kept WINDOW w AS (PARTITION BY user_id, traj_id ORDER BY ts_ms, path, line_no)
)
SELECT traj_id || '|' || CAST(9223372036854775807 - ts_ms AS VARCHAR) AS row_key, user_id, traj_id,
       prev_lat, prev_lon, lat, lon, prev_ts_ms, ts_ms, {HAVERSINE_SQL} AS distance_m,
       greatest(ts_ms - prev_ts_ms, 0) AS elapsed_ms, path, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, traj_id, ts_ms, prev_ts_ms
                                   ORDER BY path DESC, line_no DESC) AS rn FROM paired)
WHERE rn = 1"""

EVENT_TIME_PARSE_SQL = ARCHIVE_LINES_SQL + f""", ev AS (
  SELECT path, line_no, trim(string_split(line, ',')[6], {WHITESPACE_SQL}) AS date,
         trim(string_split(line, ',')[7], {WHITESPACE_SQL}) AS time FROM data
)
SELECT path, line_no, date, time,
  CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND regexp_full_match(time, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN epoch_ms(try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S')) END AS ts_ms
FROM ev"""

_TOPIC_COUNTS = (
    PARSED_MESSAGES_SQL.replace("WITH msg AS", "msg AS", 1)
    .replace("fld AS", "tfld AS").replace("FROM fld", "FROM tfld")
    .replace("typed AS", "ttyped AS").replace("FROM typed", "FROM ttyped")
    .replace("parsed AS", "tparsed AS").replace("FROM parsed", "FROM tparsed")
)

ARCHIVE_TOPIC_RECONCILE_SQL = ARCHIVE_LINES_SQL + ", " + _TOPIC_COUNTS + """,
a AS (SELECT user_id, traj_id, count(DISTINCT ts_ms) AS n_archive FROM kept GROUP BY ALL),
t AS (SELECT user_id, traj_id, count(DISTINCT ts_ms) AS n_topic FROM valid GROUP BY ALL)
SELECT coalesce(a.user_id, t.user_id) AS user_id, coalesce(a.traj_id, t.traj_id) AS traj_id,
       coalesce(n_archive, 0) AS n_archive, coalesce(n_topic, 0) AS n_topic,
       CASE WHEN coalesce(n_archive, 0) = 0 THEN 'topic_only' WHEN coalesce(n_topic, 0) = 0 THEN 'archive_only'
            WHEN n_archive = n_topic THEN 'equal' ELSE 'different' END AS status
FROM a FULL OUTER JOIN t ON a.user_id = t.user_id AND a.traj_id = t.traj_id"""

FEED_FILES_STREAM_SEGMENTS_SQL = ARCHIVE_LINES_SQL + f""", fed AS (
  SELECT *, row_number() OVER (ORDER BY ts_ms, user_id, traj_id, path, line_no) AS position FROM kept
), paired AS (
  SELECT *, coalesce(lag(lat) OVER w, lat) AS prev_lat, coalesce(lag(lon) OVER w, lon) AS prev_lon,
         coalesce(lag(ts_ms) OVER w, ts_ms) AS prev_ts_ms
  FROM fed WINDOW w AS (PARTITION BY user_id, traj_id ORDER BY position)
)
SELECT traj_id || '|' || CAST(9223372036854775807 - ts_ms AS VARCHAR) AS row_key, user_id, traj_id,
       prev_lat, prev_lon, lat, lon, prev_ts_ms, ts_ms, {HAVERSINE_SQL} AS distance_m,
       greatest(ts_ms - prev_ts_ms, 0) AS elapsed_ms, position
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, traj_id, ts_ms, prev_ts_ms ORDER BY position DESC) AS rn
      FROM paired)
WHERE rn = 1"""

TOPIC_TO_ARCHIVE_SQL = f"""
WITH archived AS ({ARCHIVE_LINES_SQL} SELECT user_id, traj_id, ts_ms FROM kept),
sent AS ({PARSED_MESSAGES_SQL}
  SELECT DISTINCT user_id, traj_id, ts_ms, concat_ws(',', {", ".join(field_sql(i) for i in range(2, 9))}) AS line FROM valid
)
SELECT user_id, traj_id, 6 + row_number() OVER (PARTITION BY user_id, traj_id ORDER BY ts_ms, line) AS line_no, line, ts_ms
FROM sent ANTI JOIN archived USING (user_id, traj_id, ts_ms)
WHERE regexp_full_match(user_id, '[0-9]+') AND regexp_full_match(traj_id, '[0-9]{{14}}')"""
