"""DuckDB statements of the history, trip and repair jobs' results, used as test oracles."""

from trackhop.plans.archive_sql import ARCHIVE_LINES_SQL
from trackhop.plans.topic_sql import HAVERSINE_SQL, PARSED_MESSAGES_SQL, SEGMENTS_CTE

FULL_HISTORY_REBUILD_SQL = f"""
WITH topic AS (
  SELECT user_id, traj_id, ts_ms, lat, lon, alt FROM ({PARSED_MESSAGES_SQL} SELECT * FROM valid)
  QUALIFY row_number() OVER (PARTITION BY user_id, traj_id, ts_ms
                             ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
), archive AS (
  SELECT user_id, traj_id, ts_ms, lat, lon, alt FROM ({ARCHIVE_LINES_SQL} SELECT * FROM parsed WHERE reason IS NULL)
  QUALIFY row_number() OVER (PARTITION BY user_id, traj_id, ts_ms ORDER BY path DESC, line_no DESC) = 1
), store AS (
  SELECT userid AS user_id, trajid AS traj_id, ts AS ts_ms, lat::DOUBLE AS lat, lon::DOUBLE AS lon, alt::DOUBLE AS alt
  FROM stored_readings
  WHERE userid IS NOT NULL AND trajid IS NOT NULL AND ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
    AND alt IS DISTINCT FROM -777
  QUALIFY row_number() OVER (PARTITION BY userid, trajid, ts ORDER BY rowkey DESC) = 1
), every AS (
  SELECT *, 1 AS source FROM topic UNION ALL SELECT *, 2 FROM archive UNION ALL SELECT *, 3 FROM store
), fixes AS (
  SELECT *, bool_or(source = 1) OVER f AS in_topic, bool_or(source = 2) OVER f AS in_archive,
         bool_or(source = 3) OVER f AS in_store
  FROM every
  WINDOW f AS (PARTITION BY user_id, traj_id, ts_ms)
  QUALIFY row_number() OVER (PARTITION BY user_id, traj_id, ts_ms ORDER BY source) = 1
), paired AS (
  SELECT *, coalesce(lag(lat) OVER w, lat) AS prev_lat, coalesce(lag(lon) OVER w, lon) AS prev_lon,
         coalesce(lag(ts_ms) OVER w, ts_ms) AS prev_ts_ms
  FROM fixes WINDOW w AS (PARTITION BY user_id, traj_id ORDER BY ts_ms)
)
SELECT *, {HAVERSINE_SQL} AS distance_m, ts_ms - prev_ts_ms AS elapsed_ms FROM paired"""

ORIGIN_DESTINATION_FLOWS_SQL = PARSED_MESSAGES_SQL + SEGMENTS_CTE + """
, ends AS (
  SELECT user_id, traj_id, first_value(lat) OVER w AS lat1, first_value(lon) OVER w AS lon1,
         last_value(lat) OVER w AS lat2, last_value(lon) OVER w AS lon2
  FROM valid
  WINDOW w AS (PARTITION BY user_id, traj_id ORDER BY ts_ms, partition, "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), totals AS (
  SELECT user_id, traj_id, sum(distance_m) AS distance_m, sum(elapsed_ms) AS duration_ms FROM segments GROUP BY ALL
)
SELECT floor(lat1 * 10)::BIGINT AS from_lat, (floor(lon1 * 10)::BIGINT % 3600 + 3600) % 3600 AS from_lon,
       floor(lat2 * 10)::BIGINT AS to_lat, (floor(lon2 * 10)::BIGINT % 3600 + 3600) % 3600 AS to_lon,
       count(*) AS n_trips, count(DISTINCT user_id) AS n_users,
       avg(distance_m) AS mean_distance_m, avg(duration_ms) AS mean_duration_ms
FROM (SELECT DISTINCT * FROM ends) JOIN totals USING (user_id, traj_id)
GROUP BY ALL"""

STREAM_LATEST_POSITIONS_SQL = PARSED_MESSAGES_SQL + """
SELECT user_id, traj_id, lat, lon, alt, ts_ms, partition, "offset" FROM valid
QUALIFY row_number() OVER (PARTITION BY user_id
                           ORDER BY ts_ms DESC, "timestamp" DESC, partition DESC, "offset" DESC) = 1"""

BACKFILL_SEGMENT_USERS_SQL = """
WITH owned AS (
  SELECT *, split_part(rowkey, '|', 1) AS owner, split_part(rowkey, '|', 2) AS at FROM stored_readings
), pairs AS (
  SELECT s.rowkey, r.owner,
         coalesce(r.at = split_part(s.rowkey, '|', 2) AND r.lat = s.lon AND r.lon = s.lat, false) AS here
  FROM stored_segments s JOIN owned r ON r.trajid = split_part(s.rowkey, '|', 1)
  WHERE s.userid IS NULL
), candidates AS (
  SELECT rowkey, count(DISTINCT owner) AS n, min(owner) AS owner,
         count(DISTINCT owner) FILTER (here) AS n_here, min(owner) FILTER (here) AS owner_here
  FROM pairs GROUP BY rowkey
), found AS (
  SELECT s.rowkey, s.userid, CASE WHEN n = 1 THEN owner WHEN n_here = 1 THEN owner_here END AS filled
  FROM stored_segments s LEFT JOIN candidates USING (rowkey)
)
SELECT rowkey, coalesce(userid, filled) AS user_id,
       CASE WHEN userid IS NOT NULL THEN 'kept' WHEN filled IS NOT NULL THEN 'filled' ELSE 'unknown' END AS status
FROM found"""

ERASE_USER_DATA_SQL = """
WITH tracks AS (
  SELECT trajid AS t FROM stored_readings WHERE userid = '001' OR starts_with(rowkey, '001|')
  UNION SELECT split_part(rowkey, '|', 1) FROM stored_segments WHERE userid = '001'
), marked AS (
  SELECT 'track_files' AS table_name, regexp_matches(path, '(^|/)archive/001/') AS gone FROM track_files
  UNION ALL
  SELECT 'feed_messages', regexp_matches(decode(value, 'replace'), '^[ \\t\\n\\v\\f\\r]*001[ \\t\\n\\v\\f\\r]*(,|$)')
                          OR coalesce(starts_with(decode(key, 'replace'), '001|'), false) FROM feed_messages
  UNION ALL
  SELECT 'stored_readings', userid = '001' OR starts_with(rowkey, '001|') FROM stored_readings
  UNION ALL
  SELECT 'stored_segments', coalesce(userid = '001', false)
         OR EXISTS (SELECT 1 FROM tracks WHERE t = split_part(rowkey, '|', 1)) FROM stored_segments
)
SELECT table_name, count(*) FILTER (gone) AS n_removed, count(*) FILTER (gone IS NOT TRUE) AS n_kept
FROM marked GROUP BY table_name"""
