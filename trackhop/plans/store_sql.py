"""DuckDB statements of what the store jobs return with their default parameters."""

from trackhop.plans.topic_sql import PARSED_MESSAGES_SQL, SEGMENTS_CTE

_READ = "rowkey, trajid, lat, lon, alt, ts, userid"
_RT = """rowkey AS row_key, userid AS user_id, trajid AS traj_id, CAST(lat AS DOUBLE) AS lat,
  CAST(lon AS DOUBLE) AS lon, CAST(alt AS DOUBLE) AS alt, ts AS ts_ms"""

STORED_READINGS_TYPED_SQL = f"SELECT {_RT} FROM stored_readings"

STORED_SEGMENTS_TYPED_SQL = """
SELECT rowkey AS row_key, userid AS user_id, trajid AS traj_id, CAST(plat AS DOUBLE) AS prev_lat,
       CAST(plon AS DOUBLE) AS prev_lon, CAST(lon AS DOUBLE) AS lat, CAST(lat AS DOUBLE) AS lon,
       CAST(NULL AS DOUBLE) AS alt, pts AS prev_ts_ms, ts AS ts_ms, dist AS distance_m, tdiffs AS elapsed_ms
FROM stored_segments"""

STORE_KEY_RANGE_SQL = f"""
SELECT {_READ} FROM stored_readings WHERE rowkey >= '001|' AND rowkey < '002|'"""

STORE_KEY_LOOKUP_SQL = f"""
SELECT {_READ} FROM stored_readings
WHERE starts_with(rowkey, (SELECT split_part(min(rowkey), '|', 1) FROM stored_readings) || '|')"""

STORE_KEY_RANGES_ANY_SQL = f"""
SELECT {_READ} FROM stored_readings
WHERE (rowkey >= '000|' AND rowkey < '000|9223370260')
   OR (rowkey > '002|9223370258' AND rowkey <= '002|9223370262')
   OR rowkey IN ('001|9223370261000000807', 'no-such-key')"""

STORE_COMPOSITE_KEY_FILTER_SQL = f"""
SELECT {_READ} FROM stored_readings
WHERE userid >= '000' AND userid <= '001' AND ts >= 1775000000000 AND ts < 1778000000000"""

STORE_ROW_COUNT_SQL = "SELECT 'stored_readings' AS table_name, count(*) AS n FROM stored_readings"

STORE_COUNT_IN_RANGE_SQL = """
SELECT count(alt) AS n FROM stored_readings WHERE rowkey >= '001|' AND rowkey < '002|'"""

STORE_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rowkey) AS INTEGER) AS rank, rowkey, trajid, plat, plon, lon, lat,
       dist, pts, ts, tdiffs
FROM stored_segments ORDER BY rowkey LIMIT 2"""

STORE_NEWEST_FIRST_SQL = """
SELECT userid, row_number() OVER (PARTITION BY userid ORDER BY ts DESC, rowkey) AS newest_rank,
       rowkey, trajid, lat, lon, alt, ts
FROM stored_readings WHERE userid IS NOT NULL AND ts IS NOT NULL"""

TRAJECTORY_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY ts DESC NULLS LAST, rowkey) AS newest_rank,
       rowkey, userid, plat, plon, lon, lat, dist, pts, ts, tdiffs
FROM stored_segments
WHERE starts_with(rowkey, (SELECT split_part(min(rowkey), '|', 1) FROM stored_segments) || '|')"""

STORE_KEY_AUDIT_SQL = """
SELECT rowkey, problem FROM (
  SELECT rowkey, CASE
    WHEN userid IS NULL THEN 'missing_userid'
    WHEN ts IS NULL THEN 'missing_ts'
    WHEN rowkey IS DISTINCT FROM userid || '|' || CAST(9223372036854775807 - ts AS VARCHAR) THEN 'key_mismatch'
    WHEN trajid IS NULL THEN 'missing_trajid'
    WHEN alt = -777 THEN 'invalid_altitude' END AS problem
  FROM stored_readings)
WHERE problem IS NOT NULL"""

STORED_DISTANCE_CHECK_SQL = """
WITH s AS (
  SELECT rowkey, dist, tdiffs, CAST(plat AS DOUBLE) AS prev_lat, CAST(plon AS DOUBLE) AS prev_lon,
         CAST(lon AS DOUBLE) AS lat, CAST(lat AS DOUBLE) AS lon, pts, ts
  FROM stored_segments
  WHERE plat IS NOT NULL AND plon IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
    AND pts IS NOT NULL AND ts IS NOT NULL
), h AS (
  SELECT *, least(greatest(power(sin(radians(lat - prev_lat) / 2), 2)
      + cos(radians(prev_lat)) * cos(radians(lat)) * power(sin(radians(lon - prev_lon) / 2), 2), 0), 1) AS h
  FROM s
), d AS (
  SELECT *, 2 * 6371000 * atan2(sqrt(h), sqrt(1 - h)) AS distance_m, greatest(ts - pts, 0) AS elapsed_ms FROM h
)
SELECT rowkey, distance_m, elapsed_ms,
       coalesce(abs(dist - distance_m) <= 1e-6 * greatest(1, distance_m), false) AS dist_ok,
       coalesce(tdiffs = elapsed_ms, false) AS tdiffs_ok
FROM d"""

READINGS_USER_TRAJECTORIES_SQL = """
SELECT userid AS user_id, count(DISTINCT trajid) AS n_trajectories, min(ts) AS first_ts_ms, max(ts) AS last_ts_ms
FROM stored_readings GROUP BY userid"""

_NEW_READINGS = PARSED_MESSAGES_SQL + """, newr AS (
  SELECT user_id || '|' || CAST(9223372036854775807 - ts_ms AS VARCHAR) AS row_key,
         user_id, traj_id, lat, lon, alt, ts_ms
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, ts_ms
                                     ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn FROM valid)
  WHERE rn = 1
), oldr AS (SELECT """ + _RT + """ FROM stored_readings)"""

UPSERT_READINGS_STORE_SQL = _NEW_READINGS + """
SELECT *, 'topic' AS origin FROM newr
UNION ALL
SELECT *, 'store' AS origin FROM oldr WHERE row_key NOT IN (SELECT row_key FROM newr)"""

DAILY_INCREMENTAL_UPSERT_SQL = _NEW_READINGS + """
SELECT * FROM newr
UNION ALL
SELECT * FROM oldr WHERE row_key NOT IN (SELECT row_key FROM newr)"""

STORE_TOPIC_DELTA_SQL = _NEW_READINGS + """
SELECT coalesce(n.row_key, o.row_key) AS row_key,
  CASE WHEN n.row_key IS NULL THEN 'store_only'
       WHEN o.row_key IS NULL THEN 'topic_only'
       WHEN o.traj_id IS NOT DISTINCT FROM n.traj_id
        AND o.lat IS NOT DISTINCT FROM CAST(CAST(n.lat AS FLOAT) AS DOUBLE)
        AND o.lon IS NOT DISTINCT FROM CAST(CAST(n.lon AS FLOAT) AS DOUBLE)
        AND o.alt IS NOT DISTINCT FROM CAST(CAST(n.alt AS FLOAT) AS DOUBLE)
        AND o.ts_ms IS NOT DISTINCT FROM n.ts_ms AND o.user_id IS NOT DISTINCT FROM n.user_id THEN 'same'
       ELSE 'changed' END AS status
FROM oldr o FULL OUTER JOIN newr n ON o.row_key = n.row_key"""

UPSERT_SEGMENTS_STORE_SQL = PARSED_MESSAGES_SQL + SEGMENTS_CTE + """, news AS (
  SELECT row_key, user_id, traj_id, prev_lat, prev_lon, lat, lon, prev_ts_ms, ts_ms, distance_m, elapsed_ms
  FROM (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY partition DESC, "offset" DESC) AS rk
        FROM segments)
  WHERE rk = 1
), olds AS (
  SELECT rowkey AS row_key, userid AS user_id, trajid AS traj_id, CAST(plat AS DOUBLE) AS prev_lat,
         CAST(plon AS DOUBLE) AS prev_lon, CAST(lon AS DOUBLE) AS lat, CAST(lat AS DOUBLE) AS lon,
         pts AS prev_ts_ms, ts AS ts_ms, dist AS distance_m, tdiffs AS elapsed_ms
  FROM stored_segments
)
SELECT *, 'topic' AS origin FROM news
UNION ALL
SELECT *, 'store' AS origin FROM olds WHERE row_key NOT IN (SELECT row_key FROM news)"""
