"""DuckDB statements of what the streaming jobs leave behind once the whole topic is read."""

from trackhop.plans.topic_sql import (
    HAVERSINE_SQL,
    PARSED_MESSAGES_SQL,
    TOPIC_BATCH_READINGS_SQL,
    TOPIC_QUARANTINE_SQL,
)

# Pairing in arrival order within (user, trajectory); of segments with one
# key, the last to arrive remains.
_ARRIVAL_SEGMENTS = f""", arr AS (
  SELECT *, coalesce(lag(lat) OVER w, lat) AS prev_lat, coalesce(lag(lon) OVER w, lon) AS prev_lon,
         coalesce(lag(ts_ms) OVER w, ts_ms) AS prev_ts_ms
  FROM valid WINDOW w AS (PARTITION BY user_id, traj_id ORDER BY "timestamp", partition, "offset")
), ssegments AS (
  SELECT traj_id || '|' || CAST(9223372036854775807 - ts_ms AS VARCHAR) AS row_key, user_id, traj_id,
         prev_lat, prev_lon, lat, lon, prev_ts_ms, ts_ms, {HAVERSINE_SQL} AS distance_m,
         greatest(ts_ms - prev_ts_ms, 0) AS elapsed_ms, partition, "offset"
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, traj_id, ts_ms, prev_ts_ms
                                     ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn FROM arr)
  WHERE rn = 1
)"""

TOPIC_STREAM_SEGMENTS_SQL = PARSED_MESSAGES_SQL + _ARRIVAL_SEGMENTS + "\nSELECT * FROM ssegments"

TOPIC_STREAM_READINGS_SQL = TOPIC_BATCH_READINGS_SQL

TOPIC_STREAM_QUARANTINE_SQL = TOPIC_QUARANTINE_SQL

STREAM_DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key, value,
       CAST("timestamp" AS TIMESTAMP) AS "timestamp"
FROM feed_messages"""

STREAM_LATE_POINTS_SQL = PARSED_MESSAGES_SQL + _ARRIVAL_SEGMENTS + """
SELECT user_id, traj_id, ts_ms, prev_ts_ms, prev_ts_ms - ts_ms AS lag_ms, distance_m, partition, "offset"
FROM ssegments WHERE ts_ms < prev_ts_ms"""

STREAM_TRAJECTORY_TOTALS_SQL = PARSED_MESSAGES_SQL + _ARRIVAL_SEGMENTS + """
SELECT user_id, traj_id, count(*) AS n_segments, sum(distance_m) AS distance_m,
       CAST(sum(elapsed_ms) AS BIGINT) AS duration_ms, max(ts_ms) AS last_ts_ms
FROM ssegments GROUP BY ALL"""

STREAM_TOP_DISTANCE_SQL = PARSED_MESSAGES_SQL + _ARRIVAL_SEGMENTS + """
SELECT CAST(row_number() OVER (ORDER BY distance_m DESC, user_id, traj_id) AS INTEGER) AS rank,
       user_id, traj_id, distance_m
FROM (SELECT user_id, traj_id, sum(distance_m) AS distance_m FROM ssegments GROUP BY ALL)
ORDER BY rank LIMIT 10"""

STREAM_USER_COLLECTION_PERIOD_SQL = PARSED_MESSAGES_SQL + """
SELECT user_id, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(*) AS n_readings
FROM valid GROUP BY user_id"""

# A reading that arrives more than ten minutes after the last one of its trajectory opens a new run.
STREAM_TRAJECTORY_IDLE_CLOSE_SQL = PARSED_MESSAGES_SQL + f""", gaps AS (
  SELECT *, coalesce("timestamp" - lag("timestamp") OVER w > INTERVAL 10 MINUTE, true) AS opens
  FROM valid WINDOW w AS (PARTITION BY user_id, traj_id ORDER BY "timestamp", partition, "offset")
), runs AS (
  SELECT *, sum(opens::INTEGER) OVER w AS run
  FROM gaps WINDOW w AS (PARTITION BY user_id, traj_id ORDER BY "timestamp", partition, "offset")
), hops AS (
  SELECT *, coalesce(lag(lat) OVER w, lat) AS prev_lat, coalesce(lag(lon) OVER w, lon) AS prev_lon,
         coalesce(lag(ts_ms) OVER w, ts_ms) AS prev_ts_ms,
         min("timestamp") OVER (PARTITION BY user_id, traj_id, run) AS opened_at,
         max("timestamp") OVER (PARTITION BY user_id, traj_id, run) AS last_at
  FROM runs WINDOW w AS (PARTITION BY user_id, traj_id, run ORDER BY "timestamp", partition, "offset")
), kept AS (
  SELECT *, {HAVERSINE_SQL} AS distance_m FROM hops
  WHERE (SELECT max("timestamp") FROM feed_messages) - last_at > INTERVAL 10 MINUTE
  QUALIFY row_number() OVER (PARTITION BY user_id, traj_id, run, ts_ms, prev_ts_ms ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
)
SELECT user_id, traj_id, opened_at::TIMESTAMP AS opened_at, last_at::TIMESTAMP AS last_at, count(*) AS n_segments, sum(distance_m) AS distance_m,
       sum(greatest(ts_ms - prev_ts_ms, 0))::BIGINT AS duration_ms, max(ts_ms) AS last_ts_ms
FROM kept GROUP BY ALL"""
