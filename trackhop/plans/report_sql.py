"""DuckDB statements of what the report jobs return, used as test oracles."""

REPORT_TRAJECTORY_DISTANCE_SQL = """
SELECT trajid AS traj_id, sum(dist) AS distance_m, count(*) AS n_segments
FROM stored_segments GROUP BY trajid"""

REPORT_TRAJECTORY_DURATION_SQL = """
SELECT trajid AS traj_id, CAST(sum(tdiffs) AS BIGINT) AS duration_ms, max(ts) - min(ts) AS span_ms
FROM stored_segments GROUP BY trajid"""

REPORT_TOP_DISTANCE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY distance_m DESC NULLS LAST, traj_id ASC NULLS LAST) AS INTEGER) AS rank,
       traj_id, distance_m
FROM (SELECT trajid AS traj_id, sum(dist) AS distance_m FROM stored_segments GROUP BY trajid)
ORDER BY rank LIMIT 10"""

REPORT_TOP_DURATION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY duration_ms DESC NULLS LAST, traj_id ASC NULLS LAST) AS INTEGER) AS rank,
       traj_id, duration_ms
FROM (SELECT trajid AS traj_id, CAST(sum(tdiffs) AS BIGINT) AS duration_ms FROM stored_segments GROUP BY trajid)
ORDER BY rank LIMIT 10"""

REPORT_TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_trajectories DESC, user_id ASC NULLS LAST) AS INTEGER) AS rank,
       user_id, n_trajectories
FROM (SELECT userid AS user_id, count(DISTINCT trajid) AS n_trajectories FROM stored_segments GROUP BY userid)
ORDER BY rank LIMIT 10"""

REPORT_COLLECTION_PERIOD_SQL = """
SELECT userid AS user_id, min(ts) AS first_ts_ms, max(ts) AS last_ts_ms FROM stored_segments GROUP BY userid"""

REPORT_ROW_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_key) AS INTEGER) AS rank, row_key
FROM (SELECT DISTINCT rowkey AS row_key FROM stored_segments WHERE rowkey IS NOT NULL)
ORDER BY rank LIMIT 24"""

REPORT_DISTINCT_USERS_SQL = """
SELECT DISTINCT userid AS user_id FROM stored_segments ORDER BY user_id ASC NULLS FIRST LIMIT 11"""
