"""DuckDB statements of the mobility jobs' results, used as test oracles."""

from trackhop.plans.topic_sql import HAVERSINE_SQL, PARSED_MESSAGES_SQL

# Every cell is told the cells before it that it can be reached from; the first of them names the area.
POPULAR_AREAS_SQL = f"""
WITH RECURSIVE placed AS (
  SELECT user_id, traj_id, floor(lat * 100)::BIGINT AS y, (floor(lon * 100)::BIGINT % 36000 + 36000) % 36000 AS x
  FROM ({PARSED_MESSAGES_SQL} SELECT * FROM valid)
), popular AS (
  SELECT y, x FROM placed GROUP BY ALL HAVING count(DISTINCT user_id) >= 2
), touching AS (
  SELECT a.y AS y1, a.x AS x1, b.y AS y2, b.x AS x2
  FROM popular a, (VALUES (-1), (0), (1)) dy(dy), (VALUES (-1), (0), (1)) dx(dx), popular b
  WHERE b.y = a.y + dy AND b.x = (a.x + dx + 36000) % 36000
), reached AS (
  SELECT y, x, y AS y0, x AS x0 FROM popular
  UNION
  SELECT y2, x2, y0, x0 FROM reached JOIN touching ON y = y1 AND x = x1 WHERE (y0, x0) < (y2, x2)
), named AS (
  SELECT y, x, min((y0, x0)) AS area FROM reached GROUP BY ALL
)
SELECT min((y, x))[1] AS lat_cell, min((y, x))[2] AS lon_cell, count(DISTINCT (y, x)) AS n_cells,
       count(DISTINCT user_id) AS n_users, count(DISTINCT (user_id, traj_id)) AS n_trajectories,
       count(*) AS n_readings
FROM placed JOIN named USING (y, x) GROUP BY area"""


USER_ENCOUNTERS_SQL = f"""
{PARSED_MESSAGES_SQL}, near_in_time AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b, a.ts_ms AS ts_a, b.ts_ms AS ts_b,
         a.lat AS prev_lat, a.lon AS prev_lon, b.lat AS lat, b.lon AS lon
  FROM valid a JOIN valid b
    ON a.user_id < b.user_id AND b.ts_ms >= a.ts_ms - 300000 AND b.ts_ms <= a.ts_ms + 300000
), contact AS (
  SELECT *, {HAVERSINE_SQL} AS distance_m FROM near_in_time
), seen AS (
  SELECT user_a, user_b, distance_m, unnest([ts_a, ts_b]) AS ts_ms FROM contact WHERE round(distance_m, 3) <= 100
)
SELECT user_a, user_b, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
       count(DISTINCT ts_ms // 86400000) AS n_days, min(distance_m) AS min_distance_m
FROM seen GROUP BY ALL"""

HEAT_MAP_TILES_SQL = f"""
{PARSED_MESSAGES_SQL}, placed AS (
  SELECT user_id, (floor((lon + 180) / 360 * 65536)::BIGINT % 65536 + 65536) % 65536 AS x16,
         floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * 65536)::BIGINT AS y16
  FROM valid WHERE lat BETWEEN -85.0511 AND 85.0511
)
SELECT zoom::INTEGER AS zoom, x16 >> (16 - zoom) AS x, y16 >> (16 - zoom) AS y, count(*) AS n_readings,
       count(DISTINCT user_id) AS n_users
FROM placed, range(17) AS zooms(zoom) GROUP BY ALL"""

# For every full minute of a trajectory, all its readings are searched for the nearest on either side.
TRAJECTORY_MINUTE_POSITIONS_SQL = f"""
{PARSED_MESSAGES_SQL}, spans AS (
  SELECT user_id, traj_id, range((min(ts_ms) + 59999) // 60000, max(ts_ms) // 60000 + 1) AS steps
  FROM valid GROUP BY user_id, traj_id
), minutes AS (
  SELECT user_id, traj_id, unnest(steps) * 60000 AS at_ms FROM spans
), around AS (
  SELECT user_id, traj_id, at_ms,
         max({{'t': ts_ms, 'p': partition, 'o': "offset", 'lat': lat, 'lon': lon, 'alt': alt}}) FILTER (ts_ms <= at_ms) AS a,
         min({{'t': ts_ms, 'p': partition, 'o': "offset", 'lat': lat, 'lon': lon, 'alt': alt}}) FILTER (ts_ms > at_ms) AS b
  FROM minutes JOIN valid USING (user_id, traj_id) GROUP BY ALL
), shares AS (
  SELECT *, a.t = at_ms AS measured, CASE WHEN a.t = at_ms THEN 0 ELSE (at_ms - a.t) / (b.t - a.t) END AS share,
         CASE WHEN b.lon - a.lon >= 180 THEN -360 WHEN b.lon - a.lon < -180 THEN 360 ELSE 0 END AS turn
  FROM around
), found AS (
  SELECT *, CASE WHEN measured THEN a.lon ELSE a.lon + (b.lon - a.lon + turn) * share END AS east FROM shares
  WHERE measured OR b.t - a.t <= 300000
)
SELECT user_id, traj_id, at_ms, CASE WHEN measured THEN a.lat ELSE a.lat + (b.lat - a.lat) * share END AS lat,
       CASE WHEN east >= 180 THEN east - 360 WHEN east < -180 THEN east + 360 ELSE east END AS lon,
       CASE WHEN measured THEN a.alt ELSE a.alt + (b.alt - a.alt) * share END AS alt, measured
FROM found"""
