"""DuckDB statement of which readings a release holds, used as a test oracle."""

from trackhop.plans.topic_sql import HAVERSINE_SQL, PARSED_MESSAGES_SQL

# The names that stand for users and tracks depend on a secret and are left out.
RELEASED_READINGS_SQL = f"""
{PARSED_MESSAGES_SQL}, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, traj_id ORDER BY ts_ms, partition, "offset") AS up,
         row_number() OVER (PARTITION BY user_id, traj_id ORDER BY ts_ms DESC, partition DESC, "offset" DESC) AS down
  FROM valid
), private AS (
  SELECT DISTINCT user_id AS owner, lat AS prev_lat, lon AS prev_lon FROM numbered WHERE up = 1 OR down = 1
)
SELECT topic, partition, "offset", lat, lon, ts_ms FROM valid
WHERE NOT EXISTS (FROM private WHERE owner = user_id AND round({HAVERSINE_SQL}, 3) <= 200)"""
