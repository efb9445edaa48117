"""trackhop: GPS-trajectory analytics on Spark.

Position readings arrive from track-file archives or a message topic. The
library parses them, sets bad lines aside, pairs each reading with the
previous reading of its trajectory into a movement *segment* (great-circle
distance and elapsed time), keeps readings and segments in keyed Parquet
tables and reports on them. Batch and streaming jobs share the same
DataFrame transforms.
"""

__version__ = "0.1.0"
