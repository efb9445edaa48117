"""Column expressions shared by every job: geometry, time, keys and text."""

from trackhop.functions.geo import EARTH_RADIUS_M, FEET_TO_M, haversine_m, distance_3d_m
from trackhop.functions.keys import MAX_LONG, reversed_time_key
from trackhop.functions.text import WHITESPACE, decode_utf8, field, split_fields, strip_ws
from trackhop.functions.timeparse import strict_utc_millis, utc_day

__all__ = [
    "EARTH_RADIUS_M",
    "FEET_TO_M",
    "MAX_LONG",
    "WHITESPACE",
    "decode_utf8",
    "distance_3d_m",
    "field",
    "haversine_m",
    "reversed_time_key",
    "split_fields",
    "strict_utc_millis",
    "strip_ws",
    "utc_day",
]
