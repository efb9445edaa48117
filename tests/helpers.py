"""Small builders for test inputs."""

from __future__ import annotations

from datetime import datetime, timedelta

from trackhop import schemas

BASE = datetime(2026, 3, 2, 0, 0, 0)


def equator_line(user: str, traj: str, seconds: int, lon: float, alt: float = 10.0) -> str:
    """A feed line for a point on the equator at ``BASE + seconds``."""
    t = BASE + timedelta(seconds=seconds)
    return f"{user},{traj},0,{lon},0,{alt},0,{t:%Y-%m-%d},{t:%H:%M:%S}"


def messages(spark, lines, partition: int = 0, key: bytes | None = None, start_offset: int = 0):
    """Kafka-shaped rows, arriving in list order (timestamp and offset increase)."""
    rows = [
        (key, None if line is None else line.encode("utf-8"), "t", partition, start_offset + i,
         BASE + timedelta(milliseconds=start_offset + i), 0)
        for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, schemas.FEED_MESSAGES)


def points(spec: str):
    """``'a:0:0 a:10:0.001'`` as (user, seconds, lon) triples."""
    out = []
    for p in spec.split():
        u, s, lon = p.split(":")
        out.append((u, int(s), float(lon)))
    return out
