"""New track files in an archive's folders."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from trackhop.sources.archive import HEADER_LINES

# Readers skip the header, so its text is free.
HEADER = "Saved from the topic; altitudes are in feet" + "\n" * HEADER_LINES
TRACK = ["user_id", "traj_id"]


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def write_track_files(lines: DataFrame, root: str, run: str) -> DataFrame:
    """Write ``archive/<user_id>/Trajectory/<traj_id>-<run>.plt`` below ``root`` for every trajectory of ``lines``.

    ``lines`` holds ``user_id``, ``traj_id``, ``line_no`` and ``line``. A name
    of its own for each ``run`` leaves earlier files unchanged. A file is
    written line by line, so its size is not bound by memory, and gets its name
    once it is complete; a repeated task replaces it with its equal. ``root``
    must be shared by all executors. Returns ``path`` and ``n_lines`` of each
    file; the files are written when these rows are read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _open(root)
        attempt = TaskContext.get().taskAttemptId()
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (user, track), found in groupby(rows, key=lambda row: row[:2]):
            folder = f"archive/{user}/Trajectory"
            name = f"{track}-{run}.plt"
            unfinished = f"{base}/unfinished-{run}/{user}-{track}-{attempt}"
            for made in (f"{base}/{folder}", f"{base}/unfinished-{run}"):
                files.create_dir(made, recursive=True)
            n = 0
            with files.open_output_stream(unfinished, compression=None) as out:
                out.write(HEADER.encode())
                for *_, line in found:
                    out.write(f"{line}\n".encode())
                    n += 1
            files.move(unfinished, f"{base}/{folder}/{name}")
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_lines": [n]})

    ordered = lines.repartition(*TRACK).sortWithinPartitions(*TRACK, "line_no").select(*TRACK, "line")
    return ordered.mapInArrow(write, "path string, n_lines bigint")
