"""Reading a track archive from a folder tree equals reading it from the table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from trackhop.sources.archive import archive_lines, read_archive_files, user_folder_glob
from trackhop.sources.tables import track_files


def test_user_folder_glob():
    assert user_folder_glob(7, 9) == "{007,008,009}"
    assert user_folder_glob(999, 1000) == "{999,1000}"


def test_folder_tree_matches_table(spark, tmp_dir):
    files = track_files(spark, data_dir("odd")).select("path", "content").collect()
    for r in files:
        p = os.path.join(tmp_dir, r["path"])
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "w", encoding="utf-8", newline="") as fh:
            fh.write(r["content"])
    cols = ["user_id", "traj_id", "name", "line_no", "line"]

    def shaped(df):
        return df.withColumn("name", F.regexp_extract("path", r"([^/]+)$", 1)).select(*cols)

    from_tree = shaped(archive_lines(read_archive_files(spark, tmp_dir, 0, 1)))
    from_table = shaped(archive_lines(track_files(spark, data_dir("odd")), 0, 1))
    assert_same_rows(from_tree.collect(), from_table.collect(), cols)
    users = {r["user_id"] for r in from_tree.select("user_id").distinct().collect()}
    assert users <= {"000", "001"}
