"""Tables written as numbered versions, so readers never see a half-written one.

Version ``N`` of a table lives in ``<root>/v=<N>``, or in ``<root>/changes=<N>``
if it holds only the rows that differ from the version before. Spark's
``_SUCCESS`` marker commits it. Readers put the changes on top of the last whole
version, so the previous state stays readable until the next one is complete,
and writing a version that is already committed (a replayed batch) does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackhop.operators.readings import latest_per_key

WHOLE, CHANGES = "v", "changes"
# Readers merge at most so many versions of changes; then a whole one is written.
FOLD_AFTER = 32


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def version_path(root: str, version: int, kind: str = WHOLE) -> str:
    return f"{root.rstrip('/')}/{kind}={version:08d}"


def is_committed(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def _committed(spark: SparkSession, root: str) -> dict[str, list[int]]:
    """Committed version numbers in ascending order, by kind."""
    p, fs = _fs(spark, root)
    found: dict[str, list[int]] = {WHOLE: [], CHANGES: []}
    for st in fs.listStatus(p) if fs.exists(p) else []:
        kind, _, number = st.getPath().getName().partition("=")
        if kind in found and st.isDirectory() and is_committed(spark, str(st.getPath())):
            found[kind].append(int(number))
    return {kind: sorted(numbers) for kind, numbers in found.items()}


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(set().union(*_committed(spark, root).values()))


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` unless that version is already committed."""
    path = version_path(root, version)
    if not is_committed(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)
    return path


def write_changes(df: DataFrame, root: str, version: int, key: str = "row_key") -> str:
    """Write rows that are new or differ, one per ``key``, as version ``version``.

    Nothing else of the table is read or written, but for one time in ``FOLD_AFTER``,
    when the changes are folded into a new whole version. Each file holds a
    stretch of keys, so its Parquet statistics tell readers whether to open it.
    """
    spark, path = df.sparkSession, version_path(root, version, CHANGES)
    if not is_committed(spark, path):
        df.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)
    if len(_changes_since_whole(spark, root)[1]) >= FOLD_AFTER:
        fold_changes(spark, root, key)
    return path


def fold_changes(spark: SparkSession, root: str, key: str = "row_key") -> str:
    """Write the latest state as a whole version, which readers then use alone."""
    return write_version(read_latest(spark, root, key), root, committed_versions(spark, root)[-1])


def _changes_since_whole(spark: SparkSession, root: str) -> tuple[int | None, list[int]]:
    found = _committed(spark, root)
    whole = found[WHOLE][-1] if found[WHOLE] else None
    return whole, [v for v in found[CHANGES] if whole is None or v > whole]


def read_latest(spark: SparkSession, root: str, key: str = "row_key") -> DataFrame | None:
    """The table as of the last committed version; of the rows with one ``key``, the latest."""
    whole, changes = _changes_since_whole(spark, root)
    if whole is None:
        return None
    table = spark.read.parquet(version_path(root, whole))
    if not changes:
        return table
    changed = spark.read.option("basePath", root).parquet(*(version_path(root, v, CHANGES) for v in changes))
    newest = latest_per_key(changed, [key], [CHANGES], table.columns)
    return table.join(changed.select(key), key, "left_anti").select(table.columns).union(newest.select(table.columns))
