"""Versioned Parquet tables on any Hadoop file system, published atomically.

A table is a folder of immutable versions ``v-<time>-<id>``. Spark's job commit writes
``_SUCCESS`` only after every file of a version is in place, and readers take the newest
version that has it, so they never see a partial table; an interrupted write leaves an
uncommitted version that readers ignore and the next publish removes.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v-"
_KEEP_VERSIONS = 2
# Folders this process created: the only ones its clean-up may remove.
_MADE_THIS_RUN: set[str] = set()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for tables this engine writes.

    ``metermart.warehouse`` names it when set; otherwise it is a folder under the cluster's
    shared ``spark.checkpoint.dir``.
    """
    w = spark.conf.get("metermart.warehouse", None)
    if w:
        return w.rstrip("/")
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for written tables")
    return d.rstrip("/") + "/metermart"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def expand_files(spark: SparkSession, patterns: list[str] | str) -> list[str]:
    """Files matching glob patterns (or plain paths), expanded on the cluster file system."""
    if isinstance(patterns, str):
        patterns = [patterns]
    out = []
    for pattern in patterns:
        fs, p = _fs(spark, pattern)
        matches = fs.globStatus(p) or []
        for st in matches:
            if st.isDirectory():
                out.extend(sorted(c.getPath().toString() for c in fs.listStatus(st.getPath())
                                  if c.isFile() and not c.getPath().getName().startswith(("_", "."))))
            else:
                out.append(st.getPath().toString())
    return sorted(set(out))


def list_files_and_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file (a CSV header)."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line or ""


def _delete(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    return [v for v in list_dirs(spark, table_dir)
            if v.startswith(_VERSION_PREFIX) and exists(spark, f"{table_dir}/{v}/_SUCCESS")]


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed version, found walking back from the newest folder."""
    for v in reversed(list_dirs(spark, table_dir)):
        if v.startswith(_VERSION_PREFIX) and exists(spark, f"{table_dir}/{v}/_SUCCESS"):
            return f"{table_dir}/{v}"
    return None


def _recent_committed(spark: SparkSession, table_dir: str, n: int) -> set[str]:
    recent = []
    for v in reversed(list_dirs(spark, table_dir)):
        if len(recent) == n:
            break
        if v.startswith(_VERSION_PREFIX) and exists(spark, f"{table_dir}/{v}/_SUCCESS"):
            recent.append(v)
    return set(recent)


def publish(df: DataFrame, table_dir: str, files: int | None = 1,
            sort_by: list[str] | None = None, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new current version of ``table_dir`` and return its path.

    ``files`` bounds the number of output files for small tables such as the mart; pass
    None to keep the upstream partitioning for large ones.
    """
    spark = df.sparkSession
    version = f"{_VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = f"{table_dir}/{version}"
    _MADE_THIS_RUN.add(target)
    out = df
    if files is not None:
        out = out.repartition(files)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    _cleanup(spark, table_dir, keep=version)
    return target


def _cleanup(spark: SparkSession, table_dir: str, keep: str) -> None:
    """Remove superseded versions that this process wrote itself (never older runs' data).

    The newest committed versions stay, so a reader that listed the table a moment ago
    can still finish.
    """
    recent = _recent_committed(spark, table_dir, _KEEP_VERSIONS)
    for v in list_dirs(spark, table_dir):
        path = f"{table_dir}/{v}"
        if v != keep and v not in recent and v < keep and path in _MADE_THIS_RUN:
            _delete(spark, path)
            _MADE_THIS_RUN.discard(path)


def publish_once(df: DataFrame, table_dir: str, files: int | None = None) -> str:
    """Publish ``df`` unless the table already has a committed version; return that version.

    For inputs that are immutable once landed (a named batch): a rerun finds the committed
    copy and writes nothing, and an interrupted attempt is ignored and written again.
    """
    current = current_version(df.sparkSession, table_dir)
    return current if current is not None else publish(df, table_dir, files=files)


def new_attempt(parent_dir: str, key: str) -> str:
    """A fresh folder ``<parent>/<key>/attempt=<id>`` for one write of a replayable unit.

    A replayed micro-batch writes a new attempt instead of replacing the old one; every
    committed attempt of a key holds the same rows, and readers take exactly one.
    """
    path = f"{parent_dir}/{key}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    _MADE_THIS_RUN.add(path)
    return path


_COMPACT_KEY = "batch_id=compact"


def latest_compaction(spark: SparkSession, parent_dir: str) -> tuple[int, str] | None:
    """(highest batch id merged, folder) of the newest committed compaction of partials."""
    best = None
    for a in list_dirs(spark, f"{parent_dir}/{_COMPACT_KEY}"):
        upto = a.removeprefix("attempt=").split("-", 1)[0]
        path = f"{parent_dir}/{_COMPACT_KEY}/{a}"
        if upto.isdigit() and exists(spark, f"{path}/_SUCCESS") and (best is None or int(upto) > best[0]):
            best = (int(upto), path)
    return best


def committed_attempts(spark: SparkSession, parent_dir: str) -> list[str]:
    """One committed attempt folder per key under ``parent_dir`` (the earliest of each).

    Keys ``batch_id=<n>`` covered by the newest compaction are replaced by it.
    """
    compaction = latest_compaction(spark, parent_dir)
    covered = compaction[0] if compaction else -1
    chosen = [compaction[1]] if compaction else []
    for key in list_dirs(spark, parent_dir):
        if key == _COMPACT_KEY:
            continue
        n = key.removeprefix("batch_id=")
        if n.isdigit() and int(n) <= covered:
            continue
        for a in list_dirs(spark, f"{parent_dir}/{key}"):
            if a.startswith("attempt=") and exists(spark, f"{parent_dir}/{key}/{a}/_SUCCESS"):
                chosen.append(f"{parent_dir}/{key}/{a}")
                break
    return chosen


def compact_attempts(spark: SparkSession, parent_dir: str, merge, min_keys: int = 64) -> str | None:
    """Merge the committed partials into one compaction once ``min_keys`` have piled up.

    ``merge`` re-aggregates partial rows (sums, maxima), so merging a compaction with newer
    partials later gives the same result. The compaction is a new attempt folder; nothing
    is deleted, and an unfinished one (no ``_SUCCESS``) is ignored.
    """
    paths = committed_attempts(spark, parent_dir)
    if len(paths) < min_keys:
        return None
    ids = [int(p.rsplit("/batch_id=", 1)[1].split("/", 1)[0]) for p in paths if f"/{_COMPACT_KEY}/" not in p]
    if not ids:
        return None
    parts = spark.read.option("basePath", parent_dir).parquet(*paths).drop("batch_id", "attempt")
    target = new_attempt(parent_dir, _COMPACT_KEY).replace("attempt=", f"attempt={max(ids):020d}-", 1)
    _MADE_THIS_RUN.add(target)
    merge(parts).coalesce(1).write.parquet(target)
    return target


def read_attempts(spark: SparkSession, parent_dir: str, schema=None) -> DataFrame | None:
    """The union of one committed attempt per key, with ``key=value`` folders as columns."""
    paths = committed_attempts(spark, parent_dir)
    if not paths:
        return None
    reader = spark.read.option("basePath", parent_dir)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(path)


_FULL = "-full"


def publish_partitions(df: DataFrame, table_dir: str, partition_col: str, full: bool = False) -> str:
    """Write ``df`` as a new delta ``delta=<id>`` holding whole partitions of ``partition_col``.

    Readers (``read_latest_partitions``) take each partition from the newest committed
    delta that holds it, so a delta replaces its partitions without deleting anything.
    A ``full`` delta holds every partition (a snapshot): readers ignore older deltas.
    """
    target = f"{table_dir}/delta={time.time_ns():020d}-{uuid.uuid4().hex[:8]}{_FULL if full else ''}"
    _MADE_THIS_RUN.add(target)
    df.write.partitionBy(partition_col).parquet(target)
    return target


def _live_deltas(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed deltas from the newest committed full snapshot on, oldest first.

    Walks back from the newest delta and stops at that snapshot, so the commit checks are
    bounded by the deltas written since it, not by the table's whole history.
    """
    live = []
    for d in reversed([d for d in list_dirs(spark, table_dir) if d.startswith("delta=")]):
        if not exists(spark, f"{table_dir}/{d}/_SUCCESS"):
            continue
        live.append(d)
        if d.endswith(_FULL):
            break
    return list(reversed(live))


def snapshot_partitions(spark: SparkSession, table_dir: str, partition_col: str, min_deltas: int = 64) -> str | None:
    """Write a full snapshot once ``min_deltas`` deltas have piled up since the last one."""
    if len(_live_deltas(spark, table_dir)) < min_deltas:
        return None
    current = read_latest_partitions(spark, table_dir, partition_col)
    return publish_partitions(current, table_dir, partition_col, full=True)


def read_latest_partitions(spark: SparkSession, table_dir: str, partition_col: str) -> DataFrame | None:
    """Every partition of a delta table, each from the newest committed delta holding it."""
    prefix = f"{partition_col}="
    deltas = _live_deltas(spark, table_dir)
    chosen: dict[str, str] = {}
    for v in reversed(deltas):
        for part in list_dirs(spark, f"{table_dir}/{v}"):
            if part.startswith(prefix) and part not in chosen:
                chosen[part] = f"{table_dir}/{v}/{part}"
    if not chosen:
        return None
    reader = spark.read.option("basePath", table_dir)
    return reader.parquet(*sorted(chosen.values())).drop("delta")


def read_current_tables(spark: SparkSession, parent_dir: str) -> DataFrame | None:
    """The union of the current versions of every versioned table under ``parent_dir``."""
    paths = [p for p in (current_version(spark, f"{parent_dir}/{t}") for t in list_dirs(spark, parent_dir)) if p]
    if not paths:
        return None
    return spark.read.parquet(*paths)
