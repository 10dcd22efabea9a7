"""A folder of versioned Parquet tables, runs and append-only logs.

Plain Parquet has no UPDATE or MERGE. A table that is replaced is written
as a new version folder ``<root>/<name>/v000001``. A table whose rows are
updated in small numbers (sync statuses of a huge bank table) gets change
sets instead: each run commits only the changed rows under
``<root>/<name>/changes/c000001``, readers apply the newest change per key
over the latest full version, and ``compact`` folds the changes into a new
full version (its folder records the last change set it contains). A
version or change set counts only once Spark's job commit has written its
``_SUCCESS`` marker, so a crashed write is never read. Append-only tables
(the delivery log) are written with ``mode("append")`` partitioned by
date and never rewritten.

The root is a shared folder (HDFS, object store or, in tests, a local
folder); paths go through the Hadoop file system of the session.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITTED = "_SUCCESS"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system -----------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def folders(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()]

    def make_folder(self, path: str) -> None:
        fs, p = self._fs_path(path)
        if not fs.mkdirs(p):
            raise OSError(f"cannot create {path}")

    def committed(self, path: str) -> bool:
        return self.exists(f"{path}/{_COMMITTED}")

    # -- versioned tables --------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version_path(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/v{version:06d}"

    _VERSION = re.compile(r"^v(\d+)(?:\.c(\d+))?$")

    def _version_folders(self, name: str) -> dict[int, tuple[str, int]]:
        """version -> (folder, last change set folded into it)"""
        out = {}
        for child in self.folders(self.table_dir(name)):
            m = self._VERSION.match(child)
            if m and self.committed(f"{self.table_dir(name)}/{child}"):
                out[int(m.group(1))] = (child, int(m.group(2) or 0))
        return out

    def versions(self, name: str) -> list[int]:
        return sorted(self._version_folders(name))

    def latest(self, name: str) -> int | None:
        vs = self.versions(name)
        return vs[-1] if vs else None

    def read(self, name: str, version: int | None = None) -> DataFrame:
        folders = self._version_folders(name)
        v = max(folders) if version is None and folders else version
        if v is None or v not in folders:
            raise FileNotFoundError(f"no committed version of {name} in {self.root}")
        return self.spark.read.parquet(f"{self.table_dir(name)}/{folders[v][0]}")

    def write_version(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                      folded_changes: int = 0) -> int:
        """Write df as the next version; the version is visible once Spark commits the job."""
        existing = {c for c in self.folders(self.table_dir(name)) if self._VERSION.match(c)}
        v = (self.latest(name) or 0) + 1
        while any(self._VERSION.match(c).group(1) == f"{v:06d}" for c in existing):
            v += 1  # an uncommitted attempt left a folder behind; never overwrite it
        folder = f"v{v:06d}" + (f".c{folded_changes:06d}" if folded_changes else "")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_dir(name)}/{folder}")
        return v

    # -- change sets -----------------------------------------------------------
    def _change_path(self, name: str, seq: int) -> str:
        return f"{self.table_dir(name)}/changes/c{seq:06d}"

    def change_sets(self, name: str) -> list[int]:
        out = []
        for child in self.folders(f"{self.table_dir(name)}/changes"):
            if child.startswith("c") and child[1:].isdigit() and self.committed(self._change_path(name, int(child[1:]))):
                out.append(int(child[1:]))
        return sorted(out)

    def append_changes(self, name: str, df: DataFrame) -> int:
        """Commit changed rows of a table as the next change set; without any, nothing is written."""
        taken = {c for c in self.folders(f"{self.table_dir(name)}/changes")}
        seq = (max(self.change_sets(name), default=0)) + 1
        if df.isEmpty():
            return seq - 1
        while f"c{seq:06d}" in taken:
            seq += 1
        df.withColumn("_change", F.lit(seq)).write.mode("errorifexists").parquet(self._change_path(name, seq))
        return seq

    def _newest_changes(self, name: str, keys: list[str], after: int = 0) -> tuple[DataFrame, list[str]] | None:
        """The newest change of each key in the change sets after the given one, and the columns that they set."""
        seqs = [s for s in self.change_sets(name) if s > after]
        if not seqs:
            return None
        changes = self.spark.read.parquet(*[self._change_path(name, s) for s in seqs])
        changed = [c for c in changes.columns if c not in keys and c != "_change"]
        newest = changes.groupBy(*keys).agg(F.max(F.struct("_change", *changed)).alias("_n"))
        return newest.select(*keys, *[F.col(f"_n.{c}").alias(f"_new_{c}") for c in changed], F.lit(True).alias("_hit")), changed

    @staticmethod
    def _changed_rows(rows: DataFrame, newest: DataFrame, changed: list[str], keys: list[str], how: str) -> DataFrame:
        joined = rows.join(newest, keys, how)
        values = {c: F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in changed}
        return joined.select(*[values.get(c, F.col(c)) for c in rows.columns])

    def current(self, name: str, base: DataFrame, key, where: str | None = None) -> DataFrame:
        """The table as of now: latest full version (else ``base``) with newer change sets applied.

        Each change set holds the key and the changed columns; for a key the
        newest change wins. Change sets are small next to the table, so the
        newest change per key is computed first and joined once.

        ``where`` is a condition on columns that changes set, such as a status. It is
        applied to the stored rows first, so that it reaches their scan, and rows that
        have changed since are taken out. Rows that meet it only after a change are read
        by their keys, and only if there are any.
        """
        folders = self._version_folders(name)
        folded = 0
        if folders:
            folder, folded = folders[max(folders)]
            base = self.spark.read.parquet(f"{self.table_dir(name)}/{folder}")
        keys = [key] if isinstance(key, str) else list(key)
        found = self._newest_changes(name, keys, folded)
        if found is None:
            return base.where(where) if where else base
        newest, changed = found
        if not where:
            return self._changed_rows(base, newest, changed, keys, "left")
        unchanged = base.where(where).join(newest.select(*keys), keys, "left_anti").select(*base.columns)
        renamed = newest.select(*keys, *[F.col(f"_new_{c}").alias(c) for c in changed])
        meets = renamed.where(where).select(*keys)
        if meets.isEmpty():
            return unchanged
        back = self._changed_rows(base, newest.join(meets, keys, "left_semi"), changed, keys, "inner")
        return unchanged.unionByName(back)

    def updated(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        """The given rows of a table with every change committed for them, read by their range of keys."""
        found = self._newest_changes(name, [key])
        if found is None:
            return rows
        newest, changed = found
        low, high = rows.agg(F.min(key), F.max(key)).first()
        return self._changed_rows(rows, newest.where(F.col(key).between(low, high)), changed, [key], "left")

    def compact(self, name: str, base: DataFrame, key) -> int:
        """Fold all committed change sets into a new full version."""
        last = max(self.change_sets(name), default=0)
        return self.write_version(name, self.current(name, base, key), folded_changes=last)

    # -- append-only logs --------------------------------------------------
    def log_path(self, name: str) -> str:
        return f"{self.table_dir(name)}/log"

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Add rows to a log. Without rows nothing is written: a partitioned write would leave no file to read back."""
        if df.isEmpty():
            return
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.log_path(name))

    def run_rows(self, name: str, run_id: str, df: DataFrame) -> DataFrame:
        """Write one run's rows of a log, once. They are part of the log when the run is committed.

        A repeated run reads back what it wrote before; an interrupted attempt
        left a folder behind, which is never read or overwritten.
        """
        attempt = 0
        while True:
            path = f"{self.log_path(name)}/run={run_id}" + (f".{attempt}" if attempt else "")
            if self.committed(path):
                break
            if not self.exists(path):
                df.write.mode("errorifexists").parquet(path)
                break
            attempt += 1
        return self.spark.read.parquet(path)

    def commit_run(self, run_id: str) -> None:
        """Make the rows that a run wrote to its logs visible, all at once."""
        self.make_folder(f"{self.root}/_commits/{run_id}")

    def append_run(self, name: str, run_id: str, df: DataFrame) -> DataFrame:
        """Add one run's rows to a single log, once."""
        rows = self.run_rows(name, run_id, df)
        self.commit_run(run_id)
        return rows

    def read_log(self, name: str) -> DataFrame | None:
        """All rows of a log; of rows written by run only those of committed runs."""
        path = self.log_path(name)
        folders = self.folders(path)
        runs = [c for c in folders if c.startswith("run=")]
        if not runs:
            return self.spark.read.parquet(path) if folders or self.exists(path) else None
        done = set(self.folders(f"{self.root}/_commits"))
        runs = [c for c in runs if re.sub(r"\.\d+$", "", c[4:]) in done and self.committed(f"{path}/{c}")]
        return self.spark.read.parquet(*[f"{path}/{c}" for c in runs]) if runs else None

    # -- ids -----------------------------------------------------------------
    def reserve_ids(self, name: str, run_id: str, count: int, used: DataFrame) -> int:
        """Highest id before the ``count`` ids that a run may use; a repeated run gets the same ones.

        Each reservation is a folder whose name holds its last id, so that no run reads
        the ids of earlier ones. Only the first looks at ``used``, a table whose first column
        holds the ids in use.
        """
        folder = f"{self.root}/_ids/{name}"
        last = 0
        marks = [m.split(".", 2) for m in self.folders(folder)]
        for end, start, owner in marks:
            if owner == run_id:
                return int(start)
            last = max(last, int(end))
        if not marks:
            last = used.agg(F.max(used.columns[0])).first()[0] or 0
        self.make_folder(f"{folder}/{last + count:019d}.{last}.{run_id}")
        return last

    # -- runs ----------------------------------------------------------------
    def run_path(self, run_id: str, step: str) -> str:
        return f"{self.root}/_runs/{run_id}/{step}"

    def run_step(self, run_id: str, step: str, build, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Materialise one step of a run once; a resumed run reads the committed result.

        ``build`` returns the DataFrame to write. Writing the result and
        reading it back cuts the lineage, so later steps never recompute (and
        never repeat) the work of this one. A write that crashed leaves an
        uncommitted folder, which is skipped and never overwritten.
        """
        base = self.run_path(run_id, step)
        parent = base.rsplit("/", 1)[0]
        tried = sorted(c for c in self.folders(parent) if c == step or c.startswith(step + "-attempt-"))
        for name in tried:
            if self.committed(f"{parent}/{name}"):
                return self.spark.read.parquet(f"{parent}/{name}")
        path = base if not tried else f"{base}-attempt-{len(tried)}"
        build().write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return self.spark.read.parquet(path)

    def read_steps(self, run_id: str, prefix: str) -> DataFrame | None:
        """All committed steps of a run whose names start alike, as one table."""
        parent = self.run_path(run_id, "")
        paths = [f"{parent}{c}" for c in self.folders(parent) if c.startswith(prefix) and self.committed(f"{parent}{c}")]
        return self.spark.read.parquet(*paths) if paths else None

    def step_done(self, run_id: str, step: str) -> bool:
        base = self.run_path(run_id, step)
        parent = base.rsplit("/", 1)[0]
        return any(
            self.committed(f"{parent}/{c}")
            for c in self.folders(parent)
            if c == step or c.startswith(step + "-attempt-")
        )

    def mark(self, run_id: str, step: str) -> None:
        """Record that a side-effecting step of a run finished (an empty committed folder)."""
        if not self.step_done(run_id, step):
            self.spark.range(0).write.mode("errorifexists").parquet(self.run_path(run_id, step))

    def new_run_id(self) -> str:
        return uuid.uuid4().hex


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, under the session's checkpoint folder."""
    from ..operators.ids import ensure_checkpoint_dir

    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/ledgersync/{name}-{uuid.uuid4().hex[:12]}"
