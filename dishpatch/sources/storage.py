"""Snapshots: how jobs that change tables publish their results.

Parquet has no UPDATE or DELETE, and inputs are never overwritten. A job
that changes tables writes each changed table into a snapshot folder under
the shared work root, then writes a manifest naming every table and the
Parquet paths that make it up. The manifest is written last, so a snapshot
is visible only when complete; readers open snapshots through the manifest.

A table can be *replaced* (one new dataset) or *appended to* (its previous
paths plus a dataset holding only the new rows), so adding a few orders does
not rewrite the orders table. Datasets of added rows are merged as they pile up.

A table can also be stored in buckets of its key (:func:`store_tables`). The manifest then
names the current version of each bucket. A change reads and rewrites only the buckets
that hold its keys; the other buckets are shared with the earlier snapshot.

The snapshot folder is derived from the job name and its inputs, so a rerun
after a stop rewrites the same folder and leaves one complete snapshot, and
a rerun of a published snapshot returns it without recomputing.
"""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishpatch import __version__
from dishpatch.sources.tables import BUCKET_KEYS, DERIVED_KEYS, DERIVED_SCHEMAS, SCHEMAS, Tables

MANIFEST = "_manifest"
#: So many datasets of added rows, or versions of a bucket, are merged into one.
MERGE = 8


def work_root(spark: SparkSession) -> str:
    """The shared folder for snapshots and checkpoints.

    Uses ``spark.checkpoint.dir`` (the cluster's shared storage). Only a
    local session without one gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="dishpatch-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def run_key(job: str, *parts: object) -> str:
    """Stable folder name for a job over given inputs and parameters."""
    h = hashlib.sha1(json.dumps([__version__, job, *map(str, parts)]).encode()).hexdigest()
    return h[:16]


def frame_identity(df: DataFrame) -> list[str]:
    """What a frame is computed from: its plan, and the path, size and time of each
    file that it reads. A frame without files never equals another."""
    files = df.inputFiles()
    if not files:
        return [uuid.uuid4().hex]
    return [str(df.semanticHash()), *file_versions(df.sparkSession, files)]


def file_versions(spark: SparkSession, paths: list[str]) -> list[str]:
    """A digest of path, size and modification time of every file at or below the paths."""
    file = F.struct("path", "length", "modificationTime")
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .agg(F.count(F.lit(1)), *[F.bit_xor(F.xxhash64(F.lit(seed), file)) for seed in (1, 2)]).first())
    return [str(part) for part in found]


def bucket_of(name: str, buckets: int) -> Column:
    """The bucket of a row of table ``name``, or of any row with the table's bucket key."""
    key = BUCKET_KEYS.get(name) or DERIVED_KEYS[name]
    return F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(buckets)).cast("int")


def bucket_in(path: str) -> int | None:
    """The bucket whose rows a path holds, if it is one of a table in buckets."""
    found = re.search(r"/_bucket=(\d+)(/|$)", path)
    return int(found[1]) if found else None


def input_identity(t: Tables) -> list[str]:
    """Equal for two table sets only if every table is the same data."""
    known = [path for name in t for path in t.paths(name) or []]
    others = [part for name in t if t.paths(name) is None for part in frame_identity(t[name])]
    folder = [f"{t.data_dir.rstrip('/')}/*.parquet"] if t.data_dir else []
    outside = [p for p in known if not (t.data_dir and p.startswith(t.data_dir))]
    return file_versions(t.spark, folder + outside) + sorted(known) + others


def read_paths(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """Table ``name`` as these paths hold it."""
    schema = SCHEMAS.get(name) or DERIVED_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(*paths)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


class Snapshot:
    """A set of table versions written by one job run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.tables: dict[str, list[str]] = {}
        self.buckets: dict[str, int] = {}
        self._untouched: dict[str, list[str]] = {}

    @classmethod
    def for_job(cls, t: Tables, job: str, *params: object) -> "Snapshot":
        """The snapshot of ``job`` over ``t``'s present data and the parameters, among
        which frames count by what they read. The session setting
        ``spark.dishpatch.runTag`` starts a new series of snapshots (for
        example one per scheduled run) instead of reusing published ones."""
        spark = t.spark
        tag = spark.conf.get("spark.dishpatch.runTag", "")
        told = [frame_identity(p) if isinstance(p, DataFrame) else p for p in params]
        key = run_key(job, tag, input_identity(t), *told)
        return cls(spark, f"{work_root(spark)}/dishpatch/{job}/{key}")

    # -- writing -------------------------------------------------------------

    def narrowed(self, t: Tables, requests: DataFrame, *names: str) -> Tables:
        """``t`` with the named tables limited to the buckets that hold keys of the requests.

        What this snapshot then replaces are these buckets. Tables that are not stored in
        buckets stay whole.
        """
        out = t
        for name in names:
            if buckets := t.buckets(name):
                wanted = {r[0] for r in requests.select(bucket_of(name, buckets)).distinct().collect()}
                paths = t.paths(name)
                self.buckets[name] = buckets
                self._untouched[name] = [p for p in paths if bucket_in(p) not in wanted]
                out = out.replace(**{name: read_paths(self.spark, name, [p for p in paths if bucket_in(p) in wanted])})
        return out

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version of table ``name``, or of its narrowed buckets."""
        target = f"{self.path}/{name}"
        if name in self._untouched:
            written = self._write_buckets(name, df, target)
            self.tables[name] = self._untouched[name] + written
            return read_paths(self.spark, name, written)
        df.write.mode("overwrite").parquet(target)
        self.tables[name] = [target]
        return self.read(name)

    def store(self, name: str, df: DataFrame, buckets: int) -> None:
        """Write ``df`` as table ``name`` in buckets of its key."""
        self.buckets[name] = buckets
        self.tables[name] = self._write_buckets(name, df, f"{self.path}/{name}")

    def append(self, name: str, t: Tables, rows: DataFrame) -> DataFrame:
        """New version of ``name``: its current paths plus ``rows``.

        Eight datasets of added rows become one of the next size, so their number and the
        rows written again stay small. Of a table in buckets, a bucket with eight is merged.
        """
        base = t.paths(name)
        if base is None:
            return self.replace(name, t[name].unionByName(rows))
        if buckets := t.buckets(name):
            versions = [bucket_in(p) for p in base]
            full = {b for b in versions if versions.count(b) >= MERGE}
            merged = [p for p in base if bucket_in(p) in full]
            self.buckets[name] = buckets
            rows = rows.unionByName(read_paths(self.spark, name, merged)) if merged else rows
            added = self._write_buckets(name, rows, f"{self.path}/{name}__added")
            self.tables[name] = [p for p in base if p not in merged] + added
            return self.read(name)
        size = 0
        while len(piled := [p for p in base if p.endswith(f"__added{size}")]) >= MERGE:
            rows = rows.unionByName(read_paths(self.spark, name, piled))
            base = [p for p in base if p not in piled]
            size += 1
        target = f"{self.path}/{name}__added{size}"
        rows.write.mode("overwrite").parquet(target)
        self.tables[name] = [*base, target]
        return self.read(name)

    def _write_buckets(self, name: str, df: DataFrame, target: str) -> list[str]:
        """Write rows by bucket; the folders of the buckets that have any."""
        buckets = self.buckets[name]
        (df.withColumn("_bucket", bucket_of(name, buckets)).repartition(buckets, "_bucket")
         .write.mode("overwrite").partitionBy("_bucket").parquet(target))
        files = read_paths(self.spark, name, [target]).inputFiles()
        return [f"{target}/_bucket={b}" for b in sorted({bucket_in(f) for f in files})]

    def publish(self) -> None:
        """Make the snapshot visible by writing its manifest last."""
        rows = [(n, json.dumps(p), self.buckets.get(n)) for n, p in sorted(self.tables.items())]
        (self.spark.createDataFrame(rows, self._FIELDS).coalesce(1)
         .write.mode("overwrite").json(f"{self.path}/{MANIFEST}"))

    # -- reading -------------------------------------------------------------

    _FIELDS = "table_name string, paths string, buckets int"

    def published(self) -> bool:
        try:
            m = self.spark.read.schema(self._FIELDS).json(f"{self.path}/{MANIFEST}").collect()
        except AnalysisException:
            return False
        self.tables = {r.table_name: json.loads(r.paths) for r in m}
        self.buckets = {r.table_name: r.buckets for r in m if r.buckets}
        return bool(self.tables)

    def read(self, name: str) -> DataFrame:
        return read_paths(self.spark, name, self.tables[name])

    def as_tables(self, base: Tables) -> Tables:
        """``base`` with this snapshot's tables swapped in."""
        frames = {n: self.read(n) for n in self.tables}
        out = base.replace(**frames)
        out.set_paths(self.tables, self.buckets)
        return out


def store_tables(t: Tables, names: tuple[str, ...] = tuple(BUCKET_KEYS), buckets: int = 64) -> Tables:
    """``t`` with the named tables stored in buckets of their keys, ready for changes.

    Choose so many buckets that one is read and written in seconds, such as a few hundred MB.
    """
    snap = Snapshot.for_job(t, "store_tables", buckets, *names)
    if not snap.published():
        for name in names:
            snap.store(name, t[name], buckets)
        snap.publish()
    return snap.as_tables(t)
