"""Stored tables with atomic replace and append on any Hadoop-compatible file system.

Spark's file writers overwrite in place: a job that fails midway leaves a table
half written or empty, and a table cannot be overwritten by a query that reads
it.  A stored table here is a folder of *segments*, each one Spark write::

    <root>/<table>/<seq>-base-<tag>/    full contents (a replace)
    <root>/<table>/<seq>-delta-<tag>/   rows added (an append)
    <root>/<table>/<seq>-link-<tag>/    full contents kept elsewhere (a ``_LINK`` file of paths)

A segment counts once its write committed, i.e. Spark's committer left the
``_SUCCESS`` marker.  The table is the newest committed base plus the committed
deltas after it.  Readers therefore see old or new contents, never partial ones;
a failed write leaves only an uncommitted folder that readers ignore; the new
base may read the old one.  Old segments stay for readers that still use them
and for retention by the operator; this module never deletes anything.

A ``tag`` names the write: writing a tag that already committed is skipped,
which makes replays of a batch idempotent.  Segments are numbered by one writer
per table at a time; concurrent writers need a transactional table format.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_SEGMENT = re.compile(r"^(\d{12})-(base|delta|link)-([A-Za-z0-9_.=-]+)$")
WAREHOUSE_CONF = "contrail.warehouse.dir"
LOCAL_CONF = "contrail.local.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a folder of its own, which is then recorded on it under a name of this
    library, as Spark's own setting cannot be changed on a running session.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_CONF, None)
    if value:
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    import tempfile

    value = tempfile.mkdtemp(prefix="contrail-")
    spark.conf.set(LOCAL_CONF, value)
    return value


def warehouse_root(spark: SparkSession) -> str:
    """Root of stored tables: ``contrail.warehouse.dir``, else ``<shared dir>/warehouse``."""
    value = spark.conf.get(WAREHOUSE_CONF, None)
    return value.rstrip("/") if value else f"{shared_dir(spark)}/warehouse"


def fresh_run_root(spark: SparkSession, label: str) -> str:
    """A new, empty warehouse root for one run of a job (``<shared dir>/runs/<label>-<id>``)."""
    return f"{shared_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Named tables under one root folder; a dotted name is a sub-folder path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ------------------------------------------------------------ layout

    def location(self, name: str) -> str:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)*", name):
            raise ValueError(f"invalid table name {name!r}")
        return f"{self.root}/{name.replace('.', '/')}"

    def _segments(self, name: str) -> list[tuple[int, str, str, str]]:
        """Committed segments as (seq, kind, tag, path), oldest first (one glob for all markers)."""
        markers = self._fs.globStatus(self._Path(f"{self.location(name)}/*/_SUCCESS"))
        found = []
        for status in markers or []:
            path = status.getPath().getParent()
            m = _SEGMENT.match(path.getName())
            if m:
                found.append((int(m.group(1)), m.group(2), m.group(3), path.toString()))
        return sorted(found)

    def _all_seqs(self, name: str) -> list[int]:
        folder = self._Path(self.location(name))
        if not self._fs.exists(folder):
            return []
        seqs = []
        for status in self._fs.listStatus(folder):
            m = _SEGMENT.match(status.getPath().getName())
            if m:
                seqs.append(int(m.group(1)))
        return seqs

    def live_segments(self, name: str) -> list[str]:
        """Paths that make up the current contents: last base or link, then later deltas."""
        segs = self._segments(name)
        bases = [i for i, s in enumerate(segs) if s[1] in ("base", "link")]
        if not bases:
            return []
        paths = []
        for _, kind, _, path in segs[bases[-1]:]:
            paths.extend(self._linked(path) if kind == "link" else [path])
        return paths

    def _linked(self, segment: str) -> list[str]:
        stream = self._fs.open(self._Path(segment, "_LINK"))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return [p for p in text.splitlines() if p]

    def exists(self, name: str) -> bool:
        return bool(self.live_segments(name))

    def has_tag(self, name: str, tag: str) -> bool:
        return any(s[2] == tag for s in self._segments(name))

    # ------------------------------------------------------------ reads and writes

    def read(self, name: str) -> DataFrame:
        paths = self.live_segments(name)
        if not paths:
            raise FileNotFoundError(f"table {name!r} has no committed contents under {self.root}")
        schema = self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, name: str, df: DataFrame, kind: str, tag: str | None) -> bool:
        if tag is not None and self.has_tag(name, tag):
            return False
        seq = max(self._all_seqs(name), default=0) + 1
        tag = tag or uuid.uuid4().hex[:12]
        if not re.fullmatch(r"[A-Za-z0-9_.=-]+", tag):
            raise ValueError(f"invalid segment tag {tag!r}")
        df.write.mode("errorifexists").parquet(f"{self.location(name)}/{seq:012d}-{kind}-{tag}")
        return True

    def replace(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Atomically replace the table's contents with ``df`` and return it read back."""
        if self._write(name, df, "base", tag):
            return self.spark.read.schema(df.schema).parquet(*self.live_segments(name))
        return self.read(name)

    def compact(self, name: str, files: int | None = None) -> DataFrame:
        """Rewrite the current contents as one new base of about ``files`` files.

        Appends leave one segment each; compaction folds them into a single base so
        readers list and open fewer, larger files.  It is an ordinary atomic replace
        (no shuffle: partitions are only merged), so readers see the table
        unchanged throughout.
        """
        current = self.read(name)
        return self.replace(name, current.coalesce(files) if files else current)

    def link(self, name: str, paths: list[str], tag: str | None = None) -> DataFrame:
        """Make existing Parquet ``paths`` the table's contents without copying them.

        Later appends and replaces work as usual; the linked files are only read.
        """
        if tag is not None and self.has_tag(name, tag):
            return self.read(name)
        seq = max(self._all_seqs(name), default=0) + 1
        segment = self._Path(f"{self.location(name)}/{seq:012d}-link-{tag or uuid.uuid4().hex[:12]}")
        out = self._fs.create(self._Path(segment, "_LINK"), False)
        try:
            out.write(bytearray("\n".join(paths).encode("utf-8")))
        finally:
            out.close()
        self._fs.create(self._Path(segment, "_SUCCESS"), False).close()
        return self.read(name)

    def append(self, name: str, df: DataFrame, tag: str | None = None) -> bool:
        """Add ``df``'s rows; the table must exist.  Returns False when ``tag`` was already applied."""
        if not self.exists(name):
            raise FileNotFoundError(f"cannot append to missing table {name!r}")
        current = self.read(name).schema
        if [f.name for f in current.fields] != df.columns:
            raise ValueError(f"append to {name!r}: columns {df.columns} differ from {current.fieldNames()}")
        aligned = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in current.fields])
        return self._write(name, aligned, "delta", tag)
