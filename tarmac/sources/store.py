"""Parquet table storage for keyed and append-only tables.

A keyed table is a folder of numbered snapshots (``<table>/data/<n>/``). Every
write produces a complete new snapshot; once its write job has succeeded, a
one-row marker (``<table>/commits/number=<n>/``) makes it visible. Readers only
see marked snapshots, so a failed write leaves the previous snapshot current.
Older snapshots stay readable until an operator removes them.

An append-only table is a folder of appends (``<table>/data/<n>/``), marked the
same way. An append is written with ``overwrite`` into its own folder, so writing
the same append again after a failure replaces it instead of duplicating it.

Both kinds may sit on top of a read-only *base* dataset, the table as an
earlier deployment stored it: a keyed table without snapshots reads its base,
and an append-only table is its base plus the committed appends.

Writers are single: one job at a time per table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

def committed_numbers(spark: SparkSession, table_path: str) -> list[int]:
    """Numbers of the committed writes of a table, ascending (one tiny row each)."""
    try:
        marks = spark.read.parquet(f"{table_path}/commits").select("number").distinct()
    except AnalysisException:
        return []
    return sorted(int(r["number"]) for r in marks.collect())


def write_small(rows: DataFrame, path: str) -> None:
    """Write ``rows`` in place of what ``path`` holds, without the file that Spark adds to say that it is done.

    For small writes whose end is recorded elsewhere: there, making files takes most of the time.
    """
    unmarked = rows.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unmarked.parquet(path)


def mark_committed(spark: SparkSession, table_path: str, number: int) -> None:
    """Record that write ``number`` of a table is complete."""
    mark = spark.range(number, number + 1, 1, 1).select(F.col("id").alias("written"))
    write_small(mark, f"{table_path}/commits/number={number}")


def _read_parquet(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame | None:
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def workspace_root(spark: SparkSession) -> str:
    """The shared folder for tables this library writes: the session's checkpoint folder.

    ``spark.checkpoint.dir`` names a location every executor can reach, which is
    what written tables need. A session without it must be configured first.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        checkpoint = spark.sparkContext.getCheckpointDir()
        root = checkpoint if checkpoint else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the workspace for one run of a job."""
    return f"{workspace_root(spark)}/tarmac/{purpose}/{uuid.uuid4().hex}"


@dataclass
class SnapshotTable:
    """A table whose every write is a complete, atomically visible snapshot."""

    spark: SparkSession
    path: str
    base: str | None = None
    schema: T.StructType | None = None
    # Committed numbers as last listed or written; tables have a single writer.
    _numbers: list[int] | None = field(default=None, repr=False, compare=False)

    def snapshots(self) -> list[int]:
        if self._numbers is None:
            self._numbers = committed_numbers(self.spark, self.path)
        return list(self._numbers)

    def exists(self) -> bool:
        return bool(self.snapshots()) or self._read_base() is not None

    def _read_base(self) -> DataFrame | None:
        return _read_parquet(self.spark, self.base, self.schema) if self.base else None

    def read(self, at_most: int | None = None) -> DataFrame | None:
        """The latest committed snapshot (numbered ``at_most`` or lower, if given).

        Without snapshots the base dataset is read, else ``None`` is returned.
        """
        found = [n for n in self.snapshots() if at_most is None or n <= at_most]
        if found:
            return _read_parquet(self.spark, f"{self.path}/data/{found[-1]}", self.schema)
        return self._read_base()

    def write(self, df: DataFrame, number: int | None = None) -> int:
        """Write ``df`` as snapshot ``number`` (default: the next one); return the number.

        Writing a number that is already committed is skipped, which makes a
        replayed write (same number, same content) a no-op.
        """
        found = self.snapshots()
        if number is None:
            number = (found[-1] + 1) if found else 1
        elif number in found:
            return number
        df.write.mode("overwrite").parquet(f"{self.path}/data/{number}")
        mark_committed(self.spark, self.path, number)
        self._numbers = sorted(set(found) | {number})
        return number


@dataclass
class AppendTable:
    """An append-only table: an optional base dataset plus committed appends.

    Each append is one write job into its own folder (``data/<n>``), holding
    the rows of one or more ingest batches. Writing the same append number again
    replaces that folder, so a retried append never duplicates rows.
    """

    spark: SparkSession
    path: str
    base: str | None = None
    schema: T.StructType | None = None
    _numbers: list[int] | None = field(default=None, repr=False, compare=False)

    def appends(self) -> list[int]:
        if self._numbers is None:
            self._numbers = committed_numbers(self.spark, self.path)
        return list(self._numbers)

    def read_appends(self, numbers: list[int]) -> DataFrame | None:
        """Rows of the given committed appends, without the base."""
        if not numbers:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*[f"{self.path}/data/{n}" for n in numbers])

    def read(self, at_most: int | None = None) -> DataFrame | None:
        """The base dataset and every committed append (numbered ``at_most`` or lower, if given)."""
        parts = []
        base = _read_parquet(self.spark, self.base, self.schema) if self.base else None
        if base is not None:
            parts.append(base)
        appended = self.read_appends([n for n in self.appends() if at_most is None or n <= at_most])
        if appended is not None:
            parts.append(appended)
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def write_append(self, number: int, df: DataFrame) -> None:
        """Write (or rewrite) append ``number``; rewriting replaces it."""
        df.write.mode("overwrite").parquet(f"{self.path}/data/{number}")
        mark_committed(self.spark, self.path, number)
        self._numbers = sorted(set(self.appends()) | {number})

    def next_number(self) -> int:
        found = self.appends()
        return (found[-1] + 1) if found else 1


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back, cutting its lineage.

    Used where one intermediate feeds many branches of a plan (each branch would
    otherwise recompute it, because column pruning keeps the branches' plans from
    sharing an exchange). The rows are checkpointed to the session's checkpoint
    folder, which every executor can reach, so losing an executor later does not
    recompute the lineage. Without a checkpoint folder the rows are persisted
    to executor memory and disk instead.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached


BUCKET = "bucket"
# Marks the one empty row written into each rewritten bucket, so a bucket whose
# keys were all deleted is still replaced by the overwrite.
PLACEHOLDER = "_bucket_placeholder"
# Number of a table's first write, which is not staged; later ones count from 1.
FIRST_WRITE = 0


def key_bucket(keys: list[str], buckets: int) -> F.Column:
    """The bucket of a key: a 64-bit hash of the key columns modulo ``buckets``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


@dataclass
class BucketedTable:
    """A keyed table spread over hash buckets of its key (``<table>/data/bucket=<b>/``).

    An upsert reads and rewrites only the buckets its updates touch, so its cost
    follows the size of the change, not of the table. A key's rows always live in one
    bucket, hence replacing a bucket replaces whole keys. Before its first write the
    table reads its ``base`` dataset (if any); the first write lays the whole base out
    into buckets.

    There are at least ``buckets`` buckets. Once they hold more than
    ``rows_per_bucket`` rows on average, the next write splits each one.

    Spark's dynamic partition overwrite replaces buckets one after another, so a crash
    in between could lose some. Unless ``staged`` is off, new buckets are therefore
    written beside the table first; if their swap did not finish, the next use of the
    table repeats it. A write that fails earlier changes nothing. The first write has no
    buckets to lose and goes straight to its place; until it has finished, the table
    counts as not written.
    """

    spark: SparkSession
    path: str
    keys: list[str]
    buckets: int = 8
    base: str | None = None
    schema: T.StructType | None = None
    rows_per_bucket: int = 2_000_000
    staged: bool = True
    # Learned from the stored files once, then kept in step with this writer's changes.
    _stored_schema: T.StructType | None = field(default=None, repr=False, compare=False)
    _stored_buckets: int | None = field(default=None, repr=False, compare=False)
    _restored: bool = field(default=False, repr=False, compare=False)
    _unfinished: bool = field(default=False, repr=False, compare=False)
    _writes: int = field(default=0, repr=False, compare=False)

    @property
    def data(self) -> str:
        return f"{self.path.rstrip('/')}/data"

    @property
    def stage(self) -> str:
        return f"{self.path.rstrip('/')}/stage"

    def _stored(self) -> DataFrame | None:
        if self.staged and not self._restored:
            self._restored = True
            written = committed_numbers(self.spark, self.stage)
            if written and written[-1] not in committed_numbers(self.spark, self.path):
                if written[-1] == FIRST_WRITE:
                    self._unfinished = True
                else:
                    self._swap_in(written[-1])
        if self._unfinished:
            return None
        stored = _read_parquet(self.spark, self.data, self._stored_schema)
        if stored is not None:
            self._stored_schema = stored.schema
        return stored

    def exists(self) -> bool:
        return self._stored() is not None or (
            self.base is not None and _read_parquet(self.spark, self.base, self.schema) is not None
        )

    def read(self) -> DataFrame | None:
        stored = self._stored()
        if stored is not None:
            columns = [c for c in stored.columns if c not in (BUCKET, PLACEHOLDER)]
            return stored.filter(F.col(PLACEHOLDER).isNull()).select(*columns)
        return _read_parquet(self.spark, self.base, self.schema) if self.base else None

    def read_keys(self, keys: DataFrame, few: bool = False) -> DataFrame | None:
        """Rows whose key occurs in ``keys``; buckets without such keys are not read.

        ``few`` keys are sent to every task instead of moving the rows of their buckets.
        """
        keys = keys.select(*self.keys)
        keys = F.broadcast(keys) if few else keys.distinct()
        stored = self._stored()
        if stored is None:
            rows = self.read()
            return rows.join(keys, self.keys, "left_semi").select(*rows.columns) if rows is not None else None
        rows = self._in_buckets(stored, self._buckets_of(keys, self.bucket_count())).drop(BUCKET)
        return rows.join(keys, self.keys, "left_semi").select(*rows.columns)

    def _buckets_of(self, keys: DataFrame, count: int) -> DataFrame:
        """The buckets of ``keys``: at most ``count`` small integers.

        Spark prunes partitions at run time only by a join side that has a filter, so
        this one has a filter that every bucket passes.
        """
        return keys.select(key_bucket(self.keys, count).alias(BUCKET)).filter(F.col(BUCKET) >= 0).distinct()

    def _in_buckets(self, stored: DataFrame, buckets: DataFrame) -> DataFrame:
        real = stored.filter(F.col(PLACEHOLDER).isNull()).drop(PLACEHOLDER)
        return real.join(F.broadcast(buckets), BUCKET, "left_semi")

    def bucket_count(self) -> int:
        """How many buckets the stored table has; each one holds a row at least."""
        if self._stored_buckets is None:
            stored = self._stored()
            self._stored_buckets = stored.select(BUCKET).distinct().count() if stored is not None else 0
        return self._stored_buckets

    def _buckets_for(self, updates: DataFrame) -> int:
        """The number of buckets for the next write: the present one, doubled as often as the rows need.

        Rows are counted on the first write and every sixteenth after it.
        """
        count = self.bucket_count() or self.buckets
        if self._unfinished:
            # Every bucket that the first attempt left must be replaced.
            left = _read_parquet(self.spark, self.data, None)
            last = left.agg(F.max(BUCKET)).first()[0] if left is not None else None
            while last is not None and last >= count:
                count *= 2
        if self._writes % 16 == 0:
            current = self.read()
            rows = updates.count() + (current.count() if current is not None else 0)
            while rows > count * self.rows_per_bucket:
                count *= 2
        self._writes += 1
        return count

    def _overwrite(self, rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)

    def _swap_in(self, number: int, schema: T.StructType | None = None) -> None:
        """Replace the buckets that staged write ``number`` holds, and record that it is done."""
        self._overwrite(_read_parquet(self.spark, f"{self.stage}/data/{number}", schema), self.data)
        mark_committed(self.spark, self.path, number)

    def _write(self, rows: DataFrame, buckets: DataFrame, count: int) -> None:
        real = rows.withColumn(PLACEHOLDER, F.lit(None).cast("boolean"))
        empty = buckets.select(
            *[
                (F.col(BUCKET) if c == BUCKET else F.lit(None).cast(real.schema[c].dataType)).alias(c)
                for c in real.columns
                if c != PLACEHOLDER
            ],
            F.lit(True).alias(PLACEHOLDER),
        )
        # One writer task per bucket keeps a bucket in one file, unless a key with very many
        # rows makes it large: then several tasks share it.
        laid_out = real.unionByName(empty).hint("rebalance", F.col(BUCKET))
        if self.staged and self._stored() is None:
            mark_committed(self.spark, self.stage, FIRST_WRITE)
            self._unfinished = True
            self._overwrite(laid_out, self.data)
            mark_committed(self.spark, self.path, FIRST_WRITE)
            self._unfinished = False
        elif self.staged:
            number = max(committed_numbers(self.spark, self.stage), default=0) + 1
            self._overwrite(laid_out, f"{self.stage}/data/{number}")
            mark_committed(self.spark, self.stage, number)
            self._swap_in(number, laid_out.schema)
        else:
            self._overwrite(laid_out, self.data)
        self._stored_buckets = count

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Remove every stored row whose key is in ``keys``, then add ``rows``.

        ``rows`` must only hold keys listed in ``keys``. With ``rows`` equal to
        the updates and ``keys`` their keys this is an upsert; a key listed
        without rows is deleted. Only the buckets of ``keys`` are read (dynamic
        partition pruning) and rewritten, unless the table outgrew its buckets.
        """
        stored = self._stored()
        current = self.read()
        count = self._buckets_for(rows)
        keys = keys.select(*self.keys).withColumn(BUCKET, key_bucket(self.keys, count))
        rows = rows.withColumn(BUCKET, key_bucket(self.keys, count))
        if stored is None or count != self.bucket_count():
            current = current.withColumn(BUCKET, key_bucket(self.keys, count)) if current is not None else None
            buckets = self.spark.range(count).select(F.col("id").cast("int").alias(BUCKET))
        else:
            buckets = self._buckets_of(keys, count)
            current = self._in_buckets(stored, buckets)
        if current is None:
            merged = rows
        else:
            kept = current.join(keys.drop(BUCKET), on=self.keys, how="left_anti").select(*current.columns)
            merged = kept.unionByName(rows.select(*current.columns))
        self._write(merged, buckets, count)

    def upsert(self, updates: DataFrame) -> None:
        """Replace stored rows whose key occurs in ``updates`` and add new keys."""
        self.replace_keys(updates, updates)
