"""Structured Streaming into keyed tables.

A stream reads landed files (``readStream``) and, per micro-batch
(``foreachBatch``), merges the batch into a sink table. Every merge here picks
one row per key by a total order (lowest candidate, or latest fetch), which is
commutative and idempotent: arrival order does not matter, and replaying a
micro-batch after a failure gives the same contents. Spark's checkpoint
location records which files each micro-batch consumed, so a restart resumes
where the last committed batch ended, without loss or repeats.

``BucketedSink`` keeps the table in hash buckets of the key. A micro-batch
reads only the buckets its keys fall in, stages their merged contents under a
folder named by the batch id, then swaps those buckets in with a dynamic
partition overwrite. The work per batch grows with the batch, not with the
table. A replayed batch finds its staged result and only redoes the swap, so
a failure between staging and swapping loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.store import TableStore

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def landed_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream over Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching exactly ``<data_dir>/<name>.parquet``; file streams need a
    folder or a glob as their path."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


BUCKET_COLUMN = "sink_bucket"


class BucketedSink:
    """A keyed sink table in ``n_buckets`` hash buckets of its key, merged
    bucket by bucket: ``merge(current rows, batch rows) -> next rows``."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: T.StructType, merge: Merge,
                 prepare: Callable[[DataFrame], DataFrame] | None = None, n_buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = f"{self.root}/table"
        self.keys = keys
        self.schema = schema
        self.merge = merge
        self.prepare = prepare
        self.n_buckets = n_buckets
        self._store = TableStore(spark, self.root)
        self._staged_here: set[str] = set()

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in self.keys]), F.lit(self.n_buckets)).cast("int")

    def _read(self) -> DataFrame:
        # Bucket folders appear only through committed swaps.
        if not any(c.startswith(f"{BUCKET_COLUMN}=") for c in self._store._children(self.table)):
            return self.spark.createDataFrame([], self.schema).withColumn(BUCKET_COLUMN, F.lit(0)).limit(0)
        return self.spark.read.parquet(self.table)

    def current(self) -> DataFrame:
        return self._read().select(*self.schema.fieldNames())

    def stage_path(self, batch_id: int) -> str:
        return f"{self.root}/staging/batch={batch_id}"

    def rows_of(self, batch: DataFrame) -> DataFrame:
        rows = self.prepare(batch) if self.prepare is not None else batch
        return rows.select(*self.schema.fieldNames())

    def touched_before(self, rows: DataFrame) -> tuple[DataFrame, list[int]]:
        """Current rows of the buckets ``rows`` fall in (partition-pruned), and
        those bucket numbers (at most ``n_buckets`` values)."""
        touched = [r[0] for r in rows.select(self._bucket()).distinct().collect()]
        before = self._read().where(F.col(BUCKET_COLUMN).isin(touched)).select(*self.schema.fieldNames())
        return before, touched

    def stage(self, batch: DataFrame, batch_id: int) -> str:
        """Merge the batch into its buckets and stage the result, once per batch id."""
        path = self.stage_path(batch_id)
        if not self._store._exists(f"{path}/_SUCCESS"):
            rows = self.rows_of(batch)
            before, _ = self.touched_before(rows)
            merged = self.merge(before, rows).withColumn(BUCKET_COLUMN, self._bucket())
            merged.write.mode("overwrite").parquet(path)
            self._staged_here.add(path)
        return path

    def swap(self, batch_id: int) -> None:
        """Replace the staged buckets in the table; other buckets stay as they are."""
        staged = self.spark.read.parquet(self.stage_path(batch_id))
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET_COLUMN)
            .parquet(self.table)
        )

    def release(self, batch_id: int) -> None:
        """Remove the batch's stage once swapped, if this process staged it. A
        replay after that recomputes the same merge from the swapped buckets,
        since merging a batch twice gives the same rows."""
        path = self.stage_path(batch_id)
        if path in self._staged_here:
            p, fs = self._store._fs_path(path)
            fs.delete(p, True)
            self._staged_here.discard(path)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.stage(batch, batch_id)
        self.swap(batch_id)
        self.release(batch_id)


def run_to_completion(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything landed so far, then stop (``availableNow``); calling
    it again later processes only files that arrived since."""
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
