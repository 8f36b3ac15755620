"""Running streaming queries and storing their micro-batches.

``drain`` runs a query with the ``availableNow`` trigger: it processes everything the source holds
(in as many micro-batches as the source's rate limits ask for) and stops, keeping offsets and
state in its checkpoint, so the next run resumes where this one ended. A long-running service
uses the same writer with a processing-time trigger instead.

``BatchTable`` stores what ``foreachBatch`` hands over: each micro-batch is written under its
batch id with overwrite, so a batch that is replayed after a failure replaces its own earlier
attempt instead of being applied twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructType

BATCH_COLUMN = "batch"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer: DataStreamWriter, spark: SparkSession | None,
           state_partitions: int | None, table: str | None = None,
           no_data_batches: bool = True, timers: bool = False) -> StreamingQuery:
    """Start a query whose state (if any) is spread over ``state_partitions`` partitions.

    A stateful query fixes its partition count when it first starts (later runs take it from
    the checkpoint). It defaults to the cluster's parallelism, one state partition per core,
    rather than the session's shuffle width, which is sized for batch shuffles. Without
    ``no_data_batches`` the query runs no batch that only advances the watermark: in update mode
    such a batch emits nothing, and the next data batch evicts the expired state. State with ``timers`` is
    kept in RocksDB, the only store that has them.
    """
    def launch() -> StreamingQuery:
        return writer.toTable(table) if table else writer.start()

    if spark is None:
        return launch()
    settings = {"spark.sql.shuffle.partitions":
                str(state_partitions or spark.sparkContext.defaultParallelism)}
    if not no_data_batches:
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    if timers:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return launch()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def drain(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None,
          query_name: str | None = None, spark: SparkSession | None = None,
          state_partitions: int | None = None, no_data_batches: bool = True,
          timers: bool = False) -> StreamingQuery:
    """Start the query on everything available now, wait until it stops, and surface failures.

    With ``spark`` given, state partitions are sized as in ``_start``. A query runs as long as it needs
    unless ``timeout_s`` is given.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    query = _start(writer, spark, state_partitions, no_data_batches=no_data_batches, timers=timers)
    finished = query.awaitTermination(timeout_s)
    if finished is False:  # None without a time limit
        query.stop()
        raise TimeoutError(f"streaming query did not drain within {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def drain_all(writers: Sequence[tuple], timeout_s: float | None = None,
              spark: SparkSession | None = None, state_partitions: int | None = None,
              no_data_batches: bool = True) -> list[StreamingQuery]:
    """Start several queries on what is available now, run them side by side, wait for all.

    Each entry is a writer, its own checkpoint folder and, optionally, the name of the catalog
    table it appends to. Queries that read the same source (a result and its rejects output)
    then share the cluster instead of running one after another.
    """
    queries = [_start(w.option("checkpointLocation", c).trigger(availableNow=True), spark,
                      state_partitions, (rest or [None])[0], no_data_batches)
               for w, c, *rest in writers]
    try:
        for query in queries:
            if query.awaitTermination(timeout_s) is False:
                raise TimeoutError(f"streaming query did not drain within {timeout_s} s")
            error = query.exception()
            if error is not None:
                raise RuntimeError(f"streaming query failed: {error}")
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    return queries


class BatchTable:
    """A folder of micro-batch outputs, one sub-folder ``batch=<id>`` per batch id.

    With ``schema`` (the rows' schema) a table that has received no batch yet reads as empty.
    """

    def __init__(self, path: str, schema: StructType | None = None):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def sink(self, prepare: Callable[[DataFrame], DataFrame] | None = None
             ) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that stores each batch, optionally reduced first."""
        def store(batch: DataFrame, batch_id: int) -> None:
            self.write(prepare(batch) if prepare else batch, batch_id)
        return store

    def read(self, spark: SparkSession) -> DataFrame:
        """All stored batches, with their id in the ``batch`` column."""
        jvm = spark._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if self.schema is not None and not root.getFileSystem(
                spark._jsc.hadoopConfiguration()).exists(root):
            return spark.createDataFrame([], StructType(list(self.schema.fields))
                                         .add(BATCH_COLUMN, LongType()))
        return spark.read.option("basePath", self.path).parquet(f"{self.path}/{BATCH_COLUMN}=*")

    def latest_per_key(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        """Per key, the row of the latest batch: the view of an update-mode result.

        In update mode every emitted row is the new full value of its key, so the newest one
        wins; values are never added up across batches.
        """
        stored = self.read(spark)
        values = [c for c in stored.columns if c not in keys and c != BATCH_COLUMN]
        latest = stored.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
        return latest.select(*keys, "_row.*")


class MergedTable:
    """A stored table that merges its rows by key as micro-batches arrive.

    Batches are stored under their ids, as in ``BatchTable``, and folded into the merged rows regularly.
    ``merge`` has to give the same result for merged and new rows as for all rows at once. A fold is
    written to a folder named after the last batch in it, so one that is interrupted is done again.
    """

    def __init__(self, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame],
                 fold_every: int = 20):
        self.path, self.schema, self.merge, self.fold_every = path.rstrip("/"), schema, merge, fold_every

    def _ids(self, spark: SparkSession, kind: str) -> list[int]:
        """Numbers of the complete folders of one kind."""
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}-*/_SUCCESS")
        found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted(int(f.getPath().getParent().getName().rpartition("-")[2]) for f in found or [])

    def _parts(self, spark: SparkSession) -> tuple[int, list[int]]:
        """The last fold (-1 if there is none) and the batches since."""
        fold = max(self._ids(spark, "merged"), default=-1)
        return fold, [k for k in self._ids(spark, "batch") if k > fold]

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch; usable as a ``foreachBatch`` function."""
        self.merge(batch).write.mode("overwrite").parquet(f"{self.path}/batch-{batch_id}")
        if len(self._parts(batch.sparkSession)[1]) >= self.fold_every:
            self.fold(batch.sparkSession)

    def fold(self, spark: SparkSession) -> None:
        """Merge the batches since the last fold into the stored rows."""
        _, batches = self._parts(spark)
        if batches:
            self.read(spark).write.mode("overwrite").parquet(f"{self.path}/merged-{batches[-1]}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The merged rows, one per key."""
        fold, batches = self._parts(spark)
        paths = [f"{self.path}/merged-{fold}"] * (fold >= 0) + [f"{self.path}/batch-{k}" for k in batches]
        if not paths:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*paths)
        return self.merge(rows) if batches else rows


def microbatch_reduce(keys: Sequence[str], aggregates: Sequence[Column]
                      ) -> Callable[[DataFrame], DataFrame]:
    """A per-batch pre-aggregation: rows of the same key in one batch are combined first."""
    def reduce(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*keys).agg(*aggregates)
    return reduce
