"""Per-micro-batch callbacks for ``foreachBatch``.

The callback runs on the driver once per batch, but the batch itself stays distributed: counting
is an executor-side aggregation, and only a bounded preview is collected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "batch_id bigint, rows bigint, empty boolean, preview array<string>"


class BatchReporter:
    """Reports each micro-batch: its id, its row count and the first few values of a column."""

    def __init__(self, preview_rows: int = 3, preview_column: str = "message",
                 printer: Callable[[str], None] | None = print):
        self.preview_rows = preview_rows
        self.preview_column = preview_column
        self.printer = printer
        self.reports: list[tuple[int, int, bool, list[str]]] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.agg(F.count(F.lit(1)).alias("n")).first()["n"]
        preview = [] if rows == 0 else [
            r[0] for r in batch.select(F.col(self.preview_column).cast("string"))
            .limit(self.preview_rows).collect()]
        self.reports.append((batch_id, rows, rows == 0, preview))
        if self.printer:
            if rows == 0:
                self.printer(f"batch {batch_id}: empty")
            else:
                self.printer(f"batch {batch_id}: {rows} rows; first: {preview}")

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.reports, REPORT_SCHEMA)
