"""Intermediate tables in the shared work folder, and running totals over a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import new_work_dir

WORDS = r"[^\x20\x09-\x0D]+"


def store(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once below the cluster's shared folder and read it back.

    Later steps read the files instead of computing the rows again, also after executors were lost.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """Each row as a struct ``doc`` with a number ``row`` that names the same row in every step.

    Rows of Parquet files are numbered by file and place, so nothing is written but a list of the files. Other rows
    are written down first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        rows = docs.select(place["file_path"].alias("file"), place["row_index"].alias("place"), F.struct("*").alias("doc"))
    except AnalysisException:
        return store(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    files = rows.select("file").distinct().select("file", (F.row_number().over(Window.orderBy("file")) - 1).alias("number"))
    # One row per file, as in the list of files that every scan holds.
    rows = rows.join(F.broadcast(store(files, "files")), "file")
    return rows.select((F.shiftleft(F.col("number").cast("long"), 40) + F.col("place")).alias("row"), "doc")


def running_totals(df: DataFrame, order: Sequence[Column], totals: Sequence[str], label: str) -> DataFrame:
    """Rows with their place in a total order and the sums of all rows before them.

    Adds ``position`` (the number of rows before) and ``<name>_before`` for each column in
    ``totals``. Rows are range-partitioned by ``order``, so give an order with few ties: then no
    key, however frequent, gathers in one task. Only one row per partition is summed up centrally.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_place", F.monotonically_increasing_id())
    rows = store(placed, label).withColumn("_part", F.shiftright("_place", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part").agg(F.count("*").alias("_rows"), *[F.sum(c).alias(f"_all_{c}") for c in totals])
    parts = parts.select("_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c)
                                    for c in ["_rows", *[f"_all_{c}" for c in totals]]])
    inside = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    sums = {f"{c}_before": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in totals}
    rows = rows.withColumns(sums | {"position": F.col("_place").bitwiseAND((1 << 33) - 1)})
    rows = rows.join(F.broadcast(parts), "_part")  # one row per partition
    rows = rows.withColumns({f"{c}_before": F.col(f"{c}_before") + F.col(f"_all_{c}") for c in totals}
                            | {"position": F.col("position") + F.col("_rows")})
    return rows.drop("_part", "_place", "_rows", *[f"_all_{c}" for c in totals])
