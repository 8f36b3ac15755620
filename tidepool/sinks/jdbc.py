"""Writing to a table of another database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10000, mode: str = "append",
               parts: int | None = None, properties: dict[str, str] | None = None) -> None:
    """Parallel batched inserts: every task opens its own connection and inserts its partition in
    batches of ``batch_size`` rows, one transaction per partition.

    ``parts`` caps the number of concurrent connections (the database, not Spark, is usually the
    limit). The table is created from the DataFrame's schema if it does not exist.
    """
    out = df.coalesce(parts) if parts else df
    (out.write.mode(mode).option("batchsize", batch_size)
     .option("isolationLevel", "READ_COMMITTED").jdbc(url, table, properties=dict(properties or {})))
