"""SQL functions registered in the session, and registration of users' Python functions.

SQL-bodied functions (``CREATE TEMPORARY FUNCTION ... RETURN <expr>``) are inlined by the
analyzer, so Catalyst optimises through them and they run inside generated code. Python functions
are registered as Arrow-batched pandas UDFs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def register_double_value(spark: SparkSession) -> None:
    """``double_value(x)``: twice its argument (NULL stays NULL)."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION double_value(x INT) RETURNS INT RETURN x * 2")


def register_sum_to(spark: SparkSession) -> None:
    """``sum_to(n)``: 1 + 2 + ... + n as a 64-bit integer; 0 for NULL or n below 1.

    The closed form n (n + 1) / 2 replaces the loop, and is computed in 64 bits so that it does
    not overflow where a 32-bit running total would (from n = 65,536).
    """
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION sum_to(n INT) RETURNS BIGINT
        RETURN CASE WHEN n IS NULL OR n < 1 THEN 0 ELSE CAST(n AS BIGINT) * (n + 1) DIV 2 END
    """)


def register_function(spark: SparkSession, name: str, fn: Callable, return_type: DataType | str,
                      vectorized: bool = True) -> None:
    """Make a user's Python function callable from SQL by ``name``.

    With ``vectorized`` the function receives and returns pandas Series (Arrow batches); otherwise
    it is called once per row, which is far slower and meant only for small lookups.
    """
    udf = F.pandas_udf(fn, return_type) if vectorized else F.udf(fn, return_type)
    spark.udf.register(name, udf)
