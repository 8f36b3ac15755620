"""The named jobs, one module per domain. Each job is a function of ``(spark, data_dir, ...)``
returning a DataFrame; a ``*_SQL`` constant beside a job states its result in DuckDB SQL."""
