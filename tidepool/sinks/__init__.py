"""Writers: Parquet/CSV/JSON/text files, sorted month-partitioned and compressed layouts, catalog
tables, in-memory tables and JDBC tables. Every writer targets a fresh location."""
