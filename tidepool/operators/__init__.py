"""DataFrame building blocks: relational helpers, merging tables, chunked per-key sequences,
integrity checks, table changes and audits, partition routing, channel routing, time buckets."""
