"""Column expressions: payload decoding and strict JSON checks, event-time parsing and time
buckets, glob patterns, money and text helpers, repeatable random values, SQL functions."""
