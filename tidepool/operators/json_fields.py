"""Which fields JSON texts hold, of what kinds and in how many rows, without a declared schema."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INVALID = "invalid"
KINDS = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def field_kinds(value: bytes) -> set[tuple[str, str]]:
    """Every path in a JSON text with its kind; a text that isn't one complete value is ``$`` of kind ``invalid``."""
    try:
        whole = json.loads(value.decode("utf-8"), parse_int=float, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return {("$", INVALID)}
    found, left = set(), [("$", whole)]
    while left:
        path, item = left.pop()
        found.add((path, KINDS[type(item)]))
        if isinstance(item, dict):
            left += [(f"{path}.{key}", below) for key, below in item.items()]
        elif isinstance(item, list):
            left += [(f"{path}[]", below) for below in item]
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = Counter(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        counts: Counter = Counter()
        for (source, value), rows in texts.items():
            for path, kind in field_kinds(value):
                counts[source, path, kind] += rows
        if counts:
            source, path, kind = zip(*counts)
            # A key may hold half of a surrogate pair, which has no UTF-8 form.
            path = [p.encode("utf-8", "replace").decode() for p in path]
            yield pa.RecordBatch.from_arrays([pa.array(source), pa.array(path), pa.array(kind), pa.array(list(counts.values()))],
                                             names=["source", "path", "kind", "row_count"])


def field_catalog(values: DataFrame) -> DataFrame:
    """Paths and kinds in the JSON texts of ``values`` (``source string, value binary``), with rows and their share.

    A path is ``$``, plus ``.key`` for each object key and ``[]`` for the items of an array. A row counts once per path
    and kind. Batches are counted where they are read, so only counts are shuffled. NULL values are left out; values
    nested more than several thousand levels deep can't be parsed and count as invalid.
    """
    counts = values.where("value IS NOT NULL").select("source", "value").mapInArrow(
        _count_fields, "source string, path string, kind string, row_count long")
    counts = counts.groupBy("source", "path", "kind").agg(F.sum("row_count").alias("row_count"))
    totals = counts.where("path = '$'").groupBy("source").agg(F.sum("row_count").alias("rows"))
    return counts.join(totals, "source").select("source", "path", "kind", "row_count",
                                                (F.col("row_count") / F.col("rows")).alias("share"))
