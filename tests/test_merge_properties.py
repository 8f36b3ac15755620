"""Properties of the merging tables, on generated rows with repeated keys, zeros and ties.

Merging the rows in pieces and then merging the pieces equals merging everything at once, and
inserting the same batch twice stores what inserting it once does.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators.merging import insert_ignore, merge_latest, merge_summing

DELTAS = st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 5)), min_size=1, max_size=40)
VERSIONS = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3), st.integers(0, 5),
                              st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))),
                    min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def order():
    return [F.col("version"), F.col("inserted_at"), F.col("email")]


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(deltas=DELTAS, cut=st.integers(0, 40))
def test_summing_in_pieces_equals_at_once(spark, deltas, cut):
    df = spark.createDataFrame(deltas, "page_id int, views long")
    at_once = merge_summing(df, ["page_id"], ["views"])
    first = merge_summing(spark.createDataFrame(deltas[:cut] or [(0, 0)], df.schema), ["page_id"], ["views"])
    rest = spark.createDataFrame(deltas[cut:] or [(0, 0)], df.schema)
    in_pieces = merge_summing(first.unionByName(rest), ["page_id"], ["views"])
    assert rows_of(in_pieces) == rows_of(at_once)


@SETTINGS
@given(versions=VERSIONS, cut=st.integers(0, 40))
def test_latest_in_pieces_equals_at_once(spark, versions, cut):
    schema = "user_id int, version int, inserted_at int, email string"
    df = spark.createDataFrame(versions, schema)
    at_once = merge_latest(df, ["user_id"], order())
    pieces = [versions[:cut], versions[cut:]]
    merged = [merge_latest(spark.createDataFrame(p, schema), ["user_id"], order()) for p in pieces if p]
    combined = merged[0] if len(merged) == 1 else merged[0].unionByName(merged[1])
    assert rows_of(merge_latest(combined, ["user_id"], order())) == rows_of(at_once)


@SETTINGS
@given(stored=VERSIONS, batch=VERSIONS)
def test_insert_ignore_is_idempotent(spark, stored, batch):
    schema = "user_id int, version int, inserted_at int, email string"
    table = merge_latest(spark.createDataFrame(stored, schema), ["user_id"], order())
    rows = spark.createDataFrame(batch, schema)
    once = insert_ignore(table, rows, ["user_id"], order())
    twice = insert_ignore(once, rows, ["user_id"], order())
    assert rows_of(twice) == rows_of(once)
    assert {r.user_id for r in once.collect()} == {r[0] for r in stored} | {r[0] for r in batch}
