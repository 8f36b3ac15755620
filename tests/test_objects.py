"""Object round trips, listings, raw ingest, memory tables and the hierarchy walk."""

import hashlib

import pytest

from tidepool.plans import objects
from tidepool.plans.hierarchy import walk_hierarchy
from tidepool.sources.tables import list_objects
from tests.oracle import assert_same, spark_rows

EXACT = [
    (objects.json_object_roundtrip, objects.ALL_POSITIONS_SQL),
    (objects.text_object_roundtrip, objects.TEXT_OBJECTS_SQL),
    (objects.csv_object_query, objects.CSV_OBJECT_QUERY_SQL),
    (objects.kv_memory_table, objects.KV_MEMORY_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_objects_match_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir)


def test_text_objects_keep_edges_of_text(spark, tmp_path):
    # Made-up chat lines with odd spacing, line breaks and non-ASCII text.
    texts = [(1, "  leading and trailing  "), (2, "two\nlines\n"), (3, "Grüße ⚓"), (4, "")]
    df = spark.createDataFrame(texts, "msg_id bigint, data string")
    prefix = str(tmp_path / "objects")
    objects.write_text_objects(df, "msg_id", "data", prefix)
    back = dict(spark_rows(objects.read_text_objects(spark, prefix, "msg_id"))[1])
    assert back == {i: t for i, t in texts}


def test_many_text_objects_take_few_tasks(spark, tmp_path):
    # Made-up messages: empty, repeated and without a number.
    texts = [(i, "" if i % 7 == 0 else f"line {i}\n") for i in range(120)] + [(5, "line 5\n"), (None, "no number")]
    prefix = str(tmp_path / "objects")
    objects.write_text_objects(spark.createDataFrame(texts, "msg_id int, data string"), "msg_id", "data", prefix)
    sc, part_size = spark.sparkContext, spark.conf.get("spark.sql.files.maxPartitionBytes")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    listing_tasks = spark.conf.get(setting)
    sc.setJobGroup("list text objects", "")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")  # an object a part
    try:
        back = objects.read_text_objects(spark, prefix, "msg_id")
        assert back.rdd.getNumPartitions() <= 4 * sc.defaultParallelism
        rows = [tuple(r) for r in back.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", part_size)
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("list text objects") for s in tracker.getJobInfo(job).stageIds]
    assert max(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * sc.defaultParallelism
    assert spark.conf.get(setting) == listing_tasks
    # Texts of one name share an object.
    expected = {i: t for i, t in texts} | {5: "line 5\n\nline 5\n"}
    assert len(rows) == len(expected) and dict(rows) == expected


def test_listing_is_relative_and_sized(spark, tmp_path):
    root = tmp_path / "bucket"
    (root / "a" / "b").mkdir(parents=True)
    (root / "a" / "b" / "x.bin").write_bytes(b"12345")
    (root / "top.txt").write_bytes(b"hi")
    (root / "_SUCCESS").write_bytes(b"")
    (root / ".hidden").write_bytes(b"zz")
    got = sorted(spark_rows(list_objects(spark, str(root)))[1])
    assert got == [("a/b/x.bin", 5), ("top.txt", 2)]


def test_ingest_is_idempotent(spark, tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    (src / "1.json").write_bytes(b'{"speed": 1.5}')
    (src / "2.json").write_bytes("{\"vessel\": \"Å\"}".encode())
    (src / "empty.json").write_bytes(b"")
    (src / "odd [1] 100%.json").write_bytes(b"[]")
    table = str(tmp_path / "lake")
    objects.ingest_files(spark, str(src), table, "2026-07-01")
    rows = spark_rows(objects.ingest_files(spark, str(src), table, "2026-07-02"))[1]
    assert sorted(r[0] for r in rows) == ["1.json", "2.json", "empty.json", "odd [1] 100%.json"]
    for name, dest, size, sha, content in rows:
        data = (src / name).read_bytes()
        assert dest == f"raw/2026/07/01/{name}" and size == len(data)
        assert sha == hashlib.sha256(data).hexdigest() and content == data.hex()


def test_ingest_adds_only_new_files(spark, tmp_path):
    src, table = tmp_path / "landing", str(tmp_path / "lake")
    src.mkdir()
    assert objects.ingest_files(spark, str(src), table).count() == 0
    (src / "1.json").write_bytes(b"{}")
    objects.ingest_files(spark, str(src), table, "2026-07-01")
    (src / "1.json").write_bytes(b"changed later")
    (src / "2.json").write_bytes(b"[2]")
    rows = spark_rows(objects.ingest_files(spark, str(src), table, "2026-07-02"))[1]
    assert sorted((r[1], r[2]) for r in rows) == [("raw/2026/07/01/1.json", 2), ("raw/2026/07/02/2.json", 3)]


def test_walk_reaches_every_node_of_a_tree(spark):
    edges = spark.createDataFrame([(1, None), (2, 1), (3, 1), (4, 2), (9, None), (10, 9)],
                                  "node bigint, parent bigint")
    got = {r.node: (r.root, r.depth, r.path) for r in walk_hierarchy(spark, edges).collect()}
    assert got == {1: (1, 0, "1"), 2: (1, 1, "1/2"), 3: (1, 1, "1/3"), 4: (1, 2, "1/2/4"),
                   9: (9, 0, "9"), 10: (9, 1, "9/10")}
