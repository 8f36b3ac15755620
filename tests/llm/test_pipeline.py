"""The pipeline on a small table: every stage keeps the columns and does its work on what the last one kept."""

import corpus_pipeline
from tests.llm.documents import ODD
from tests.llm.test_overlap import made_up


def test_stages_fit_together(spark, tmp_path):
    rows = [(i, t, lang, f"source{i % 3}") for i, t, lang, _ in made_up(6, 150)] + [
        (1000 + k, t, lang, s) for k, (_, t, lang, s) in enumerate(ODD)]
    docs = spark.createDataFrame([(i, t, lang, s, len(t or "")) for i, t, lang, s in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    seen = {1000 + len(ODD)} | {i for i, *_ in rows}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        path = str(tmp_path / stage.__name__)
        kept.write.parquet(path)
        docs = spark.read.parquet(path)
        ids = {r.doc_id for r in docs.collect()}
        assert ids and ids <= seen
        seen = ids
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == seen
    assert all(len(r.ids) == 4 * r.length for r in pieces)
