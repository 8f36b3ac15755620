"""From raw documents to packed training sequences, stage by stage.

``run(spark, data_dir)`` reads the table ``documents`` and returns the pieces of the packed sequences. Each
stage's rows are written to the work folder before the next stage reads them, so a lost executor costs no
more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm.exact import drop_exact_duplicates
from tidepool.llm.language import drop_undetermined
from tidepool.llm.mixing import take_mix
from tidepool.llm.overlap import drop_similar_documents
from tidepool.llm.packing import pack_documents
from tidepool.llm.queries import stored, word_tokenizer
from tidepool.llm.tables import store


def in_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in none of the known languages, such as empty ones and tables of numbers, go."""
    return drop_undetermined(docs)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of identical texts, the newest document stays."""
    return drop_exact_duplicates(docs, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share at least four fifths of their five-word shingles, one stays."""
    return drop_similar_documents(docs, words=5, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often and in the order in which the curriculum takes them."""
    return take_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048."""
    return pack_documents(docs, word_tokenizer())


STAGES = [("language", in_a_language), ("exact copies", without_copies), ("near copies", without_near_copies),
          ("source mix", mixed), ("packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = stored(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
