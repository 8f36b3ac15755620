"""The jobs of this package over the stored tables ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.exact import exact_duplicates
from tidepool.llm.language import identify_languages
from tidepool.llm.matrices import SCHEMA as MATRIX_SCHEMA
from tidepool.llm.matrices import write_matrices
from tidepool.llm.mixing import mix_sources
from tidepool.llm.neighbours import nearest_neighbours
from tidepool.llm.overlap import similar_documents
from tidepool.llm.packing import pack_documents
from tidepool.llm.phrases import collocations
from tidepool.llm.quality import score_quality
from tidepool.llm.sharding import shard_along_curve
from tidepool.llm.tokens import WORD_TOKENIZER
from tidepool.llm.urls import judge_urls
from tidepool.llm.warc import archive_pages
from tidepool.session import new_work_dir, share_package
from tidepool.sources.tables import load_table


def stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table, for jobs whose tasks import this package."""
    share_package(spark)
    return load_table(spark, data_dir, name)


def word_tokenizer() -> str:
    """Path of the word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a three-schedule curriculum takes, and when."""
    return mix_sources(stored(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the newest document with the identical text, which stays."""
    return exact_duplicates(stored(spark, data_dir, "documents"), keep="largest")


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards along a Hilbert curve through its metadata."""
    return shard_along_curve(stored(spark, data_dir, "documents"), shards=8)


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed id matrices, written to the work folder and read back."""
    path = new_work_dir(spark, "token-matrices")
    write_matrices(stored(spark, data_dir, "documents"), word_tokenizer(), path)
    return spark.read.schema(MATRIX_SCHEMA).parquet(path)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(stored(spark, data_dir, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    return identify_languages(stored(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by the rule list or by what was mined from its verdicts."""
    return judge_urls(stored(spark, data_dir, "pages"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it comes back from the web archives that it was written to."""
    return archive_pages(stored(spark, data_dir, "pages"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest_neighbours(stored(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(stored(spark, data_dir, "documents"), words=3, percent=90)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    return score_quality(stored(spark, data_dir, "documents"), stored(spark, data_dir, "labels"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of up to three words that belong together most, for every language of the documents."""
    return collocations(stored(spark, data_dir, "documents"))
