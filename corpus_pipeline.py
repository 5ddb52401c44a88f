"""Prepare a document corpus for training: from raw documents to packed token sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before kept, and the folder of the source tables, and returns a
table.  ``run`` applies them to the folder's ``documents``, writing each result
before the next step reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salelens.llm.language import keep_known_languages
from salelens.llm.mixing import sample_mix
from salelens.llm.packing import pack_sequences
from salelens.llm.passages import remove_passages, repeated_passages
from salelens.llm.similarity_join import keep_one_of_similar
from salelens.session import ScratchTables
from salelens.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return keep_known_languages(docs, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_similar(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    return remove_passages(docs, repeated_passages(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards the target shares of sources, languages and topics."""
    return sample_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode all documents and cut them into sequences of 2048 tokens."""
    return pack_sequences(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    tables = ScratchTables(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = tables.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
