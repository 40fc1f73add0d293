"""From raw documents to packed training sequences, in five stages.

`STAGES` lists the stages in order.  Each takes the session, the documents that
the stage before it kept, and the folder of input tables.  All but the last
return documents with the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.language_id import identify, train
from recordflow.llm.mixing import mix_sources, word_count
from recordflow.llm.packing import pack_documents
from recordflow.llm.repeats import remove_repeats
from recordflow.llm.shingle_join import keep_one_of_each_group
from recordflow.operators.lineage import save


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised with confidence, learned from those that name theirs."""
    return identify(docs, train(docs)).where("accepted").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return keep_one_of_each_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too; those with nothing left go."""
    kept = remove_repeats(docs).where("n_removed < n_words or n_words = 0")
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mix_sources(docs.withColumn("size", word_count(F.col("text"))))
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their place in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir))
    return docs
