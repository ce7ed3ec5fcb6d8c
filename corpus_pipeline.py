"""From raw documents to packed training sequences, one stage after the other.

Toxic and poor documents go, one of each group of near duplicates stays, the sources are mixed to
their weights, and what is left is packed into sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.mixing import repeat_documents
from orderlens.llm.quality_rules import drop_poor
from orderlens.llm.queries import pack_tokens
from orderlens.llm.shingle_join import keep_one_of_each
from orderlens.llm.toxicity import drop_toxic, learn_toxicity
from orderlens.sources.tables import read_table, scratch_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model learnt from the labelled ones does not call toxic."""
    return drop_toxic(docs, learn_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_poor(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that near-equal texts connect."""
    return keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their weights."""
    return repeat_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of a document: its token ids and their place in a sequence."""
    return pack_tokens(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", without_poor),
    ("near duplicates", without_near_duplicates),
    ("mixing sources", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each writes Parquet that the next one reads.

    The files of a stage are removed when the next one is written, so only the last ones remain.
    """
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        written = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
        if before:
            path = spark._jvm.org.apache.hadoop.fs.Path(before)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        before = written
    return docs
