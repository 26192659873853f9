"""Preparing a corpus of documents for training a language model.

Each stage works on the documents that the stage before it kept, read back from Parquet:
texts in no known language go, one of each group of near copies stays, documents that hold
benchmark passages go, sources are mixed to target weights, and the rest is stored as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.llm.decontaminate import leaked_passages
from feedmatch.llm.language_id import known_languages, learn_languages
from feedmatch.llm.mixing import mixed, with_domain
from feedmatch.llm.ngram_join import similar_documents
from feedmatch.llm.stored import sent_if_small, stored
from feedmatch.llm.token_files import token_table
from feedmatch.session import work_dir
from feedmatch.sources.tables import read_table

#: Part of the remaining tokens that the mixture uses, each document at most once.
MIXTURE = 0.8


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts that are in none of the languages labelled in ``docs``."""
    return known_languages(docs, learn_languages(docs))


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` as the column ``document``, beside which any name is free, and what the stages read."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), "doc_id", "text")


def _told_apart(docs: DataFrame) -> DataFrame:
    """Packed ``docs`` with a number ``row`` that only rows of the same id and text share.

    Ids alone may be null or stand for several texts.
    """
    return _packed(docs).withColumn("row", F.xxhash64("doc_id", "text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies, once; null comes first."""
    work, rows = work_dir(spark, "near-copies"), _told_apart(docs)
    found = stored(similar_documents(rows.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row"), work, "found")
    groups = found.where("row <> component_id").select("component_id").distinct()
    members = found.join(sent_if_small(groups), "component_id", "left_semi").distinct()
    named = stored(rows.select("row", "doc_id").join(sent_if_small(members), "row").select("component_id", "doc_id", "row"), work, "named")
    first = named.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    copies = named.select("row").distinct().join(sent_if_small(first), "row", "left_anti")
    twice = sent_if_small(found.groupBy("row").count().where("count > 1").select("row"))
    rows = rows.join(sent_if_small(copies), "row", "left_anti")
    return (rows.join(twice, "row", "left_anti")
            .unionByName(rows.join(twice, "row", "left_semi").dropDuplicates(["row"])).select("document.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    rows = _told_apart(docs)
    leaks = leaked_passages(rows.select(F.col("row").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    leaked = stored(leaks.select(F.col("doc_id").alias("row")).distinct(), work_dir(spark, "benchmark-leaks"), "leaked")
    return rows.join(sent_if_small(leaked), "row", "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes the same number of tokens from each language and source, as far as they have them."""
    named = with_domain(_packed(docs).select("*", "document.lang", "document.source"))
    return mixed(named, used=MIXTURE, max_epochs=1).where("copies > 0").select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Stores the ids of all texts, and lists the documents in the files."""
    return token_table(docs)


STAGES = [
    ("language ID", identify_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the stored documents."""
    docs, work = read_table(spark, folder, "documents"), work_dir(spark, "corpus")
    *filters, (_, last) = STAGES
    for i, (_, stage) in enumerate(filters):
        docs = stored(stage(spark, docs, folder), work, f"stage-{i}")
    return last(spark, docs, folder)
