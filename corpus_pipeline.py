"""From raw documents to packed training batches, in five stages.

Each stage reads what the one before it has kept. All stages but the last return the columns of the
documents they were given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetline.llm import language_mixture, packing, pseudonyms, quality_rules, shingle_join
from vetline.llm.scratch import written

#: Mean log-likelihood of a letter if all 27 symbols were equally likely.
RANDOM_LETTERS = -3.296


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop texts without letters and texts that fit no learned language better than random letters."""
    model = language_mixture.learn_languages(docs)
    found = language_mixture.identify_languages(docs, model, into="_found")
    known = (F.col("_found.lang_pred") != language_mixture.UNKNOWN) & (F.col("_found.fit") > RANDOM_LETTERS)
    return found.where(known).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop what the quality rules reject; their cutoffs come from the labels, by language."""
    labels = spark.read.parquet(f"{base}/labels.parquet").where("quality is not null")
    marks = labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    counted = written(quality_rules.text_counts(docs.select("doc_id", "lang", "text"), keep=["doc_id", "lang"]), "counts")
    cutoffs = quality_rules.certified_cutoffs(counted.join(marks, "doc_id").withColumnRenamed("doc_id", "id"), F.col("lang"))
    rows = quality_rules.text_counts(docs, into="_counts").select(F.struct(*docs.columns).alias("_doc"), "_counts.*")
    return quality_rules.judged(rows, cutoffs, F.col("_doc.lang")).where("kept").select("_doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies.

    Rows that repeat an id are one document and stay together, as do rows without an id.
    """
    groups = shingle_join.near_copies(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def private_values(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal values by pseudonyms; the key is the setting ``vetline.pseudonym.key``. Null texts stay null."""
    return pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark))


def batches(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Assign every document to a padded batch."""
    return packing.pack(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_copies", one_of_each),
    ("pseudonyms", private_values),
    ("packing", batches),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents in ``base``; each stage's result is written once."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, base), name)
    return STAGES[-1][1](spark, docs, base)
