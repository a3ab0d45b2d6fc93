"""Ready-made jobs over a folder of tables; each takes ``(spark, base)`` and returns a DataFrame.

``base`` holds ``documents.parquet`` (doc_id, text, lang), ``labels.parquet`` (doc_id, quality),
``embeddings.parquet`` (vec_id, embedding), ``pages.parquet`` (page_id, url) and
``benchmark.parquet`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetline.llm import (
    byte_pairs,
    embedding_join,
    language_mixture,
    lexical_search,
    lm_scoring,
    packing,
    pseudonyms,
    quality_ranking,
    quality_rules,
    shingle_join,
    subwords,
    url_filter,
)
from vetline.llm.scratch import written

#: Verdicts for hosts and their subdomains, by the beginning of the path.
SITE_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def embedding_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Links between embeddings of cosine 0.9 or more, and which vector of each group stays."""
    return embedding_join.near_vectors(_table(spark, base, "embeddings"))


def pseudonymised_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents with personal values replaced. The key is the setting ``vetline.pseudonym.key``."""
    return pseudonyms.pseudonymise(_table(spark, base, "documents"), pseudonyms.session_key(spark))


def packed_batches(spark: SparkSession, base: str) -> DataFrame:
    """The padded batch and position of every document."""
    return packing.pack(_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted languages of every document, learned from three of four folds."""
    docs = _table(spark, base, "documents")
    model = language_mixture.learn_languages(docs.where(_fold(4) != 2))
    found = language_mixture.identify_languages(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "languages", "shares")


def _labelled_counts(counted: DataFrame, labels: DataFrame) -> DataFrame:
    """Text counts of the labelled documents, with ``good`` for quality 1."""
    marks = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    return counted.join(marks, "doc_id").withColumnRenamed("doc_id", "id")


def rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it, with cutoffs by language."""
    counted = quality_rules.text_counts(_table(spark, base, "documents").select("doc_id", "lang", "text"), keep=["doc_id", "lang"])
    counted = written(counted, "counts")
    cutoffs = quality_rules.certified_cutoffs(_labelled_counts(counted, _table(spark, base, "labels")), F.col("lang"))
    return quality_rules.judged(counted, cutoffs, F.col("lang")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def shingle_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return shingle_join.near_copies(_table(spark, base, "documents"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by its address."""
    model = url_filter.learn_urls(url_filter.seed_labels(spark))
    return url_filter.judge_urls(_table(spark, base, "pages").select("page_id", "url"), model, SITE_RULES).drop("url")


def domain_scores(spark: SparkSession, base: str) -> DataFrame:
    """How much closer each document is to the benchmark's domain than to the whole corpus."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return lm_scoring.cross_entropy_difference(docs, _table(spark, base, "benchmark"), keep=["doc_id"])


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.search(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four of five folds."""
    counted = quality_rules.text_counts(_table(spark, base, "documents").select("doc_id", "text"), keep=["doc_id"])
    counted = written(counted, "counts")
    labels = _table(spark, base, "labels").where(_fold(5) != 0)
    model = quality_ranking.learn_ranking(_labelled_counts(counted, labels))
    scored = quality_ranking.ranked(counted, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def subword_ids(spark: SparkSession, base: str) -> DataFrame:
    """Subword ids of every document, and whether they decode to the same text.

    The model file is ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = _table(spark, base, "documents").select("doc_id", "text")
    found = subwords.encode_texts(docs, model, decoded_col="decoded")
    return found.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), F.col("text").eqNullSafe(F.col("decoded")).alias("round_trip"))


def byte_pair_ids(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes that they decode to.

    The ranks are those of ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    docs = _table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = byte_pairs.encode_texts(docs, ranks, keep=["doc_id"], decoded_col="decoded")
    return found.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
