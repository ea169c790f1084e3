"""Corpus jobs over a folder of tables, each returning one result DataFrame.

Every function takes a SparkSession and the folder that holds ``<table>.parquet`` and
works on the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import (
    centroid_clusters, decontamination, embedding_links, language_id, line_templates, main_text, near_duplicates, repeated_passages,
    sentencepiece_bpe, source_divergence, text_quality, toxicity, url_reputation)
from martflow.sources.tables import read_table


def tokenizer_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Content of a tokenizer model; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and a digest of the items found."""
    hits = decontamination.benchmark_hits(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("item_ids")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Per document: size of its shingle set, its group at 85 % similarity, and whether it stays."""
    return near_duplicates.near_duplicate_groups(read_table(spark, base, "documents"), percent=85)


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Per document: number of SentencePiece ids and digests of the ids and of the decoded text."""
    encoded = sentencepiece_bpe.encode_and_decode(
        read_table(spark, base, "documents").select("doc_id", "text"), tokenizer_model())
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"))


def recurring_lines(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(read_table(spark, base, "documents").select("doc_id", "text"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on every page address: by rules, else by how many pages of the host have toxic wording.

    What is toxic wording is learnt from the labelled documents that are not held out.
    """
    pages = read_table(spark, base, "pages")
    labels = read_table(spark, base, "labels").where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = url_reputation.labelled_texts(read_table(spark, base, "documents").where(~held_out()), labels.where(~held_out()))
    outcomes = url_reputation.page_outcomes(pages, url_reputation.telling_words(known))
    return url_reputation.judge_urls(pages, outcomes, allow=["example.net/en/", "org/fr/"], block=["net/", "example.com/de/"])


def held_out(doc_id: str = "doc_id"):
    """Every fifth document or so, chosen by its id, which models do not learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Per document: toxicity score and verdict, learnt from the labelled documents that are not held out."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, read_table(spark, base, "labels"), held_out())
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per document: quality score and verdict, learnt from the labelled documents that are not held out."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    scored = text_quality.score_quality(documents, read_table(spark, base, "labels"), held_out())
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document and every page, one row each.

    Documents bring their text and their source as host; pages also bring the language
    their markup declares.  Trigrams are learnt from the documents that are not held out.
    """
    documents, pages = read_table(spark, base, "documents"), read_table(spark, base, "pages")
    languages, model = language_id.train_trigrams(documents.where(~F.coalesce(held_out(), F.lit(False))))
    nothing = F.lit(None)
    plain = documents.select("doc_id", nothing.cast("long").alias("page_id"), "text", nothing.cast("string").alias("declared"),
                             F.col("source").alias("host"))
    declared = F.nullif(F.lower(F.regexp_extract("html", r"""(?i)<html[^<>]*\slang\s*=\s*["']?([a-z]+)""", 1)), F.lit(""))
    marked = pages.select(nothing.cast("long").alias("doc_id"), "page_id", F.col("html").alias("text"), declared.alias("declared"),
                          url_reputation.host_of(F.col("url")).alias("host"))
    rows = language_id.text_evidence(plain, model, markup=False).drop("text").unionByName(
        language_id.text_evidence(marked, model, markup=True).drop("text"))
    return language_id.identify_languages(rows, languages).select("doc_id", "page_id", "host", "declared", "language", "probability")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    pages = main_text.extract_main_text(read_table(spark, base, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def embedding_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Per vector: links at cosine 0.9, its group, and whether it stays."""
    return embedding_links.link_embeddings(read_table(spark, base, "embeddings"))


def repeated_text(spark: SparkSession, base: str) -> DataFrame:
    """Per document: bytes removed as repeats of 400 bytes or more, and a digest of the rest."""
    left = repeated_passages.remove_repeats(read_table(spark, base, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept_bytes", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Per vector: its cluster, distances, and a digest of the cluster's centroid."""
    clusters = centroid_clusters.cluster_vectors(read_table(spark, base, "embeddings"))
    return clusters.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                           F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))


def source_differences(spark: SparkSession, base: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return source_divergence.audit_sources(read_table(spark, base, "documents"))
