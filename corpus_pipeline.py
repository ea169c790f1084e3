"""Prepares a text corpus for training a language model, stage by stage.

``run`` reads the ``documents`` table, applies the stages in order and returns the
encoded corpus.  Every stage works on all documents that the one before it kept, and is
written to the shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import jobs
from martflow.llm.decontamination import benchmark_hits
from martflow.llm.line_templates import drop_recurring_lines
from martflow.llm.near_duplicates import near_duplicate_groups
from martflow.llm.sentencepiece_bpe import encode_and_decode
from martflow.llm.tables import stored
from martflow.llm.toxicity import score_toxicity
from martflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, learnt from ``labels``."""
    scored = score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return scored.where("score < 0.5").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that recur across documents; ``n_chars`` follows the new text."""
    lines = drop_recurring_lines(docs)
    return lines.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates.

    A document is an id with a text: an id may stand on several texts, and of repeated rows
    one stays.  Rows without an id are all kept.
    """
    keyed = docs.withColumn("text_key", F.xxhash64(F.col("text").cast("string")))
    named = keyed.where("doc_id is not null")
    groups = near_duplicate_groups(named.select(F.col("text_key").alias("doc_id"), "text")).where("n_shingles > 0")
    groups = groups.select(F.col("doc_id").alias("text_key"), "component_id").distinct()
    members = stored(named.select("doc_id", "text_key").distinct().join(groups, "text_key"), "near-duplicate-members")
    document = F.struct("doc_id", "text_key")
    first = members.groupBy("component_id").agg(F.min(document).alias("first"), F.max(document).alias("last")).where("first < last")
    copies = members.join(first.select("component_id", "first"), "component_id").where(document != F.col("first"))
    left = keyed.withColumn("unnamed", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()))
    left = left.join(copies.select("doc_id", "text_key"), ["doc_id", "text_key"], "left_anti")
    return left.dropDuplicates(["doc_id", "text_key", "unnamed"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    hits = benchmark_hits(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0")
    hits = hits.select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).distinct()
    found = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.xxhash64(F.col("text").cast("string")) == F.col("hit_key"))
    return docs.join(hits, found, "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids; ``text`` becomes what the ids decode to."""
    encoded = encode_and_decode(docs, jobs.tokenizer_model())
    return encoded.select("doc_id", "lang", "source", F.col("decoded_text").alias("text"), "token_ids",
                          (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near-dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
