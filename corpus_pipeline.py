"""Prepare a document table for language-model training.

Toxic documents go, one of each group of near-equal documents stays, passages
that repeat earlier ones are cut, and what is left is packed into training
sequences.  Every stage is written out and read again by the next, so a restart
or a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwise.llm.jobs import TOXIC_SCORE, pack_documents
from wagerwise.llm.ngram_join import ngram_join
from wagerwise.llm.storage import stored
from wagerwise.llm.substring_dedup import dedup_substrings
from wagerwise.llm.toxicity import fit_toxicity, learned, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a model of the toxicity labels scores below the limit, or all without labels."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if not learned(model):
        return docs
    return score_toxicity(docs, model, "_toxicity").where(F.col("_toxicity") < TOXIC_SCORE).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-equal ones, and rows with equal id and text once."""
    linked = ngram_join(docs).where("doc_id != component_id").select("doc_id")
    left = docs.join(stored(linked, "near-copies"), "doc_id", "left_anti").select(*docs.columns)
    # Ids are seldom repeated, so only the texts of those that are get compared.
    again = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    once = left.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(again, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; every document stays."""
    cut = dedup_substrings(docs)
    if "n_chars" in docs.columns:
        changed = F.size("removed_spans") > 0
        cut = cut.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document, in pieces if it is long, a place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder and return where their tokens go."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
