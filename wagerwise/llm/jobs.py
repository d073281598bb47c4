"""Corpus jobs over a data folder, ready to run by name."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerwise.llm import neighbours, ngram_join, packing, shards, tokenization
from wagerwise.llm.alignment import align_tokenizers
from wagerwise.llm.collocations import collocations
from wagerwise.llm.exact_dedup import exact_duplicates
from wagerwise.llm.near_vectors import link_vectors
from wagerwise.llm.storage import fresh_path
from wagerwise.llm.substring_dedup import dedup_substrings
from wagerwise.llm.toxicity import fit_toxicity, learned, score_toxicity
from wagerwise.llm.warc import read_warc, write_warc

#: Tokens that a training sequence holds.
SEQUENCE_TOKENS = 4096

#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the 32k piece model and decode it again; digests of both."""
    coded = tokenization.encode_decode(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.when(F.col("ids") == "", 0).otherwise(F.length("ids") - F.length(F.replace("ids", F.lit(","), F.lit(""))) + 1)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    counts = tokenization.token_counts(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as queryable token shards and read every document back from them."""
    path = fresh_path(spark, "token-shards")
    shards.write_shards(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), 0, path)
    return shards.read_shards(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of at most 4096 tokens as possible."""
    return pack_documents(_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each document's tokens go, with a checksum of every piece's ids."""
    pieces = packing.token_pieces(docs, _tokenizer("word_bpe_49k.json"), 1, SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word runs have a Jaccard similarity of at least 0.8."""
    linked = ngram_join.ngram_join(_table(spark, data_dir, "documents"))
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages from documents that earlier documents hold, with the spans removed."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_substrings(docs)


def _held_out() -> Column:
    """Documents that evaluation keeps from training: a quarter, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that has not seen the held-out quarter.

    All scores are 0 if there was nothing to learn from.
    """
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(~_held_out()))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    if not learned(model):
        scored = scored.withColumn("score", F.lit(0.0))
    toxic = F.col("score") >= TOXIC_SCORE
    return scored.select("doc_id", _held_out().alias("held_out"), "score", toxic.cast("int").alias("predicted"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine of at least 0.95 and keep the first of each group."""
    linked = link_vectors(_table(spark, data_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC records, repeated payloads as revisits, and read the archives back."""
    path = fresh_path(spark, "archives")
    write_warc(_table(spark, data_dir, "pages"), path)
    records = read_warc(spark, path, read_digest=F.sha1, read_bytes=F.octet_length)
    page = lambda column: F.regexp_extract(column, "<urn:page:(-?[0-9]+)>", 1).cast("long")
    full = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(full, F.col("read_bytes").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(full, F.col("read_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.when(~full, page("refers_to")).alias("refers_to"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with equal texts, white space aside, and mark the one of each group that stays."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the tokens of the 50k byte-level vocabulary match those of the 32k piece model, per document."""
    paths = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    return align_tokenizers(_table(spark, data_dir, "documents"), *paths)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words per language whose words belong together most."""
    return collocations(_table(spark, data_dir, "documents"))
