"""Jobs over a data folder: each takes (spark, data_dir) and returns a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import (
    collocations, markov_model, mixing, near_vectors, packing, prefix_trie, repeated_text, shingle_join,
    slack_packing, token_store, toxicity, url_trust, vector_search,
)

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The tokenizer file that the token jobs use, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_tokenizer() -> str:
    """The tokenizer file for texts whose case and white space count, in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a training mix takes of every document, by its source's target."""
    documents = _table(spark, data_dir, "documents").withColumn("sources", F.array("source"))
    return mixing.mix_sources(documents).select(
        "doc_id", "size", F.element_at("source_sizes", 1).alias("source_size"),
        F.element_at("targets", 1).alias("target"), "taken")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), word_tokenizer())


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from token files."""
    return token_store.token_files(_table(spark, data_dir, "documents"), word_tokenizer())


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or by its host's links."""
    return url_trust.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 75% of their five-word shingles."""
    return shingle_join.shingle_components(_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings that occur earlier."""
    return repeated_text.remove_repeats(_table(spark, data_dir, "documents")).select(
        "document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings linked to others of their label by a cosine of 0.98 or more."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    return vector_search.top_matches(_table(spark, data_dir, "embeddings"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a language model of six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return markov_model.score_texts(_table(spark, data_dir, "documents").withColumn("held_out", held_out))


def full_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every part of a document in unpadded sequences of 1024 tokens."""
    placed = slack_packing.pack_windows(_table(spark, data_dir, "documents"), byte_tokenizer())
    return placed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def shared_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct beginning of conversations, with what storing it once saves."""
    return prefix_trie.prefix_trie(prefix_trie.conversation_paths(_table(spark, data_dir, "conversations")))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
