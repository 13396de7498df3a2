"""From raw documents to packed training sequences.

Each stage takes (spark, documents, data_dir) and returns a table that is
written as Parquet and read again as the next stage's documents:

1. toxicity: documents scored as toxic go.
2. shingle join: one document of each group of near-duplicates stays.
3. suffix dedup: text that occurs earlier in the corpus is cut out.
4. source mix: documents are dropped or repeated to meet their source's target.
5. packing: every document gets its place in sequences of 4096 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.mixing import mix_sources
from platewise.llm.packing import pack_documents
from platewise.llm.queries import word_tokenizer
from platewise.llm.repeated_text import NO_ID, remove_repeats
from platewise.llm.shingle_join import shingle_components
from platewise.llm.staging import shared_ids, staged, text_node, with_ids, without_ids
from platewise.llm.toxicity import train_toxicity


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones takes for clean."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return train_toxicity(documents, labels).keep_clean(documents)


def drop_near_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of similar ones: that with the smallest id.

    Of rows repeated whole one stays.  Different rows that share an id are
    compared like any others, and come after all rows with ids of their own.
    """
    rows = documents.withColumn("_node", F.coalesce("doc_id", F.lit(NO_ID)))
    shared = shared_ids(rows, "_node")
    if not shared.isEmpty():
        several = staged(with_ids(rows, shared, "_node").distinct(), "several-rows")
        still = shared_ids(several, "_node")
        rows = without_ids(rows, shared, "_node").unionByName(without_ids(several, still, "_node")).unionByName(
            with_ids(several, still, "_node").withColumn("_node", text_node(*several.columns)))
    groups = shingle_components(rows.select(F.col("_node").alias("doc_id"), "text"))
    copies = staged(groups.filter("doc_id != component_id").select(F.col("doc_id").alias("_node")), "copies")
    return without_ids(rows, copies, "_node").select(documents.columns)


def cut_repeats(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents without strings that occur earlier; characters cut in half go too."""
    left = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    text = F.when(F.col("n_removed") > 0, left).otherwise(F.col("document.text"))
    changed = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length(left)).otherwise(F.col("document.n_chars"))}
    return remove_repeats(documents).select(
        *(changed.get(c, F.col(f"document.`{c}`")).cast(kind).alias(c) for c, kind in documents.dtypes))


def mix_to_targets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix takes it, to the nearest whole number."""
    mixed = mix_sources(documents.withColumn("sources", F.array("source")), carry=True)
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return mixed.withColumn("use", F.explode(F.array_repeat(F.lit(1), times))).select(
        *(F.col(f"document.`{c}`") for c in documents.columns))


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return pack_documents(documents, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("shingle_join", drop_near_copies),
    ("suffix_dedup", cut_repeats),
    ("source_mix", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = staged(stage(spark, documents, data_dir), name)
    return documents
