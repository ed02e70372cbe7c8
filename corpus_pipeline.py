"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept and returns the columns of ``documents``; the last
returns the places of the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm import packing, queries
from goldleaf.llm.byte_suffixes import drop_repeated_bytes, readable
from goldleaf.llm.shingle_join import near_duplicates
from goldleaf.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = queries.toxicity_model(docs, labels)
    return docs.where(model.score("text") < queries.TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest doc_id, nulls last.

    Rows may repeat a doc_id or lack one, so texts are told apart by their hash.  Equal texts
    become one row before they are shuffled.  Texts without words are nobody's copies.
    """
    text = F.coalesce("text", F.lit(""))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    keyed = docs.select("text", F.struct(order.alias("order"), F.xxhash64(text).alias("hash")).alias("key"))
    copies = (
        near_duplicates(keyed, key="key")
        .where("key.hash <> component_id.hash")
        .select(F.struct(F.col("key.hash").alias("hash"), F.lit(0).cast("long").alias("row")).alias("same"))
        .distinct()
    )
    row = F.when(text.rlike(r"[^\x20\x09-\x0D]"), 0).otherwise(F.monotonically_increasing_id() + 1)
    once = (
        docs.select(F.struct(F.xxhash64(text).alias("hash"), row.alias("row")).alias("same"), order.alias("order"), F.struct("*").alias("doc"))
        .groupBy("same")
        .agg(F.min_by("doc", "order").alias("doc"))
    )
    return once.join(copies, "same", "left_anti").select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without strings of 400 bytes that occur elsewhere.  Characters that a cut
    splits go too, and so do documents of which nothing but white space is left.  Null texts come
    back empty.

    The texts are rebuilt from what is kept, so that they are shuffled to their rows once."""
    changed = F.col("n_removed") > 0
    return (
        drop_repeated_bytes(docs, shape=readable)
        .withColumn("text", F.col("kept"))
        .where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn("n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars")).cast("long"))
        .select(docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, and documents of smaller sources more often."""
    return queries.mixed_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their places in sequences of 4096 tokens."""
    return packing.pack(docs.select("doc_id", "text"), queries.word_tokenizer(), capacity=4096, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on ``documents``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
