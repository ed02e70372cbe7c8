"""The corpus operators on whole tables, with production parameters.

Each function takes the session and the folder of the tables, and returns one row per
document, page, piece or query vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import importance, mixing, packing, piece_tokens, quality_rules, sharding, toxicity, whitening
from .byte_suffixes import drop_repeated_bytes
from .shingle_join import near_duplicates
from .storage import stored
from .url_filter import filter_urls
from .vector_search import top_k
from .word_windows import drop_repeated_words

#: Hosts and paths to allow or block; the longest that fits a url decides.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Score from which a document counts as toxic.
TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "documents").select("doc_id", "text")


def _digest(column: Column) -> Column:
    return F.sha2(column, 256)


def held_out() -> Column:
    """A third of the documents, never learned from, so that accuracy can be measured."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, by its smallest doc_id."""
    return near_duplicates(_texts(spark, folder))


def filtered_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's url."""
    rules = spark.createDataFrame(list(URL_RULES.items()), "rule string, verdict string")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without windows of 35 words that occur elsewhere."""
    left = drop_repeated_words(_texts(spark, folder), window=35, shape=_digest)
    return left.select("doc_id", "n_words", "n_removed", F.col("kept").alias("kept_sha256"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fitted on the labelled documents that are not held out."""
    return toxicity.fit(docs, labels.where(~held_out()))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, and whether it counts as toxic."""
    docs = _texts(spark, folder)
    model = toxicity_model(docs, _table(spark, folder, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 vectors with the highest inner product for every hundredth vector."""
    return top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document, and whether the learned rules keep it."""
    measured = stored(quality_rules.measure(_texts(spark, folder)).drop("text"), "quality-measures")
    rules = quality_rules.learn(measured, _table(spark, folder, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & rules.keeps()).alias("kept"),
    )


def mixed_sources(docs: DataFrame) -> DataFrame:
    """``docs`` mixed over form, language and source, smaller sources repeating.  The form
    tells long documents from short ones."""
    form = F.when(F.octet_length("text") >= 4096, "long").otherwise("short")
    return mixing.mix(docs.withColumn("form", form), ["form", "lang", "source"])


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of a document in the training mixture, with its epoch."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return mixed_sources(docs).select("doc_id", "form", "lang", "source", "epoch")


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere."""
    left = drop_repeated_bytes(_texts(spark, folder), length=400, shape=_digest)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.col("kept").alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in one of 16 shards of near equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = _texts(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    key = ["doc_id", "text_crc32"]
    slot_map = sharding.build_map(docs, key, "size", shards=16)
    return sharding.place(docs, key, slot_map).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def word_tokenizer() -> str:
    """The lower-casing word tokenizer among the public ones that TOKENIZER_DIR holds."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' pieces, packed into sequences of at most 4096 tokens."""
    return packing.pack(_texts(spark, folder), word_tokenizer(), capacity=4096, end_id=1)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn for their likeness to the benchmark."""
    scored = importance.score(_texts(spark, folder), _table(spark, folder, "benchmark"))
    drawn = importance.draw(scored.drop("text"), percent=10, eligible=F.col("n_words") >= 20)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's whitened coordinates along the 16 main directions of all vectors."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return whitening.whiten(vectors, count=16, scale=64)


def piece_tokenizer() -> str:
    """The model of pieces with byte fallback among the public ones that TOKENIZER_DIR holds."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids, end id included, and of the text they decode to."""
    model = piece_tokenizer()
    ids = piece_tokens.encode(model, end=True)(F.col("text").cast("string"))
    return (
        _texts(spark, folder)
        .select("doc_id", ids.alias("ids"))
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
            F.sha2(piece_tokens.decode(model)("ids"), 256).alias("decoded_sha256"),
        )
    )
