"""The text operators, each applied to whole tables of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm import (
    bpe, decontamination, html_text, katz, packing, quality_neighbours, quality_rules, sharding, simhash, toxicity, url_filter,
    whitening,
)
from tripline.llm.shared import bucket_of, read, shared_folder

SHARDS = 8

#: Sites to block and exceptions from that: host, start of the path, verdict.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a word model finds every document; a seventh of them is held out of its training."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = bucket_of(F.col("doc_id"), 7) == 2
    model = katz.fit(docs.where(~held_out))
    scores = katz.score(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, with its offending words; a fifth of the labels is held out of training."""
    docs, held_out = read(spark, folder, "documents"), bucket_of(F.col("doc_id"), 5) == 0
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.score(docs, toxicity.fit(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", _predicted(), "spans")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is by its nearest labelled ones; a third of the labels is held out of training."""
    docs, held_out = read(spark, folder, "documents"), bucket_of(F.col("doc_id"), 3) == 1
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality_neighbours.score(docs, quality_neighbours.fit(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", _predicted())


def _predicted():
    return (F.col("score") >= 0.5).cast("int").alias("predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of near-equal texts for every document."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = bpe.round_trip(read(spark, folder, "documents"), bpe.read_vocabulary())
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_texts(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that decided."""
    entries = [F.struct(*(F.lit(v).alias(k) for k, v in zip(("host", "path", "verdict"), rule))) for rule in URL_RULES]
    listed = spark.range(1).select(F.inline(F.array(*entries)))
    return url_filter.verdicts(read(spark, folder, "pages"), listed)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, outright failures and the verdict of voting quality rules for every document."""
    return quality_rules.judge(read(spark, folder, "documents"))


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and the place in it for every document, with near equal bytes in all shards."""
    maps = f"{shared_folder(spark)}/shard-maps-{uuid.uuid4()}"
    placed = sharding.assign(read(spark, folder, "documents"), maps, SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence and the place in it for every piece of every document."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(read(spark, folder, "documents"), vocabulary)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the 32 leading components of all of them."""
    return whitening.whiten(read(spark, folder, "embeddings"))
