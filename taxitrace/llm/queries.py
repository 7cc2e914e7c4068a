"""Ready-made corpus reports over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxitrace.llm import (
    exact_dedup,
    filter_audit,
    mixing,
    near_dedup,
    packing,
    passages,
    personal_data,
    quality,
    repeated_strings,
    toxicity,
    whitening,
)
from taxitrace.sources import table_path


# Byte-level BPE vocabulary in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.tiktoken"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def read_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "labels"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one has the same passage, with a digest of the rest."""
    return passages.remove_repeated_passages(read_documents(spark, base_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicate documents, by 4-word shingles, that each document belongs to."""
    return near_dedup.near_duplicates(read_documents(spark, base_dir), shingle_words=4)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stands for each text, and how many have it."""
    return exact_dedup.exact_duplicates(read_documents(spark, base_dir))


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a digest of its token ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return packing.pack_documents(read_documents(spark, base_dir), vocabulary).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus with small sources repeated and large ones thinned, in random order."""
    return mixing.mix_sources(read_documents(spark, base_dir))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.toxicity_scores(read_documents(spark, base_dir), read_labels(spark, base_dir))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is good enough to train on."""
    return quality.quality_scores(read_documents(spark, base_dir), read_labels(spark, base_dir))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much personal data of each kind each document has, and where."""
    found = personal_data.find_personal_data(read_documents(spark, base_dir))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(listed("sure"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def filter_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five filters remove from each source, step by step in every order."""
    return filter_audit.filter_audit(read_documents(spark, base_dir), read_labels(spark, base_dir))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The embeddings' four leading components, scaled to variance 1."""
    return whitening.whiten(spark.read.parquet(table_path(base_dir, "embeddings")))


def repeated_strings_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes removed from each document because an earlier one has the same 50, with a digest of the rest."""
    return repeated_strings.remove_repeated_strings(read_documents(spark, base_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
