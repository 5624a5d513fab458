"""Corpus jobs over a folder of landed tables, one function per job: (spark, base_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattline.llm import embedding_dedup, exact_dedup, line_dedup, mixing, packing, quality, resampling, sharding, simhash, \
    substring_dedup, token_alignment
from wattline.llm.common import read_table


def tokenizer_file() -> str:
    """The tokenizer that packing counts with, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus repeated and thinned so that its sources meet flattened target shares."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents"))


def shard_documents(spark: SparkSession, base_dir: str, map_path: str | None = None) -> DataFrame:
    """Eight shards of nearly equal bytes, by the slot map kept in ``map_path`` if one is named."""
    return sharding.shard_documents(read_table(spark, base_dir, "documents"), shards=8, map_path=map_path)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document with the latest copy of its text, which stays."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"), keep="largest")


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups by SimHash over three-word shingles, within two bits."""
    return simhash.simhash_components(read_table(spark, base_dir, "documents"), words=3, max_bits=2)


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file())


def good_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that the quality classifier keeps, with their probabilities of being junk or toxic."""
    return quality.classify(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")) \
        .where("kept")


def near_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines that an earlier line repeats to the word, or nearly so."""
    return line_dedup.drop_repeated_lines(read_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the passages of 400 bytes or more that appear anywhere else."""
    left = substring_dedup.remove_repeats(read_table(spark, base_dir, "documents"), length=400, keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in every document."""
    return token_alignment.align_tokens(read_table(spark, base_dir, "documents"), *(
        os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn with a preference for those like the benchmark's texts."""
    drawn = resampling.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), percent=25)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return embedding_dedup.near_vectors(read_table(spark, base_dir, "embeddings"), cosine=0.98)
