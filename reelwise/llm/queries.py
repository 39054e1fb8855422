"""Predefined corpus reports over the ``documents`` and ``labels`` tables in a data directory."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from reelwise.llm import bpe
from reelwise.llm.frames import make_batched_udf
from reelwise.llm.language_model import fit_language_model, score_texts
from reelwise.llm.licenses import load_builtin_licenses, scan_licenses
from reelwise.llm.mixing import mix_sources, build_tempered_mixture
from reelwise.llm.quality import fit_quality_model, score_quality
from reelwise.llm.simhash import find_near_duplicate_groups
from reelwise.llm.suffix_dedup import remove_repeated_substrings
from reelwise.llm.token_counts import count_tokens, split_sections
from reelwise.sources.tables import read_table


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and report each document's removal counts and remaining-text digest."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count tokens per document and sentence. A token spanning sentences is assigned to the one it overlaps most."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "sections", split_sections()
    )
    return count_tokens(docs, bpe.ByteBpe.load(tokenizer_path), "largest").select(
        "doc_id",
        "n_tokens",
        size("section_tokens").cast("bigint").alias("n_sentences"),
        "n_crossing",
        col("section_tokens").cast("array<bigint>").alias("sentence_tokens"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics, classifier probability and keep/drop decision."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the token ids and decoded text."""
    tokenizer = bpe.ByteBpe.load(tokenizer_path)
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), tokenizer), tokenizer
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        make_batched_udf(_hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences matching its full text, a paragraph or a line."""
    report = scan_licenses(
        read_table(spark, data_dir, "documents"), load_builtin_licenses(spark)
    )
    return report.select(
        "doc_id",
        "canonical_sha256",
        array_join("licenses", ",").alias("licenses"),
        size("findings").cast("bigint").alias("n_findings"),
        array_contains("findings.scope", "text").alias("is_license_text"),
    )


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in a training order that downweights large sources. Unsampled ones have no slot."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, build_tempered_mixture(docs))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus and a unigram baseline.

    A document is held out if the CRC-32 of its id modulo 7 is 2. Documents with a null id are never held out.
    """
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter(~col("held_out")))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    scores = score_texts(docs, model, keep=("doc_id", "held_out"))
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in lists
        ],
        pa.string(),
    )
