"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, source mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes all rows of ``docs``.
All but the last return the ``documents`` schema; other input columns are ignored. Null text is treated as empty, nulls
in other columns pass through, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from reelwise.llm import bpe
from reelwise.llm.frames import write_intermediate, text_of
from reelwise.llm.mixing import mix_sources, build_tempered_mixture
from reelwise.llm.quality import fit_quality_model, score_quality
from reelwise.llm.simhash import drop_near_duplicates
from reelwise.llm.suffix_dedup import remove_repeated_substrings
from reelwise.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by fixed quality rules and a classifier fitted on ``labels``. Drops empty texts but not duplicate rows."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).filter("kept").select(DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id in each SimHash cluster. Also removes exact duplicates."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each repeated 200-byte substring and recompute ``n_chars``.

    Removed spans extend to character boundaries. Documents reduced to whitespace, such as duplicate rows, are dropped.
    Documents with nothing removed are unchanged.
    """
    deduped_df = remove_repeated_substrings(
        docs.select(DOCUMENT_COLUMNS), min_length=200, whole_characters=True
    )
    is_modified = col("n_removed") > 0
    remaining_text = col("kept").cast("string")
    updates = {
        "text": when(is_modified, remaining_text).otherwise(col("text")),
        "n_chars": when(is_modified, length(remaining_text)).otherwise(col("n_chars")),
    }
    return (
        deduped_df.filter(~is_modified | remaining_text.rlike(r"\S"))
        .withColumns(updates)
        .select(DOCUMENT_COLUMNS)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources in training order, downsampling the large ones. A null source is treated as its own source."""
    docs = docs.select(DOCUMENT_COLUMNS)
    scheduled_df = mix_sources(docs, build_tempered_mixture(docs))
    return (
        scheduled_df.filter(col("slot").isNotNull())
        .orderBy("slot")
        .select(DOCUMENT_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text) for each row."""
    vocabulary = bpe.ByteBpe.load()
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == text_of("text")).alias("round_trip"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_intermediate(stage(spark, docs, sf_dir))
    return docs
