"""Score texts with a hidden Markov language model and an add-one smoothed unigram baseline.

Texts are split into words on ASCII whitespace, with A to Z lower-cased, and terminated by an end token. The end token
and each frequent word have their own HMM symbol. Rare words are emitted as a *class* keyed by their last byte, with an
add-one smoothed probability within that class. The rare-word vocabulary grows with the corpus, so its counts are stored
in a table and joined to the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    struct,
    substring,
)

from reelwise.llm.frames import (
    as_struct,
    make_batched_udf,
    limit_arrow_batches,
    unpack_rows,
    write_intermediate,
    store_with_row_ids,
    text_of,
)
from reelwise.llm.hmm import Hmm, fit_hmm
from reelwise.llm.packed import PackedStrings, group_sums
from reelwise.operators.arrays import as_lists, flatten
from reelwise.operators.joins import join_lookup

# Symbol IDs are assigned in order: word classes, the end token, then frequent words.
N_WORD_CLASSES = 256
END_SYMBOL = N_WORD_CLASSES
_MIN_FREQUENT_COUNT = 3
_SLICE_BYTES = 1 << 22


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. Words are stored as UTF-8 bytes with a trailing space.

    Attributes:
        hmm: HMM over symbol sequences.
        frequent_words: Words that have their own symbol.
        rare_words: Materialised table of every other ``word`` and its count ``n``.
        symbol_counts: Number of training tokens per symbol.
        class_sizes: Number of distinct training words per class.
    """

    hmm: Hmm
    frequent_words: pa.Array
    rare_words: DataFrame
    symbol_counts: np.ndarray
    class_sizes: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.symbol_counts.sum())

    @property
    def n_distinct_tokens(self) -> int:
        return int(
            self.class_sizes.sum() + np.count_nonzero(self.symbol_counts[END_SYMBOL:])
        )


def fit_language_model(
    docs: DataFrame,
    n_states: int = 8,
    iterations: int = 6,
    max_frequent_words: int = 65_000,
    seed: int = 42,
    text_col: str = "text",
) -> LanguageModel:
    """Count tokens and train the HMM on all texts. Duplicate rows are counted each time they occur.

    Word frequency ties are broken by byte order. With no training text, all symbols are equally likely on average.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(text_of(text_col).alias("text"))
    counts = write_intermediate(
        texts.mapInArrow(_count_words, "word binary, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    top_words = (
        counts.filter(col("n") >= _MIN_FREQUENT_COUNT)
        .orderBy(desc("n"), "word")
        .limit(max_frequent_words)
    )
    frequent_counts = top_words.toArrow()
    rare_words = counts
    if len(frequent_counts):
        cutoff = frequent_counts.slice(len(frequent_counts) - 1).to_pylist()[0]
        rare_words = counts.filter(
            (counts.n < cutoff["n"])
            | ((counts.n == cutoff["n"]) & (counts.word > cutoff["word"]))
        )

    class_counts, class_sizes = np.zeros((2, N_WORD_CLASSES), np.int64)
    words_by_class = rare_words.groupBy(substring("word", -2, 1))
    for last_byte, n_tokens, n_words in words_by_class.agg(
        F.sum("n"), count("*")
    ).collect():
        class_counts[last_byte[0]], class_sizes[last_byte[0]] = n_tokens, n_words
    frequent_words = frequent_counts["word"].combine_chunks().cast(pa.large_binary())

    def to_symbols(column: pa.Array) -> pa.Array:
        symbols, bounds, _ = _encode_symbols(column, frequent_words)
        return as_lists(symbols, np.diff(bounds))

    sequences = write_intermediate(
        texts.select(
            make_batched_udf(to_symbols, "array<int>", _SLICE_BYTES)("text").alias(
                "symbols"
            )
        )
    )
    symbol_counts = np.concatenate(
        [class_counts, [sequences.count()], flatten(frequent_counts["n"])]
    )
    hmm = fit_hmm(sequences, symbol_counts + 1.0, n_states, iterations, seed)
    return LanguageModel(hmm, frequent_words, rare_words, symbol_counts, class_sizes)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Score each row, returning the ``keep`` columns plus ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's exact log10 probability of the whole text, regardless of length. ``base_score`` sums
    ``log10((c + 1) / (N + V + 1))`` over its tokens, where ``c`` is the token's training count, ``N`` the number of
    training tokens and ``V`` the vocabulary size. A token is known if ``c > 0``. Null and empty texts contain only the
    end token. Duplicate rows are preserved.
    """
    hmm = model.hmm
    frequent_words = model.frequent_words
    counts = model.symbol_counts
    token_counts = np.append(np.zeros(N_WORD_CLASSES), counts[N_WORD_CLASSES:])
    log_counts = np.log10(token_counts + 1)
    log_class_totals = np.zeros(len(counts))
    log_class_totals[:N_WORD_CLASSES] = np.log10(
        counts[:N_WORD_CLASSES] + model.class_sizes + 1
    )

    def score_symbols(column: pa.Array) -> pa.Array:
        """Compute partial scores, treating every rare word as out of vocabulary."""
        symbols, bounds, rare_words = _encode_symbols(column, frequent_words)
        return as_struct(
            n_tokens=np.diff(bounds),
            n_known=group_sums((token_counts > 0)[symbols], bounds),
            log_counts=group_sums(log_counts[symbols], bounds, float),
            score=hmm.log10_likelihoods(symbols, bounds)
            - group_sums(log_class_totals[symbols], bounds, float),
            rare=as_lists(
                rare_words.cast(pa.binary()),
                group_sums(symbols < N_WORD_CLASSES, bounds),
            ),
        )

    return_type = "n_tokens bigint, n_known bigint, log_counts double, score double, rare array<binary>"
    score_struct = make_batched_udf(score_symbols, return_type, _SLICE_BYTES)(
        text_of(text_col)
    )
    partial_scores = store_with_row_ids(
        docs.select(struct(*keep).alias("row"), score_struct.alias("s")).select(
            "row", "s.*"
        )
    )
    matched_words = join_lookup(
        partial_scores.select("row_id", explode("rare").alias("word")),
        model.rare_words,
        "word",
    )
    gains = matched_words.groupBy("row_id").agg(
        count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("gain")
    )
    gain = coalesce("gain", lit(0.0))
    log_total = math.log10(model.n_tokens + model.n_distinct_tokens + 1)
    results = {
        "n_tokens": col("n_tokens"),
        "n_known": col("n_known") + coalesce("n_rare", lit(0)),
        "base_score": col("log_counts") + gain - col("n_tokens") * log_total,
        "score": col("score") + gain,
    }
    return unpack_rows(partial_scores.join(gains, "row_id", "left"), results)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct_words, word_ids = (
            PackedStrings.of(batch["text"]).lower_ascii().words()[0].distinct()
        )
        yield pa.record_batch(
            {"word": distinct_words.cast(pa.binary()), "n": np.bincount(word_ids)}
        )


def _encode_symbols(
    texts: pa.Array, frequent_words: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the concatenated symbols of all texts, each text's bounds, and the rare words encoded as a class."""
    words, bounds = PackedStrings.of(texts).lower_ascii().words()
    vocab_idx = flatten(pc.index_in(words.to_arrow(), frequent_words).fill_null(-1))
    symbols = np.where(
        vocab_idx >= 0, vocab_idx + END_SYMBOL + 1, words.data[words.bounds[1:] - 2]
    )
    return (
        np.insert(symbols, bounds[1:], END_SYMBOL),
        bounds + np.arange(len(bounds)),
        words.to_arrow().filter(vocab_idx < 0),
    )
