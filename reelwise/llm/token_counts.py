"""Token counts per field or section, using token offset mappings.

Encoding sections separately gives wrong counts because tokens can span section boundaries. Instead, each document is
encoded once, its token character spans are interval-joined to its section spans, and tokens that cross a boundary are
allocated by an explicit rule. Both sides of the join are in the same row, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, length, lit, struct

from reelwise.llm.bpe import ByteBpe
from reelwise.llm.frames import (
    as_struct,
    make_batched_udf,
    text_of,
    append_struct_fields,
)
from reelwise.llm.packed import (
    PackedStrings,
    sizes_to_bounds,
    group_sums,
    bounds_to_group_ids,
    is_utf8_char_start,
)
from reelwise.operators.arrays import as_lists, list_sizes

ALLOCATION_RULES = ("first", "last", "largest", "proportional")
SENTENCE_END_PATTERN = r"[.!?\n](?:\s+|(?<=\n))"
PARAGRAPH_END_PATTERN = r"\n\s*"


def split_sections(
    text_col: str = "text", end_pattern: str = SENTENCE_END_PATTERN
) -> Column:
    """Return a text's section spans. Each ends after a match of the Python regex ``end_pattern`` or at end of text."""
    pattern = re.compile(end_pattern)

    def find_spans(texts: pa.Array) -> pa.Array:
        boundaries = [
            sorted({0, *map(re.Match.end, pattern.finditer(text)), len(text)})
            for text in texts.to_pylist()
        ]
        starts = pa.array(
            [offset for row in boundaries for offset in row[:-1]], pa.int32()
        )
        ends = pa.array(
            [offset for row in boundaries for offset in row[1:]], pa.int32()
        )
        return as_lists(
            as_struct(start=starts, end=ends),
            np.array([len(row) - 1 for row in boundaries]),
        )

    return make_batched_udf(find_spans, "array<struct<start: int, end: int>>")(
        text_of(text_col)
    )


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Append ``text`` (the fields joined by ``separator``) and ``sections`` (each field's name and span within it)."""
    spans, start = [], lit(0)
    for name in fields:
        end = start + length(text_of(name))
        spans.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return df.withColumns(
        {"text": concat_ws(separator, *map(text_of, fields)), "sections": array(*spans)}
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: ByteBpe,
    rule: str = "largest",
    text_col: str = "text",
    sections_col: str = "sections",
) -> DataFrame:
    """Append ``n_tokens``, ``section_tokens`` (one count per section), ``n_crossing`` and ``n_unassigned``.

    Sections are structs with zero-based code point offsets ``start`` and ``end`` (exclusive). A token only partly
    inside a section is *crossing*. ``rule`` allocates it to the ``first`` or ``last`` section it overlaps, to the one
    with the ``largest`` overlap (the first on a tie), or to all of them in ``proportional`` shares. Tokens that overlap
    no section are *unassigned*, so the section counts and ``n_unassigned`` always sum to ``n_tokens``.

    Spans are clipped to the text. Where sections overlap, characters belong to the one that starts first, with ties
    broken by list order. Null and empty texts have no tokens, a null list has no sections, and a null or empty span has
    a count of 0. Texts are never truncated, and duplicate rows are preserved.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ALLOCATION_RULES)}")

    def count_batch(column: pa.Array, sections: pa.Array) -> pa.Array:
        texts = PackedStrings.of(column)
        section_bounds = sizes_to_bounds(list_sizes(sections))
        token_ids, token_bounds = tokenizer.encode(texts)
        char_bounds = sizes_to_bounds(
            group_sums(is_utf8_char_start(texts.data), texts.bounds)
        )
        order, *spans = _sort_section_spans(
            sections.flatten(), bounds_to_group_ids(section_bounds), char_bounds
        )
        counts = np.empty(len(order))
        counts[order], crossing_idx = _allocate_tokens(
            *_compute_token_spans(token_ids, tokenizer), *spans, rule
        )
        n_tokens = np.diff(token_bounds)
        return as_struct(
            n_tokens=n_tokens,
            section_tokens=as_lists(counts, np.diff(section_bounds)),
            n_crossing=np.diff(np.searchsorted(crossing_idx, token_bounds)),
            n_unassigned=n_tokens
            - np.rint(group_sums(counts, section_bounds, float)).astype(np.int64),
        )

    result_schema = "n_tokens bigint, section_tokens array<double>, n_crossing bigint, n_unassigned bigint"
    return append_struct_fields(
        docs,
        make_batched_udf(count_batch, result_schema)(
            text_of(text_col), col(sections_col)
        ),
    )


def _compute_token_spans(
    token_ids: np.ndarray, tokenizer: ByteBpe
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's character span within the batch. Several tokens may share one multi-byte character."""
    tokens = tokenizer.tokens
    is_char_start = is_utf8_char_start(tokens.data)
    n_char_starts = group_sums(is_char_start, tokens.bounds)
    span_lengths = n_char_starts + ~is_char_start[tokens.bounds[:-1]]
    ends = np.cumsum(n_char_starts[token_ids])
    return ends - span_lengths[token_ids], ends


def _sort_section_spans(
    sections: pa.StructArray, doc_idx: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sort order of the sections by position in the batch, and their starts and ends in that order."""
    fields = dict(zip(sections.type.names, sections.flatten()))
    starts, ends = (
        np.clip(
            fields[name].cast(pa.int64()).fill_null(fill_value).to_numpy(),
            0,
            np.diff(bounds)[doc_idx],
        )
        + bounds[doc_idx]
        for name, fill_value in (("start", bounds[-1]), ("end", 0))
    )
    order = np.argsort(starts, kind="stable")
    ends = np.maximum.accumulate(np.maximum(starts, ends)[order])
    return order, np.maximum(starts[order], np.append(0, ends)[:-1]), ends


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join tokens to sections. Return the token count per section and the indices of the crossing tokens."""
    contained_start = np.searchsorted(token_starts, starts)
    contained_end = np.searchsorted(token_ends, ends, "right")
    n_contained = np.maximum(contained_end - contained_start, 0)

    # Only the two tokens adjacent to the contained range can cross. They coincide if one token encloses the section.
    token_idx = np.column_stack(
        [
            contained_start - 1,
            np.where(contained_end >= contained_start, contained_end, -1),
        ]
    ).ravel()
    section_idx = np.repeat(np.arange(len(starts)), 2)
    in_bounds = (token_idx >= 0) & (token_idx < len(token_starts))
    token_idx = token_idx[in_bounds]
    section_idx = section_idx[in_bounds]
    overlap = np.minimum(token_ends[token_idx], ends[section_idx]) - np.maximum(
        token_starts[token_idx], starts[section_idx]
    )
    token_idx = token_idx[overlap > 0]
    section_idx = section_idx[overlap > 0]
    overlap = overlap[overlap > 0]

    crossing_idx, first_pair_idx, inverse = np.unique(
        token_idx, return_index=True, return_inverse=True
    )
    if rule == "proportional":
        weights = overlap / np.bincount(inverse, overlap)[inverse]
    else:
        sort_key = {"first": section_idx, "last": -section_idx, "largest": -overlap}[
            rule
        ]
        weights = np.zeros(len(token_idx))
        weights[np.lexsort((sort_key, token_idx))[first_pair_idx]] = 1
    return n_contained + np.bincount(section_idx, weights, len(starts)), crossing_idx
