"""SimHash near-duplicate detection. Documents are grouped by connected components of similar fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from reelwise.llm.components import find_component_roots
from reelwise.llm.frames import (
    make_batched_udf,
    write_intermediate,
    store_with_row_ids,
    text_of,
    pack_row,
)
from reelwise.llm.hamming import find_hamming_edges
from reelwise.llm.packed import PackedStrings, concat_ranges
from reelwise.operators.joins import join_lookup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
_SLICE_BYTES = 1 << 18


def simhash(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint. A bit is 1 if it is set in the XXH64 of over half of the word shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle counts. A text
    with fewer than ``shingle_words`` words is a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)

    def compute_fingerprints(column: pa.Array) -> pa.Array:
        words, bounds = PackedStrings.of(column).lower_ascii().words()
        n_words = np.diff(bounds)
        n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
        starts = concat_ranges(bounds[:-1], n_shingles)
        lengths = np.repeat(np.minimum(n_words, shingle_words), n_shingles)
        shingles = words.substrings(
            words.bounds[starts], words.bounds[starts + lengths] - 1
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            np.uint64,
            len(starts),
        )
        row_offsets = np.repeat(np.arange(len(column)) * 256, n_shingles)
        bit_counts = [
            np.bincount(row_offsets + byte, minlength=len(column) * 256).reshape(
                -1, 256
            )
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        return pa.array(
            np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None]).view(np.int64)
        )

    return make_batched_udf(compute_fingerprints, "bigint", _SLICE_BYTES)(
        text_of(text_col)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``simhash`` and ``component_id``, the smallest id in its group.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and are deduplicated before the
    search. Null and empty texts have fingerprint 0 and are linked like any other. Texts are never truncated, and
    duplicate rows are preserved. ``component_id`` is null only if every id in the group is null.
    """
    members = _with_component_roots(
        write_intermediate(
            docs.select("doc_id", simhash(text_col, shingle_words).alias("simhash"))
        ),
        max_distance,
    )
    component_ids = write_intermediate(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return join_lookup(members, component_ids, "root").select(
        "doc_id", "simhash", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group defined by ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by the smaller fingerprint, and only
    one copy of a duplicate row is kept.
    """
    rows = store_with_row_ids(
        docs.select(
            pack_row(), "doc_id", simhash(text_col, shingle_words).alias("simhash")
        )
    )
    members = _with_component_roots(rows.drop("row"), max_distance)
    sort_key = struct(col("doc_id").isNull(), "doc_id", "simhash", "row_id")
    retained_ids = members.groupBy("root").agg(
        F.min(sort_key)["row_id"].alias("row_id")
    )
    # Usually few rows are dropped. Materializing their ids gives Spark their size, so it may avoid shuffling the texts.
    dropped_ids = write_intermediate(
        members.select("row_id").join(retained_ids, "row_id", "left_anti")
    )
    return rows.join(dropped_ids, "row_id", "left_anti").select("row.*")


def _with_component_roots(df: DataFrame, max_distance: int) -> DataFrame:
    """Append ``root``, the smallest fingerprint in the row's connected component."""
    roots = find_component_roots(
        find_hamming_edges(
            write_intermediate(df.select("simhash").distinct()), max_distance
        )
    )
    joined = join_lookup(
        df, roots.withColumnRenamed("node", "simhash"), "simhash", "left"
    )
    return write_intermediate(joined.withColumn("root", coalesce("root", "simhash")))
