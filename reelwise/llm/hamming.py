"""Find edges between 64-bit fingerprints within a small Hamming distance, using meet-in-the-middle ball hashing.

Two fingerprints are within a radius if and only if they share a variant within half that radius of both. Each
fingerprint emits all such variants (2,081 for a radius of 4), and a shuffle co-locates equal variants.

The shuffle key is a variant's bit prefix, called its *cell*. All variants of one fingerprint in one cell are shuffled
as a single row, which the receiving task expands. A cell with too many variants for one task is split on a longer
prefix, down to a single variant if necessary. Every variant is still compared, but far fewer rows are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, explode, get, lit, shiftright

from reelwise.limits import get_compute_partition_count
from reelwise.llm.frames import write_intermediate
from reelwise.operators.arrays import flatten, iter_key_groups
from reelwise.operators.joins import join_lookup

MAX_CELL_VARIANTS = 1_000_000
_BITS, _BITS_PER_DIVISION = 64, 12


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, max_cell_variants: int = MAX_CELL_VARIANTS
) -> DataFrame:
    """Return distinct, verified edges ``(a, b)`` that connect all fingerprints within ``radius`` bits of each other.

    ``fingerprints`` must have distinct ``simhash`` values and is scanned several times. Fingerprints that share a
    variant are all linked to the one nearest to that variant. This gives the same connected components as emitting
    all pairs, with a row count linear in the number of collisions.
    """
    if not 0 <= radius <= 6:
        raise ValueError("radius must be from 0 to 6")
    max_flips = (radius + 1) // 2
    cells = _partition_into_cells(fingerprints, max_flips, max_cell_variants)
    shuffled = cells.repartition(
        get_compute_partition_count(cells.sparkSession), "width", "cell"
    ).sortWithinPartitions("width", "cell")
    collisions = shuffled.mapInArrow(
        lambda batches: _find_collisions(batches, max_flips), "a bigint, b bigint"
    )
    return collisions.distinct().filter(
        bit_count(col("a").bitwiseXOR(col("b"))) <= radius
    )


def _partition_into_cells(
    fingerprints: DataFrame, max_flips: int, max_cell_variants: int
) -> DataFrame:
    """Expand each ``simhash`` into ``variant`` rows whose first ``width`` bits are fixed and identify the ``cell``."""
    n_variants = fingerprints.count() * _hamming_ball_size(_BITS, max_flips)
    prev_width, width = 0, min(
        max((4 * n_variants // max_cell_variants).bit_length(), 1), _BITS
    )
    # Repartition first: fingerprints are small and occupy few partitions, but each explodes into dozens of rows.
    repartitioned = fingerprints.repartition(
        get_compute_partition_count(fingerprints.sparkSession), "simhash"
    )
    df = repartitioned.select("simhash", col("simhash").alias("variant"))
    completed_dfs = []
    while True:
        flip_masks = _select_by_remaining_flips(
            max_flips,
            [
                lit(_generate_bit_masks(_BITS - width, _BITS - prev_width, n))
                for n in range(max_flips + 1)
            ],
        )
        df = df.select("simhash", "variant", explode(flip_masks).alias("flip"))
        df = df.select(
            "simhash", col("variant").bitwiseXOR(col("flip")).alias("variant")
        )
        df = df.withColumns(
            {"width": lit(width), "cell": shiftright("variant", _BITS - width)}
        )
        ball_size = _select_by_remaining_flips(
            max_flips,
            [lit(_hamming_ball_size(_BITS - width, n)) for n in range(max_flips + 1)],
        )
        oversized_cells = write_intermediate(
            df.groupBy("cell")
            .agg(F.sum(ball_size).alias("n"))
            .filter(col("n") > max_cell_variants)
            .select("cell")
        )
        if width == _BITS or oversized_cells.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, df)
        completed_dfs.append(join_lookup(df, oversized_cells, "cell", "left_anti"))
        df = write_intermediate(join_lookup(df, oversized_cells, "cell", "left_semi"))
        prev_width, width = width, min(width + _BITS_PER_DIVISION, _BITS)


def _select_by_remaining_flips(max_flips: int, choices: list[Column]) -> Column:
    return get(
        array(*choices),
        max_flips - bit_count(col("simhash").bitwiseXOR(col("variant"))),
    )


def _find_collisions(
    batches: Iterator[pa.RecordBatch], max_flips: int
) -> Iterator[pa.RecordBatch]:
    masks_by_width: dict[int, list[np.ndarray]] = {}
    for cell in iter_key_groups(batches, "width", "cell"):
        width, simhashes, base_variants = (
            cell["width"][0].as_py(),
            flatten(cell["simhash"]),
            flatten(cell["variant"]),
        )
        if width not in masks_by_width:
            masks_by_width[width] = [
                _generate_bit_masks(0, _BITS - width, n) for n in range(max_flips + 1)
            ]
        remaining_flips = max_flips - _hamming_distance(simhashes, base_variants)
        groups = [
            (remaining_flips == n, masks)
            for n, masks in enumerate(masks_by_width[width])
        ]
        variants = np.concatenate(
            [(base_variants[rows, None] ^ masks).ravel() for rows, masks in groups]
        )
        sorted_variants = np.sort(variants)
        duplicates = sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
        if len(duplicates):
            is_collision = flatten(pc.is_in(variants, pa.array(duplicates)))
            sources = np.concatenate(
                [np.repeat(simhashes[rows], len(masks)) for rows, masks in groups]
            )
            yield from _build_star_edges(
                variants[is_collision], sources[is_collision]
            ).to_batches()


def _build_star_edges(variants: np.ndarray, sources: np.ndarray) -> pa.Table:
    """Return distinct edges from each variant's nearest source fingerprint (the hub) to its other sources."""
    order = np.lexsort((sources, _hamming_distance(variants, sources), variants))
    variants = variants[order]
    sources = sources[order]
    is_hub = np.append(True, variants[1:] != variants[:-1])
    hubs = sources[is_hub][np.cumsum(is_hub) - 1]
    return (
        pa.table({"a": hubs[~is_hub], "b": sources[~is_hub]})
        .group_by(["a", "b"], use_threads=False)
        .aggregate([])
    )


def _generate_bit_masks(low: int, high: int, max_flips: int) -> np.ndarray:
    """Return all masks with at most ``max_flips`` bits set, from bit ``low`` (inclusive) to ``high`` (exclusive)."""
    bits = [1 << bit for bit in range(low, high)]
    return np.array(
        [sum(subset) for n in range(max_flips + 1) for subset in combinations(bits, n)],
        np.uint64,
    ).view(np.int64)


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, n) for n in range(radius + 1))


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int8)
