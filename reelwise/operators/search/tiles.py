"""The ways of bringing seeds and candidates together in tasks of bounded size.

A *vector table* has one row per ``id``, with ``weights`` and, if it is sparse, ``dims``. An *exclusion table* has the
pairs of ``seed_id`` and ``match_id`` that may not be listed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_size,
    arrays_zip,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    nvl,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from reelwise.functions.numbers import bucket_of, score_key, total
from reelwise.limits import Limits, task_count
from reelwise.operators.arrays import deal, group_evenly
from reelwise.operators.joins import join_lookup, measured
from reelwise.operators.ranking import cut_sorted, top_per_group
from reelwise.operators.search.kernels import (
    BOUND_MARGIN,
    NO_FLOOR,
    Rule,
    best_matches,
    best_of_slices,
    partial_scores,
    read_vectors,
    search_tile,
)
from reelwise.sources.scratch import materialize

LARGEST_ID = 2**63 - 1

_ENTRIES_PER_TASK = 4_000_000
_LIST_SCHEMA = "seed_id bigint, pos int, match_id bigint, score double"
_MATCH_SCHEMA = "seed_id bigint, match_id bigint, score double"

Router = Callable[[DataFrame], DataFrame]
Search = Callable[[DataFrame, DataFrame, Rule, DataFrame | None], DataFrame]


def measure(vectors: DataFrame) -> tuple[int, int]:
    """The number of vectors in a vector table, and of values in it, ids included."""
    return tuple(vectors.agg(count("*"), total(array_size("weights") + 1)).first())


def spread(seeds: DataFrame) -> DataFrame:
    """Seeds spread over all cores. Partitioning by the bare id would reuse an earlier join's coalesced partitions."""
    return seeds.repartition(task_count(seeds.sparkSession), xxhash64("id"))


def keep_best(matches: DataFrame, rule: Rule) -> DataFrame:
    """Each seed's list, from matches that name no pair twice."""
    ranked = top_per_group(
        matches,
        ["seed_id"],
        [score_key("score", rule.scale).desc(), "match_id"],
        rule.k,
    )
    return ranked.select("seed_id", "pos", "match_id", "score")


def merge_lists(found: DataFrame | None, matches: DataFrame, rule: Rule) -> DataFrame:
    """Each seed's list, from the lists found so far and further matches that may repeat a pair."""
    both = matches if found is None else found.drop("pos").unionByName(matches)
    pairs = both.repartition("seed_id").groupBy("seed_id", "match_id")
    return keep_best(pairs.agg(F.max("score").alias("score")), rule)


class BroadcastCandidates:
    """Candidates that the caller has found small enough to broadcast, for any number of searches."""

    def __init__(self, candidates: DataFrame) -> None:
        self._ids = candidates.select(col("id").alias("match_id"))
        self._shared = candidates.sparkSession.sparkContext.broadcast(
            candidates.toArrow()
        )

    def search(
        self, seeds: DataFrame, rule: Rule, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Score all seeds against the candidates."""
        shared = self._shared
        if excluded is not None:
            seeds = seeds.join(
                _excluded_lists(
                    join_lookup(excluded, self._ids, "match_id", "left_semi")
                ),
                "id",
                "left",
            )

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bands = read_vectors(shared.value).bands() if shared.value.num_rows else []
            for batch in filter(len, batches):
                yield from best_matches(
                    pa.Table.from_batches([batch]), bands, rule
                ).to_batches()

        return spread(seeds).mapInArrow(score, _LIST_SCHEMA)


def search_broadcast(
    seeds: DataFrame, candidates: DataFrame, rule: Rule, excluded: DataFrame | None
) -> DataFrame:
    """A single search of :class:`BroadcastCandidates`."""
    return BroadcastCandidates(candidates).search(seeds, rule, excluded)


def search_without_copies(
    indexed: Search,
    seeds: DataFrame,
    candidates: DataFrame,
    rule: Rule,
    excluded: DataFrame | None,
) -> DataFrame:
    """Search many candidates: by broadcast if they fit once needless copies are gone, else by the ``indexed`` search.

    Among candidates with equal vectors the smallest ids win, so only the first few of each group can make a list.
    The rare seeds that exclude too many of those few are searched against all candidates.
    """

    def search(some_seeds: DataFrame, among: DataFrame) -> DataFrame:
        _, n_entries = measure(among)
        fits = n_entries <= Limits.of(seeds.sparkSession).broadcast_entries
        return (search_broadcast if fits else indexed)(
            some_seeds, among, rule, excluded
        )

    vector = [name for name in candidates.columns if name != "id"]
    spare = 0 if excluded is None else rule.k
    depth = rule.k + 1 + spare
    hashed = candidates.withColumn("group", xxhash64(*vector))
    ranked = materialize(top_per_group(hashed, ["group", *vector], ["id"], depth))
    kept = ranked.select(candidates.columns)
    if excluded is None:
        return search(seeds, kept)

    groups = ranked.select(col("id").alias("match_id"), "group", "pos")
    shortened = measured(
        groups.join(
            groups.filter(col("pos") == depth).select("group"), "group", "left_semi"
        )
    )
    lost = (
        join_lookup(excluded, shortened, "match_id")
        .distinct()
        .groupBy("seed_id", "group")
        .count()
    )
    choosy = materialize(
        lost.filter(col("count") > spare).select(col("seed_id").alias("id")).distinct()
    )
    lists = search(seeds.join(choosy, "id", "left_anti"), kept)
    return (
        lists
        if choosy.isEmpty()
        else lists.union(search(seeds.join(choosy, "id", "left_semi"), candidates))
    )


def as_tile_rows(seeds: DataFrame, candidates: DataFrame) -> DataFrame:
    """Both sides in one table, marked ``is_seed`` and ``is_candidate``."""
    marked = seeds.withColumn("is_seed", lit(True))
    both = marked.unionByName(
        candidates.withColumn("is_seed", lit(False)), allowMissingColumns=True
    )
    return both.withColumn("is_candidate", ~col("is_seed"))


def as_mutual_tiles(rows: DataFrame) -> DataFrame:
    """Turn each row's ``block`` and ``partner`` into a ``tile`` per unordered pair, which serves both directions."""
    block = col("block")
    partner = col("partner")
    later = greatest("block", "partner")
    tile = shiftright(later * (later + 1), 1) + least(block, partner)
    roles = {
        "is_seed": block <= partner,
        "is_candidate": block >= partner,
        "is_mutual": block != partner,
    }
    return rows.withColumns({"tile": tile, **roles}).drop("block", "partner")


def search_tiles(
    rows: DataFrame, rule: Rule, tile: Sequence[str], n_tasks: int
) -> DataFrame:
    """The best matches within each tile, for tiles known to fit a task."""
    return group_evenly(rows, tile, n_tasks).applyInArrow(
        lambda table: search_tile(table, rule), _MATCH_SCHEMA
    )


def search_long_tiles(
    rows: DataFrame, rule: Rule, n_entries: int, n_copies: int
) -> DataFrame:
    """:func:`search_tiles` by the column ``tile``, for sparse vectors that may be too long for one task.

    The rows hold up to ``n_copies`` of each of ``n_entries``. Tiles found to be oversized are sliced by dimension. One
    task adds up a tile's slices in turn, and still emits only ``k`` matches per seed. Only if a row is marked
    ``is_long``, as those of a movie that most users rated are, do the slices of its tile go to several tasks.
    """
    limit = Limits.of(rows.sparkSession).tile_entries
    per_wave = task_count(rows.sparkSession)
    n_tasks = per_wave * (n_entries * n_copies // (_ENTRIES_PER_TASK * per_wave) + 1)
    if n_entries <= limit:
        return search_tiles(rows, rule, ["tile"], n_tasks)
    n_slices = ceil(F.sum(array_size("weights")) / limit).alias("n_slices")
    sizes = rows.groupBy("tile").agg(n_slices, bool_or("is_long").alias("has_long"))
    oversized = materialize(sizes.filter(col("n_slices") > 1))
    if oversized.isEmpty():
        return search_tiles(rows, rule, ["tile"], n_tasks)
    whole = search_tiles(
        join_lookup(rows, oversized, "tile", "left_anti"), rule, ["tile"], n_tasks
    )
    in_turn = deal(_slice(rows, oversized.filter("NOT has_long")), col("tile"), n_tasks)
    summed = in_turn.sortWithinPartitions("tile", "slice").mapInArrow(
        partial(best_of_slices, rule=rule), _MATCH_SCHEMA
    )
    shared = oversized.filter("has_long")
    return whole.union(
        summed
        if shared.isEmpty()
        else summed.union(_search_across_tasks(rows, shared, rule))
    )


def search_index(
    seeds: DataFrame,
    members: DataFrame,
    routers: Iterable[Router],
    rule: Rule,
    excluded: DataFrame | None,
    found: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Yield ever better lists, one per router, from an index whose ``members`` lie in cells of bounded size.

    A router receives the seeds :func:`with_floors` and adds the ``cells`` to visit. It may drop seeds that no cell can
    help. What one step finds raises the floors for the next, and no seed visits a cell twice.
    """
    seeds = seeds.withColumn("visited", array().cast("array<bigint>"))
    for route in routers:
        routed = route(with_floors(seeds, found, rule))
        visits = materialize(
            routed.withColumn("cells", array_except("cells", "visited")).drop(
                "floor_id"
            )
        )
        found = materialize(
            merge_lists(
                found,
                _visit_cells(visits.drop("visited"), members, rule, excluded),
                rule,
            )
        )
        yield found
        seeds = visits.withColumn("visited", concat("visited", "cells")).drop(
            "cells", "floor"
        )


def with_floors(seeds: DataFrame, found: DataFrame | None, rule: Rule) -> DataFrame:
    """Add ``floor`` and ``floor_id``: the score key and id of the last entry of the seed's list, once that is full."""
    if found is None:
        return seeds.withColumns({"floor": lit(NO_FLOOR), "floor_id": lit(LARGEST_ID)})
    last = found.filter(col("pos") == rule.k).select(
        "seed_id", score_key("score", rule.scale), "match_id"
    )
    floors = {
        "floor": nvl("floor", lit(NO_FLOOR)),
        "floor_id": nvl("floor_id", lit(LARGEST_ID)),
    }
    return seeds.join(last.toDF("id", *floors), "id", "left").withColumns(floors)


def could_enter_list(best_score: Column, smallest_id: Column, rule: Rule) -> Column:
    """Whether candidates with at most this score and at least this id could displace the seed's last entry."""
    key = score_key(best_score * BOUND_MARGIN, rule.scale)
    return (key > col("floor")) | (
        (key == col("floor")) & (smallest_id <= col("floor_id"))
    )


def _visit_cells(
    seeds: DataFrame, members: DataFrame, rule: Rule, excluded: DataFrame | None
) -> DataFrame:
    """Search the cells that seeds list. The visitors of a crowded cell form lanes, each with a copy of the cell."""
    visits = seeds.withColumn("cell", explode("cells")).drop("cells")
    per_lane = Limits.of(seeds.sparkSession).lane_vectors
    lanes = materialize(
        visits.groupBy("cell").agg(ceil(count("*") / per_lane).alias("n_lanes"))
    )
    visitors = join_lookup(visits, lanes, "cell").withColumn(
        "lane", bucket_of(col("n_lanes"), "id")
    )
    visited = members.join(lanes, "cell")
    if excluded is not None:
        visitors = visitors.join(
            _excluded_by_cell(excluded, seeds, visited), ["id", "cell"], "left"
        )
    copies = visited.withColumn("lane", explode(sequence(lit(0), col("n_lanes") - 1)))
    rows = as_tile_rows(visitors, copies).drop("n_lanes")
    return search_tiles(rows, rule, ["cell", "lane"], task_count(rows.sparkSession))


def _excluded_by_cell(
    excluded: DataFrame, seeds: DataFrame, members: DataFrame
) -> DataFrame:
    """For each visit of a seed to a cell, the members of that cell that the seed excludes."""
    homes = materialize(
        members.groupBy(col("id").alias("match_id")).agg(
            collect_list("cell").alias("homes")
        )
    )
    routes = seeds.filter(array_size("cells") > 0).select(
        col("id").alias("seed_id"), "cells"
    )
    pairs = join_lookup(
        join_lookup(excluded, homes, "match_id"),
        routes,
        "seed_id",
        sample_from=excluded,
    )
    return _excluded_lists(
        pairs.withColumn("cell", explode(array_intersect("homes", "cells"))), "cell"
    )


def _excluded_lists(pairs: DataFrame, *within: str) -> DataFrame:
    """Gather exclusions that were first narrowed to the candidates of one task, which bounds each list."""
    return pairs.groupBy(col("seed_id").alias("id"), *within).agg(
        collect_set("match_id").alias("excluded")
    )


def _slice(rows: DataFrame, oversized: DataFrame) -> DataFrame:
    """The rows of the given tiles, each with the ``slice`` of its dimension."""
    rows = join_lookup(rows, oversized.select("tile", "n_slices"), "tile")
    if isinstance(rows.schema["dims"].dataType, ArrayType):
        rows = rows.select(
            *rows.drop("dims", "weights").columns, inline(arrays_zip("dims", "weights"))
        )
    return rows.withColumn("slice", bucket_of(col("n_slices"), "dims")).drop("n_slices")


def _search_across_tasks(
    rows: DataFrame, oversized: DataFrame, rule: Rule
) -> DataFrame:
    """All scores of the oversized tiles. Each task takes an equal run of slices, and adds up those of the same tile.

    So the partial sums that are shuffled grow with the tiles and the tasks, not with the length of the vectors.
    """
    n_tasks = task_count(rows.sparkSession)
    slices = oversized.select(
        "tile", explode(sequence(lit(0), col("n_slices") - 1)).alias("slice")
    )
    runs = cut_sorted(
        slices, ["tile", "slice"], math.ceil(slices.count() / n_tasks), "run"
    )
    dealt = deal(
        _slice(rows, oversized).join(runs, ["tile", "slice"]), col("run"), n_tasks
    )
    sums = dealt.sortWithinPartitions("tile", "slice").mapInArrow(
        partial_scores, f"{_MATCH_SCHEMA}, tile bigint"
    )
    matches = (
        sums.groupBy("tile", "seed_id", "match_id")
        .agg(F.sum("score").alias("score"))
        .drop("tile")
    )
    if rule.skip_self:
        matches = matches.filter(col("seed_id") != col("match_id"))
    return matches.filter(col("score") > 0) if rule.positive_only else matches
