"""Pfair scheduling (Baruah et al., "Proportionate Progress", 1996), parallelized over slot ranges.

Block ``j`` of a source with share ``w`` is released at slot ``floor(j / w)`` and due before ``ceil((j + 1) / w)``.
Each slot is assigned the released block with the earliest deadline. After any ``t`` slots, each source's block count
therefore differs from ``w * t`` by less than one.

Which sources are ahead of ``w * t`` at the start of a range depends on all earlier slots, so each range is first
simulated using only the blocks released within it. Backlog from earlier ranges is eligible for any of its slots, so the
actual schedule takes the earliest deadlines among the backlog and the blocks scheduled in the simulation. This lets a
sequential pass derive each range's initial state from counts alone, after which each range is rerun from that state.
The result is identical to a single sequential loop over all slots.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelwise.limits import get_compute_partition_count
from reelwise.llm.frames import limit_arrow_batches, write_intermediate
from reelwise.operators.arrays import repartition_round_robin

_COUNTS_SCHEMA = "start bigint, counts array<bigint>"


class PfairScheduler:
    """Pfair scheduler for sources grouped into tiers, where tier ``t`` has ``sizes[t]`` sources of ``weights[t]`` each.

    Deadline ties are broken by tier index, then by source index. Sources within a tier are therefore scheduled
    round-robin: turn ``n`` is block ``n // size`` of source ``n % size``, so one turn count per tier tracks the
    progress of all its sources.
    """

    def __init__(self, weights: Sequence[int], sizes: Sequence[int]) -> None:
        self.weights, self.sizes = weights, sizes
        self.tiers = [
            tier for tier, weight in enumerate(weights) if weight and sizes[tier]
        ]
        self.period = sum(weights[tier] * sizes[tier] for tier in self.tiers)

    def release(self, tier: int, turn: int) -> int:
        return turn // self.sizes[tier] * self.period // self.weights[tier]

    def deadline(self, tier: int, turn: int) -> int:
        return -(-(turn // self.sizes[tier] + 1) * self.period // self.weights[tier])

    def run(
        self, turn_counts: list[int], start: int, stop: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(tier, turn, slot)`` for a range of slots, updating the per-tier ``turn_counts`` in place."""
        ready = []
        waiting = sorted(
            (self.release(tier, turn_counts[tier]), tier) for tier in self.tiers
        )
        for slot in range(start, stop):
            while waiting and waiting[0][0] <= slot:
                _, tier = heapq.heappop(waiting)
                heapq.heappush(ready, (self.deadline(tier, turn_counts[tier]), tier))
            if ready:
                _, tier = ready[0]
                yield tier, turn_counts[tier], slot
                turn_counts[tier] += 1
                if turn_counts[tier] % self.sizes[tier] == 0:
                    heapq.heappop(ready)
                    heapq.heappush(
                        waiting, (self.release(tier, turn_counts[tier]), tier)
                    )

    def try_alone(self, start: int, stop: int) -> list[int]:
        """Simulate a range assuming no backlog at ``start``, and return the per-tier turn counts at ``stop``."""
        turn_counts = [
            -(-start * weight // self.period) * size
            for weight, size in zip(self.weights, self.sizes)
        ]
        for _ in self.run(turn_counts, start, stop):
            pass
        return turn_counts

    def advance(
        self, start_counts: Sequence[int], simulated_counts: Sequence[int], stop: int
    ) -> list[int]:
        """Compute the actual turn counts at ``stop`` from the range's initial counts and its ``try_alone`` result."""
        due_counts = (
            stop * weight // self.period * size
            for weight, size in zip(self.weights, self.sizes)
        )
        end_counts = list(map(max, start_counts, due_counts))
        free_slots = stop - sum(end_counts)
        for tier in sorted(
            self.tiers, key=lambda tier: self.deadline(tier, end_counts[tier])
        ):
            early_turns = min(free_slots, simulated_counts[tier] - end_counts[tier])
            end_counts[tier] += early_turns
            free_slots -= early_turns
        return end_counts


def build_schedule(
    spark: SparkSession,
    scheduler: PfairScheduler,
    max_turns: Sequence[int],
    range_slots: int,
) -> DataFrame:
    """Return the ``tier`` and ``turn`` assigned to each ``slot``, stopping when a tier would exceed ``max_turns``."""
    horizon = (
        min(
            [
                sum(max_turns),
                *(
                    scheduler.deadline(tier, max_turns[tier])
                    for tier in scheduler.tiers
                ),
            ]
        )
        if scheduler.tiers
        else 0
    )

    def get_range_stop(start: int) -> int:
        return min(start + range_slots, horizon)

    def simulate_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (start,) in _iter_rows(batches, "id"):
            yield pa.record_batch(
                {
                    "start": [start],
                    "counts": [scheduler.try_alone(start, get_range_stop(start))],
                }
            )

    def compute_start_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        turn_counts = [0] * len(max_turns)
        for start, simulated_counts in _iter_rows(batches, "start", "counts"):
            if all(turn_counts[tier] <= max_turns[tier] for tier in scheduler.tiers):
                yield pa.record_batch({"start": [start], "counts": [turn_counts]})
                turn_counts = scheduler.advance(
                    turn_counts, simulated_counts, get_range_stop(start)
                )

    def schedule_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, turn_counts in _iter_rows(batches, "start", "counts"):
            assignments = takewhile(
                lambda entry: entry[1] < max_turns[entry[0]],
                scheduler.run(turn_counts, start, get_range_stop(start)),
            )
            yield pa.record_batch(
                [*np.fromiter(assignments, (np.int64, 3)).T], ["tier", "turn", "slot"]
            )

    n_tasks = min(horizon // range_slots + 1, get_compute_partition_count(spark))
    limit_arrow_batches(spark)
    simulations = spark.range(0, horizon, range_slots, n_tasks).mapInArrow(
        simulate_ranges, _COUNTS_SCHEMA
    )
    start_states = (
        simulations.repartition(1)
        .sortWithinPartitions("start")
        .mapInArrow(compute_start_counts, _COUNTS_SCHEMA)
    )
    repartitioned = repartition_round_robin(
        start_states, expr(f"start div {range_slots}"), n_tasks
    )
    # Materialize the schedule, or Spark estimates its size from the much smaller list of ranges and broadcasts it.
    return write_intermediate(
        repartitioned.mapInArrow(
            schedule_ranges, "tier bigint, turn bigint, slot bigint"
        )
    )


def _iter_rows(batches: Iterator[pa.RecordBatch], *column_names: str) -> Iterator[list]:
    return (
        [batch[name][row].as_py() for name in column_names]
        for batch in batches
        for row in range(len(batch))
    )
