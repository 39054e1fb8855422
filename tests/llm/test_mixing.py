from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from reelwise.llm import queries
from reelwise.llm.mixing import (
    Mixture,
    mix_sources,
    schedule_pfair_period,
    build_tempered_mixture,
)
from reelwise.llm.pfair import PfairScheduler
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    with_colliding_columns,
)
from tests.support import collect_rows


def make_corpus(spark, **source_sizes):
    sources = [name for name, size in source_sizes.items() for _ in range(size)]
    return make_documents_df(
        spark, [(doc_id, "", source) for doc_id, source in enumerate(sources)]
    )


def assert_proportional_mix(source_order, weights):
    """Assert that after every slot, each source deviates from its target share by less than one block."""
    slot_counts = Counter()
    total_weight = sum(weights.values())
    for n_slots, source in enumerate(source_order, 1):
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] * total_weight - weight * n_slots) < total_weight
            for name, weight in weights.items()
        )


def get_source_order(rows):
    """Return the source of each slot, asserting that slots are contiguous and every block is within its scheduling window."""
    scheduled_rows = [row for row in rows if row.slot is not None]
    slots = sorted(
        {(row.slot, row.source, row.block) for row in scheduled_rows},
        key=lambda entry: entry[0],
    )
    assert [slot for slot, _, _ in slots] == list(range(len(slots)))
    assert all(row.release <= row.slot < row.deadline for row in scheduled_rows)
    return [source for _, source, _ in slots]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), max_size=9))
def test_pfair_period_is_proportional_for_any_weights(weights):
    slots = sorted(
        (slot, source)
        for source, source_slots in enumerate(schedule_pfair_period(weights))
        for slot in source_slots
    )
    assert [slot for slot, _ in slots] == list(range(sum(weights)))
    assert_proportional_mix([source for _, source in slots], dict(enumerate(weights)))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 4)), max_size=7),
    st.integers(1, 60),
)
def test_chained_ranges_match_sequential_per_source_schedule(tiers, range_slots):
    scheduler = PfairScheduler(
        [weight for weight, _ in tiers], [size for _, size in tiers]
    )
    sources = [
        (tier, member)
        for tier, size in enumerate(scheduler.sizes)
        for member in range(size)
    ]
    slots_by_source = schedule_pfair_period(
        [scheduler.weights[tier] for tier, _ in sources]
    )
    expected = {
        slot: source
        for source, slots in zip(sources, slots_by_source)
        for slot in slots
    }
    counts = [0] * len(tiers)
    for start in range(0, 3 * scheduler.period, range_slots):
        stop = start + range_slots
        actual = [
            (tier, turn % scheduler.sizes[tier])
            for tier, turn, _ in scheduler.run([*counts], start, stop)
        ]
        assert actual == [
            expected[slot % scheduler.period] for slot in range(start, stop)
        ]
        counts = scheduler.advance(counts, scheduler.try_alone(start, stop), stop)


def test_requested_weights_hold_over_several_long_periods(spark):
    weights = {"a": 70_001, "b": 30_011, "c": 7}
    period = sum(weights.values())
    source_expr = f"CASE WHEN id % {period} < 7 THEN 'c' WHEN id % {period} < 30018 THEN 'b' ELSE 'a' END AS source"
    rows = mix_sources(
        spark.range(3 * period).selectExpr("id AS doc_id", source_expr),
        Mixture(weights),
    ).collect()
    source_order = get_source_order(rows)
    assert_proportional_mix(source_order, weights)
    assert Counter(source_order) == {
        name: 3 * weight for name, weight in weights.items()
    }


def test_schedule_does_not_depend_on_range_size(spark):
    docs_df = make_corpus(spark, a=900, b=200, c=30, d=2)
    mixture = Mixture({"a": 2 / 3, "b": 1 / 7, "c": 1 / 30, "d": 1 / 700})
    rows = mix_sources(docs_df, mixture, range_slots=7).collect()
    assert_proportional_mix(get_source_order(rows), mixture.weights)
    assert sorted(rows) == sorted(mix_sources(docs_df, mixture).collect())


def test_tiny_share_is_preserved_exactly(spark):
    rows = sorted(
        mix_sources(
            make_corpus(spark, a=1, b=1), Mixture({"a": 1, "b": 1e-9})
        ).collect()
    )
    assert [(row.release, row.deadline, row.slot) for row in rows] == [
        (0, 2, 0),
        (0, 10**9 + 1, None),
    ]
    assert rows[1].target_share == 1 / (10**9 + 1)


def test_mixture_ends_when_a_source_is_exhausted_regardless_of_partitioning(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = make_corpus(spark, web=600, code=90, books=100, unwanted=5)
    mixture = Mixture({"web": 0.5, "code": 0.3, "books": 0.2, "absent": 0.4})
    rows = mix_sources(docs_df, mixture).collect()
    assert_proportional_mix(get_source_order(rows), {"web": 5, "code": 3, "books": 2})
    assert len(rows) == 795 and Counter(get_source_order(rows)) == {
        "web": 151,
        "code": 90,
        "books": 60,
    }
    assert sorted(mix_sources(docs_df.repartition(7), mixture).collect()) == sorted(
        rows
    )
    assert sorted(mix_sources(docs_df, mixture, seed=1).collect()) != sorted(rows)


def test_multi_row_blocks_and_multiple_epochs(spark):
    docs_df = make_corpus(spark, large=200, small=10)
    rows = mix_sources(
        docs_df, Mixture({"large": 2}, other=1), block_rows=4, epochs=3
    ).collect()
    assert_proportional_mix(get_source_order(rows), {"large": 2, "small": 1})
    rows_per_epoch = Counter((row.source, row.epoch) for row in rows)
    assert rows_per_epoch == {
        ("large", 0): 200,
        ("small", 0): 10,
        ("small", 1): 10,
        ("small", 2): 10,
    }
    assert (
        sorted(Counter(row.slot for row in rows if row.source == "small").values())
        == [2] * 3 + [4] * 6
    )


def test_tempering_downweights_large_sources_and_weights_small_ones_individually(spark):
    mixture = build_tempered_mixture(
        make_corpus(spark, hot=2250, plain=500, small=249, tiny=1)
    )
    assert dict(mixture.weights.collect()) == {
        "hot": 1299,
        "plain": 500,
        "small": 249,
        "tiny": 1,
    }
    assert mixture.other == 0


def test_thousands_of_small_sources_get_individual_shares_and_are_fully_scheduled(
    spark, configure, no_broadcast
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    small_sources = {f"site{n}": 1 + n % 3 for n in range(2001)}
    docs_df = make_corpus(spark, hot=2004, **small_sources)
    weights = small_sources | {"hot": 78}
    total_weight = sum(weights.values())
    rows = mix_sources(
        docs_df, build_tempered_mixture(docs_df), range_slots=500
    ).collect()
    for row in rows:
        weight = weights[row.source]
        assert row.target_share == weight / total_weight
        assert (row.release, row.deadline) == (
            row.block * total_weight // weight,
            -(-(row.block + 1) * total_weight // weight),
        )
    assert (
        len(rows) == 6006 and Counter(get_source_order(rows)[:total_weight]) == weights
    )
    assert (
        Counter(
            row.source for row in corpus_pipeline.mix(spark, docs_df, "").collect()
        ).items()
        >= small_sources.items()
    )


def test_dataframe_and_mapping_weights_give_same_mixture(spark):
    docs_df = make_corpus(spark, a=40, b=30, c=9, d=30, unwanted=3, x=8, y=8)
    weights = {"a": 0.5, "absent": 0.2, "b": 0.2, "c": 0.2, "d": 0.2, "unwanted": 0.0}
    weights_df = spark.createDataFrame(
        [*weights.items()], "source string, weight double"
    )
    rows_from_df, rows_from_mapping = (
        mix_sources(docs_df, Mixture(w, other=0.1), 2, 2).collect()
        for w in (weights_df, weights)
    )
    assert Counter(rows_from_df) == Counter(rows_from_mapping)
    assert (
        len({row.slot for row in rows_from_df if row.source in ("x", "y")} - {None}) > 0
    )
    assert len({row.slot for row in rows_from_df if row.source == "c"} - {None}) == 10
    with pytest.raises(ValueError, match="only once"):
        mix_sources(docs_df, Mixture(weights_df.union(weights_df)))
    with pytest.raises(ValueError, match="negative"):
        mix_sources(
            docs_df, Mixture(weights_df.selectExpr("source", "-weight AS weight"))
        )


def test_edge_case_rows_are_all_returned(spark):
    rows = [(*row, source) for row in make_edge_case_rows() for source in ("a", None)]
    docs_df = with_colliding_columns(
        make_documents_df(spark, rows), "slot", "name", "turn"
    )
    mixed_rows = mix_sources(docs_df, build_tempered_mixture(docs_df)).collect()
    assert Counter((row.doc_id, row.text, row.source) for row in mixed_rows) == Counter(
        rows
    )
    assert get_source_order(mixed_rows) == ["a", None] * len(make_edge_case_rows())
    assert_colliding_columns_preserved(mixed_rows, "block")


def test_empty_table_and_negative_weights(spark):
    assert not mix_sources(
        make_corpus(spark), build_tempered_mixture(make_corpus(spark))
    ).collect()
    with pytest.raises(ValueError, match="negative"):
        Mixture({"a": -1})


def test_report_on_sample_data(spark, small_dir):
    schedule_df = queries.mixing_schedule(spark, small_dir)
    assert_proportional_mix(
        get_source_order(schedule_df.collect()),
        dict(collect_rows(schedule_df.select("source", "target_share"))),
    )
