"""Tests for streaming jobs, covering late-arriving data and crash recovery."""

from datetime import datetime, timedelta
from math import nan

import pytest
from pyspark.errors import StreamingQueryException

from tableproof.operators.frames import MAX_INLINE_ROWS
from tableproof.operators.injection.damage import DuplicateRow
from tableproof.operators.injection.manifest import Defect, Run
from tableproof.operators.injection.shares import key_bucket_condition
from tableproof.sources.namespace import Namespace
from tableproof.streaming.duplicates import StreamDeduplicator
from tableproof.streaming.injection import StreamDefectInjector
from tableproof.streaming.matching import UnmatchedChildTracker
from tableproof.streaming.orphans import OrphanFilter
from tableproof.streaming.profile import RunningProfile
from tableproof.streaming.replay import replay
from tableproof.streaming.spells import Sessionizer
from tableproof.streaming.windows import WindowedChecks
from tests.support import assert_same_rows, measured_work, collect_sorted_rows

ROW_COUNT_METRIC = {"row_count": "count(*)"}


def dst_transition_time(hours):
    """Return midnight on the session time zone's DST start date, offset by `hours`."""
    return datetime(2024, 3, 10) + timedelta(hours=hours)


@pytest.fixture
def run_with_crash(spark, namespace, tmp_path):
    """Stream two micro-batches, crashing after the second is written but before it is committed.

    A new job then reprocesses that batch using only persisted state, as after a process restart.
    """

    def run(make_job, first_batch, second_batch):
        def run_job(job, input_dfs=()):
            for index, df in enumerate(input_dfs):
                df.coalesce(1).write.parquet(str(tmp_path / str(index)), mode="append")
            streams = [
                spark.readStream.schema(df.schema).parquet(str(tmp_path / str(index)))
                for index, df in enumerate(first_batch)
            ]
            job.start(*streams).awaitTermination()
            return job

        failing_job = run_job(make_job(namespace), first_batch)
        original_store = failing_job.store

        def store_and_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        failing_job.store = store_and_fail
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            run_job(failing_job, second_batch)
        return run_job(
            make_job(
                Namespace.open(spark, f"{namespace.name}_again", namespace.location)
            )
        )

    return run


def test_running_profile(spark, run_with_crash, table):
    job = run_with_crash(
        lambda namespace: RunningProfile(namespace, "profile"),
        [table("x double", 0.0, 2.0, None)],
        [table("x double", -0.0, 10.0)],
    )
    assert collect_sorted_rows(job.result()) == [("x", 5, 1, 20.0, 3, 2, "0.0", "10.0")]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_rows_count_in_their_windows(run_with_crash, table):
    schema = "at timestamp_ntz, bad boolean"
    job = run_with_crash(
        lambda namespace: WindowedChecks(
            namespace, "windows", "at", {"bad": "bad"}, days=2
        ),
        [
            table(
                schema,
                (dst_transition_time(24), None),
                (dst_transition_time(9600), False),
            )
        ],
        [table(schema, (dst_transition_time(2.5), True))],
    )
    assert collect_sorted_rows(job.result())[:3] == [
        (dst_transition_time(-24), 1, 1, 1, True),
        (dst_transition_time(0), 2, 1, 1, True),
        (dst_transition_time(24), 1, 0, 0, False),
    ]


def test_late_event_merges_two_sessions(run_with_crash, table):
    def make_job(namespace):
        session_gap = timedelta(hours=6)
        return Sessionizer(
            namespace, "spells", "source", "at", session_gap, {"n": "true"}
        )

    schema = "source string, at timestamp_ntz"
    first_df = table(
        schema,
        ("web", dst_transition_time(0)),
        ("web", dst_transition_time(12)),
        ("web", dst_transition_time(18.5)),
    )
    job = run_with_crash(
        make_job, [first_df], [table(schema, ("web", dst_transition_time(6)))]
    )
    assert collect_sorted_rows(job.result()) == [
        ("web", dst_transition_time(0), dst_transition_time(12), 3, None),
        ("web", dst_transition_time(18.5), dst_transition_time(18.5), 1, 23_400),
    ]


def test_detects_duplicates_across_batches(run_with_crash, table):
    schema = "id int, x double"
    job = run_with_crash(
        lambda namespace: StreamDeduplicator(namespace, "rows"),
        [table(schema, (1, nan), (1, nan), (None, 0.0), (9, None))],
        [table(schema, (1, nan), (1, 1.0), (None, -0.0))],
    )
    expected = [(None, 0.0, 1), (1, 1.0, 0), (1, nan, 2), (9, None, 0)]
    assert_same_rows(job.result().collect(), expected)


def test_every_row_is_accepted_or_quarantined_once(run_with_crash, table):
    job = run_with_crash(
        lambda namespace: OrphanFilter(
            namespace, "rows", table("k int", 1, 1), "k", ROW_COUNT_METRIC
        ),
        [table("k int", 1, 1)],
        [table("k int", 1, 2, None)],
    )
    assert job.accepted.read().count() == 3 and collect_sorted_rows(
        job.quarantine.read()
    ) == [(None,), (2,)]
    assert collect_sorted_rows(job.result()) == [(None, 1), (2, 1)]


def test_distinct_counts_of_orphans_are_exact_across_batches(run_with_crash, table):
    metrics = {**ROW_COUNT_METRIC, "different": "count(DISTINCT v)", "lowest": "min(v)"}
    job = run_with_crash(
        lambda namespace: OrphanFilter(
            namespace, "rows", table("k int", 1), "k", metrics
        ),
        [table("k int, v int", (1, 5), (2, 5), (2, 5), (None, 7), (3, None))],
        [table("k int, v int", (2, 5), (2, 4), (None, 7))],
    )
    assert collect_sorted_rows(job.result()) == [
        (None, 2, 1, 7),
        (2, 4, 2, 4),
        (3, 1, 0, None),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("additive", "expected"),
    [
        ({}, [(None, 1, 2), (2, 2, 1)]),
        (ROW_COUNT_METRIC, [(None, 1, 2, 3), (2, 2, 1, 4), (3, 0, 0, 1)]),
    ],
)
def test_multiple_distinct_counts_ignore_nulls_and_duplicates(
    run_with_crash, table, additive, expected
):
    schema = "k int, v int, w string"
    metrics = {"vs": "count(DISTINCT v)", "ws": "count(DISTINCT lower(w))", **additive}
    job = run_with_crash(
        lambda namespace: OrphanFilter(
            namespace, "rows", table("k int", 1, None), "k", metrics
        ),
        [
            table(
                schema,
                (1, 5, "x"),
                (2, 5, "x"),
                (2, 5, "x"),
                (None, 5, ""),
                (3, None, None),
            )
        ],
        [table(schema, (2, 5, None), (2, 4, "X"), (None, 5, "y"), (None, None, None))],
    )
    assert collect_sorted_rows(job.result()) == expected


def test_orphan_filter_reads_each_batch_once(spark, namespace):
    child_df = spark.range(9000).selectExpr("id", "id % 100 AS k")
    parent_df = spark.range(1, 100).toDF("k")
    job = OrphanFilter(namespace, "rows", parent_df, "k", {"ids": "count(DISTINCT id)"})
    with measured_work(spark) as task_metrics:
        assert collect_sorted_rows(replay(job, child_df)) == [(0, 90)]
    # The replay itself scans the input once to split it into micro-batches.
    assert task_metrics["read"] < 2.2 * 9000 and task_metrics["shuffled"] < 9000


def test_many_orphan_keys_do_not_trigger_parent_rescan(spark, namespace):
    job = OrphanFilter(
        namespace, "rows", spark.range(-200_000, 0), "id", ROW_COUNT_METRIC
    )
    with measured_work(spark) as task_metrics:
        job.store(job.prepare(spark.range(MAX_INLINE_ROWS + 1)), 0)
    assert (
        job.result().count() == MAX_INLINE_ROWS + 1
        and task_metrics["read"] < 1.5 * 200_000
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("kind", ["copies", "orphans", "unmatched"])
def test_shuffle_per_batch_does_not_grow_with_state(spark, namespace, tmp_path, kind):
    """Most rows are new and stay unmatched, and each batch includes a duplicate of the first row."""
    for batch_id in range(10):
        keys_df = (
            spark.range(1000 * batch_id, 1000 * (batch_id + 1))
            .union(spark.range(1))
            .toDF("k")
        )
        input_df = keys_df.selectExpr(
            "k", "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, k) AS at"
        )
        input_df.coalesce(1).write.parquet(str(tmp_path), mode="append")
    reader = spark.readStream.schema(input_df.schema).option("maxFilesPerTrigger", 1)
    stream_df = reader.parquet(str(tmp_path))
    streams, shuffle_counts = [stream_df], []
    if kind == "copies":
        job = StreamDeduplicator(namespace, "rows")
    elif kind == "orphans":
        parent_df = spark.range(0, 500_000, 10).toDF("k")
        job = OrphanFilter(
            namespace, "rows", parent_df, "k", {"times": "count(DISTINCT at)"}
        )
    else:
        job = UnmatchedChildTracker(
            namespace, "rows", "k", "at", "at", timedelta(hours=1)
        )
        streams.append(stream_df.filter("k % 10 = 0"))
    original_store = job.store

    def store_and_measure(batch_df, batch_id):
        with measured_work(spark) as task_metrics:
            original_store(batch_df, batch_id)
        shuffle_counts.append(task_metrics["shuffled"])

    job.store = store_and_measure
    job.start(*streams).awaitTermination()
    assert (
        len(shuffle_counts) == 10
        and 0 < shuffle_counts[9] <= 1.05 * shuffle_counts[1] < 20_000
    )


def test_matches_parent_and_child_regardless_of_arrival_order(run_with_crash, table):
    def make_job(namespace):
        return UnmatchedChildTracker(
            namespace, "unmatched", "k", "at", "at", timedelta(hours=3)
        )

    def make_events(*keys_and_hours):
        return table(
            "k int, at timestamp_ntz",
            *[(key, dst_transition_time(hours)) for key, hours in keys_and_hours],
        )

    first_batch = [make_events((1, 3), (1, 3.1), (3, 0)), make_events((2, 0), (2, 7))]
    second_batch = [make_events((2, -3), (2, 3.5), (2, 4)), make_events((1, 0))]
    job = run_with_crash(make_job, first_batch, second_batch)
    assert collect_sorted_rows(job.result()) == [
        (1, dst_transition_time(3.1)),
        (2, dst_transition_time(3.5)),
        (3, dst_transition_time(0)),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_time_buckets_missing_a_join_side_are_not_reshuffled(spark, namespace):
    def make_events(start, end):
        return spark.range(start, end).selectExpr(
            "id AS k", "TIMESTAMP_NTZ '2024-01-01' AS at"
        )

    job = UnmatchedChildTracker(
        namespace, "unmatched", "k", "at", "at", timedelta(hours=3)
    )
    with measured_work(spark) as task_metrics:
        unmatched_df = replay(job, make_events(-5, 5), make_events(0, 3000))
    assert collect_sorted_rows(unmatched_df.select("k")) == [
        (key,) for key in range(-5, 0)
    ]
    # Each parent's two time buckets are shuffled only once, into the stateful operator.
    assert task_metrics["shuffled"] < 2.1 * 3000


@pytest.mark.usefixtures("as_if_large")
def test_unmatched_children_include_nulls_and_duplicates(run_with_crash, table):
    def make_job(namespace):
        return UnmatchedChildTracker(
            namespace, "unmatched", "k", "at", "at", timedelta(hours=3)
        )

    schema = "k int, at timestamp_ntz"
    matched_duplicates = [(1, dst_transition_time(0))] * 2
    null_rows = [(None, dst_transition_time(0)), (None, None), (1, None), (2, None)]
    unmatched_rows = [
        *null_rows,
        (2, dst_transition_time(0)),
        (2, dst_transition_time(0)),
    ]
    first_batch = [table(schema, *unmatched_rows, *matched_duplicates), table(schema)]
    job = run_with_crash(
        make_job,
        first_batch,
        [table(schema), table(schema, *null_rows, *matched_duplicates)],
    )
    assert_same_rows(job.result().collect(), unmatched_rows)


def test_defect_injection_and_manifest_writes_are_idempotent(run_with_crash, table):
    defect_conditions = [
        (Defect("d", "copy", "t", "k", DuplicateRow()), key_bucket_condition("k", 1, 5))
    ]
    job = run_with_crash(
        lambda namespace: StreamDefectInjector(
            namespace, "rows", defect_conditions, Run()
        ),
        [table("k int", 2)],
        [table("k int", -4, 6, 6)],
    )
    assert (
        collect_sorted_rows(job.result())
        == [(-4, "copy")] * 2 + [(2, None)] + [(6, "copy")] * 4
    )
    counts_df = job.manifest.read().select("affected_row_count", "selected_key_count")
    assert collect_sorted_rows(counts_df) == [(0, 0), (3, 2)]


@pytest.mark.parametrize(("rows", "batch_sizes"), [(9, [3, 3, 3]), (0, [0, 0, 0])])
def test_replay_splits_all_rows_across_micro_batches(
    spark, namespace, rows, batch_sizes
):
    class CountingOrphanFilter(OrphanFilter):
        def store(self, batch_df, batch_id):
            actual_batch_sizes.append(batch_df.count())
            super().store(batch_df, batch_id)

    actual_batch_sizes = []
    job = CountingOrphanFilter(
        namespace, "rows", spark.range(0), "id", ROW_COUNT_METRIC
    )
    assert replay(job, spark.range(0, rows, numPartitions=1)).count() == rows
    assert actual_batch_sizes == batch_sizes
