"""Tests for streaming failure recovery and the handling of late and corrected rows."""

import random

import pytest
from factloom.sources import Table, Warehouse
from factloom.sources.feeds import read_feed
from factloom.sources.inputs import SOURCE_SCHEMAS
from factloom.streaming import base, events, watermarked
from factloom.streaming.base import BatchId
from factloom.streaming.edges import PlayerPairEdges
from tests.comparison import assert_matches_sql, assert_rows
from tests.measuring import bytes_shuffled, rows_moved, rows_read, rows_shuffled
from tests.sample_data import detail, event, jan

MODELS = {
    "stream_event_dedup": events.EventDedup,
    "stream_user_daily_hits": events.UserDailyHits,
    "stream_host_day_close": events.HostDayClose,
    "stream_user_activity": events.UserActivity,
    "stream_host_activity": events.HostActivity,
    "stream_user_hit_arrays": events.UserHitArrays,
    "stream_user_devices": events.UserDevices,
    "stream_host_reduced_activity": events.HostReducedActivity,
    "stream_player_pair_edges": PlayerPairEdges,
    "stream_host_daily_arrivals": watermarked.HostDailyArrivals,
}


@pytest.fixture
def feed(frame):
    """Return a function that applies micro-batches of source rows to a model, with batch IDs from ``start_id``."""

    def apply_batches(model, *batches, start_id=0):
        for batch_id, rows in enumerate(batches, start=start_id):
            model.apply_batch(
                frame(SOURCE_SCHEMAS[model.source], rows), BatchId("test", batch_id)
            )
        return model

    return apply_batches


def test_model_processes_new_files_incrementally(spark, frame, tmp_path):
    model = events.UserActivity(Warehouse(spark, tmp_path / "tables"))
    input_dir = str(tmp_path / "inbox")
    for days in ([1, 9], [5, 9]):
        frame(SOURCE_SCHEMAS["web_events"], [event(1, day) for day in days]).write.mode(
            "append"
        ).parquet(input_dir)
        model.start(
            read_feed(spark, input_dir, "web_events", files_per_batch=10),
            availableNow=True,
        ).awaitTermination()
    assert_rows(model.finish(), [("1", [jan(9), jan(5), jan(1)])])


def test_new_feed_continues_after_replay_but_rejects_stale_batch_id(
    spark, sources, tmp_path, feed
):
    model = events.UserDailyHits(Warehouse(spark, tmp_path))
    model.replay(sources(web_events=[event(1, 1)]), batches=1)
    feed(model, [event(1, 1)], [event(1, 1)])
    with pytest.raises(RuntimeError, match="ahead of the checkpoint"):
        feed(model, [event(1, 1)])
    assert_rows(model.finish().select("num_site_hits"), [(3,)])


def test_late_events_do_not_modify_closed_days(spark, tmp_path, feed):
    model = feed(
        events.HostDayClose(Warehouse(spark, tmp_path)),
        [event(1, 1), event(1, 1, received=2)],
    )
    assert_rows(model.closed_days(), [])
    feed(model, [event(1, 3)], start_id=1)
    assert_rows(model.closed_days(), [("a", jan(1), 2)])

    late_by_timestamp = event(2, 1, received=3)
    late_by_batch = event(3, 1)
    feed(model, [late_by_timestamp, late_by_batch], start_id=2)
    assert_rows(model.closed_days(), [("a", jan(1), 2)])
    assert_rows(model.late_table.read(), [late_by_timestamp, late_by_batch])
    assert_rows(model.finish(), [("a", jan(1), 2, 2), ("a", jan(3), 1, 0)])


def test_future_event_time_does_not_close_days(spark, sources, tmp_path, feed):
    model = events.HostDayClose(Warehouse(spark, tmp_path))
    model.replay(sources(web_events=[event(1, 400, received=4)]), batches=1)
    assert_rows(
        feed(model, [event(2, 5)]).finish(),
        [("a", jan(5), 1, 0), ("a", jan(400), 1, 0)],
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, model in MODELS.items()
        if issubclass(model, base.AccumulatingModel)
    ],
)
def test_small_batch_processes_few_rows_despite_large_state(
    spark, frame, tmp_path, feed, name
):
    extra_args = (
        [frame(SOURCE_SCHEMAS["devices"], [(10, "A", None, None)])]
        if name == "stream_user_devices"
        else []
    )
    model = MODELS[name](Warehouse(spark, tmp_path), *extra_args)
    if model.source == "web_events":
        rows = [
            event(user, 1 + user % 2, host=f"h{user % 5000}") for user in range(10_001)
        ]
    else:
        rows = [detail(player % 5000, 1, player) for player in range(10_001)]
    feed(model, rows[1:])
    assert 0 < rows_moved(spark, lambda: feed(model, rows[:2], start_id=1)) < 100


def test_partial_rows_are_compacted_when_table_size_doubles(
    spark, tmp_path, feed, monkeypatch
):
    monkeypatch.setattr(base, "BATCHES_PER_SIZE_CHECK", 1)
    model = events.UserHitArrays(Warehouse(spark, tmp_path))
    row_counts = []
    for batch_id, batch in enumerate(
        [[event(1, 30), event(2, 30)], [event(1, 33)], [event(1, 30)], [event(1, 32)]]
    ):
        row_counts.append(feed(model, batch, start_id=batch_id).table.read().count())
    assert row_counts == [2, 3, 3, 4]
    expected = [
        (1, [0.0] * 29 + [2.0, 0.0]),
        (2, [0.0] * 29 + [1.0, 0.0]),
        (1, [1.0, 1.0]),
    ]
    assert_rows(model.current().selectExpr("int(user_id)", "metric_array"), expected)


def test_team_correction_changes_edge_type(spark, tmp_path, feed):
    model = feed(
        PlayerPairEdges(Warehouse(spark, tmp_path)),
        [detail(1, 1, 7, pts=10), detail(1, 2, 8, pts=5)],
    )
    assert_rows(model.finish(), [(8, 7, "plays_against", 1, 5, 10)])
    feed(model, [detail(1, 1, 8, pts=None), detail(1, 3, 7, pts=99)], start_id=1)
    assert_rows(model.finish(), [(8, 7, "shares_team", 1, None, 10)])


def test_batch_does_not_shuffle_pairs(spark, tmp_path, feed):
    model = PlayerPairEdges(Warehouse(spark, tmp_path))
    num_pairs = 200 * 199 // 2
    assert (
        rows_shuffled(
            spark, lambda: feed(model, [detail(1, 1, player) for player in range(200)])
        )
        < num_pairs / 10
    )
    assert model.finish().count() == num_pairs


def test_compaction_reads_partial_rows_once(spark, tmp_path, feed):
    model = feed(
        PlayerPairEdges(Warehouse(spark, tmp_path)),
        [detail(1, 1, player) for player in range(20)],
    )
    assert rows_read(spark, model.compact) == 20 * 19 // 2


def test_edges_and_row_count_are_correct_after_dirty_batches_and_retry(
    spark, tmp_path, feed, monkeypatch
):
    def interrupt(table, progress):
        raise InterruptedError

    dirty = [
        *[detail(1, 1, 7, pts=2)] * 3,
        detail(1, 1, 8, abbreviation=None),
        detail(None, 1, 9),
        detail(1, 1, None),
    ]
    model = feed(PlayerPairEdges(Warehouse(spark, tmp_path)), [], dirty)
    duplicates = [detail(2, 1, 7), detail(2, 2, 8, pts=4)] * 2
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "note", interrupt)
        feed(model, duplicates, start_id=2)
    assert (
        feed(model, duplicates, start_id=2).num_rows()
        == model.table.read().count()
        == 2
    )
    assert_rows(model.finish(), [(8, 7, "plays_against", 2, 4, 2)])
    assert model.num_rows() == 1


def test_batch_shuffles_full_rows_only_for_duplicate_appearances(spark, tmp_path, feed):
    # Use random 2,000-character names so that compression cannot hide a full-row shuffle.
    rows = [
        detail(player // 2, 1, player, name=random.Random(player).randbytes(1000).hex())
        for player in range(500)
    ]
    model = feed(PlayerPairEdges(Warehouse(spark, tmp_path)), rows[::2])
    assert (
        bytes_shuffled(spark, lambda: feed(model, rows[1::2] + rows[:4], start_id=1))
        < 100_000
    )
    assert model.warehouse.table(model.rosters_spec).read().count() == 500
    assert_rows(model.finish().groupBy("num_games").count(), [(1, 250)])


@pytest.mark.parametrize(
    "options", [{}, {"horizon": "60 days"}], ids=["default", "long"]
)
def test_resend_filter_drops_all_duplicates_within_watermark(
    spark, medium_dir, options
):
    filtered = watermarked.stream_resend_filter(spark, medium_dir, **options)
    assert_matches_sql(filtered, medium_dir, "distinct_events")


def test_dedup_state_expires_after_watermark_and_is_bound_to_one_feed(
    spark, sources, tmp_path
):
    rows = [
        event(1, 1),
        event(1, 1, received=2),
        event(2, 20),
        event(1, 1, received=40),
    ]
    filtered = watermarked.stream_resend_filter(
        spark, sources(web_events=rows), tmp_path, horizon="3 days"
    )
    assert_rows(filtered.selectExpr("int(user_id)"), [(1,), (1,), (2,)])
    with pytest.raises(ValueError, match="belongs to feed replay"):
        watermarked.ResendFilter(Warehouse(spark, tmp_path), "3 days").start(filtered)
