import datetime
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from loomstat.plans import posts as post_plans
from loomstat.streaming import archive, redelivery, sessions, silence, surges, trending
from loomstat.streaming.feed import POST_SCHEMA
from loomstat.streaming.posts import StreamOutput, run_to_end

T0 = datetime.datetime(2026, 3, 14, 8, 0, 0, tzinfo=datetime.timezone.utc)


def _post(post_id, seconds, text, received=None, lat=14.5, lon=121.0):
    created = T0 + datetime.timedelta(seconds=seconds)
    arrived = created + datetime.timedelta(seconds=received if received is not None else 1)
    return (post_id, created, arrived, 1, "u", "en", text, lat, lon, None, None, None)


def _deliver(spark, feed, rows):
    spark.createDataFrame(rows, POST_SCHEMA).coalesce(1).write.mode("append").parquet(feed)


def _batch_reports(df):
    parts = []
    for size, slide, seconds in trending.REPORTS:
        counts = post_plans.hashtag_window_counts(df, size, slide)
        parts.append(trending.rank_windows(counts, seconds))
    return parts[0].unionByName(parts[1])


def test_reports_equal_batch_with_late_rows(spark):
    root = tempfile.mkdtemp(prefix="loomstat-stream-")
    feed = os.path.join(root, "feed")
    # made-up posts: a window boundary, a row 20 minutes late, repeats and case variants
    first = [_post(1, 0, "#a #b"), _post(2, 10, "#a #A"), _post(3, 12, "x #b\n#c")]
    second = [_post(4, 600, "#a"), _post(5, 11, "#late", received=1200), _post(4, 600, "#a")]
    closing = [_post(-1, 600 + 32 * 60, "", received=0)]
    out = trending.ReportOutput(os.path.join(root, "out"))
    for rows in (first, second, closing):
        _deliver(spark, feed, rows)
        for query in trending.start_trending_reports(spark, feed, out):
            run_to_end(query)
    got = trending.read_reports(spark, out)
    posts = spark.createDataFrame(first + second, POST_SCHEMA)
    want = _batch_reports(posts)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    late = got.where(F.col("tag") == "#late").collect()
    assert {r.window_seconds for r in late} == {10, 60}


def test_rows_behind_the_watermark_are_dropped(spark):
    root = tempfile.mkdtemp(prefix="loomstat-stream-")
    feed = os.path.join(root, "feed")
    out = trending.ReportOutput(os.path.join(root, "out"))
    batches = [[_post(1, 3600, "#now")], [_post(2, 0, "#ancient", received=3600)],
               [_post(-1, 3600 + 32 * 60, "")]]
    for rows in batches:
        _deliver(spark, feed, rows)
        for query in trending.start_trending_reports(spark, feed, out):
            run_to_end(query)
    tags = {r.tag for r in trending.read_reports(spark, out).collect()}
    assert tags == {"#now"}


def test_box_report_flattens_text_and_filters(spark):
    root = tempfile.mkdtemp(prefix="loomstat-stream-")
    feed = os.path.join(root, "feed")
    out = trending.ReportOutput(os.path.join(root, "out"))
    rows = [_post(1, 0, "#in\n#side"), _post(2, 0, "#out", lat=40.0, lon=-3.0),
            _post(-1, 32 * 60 + 60, "")]
    _deliver(spark, feed, rows)
    for query in trending.start_trending_reports(spark, feed, out, box=post_plans.PHILIPPINES_BOX,
                                                 flatten=True):
        run_to_end(query)
    tags = {r.tag for r in trending.read_reports(spark, out).collect()}
    assert tags == {"#in", "#side"}


def test_surges_compare_a_minute_with_the_one_before(spark):
    root = tempfile.mkdtemp(prefix="loomstat-stream-")
    feed, out = os.path.join(root, "feed"), StreamOutput(os.path.join(root, "out"))
    # made-up posts: #up grows, #down shrinks, #new appears late in the feed
    batches = [[_post(1, 5, "#up #down #down #down"), _post(2, 65, "#up #up #up")],
               [_post(3, 70, "#down #new", received=1200), _post(-1, 120 + 32 * 60, "")]]
    for rows in batches:
        _deliver(spark, feed, rows)
        run_to_end(surges.start_surge_report(spark, feed, out, state_partitions=3))
    rows = surges.read_surges(spark, out).collect()
    minute = int(T0.timestamp()) + 60
    second = {r.tag: (r.n, r.n_before, r.rise) for r in rows if int(r.window_start.timestamp()) == minute}
    assert second == {"#up": (3, 1, 2), "#new": (1, 0, 1)}
    assert all(r.rise == r.n - r.n_before > 0 for r in rows)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_archive_keeps_first_deliveries(spark):
    root = tempfile.mkdtemp(prefix="loomstat-stream-")
    feed, out = os.path.join(root, "feed"), StreamOutput(os.path.join(root, "out"))
    # made-up posts: one delivered three times over two runs, one id used by two posts
    first = [_post(1, 0, "a", received=9), _post(1, 0, "a", received=2), _post(2, 0, "b")]
    second = [_post(1, 0, "a", received=1800), _post(2, 0, "B"), _post(3, 1800, "c", received=1)]
    closing = [_post(-1, 1800 + 32 * 60, "")]
    for rows in (first, second, closing):
        _deliver(spark, feed, rows)
        run_to_end(archive.start_post_archive(spark, feed, out, state_partitions=3))
    got = archive.read_archive(spark, out)
    want = spark.createDataFrame([first[1], first[2], second[1], second[2]], POST_SCHEMA)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _seconds(when):
    return int(when.timestamp()) - int(T0.timestamp())


def test_sessions_end_after_two_quiet_minutes(spark):
    root = tempfile.mkdtemp(prefix="loomstat-stream-")
    feed, out = os.path.join(root, "feed"), StreamOutput(os.path.join(root, "out"))
    # made-up posts: a pause of exactly two minutes, and a late post that joins two sessions
    first = [_post(1, 0, "a"), _post(2, 119, "b"), _post(3, 239, "c"), _post(4, 1000, "d"), _post(5, 1200, "e")]
    second = [_post(6, 1100, "late", received=1700), _post(5, 1200, "e", received=1500), _post(7, 1800, "f")]
    for rows in (first, second, [_post(-1, 1800 + 34 * 60, "")]):
        _deliver(spark, feed, rows)
        run_to_end(sessions.start_session_report(spark, feed, out, state_partitions=3))
    got = sorted((_seconds(r.session_start), _seconds(r.session_end), r.n) for r in sessions.read_sessions(spark, out).collect())
    assert got == [(0, 119, 2), (239, 239, 1), (1000, 1200, 4), (1800, 1800, 1)]


def test_redeliveries_are_measured_from_the_first(spark):
    root = tempfile.mkdtemp(prefix="loomstat-stream-")
    feed, out = os.path.join(root, "feed"), StreamOutput(os.path.join(root, "out"))
    # made-up posts: three deliveries out of order over two runs, an exact copy, an id used by two posts
    first = [_post(1, 0, "a", received=9), _post(1, 0, "a", received=2.5), _post(2, 0, "b"), _post(2, 0, "b")]
    second = [_post(1, 0, "a", received=1800), _post(2, 0, "B", received=50), _post(3, 1800, "c")]
    for rows in (first, second, [_post(-1, 1800 + 32 * 60, "")]):
        _deliver(spark, feed, rows)
        run_to_end(redelivery.start_redelivery_report(spark, feed, out, state_partitions=3))
    rows = redelivery.read_redelivery_delays(spark, out).collect()
    assert sorted((r.post_id, r.delay_seconds) for r in rows) == [(1, 6.5), (1, 1797.5), (2, 0.0)]
    assert all((r.received_at - r.first_received_at).total_seconds() == r.delay_seconds for r in rows)


def test_silent_tags_raise_one_alert(spark):
    root = tempfile.mkdtemp(prefix="loomstat-stream-")
    feed, out = os.path.join(root, "feed"), StreamOutput(os.path.join(root, "out"))
    # made-up posts: #end falls silent twice, #late is saved by a late post, #rare is hardly used
    first = [_post(1, 0, "#end #end #rare"), _post(2, 100, "#end #late #late #late"), _post(3, 1000, "#end #end #end")]
    second = [_post(4, 650, "#late", received=1700), _post(5, 3100, "x"), _post(6, 3300, "#now #now #now")]
    found = []
    for rows in (first, second, [_post(7, 3300 + 1900, "")], [_post(8, 3400 + 1900, "")]):
        _deliver(spark, feed, rows)
        run_to_end(silence.start_silence_alerts(spark, feed, out, state_partitions=3))
        alerts = silence.read_silence_alerts(spark, out).collect()
        found.append(sorted((r.tag, _seconds(r.last_used), r.n_uses) for r in alerts))
    decided = [("#end", 100, 3), ("#late", 650, 4)]
    assert found == [[], decided, *[sorted([*decided, ("#end", 1000, 3)])] * 2]


def test_silences_equal_a_plain_search():
    rng = np.random.default_rng(5)
    for _ in range(50):
        times = np.sort(rng.integers(0, 400, rng.integers(0, 60)))
        want = [(t, n) for t in sorted(set(times.tolist())) if not any(t < x < t + 10 for x in times)
                and (n := sum(t - 10 < x <= t for x in times)) >= 3]
        steps = [0, 90, 200, 201, 500]
        got = [a for low, high in zip(steps, steps[1:]) for a in silence.ended_uses(times, low, high, 10, 3)]
        assert got == want


def test_files_that_arrive_together_share_a_batch(spark):
    root = tempfile.mkdtemp(prefix="loomstat-stream-")
    feed, out = os.path.join(root, "feed"), StreamOutput(os.path.join(root, "out"))
    for i in range(4):  # made-up posts
        _deliver(spark, feed, [_post(i, i, "#a")])
    query = surges.start_surge_report(spark, feed, out, state_partitions=2, files_per_batch=4)
    run_to_end(query)
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [4]


def test_silent_tags_share_state(spark):
    root = tempfile.mkdtemp(prefix="loomstat-stream-")
    feed, out = os.path.join(root, "feed"), StreamOutput(os.path.join(root, "out"))
    tags = [f"#{i}" for i in range(1000)]  # made-up posts: every tag is used three times, some once more
    _deliver(spark, feed, [_post(i, 10 * i, " ".join(tags[:500] if i == 3 else tags)) for i in range(4)])
    query = silence.start_silence_alerts(spark, feed, out, state_partitions=2)
    run_to_end(query)
    held = [s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"]]
    assert 0 < max(held) <= silence.TAG_GROUPS
    _deliver(spark, feed, [_post(-1, 3600, "")])
    run_to_end(silence.start_silence_alerts(spark, feed, out, state_partitions=2))
    found = {(r.tag, _seconds(r.last_used), r.n_uses) for r in silence.read_silence_alerts(spark, out).collect()}
    assert found == {(t, 30, 4) for t in tags[:500]} | {(t, 20, 3) for t in tags[500:]}
