"""Alerts for hashtags that fall silent: a topic has ended, or its sources have gone quiet.

What doesn't arrive can't be counted by a window, so state holds the times of every tag's recent
uses, and a timer that ends the next silence. The timer runs on event time, so an alert comes
without the tag's next use, and a late post can still break the silence before.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loomstat.streaming.archive import ALLOWED_LATENESS
from loomstat.streaming.feed import read_post_feed
from loomstat.streaming.posts import StreamOutput
from loomstat.streaming.sinks import read_batches, start, stream_session, write_batch
from loomstat.streaming.trending import tag_stream

QUIET_SECONDS = 600
MIN_USES = 3
ALERT_SCHEMA = "tag string, last_used timestamp, n_uses bigint"
# Tags share a group's state, since a call for each tag costs more than the search itself.
TAG_GROUPS = 256
# Tags as JSON, the number of recent uses of each and their times (64-bit numbers), and up to when
# silences were reported.
_STATE_SCHEMA = "tags string, counts binary, times binary, reported bigint"


def _ended(tags: np.ndarray, times: np.ndarray, after: int, until: int, quiet: int,
           min_uses: int) -> list[tuple[int, int]]:
    """As ``ended_uses`` for many tags: positions instead of times. Uses are sorted by tag and time."""
    last = np.append((tags[1:] != tags[:-1]) | (times[1:] - times[:-1] >= quiet), True)
    at = np.flatnonzero(last & (times + quiet >= after) & (times + quiet < until))
    first, needed = np.searchsorted(tags, tags[at]), at - max(min_uses, 1) + 1
    enough = (needed >= first) & (times[np.maximum(needed, 0)] > times[at] - quiet)
    return [(int(i), int(i + 1 - f - np.searchsorted(times[f:i + 1], times[i] - quiet, "right")))
            for i, f in zip(at[enough], first[enough])]


def ended_uses(times: np.ndarray, after: int, until: int, quiet: int, min_uses: int) -> list[tuple[int, int]]:
    """Last uses before a silence of ``quiet`` that ends in [``after``, ``until``), with the number of
    uses in the ``quiet`` before them, if that is at least ``min_uses``. ``times`` is sorted."""
    found = _ended(np.zeros(len(times), np.int64), times, after, until, quiet, min_uses)
    return [(int(times[i]), n) for i, n in found]


def _follow_tags(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, quiet: int,
                 min_uses: int) -> Iterator[pd.DataFrame]:
    """Add new uses to the state of a group of tags and report the silences that are over by now."""
    held, counts, held_times, reported = state.get if state.exists else ("[]", b"", b"", 0)
    tags = [np.repeat(np.array(json.loads(held), object), np.frombuffer(counts, np.int64))]
    times = [np.frombuffer(held_times, np.int64)]
    for b in batches:
        tags.append(b["tag"].to_numpy(object))
        times.append(b["created_at"].to_numpy("datetime64[us]").astype(np.int64))
    owner, names = pd.factorize(np.concatenate(tags))
    times = np.concatenate(times)
    order = np.lexsort((times, owner))
    owner, times = owner[order], times[order]
    now = state.getCurrentWatermarkMs() * 1000
    alerts = _ended(owner, times, reported, now, quiet, min_uses)
    unended = times + quiet >= now
    if unended.any():
        followed = np.bincount(owner[unended], minlength=len(names)) > 0
        kept = followed[owner] & (times >= now - 2 * quiet)
        uses = np.bincount(owner[kept], minlength=len(names))[followed].astype(np.int64)
        state.update((json.dumps(names[followed].tolist()), uses.tobytes(), times[kept].tobytes(), now))
        state.setTimeoutTimestamp(max(-(-int(times[unended].min() + quiet) // 1000), now // 1000 + 1))
    else:
        state.remove()
    if alerts:
        at, uses = map(list, zip(*alerts))
        yield pd.DataFrame({"tag": names[owner[at]], "last_used": pd.to_datetime(times[at], unit="us"), "n_uses": uses})


def silence_alerts(tags: DataFrame, quiet_seconds: int = QUIET_SECONDS, min_uses: int = MIN_USES) -> DataFrame:
    """One alert per tag and silence of ``quiet_seconds`` or more that follows at least ``min_uses``
    uses within the same time. ``tags`` is a stream of ``tag`` and ``created_at`` with a watermark.

    State holds eight bytes per use since two such silences before the watermark, and each tag once.
    """
    follow = partial(_follow_tags, quiet=quiet_seconds * 1_000_000, min_uses=min_uses)
    grouped = tags.withColumn("tag_group", F.pmod(F.xxhash64("tag"), F.lit(TAG_GROUPS))).groupBy("tag_group")
    return grouped.applyInPandasWithState(
        follow, ALERT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def start_silence_alerts(spark: SparkSession, feed_path: str, out: StreamOutput, trigger: dict | None = None,
                         quiet_seconds: int = QUIET_SECONDS, min_uses: int = MIN_USES,
                         lateness: str = ALLOWED_LATENESS, file_format: str = "parquet",
                         state_partitions: int | None = None, files_per_batch: int = 1) -> StreamingQuery:
    """Publish each alert as soon as no late post can break the silence any more."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out.result, batch_id)

    posts = read_post_feed(stream_session(spark, state_partitions), feed_path, files_per_batch, file_format)
    return start(silence_alerts(tag_stream(posts, lateness=lateness), quiet_seconds, min_uses), on_batch,
                 out.checkpoint, trigger)


def read_silence_alerts(spark: SparkSession, out: StreamOutput) -> DataFrame:
    return read_batches(spark, out.result, ALERT_SCHEMA)
