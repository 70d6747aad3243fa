"""Per-subscriber streaming jobs. Late events are processed regardless of their delay."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cellmeter import tables
from cellmeter.operators import quality, recharges, sessions, subscribers
from cellmeter.operators.messages import decode
from cellmeter.sources.scratch import cached
from cellmeter.sources.store import Change, Source, Store
from cellmeter.streaming.runner import LARGE_STATE_CONF, Batch, StreamRun
from cellmeter.streaming.sinks import (
    make_periodic_merge_sink,
    commit_once,
    make_upsert_sink,
)


def start_subscriber_state(
    messages: DataFrame, store: Store, run: StreamRun
) -> list[StreamingQuery]:
    """Maintain each subscriber's latest location and totals, upserting only changed rows."""
    state_df = subscribers.compute_current_state(quality.filter_valid(decode(messages)))
    sink = make_upsert_sink(store, tables.SUBSCRIBER_STATE)
    return [
        run.start(
            "subscriber_state",
            state_df,
            sink,
            output_mode="update",
            state=LARGE_STATE_CONF,
        )
    ]


def start_sessions(
    messages: DataFrame, store: Store, run: StreamRun
) -> list[StreamingQuery]:
    """Sessionize events, extending or merging stored sessions as events arrive.

    Spark's session windows require a watermark and would drop late events, so state is kept in
    the table instead. It holds partial sessions that never cross midnight, so an event affects
    only its own date partition. Read it with ``current_sessions``, which merges them.
    """
    events = quality.filter_valid(decode(messages)).select("msisdn", "event_time")
    sink = make_periodic_merge_sink(
        store, tables.DAY_SESSIONS, sessions.spans, sessions.join_spans_within_days
    )
    return [run.start("sessions", events, sink)]


def current_sessions(source: Source) -> DataFrame:
    """Read and merge the partial sessions written by ``start_sessions``, including open ones."""
    return sessions.merge_partial_sessions(source.read(tables.DAY_SESSIONS))


def start_recharge_followups(
    messages: DataFrame, store: Store, run: StreamRun
) -> list[StreamingQuery]:
    """Match every recharge with the subscriber's first data session in the next 30 minutes.

    Either side may arrive first and arbitrarily late, which rules out a watermarked stream-stream
    join. Both are grouped in the state store by subscriber and time bucket, so a batch looks up
    only the affected keys and never reads a table. Read the results with ``current_followups``.
    """

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as updates_df:
            matches = Change(
                tables.RECHARGE_MATCHES, recharges.match_follow_up_sessions(updates_df)
            )
            commit_once(
                store,
                batch,
                matches,
                Change(tables.RECHARGES, recharges.extract_recharges(updates_df)),
            )

    buckets = recharges.bucket_recharges_and_sessions(
        quality.filter_valid(decode(messages))
    )
    return [
        run.start(
            "recharge_matches",
            buckets,
            write_batch,
            output_mode="update",
            state=LARGE_STATE_CONF,
        )
    ]


def current_followups(source: Source) -> DataFrame:
    """Return every recharge seen so far with its first data session, or null if unmatched."""
    matches = source.read(tables.RECHARGE_MATCHES)
    return recharges.with_earliest_match(source.read(tables.RECHARGES), matches)
