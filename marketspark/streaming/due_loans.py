"""Loans reported the moment they fall due while the item is still out."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

EVENT_SCHEMA = "loan_id long, buyer_id long, listing_id long, due_at timestamp_ntz"
#: The loans of one group that wait, column by column; ``due`` counts microseconds.
WAITING_SCHEMA = "loan_id array<long>, buyer_id array<long>, listing_id array<long>, due array<long>"
WAITING = ["loan_id", "buyer_id", "listing_id", "due"]

#: Groups that the loans due on one day are spread over.
DAY_GROUPS = 8


def _report_when_due(_: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    now = state.getCurrentWatermarkMs()
    loans = [pd.DataFrame(dict(zip(WAITING, state.get)))] if state.exists else []
    if not state.hasTimedOut:
        loans += [rows[WAITING] for rows in arrived]
    known = pd.concat(loans, ignore_index=True).drop_duplicates("loan_id", keep="last")
    over = known["due"] < now * 1000
    waiting, due = known[~over], known[over]
    if len(waiting):
        state.update(tuple(waiting[c].tolist() for c in WAITING))
        state.setTimeoutTimestamp(max(int(waiting["due"].min()) // 1000, now + 1))
    elif state.exists:
        state.remove()
    if len(due):
        yield due.assign(due_at=pd.to_datetime(due["due"], unit="us")).drop(columns="due")


def _as_utc(time: str) -> Column:
    """A time without zone as an instant, its clock read as UTC whatever the zone of the session."""
    return F.from_utc_timestamp(F.col(time).cast("timestamp"), F.current_timezone())


def start_due_loans(loans: DataFrame, clock: DataFrame, sink: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Write one event to the Parquet files under ``sink`` for each loan whose item is out past ``due_at``.

    ``loans`` is a stream with each loan once; a loan waits in the stream's state until its time comes.  Loans due on the
    same day wait in a few groups, each under one timer, so that calls grow with the days and not with the loans.
    ``clock`` is a stream of times in ``now`` (without zone) that tells how far time has come: a steady ticker in
    production, the wanted end in a replay.  An item that comes back at its due time or before is on time, and a loan that
    arrives later than it was due is reported at once.
    """
    out = loans.where("started_at <= due_at AND (returned_at IS NULL OR returned_at > due_at)").select(
        "loan_id", "buyer_id", "listing_id", F.unix_micros(_as_utc("due_at")).alias("due"), F.to_date("due_at").alias("day"),
        F.pmod(F.hash("loan_id"), F.lit(DAY_GROUPS)).alias("part"), F.lit(None).cast("timestamp").alias("tick"))
    ticks = clock.select(_as_utc("now").alias("tick"))
    # Loans have no tick of their own, so none is ever too late for the watermark that the ticks move.
    waiting = out.unionByName(ticks, allowMissingColumns=True).withWatermark("tick", "0 seconds").where("tick IS NULL")
    events = (waiting.groupBy("day", "part")
              .applyInPandasWithState(_report_when_due, EVENT_SCHEMA, WAITING_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout))
    return (events.writeStream.format("parquet").outputMode("append").option("path", sink)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


# Plain SQL statement of the final result at the default time, over views named like the tables;
# the test suite runs it in DuckDB to check the stream.
DUE_LOANS_SQL = """
SELECT loan_id, buyer_id, listing_id, due_at FROM loans
WHERE due_at < TIMESTAMP '2026-07-01 00:00:00' AND started_at <= due_at AND coalesce(returned_at > due_at, true)
"""
