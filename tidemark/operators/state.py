"""Change history: table state at an instant, versions and net changes.

Events of one order are ordered by the source position (``source.ts_ms``,
``source.file``, ``source.pos``, ``source.row``) and then the capture time
``ts_ms``.  The state of an order is decided by its last event; a delete
means the order is gone.  Latest-state operators are aggregates
(``max_by``) that combine partial results before the shuffle, so an order
with a very large number of events never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.changes import ROW_OPS, change_row, diff_to_changes, rows_differ
from tidemark.schemas import SOURCE_COLUMNS

EVENT_ORDER = ["source.ts_ms", "source.file", "source.pos", "source.row", "ts_ms"]


def event_order() -> Column:
    """Sort key of an order's events; the operation and row break ties."""
    return F.struct(*[F.col(c).alias(c.replace(".", "_")) for c in EVENT_ORDER],
                    F.col("op").alias("_op"), change_row().alias("_row"))


def table_events(events: DataFrame, db: str = "storefront", table: str = "orders",
                 key: str = "order_id") -> DataFrame:
    """Row events (r, c, u, d) of exactly ``db.table``, keyed by ``key``.

    Adds ``key`` from the after row, or the before row for deletes, and the
    sort key ``_order``.  Truncates are ignored.
    """
    kept = events.where((F.col("source.db") == db) & (F.col("source.table") == table)
                        & F.col("op").isin(ROW_OPS))
    return kept.select("*", change_row()[key].alias(f"_{key}"), event_order().alias("_order"))


def latest_state(events: DataFrame, key: str = "order_id",
                 columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Current table from keyed row events: the last event of each key wins.

    Exact repeated events change nothing.  One row per key whose last event
    is not a delete, with the after row's columns.
    """
    last = (events.where(F.col(f"_{key}").isNotNull())
            .groupBy(f"_{key}")
            .agg(F.max_by(F.struct(F.col("op").alias("op"), F.col("after").alias("after")),
                          F.col("_order")).alias("_last")))
    return last.where(F.col("_last.op") != "d").select(
        *[F.col(f"_last.after.{c}").alias(c) for c in columns])


def state_as_of(events: DataFrame, as_of_ms: int, key: str = "order_id",
                columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """The table as it stood at ``as_of_ms``: events at or before it count."""
    return latest_state(events.where(F.col("source.ts_ms") <= as_of_ms), key, columns)


def history_versions(events: DataFrame, key: str = "order_id",
                     columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Slowly changing history: one version per r, c or u event.

    ``valid_from`` is the source time of the event, ``valid_to`` that of the
    next event of the same key (a delete included) or NULL, and
    ``is_current`` marks the open version.  Exact repeats count once.  The
    next event is found with :func:`sequence.next_in_key`, which splits a
    key with very many events over several tasks.
    """
    from tidemark.operators.sequence import next_in_key, range_chunks

    distinct = (events.where(F.col(f"_{key}").isNotNull())
                .dropDuplicates(["op", "before", "after", "source", "ts_ms"])
                .select(F.col(f"_{key}").alias(key), "op", "after", "_order",
                        F.timestamp_millis(F.col("source.ts_ms")).alias("valid_from")))
    chunks = range_chunks(distinct, [key], ["_order"])
    versions = next_in_key(chunks, [key], ["_order"], {"valid_to": F.col("valid_from")})
    return versions.where(F.col("op") != "d").select(
        key, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
        *[F.col(f"after.{c}").alias(c) for c in columns if c != key])


def net_changes(events: DataFrame, t1_ms: int, t2_ms: int, key: str = "order_id",
                columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """One net c, u or d event per key that differs between t1 and t2."""
    a = state_as_of(events, t1_ms, key, columns)
    b = state_as_of(events, t2_ms, key, columns)
    return diff_to_changes(a, b, [key], t2_ms, columns)


def upsert_changes(base: DataFrame, events: DataFrame, key: str = "order_id",
                   columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Apply keyed row events to ``base``: the last event per key decides.

    Keys without events keep their base row; a last delete removes the key
    and any other last event sets the row to its after image.
    """
    last = (events.where(F.col(f"_{key}").isNotNull())
            .groupBy(F.col(f"_{key}").alias(key))
            .agg(F.max_by(F.struct(F.col("op").alias("op"), F.col("after").alias("after")),
                          F.col("_order")).alias("_last")))
    changed = last.where(F.col("_last.op") != "d").select(
        *[F.col(f"_last.after.{c}").alias(c) for c in columns])
    untouched = base.select(*columns).join(last.select(key), key, "left_anti")
    return untouched.unionByName(changed)


def compare_tables(actual: DataFrame, expected: DataFrame, key: str = "order_id",
                   columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Every key where two keyed tables disagree.

    ``issue`` is ``missing`` (only in ``expected``), ``extra`` (only in
    ``actual``) or ``different``, with the differing columns in table order
    (NULL equals NULL); agreeing keys are absent.
    """
    a = actual.select(*[F.col(c).alias(f"a_{c}") for c in columns], F.lit(True).alias("_in_a"))
    e = expected.select(*[F.col(c).alias(f"e_{c}") for c in columns], F.lit(True).alias("_in_e"))
    joined = a.join(e, a[f"a_{key}"] == e[f"e_{key}"], "full")
    diffs = F.filter(F.array(*[F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"e_{c}")), F.lit(c))
                               for c in columns]), lambda x: x.isNotNull())
    in_a, in_e = F.col("_in_a").isNotNull(), F.col("_in_e").isNotNull()
    issue = (F.when(in_a & in_e, F.when(rows_differ("a_", "e_", columns), "different"))
             .when(in_e, "missing").when(in_a, "extra"))
    return joined.select(
        F.coalesce(F.col(f"a_{key}"), F.col(f"e_{key}")).alias(key),
        issue.alias("issue"),
        F.when(issue == "different", diffs).otherwise(F.array().cast("array<string>")).alias("columns"),
    ).where(F.col("issue").isNotNull())


def reconcile_fact(fact: DataFrame, live: DataFrame, dim_status: DataFrame,
                   key: str = "order_id") -> DataFrame:
    """Compare an append-only fact table with the live source state per key.

    One row per non-NULL key in either: ``fact_rows`` (0 if none),
    ``is_live``, ``current_status_key`` (the dimension key of the live
    status, NULL when not live or unmatched) and ``has_current`` (some fact
    row carries that key).  Fact rows are first counted per (key, status
    key) with a partial aggregate, so a hot key reaches the join as a few
    rows; one join and one aggregate finish the comparison.
    """
    dim = dim_status.select(F.col("status_name").alias("_name"),
                                       F.col("status_key").alias("current_status_key"))
    current = (live.join(dim, live["status"] == dim["_name"], "left")
               .select(key, "current_status_key", F.lit(True).alias("is_live")))
    per_status = (fact.where(F.col(key).isNotNull()).groupBy(key, "status_key")
                  .agg(F.count(F.lit(1)).alias("_n")))
    joined = per_status.join(current, key, "full")
    matches = F.coalesce(F.col("status_key") == F.col("current_status_key"), F.lit(False))
    return joined.groupBy(key).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.max("is_live"), F.lit(False)).alias("is_live"),
        F.max("current_status_key").cast("int").alias("current_status_key"),
        F.max(matches).alias("has_current"))


def status_transitions(events: DataFrame) -> DataFrame:
    """Count (before status, after status) pairs of distinct update events."""
    updates = events.where(F.col("op") == "u").dropDuplicates(["op", "before", "after", "source", "ts_ms"])
    return updates.groupBy(F.col("before.status").alias("from_status"),
                           F.col("after.status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"))


def stale_pending(state: DataFrame, as_of: str, min_days: int, status: str = "pending") -> DataFrame:
    """Rows still in ``status`` at least ``min_days`` after their last update.

    ``as_of`` is a zone-less wall-clock time, compared as stored.
    """
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    days = F.timestamp_diff("DAY", F.col("updated_at"), as_of_col).cast("int")
    return (state.where((F.col("status") == status)
                        & (F.col("updated_at") <= F.timestamp_add("DAY", F.lit(-min_days), as_of_col)))
            .select("order_id", "user_id", "created_at", "updated_at", days.alias("days_pending")))


def first_reaching(events: DataFrame, status: str, key: str = "order_id") -> DataFrame:
    """Per key, the first r, c or u event whose after status is ``status``.

    Returns the creation time, the time it reached the status (the after
    row's updated_at) and the hours in between.
    """
    hits = events.where(F.col("op").isin("r", "c", "u") & (F.col("after.status") == status)
                        & F.col(f"_{key}").isNotNull())
    first = hits.groupBy(F.col(f"_{key}").alias(key)).agg(
        F.min_by(F.col("after"), F.col("_order")).alias("_first"))
    created, reached = F.col("_first.created_at"), F.col("_first.updated_at")
    return first.select(key, created.alias("created_at"), reached.alias("delivered_at"),
                        (F.timestamp_diff("MICROSECOND", created, reached) / 3_600_000_000.0)
                        .alias("hours_to_deliver"))


def capture_lag_percentiles(events: DataFrame, ops: Sequence[str],
                            accuracy: int = 10_000) -> DataFrame:
    """Per operation: event count and approximate p50, p90 and p99 lag (ms).

    Lag is the capture time minus the source time.  The quantiles come
    from mergeable sketches, so each operation's events are summarised in
    every task before one small merge; relative rank error is
    ``1 / accuracy``.
    """
    lag = (F.col("ts_ms") - F.col("source.ts_ms")).alias("lag_ms")
    rows = events.where(F.col("op").isin(list(ops))).select("op", lag)
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("op").agg(F.count(F.lit(1)).alias("events"), q.alias("_q")).select(
        "op", "events", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
