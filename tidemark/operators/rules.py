"""Table rules of the orders source table, applied to whole batches.

The source database checks its column rules one row at a time and aborts
on the first violation.  These operators apply the same rules to a whole
batch of write requests at once and return every request's verdict with
reasons instead of failing: defaults for omitted columns, the generated
total, NOT NULL, the status values, the payment text length, decimal
ranges and key uniqueness, sequence keys for new rows, and keyed updates
that move ``updated_at`` only when a value really changed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import timestamp_to_utc_wallclock
from tidemark.operators.sequence import range_chunks, running_last
from tidemark.schemas import (
    DEFAULT_QUANTITY, DEFAULT_STATUS, PAYMENT_METHOD_MAX_CHARS, SOURCE_COLUMNS, STATUS_VALUES,
)
from tidemark.session import checkpointed

PRICE_LIMIT = 99_999_999.99        # largest DECIMAL(10,2)
TOTAL_LIMIT = 9_999_999_999.99     # largest DECIMAL(12,2)
TOTAL_LIMIT_CENTS = 999_999_999_999


def given(name: str) -> Column:
    """True when the request named column ``name`` (possibly as NULL)."""
    return F.array_contains(F.col("given"), name)


def apply_defaults(requests: DataFrame, now: Column) -> DataFrame:
    """Fill omitted columns with the table defaults; explicit NULLs stay.

    Omitted ``quantity`` becomes 1, ``status`` 'pending' and ``created_at``
    ``now``; ``updated_at`` is always set to ``now``.
    """
    return requests.withColumns({
        "quantity": F.when(given("quantity"), F.col("quantity")).otherwise(F.lit(DEFAULT_QUANTITY)),
        "status": F.when(given("status"), F.col("status")).otherwise(F.lit(DEFAULT_STATUS)),
        "created_at": F.when(given("created_at"), F.col("created_at")).otherwise(now),
        "updated_at": now,
    })


def received_wallclock(column: str = "received_at") -> Column:
    """A request's receive time as UTC wall-clock time."""
    return timestamp_to_utc_wallclock(F.col(column))


def generated_total(quantity: Column, price: Column) -> Column:
    """``quantity * price`` exactly, as DECIMAL(12,2); NULL if it does not fit."""
    return (quantity.cast("decimal(10,0)") * price).try_cast("decimal(12,2)")


def compute_generated_column(df: DataFrame, name: str = "total_amount") -> DataFrame:
    """Add the stored total computed exactly in decimal."""
    return df.withColumn(name, generated_total(F.col("quantity"), F.col("price")))


def rule_reasons(df: DataFrame) -> Column:
    """Array of broken column rules, in a fixed order, for each row."""
    price = F.col("price")
    checks = [
        ("user_id_null", F.col("user_id").isNull()),
        ("product_id_null", F.col("product_id").isNull()),
        ("price_null", price.isNull()),
        ("price_range", F.abs(price) > F.lit(PRICE_LIMIT).cast("decimal(10,2)")),
        ("status_value", F.col("status").isNotNull() & ~F.col("status").isin(STATUS_VALUES)),
        ("payment_method_length", F.length("payment_method") > PAYMENT_METHOD_MAX_CHARS),
        ("total_overflow", F.col("quantity").isNotNull() & price.isNotNull()
         & F.col("total_amount").isNull()),
    ]
    return F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks])


def validate_constraints(requests: DataFrame, batch: str = "batch_id", key: str = "order_id",
                         request_id: str = "insert_id") -> DataFrame:
    """Each request's verdict: ``valid`` and the ``reasons`` it breaks.

    Besides the column rules, a non-NULL key given by more than one request
    of the same batch gives all of them ``duplicate_key``.  The duplicate
    check counts per (batch, key) with a partial aggregate and joins back.
    """
    dup = (requests.where(F.col(key).isNotNull()).groupBy(batch, key)
           .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
           .select(batch, key, F.lit(True).alias("_dup")))
    # Most requests have no key; they stay out of the join, where all would meet in one task.
    checked = requests.where(F.col(key).isNotNull()).join(dup, [batch, key], "left").select(*requests.columns, "_dup").unionByName(
        requests.where(F.col(key).isNull()).withColumn("_dup", F.lit(None).cast("boolean")))
    reasons = F.concat(rule_reasons(checked),
                       F.array(F.when(F.col("_dup"), F.lit("duplicate_key"))))
    reasons = F.filter(reasons, lambda r: r.isNotNull())
    return checked.withColumn("reasons", reasons).withColumn(
        "valid", F.size("reasons") == 0).drop("_dup")


def assign_sequence_keys(rows: DataFrame, order_by: Sequence[str], start: Column | int,
                         id_column: str = "order_id", partitions: int | None = None) -> DataFrame:
    """Give rows consecutive ids from ``start`` in the order of ``order_by``.

    ``order_by`` must order rows totally.  Rows are range-partitioned and
    sorted on it, and a checkpoint fixes that layout.  A row's rank inside
    its partition then follows from its position there (the low bits of
    ``monotonically_increasing_id``, which are stable on checkpointed
    data), and its id adds the row count of all earlier partitions.  Only
    one count per partition is combined, so no step ranks all rows in one
    task, and no second shuffle is needed.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = [F.col(c) for c in order_by]
    ranged = checkpointed(rows.repartitionByRange(n, *ordering).sortWithinPartitions(*ordering))
    part = F.spark_partition_id().cast("bigint")
    local = ranged.select("*", part.alias("_part"),
                          (F.monotonically_increasing_id() - part * (1 << 33)).alias("_rank"))
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    # One row per partition.
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(id_column, (start_col + F.col("_offset") + F.col("_rank")).cast("bigint"))
            .drop("_part", "_rank", "_offset"))


UPDATABLE = ["quantity", "price", "status", "payment_method"]


def touch_on_update(table: DataFrame, updates: DataFrame, key: str = "order_id",
                    order_by: Sequence[str] = ("received_at", "update_id"),
                    columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Apply keyed updates one at a time per key, in ``order_by`` order.

    Each update sets the columns it names (NULL included), the total is
    recomputed, and ``updated_at`` moves to the update's receive time (UTC
    wall clock) only when some value really changed, NULL counting as a
    value.  Updates of keys missing from ``table`` are ignored.
    """
    return apply_replayed(table, replay_updates(table, updates, key, order_by), key, order_by, columns)


def apply_replayed(table: DataFrame, state: DataFrame, key: str = "order_id",
                   order_by: Sequence[str] = ("received_at", "update_id"),
                   columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """The table after the updates replayed in ``state`` (see :func:`replay_updates`).

    The final values and the last change time of each key are ``max_by``
    aggregates, combined partially before the shuffle.
    """
    order = F.struct(*[F.col(c) for c in order_by])
    last = state.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(f"_new_{c}").alias(c) for c in UPDATABLE],
                          F.col("_new_total").alias("total_amount")), order).alias("_final"),
        F.max_by("_now", F.when(F.col("_changed"), order)).alias("_touched"))
    merged = table.join(last, key, "left")
    out = []
    for c in columns:
        if c in UPDATABLE:
            out.append(F.when(F.col("_final").isNotNull(), F.col(f"_final.{c}")).otherwise(F.col(c)).alias(c))
        elif c == "total_amount":
            out.append(F.when(F.col("_final").isNotNull(), F.col("_final.total_amount"))
                       .otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.coalesce(F.col("_touched"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return merged.select(*out)


def replay_updates(table: DataFrame, updates: DataFrame, key: str = "order_id",
                   order_by: Sequence[str] = ("received_at", "update_id")) -> DataFrame:
    """Every update with the row state before and after it.

    For each updatable column the value after an update is the value of the
    latest update up to it that names the column, else the table's value;
    the value before it is the value after the previous update.  Both are
    found with the chunked scans of :mod:`tidemark.operators.sequence`, so
    a key with very many updates is spread over several tasks.  Adds
    ``_new_<col>``, ``_old_<col>``, ``_new_total``, ``_old_total``,
    ``_changed`` and ``_now`` (receive time as UTC wall clock).
    """
    base = table.select(key, *[F.col(c).alias(f"_base_{c}") for c in UPDATABLE],
                        F.col("total_amount").alias("_base_total"))
    ups = updates.join(base, key, "inner").withColumn(
        "price", F.col("price").try_cast("decimal(10,2)"))
    order = list(order_by)
    chunks = range_chunks(ups, [key], order)
    named = {c: F.when(given(c), F.struct(F.col(c).alias("v"))) for c in UPDATABLE}
    state = running_last(chunks, [key], order, {f"_named_{c}": v for c, v in named.items()},
                         before={**{f"_prior_{c}": v for c, v in named.items()},
                                 "_has_prev": F.lit(True)})
    state = state.withColumns({
        **{f"_new_{c}": F.coalesce(F.col(f"_named_{c}"), F.struct(F.col(f"_base_{c}").alias("v")))["v"]
           for c in UPDATABLE},
        **{f"_old_{c}": F.coalesce(F.col(f"_prior_{c}"), F.struct(F.col(f"_base_{c}").alias("v")))["v"]
           for c in UPDATABLE},
        "_has_prev": F.coalesce(F.col("_has_prev"), F.lit(False)),
    })
    state = state.withColumns({
        "_new_total": generated_total(F.col("_new_quantity"), F.col("_new_price")),
        "_old_total": F.when(F.col("_has_prev"),
                             generated_total(F.col("_old_quantity"), F.col("_old_price")))
                       .otherwise(F.col("_base_total")),
    })
    changed = F.lit(False)
    for c in UPDATABLE + ["total"]:
        changed = changed | ~F.col(f"_new_{c}").eqNullSafe(F.col(f"_old_{c}"))
    return state.withColumns({"_changed": changed, "_now": received_wallclock()})


def lake_row_reasons() -> Column:
    """Broken source-table rules of a landed lake row, in a fixed order."""
    checks = [
        ("order_id_null", F.col("order_id").isNull()),
        ("user_id_null", F.col("user_id").isNull()),
        ("product_id_null", F.col("product_id").isNull()),
        ("price_null", F.col("price").isNull()),
        ("created_at_null", F.col("created_at").isNull()),
        ("status_value", F.col("status").isNotNull() & ~F.col("status").isin(STATUS_VALUES)),
        ("payment_method_length", F.length("payment_method") > PAYMENT_METHOD_MAX_CHARS),
    ]
    arr = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks])
    return F.filter(arr, lambda r: r.isNotNull())


def check_lake_rows(lake: DataFrame) -> DataFrame:
    """Lake rows with ``reasons`` (broken rules) and ``valid``."""
    return lake.withColumn("reasons", lake_row_reasons()).withColumn("valid", F.size("reasons") == 0)


def update_reasons() -> Column:
    """Rules an update request breaks by the values it names."""
    price = F.col("price")
    checks = [
        ("price_null", given("price") & price.isNull()),
        ("price_range", given("price") & (F.abs(price) > F.lit(PRICE_LIMIT))),
        ("status_value", given("status") & F.col("status").isNotNull()
         & ~F.col("status").isin(STATUS_VALUES)),
        ("payment_method_length", given("payment_method")
         & (F.length("payment_method") > PAYMENT_METHOD_MAX_CHARS)),
    ]
    arr = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks])
    return F.filter(arr, lambda r: r.isNotNull())


def overflowing_updates(table: DataFrame, updates: DataFrame, key: str = "order_id") -> DataFrame:
    """Updates (``update_id`` and key) whose total would not fit when applied in receive order.

    A rejected update leaves quantity and price as they were, so each
    decision depends on the one before.  Updates are sorted within
    partitions by key and time and read as a stream that carries only the
    current quantity and price, so memory stays bounded for any key.
    """
    cents = (F.col("price").try_cast("decimal(10,2)") * 100).cast("bigint")
    base = table.select(key, F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("bigint").alias("update_id"),
                        F.lit(True).alias("sets_quantity"), F.col("quantity").cast("bigint").alias("quantity"),
                        F.lit(True).alias("sets_price"), cents.alias("cents"))
    requests = updates.select(key, F.col("received_at").alias("at"), "update_id",
                              given("quantity").alias("sets_quantity"), F.col("quantity").cast("bigint").alias("quantity"),
                              given("price").alias("sets_price"), cents.alias("cents"))
    # NULL times sort first, so each order's stored row comes before its updates.
    ordered = (base.unionByName(requests).repartition(key)
               .sortWithinPartitions(key, F.col("update_id").isNotNull(), "at", "update_id"))

    def reject(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantity = price = None
        for batch in batches:
            rejected = []
            for order, update, sets_quantity, new_quantity, sets_price, new_price in zip(
                    *[batch.column(c).to_pylist() for c in
                      (key, "update_id", "sets_quantity", "quantity", "sets_price", "cents")]):
                after = (new_quantity if sets_quantity else quantity, new_price if sets_price else price)
                if update is not None and None not in after and abs(after[0] * after[1]) > TOTAL_LIMIT_CENTS:
                    rejected.append((update, order))
                else:
                    quantity, price = after
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rejected], pa.int64()) for i in (0, 1)],
                                             ["update_id", key])

    return ordered.mapInArrow(reject, f"update_id bigint, {key} bigint")


def apply_writes(table: DataFrame, inserts: DataFrame, updates: DataFrame,
                 key: str = "order_id") -> tuple[DataFrame, DataFrame]:
    """Apply insert then update requests under the table rules.

    Inserts get defaults (``now`` = receive time), the generated total and
    the rule checks; a valid insert whose key is already in the table, or
    was taken by an earlier insert, is rejected with ``key_exists``; valid
    inserts without a key get sequence keys above the largest key.  Updates
    are then applied per key in receive order; an update naming a value
    that breaks a rule, or whose total no longer fits, is rejected and the
    row keeps its earlier state; updates of unknown keys are ignored.  Returns ``(table_after, rejected)`` where
    ``rejected`` holds ``kind``, ``request_id``, ``order_id`` and
    ``reasons``.
    """
    checked = validate_constraints(compute_generated_column(
        apply_defaults(inserts, received_wallclock())))
    valid = checked.where("valid")
    explicit = valid.where(F.col(key).isNotNull())
    order = F.struct("received_at", "insert_id")
    first_claim = (explicit.groupBy(key).agg(F.min_by("insert_id", order).alias("_first"))
                   .join(table.select(key), key, "left_anti"))
    explicit = explicit.join(first_claim, key, "left")
    taken = explicit.where(F.col("_first").isNull() | (F.col("insert_id") != F.col("_first")))
    accepted_explicit = explicit.where(F.col("insert_id") == F.col("_first")).drop("_first")
    largest = (table.select(key).unionByName(accepted_explicit.select(key))
               .select((F.max(key) + 1).alias("_s")).scalar())
    keyed = assign_sequence_keys(valid.where(F.col(key).isNull()), ["received_at", "insert_id"],
                                 F.coalesce(largest, F.lit(1)))
    new_rows = accepted_explicit.unionByName(keyed).select(
        *[F.col(c).try_cast(t) if c in ("price", "total_amount") else F.col(c)
          for c, t in [(c, {"price": "decimal(10,2)", "total_amount": "decimal(12,2)"}.get(c))
                       for c in SOURCE_COLUMNS]])
    after_inserts = checkpointed(table.select(*SOURCE_COLUMNS).unionByName(new_rows))

    rejected_inserts = (checked.where(~F.col("valid")).select("insert_id", key, "reasons")
                        .unionByName(taken.select("insert_id", key,
                                                  F.array(F.lit("key_exists")).alias("reasons")))
                        .select(F.lit("insert").alias("kind"), F.col("insert_id").alias("request_id"),
                                key, "reasons"))

    checked_updates = updates.withColumn("reasons", update_reasons())
    local_ok = checked_updates.where(F.size("reasons") == 0).drop("reasons")
    # An update whose total would no longer fit is rejected, which changes what
    # later ones meet.  So orders with any such update are gone through in order.
    replayed = replay_updates(after_inserts, local_ok, key)
    suspects = checkpointed(replayed.where(
        F.col("_new_quantity").isNotNull() & F.col("_new_price").isNotNull() & F.col("_new_total").isNull())
        .select(key).distinct())
    overflowed = None
    if not suspects.isEmpty():
        overflowed = checkpointed(overflowing_updates(
            after_inserts.join(suspects, key, "left_semi"), local_ok.join(suspects, key, "left_semi"), key))
        replayed = replay_updates(after_inserts, local_ok.join(overflowed, "update_id", "left_anti"), key)
    final = apply_replayed(after_inserts, replayed, key)
    rejected_updates = checked_updates.where(F.size("reasons") > 0).select("update_id", key, "reasons").join(
        after_inserts.select(key), key, "left_semi").select("update_id", key, "reasons")
    if overflowed is not None:
        rejected_updates = rejected_updates.unionByName(
            overflowed.select("update_id", key, F.array(F.lit("total_overflow")).alias("reasons")))
    rejected_updates = rejected_updates.select(
        F.lit("update").alias("kind"), F.col("update_id").alias("request_id"), key, "reasons")
    return final, rejected_inserts.unionByName(rejected_updates)
