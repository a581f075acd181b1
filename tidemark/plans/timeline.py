"""Jobs that place the orders table in time: notes in their context and the daily backlog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.decode import type_messages
from tidemark.operators.timeline import daily_backlog, with_state_at
from tidemark.plans.decode import topic_records
from tidemark.plans.history import order_events
from tidemark.schemas import NOTE_ROW

NOTES_TOPIC = "retail.storefront.order_notes"
FIRST_DAY, LAST_DAY = date(2025, 1, 1), date(2026, 1, 8)


def written_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct version of every order note on the notes topic."""
    return type_messages(topic_records(spark, tables_dir, NOTES_TOPIC), NOTE_ROW).where("note_id IS NOT NULL").distinct()


def note_order_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order note beside the state of its order when the note was written."""
    return with_state_at(written_notes(spark, tables_dir), order_events(spark, tables_dir), ["user_id", "status", "total_amount"])


def daily_order_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders in each status at the end of each day from 2025-01-01 to 2026-01-08, and what they were worth."""
    return daily_backlog(order_events(spark, tables_dir), FIRST_DAY, LAST_DAY)


DAILY_ORDER_BACKLOG_SQL = f"""
WITH ev AS (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS img FROM change_envelopes
            WHERE source.db = 'storefront' AND source."table" = 'orders' AND op IN ('r', 'c', 'u', 'd')),
days AS (SELECT CAST(d AS DATE) AS day, epoch_ms(d + INTERVAL 1 DAY) AS day_end
         FROM generate_series(TIMESTAMP '{FIRST_DAY}', TIMESTAMP '{LAST_DAY}', INTERVAL 1 DAY) t(d)),
state AS (SELECT day, img.order_id AS id,
                 max(struct_pack(a := source.ts_ms, b := source.file, c := source.pos, d := source."row", e := ts_ms,
                                 f := op, g := img)) AS last
          FROM ev JOIN days ON source.ts_ms < day_end WHERE img.order_id IS NOT NULL GROUP BY ALL)
SELECT day, last.g.status AS status, count(*) AS orders, sum(last.g.total_amount) AS total_amount
FROM state WHERE last.f <> 'd' GROUP BY ALL
"""
