"""Streaming fraud detection on the transaction feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, floor, lit, log2, sequence
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from ledgerlake.functions.amounts import is_positive
from ledgerlake.functions.wall_clock import interval_literal, period_index
from ledgerlake.models.fraud import FraudModel
from ledgerlake.operators.blocks import join_in_blocks
from ledgerlake.schema import columns
from ledgerlake.sources.feed import Feed
from ledgerlake.staging import StagedResult, stage
from ledgerlake.streaming.runner import MicroBatch, StreamRunner
from ledgerlake.tables import Table

CASH_OUT_WINDOW = timedelta(hours=4)
# An account's transfers and cash-outs are joined in blocks of this size, at most 1M pairs at a time.
_LEGS_PER_BLOCK = 1_000
_BUCKET_KEYS = ["account_id", "period", "band"]

# A leg is a transfer into an account or a cash-out from it.
LEGS_SCHEMA = StructType(
    columns(
        record_no=LongType(),
        account_id=StringType(),
        event_ts=TimestampNTZType(),
        amount=DoubleType(),
        type=StringType(),
    )
)
ALERTS_SCHEMA = StructType(
    columns(
        transfer_record_no=LongType(),
        cash_out_record_no=LongType(),
        account_id=StringType(),
        transfer_ts=TimestampNTZType(),
        cash_out_ts=TimestampNTZType(),
        transfer_amount=DoubleType(),
        cash_out_amount=DoubleType(),
    )
)
SCORES_SCHEMA = StructType(
    columns(
        record_no=LongType(),
        step=IntegerType(),
        fraud=BooleanType(),
        score=DoubleType(),
    )
)


def detect_cash_outs(
    feed: Feed, legs_table: Table, alerts_table: Table, runner: StreamRunner
) -> StreamingQuery:
    """Alert when the recipient of a transfer cashes out 50-100% of it within four hours.

    The two records can arrive in either order with unbounded delay, so all legs are persisted in a
    table. Each batch is joined with itself and with the stored legs close to it in event time. A
    pair is detected in the batch where its second record arrives.
    """
    account_id_expr = "IF(type = 'TRANSFER', destination_id, origin_id) AS account_id"
    stream_df = (
        feed.records("record_no", "event_ts")
        .where(col("type").isin("TRANSFER", "CASH_OUT"))
        .selectExpr("record_no", account_id_expr, "event_ts", "amount", "type")
    )

    def process_batch(batch: MicroBatch) -> None:
        with stage(batch.rows.dropna().where(is_positive("amount"))) as new_legs:
            stored_df = _read_candidate_legs(legs_table, new_legs).withColumn(
                "is_new", lit(False)
            )
            legs_df = new_legs.rows.withColumn("is_new", lit(True)).unionByName(
                stored_df
            )
            # Write alerts first, so a replayed batch that reads its own legs adds no duplicates.
            with join_in_blocks(
                *_bucket_legs(legs_df), _BUCKET_KEYS, _LEGS_PER_BLOCK
            ) as candidates_df:
                batch.append(alerts_table, _build_alerts(candidates_df))
            batch.append(legs_table, new_legs.rows)

    return runner.start(stream_df, process_batch)


def _read_candidate_legs(legs_table: Table, new_legs: StagedResult) -> DataFrame:
    """Read stored legs close in time to the new legs, with an approximate filter on account."""
    if legs_table.is_empty():
        return legs_table.read()
    event_ts = col("event_ts")
    window_length = interval_literal(CASH_OUT_WINDOW)
    bounds_df = new_legs.rows.select(
        explode(array(event_ts - window_length, event_ts + window_length)).alias(
            "event_ts"
        )
    )
    return new_legs.screen(
        legs_table.read_near(bounds_df, ["event_ts"]), ["account_id"]
    )


def _bucket_legs(legs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split legs into transfers and cash-outs, and assign each to its candidate join buckets.

    Buckets are keyed by time period and log2 amount band. A transfer can only match within two
    periods and two bands, which avoids comparing all pairs of legs for a high-volume account.
    """

    def to_band(amount: Column) -> Column:
        return floor(log2(amount))

    def build_join_side(
        type_name: str, prefix: str, period: Column, amount_band: Column
    ) -> DataFrame:
        bucketed_df = legs_df.where(col("type") == type_name).withColumn(
            "period", period
        )
        return bucketed_df.withColumn("band", amount_band).selectExpr(
            "account_id",
            "period",
            "band",
            f"event_ts AS {prefix}_ts",
            *(
                f"{name} AS {prefix}_{name}"
                for name in ("record_no", "amount", "is_new")
            ),
        )

    period = period_index(col("event_ts"), CASH_OUT_WINDOW)
    amount = col("amount")
    transfers_df = build_join_side(
        "TRANSFER",
        "transfer",
        explode(array(period, period + 1)),
        explode(sequence(to_band(amount / 2), to_band(amount))),
    )
    return transfers_df, build_join_side(
        "CASH_OUT", "cash_out", period, to_band(amount)
    )


def _build_alerts(candidates_df: DataFrame) -> DataFrame:
    """Keep the candidate pairs that include a new leg and meet the time and amount conditions."""
    transfer_ts = col("transfer_ts")
    return (
        candidates_df.where("transfer_is_new OR cash_out_is_new")
        .where("cash_out_amount BETWEEN transfer_amount / 2 AND transfer_amount")
        .where(
            col("cash_out_ts").between(
                transfer_ts, transfer_ts + interval_literal(CASH_OUT_WINDOW)
            )
        )
        .select(ALERTS_SCHEMA.names)
    )


def score_feed(
    feed: Feed, model_path: str, scores_table: Table, runner: StreamRunner
) -> StreamingQuery:
    """Append a fraud score for each valid record, using the model saved at ``model_path``."""
    scored_df = FraudModel.load(scores_table.spark, model_path).score(
        feed.records("record_no")
    )
    return runner.start(
        scored_df[SCORES_SCHEMA.names],
        lambda batch: batch.append(scores_table, batch.rows),
    )
