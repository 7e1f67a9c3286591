"""Parsing of loosely typed JSON messages with at-least-once delivery."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ledgerlake.functions import json_values as json
from ledgerlake.operators.shape import SchemaCaster, with_column_evaluated_once
from ledgerlake.schema import FIELD_NAMES, FIELDS
from ledgerlake.sources.shaped import LOADED, ParsedInputs

# Messages use the table's column names rather than the CSV header names.
_MESSAGE_FIELDS = [replace(field, header=field.name) for field in FIELDS]


def parse_distinct_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages and parse each payload into ``value`` (null if missing or invalid)."""
    return with_column_evaluated_once(
        _deduplicate_messages(messages_df), "value", json.parse(col("payload"))
    )


def describe_payloads(messages_df: DataFrame) -> DataFrame:
    """Classify each message's payload and extract the extra fields from JSON objects."""
    value = col("value")
    kind = (
        when(col("payload").isNull(), "missing")
        .when(value.isNull(), "invalid")
        .otherwise(json.kind(value))
    )
    extras = json.extract_members(value, ["device", "memo", "tags"])
    return with_column_evaluated_once(
        parse_distinct_messages(messages_df), "extras", extras
    ).select(
        "message_id",
        kind.alias("kind"),
        json.count_members(value).alias("n_fields"),
        json.string(json.extract_members(col("extras.device"), ["os"])["os"]).alias(
            "device_os"
        ),
        json.string(col("extras.memo")).alias("memo"),
        json.extract_strings(col("extras.tags")).alias("tags"),
    )


def shape(messages_df: DataFrame) -> ParsedInputs:
    """Deduplicate, parse and cast messages, keeping ``message_id`` and ``sent_ts``.

    A message is rejected as 'not_object' if its payload is not a valid JSON object, or as
    'bad_value' if a field fails to cast. Missing fields are null and unknown fields are ignored.
    """
    raw_fields = json.parse_record(
        col("payload"), {field.name: field.data_type for field in FIELDS}
    )
    raw_df = with_column_evaluated_once(
        _deduplicate_messages(messages_df), "texts", raw_fields
    ).select("*", "texts.*")
    typed_df = SchemaCaster(raw_df, _MESSAGE_FIELDS).all(
        "message_id", "sent_ts", "payload", "texts"
    )
    outcome = (
        when(col("texts").isNull(), "not_object")
        .when(col("is_bad"), "bad_value")
        .otherwise(LOADED)
    )
    parsed_df = typed_df.select(
        "message_id",
        "sent_ts",
        outcome.alias("outcome"),
        when(outcome != LOADED, col("payload")).alias("content"),
        "bad_fields",
        *FIELD_NAMES,
    )
    return ParsedInputs(
        parsed_df, "messages", id_column="message_id", time_column="sent_ts"
    )


def _deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    return messages_df.select("message_id", "sent_ts", "payload").distinct()
