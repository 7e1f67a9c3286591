"""The ten transaction fields and the schemas built from them."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A typed column and its header name in text sources."""

    name: str
    header: str
    data_type: DataType

    @property
    def raw_name(self) -> str:
        """The lowercase header name, as used in the feed."""
        return self.header.lower()


# Transaction fields in table column order, with their CSV header names.
FIELDS = (
    Field("step", "step", IntegerType()),
    Field("type", "type", StringType()),
    Field("amount", "amount", DoubleType()),
    Field("origin_id", "nameOrig", StringType()),
    Field("origin_old_balance", "oldbalanceOrg", DoubleType()),
    Field("origin_new_balance", "newbalanceOrig", DoubleType()),
    Field("destination_id", "nameDest", StringType()),
    Field("destination_old_balance", "oldbalanceDest", DoubleType()),
    Field("destination_new_balance", "newbalanceDest", DoubleType()),
    Field("fraud", "isFraud", BooleanType()),
)
FIELD_NAMES = tuple(field.name for field in FIELDS)
TRANSACTION_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")

# Transactions have no ID. This is the closest natural key, but it is nullable and not unique.
MERGE_KEY = ("step", "origin_id", "destination_id")
NON_KEY_FIELDS = tuple(name for name in FIELD_NAMES if name not in MERGE_KEY)
CORRECTED_FIELDS = ("amount", "fraud")


def columns(**data_types: DataType) -> list[StructField]:
    """Build nullable fields from ``name=type`` pairs, for composing schemas."""
    return [StructField(name, data_type) for name, data_type in data_types.items()]


RECORD_SCHEMA = StructType(
    [StructField(field.name, field.data_type) for field in FIELDS]
)
TRANSACTIONS_SCHEMA = StructType(
    [*columns(created_ts=TimestampNTZType()), *RECORD_SCHEMA]
)
