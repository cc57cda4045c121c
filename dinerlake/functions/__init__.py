"""Reusable column expressions: parsing, hashing, labels and UTC time parts."""

from dinerlake.functions.columns import (
    DELAYED,
    ON_TIME,
    apply_decline,
    epoch_to_timestamp,
    hash_email,
    is_plain_decimal,
    name_piece,
    order_punctuality,
    phone_dashes,
    plain_decimal,
    plain_seconds_to_timestamp,
    postal_code,
    seconds_to_timestamp,
    utc_day,
    utc_hour,
    utc_local_time,
    valid_score,
    zero_failed_amount,
)

__all__ = [
    "DELAYED",
    "ON_TIME",
    "apply_decline",
    "epoch_to_timestamp",
    "hash_email",
    "is_plain_decimal",
    "name_piece",
    "order_punctuality",
    "phone_dashes",
    "plain_decimal",
    "plain_seconds_to_timestamp",
    "postal_code",
    "seconds_to_timestamp",
    "utc_day",
    "utc_hour",
    "utc_local_time",
    "valid_score",
    "zero_failed_amount",
]
