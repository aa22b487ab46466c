"""Column expressions built from Spark built-ins (no Python UDFs)."""

from ledgerflow.functions.columns import (
    COINBASE_PREV_TXID,
    INT_MAX,
    INT_MIN,
    MAX_EPOCH_S,
    MIN_EPOCH_S,
    btc_to_satoshi,
    is_coinbase_input,
    join_fields,
    local_wall_clock,
    month_label,
    normalise_address,
    split_fields,
    strict_integer,
    strip_trailing_cr,
    utc_day,
    utc_month,
    utc_timestamp,
    valid_epoch,
)

__all__ = [
    "COINBASE_PREV_TXID",
    "INT_MAX",
    "INT_MIN",
    "MAX_EPOCH_S",
    "MIN_EPOCH_S",
    "btc_to_satoshi",
    "is_coinbase_input",
    "join_fields",
    "local_wall_clock",
    "month_label",
    "normalise_address",
    "split_fields",
    "strict_integer",
    "strip_trailing_cr",
    "utc_day",
    "utc_month",
    "utc_timestamp",
    "valid_epoch",
]
