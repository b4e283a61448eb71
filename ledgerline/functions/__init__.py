"""Column -> Column functions: number, text and date rules used by the cleaning layer."""

from ledgerline.functions.dates import month_bucket, month_label, to_timestamp_or_null
from ledgerline.functions.numeric import (
    PLAIN_DECIMAL_PATTERN,
    is_plain_decimal,
    rounded_amount,
    to_double_strict,
    to_numeric_or_null,
)
from ledgerline.functions.text import (
    blank_to_null,
    capitalize,
    is_blank,
    name_key,
    state_key,
    upper_case,
)

__all__ = [
    "PLAIN_DECIMAL_PATTERN",
    "blank_to_null",
    "capitalize",
    "is_blank",
    "is_plain_decimal",
    "month_bucket",
    "month_label",
    "name_key",
    "rounded_amount",
    "state_key",
    "to_double_strict",
    "to_numeric_or_null",
    "to_timestamp_or_null",
    "upper_case",
]
