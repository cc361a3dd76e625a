"""Column transforms: each takes and returns Spark Columns (or a DataFrame for
the multi-column address clean-up) and stays inside Spark's code generation."""

from martforge.functions.address import (
    ADDRESS_RULES,
    ADDRESS_STEP_COLUMNS,
    standardize_address,
    standardize_address_column,
)
from martforge.functions.columns import (
    SURROGATE_KEY_NULL_MARKER,
    cents_to_dollars,
    discount_rate,
    format_dollars,
    money_text,
    surrogate_key,
)

__all__ = [
    "ADDRESS_RULES",
    "ADDRESS_STEP_COLUMNS",
    "SURROGATE_KEY_NULL_MARKER",
    "cents_to_dollars",
    "discount_rate",
    "format_dollars",
    "money_text",
    "standardize_address",
    "standardize_address_column",
    "surrogate_key",
]
