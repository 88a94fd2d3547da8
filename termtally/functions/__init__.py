"""Column expressions shared by the operators."""

from termtally.functions.text import (
    TOKEN_PATTERN,
    normalized_text,
    token_array,
    raw_token_array,
    starts_with,
    utc_date,
)

__all__ = [
    "TOKEN_PATTERN",
    "normalized_text",
    "token_array",
    "raw_token_array",
    "starts_with",
    "utc_date",
]
