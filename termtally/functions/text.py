"""Text expressions: tokens, normalised text and time helpers.

A token is a maximal run of ASCII letters and digits, lowercased after it is
extracted.  Every other character separates tokens: ``don't`` gives ``don`` and
``t``, ``day_one`` gives ``day`` and ``one``, and an accented letter splits a
word.  Lowercasing comes last so that characters such as the Kelvin sign, which
lowercase to ASCII letters, still act as separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: one or more ASCII letters or digits.
TOKEN_PATTERN = "[A-Za-z0-9]+"
# Characters that are not part of any token.
SEPARATOR_PATTERN = "[^A-Za-z0-9]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_text(text: Column | str) -> Column:
    """The line's text, with null (an unreadable line) read as the empty string."""
    return F.coalesce(_col(text), F.lit(""))


def raw_token_array(text: Column | str) -> Column:
    """Tokens of a line in their original case, in order; null text gives []."""
    return F.regexp_extract_all(line_text(text), F.lit(TOKEN_PATTERN), 0)


def token_array(text: Column | str) -> Column:
    """Lowercased tokens of a line, in order; null text gives []."""
    return F.transform(raw_token_array(text), lambda t: F.lower(t))


def token_count(text: Column | str) -> Column:
    """Number of tokens in a line."""
    return F.size(raw_token_array(text))


def normalized_text(text: Column | str) -> Column:
    """Each character outside ``[A-Za-z0-9]`` becomes one space, then lowercase.

    Runs of spaces are kept and nothing is trimmed, so the output has as many
    code points as the input; null text becomes ''.
    """
    return F.lower(F.regexp_replace(line_text(text), SEPARATOR_PATTERN, " "))


def starts_with(term: Column | str, prefix: str) -> Column:
    """Whether a token starts with a literal prefix (the empty prefix matches all)."""
    if prefix == "":
        return F.lit(True)
    return _col(term).startswith(prefix)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
