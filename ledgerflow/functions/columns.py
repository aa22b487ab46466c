"""Scalar column functions for parsing exported text and labelling time.

All of them are compositions of Spark built-ins, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# prev_txid of a coinbase input: 64 zeros.
COINBASE_PREV_TXID = "0" * 64

# Unix seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC: the years a
# transaction time may fall in.
MIN_EPOCH_S = -62135596800
MAX_EPOCH_S = 253402300799

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

SATOSHI_PER_BTC = 100_000_000

# Optional sign and digits, white space around them allowed.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# Plain or exponent decimal notation, white space around it allowed.
_DECIMAL_TEXT = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"



def _epoch_ntz() -> Column:
    # A zone-free literal: a Python datetime would be read in the session zone.
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str) -> Column:
    """A comma-separated line as its fields: split at every comma, no quoting or trimming."""
    return F.split(_col(c), ",", -1)


def strict_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Text to an integer: an optional sign and base-10 digits, spaces around ignored.

    Anything else (fractions, underscores, exponents, empty text, overflow)
    gives NULL, so a bad value never fails the job.
    """
    digits = F.regexp_extract(_col(c), _INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast(type_name))


def btc_to_satoshi(c: Column | str) -> Column:
    """BTC as decimal text (plain or exponent form) to exact integer satoshis.

    The amount is rounded once, half up, whatever its number of decimals, and
    no floating-point rounding can change it.  Text that is not a number, or an
    amount beyond the bigint range, gives NULL.
    """
    number = F.regexp_extract(_col(c), _DECIMAL_TEXT, 1)
    # Up to 18 characters without an exponent fit the decimal type exactly; other text is shifted digit by digit.
    fits = (F.length(number) <= 18) & ~F.lower(number).contains("e")
    scaled = number.try_cast("decimal(29,18)") * F.lit(SATOSHI_PER_BTC).cast("decimal(9,0)")
    return F.when(number == "", None).when(fits, F.round(scaled, 0).try_cast("bigint")).otherwise(
        _shifted_to_satoshi(number)
    )


def _shifted_to_satoshi(number: Column) -> Column:
    """Decimal text times 10^8 by moving its decimal point; the first digit cut off decides the rounding."""
    parts = F.split(F.lower(number), "e")
    mantissa = F.regexp_replace(parts[0], "^[+-]", "")
    exponent_text = F.coalesce(F.get(parts, F.lit(1)), F.lit("0"))
    # An exponent beyond the int range makes the amount 0 or too large, as one of this size does.
    huge = F.when(exponent_text.startswith("-"), -1_000_000_000).otherwise(1_000_000_000)
    exponent = F.coalesce(exponent_text.try_cast("int"), huge).cast("bigint")
    whole_digits = F.length(F.substring_index(mantissa, ".", 1))
    digits = F.regexp_replace(mantissa, r"\.", "")
    significant = F.ltrim(digits, F.lit("0"))
    # Significant digits left of the decimal point once the amount is in satoshis.
    point = whole_digits + exponent + 8 - (F.length(digits) - F.length(significant))
    kept = F.least(F.greatest(point, F.lit(0)), F.lit(19)).cast("int")
    units = F.when(kept > 0, F.rpad(significant, kept, "0")).otherwise("0").cast("decimal(20,0)")
    up = F.when(point >= 0, F.substring(significant, kept + 1, F.lit(1)) >= "5").otherwise(False)
    magnitude = units + up.cast("int").cast("decimal(1,0)")
    signed = F.when(number.startswith("-"), -magnitude).otherwise(magnitude)
    return F.when(significant == "", 0).when(point <= 19, signed.try_cast("bigint"))


def valid_epoch(time_s: Column | str) -> Column:
    """True when Unix seconds fall in the years 1 to 9999."""
    return _col(time_s).between(MIN_EPOCH_S, MAX_EPOCH_S)


def local_wall_clock(time_s: Column | str, tz: str = "UTC") -> Column:
    """Unix seconds to the wall-clock time in zone `tz`, as TIMESTAMP_NTZ.

    The result does not depend on the session time zone.
    """
    utc = F.timestamp_add("SECOND", _col(time_s), _epoch_ntz())
    if tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def month_label(time_s: Column | str, tz: str = "UTC", style: str = "iso") -> Column:
    """Calendar month of Unix seconds in zone `tz`.

    style "iso" gives '2009-01'; style "named" gives '2009 Jan' (English
    month abbreviations whatever the locale).
    """
    pattern = {"iso": "yyyy-MM", "named": "yyyy MMM"}[style]
    return F.date_format(local_wall_clock(time_s, tz), pattern)


def utc_day(time_s: Column | str) -> Column:
    """UTC calendar date of Unix seconds."""
    return F.date_from_unix_date(F.floor(_col(time_s) / 86400).cast("int"))


def utc_month(time_s: Column | str) -> Column:
    """'yyyy-MM' of Unix seconds in UTC."""
    return month_label(time_s, "UTC", "iso")


def utc_timestamp(time_s: Column | str) -> Column:
    """Unix seconds as a TIMESTAMP instant."""
    return F.timestamp_seconds(_col(time_s))


def strip_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def join_fields(*cols: Column | str) -> Column:
    """Fields joined by commas, NULL written as empty text."""
    return F.concat_ws(",", *[F.coalesce(_col(c), F.lit("")) for c in cols])


def is_coinbase_input(prev_txid: Column | str = "prev_txid") -> Column:
    return _col(prev_txid) == F.lit(COINBASE_PREV_TXID)


def normalise_address(c: Column | str) -> Column:
    """Trim surrounding white space and add the braces an address lacks."""
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    opened = F.when(trimmed.startswith("{"), trimmed).otherwise(F.concat(F.lit("{"), trimmed))
    return F.when(opened.endswith("}"), opened).otherwise(F.concat(opened, F.lit("}")))
