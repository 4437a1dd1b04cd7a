"""Number and date parsing and formatting. Unparseable input returns null, regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.text import ColumnOrName, as_column, strip

_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def parse_decimal(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation. Unlike a plain cast, this rejects 'NaN' and '1d'."""
    number = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < math.inf, number)


def typed_coordinate(text: ColumnOrName) -> Column:
    """Parse a user-entered coordinate, allowing surrounding whitespace and a decimal comma."""
    return parse_decimal(F.translate(strip(text), ",", "."))


def plain_decimals(number: ColumnOrName) -> Column:
    """Format a number as the shortest decimal string that round-trips: '-23' and '0.00005', not '-23.0' and '5.0E-5'.

    Intended for coordinates and distances; magnitudes of ten million or more remain in scientific notation.
    """
    text = (as_column(number) + 0.0).cast("string")
    expanded = F.concat(
        F.when(text.startswith("-"), "-0.").otherwise("0."),
        F.repeat(F.lit("0"), F.substring_index(text, "E-", -1).try_cast("int") - 1),
        F.regexp_replace(text, r"0?E-.*|[-.]", ""),
    )
    return F.when(text.contains("E-"), expanded).otherwise(
        F.regexp_replace(text, r"\.0$", "")
    )


def compact_date(text: Column) -> Column:
    """Parse a YYYYMMDD string, returning null unless it is a valid calendar date."""
    iso_date = F.regexp_replace(text, "(....)(..)(..)", "$1-$2-$3")
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def block_number(position: ColumnOrName, size: int) -> Column:
    """Return the 1-based block number (e.g. page or batch) of a 1-based position, with ``size`` positions per block."""
    if size < 1:
        raise ValueError(f"size must be at least 1, not {size}")
    return F.call_function("div", as_column(position) - 1, F.lit(size)) + 1
