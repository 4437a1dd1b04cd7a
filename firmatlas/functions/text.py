"""Text cleaning helpers. "Empty" means null or ''; the cleaning functions return '' for null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.accents import without_accents

ColumnOrName = Column | str

# The characters with Unicode's White_Space property.
WHITESPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with ''."""
    return F.coalesce(text, F.lit(""))


def or_null(text: ColumnOrName) -> Column:
    """Replace '' with null."""
    return F.nullif(text, F.lit(""))


def has_text(text: ColumnOrName) -> Column:
    """Check whether the text is non-empty; whitespace counts as text. Never null, and supports Parquet pushdown."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and no-break spaces."""
    return F.btrim(or_empty(text), F.lit(WHITESPACE))


def strip_upper(text: ColumnOrName) -> Column:
    """Trim Unicode whitespace and convert to upper case."""
    return F.upper(strip(text))


def trim_upper(text: ColumnOrName) -> Column:
    """Trim ASCII spaces only and convert to upper case. Used to normalize stored addresses for comparison."""
    return F.upper(F.trim(or_empty(text)))


def digits(text: ColumnOrName) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(or_empty(text), "[^0-9]+", "")


def squeeze(text: ColumnOrName) -> Column:
    """Trim, convert to upper case and collapse consecutive whitespace into a single space."""
    return F.regexp_replace(strip_upper(text), r"(?U)\s+", " ")


def fold(text: ColumnOrName) -> Column:
    """Decompose (NFD) and remove combining accents (U+0300 to U+036F), then trim and convert to upper case."""
    text = as_column(text)
    return strip_upper(
        F.when(F.octet_length(text) == F.length(text), text).otherwise(
            without_accents(text)
        )
    )


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad with zeros. Unlike ``lpad``, this never truncates longer values."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def first_non_empty(*texts: ColumnOrName, default: str | Column) -> Column:
    """Return the first non-empty value, or ``default`` if all are empty."""
    return F.coalesce(*map(or_null, texts), F.lit(default))


def join_non_empty(separator: str, *texts: ColumnOrName) -> Column:
    """Concatenate the non-empty values with ``separator``."""
    return F.concat_ws(separator, F.array_remove(F.array(*texts), ""))


def truncate_with_ellipsis(text: ColumnOrName, width: int) -> Column:
    """Truncate text longer than ``width`` to that many characters and append '...'."""
    truncated = F.concat(F.substring(text, 1, width), F.lit("..."))
    return F.when(F.length(text) > width, truncated).otherwise(as_column(text))
