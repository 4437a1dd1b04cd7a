"""Strict JSON parsing, one nesting level at a time.

``from_json`` accepts single quotes, ignores trailing content and discards a whole array if one element has the wrong
type. These helpers return null unless the entire input is valid, and return elements as separate JSON strings, so an
element of an unexpected type does not affect the others.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.text import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_strict_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse the text as ``data_type``. Return null unless it is exactly one valid JSON value of that type."""
    # Append a null sentinel, which the parser only reaches if the value has no trailing content.
    wrapped = F.concat(F.lit('{"pair":['), text, F.lit(",null]}"))
    parsed = F.from_json(
        wrapped, f"pair array<{data_type}>, broken string", _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(result: Column) -> Column:
        pair = result["pair"]
        return F.when(
            result["broken"].isNull() & (F.size(pair) == 2) & F.get(pair, 1).isNull(),
            F.get(pair, 0),
        )

    # Input that closes the wrapper array early must add a second key to remain valid JSON, so require exactly one key.
    return F.when(
        F.size(F.json_object_keys(wrapped)) == 1,
        F.transform(F.array(parsed), unwrap_if_valid)[0],
    )


def array_items(text: ColumnOrName) -> Column:
    """Return the elements of a JSON array as JSON strings, or null if the text is not a valid array."""
    # Only variants distinguish an object from a string containing one, but they reject objects with duplicate keys.
    variant_items = F.transform(
        parse_strict_json(text, "array<variant>"), lambda item: F.to_json(item)
    )
    return F.coalesce(variant_items, parse_strict_json(text, "array<string>"))


def parse_object_members(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map of keys to JSON strings, preserving order and duplicate keys."""
    variant_members = F.transform_values(
        parse_strict_json(text, "map<string,variant>"),
        lambda _, value: F.to_json(value),
    )
    return F.coalesce(variant_members, parse_strict_json(text, "map<string,string>"))


def parse_object_fields(text: ColumnOrName, schema: str) -> Column:
    """Parse the ``schema`` fields of a JSON object. Missing fields and type-mismatched numbers or objects are null."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def to_json_literal(text: Column) -> Column:
    """Serialize the text as a JSON string literal, or 'null'. Only text that needs escaping uses ``to_json``."""
    quoted = F.concat(F.lit('"'), text, F.lit('"'))
    return F.when(~text.rlike(r'["\\\x00-\x1f]'), quoted).otherwise(
        F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    )
