"""Geocoder requests and the cache keys for their responses.

A request is a struct of ``REQUEST_FIELDS``: either a free-text query in ``q`` or a structured address.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.json_text import to_json_literal, parse_object_fields
from firmatlas.functions.text import (
    ColumnOrName,
    as_column,
    has_text,
    join_non_empty,
    squeeze,
    strip,
    strip_upper,
)

COUNTRY = "Brasil"

# Address components, in display order.
ADDRESS_COLUMNS = ("logradouro", "numero", "bairro", "cidade", "uf", "cep")

REQUEST_FIELDS = ("q", "street", "city", "state", "postalcode", "country")
_REQUEST_TYPE = f"struct<{', '.join(f'{name}: string' for name in REQUEST_FIELDS)}>"

# The two request key formats: upper-cased JSON with sorted field names.
_FREE_TEXT_KEY_TEMPLATE = '{"CONSULTA": {"Q": %s}, "PROVIDER": %s}'
_STREET_KEY_TEMPLATE = '{"CONSULTA": {"CITY": %s, "COUNTRY": %s, "POSTALCODE": %s, "STATE": %s, "STREET": %s}, "PROVIDER": %s}'


def build_address_key() -> Column:
    """Build the cache key for a row's full address. A whitespace-only component is kept as an empty field."""
    components = [F.when(has_text(name), strip(name)) for name in ADDRESS_COLUMNS]
    return strip_upper(F.concat_ws(", ", *components, F.lit(COUNTRY)))


def build_free_text_request(text: Column) -> Column:
    """Build a free-text request, leaving address parsing to the geocoder."""
    null_value = F.lit(None)
    return F.struct(text, *[null_value] * (len(REQUEST_FIELDS) - 1)).cast(_REQUEST_TYPE)


def build_structured_request(
    street: Column, city: Column, state: Column, postalcode: Column
) -> Column:
    """Build a request with a separate field for each address component."""
    return F.struct(F.lit(None), street, city, state, postalcode, F.lit(COUNTRY)).cast(
        _REQUEST_TYPE
    )


def request_text(request: ColumnOrName) -> Column:
    """Format a request as a single line, for geocoders that do not support structured queries."""
    request = as_column(request)
    return F.coalesce(
        request["q"],
        join_non_empty(", ", *(request[name] for name in REQUEST_FIELDS[1:])),
    )


def build_request_key(
    request: ColumnOrName, provider: str, is_normalized: bool = False
) -> Column:
    """Build the cache key for a request and provider. Set ``is_normalized`` if whitespace is already normalized."""
    request = as_column(request)

    def render_key(template: str, fields: Sequence[str]) -> Column:
        values = [
            *(to_json_literal(request[name]) for name in fields),
            F.lit(f'"{provider}"'),
        ]
        # Avoid format_string, which would re-parse the template for every row.
        prefix, *fragments = map(F.lit, template.split("%s"))
        return F.concat(
            prefix, *chain.from_iterable(zip(map(F.upper, values), fragments))
        )

    street_key = render_key(_STREET_KEY_TEMPLATE, sorted(REQUEST_FIELDS[1:]))
    free_text_key = render_key(_FREE_TEXT_KEY_TEMPLATE, ["q"])
    key = F.when(request["q"].isNull(), street_key).otherwise(free_text_key)
    return key if is_normalized else squeeze(key)


def parse_request_key(key: ColumnOrName) -> Column:
    """Parse a request key into lower-case ``consulta`` (request) and ``provider``; both are null for an address key.

    Keys are upper-cased JSON. Lower-casing makes their escapes and nulls valid again, and geocoders ignore case.
    """
    return parse_object_fields(
        F.lower(key), f"consulta {_REQUEST_TYPE}, provider string"
    )
