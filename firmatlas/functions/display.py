"""Labels, links and map marker positions for displaying registry rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions.addresses import ADDRESS_COLUMNS
from firmatlas.functions.numbers import plain_decimals
from firmatlas.functions.points import is_located, normalized_precision_level
from firmatlas.functions.text import ColumnOrName, first_non_empty, join_non_empty
from firmatlas.settings import Level

# User-facing labels for precision levels and missing values.
PRECISION_LABELS = {
    Level.EXACT: "Exato",
    Level.SAME_ADDRESS: "Mesmo endereço",
    Level.POSTCODE: "Aproximado por CEP",
    Level.DISTRICT: "Aproximado por bairro",
    Level.CITY: "Centro da cidade",
    Level.TEMPORARY: "Localização aproximada",
    Level.LEGACY: "Geocodificado",
}
NO_PRECISION_LABEL = "Sem classificação"
NO_NAME_LABEL = "Empresa sem nome"
NO_ACTIVITY_CODE = "SEM_CNAE"
NO_ACTIVITY_LABEL = "Sem CNAE"

MAP_BASE_URL = "https://maps.example"

# Marker jitter radius, in degrees: a base offset, one of 13 rings, and extra spacing for up to 80 co-located markers.
SPREAD_APPROXIMATE = 0.0009
SPREAD_PRECISE = 0.00045
SPREAD_RINGS, SPREAD_PER_RING = 13, 0.00016
SPREAD_NEIGHBOURS = 80
SPREAD_PER_NEIGHBOUR = 0.000025


def title() -> Column:
    """Return the establishment's display name."""
    return first_non_empty("nome_fantasia", "razao_social", default=NO_NAME_LABEL)


def format_address() -> Column:
    """Format the stored address as a single line."""
    return join_non_empty(", ", *ADDRESS_COLUMNS)


def activity_code() -> Column:
    """Return the activity code used to group rows in charts."""
    return first_non_empty("cnae_principal", default=NO_ACTIVITY_CODE)


def activity_label() -> Column:
    """Return the activity description, falling back to the activity code and then a placeholder."""
    return first_non_empty(
        "descricao_cnae", "cnae_principal", default=NO_ACTIVITY_LABEL
    )


def precision_label() -> Column:
    """Return the display label for the row's precision level."""
    labels = F.create_map(
        *(F.lit(text) for pair in PRECISION_LABELS.items() for text in pair)
    )
    return F.coalesce(
        F.try_element_at(labels, normalized_precision_level()),
        F.lit(NO_PRECISION_LABEL),
    )


def format_coordinates() -> Column:
    """Format coordinates as 'latitude,longitude' using the shortest decimal representation."""
    return F.concat_ws(",", plain_decimals("latitude"), plain_decimals("longitude"))


def url_component(text: ColumnOrName) -> Column:
    """Percent-encode text for a URL path. ``url_encode`` uses form encoding, which differs for six characters."""
    encoded = F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))
    for safe_char in "!~'()":
        encoded = F.replace(encoded, F.lit(f"%{ord(safe_char):02X}"), F.lit(safe_char))
    return encoded


def map_link(base_url: str = MAP_BASE_URL) -> Column:
    """Build a map URL for the row's coordinates, falling back to an address search."""
    search_url = F.concat(F.lit(f"{base_url}/search/"), url_component(format_address()))
    return F.when(
        is_located(), F.concat(F.lit(f"{base_url}/?q="), format_coordinates())
    ).otherwise(search_url)


def text_hash(text: ColumnOrName) -> Column:
    """Return the absolute value of the signed 32-bit, base-31 polynomial hash of the text's UTF-16 code units."""
    code_units = F.regexp_extract_all(
        F.hex(F.encode(text, "UTF-16BE")), F.lit("...."), 0
    )
    return F.aggregate(
        code_units,
        F.lit(0).cast("bigint"),
        lambda acc, code_unit: (acc * 31 + F.conv(code_unit, 16, 10).cast("bigint"))
        % 2**32,
        lambda unsigned_hash: F.least(unsigned_hash, 2**32 - unsigned_hash),
    )


def marker_jitter_seed() -> Column:
    """Return a per-establishment seed so that marker jitter is deterministic."""
    return text_hash(
        first_non_empty("cnpj", "razao_social", default=format_coordinates())
    )


def marker_jitter_offset(
    seed: Column, is_approximate: Column, colocated_count: Column
) -> tuple[Column, Column]:
    """Return a marker's (north, east) offset in degrees. Only approximate or co-located markers are jittered."""
    jitter_radius = (
        F.when(is_approximate, SPREAD_APPROXIMATE).otherwise(SPREAD_PRECISE)
        + SPREAD_PER_RING * (seed % SPREAD_RINGS)
        + SPREAD_PER_NEIGHBOUR * F.least(colocated_count, F.lit(SPREAD_NEIGHBOURS))
    )
    distance = F.when(is_approximate | (colocated_count > 1), jitter_radius).otherwise(
        0.0
    )
    angle = F.radians(seed % 360)
    return distance * F.sin(angle), distance * F.cos(angle)
