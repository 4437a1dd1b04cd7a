"""Default region settings and the enum values used in the stored table."""

from dataclasses import dataclass
from enum import StrEnum

# Target cities, in geocoding priority order, and their state.
TARGET_CITIES = ("MARINGA", "SARANDI", "PAICANDU", "MARIALVA", "MANDAGUARI")
TARGET_STATE = "PR"

# Registration status code of an active establishment.
ACTIVE_STATUS = "02"

# Delay between requests, to respect the rate limit of a free geocoding service.
SECONDS_PER_CALL = 1.1


@dataclass(frozen=True)
class BoundingBox:
    """A bounding box in degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float


# Bounding box of the target cities, and the centre of the largest one as (latitude, longitude).
REGION_BOX = BoundingBox(south=-23.65, north=-23.15, west=-52.25, east=-51.65)
REGION_CENTRE = (-23.4205, -51.9331)


@dataclass(frozen=True)
class Selection:
    """Criteria for including establishments in a build. ``None`` disables the state or city filter."""

    state: str | None = TARGET_STATE
    cities: tuple[str, ...] | None = TARGET_CITIES
    status: str = ACTIVE_STATUS


REGIONAL_FILTER = Selection()
NATIONAL_FILTER = Selection(state=None, cities=None)


class Level(StrEnum):
    """Precision level of a row's coordinates, as stored in ``geocoding_nivel``."""

    EXACT = "exato"
    SAME_ADDRESS = "mesmo_endereco"
    POSTCODE = "cep"
    DISTRICT = "bairro"
    CITY = "cidade"
    TEMPORARY = "temporario"
    LEGACY = "legado"


APPROXIMATE_LEVELS = (Level.POSTCODE, Level.DISTRICT, Level.CITY, Level.TEMPORARY)


class GeocodingOrigin(StrEnum):
    """Source of a row's coordinates, as stored in ``geocoding_origem``. Exact matches store the provider instead."""

    TABLE = "banco"
    EARLIER = "anterior"
    POSTCODE_LOOKUP = "nominatim_cep"
    VIEW_LOOKUP = "nominatim_frontend"


class Provider(StrEnum):
    """Supported geocoding providers."""

    NOMINATIM = "nominatim"
    GOOGLE = "google"


class ReplyFormat(StrEnum):
    """Structure of a geocoder reply and the rule for selecting a result from it."""

    FIRST = "first"
    """An array of results; the first is used regardless of its location."""
    LIST = "list"
    """An array of results; the first inside the region is used."""
    STATUS = "status"
    """An object with a status and results; the first result inside the region is used."""
