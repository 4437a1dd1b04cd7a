"""Shared SQL fragments for the DuckDB queries in the ``*_sql`` modules.

Constants are deliberately duplicated from the Spark code, so a mistake on either side shows up as a result mismatch.
"""

TEXT_COLUMN_NAMES = (
    "cnpj",
    "razao_social",
    "nome_fantasia",
    "cnae_principal",
    "descricao_cnae",
    "cidade",
    "uf",
    "bairro",
    "logradouro",
    "numero",
    "cep",
    "telefone",
    "email",
)
TEXT_COLUMNS_SQL = ", ".join(TEXT_COLUMN_NAMES)
GEOCODING_COLUMNS_SQL = "latitude, longitude, geocoding_nivel, geocoding_origem"

TARGET_CITIES_SQL = "['MARINGA', 'SARANDI', 'PAICANDU', 'MARIALVA', 'MANDAGUARI']"
HAS_COORDINATES = "(latitude IS NOT NULL AND longitude IS NOT NULL)"
IS_APPROXIMATE = "(lower(coalesce(geocoding_nivel, '')) IN ('cep', 'bairro', 'cidade', 'temporario'))"
IS_PRECISE = f"({HAS_COORDINATES} AND NOT {IS_APPROXIMATE})"
IN_TARGET_CITY = f"coalesce(list_contains({TARGET_CITIES_SQL}, cidade), false)"
IS_PENDING = f"({IN_TARGET_CITY} AND NOT {HAS_COORDINATES})"
IN_REGION = (
    "(latitude BETWEEN -23.65 AND -23.15 AND longitude BETWEEN -52.25 AND -51.65)"
)
IS_LATEST_SNAPSHOT = "snapshot = (SELECT max(snapshot) FROM establishments)"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def expand_template(template: str, names: tuple[str, ...] = TEXT_COLUMN_NAMES) -> str:
    """Substitute each name for '#' in the template and join the results with commas."""
    return ", ".join(template.replace("#", name) for name in names)


def filled(expr: str) -> str:
    """Return a SQL predicate that checks that the expression is neither null nor empty."""
    return f"(coalesce({expr}, '') <> '')"


def strip(expr: str) -> str:
    """Return SQL that removes leading and trailing whitespace."""
    return f"regexp_replace(coalesce({expr}, ''), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def digits(expr: str) -> str:
    """Return SQL that removes all non-digit characters."""
    return f"regexp_replace(coalesce({expr}, ''), '[^0-9]', '', 'g')"


def upper_trim(expr: str) -> str:
    """Return SQL that trims leading and trailing ASCII spaces and converts to uppercase."""
    return f"upper(trim(coalesce({expr}, ''), ' '))"


def normalize_whitespace(expr: str) -> str:
    """Return SQL that strips and uppercases a string and collapses repeated whitespace to a single space."""
    return f"regexp_replace(upper({strip(expr)}), '{_WHITESPACE_PATTERN}+', ' ', 'g')"


def fold_case_and_accents(expr: str) -> str:
    """Return SQL that removes accents and surrounding whitespace and converts to uppercase."""
    return f"upper({strip(f'strip_accents({expr})')})"


def zero_pad_digits(expr: str, width: int) -> str:
    """Return SQL that extracts the digits and left-pads them with zeros to ``width``."""
    return f"(repeat('0', {width} - length({digits(expr)})) || {digits(expr)})"


def parse_decimal(expr: str) -> str:
    """Return SQL that parses a string as a finite decimal number, or yields null if it is invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_coordinate(expr: str) -> str:
    """Return SQL that parses a coordinate string with a decimal point or comma, or yields null if it is invalid."""
    return parse_decimal(f"replace({strip(expr)}, ',', '.')")


CNPJ = f"({zero_pad_digits('cnpj_basico', 8)} || {zero_pad_digits('cnpj_ordem', 4)} || {zero_pad_digits('cnpj_dv', 2)})"
IS_ACTIVE = f"({strip('situacao_cadastral')} = '02')"
PHONE = f"""CASE WHEN {digits('ddd1')} = '' OR {digits('telefone1')} = '' THEN ''
    ELSE '(' || {digits('ddd1')} || ') ' || {digits('telefone1')} END"""


def with_distance_sql(
    source_sql: str,
    point: str = "latitude, longitude",
    other: str = "centre_latitude, centre_longitude",
) -> str:
    """Return a query that adds ``metres``, the distance between two points, using eight unrolled Vincenty iterations."""
    (lat1, lon1), (lat2, lon2) = point.split(","), other.split(",")
    query = f"""
        SELECT source AS kept, 1 / 298.257223563 AS f, radians({lon2} - {lon1}) AS apart, apart AS turn,
            atan((1 - f) * tan(radians({lat1}))) AS u1, atan((1 - f) * tan(radians({lat2}))) AS u2
        FROM ({source_sql}) AS source"""
    for _ in range(8):
        query = f"""
            SELECT kept, f, apart, u1, u2, s, a2, m, apart + (1 - c) * f * a
                * (s + c * sin(s) * (m + c * cos(s) * (2 * m * m - 1))) AS turn
            FROM (SELECT *, 1 - a * a AS a2, f / 16 * a2 * (4 + f * (4 - 3 * a2)) AS c,
                    if(a2 = 0, 0, cos(s) - 2 * sin(u1) * sin(u2) / a2) AS m
                FROM (SELECT *, if(s = 0, 0, cos(u1) * cos(u2) * sin(turn) / sin(s)) AS a
                    FROM (SELECT kept, f, apart, u1, u2, turn, atan2(
                            sqrt((cos(u2) * sin(turn)) ** 2 + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(turn)) ** 2),
                            sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(turn)) AS s
                        FROM ({query} OFFSET 0))))"""
    return f"""
        SELECT kept.*, 6378137 * (1 - f) * (1 + k * k / 4) / (1 - k) * (s - b * sin(s) * (m + b / 4
            * (cos(s) * (2 * m * m - 1) - b / 6 * m * (4 * sin(s) ** 2 - 3) * (4 * m * m - 3)))) AS metres
        FROM (SELECT *, sqrt(1 + a2 * (1 / (1 - f) ** 2 - 1)) AS w, (w - 1) / (w + 1) AS k, k * (1 - 3 * k * k / 8) AS b
            FROM ({query} OFFSET 0)) OFFSET 0"""
