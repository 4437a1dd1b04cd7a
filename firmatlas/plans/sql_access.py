"""SQL table functions for radius search and CNPJ lookup in the warehouse."""

import re

from pyspark.sql import DataFrame

from firmatlas.functions import geodesy
from firmatlas.operators.lists import CNPJ_DIGITS
from firmatlas.operators.ranking import NUM_SALTS
from firmatlas.operators.search import DEFAULT_LIMIT, RESULT_COLUMNS, HUNDREDTHS_KM
from firmatlas.sources.schemas import POINT_COLUMNS, TEXT_COLUMNS
from firmatlas.sources.warehouse import Warehouse

FUNCTION_NAME = "radius_search"


def register_radius_search(warehouse: Warehouse, name: str = FUNCTION_NAME) -> None:
    """Register the radius search as a SQL table function in this session, replacing any function of the same name.

        SELECT * FROM radius_search(-23.42, -51.93, 2, activity => '47')

    The arguments are ``centre_latitude``, ``centre_longitude``, ``radius_km``, ``max_rows`` (default 1000; null for no
    limit) and ``activity``, an activity code prefix that may use the LIKE wildcards '%' and '_' (null for no filter).
    With ``in_descriptions``, the activity may also match anywhere in the description, and '' also matches rows without
    one. The function returns the nearest rows by ``distancia_km`` and id, or no rows if the centre or radius is null.

    The body is plain SQL that the optimizer inlines into the calling statement, so constant arguments become a bounding
    box filter that is pushed down to the table scan. Calls see every version published by this session; versions
    published by other sessions become visible once the function is registered again.
    """
    radius_m = "(radius_km * 1000)"
    centre = ("centre_latitude", "centre_longitude")
    lat_delta, lon_delta = geodesy.radius_to_degrees_sql(centre[0], radius_m)
    like_pattern = r"replace(activity, r'\', r'\\') || '%'"
    warehouse.spark.sql(rf"""
        CREATE OR REPLACE TEMPORARY FUNCTION {_validate_function_name(name)}(
            centre_latitude DOUBLE, centre_longitude DOUBLE, radius_km DOUBLE,
            max_rows INT DEFAULT {DEFAULT_LIMIT}, activity STRING DEFAULT NULL, in_descriptions BOOLEAN DEFAULT false)
        RETURNS TABLE
        COMMENT 'The establishments nearest to a point, within a radius on the WGS84 ellipsoid'
        RETURN WITH boxed AS (
            SELECT *, {geodesy.distance_sql(*POINT_COLUMNS, *centre, exact_up_to_m=radius_m)} AS distance_m
            FROM {warehouse.registry.as_view()}
            WHERE latitude >= centre_latitude - {lat_delta} AND latitude <= centre_latitude + {lat_delta}
                AND ({lon_delta} + abs(centre_longitude) >= 180
                    OR longitude >= centre_longitude - {lon_delta} AND longitude <= centre_longitude + {lon_delta})
                AND (activity IS NULL OR cnae_principal ILIKE {like_pattern}
                    OR in_descriptions AND (activity = '' OR descricao_cnae ILIKE '%' || {like_pattern}))
        ), inside AS (
            SELECT *, {HUNDREDTHS_KM} / 100 AS distancia_km FROM boxed WHERE distance_m <= {radius_m}
        ), in_lanes AS (
            -- LIMIT takes no argument, so rows are ranked: first in lanes, which bounds what the last ranking sees.
            SELECT *, row_number() OVER (PARTITION BY pmod(xxhash64(id), {NUM_SALTS}) ORDER BY distancia_km, id) AS lane_pos
            FROM inside
        ), ranked AS (
            SELECT *, row_number() OVER (ORDER BY distancia_km, id) AS row_pos
            FROM in_lanes WHERE max_rows IS NULL OR lane_pos <= max_rows
        )
        SELECT id, {", ".join(TEXT_COLUMNS + POINT_COLUMNS)}, distancia_km
        FROM ranked WHERE max_rows IS NULL OR row_pos <= max_rows""")


def register_establishment_lookup(
    warehouse: Warehouse, name: str = "establishment"
) -> None:
    """Register a SQL table function that looks up rows by CNPJ, with or without punctuation and leading zeros.

        SELECT razao_social, email FROM establishment('00.000.001/0001-91')

    The CNPJ is pushed down to the scan as a constant, so Bloom filters skip non-matching row groups in either table
    layout. Input with no digits, or too many, returns no rows.
    """
    cnpj_digits_sql = "regexp_replace(typed, '[^0-9]', '')"
    warehouse.spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {_validate_function_name(name)}(typed STRING) RETURNS TABLE
        COMMENT 'The establishment with a cnpj'
        RETURN SELECT {", ".join(RESULT_COLUMNS)} FROM {warehouse.registry.as_view()}
        WHERE cnpj = lpad({cnpj_digits_sql}, {CNPJ_DIGITS}, '0') AND length({cnpj_digits_sql}) BETWEEN 1 AND {CNPJ_DIGITS}"""
    )


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a SQL statement with both table functions and a ``registry`` view of the current version available."""
    register_radius_search(warehouse)
    register_establishment_lookup(warehouse)
    warehouse.spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW registry AS SELECT * FROM {warehouse.registry.as_view()}"
    )
    return warehouse.spark.sql(statement)


def _validate_function_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(
            f"a function's name is made of letters, digits and '_', unlike {name!r}"
        )
    return name
