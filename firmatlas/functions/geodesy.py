"""Geodesic distances on the WGS84 ellipsoid, accurate to a millimetre.

Up to ``NEAR_THRESHOLD_M``, the distance is the chord length corrected for the ellipsoid's curvature along the chord.
This needs no trigonometry per pair of points and supports code generation. Longer distances use Vincenty's (1975)
series, with a bracketed iteration so that it also converges for antipodal points.

The formulas are built as SQL strings, so arguments are column names or numbers.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Operand = str | float

# WGS84: equatorial radius in metres and flattening.
SEMI_MAJOR_AXIS_M = 6378137.0
FLATTENING = 1 / 298.257223563

ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
# The minimum radius of curvature is the meridional radius at the equator.
MIN_CURVATURE_RADIUS_M = SEMI_MAJOR_AXIS_M * (1 - ECCENTRICITY_SQUARED)

# Up to this distance, the curvature-corrected chord is within 0.2 mm of the geodesic.
NEAR_THRESHOLD_M = 200_000.0

AXES = ("x", "y", "z")


def _sql(value: Operand) -> str:
    return value if isinstance(value, str) else f"({float(value)!r}D)"


_A, _F, _E2, _SECOND_E2 = map(
    _sql,
    (
        SEMI_MAJOR_AXIS_M,
        FLATTENING,
        ECCENTRICITY_SQUARED,
        ECCENTRICITY_SQUARED / (1 - ECCENTRICITY_SQUARED),
    ),
)


def _ecef_sql(latitude: Operand, longitude: Operand) -> list[str]:
    lat_rad = f"radians({_sql(latitude)})"
    lon_rad = f"radians({_sql(longitude)})"
    normal_radius = f"{_A} / sqrt(1 - {_E2} * pow(sin({lat_rad}), 2))"
    return [
        f"({normal_radius} * cos({lat_rad}) * cos({lon_rad}))",
        f"({normal_radius} * cos({lat_rad}) * sin({lon_rad}))",
        f"({normal_radius} * sin({lat_rad}) * (1 - {_E2}))",
    ]


def _chord_arc_distance_sql(ecef_a: Sequence[str], ecef_b: Sequence[str]) -> str:
    dx2, dy2, dz2 = (f"pow({a} - {b}, 2)" for a, b in zip(ecef_a, ecef_b))
    # (chord * curvature) squared. Curvature is greater in the north-south direction and decreases towards the poles.
    angle2 = f"""({dx2} + {dy2} + {dz2} * pow(1 + {_SECOND_E2}, 2))
        / (pow({_A}, 2) + pow({ecef_a[2]} + {ecef_b[2]}, 2) * ({_SECOND_E2} * (1 + {_SECOND_E2}) / 4))"""
    # The arc-to-chord ratio is 1 + angle2 / 24 + 3 * angle2**2 / 640 + ... This rational approximation has the same
    # leading terms but references angle2 only once, keeping a join's generated code small enough for the JIT compiler.
    return f"sqrt({dx2} + {dy2} + {dz2}) * (17 / 27 + 800 / 243 / (80 / 9 - {angle2}))"


def ecef_columns(
    latitude: Operand, longitude: Operand, prefix: str = ""
) -> dict[str, Column]:
    """Return a point's ECEF coordinates in metres. Add them before a join to avoid recomputing them for each pair."""
    return {
        prefix + axis: F.expr(value)
        for axis, value in zip(AXES, _ecef_sql(latitude, longitude))
    }


def near_distance_m(prefix: str, other_prefix: str) -> Column:
    """Return the distance in metres between two sets of ``ecef_columns``.

    Beyond ``NEAR_THRESHOLD_M`` the result is approximate, but still exceeds the threshold.
    """
    return F.expr(
        _chord_arc_distance_sql(
            [prefix + axis for axis in AXES], [other_prefix + axis for axis in AXES]
        )
    )


def distance_m(
    latitude: Operand,
    longitude: Operand,
    other_latitude: Operand,
    other_longitude: Operand,
    exact_up_to_m: float = math.inf,
) -> Column:
    """Return the geodesic distance between two points, in metres.

    If the result is only compared with a radius, pass that radius as ``exact_up_to_m`` to get a cheaper expression.
    """
    return F.expr(
        distance_sql(
            latitude, longitude, other_latitude, other_longitude, exact_up_to_m
        )
    )


def distance_sql(
    latitude: Operand,
    longitude: Operand,
    other_latitude: Operand,
    other_longitude: Operand,
    exact_up_to_m: Operand,
) -> str:
    """Return ``distance_m`` as SQL. The radius may also be SQL; if it is a constant, the optimizer can fold it."""
    near_sql = _chord_arc_distance_sql(
        _ecef_sql(latitude, longitude), _ecef_sql(other_latitude, other_longitude)
    )
    if not isinstance(exact_up_to_m, str) and exact_up_to_m <= NEAR_THRESHOLD_M:
        return near_sql
    radius_guard = (
        f"{exact_up_to_m} > {_sql(NEAR_THRESHOLD_M)} AND "
        if isinstance(exact_up_to_m, str)
        else ""
    )
    far_sql = _far_distance_sql(latitude, longitude, other_latitude, other_longitude)
    return f"IF({radius_guard}{near_sql} > {_sql(NEAR_THRESHOLD_M)}, {far_sql}, {near_sql})"


def radius_to_degrees(latitude: Operand, radius_m: Operand) -> tuple[Column, ...]:
    """Return upper bounds on a circle's latitude and longitude offsets from its centre, in degrees.

    Around a pole, the longitude bound is 180 degrees.
    """
    return tuple(map(F.expr, radius_to_degrees_sql(latitude, radius_m)))


def radius_to_degrees_sql(latitude: Operand, radius_m: Operand) -> tuple[str, str]:
    """Return ``radius_to_degrees`` as SQL."""
    lat_delta = f"least(degrees(({_sql(radius_m)} + 0.01) / {_sql(MIN_CURVATURE_RADIUS_M)}), 180)"
    return (
        lat_delta,
        f"least({lat_delta} / cos(radians(least(abs({_sql(latitude)}) + {lat_delta}, 90))), 180)",
    )


def _bind_sql_variables(bindings: Mapping[str, str], body: str) -> str:
    """Wrap the SQL ``body`` in variable bindings, each evaluated once. A binding may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


# Terms of a great-circle arc on the auxiliary sphere, for a longitude difference of pi - ``guess``. Measuring from the
# opposite meridian maximizes precision for near-antipodal points, where it matters most. The 1e-11 epsilon (under
# 0.1 mm) keeps the azimuth defined for exactly antipodal points.
_ARC_TERMS = {
    "sin_arc": "hypot(hypot(cos2 * sin(guess), cos1 * sin2 + sin1 * cos2 * cos(guess)), 1e-11)",
    "cos_arc": "sin1 * sin2 - cos1 * cos2 * cos(guess)",
    "sin_azimuth": "cos1 * cos2 * sin(guess) / sin_arc",
    "cos2_azimuth": "greatest(1 - pow(sin_azimuth, 2), 1e-15)",
    "cos_mid": "cos_arc - 2 * sin1 * sin2 / cos2_azimuth",
}

# The arc's longitude difference on the auxiliary sphere minus its longitude difference on the ellipsoid.
_LONGITUDE_CORRECTION_SQL = _bind_sql_variables(
    {
        **_ARC_TERMS,
        "c": f"{_F} / 16 * cos2_azimuth * (4 + {_F} * (4 - 3 * cos2_azimuth))",
    },
    f"""(1 - c) * {_F} * sin_azimuth
        * (atan2(sin_arc, cos_arc) + c * sin_arc * (cos_mid + c * cos_arc * (2 * pow(cos_mid, 2) - 1)))""",
)

# The length of the corresponding geodesic on the ellipsoid.
_GEODESIC_LENGTH_SQL = _bind_sql_variables(
    {
        **_ARC_TERMS,
        "u2": f"cos2_azimuth * {_SECOND_E2}",
        "a": "1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))",
        "b": "u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))",
    },
    f"""{_A} * (1 - {_F}) * a * (atan2(sin_arc, cos_arc) - b * sin_arc * (cos_mid + b / 4 * (
        cos_arc * (2 * pow(cos_mid, 2) - 1)
        - b / 6 * cos_mid * (4 * pow(sin_arc, 2) - 3) * (4 * pow(cos_mid, 2) - 3))))""",
)

# One solver step for ``guess + longitude correction = gap``; the state is (low, guess, high). Most inputs converge
# within five fixed-point iterations. These diverge for near-antipodal points, so bisection takes over after the eighth.
_SOLVER_STEP_SQL = _bind_sql_variables(
    {
        "guess": "state[1]",
        "aim": f"gap - {_LONGITUDE_CORRECTION_SQL}",
        "low": "IF(aim < guess, state[0], guess)",
        "high": "IF(aim < guess, guess, state[2])",
    },
    """IF(abs(aim - guess) < 1e-13, array(guess, guess, guess),
        array(low, IF(step <= 8 AND low < aim AND aim < high, aim, (low + high) / 2), high))""",
)
_SOLVER_SQL = f"""
    aggregate(sequence(1, 72), array(0D, gap, gap), (state, step) -> IF(state[0] = state[2], state, {_SOLVER_STEP_SQL}))[1]"""


def far_distance_m(
    latitude: Operand,
    longitude: Operand,
    other_latitude: Operand,
    other_longitude: Operand,
) -> Column:
    """Return the iterative Vincenty distance in metres, for points at least a few kilometres apart."""
    return F.expr(
        _far_distance_sql(latitude, longitude, other_latitude, other_longitude)
    )


def _far_distance_sql(
    latitude: Operand,
    longitude: Operand,
    other_latitude: Operand,
    other_longitude: Operand,
) -> str:
    reduced_lats = [
        f"atan((1 - {_F}) * tan(radians({_sql(lat)})))"
        for lat in (latitude, other_latitude)
    ]
    antipodal_gap = (
        f"radians(abs(180 - abs({_sql(longitude)} - {_sql(other_longitude)})))"
    )
    # Bind all arguments first, in a single array, so that formula variables cannot shadow input columns.
    bindings = {
        "ends": f"array({', '.join(reduced_lats)}, {antipodal_gap})",
        "sin1": "sin(ends[0])",
        "cos1": "cos(ends[0])",
        "sin2": "sin(ends[1])",
        "cos2": "cos(ends[1])",
        "gap": "ends[2]",
        "guess": _SOLVER_SQL,
    }
    return _bind_sql_variables(bindings, _GEODESIC_LENGTH_SQL)
