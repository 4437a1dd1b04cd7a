"""Search the registry by radius and by city, for a single search or a batch of saved searches."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.functions.addresses import COUNTRY
from firmatlas.functions.matching import (
    ActivityMatch,
    Contact,
    activity_term,
    contains_like,
    matches_activity,
    has_contact,
    matches_search_text,
    starts_like,
    build_wildcard_pattern,
)
from firmatlas.functions.points import in_cities, is_located, is_precise
from firmatlas.functions.text import fold, has_text, strip, strip_upper
from firmatlas.operators.circles import CircleIndex, filter_within_radius
from firmatlas.operators.joins import lookup
from firmatlas.operators.ranking import cutoff_values, top_n_per_group, value_bucket
from firmatlas.operators.requests import lookup_cache
from firmatlas.operators.views import VIEW_SETTINGS
from firmatlas.sources.schemas import POINT_COLUMNS, PRECISION_COLUMNS, TEXT_COLUMNS
from firmatlas.sources.scratch import pin

DEFAULT_LIMIT = 1000

# Values of ``found_by``: the search mode that produced a result row.
BY_CITY, BY_RADIUS = "cidade", "raio"

RESULT_COLUMNS = ("id", *TEXT_COLUMNS, *POINT_COLUMNS, *PRECISION_COLUMNS)
_MATCH_COLUMNS = ("typed_city", "typed_state", *RESULT_COLUMNS)

# Distance used for display and ranking: hundredths of a kilometre, rounded half up.
HUNDREDTHS_KM = "floor(distance_m / 10 + 0.5)"
# The largest distance in metres that rounds to ``cutoff`` hundredths of a kilometre, plus a 1 m margin.
CUTOFF_M = "cutoff * 10 + 5 + 1"
# City matches and radius matches are ranked separately for each search.
_RANKING_KEYS = ("search_id", "by_radius")
# Maximum number of searched cities to push down as a filter on the registry scan.
_MAX_NAMED_CITIES = 1000


def radius_search(
    registry: DataFrame,
    latitude: float,
    longitude: float,
    radius_km: float,
    limit: int | None = DEFAULT_LIMIT,
    activity: str | None = None,
    match_mode: ActivityMatch = ActivityMatch.ANY,
) -> DataFrame:
    """Return the nearest ``limit`` rows within the radius (all if ``None``), ordered by ``distancia_km`` and id."""
    if activity:
        registry = registry.where(matches_activity(activity, match_mode))
    matches = filter_within_radius(registry, latitude, longitude, radius_km * 1000)
    rows = matches.selectExpr(
        "id", *TEXT_COLUMNS, *POINT_COLUMNS, f"{HUNDREDTHS_KM} / 100 AS distancia_km"
    )
    ordered = rows.orderBy("distancia_km", "id")
    return ordered if limit is None else ordered.limit(limit)


def find_rows_near_places(
    registry: DataFrame, places: DataFrame, radius_km: float
) -> DataFrame:
    """Join each registry row to every place within the radius. ``places`` needs ``place`` and coordinate columns."""
    centre_exprs = [f"{name} AS centre_{name}" for name in POINT_COLUMNS]
    circles = CircleIndex(
        places.selectExpr("place", *centre_exprs).withColumn(
            "radius_m", F.lit(radius_km * 1000.0)
        )
    )
    distance_expr = f"{HUNDREDTHS_KM} / 100 AS distancia_km"
    return circles.join(registry).selectExpr(
        "place", "id", *TEXT_COLUMNS, *POINT_COLUMNS, distance_expr
    )


def filter_contacts(
    rows: DataFrame, text: str = "", contact: Contact = Contact.ANY
) -> DataFrame:
    """Keep the rows that match the search text and have the required contact details."""
    return rows.where(
        has_contact(F.lit(Contact(contact))) & matches_search_text(F.lit(text))
    )


def search_validation_error() -> Column:
    """Return the validation error for a saved search, or null if it is valid."""
    return (
        F.when(strip("cidade") == "", "no city")
        .when(F.expr("(raio_km > 0) IS NOT TRUE"), "no positive radius")
        .when(F.expr("(limite > 0) IS NOT TRUE"), "no positive limit")
    )


def with_search_centres(
    searches: DataFrame, cache: DataFrame, centres: DataFrame
) -> DataFrame:
    """Add the searched city's coordinates to each valid search, and use them as its centre if it has none.

    ``filled`` flags the centres set this way. ``source`` is 'cache' (the geocoder cache, which takes precedence),
    'table' (the city centre table) or 'none'.
    """
    query_text = F.concat_ws(", ", strip("cidade"), strip("uf"), F.lit(COUNTRY))
    lookup_columns = {
        "request_text": query_text,
        "cache_key": F.upper(query_text),
        "city": fold("cidade"),
        "state": strip_upper("uf"),
    }
    with_cached_points = lookup_cache(
        searches.where(search_validation_error().isNull()).withColumns(lookup_columns),
        cache,
    )
    centre_lookup = centres.selectExpr(
        "cidade AS city", "uf AS state", "struct(latitude, longitude) AS listed"
    )
    city_point = F.coalesce("point", "listed")
    should_fill = city_point.isNotNull() & ~is_located()
    columns = {
        "source": F.expr(
            "CASE WHEN point IS NOT NULL THEN 'cache' WHEN listed IS NULL THEN 'none' ELSE 'table' END"
        ),
        **{f"found_{name}": city_point[name] for name in POINT_COLUMNS},
        "filled": should_fill,
        **{
            name: F.when(should_fill, city_point[name]).otherwise(F.col(name))
            for name in POINT_COLUMNS
        },
    }
    return (
        lookup(with_cached_points, centre_lookup, ["city", "state"])
        .withColumns(columns)
        .drop("city", "state", "point", "listed")
    )


def _lowercase_activity(rows: DataFrame) -> DataFrame:
    """Lowercase the activity columns before the join, so it happens once per row rather than once per joined pair."""
    return rows.selectExpr(
        "*", "lower(cnae_principal) AS _code", "lower(descricao_cnae) AS _description"
    )


def _join_search_circles(
    rows: DataFrame, circles: CircleIndex, match_mode: ActivityMatch = ActivityMatch.ANY
) -> DataFrame:
    activity_filter = F.col("any_activity") | starts_like("_code", "pattern")
    if match_mode == ActivityMatch.ANY:
        activity_filter |= contains_like("_description", "pattern")
    return circles.join(_lowercase_activity(rows)).where(activity_filter)


def _match_by_city(
    rows: DataFrame, searches: DataFrame, columns: Sequence[str], within: str = "true"
) -> DataFrame:
    """Join rows to searches on city, state and activity, with the row id as the ranking value.

    A numeric term matches a prefix of the activity code. Any other term is stripped of accents and matched as a
    substring of the description.
    """
    activity_filter = F.col("any_activity") | F.when(
        F.col("is_code"), F.startswith("cnae_principal", "term")
    ).otherwise(contains_like("_description", "folded_pattern"))
    matches = _lowercase_activity(rows).join(
        searches,
        F.expr(f"cidade = typed_city AND uf = typed_state AND {within}")
        & activity_filter,
    )
    return matches.selectExpr(
        "search_id", "limite", "false AS by_radius", "id AS rank_by", *columns
    )


def _match_by_radius(
    rows: DataFrame, circles: CircleIndex, columns: Sequence[str]
) -> DataFrame:
    """Join rows to searches on location and activity, with the distance as the ranking value."""
    matches = _join_search_circles(rows, circles)
    return matches.selectExpr(
        "search_id",
        "limite",
        "true AS by_radius",
        f"{HUNDREDTHS_KM} AS rank_by",
        *columns,
    )


def _filter_to_searched_cities(registry: DataFrame, searches: DataFrame) -> DataFrame:
    """Filter the registry to the searched cities, so a scan of a registry stored by city can skip the others.

    The filter is omitted if there are more than ``_MAX_NAMED_CITIES`` cities.
    """
    cities = searches.select("typed_city").distinct().take(_MAX_NAMED_CITIES + 1)
    return (
        registry.where(in_cities(sorted(city for (city,) in cities)))
        if len(cities) <= _MAX_NAMED_CITIES
        else registry
    )


def _count_city_matches(rows: DataFrame, searches: DataFrame) -> DataFrame:
    """Return pre-aggregated city matches, each representing ``n_rows`` rows with the same activity and id bucket."""
    grouped = rows.groupBy(
        "cnae_principal", "descricao_cnae", "cidade", "uf", value_bucket("id")
    )
    return _match_by_city(
        grouped.agg(F.max("id").alias("id"), F.count("*").alias("n_rows")),
        searches,
        ["n_rows"],
    )


def _get_city_candidates(rows: DataFrame, bounded_searches: DataFrame) -> DataFrame:
    return _match_by_city(
        rows, bounded_searches, _MATCH_COLUMNS, within="id <= last_id"
    )


def _tighten_search_bounds(searches: DataFrame, match_counts: DataFrame) -> DataFrame:
    """Shrink each search's radius and add a ``last_id`` bound, keeping enough matches to reach its limit.

    A search may match half the registry but return only a few hundred rows. Counting its matches first, on a narrow
    projection, means that little more than the returned rows is shuffled.
    """
    bounds = (
        cutoff_values(match_counts, _RANKING_KEYS, "rank_by", "limite", weight="n_rows")
        .groupBy("search_id")
        .agg(
            F.expr("max(IF(by_radius, NULL, cutoff))").alias("last_id"),
            F.expr(f"max(IF(by_radius, {CUTOFF_M}, NULL))").alias("needed_m"),
        )
    )
    radius = F.expr("IF(radius_m < needed_m, radius_m, needed_m)")
    return searches.join(bounds, "search_id").withColumn("radius_m", radius)


def _get_top_matches(candidates: DataFrame) -> DataFrame:
    """Return each search's top matches, ranking city and radius matches separately."""
    top_matches = top_n_per_group(
        candidates, _RANKING_KEYS, ["rank_by", "id"], "limite", "row_pos"
    )
    return top_matches.withColumn(
        "distancia_km", F.expr("IF(by_radius, rank_by / 100, NULL)")
    )


class SavedSearches:
    """A batch of saved searches, evaluated together in a fixed number of passes over the registry.

    ``valid`` holds the valid searches, prepared for matching; ``invalid`` holds the rest, each with a ``reason``.
    """

    def __init__(self, searches: DataFrame):
        validated = searches.withColumn("reason", search_validation_error())
        self.invalid = validated.where("reason IS NOT NULL")
        normalized_inputs = {
            "typed_city": fold("cidade"),
            "term": activity_term("cnae"),
        }
        valid_searches = (
            validated.where("reason IS NULL")
            .withColumns(normalized_inputs)
            .withColumn("folded_term", fold("term"))
        )
        patterns = {
            "pattern": build_wildcard_pattern("term"),
            "folded_pattern": build_wildcard_pattern("folded_term"),
        }
        self._prepared = valid_searches.withColumns(patterns).selectExpr(
            "search_id",
            "limite",
            *VIEW_SETTINGS,
            *normalized_inputs,
            *patterns,
            "uf AS typed_state",
            "term = '' AS any_activity",
            "term NOT RLIKE '[^0-9]' AS is_code",
            "latitude AS centre_latitude",
            "longitude AS centre_longitude",
            "raio_km * 1000 AS radius_m",
        )

    @property
    def valid(self) -> DataFrame:
        """The valid searches, as a materialized DataFrame."""
        return self._circles.rows

    def in_circles(
        self, rows: DataFrame, match_mode: ActivityMatch = ActivityMatch.ANY
    ) -> DataFrame:
        """Join batch or streaming rows to every search whose radius and activity filter they match."""
        return _join_search_circles(rows, self._circles, match_mode)

    def by_radius(self, registry: DataFrame) -> DataFrame:
        """Return each search's nearest rows, up to its limit, ranked in ``row_pos``."""
        bounded_circles = CircleIndex(
            _tighten_search_bounds(self.valid, self._radius_counts(registry))
        )
        return _get_top_matches(
            _match_by_radius(registry, bounded_circles, _MATCH_COLUMNS)
        )

    def by_city(self, registry: DataFrame) -> DataFrame:
        """Return each search's oldest rows in its city and state, up to its limit, ranked in ``row_pos``."""
        searches = pin(self._prepared)
        rows = _filter_to_searched_cities(registry, searches)
        return _get_top_matches(
            _get_city_candidates(
                rows,
                pin(
                    _tighten_search_bounds(
                        searches, _count_city_matches(rows, searches)
                    )
                ),
            )
        )

    def results(self, registry: DataFrame) -> DataFrame:
        """Return each search's radius matches that lie in the searched city, falling back to its city matches.

        Radius matches are used only if at least one of the city matches has coordinates.
        """
        by_radius = F.col("by_radius")
        in_searched_city = (fold("cidade") == F.col("typed_city")) & (
            strip_upper("uf") == strip_upper("typed_state")
        )
        search_window = Window.partitionBy("search_id")
        use_radius = F.bool_or(~by_radius & is_located()).over(
            search_window
        ) & F.bool_or(by_radius).over(search_window)
        found_by = f"IF(by_radius, '{BY_RADIUS}', '{BY_CITY}') AS found_by"
        return (
            self._both_ways(registry)
            .where(~by_radius | in_searched_city)
            .withColumn("radius_counts", use_radius)
            .where("by_radius = radius_counts")
            .selectExpr("search_id", *RESULT_COLUMNS, "distancia_km", found_by)
        )

    def market_sizes(self, registry: DataFrame) -> DataFrame:
        """Count the rows that match each search's radius and activity code, ignoring its limit.

        Also counts how many of them have an email, a phone and precise coordinates.
        """
        flags = {
            "n_email": has_text("email"),
            "n_phone": has_text("telefone"),
            "n_precise": is_precise(),
        }
        counts = (
            self.in_circles(registry.withColumns(flags), ActivityMatch.CODE)
            .groupBy("search_id")
            .agg(
                F.count("*").alias("n_rows"),
                *(F.count_if(name).alias(name) for name in flags),
            )
        )
        searches_with_centre = self.valid.dropna(
            subset=["centre_latitude", "centre_longitude"]
        )
        return (
            searches_with_centre.select("search_id")
            .join(counts, "search_id", "left")
            .fillna(0)
        )

    def key_figures(self, results: DataFrame) -> DataFrame:
        """Summarize each search's results: row count, rows with an email, rows with a phone, and mean distance."""
        metrics = results.groupBy("search_id").agg(
            F.count("*").alias("n_rows"),
            F.count_if(has_text("email")).alias("n_email"),
            F.count_if(has_text("telefone")).alias("n_phone"),
            F.expr(
                "double(round(sum(CAST(distancia_km AS decimal(8, 2))) / count(*), 1))"
            ).alias("mean_km"),
        )
        return (
            self.valid.select("search_id").join(metrics, "search_id", "left").fillna(0)
        )

    @cached_property
    def _circles(self) -> CircleIndex:
        return CircleIndex(self._prepared)

    def _radius_counts(self, registry: DataFrame) -> DataFrame:
        return _match_by_radius(registry, self._circles, ["1L AS n_rows"])

    def _both_ways(self, registry: DataFrame) -> DataFrame:
        """Return the union of ``by_city`` and ``by_radius``, sharing the counting and ranking steps."""
        rows = _filter_to_searched_cities(registry, self.valid)
        bounded_circles = CircleIndex(
            _tighten_search_bounds(
                self.valid,
                _count_city_matches(rows, self.valid).union(
                    self._radius_counts(registry)
                ),
            )
        )
        radius_matches = _match_by_radius(registry, bounded_circles, _MATCH_COLUMNS)
        return _get_top_matches(
            _get_city_candidates(rows, bounded_circles.rows).union(radius_matches)
        )
