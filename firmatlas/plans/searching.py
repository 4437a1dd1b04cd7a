"""Searches by city name: resolve the city's centre, then search by radius or fall back to matching the city."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.errors import InputError
from firmatlas.functions.matching import Contact, matches_activity
from firmatlas.functions.points import is_precise
from firmatlas.operators import views
from firmatlas.operators.nearest import find_nearest_to_places
from firmatlas.operators.ranking import add_global_row_number
from firmatlas.operators.search import (
    SavedSearches,
    with_search_centres,
    search_validation_error,
)
from firmatlas.plans.caching import refresh_cache
from firmatlas.plans.requesting import publish_requests
from firmatlas.plans.runs import Outcome, Run
from firmatlas.sources.inputs import create_empty_df
from firmatlas.sources.schemas import SCHEMAS

# Default values of the search form.
FORM_RADIUS_KM, FORM_LIMIT = 15, 500


class ViewSettings(NamedTuple):
    """Contact and text filters, sort order and page number for a search result, matching ``views.VIEW_SETTINGS``."""

    contact: Contact = Contact.ANY
    text: str = ""
    sort_column: str = "distancia_km"
    descending: bool = False
    page: int = 1

    def of(self, results_df: DataFrame) -> DataFrame:
        """Return one page of a search's results, renumbered in ``row_pos``, with the view's size in ``view_rows``."""
        settings = {"search_id": 0, **dict(zip(views.VIEW_SETTINGS, self))}
        settings_df = results_df.sparkSession.range(1).select(
            *(F.lit(value).alias(name) for name, value in settings.items())
        )
        return views.get_requested_pages(
            views.build_search_views(to_saved_search_results(results_df), settings_df)
        ).drop(*settings)


def to_saved_search_results(results_df: DataFrame) -> DataFrame:
    """Add a constant ``search_id`` so that a single search's results match the saved search result schema."""
    return results_df.withColumn("search_id", F.lit(0))


def resolve_centres(
    run: Run,
    searches_df: DataFrame,
    centres_df: DataFrame,
    replies_df: DataFrame | None = None,
) -> Outcome:
    """Write the valid searches to ``centred_searches`` with their centre, if known, and request the missing centres."""
    cache_df = refresh_cache(run, replies_df)
    table = run.warehouse.table("centred_searches")
    metrics = {"filled": F.count_if("filled")}
    result = run.publish(
        table,
        "centres",
        lambda: with_search_centres(searches_df, cache_df, centres_df),
        metrics,
    )
    published = publish_requests(
        run,
        "centres",
        lambda: result.rows.where("source = 'none' AND cache_state = 'absent'"),
    )
    return run.finish(
        "resolve centres",
        result.rows,
        filled=result.counts["filled"],
        unanswered_requests=published.size,
    )


def find_closest(
    run: Run,
    centres_df: DataFrame,
    count: int,
    max_km: float,
    activity: str | None = None,
) -> Outcome:
    """Write the establishments with the activity that are nearest to each city centre to ``closest_establishments``.

    Only precise points are considered, since an approximate one may be the centre itself. The result's ``details``
    lists the cities with no matching establishment within ``max_km``.
    """

    def build_closest() -> DataFrame:
        precise_df = run.warehouse.registry.read().where(is_precise())
        matching_df = (
            precise_df.where(matches_activity(activity)) if activity else precise_df
        )
        return find_nearest_to_places(
            matching_df, centres_df.withColumnRenamed("cidade", "place"), count, max_km
        )

    table = run.warehouse.table("closest_establishments")
    result = run.publish(
        table, "closest", build_closest, {"firsts": F.expr("count_if(row_pos = 1)")}
    )
    unmatched_cities_df = centres_df.join(
        result.rows.selectExpr("place AS cidade"), "cidade", "anti"
    )
    report = {
        "rows_found": result.counts["rows"],
        "cities_served": result.counts["firsts"],
    }
    return run.finish("find closest", result.rows, unmatched_cities_df, **report)


def search_city(
    run: Run,
    centres_df: DataFrame,
    city: str,
    state: str,
    radius_km: float = FORM_RADIUS_KM,
    limit: int = FORM_LIMIT,
    activity: str | None = None,
    replies_df: DataFrame | None = None,
) -> Outcome:
    """Run a single ad hoc search. Results are numbered in ``row_pos``, ordered by distance and id."""
    spark = run.warehouse.spark
    params = {
        "search_id": 0,
        "cidade": city,
        "uf": state,
        "raio_km": radius_km,
        "limite": limit,
        "cnae": activity,
    }
    params_df = spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in params.items())
    )
    search_df = create_empty_df(spark, SCHEMAS["saved_searches"]).unionByName(
        params_df, allowMissingColumns=True
    )
    if reason := search_df.select(search_validation_error()).first()[0]:
        raise InputError(f"the search has {reason}")

    cache_df = refresh_cache(run, replies_df)
    centred_df = run.save(
        "form", lambda: with_search_centres(search_df, cache_df, centres_df)
    ).rows
    centre = centred_df.first()
    if (centre.source, centre.cache_state) == ("none", "absent"):
        publish_requests(run, "form", lambda: centred_df)
    search = SavedSearches(centred_df)
    results_df = run.save(
        "form-results", lambda: search.results(run.warehouse.registry.read())
    ).rows
    report = search.key_figures(results_df).drop("search_id").first().asDict()
    numbered_df = add_global_row_number(
        results_df.drop("search_id"), ["distancia_km", "id"], "row_pos"
    )
    return run.finish(
        "search",
        numbered_df,
        centre=[centre.latitude, centre.longitude],
        source=centre.source,
        **report,
    )
