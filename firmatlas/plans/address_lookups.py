"""Geocode by full address: one request per row, accepting the first result regardless of its location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.addresses import build_address_key
from firmatlas.functions.text import has_text
from firmatlas.operators import fills, maps, requests, upsert
from firmatlas.plans.caching import refresh_cache
from firmatlas.plans.requesting import publish_requests
from firmatlas.plans.runs import Outcome, Run
from firmatlas.plans.worklist import Worklist
from firmatlas.settings import TARGET_CITIES
from firmatlas.sources.schemas import POINT_COLUMNS, PRECISION_COLUMNS
from firmatlas.sources.tables import MetricColumns, WriteResult


def _lookup_addresses(df: DataFrame, cache: DataFrame) -> DataFrame:
    """Fill in coordinates from the geocode cache and add an ``outcome``: 'found', 'miss' or 'unanswered'."""
    geocoded = fills.apply_points(
        requests.lookup_cache(df.withColumn("cache_key", build_address_key()), cache)
    )
    outcome = F.expr(
        "CASE cache_state WHEN 'hit' THEN 'found' WHEN 'miss' THEN 'miss' ELSE 'unanswered' END"
    )
    return geocoded.select(*df.columns, outcome.alias("outcome"))


def _lookup_addresses_with_limit(
    df: DataFrame, cache: DataFrame, order_by: Sequence[str], limit: int | None
) -> DataFrame:
    """Look up all rows, or only the first ``limit``, passing the rest through. The last sort column must be unique."""
    if not limit:
        return _lookup_addresses(df, cache)
    selected = df.orderBy(*order_by).limit(limit)
    return _lookup_addresses(selected, cache).unionByName(
        df.join(selected, order_by[-1], "left_anti"), allowMissingColumns=True
    )


def _lookup_metrics() -> MetricColumns:
    return {
        "attempts": F.expr("count_if(outcome != 'given')"),
        "found": F.expr("count_if(outcome = 'found')"),
    }


def _request_unanswered(
    run: Run, job: str, lookup_result: WriteResult
) -> dict[str, int]:
    """Publish geocoding requests for the unanswered addresses and return the lookup metrics."""
    unanswered = lookup_result.rows.where("outcome = 'unanswered'")
    published_requests = publish_requests(
        run, job, lambda: unanswered.withColumn("cache_key", build_address_key())
    )
    counts = lookup_result.counts
    return {
        "attempts": counts["attempts"],
        "found": counts["found"],
        "unanswered_requests": published_requests.size,
    }


def geocode_staged(
    run: Run,
    staged: DataFrame,
    replies: DataFrame | None = None,
    limit: int | None = None,
) -> Outcome:
    """Geocode staged rows that have no coordinates by address, and publish the result to ``geocoded_rows``."""
    cache = refresh_cache(run, replies)

    def geocode_rows() -> DataFrame:
        has_coords = has_text("latitude") & has_text("longitude")
        with_coords, without_coords = (
            upsert.parse_coordinates(staged.where(condition).distinct())
            for condition in (has_coords, ~has_coords)
        )
        geocoded = _lookup_addresses_with_limit(
            without_coords, cache, ["staged_id"], limit
        )
        return with_coords.withColumn("outcome", F.lit("given")).unionByName(geocoded)

    result = run.publish(
        run.warehouse.table("geocoded_rows"),
        "geocode-staged",
        geocode_rows,
        _lookup_metrics(),
    )
    return run.finish(
        "geocode staged rows",
        result.rows,
        **_request_unanswered(run, "geocode-staged", result)
    )


def geocode_by_address(
    run: Run,
    replies: DataFrame | None = None,
    cities: Sequence[str] = TARGET_CITIES,
    limit: int | None = None,
) -> Outcome:
    """Deduplicate the registry, then geocode its pending rows by address. Precision levels are left unchanged."""
    cache = refresh_cache(run, replies)
    registry, dropped = upsert.deduplicate_by_cnpj(run.registry_before("by-address"))
    worklist = Worklist(run, "by-address", registry, cities)
    result = worklist.advance(
        "lookup",
        lambda df: _lookup_addresses_with_limit(df, cache, ["cidade", "id"], limit),
        **_lookup_metrics()
    )
    metrics = _request_unanswered(run, worklist.job, result)
    table = worklist.publish(dropped, mark_legacy=False)
    return run.finish("geocode by address", table, result.rows, **metrics)


def refine_view(run: Run) -> Outcome:
    """Find display coordinates for rows whose stored coordinates are missing or shared. The registry is not modified."""
    warehouse = run.warehouse
    output_columns = ["id", *POINT_COLUMNS, *PRECISION_COLUMNS, "reason", "refined"]

    def refine_rows() -> DataFrame:
        refined = maps.refine_points(warehouse.registry.read(), warehouse.cache.read())
        return refined.selectExpr(
            *output_columns, "IF(cache_state = 'absent', cache_key, NULL) AS cache_key"
        )

    result = run.save("refined", refine_rows, {"refined": F.count_if("refined")})
    published_requests = publish_requests(
        run, "refine", lambda: result.rows.where("cache_key IS NOT NULL")
    )
    return run.finish(
        "refine view",
        result.rows.select(output_columns),
        refined=result.counts["refined"],
        unanswered_requests=published_requests.size,
    )
