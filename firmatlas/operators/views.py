"""User-facing views of search results: the filtered and sorted table, its pages, its chart and its map.

All windows are partitioned by search, so the partition size is bounded by the search's result limit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.functions.display import (
    activity_code,
    activity_label,
    marker_jitter_offset,
    marker_jitter_seed,
)
from firmatlas.functions.matching import has_contact, matches_search_text
from firmatlas.functions.numbers import block_number
from firmatlas.functions.points import is_approximate, is_located, spot_columns
from firmatlas.functions.text import or_empty, truncate_with_ellipsis

# Search form fields that affect only the view, not the underlying result set.
VIEW_SETTINGS = ("contato", "texto", "sort_column", "sort_desc", "pagina")

PAGE_SIZE = 50
SORTABLE_TEXT_COLUMNS = (
    "cnpj",
    "razao_social",
    "nome_fantasia",
    "cnae_principal",
    "descricao_cnae",
    "cidade",
)

CHART_ACTIVITIES, CHART_LABEL_WIDTH = 10, 38
LEGEND_ACTIVITIES, LEGEND_LABEL_WIDTH = 5, 20
MAX_MARKERS = 3000
NUM_MARKER_COLOURS = 10
# Maximum zoom levels for maps with and without precise points.
ZOOM_PRECISE, ZOOM_APPROXIMATE = 15, 12


def _search_window(*extra_keys: str):
    return Window.partitionBy("search_id", *extra_keys)


def build_search_views(
    results: DataFrame, searches: DataFrame, collation: str | None = None
) -> DataFrame:
    """Apply each search's contact filter, text filter and sort order to its results, numbering them in ``row_pos``.

    Strings sort by code point unless a ``collation`` such as 'pt' is given.
    """
    settings = searches.select("search_id", *VIEW_SETTINGS)
    filtered = results.join(settings, "search_id").where(
        has_contact(F.col("contato")) & matches_search_text(F.col("texto"))
    )

    sort_column = F.col("sort_column")
    descending = F.expr("sort_desc IS TRUE")
    text_key = F.coalesce(
        *(F.when(sort_column == name, or_empty(name)) for name in SORTABLE_TEXT_COLUMNS)
    )
    keyed = filtered.withColumn(
        "_text", F.collate(text_key, collation) if collation else text_key
    )
    text_key = F.col("_text")
    distance_key = F.when(
        text_key.isNull(), F.col("distancia_km") * F.when(descending, -1).otherwise(1)
    )
    order = [
        F.when(~descending, text_key),
        F.when(descending, text_key).desc(),
        distance_key,
        "id",
    ]
    return keyed.withColumn(
        "row_pos", F.row_number().over(_search_window().orderBy(order)).cast("bigint")
    ).drop("_text")


def get_requested_pages(views: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the requested page of each search, with the view's total row count in ``view_rows``."""
    with_totals = views.withColumn("view_rows", F.count("*").over(_search_window()))
    return with_totals.where(
        block_number("row_pos", page_size) == F.greatest("pagina", F.lit(1))
    )


def get_top_activities(
    views: DataFrame,
    top_n: int = CHART_ACTIVITIES,
    label_width: int = CHART_LABEL_WIDTH,
) -> DataFrame:
    """Return each view's most frequent activities. An activity's first row supplies its label and breaks ties."""
    counts = views.groupBy("search_id", activity_code().alias("activity")).agg(
        F.count("*").alias("n_rows"),
        F.min("row_pos").alias("first_pos"),
        F.min_by(activity_label(), "row_pos").alias("label"),
    )
    ranked = counts.withColumn(
        "rank_no",
        F.row_number().over(_search_window().orderBy(F.desc("n_rows"), "first_pos")),
    )
    short_label = truncate_with_ellipsis("label", label_width).alias("short_label")
    top_activities = ranked.where(F.col("rank_no") <= top_n)
    return top_activities.select(
        "search_id", "rank_no", "activity", "label", short_label, "n_rows"
    )


def select_marker_rows(views: DataFrame, max_markers: int = MAX_MARKERS) -> DataFrame:
    """Return the first ``max_markers`` rows with coordinates in each view."""
    located = views.where(is_located()).withColumn(
        "_marker", F.row_number().over(_search_window().orderBy("row_pos"))
    )
    return located.where(F.col("_marker") <= max_markers).drop("_marker")


def build_map_markers(views: DataFrame, max_markers: int = MAX_MARKERS) -> DataFrame:
    """Build each view's markers, coloured by activity and jittered to avoid overlap, with approximate ones drawn first."""
    markers = select_marker_rows(views, max_markers).withColumns(
        {
            **spot_columns(),
            "activity": or_empty("cnae_principal"),
            "is_approximate": is_approximate(),
            "seed": marker_jitter_seed(),
        }
    )
    with_counts = markers.withColumns(
        {
            "repeats": F.count("*")
            .over(_search_window("spot_y", "spot_x"))
            .cast("int"),
            "activity_rows": F.count("*").over(_search_window("activity")),
            "activity_pos": F.min("row_pos").over(_search_window("activity")),
        }
    )
    activity_rank = F.dense_rank().over(
        _search_window().orderBy(F.desc("activity_rows"), "activity_pos")
    )
    lat_offset, lon_offset = marker_jitter_offset(
        F.col("seed"), F.col("is_approximate"), F.col("repeats")
    )
    return with_counts.select(
        "search_id",
        "id",
        F.row_number()
        .over(_search_window().orderBy(F.desc("is_approximate"), "row_pos"))
        .alias("draw_pos"),
        "repeats",
        "is_approximate",
        (F.least(activity_rank, F.lit(NUM_MARKER_COLOURS)) - 1).alias("colour_slot"),
        (F.col("latitude") + lat_offset).alias("shown_latitude"),
        (F.col("longitude") + lon_offset).alias("shown_longitude"),
    )


def build_map_legends(views: DataFrame) -> DataFrame:
    """Return the most frequent activities among each view's markers, with labels truncated to fit the map legend."""
    return get_top_activities(
        select_marker_rows(views), LEGEND_ACTIVITIES, LEGEND_LABEL_WIDTH
    )


def bounds(latitude: Column, longitude: Column, prefix: str = "") -> list[Column]:
    """Return aggregate expressions for the bounding box of the points."""
    sides = {
        "south": F.min(latitude),
        "north": F.max(latitude),
        "west": F.min(longitude),
        "east": F.max(longitude),
    }
    return [value.alias(prefix + side) for side, value in sides.items()]


def max_zoom() -> Column:
    """Return an aggregate expression for the highest zoom level that does not overstate the points' precision."""
    return (
        F.when(F.bool_and("is_approximate"), ZOOM_APPROXIMATE)
        .otherwise(ZOOM_PRECISE)
        .alias("max_zoom")
    )


def compute_map_viewports(markers: DataFrame, searches: DataFrame) -> DataFrame:
    """Compute each search's viewport: the bounding box of its displayed markers, distinct location count and max zoom.

    A map without markers falls back to the search's centre. If that is also missing, its bounds are null.
    """
    display_coordinates = F.col("shown_latitude"), F.col("shown_longitude")
    viewports = markers.groupBy("search_id").agg(
        F.count("*").alias("n_markers"),
        F.count_if("is_approximate").alias("n_approximate"),
        F.count_distinct(*spot_columns(*display_coordinates).values()).alias("n_spots"),
        *bounds(*display_coordinates),
        max_zoom(),
    )
    defaults = {
        **dict.fromkeys(("n_markers", "n_approximate", "n_spots"), F.lit(0)),
        **dict.fromkeys(
            ("south", "north"),
            F.when(F.col("centre_longitude").isNotNull(), F.col("centre_latitude")),
        ),
        **dict.fromkeys(
            ("west", "east"),
            F.when(F.col("centre_latitude").isNotNull(), F.col("centre_longitude")),
        ),
        "max_zoom": F.lit(ZOOM_APPROXIMATE),
    }
    joined = searches.join(viewports, "search_id", "left")
    return joined.select(
        "search_id",
        *(F.coalesce(name, default).alias(name) for name, default in defaults.items()),
    )
