"""Registry-wide listings and summaries: directory, detail cards, activities and coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.functions import display
from firmatlas.functions.identifiers import company_of, masked_cnpj
from firmatlas.functions.matching import activity_term
from firmatlas.functions.numbers import block_number
from firmatlas.functions.points import (
    SPOTS_PER_DEGREE,
    is_located,
    is_precise,
    spot_columns,
)
from firmatlas.functions.text import digits, fold, has_text, or_empty, or_null
from firmatlas.operators.joins import lookup
from firmatlas.operators.ranking import add_global_row_number
from firmatlas.operators.views import CHART_ACTIVITIES, PAGE_SIZE
from firmatlas.sources.scratch import pin

# 2**14 registers per HyperLogLog sketch give a standard error of 0.8 percent.
SKETCH_BITS = 14

_NGRAM_LENGTH = 3


def build_directory(
    registry: DataFrame,
    sort_column: str = "razao_social",
    descending: bool = False,
    page_size: int = PAGE_SIZE,
    collation: str | None = None,
) -> DataFrame:
    """Return each row's id and ``sort_column`` with its row and page number, ordered by that column and then id.

    Null strings sort as ''. Strings sort by code point unless a ``collation`` such as 'pt' is given.
    """
    df = registry.select(*dict.fromkeys(["id", sort_column]))
    sort_key = F.col(sort_column)
    if dict(df.dtypes)[sort_column] == "string":
        sort_key = (
            F.collate(or_empty(sort_key), collation)
            if collation
            else or_empty(sort_key)
        )
    numbered = add_global_row_number(
        df, [sort_key.desc() if descending else sort_key.asc(), "id"], "row_pos"
    )
    return numbered.withColumn("page_no", block_number("row_pos", page_size))


def build_detail_cards(
    registry: DataFrame, map_base_url: str = display.MAP_BASE_URL
) -> DataFrame:
    """Build the display fields and map link for each establishment's detail card."""
    return registry.select(
        "id",
        display.title().alias("title"),
        masked_cnpj().alias("cnpj_text"),
        display.format_address().alias("address"),
        display.precision_label().alias("precision_label"),
        display.map_link(map_base_url).alias("map_link"),
    )


def build_activity_options(registry: DataFrame) -> DataFrame:
    """List the activities in use as numbered 'code - description' options, using each one's latest description."""
    options = (
        registry.where(has_text("cnae_principal"))
        .groupBy(F.col("cnae_principal").alias("codigo"))
        .agg(F.max_by(or_empty("descricao_cnae"), "id").alias("descricao"))
        .withColumn("option_text", F.concat_ws(" - ", "codigo", "descricao"))
    )
    return add_global_row_number(options, ["codigo"], "list_pos")


def resolve_terms(registry: DataFrame, searches: DataFrame) -> DataFrame:
    """Match search terms to activities, ignoring accents and case, and count the rows and cities for each match.

    Rows are first reduced to their distinct activity descriptions. A description can only contain a term if it contains
    the term's first three characters, which turns the search into an equi-join on n-grams.
    """
    terms = (
        searches.select(fold(activity_term("cnae")).alias("term"))
        .where("term != ''")
        .distinct()
    )
    activity_counts = pin(
        registry.groupBy("cnae_principal", "descricao_cnae", "cidade")
        .count()
        .select(
            fold("cnae_principal").alias("codigo"),
            fold("descricao_cnae").alias("text"),
            or_null(fold("cidade")).alias("city"),
            "count",
        )
    )
    lengths = range(1, _NGRAM_LENGTH + 1)
    ngrams = F.concat(
        F.array(*(F.substring("codigo", 1, length) for length in lengths)),
        *(
            F.expr(
                f"transform(sequence(1, length(text) + 1), i -> substring(text, i, {length}))"
            )
            for length in lengths
        ),
    )
    matches = (
        activity_counts.select("codigo", "text")
        .distinct()
        .withColumn("gram", F.explode(F.array_distinct(ngrams)))
        .join(terms.withColumn("gram", F.substring("term", 1, _NGRAM_LENGTH)), "gram")
        .where("startswith(codigo, term) OR contains(text, term)")
    )
    return (
        lookup(activity_counts, matches, ["codigo", "text"], "inner")
        .groupBy("term", "codigo")
        .agg(F.sum("count").alias("n_rows"), F.count_distinct("city").alias("n_cities"))
    )


def top_activities_by_city(
    registry: DataFrame, top_n: int = CHART_ACTIVITIES
) -> DataFrame:
    """Return each city's top activities and their share of its rows. The lowest id breaks ties and sets the label."""
    city_cols = [or_empty(name).alias(name) for name in ("cidade", "uf")]
    counts = registry.groupBy(
        *city_cols, display.activity_code().alias("activity")
    ).agg(
        F.count("*").alias("n_rows"),
        F.min("id").alias("first_id"),
        F.min_by(display.activity_label(), "id").alias("label"),
    )
    # Each window partition holds one row per activity code, regardless of the city's size.
    city_window = Window.partitionBy("cidade", "uf")
    return counts.select(
        "cidade",
        "uf",
        F.row_number()
        .over(city_window.orderBy(F.desc("n_rows"), "first_id"))
        .alias("rank_no"),
        "activity",
        "label",
        "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(city_window)).alias("share"),
    ).where(F.col("rank_no") <= top_n)


def compute_coverage(registry: DataFrame) -> DataFrame:
    """Compute the share of rows with an email, phone, point and precise point, per city, per state and overall."""
    conditions = {
        "email": has_text("email"),
        "phone": has_text("telefone"),
        "located": is_located(),
        "precise": is_precise(),
    }
    # Pre-aggregate by raw city name so that normalization and the rollup run on a few groups instead of every row.
    city_counts = registry.groupBy("uf", "cidade").agg(
        F.count("*").alias("n"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    rolled_up = (
        city_counts.withColumns({name: fold(name) for name in ("uf", "cidade")})
        .rollup("uf", "cidade")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END"
            ).alias("grain"),
            F.sum("n").alias("n_rows"),
            *((F.sum(name) / F.sum("n")).alias(f"{name}_share") for name in conditions),
        )
    )
    return rolled_up.fillna("", ["uf", "cidade"]).select(
        "grain", "uf", "cidade", "n_rows", *(f"{name}_share" for name in conditions)
    )


def estimate_distinct_counts(registry: DataFrame) -> DataFrame:
    """Estimate each city's distinct spots, postal codes and companies in one pass, using fixed-size HLL sketches."""
    spot_y, spot_x = spot_columns().values()
    sketch_cols = {
        "spots": spot_y * (400 * SPOTS_PER_DEGREE) + spot_x,
        "postcodes": or_null(digits("cep")),
        "companies": company_of(),
    }
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(name, SKETCH_BITS)).alias(name)
        for name in sketch_cols
    ]
    return (
        registry.withColumns(
            {**sketch_cols, "cidade": fold("cidade"), "uf": fold("uf")}
        )
        .groupBy("cidade", "uf")
        .agg(F.count("*").alias("n_rows"), *estimates)
    )
