"""Prospecting datasets: new leads, related activities, company footprints and ownership groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.functions.identifiers import (
    assemble_cnpj,
    normalize_cnpj_base,
    company_of,
    phone_number,
)
from firmatlas.functions.points import is_precise
from firmatlas.functions.text import (
    WHITESPACE,
    digits,
    has_text,
    or_empty,
    or_null,
    strip,
    strip_upper,
)
from firmatlas.operators.circles import filter_within_radius
from firmatlas.operators.graph import connected_components
from firmatlas.operators.joins import lookup
from firmatlas.operators.neighbours import count_neighbours
from firmatlas.operators.records import (
    build_activity_lookup,
    filter_complete_records,
    get_first_per_cnpj,
    has_status,
    get_legal_names,
    of_month,
)
from firmatlas.sources.schemas import POINT_COLUMNS
from firmatlas.sources.scratch import checkpoint_with_metrics

COMPETITOR_RADIUS_M = 500

# A contact shared by more companies than this is treated as an accountant's or a placeholder, not an owner's.
MAX_COMPANIES_PER_OWNER = 20

MIN_FREQUENT_SHARE = 0.001


def find_new_leads(
    establishments: DataFrame,
    registry: DataFrame,
    month: str,
    latitude: float,
    longitude: float,
    radius_km: float,
) -> DataFrame:
    """Return active establishments first seen in ``month`` that have an email or phone and lie within the radius.

    They are not geocoded yet, so each is located at the centroid of the precise registry rows with its postal code.
    """
    active = of_month(establishments, month).where(has_status())
    leads = get_first_per_cnpj(
        active,
        email=F.lower(strip("email")),
        telefone=phone_number(),
        cep=digits("cep"),
    )
    prior_cnpjs = (
        filter_complete_records(establishments)
        .where(F.col("snapshot") < month)
        .select(assemble_cnpj().alias("cnpj"))
    )
    new_leads = leads.where("email != '' OR telefone != ''").join(
        prior_cnpjs.distinct(), "cnpj", "left_anti"
    )

    postcode_centroids = (
        registry.where(is_precise())
        .groupBy(digits("cep").alias("cep"))
        .agg(*(F.avg(name).alias(name) for name in POINT_COLUMNS))
        .where("cep != ''")
    )
    nearby_postcodes = filter_within_radius(
        postcode_centroids, latitude, longitude, radius_km * 1000
    )
    return lookup(new_leads, nearby_postcodes, "cep", "inner").selectExpr(
        "cnpj", "email", "telefone", *POINT_COLUMNS, "distance_m / 1000 AS distance_km"
    )


def _extract_activity_codes(establishments: DataFrame) -> DataFrame:
    """Return each active establishment's ``main`` activity and its distinct non-empty ``codes``, including ``main``."""
    sites = get_first_per_cnpj(
        establishments.where(has_status()),
        main=strip("cnae_principal"),
        others=or_empty("cnae_secundaria"),
    )
    secondary_codes = F.split(F.btrim("others", F.lit(WHITESPACE)), r"(?U)\s*,\s*")
    return sites.select(
        "main",
        F.array_remove(F.array_union(F.array("main"), secondary_codes), "").alias(
            "codes"
        ),
    )


def rank_related_activities(establishments: DataFrame) -> DataFrame:
    """Rank each activity's related activities by co-occurrence in one month's active establishments.

    An establishment has at most 100 codes. Each unordered pair is counted once, with map-side aggregation, and then
    emitted in both directions.
    """
    sites, metrics = checkpoint_with_metrics(
        _extract_activity_codes(establishments).select("codes").where("size(codes) > 0")
    )
    exploded = sites.select(F.explode("codes").alias("codigo"), "codes")
    code_counts = exploded.groupBy("codigo").agg(F.count("*").alias("n_codigo"))
    pairs = exploded.select("codigo", F.explode("codes").alias("related")).where(
        "codigo < related"
    )
    pair_counts = pairs.groupBy("codigo", "related").agg(F.count("*").alias("n_both"))
    symmetric_pairs = pair_counts.selectExpr(
        "stack(2, codigo, related, related, codigo) AS (codigo, related)", "n_both"
    )
    pair_stats = symmetric_pairs.join(
        code_counts.toDF("related", "n_related"), "related"
    ).join(code_counts, "codigo")
    share = F.col("n_both") / F.col("n_codigo")
    return pair_stats.select(
        *pair_counts.columns,
        "n_codigo",
        "n_related",
        share.alias("share"),
        (
            F.col("n_both")
            * float(metrics["rows"])
            / F.expr("double(n_codigo) * n_related")
        ).alias("lift"),
        F.row_number()
        .over(Window.partitionBy("codigo").orderBy(F.desc("n_both"), "related"))
        .alias("rank_no"),
    )


def count_establishments_by_activity(
    establishments: DataFrame, activities: DataFrame
) -> DataFrame:
    """Count one month's active establishments per activity, with separate primary and secondary counts."""
    is_primary = F.col("codigo") == F.col("main")
    counts = (
        _extract_activity_codes(establishments)
        .select("main", F.explode("codes").alias("codigo"))
        .groupBy("codigo")
        .agg(
            F.count_if(is_primary).alias("n_primary"),
            F.count_if(~is_primary).alias("n_secondary"),
        )
    )
    return counts.join(build_activity_lookup(activities), "codigo", "left").select(
        "codigo", "descricao", *counts.columns[1:]
    )


def compute_company_footprints(
    establishments: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return each company's active site, city and state counts and its head office CNPJ, for one month."""
    sites = get_first_per_cnpj(
        establishments.where(has_status()),
        company=normalize_cnpj_base(),
        city=or_null(strip("municipio")),
        state=or_null(strip_upper("uf")),
        is_head=strip("matriz_filial") == "1",
    )
    footprints = sites.groupBy("company").agg(
        F.count("*").alias("n_sites"),
        F.count_distinct("city").alias("n_cities"),
        F.count_distinct("state").alias("n_states"),
        F.min(F.when(F.col("is_head"), F.col("cnpj"))).alias("head_cnpj"),
    )
    with_names = footprints.join(
        get_legal_names(companies, normalize_cnpj_base()), "company", "left"
    )
    return with_names.select("company", "razao_social", *footprints.columns[1:])


def find_frequent_postcodes(
    establishments: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return the postal codes that account for at least ``min_share`` of the records with a postal code.

    The counts are exact. Postal code cardinality is so low relative to the record count that map-side aggregation
    already reduces the shuffle about as much as a sketch would.
    """
    counts = (
        filter_complete_records(establishments)
        .groupBy(digits("cep").alias("cep"))
        .count()
        .where("cep != ''")
    )
    total = counts.agg(F.sum("count")).scalar()
    return counts.where(F.col("count") / total >= min_share).withColumnRenamed(
        "count", "n_estimate"
    )


def count_competitors(
    registry: DataFrame, radius_m: float = COMPETITOR_RADIUS_M
) -> DataFrame:
    """Count the neighbours within the radius that share a row's primary activity, and report their proximity.

    Only precisely geocoded rows with a primary activity are considered.
    """
    eligible = registry.where(is_precise() & has_text("cnae_principal"))
    return count_neighbours(eligible, "cnae_principal", radius_m)


def group_companies_by_owner(
    registry: DataFrame, max_companies: int = MAX_COMPANIES_PER_OWNER
) -> DataFrame:
    """Group companies connected by shared emails or phones, using the smallest company id as the group id."""
    nodes = registry.withColumn("node", company_of().try_cast("bigint")).where(
        "node IS NOT NULL"
    )
    email = F.lower(strip("email"))
    phone = digits("telefone")
    contacts = F.array(
        F.when(email.contains("@"), email), F.when(phone.rlike("^(?!0+$).{10,}"), phone)
    )
    company_contacts = (
        nodes.select("node", F.explode(contacts).alias("contact")).dropna().distinct()
    )
    # Linking each company to the smallest one sharing the contact gives the same components as linking all pairs.
    shared_contacts = (
        company_contacts.groupBy("contact")
        .agg(F.min("node").alias("other"), F.count("*").alias("holders"))
        .where(F.col("holders").between(2, max_companies))
    )
    components = connected_components(
        lookup(company_contacts, shared_contacts, "contact", "inner")
    )
    with_sizes = lookup(
        components, components.groupBy("component").count(), "component"
    )
    return (
        nodes.select("node")
        .distinct()
        .join(with_sizes, "node", "left")
        .selectExpr(
            "lpad(string(node), 8, '0') AS company",
            "lpad(string(coalesce(component, node)), 8, '0') AS group_id",
            "coalesce(count, 1) AS group_size",
        )
    )
