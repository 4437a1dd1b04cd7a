"""Data quality reports for the monthly files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.identifiers import assemble_cnpj
from firmatlas.functions.text import digits, or_null, strip, strip_upper
from firmatlas.operators.joins import lookup
from firmatlas.operators.records import (
    MonthlyFiles,
    filter_complete_records,
    has_status,
    is_short,
    build_municipality_lookup,
)
from firmatlas.settings import TARGET_CITIES, TARGET_STATE
from firmatlas.sources.schemas import (
    ACTIVITY_FIELDS,
    COMPANY_FIELDS,
    ESTABLISHMENT_FIELDS,
    MUNICIPALITY_FIELDS,
)


def build_funnel(
    establishments: DataFrame,
    municipalities: DataFrame,
    state: str = TARGET_STATE,
    cities: Sequence[str] = TARGET_CITIES,
) -> DataFrame:
    """Count, per month and file, the records a build keeps and those it drops, by the first filter they fail."""
    city_lookup = (
        build_municipality_lookup(municipalities, cities)
        .where("is_target")
        .select("snapshot", "codigo", "is_target")
    )
    outcome = (
        F.when(is_short(), "short")
        .when(strip_upper("uf") != state, "other_state")
        .when(F.col("is_target").isNull(), "other_city")
        .when(~has_status(), "inactive")
        .otherwise("passed")
    )
    records = lookup(
        establishments.withColumn("codigo", strip("municipio")),
        city_lookup,
        ["snapshot", "codigo"],
    )
    records = records.withColumn("fate", outcome)

    drop_reasons = ["short", "other_state", "other_city", "inactive"]
    file_counts = records.groupBy("snapshot", "src_file").agg(
        F.count("*").alias("n_records"),
        *(
            F.count_if(F.col("fate") == name).alias(f"n_{name}")
            for name in [*drop_reasons, "passed"]
        ),
        F.count_if(F.col("n_fields") > len(ESTABLISHMENT_FIELDS)).alias("n_long"),
    )
    # A cnpj counts as kept in the first file where it passes the filters; the line does not affect the counts.
    kept_counts = (
        records.where("fate = 'passed'")
        .groupBy("snapshot", assemble_cnpj().alias("cnpj"))
        .agg(F.min("src_file").alias("src_file"))
        .groupBy("snapshot", "src_file")
        .count()
    )
    n_kept = F.coalesce("count", F.lit(0))
    return file_counts.join(kept_counts, ["snapshot", "src_file"], "left").select(
        "snapshot",
        "src_file",
        "n_records",
        *(f"n_{name}" for name in drop_reasons),
        (F.col("n_passed") - n_kept).alias("n_repeated"),
        n_kept.alias("n_kept"),
        "n_long",
    )


def find_duplicate_records(establishments: DataFrame) -> DataFrame:
    """Find each cnpj with multiple active records in a month and flag if the two build modes keep different content."""
    compared_cols = (
        "nome_fantasia",
        "cnae_principal",
        "logradouro",
        "numero",
        "bairro",
        "municipio",
    )
    content_hash = F.xxhash64(*map(strip, compared_cols), digits("cep"))
    per_file = (
        filter_complete_records(establishments)
        .where(has_status())
        .select(
            "snapshot",
            assemble_cnpj().alias("cnpj"),
            "src_file",
            "src_line",
            content_hash.alias("content"),
        )
        .groupBy("snapshot", "cnpj", "src_file")
        .agg(
            F.count("*").alias("n"),
            F.min("src_line").alias("line"),
            F.min_by("content", "src_line").alias("content"),
        )
    )
    return (
        per_file.groupBy("snapshot", "cnpj")
        .agg(
            F.sum("n").alias("n_records"),
            F.count("*").alias("n_files"),
            F.min("src_file").alias("first_file"),
            F.min_by("line", "src_file").alias("first_line"),
            F.max("src_file").alias("last_file"),
            F.max_by("line", "src_file").alias("last_line"),
            (F.min_by("content", "src_file") != F.max_by("content", "src_file")).alias(
                "differs"
            ),
        )
        .where("n_records > 1")
    )


def _normalize_numeric_key(key: str) -> Column:
    """Return the key's digits without leading zeros, or null if it has no digits."""
    return F.regexp_replace(or_null(digits(key)), "^0+", "")


def find_unmatched_keys(files: MonthlyFiles) -> DataFrame:
    """Find the establishments' foreign keys that are missing from their month's lookup tables.

    A key is ``repairable`` if it matches once formatting characters and leading zeros are ignored.
    """
    references = {
        "company": (
            "cnpj_basico",
            filter_complete_records(files.companies, COMPANY_FIELDS),
            "cnpj_basico",
        ),
        "activity": (
            "cnae_principal",
            filter_complete_records(files.activities, ACTIVITY_FIELDS),
            "codigo",
        ),
        "municipality": (
            "municipio",
            filter_complete_records(files.municipalities, MUNICIPALITY_FIELDS),
            "codigo",
        ),
    }
    foreign_keys = F.create_map(
        *(
            item
            for kind, (field, _, _) in references.items()
            for item in (F.lit(kind), strip(field))
        )
    )
    key_counts = (
        filter_complete_records(files.establishments)
        .select("snapshot", F.explode(foreign_keys).alias("kind", "ref_key"))
        .where("ref_key != ''")
        .groupBy("snapshot", "kind", "ref_key")
        .agg(F.count("*").alias("n_records"))
    )
    lookup_keys = reduce(
        DataFrame.unionByName,
        (
            records.select(
                "snapshot", F.lit(kind).alias("kind"), strip(key).alias("ref_key")
            )
            for kind, (_, records, key) in references.items()
        ),
    ).distinct()
    normalized_keys = lookup_keys.select(
        "snapshot",
        "kind",
        _normalize_numeric_key("ref_key").alias("number"),
        F.lit(True).alias("listed"),
    )

    unmatched = key_counts.join(
        lookup_keys, ["snapshot", "kind", "ref_key"], "left_anti"
    )
    joined = lookup(
        unmatched.withColumn("number", _normalize_numeric_key("ref_key")),
        normalized_keys.distinct(),
        normalized_keys.columns[:3],
    )
    return joined.select(
        *key_counts.columns, F.col("listed").isNotNull().alias("repairable")
    )


def field_profile(records: DataFrame) -> DataFrame:
    """Profile landed records by folder, kind and ``field_no``, counting blank, padded and distinct values.

    ``max_length`` is reported with the first record of that length. Comparing against the previous month's profile
    reveals shifted or emptied columns. Values are pre-aggregated by file and length, so only those counts and the
    distinct values are shuffled.
    """
    group_cols = ["folder", "kind", "field_no"]
    values = records.select(
        "folder", "kind", "file_path", "src_line", F.posexplode("fields")
    ).withColumns(
        {
            "field_no": F.col("pos") + 1,
            "value": strip("col"),
            "size": F.length("col").cast("bigint"),
        }
    )
    conditions = {
        "n_values": "true",
        "n_blank": "value = ''",
        "n_padded": "value != col",
    }
    count_exprs = (
        F.expr(f"count_if({condition})").alias(name)
        for name, condition in conditions.items()
    )
    counts_by_length = values.groupBy(*group_cols, "file_path", "size").agg(
        *count_exprs, F.min("src_line").alias("src_line")
    )
    longest = F.min(F.struct(-F.col("size"), "file_path", "src_line", "size")).alias(
        "longest"
    )
    distinct_counts = values.groupBy(*group_cols).agg(
        F.expr("count(DISTINCT nullif(value, ''))").alias("n_distinct")
    )
    return (
        counts_by_length.groupBy(*group_cols)
        .agg(*(F.sum(name).alias(name) for name in conditions), longest)
        .join(distinct_counts, group_cols)
        .selectExpr(
            *group_cols,
            *conditions,
            "n_distinct",
            "longest.size AS max_length",
            "longest.file_path AS longest_file",
            "longest.src_line AS longest_line",
        )
    )
