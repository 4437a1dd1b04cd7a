"""Market analysis queries: monthly changes, leads, ownership, competitors and sales territories."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.operators import history, prospects
from firmatlas.operators.records import MonthlyFiles, get_latest_month
from firmatlas.plans import building, learning
from firmatlas.plans.runs import Run
from firmatlas.settings import REGION_CENTRE
from firmatlas.sources.inputs import read_input


def _read_latest_month_files(spark: SparkSession, data_dir: str) -> MonthlyFiles:
    files = building.read_monthly_files(spark, data_dir)
    return files.of_month(get_latest_month(files.establishments))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect establishments that were added, removed, closed, reopened, moved or otherwise changed in the latest month."""
    return history.detect_monthly_changes(read_input(spark, data_dir, "establishments"))


def establishment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each establishment's status, activity and location."""
    return building.record_history(
        Run.trial(spark), read_input(spark, data_dir, "establishments")
    ).rows


def opening_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count establishments opened per municipality, activity division and year, and how many are still active."""
    return history.build_opening_cohorts(
        _read_latest_month_files(spark, data_dir).establishments
    )


def related_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank activities by co-occurrence within establishments, for use in broadening an activity search."""
    return prospects.rank_related_activities(
        _read_latest_month_files(spark, data_dir).establishments
    )


def stale_registry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry rows that are absent or inactive in the latest month. These accumulate because loads never delete."""
    return history.find_stale_rows(
        read_input(spark, data_dir, "registry"),
        _read_latest_month_files(spark, data_dir).establishments,
    )


def new_leads_nearby(
    spark: SparkSession,
    data_dir: str,
    centre: tuple[float, float] = REGION_CENTRE,
    radius_km: float = 15,
) -> DataFrame:
    """Find newly registered establishments with an email or phone near ``centre`` (by default, the region's centre)."""
    establishments, registry = (
        read_input(spark, data_dir, name) for name in ("establishments", "registry")
    )
    return prospects.find_new_leads(
        establishments, registry, get_latest_month(establishments), *centre, radius_km
    )


def secondary_activity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the additional establishments a search for each activity would match by including secondary activities."""
    files = _read_latest_month_files(spark, data_dir)
    return prospects.count_establishments_by_activity(
        files.establishments, files.activities
    )


def company_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's active sites, cities and states, and identify its head office."""
    files = _read_latest_month_files(spark, data_dir)
    return prospects.compute_company_footprints(files.establishments, files.companies)


def approx_frequent_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent postal codes nationwide, to prioritize them for geocoding."""
    return prospects.find_frequent_postcodes(
        read_input(spark, data_dir, "establishments")
    )


def nearby_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count competitors with the same activity within 500 metres of each precisely geocoded establishment."""
    return prospects.count_competitors(read_input(spark, data_dir, "registry"))


def linked_company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies by shared emails and phone numbers so that each owner is contacted only once."""
    return prospects.group_companies_by_owner(read_input(spark, data_dir, "registry"))


def sales_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the region's precisely geocoded establishments into twelve compact territories, each with its centre."""
    assignments = learning.plan_territories(Run.trial(spark, data_dir)).rows
    return assignments.select("id", "territory", "centre_latitude", "centre_longitude")


def predict_activity_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the activity division from business names for unlabelled and held-out rows."""
    return learning.train_division_model(Run.trial(spark, data_dir)).rows
