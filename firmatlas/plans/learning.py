"""Jobs that train models on the registry and store them in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.points import in_box, is_precise
from firmatlas.operators import divisions, territories
from firmatlas.plans.runs import Outcome, Run
from firmatlas.settings import REGION_BOX, BoundingBox

# One in every N rows is held out from training for model evaluation.
HOLDOUT_INTERVAL = 5


def plan_territories(run: Run, box: BoundingBox = REGION_BOX) -> Outcome:
    """Cluster the region's precise points into twelve territories and publish the centres to ``territory_centres``."""
    warehouse = run.warehouse
    points = warehouse.registry.read().where(is_precise() & in_box(box))

    def fit_centres() -> DataFrame:
        centre_rows = [
            (territory_id, *centre)
            for territory_id, centre in enumerate(territories.fit_centres(points))
        ]
        return warehouse.spark.createDataFrame(
            centre_rows, "territory int, latitude double, longitude double"
        )

    centres_df = run.publish(
        warehouse.table("territory_centres"), "territories", fit_centres
    ).rows
    centres = [(row.latitude, row.longitude) for row in sorted(centres_df.collect())]
    return run.finish(
        "plan territories",
        territories.assign_nearest_centres(points, centres),
        centres_df,
        centres=len(centres),
    )


def train_division_model(run: Run) -> Outcome:
    """Train ``division_model`` to predict the business division from names, and score all non-training rows.

    The report compares holdout accuracy with a baseline that always predicts the most frequent division.
    """
    warehouse = run.warehouse
    rows = warehouse.registry.read().withColumn("division", divisions.division())
    is_training = F.col("division").isNotNull() & (F.col("id") % HOLDOUT_INTERVAL != 0)
    model = run.publish(
        warehouse.table("division_model"),
        "train",
        lambda: divisions.train(rows.where(is_training)),
    ).rows
    correct_counts = {
        "accuracy": F.expr("count_if(division = predicted)"),
        "baseline_accuracy": F.count_if(
            F.col("division") == next(iter(divisions.get_prior_scores(model)))
        ),
    }
    metrics = {"held_out": F.count("division"), **correct_counts}
    predictions = run.save(
        "predict", lambda: divisions.predict(rows.where(~is_training), model), metrics
    )
    holdout_count = predictions.counts["held_out"]
    accuracies = {
        name: predictions.counts[name] / holdout_count if holdout_count else None
        for name in correct_counts
    }
    return run.finish(
        "learn divisions", predictions.rows, model, held_out=holdout_count, **accuracies
    )
