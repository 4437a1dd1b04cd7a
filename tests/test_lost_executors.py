"""Tests that job results and reports are unchanged when shuffle output is lost, as on executor failure."""

import pytest

from firmatlas.plans import loading
from firmatlas.plans.runs import Run
from firmatlas.queries import reports
from firmatlas.sources.inputs import read_input
from tests.support import (
    LARGE_TABLE_CONF,
    as_dicts,
    assert_same_rows,
    configured,
    losing_shuffle_output,
)


def loaded_with_report(spark, tables):
    outcome = loading.load_rows(
        Run.trial(spark, tables), read_input(spark, tables, "staged_loads")
    )
    return [{**row, **outcome.report} for row in as_dicts(outcome.rows)]


@pytest.mark.parametrize("job", [reports.registry_sorted_pages, loaded_with_report])
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_tables, job):
    expected = as_dicts(job(spark, small_tables))
    many_partitions_conf = {
        **LARGE_TABLE_CONF,
        "spark.sql.shuffle.partitions": 6 * spark.sparkContext.defaultParallelism,
    }
    with configured(spark, many_partitions_conf), losing_shuffle_output(spark):
        assert_same_rows(job(spark, small_tables), expected)
