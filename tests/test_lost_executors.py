"""Results and metrics are unchanged when Spark recomputes lost shuffle output or retries a task."""

import pytest
from pyspark import TaskContext

from tallyline.jobs.word_counts import write_word_counts
from tallyline.operators.metrics import observe
from tallyline.operators.words import (
    count_words_observed,
    line_metrics,
    measure_text,
    text_metrics,
)
from tallyline.plans.catalog import QUERIES
from tallyline.sources.tables import read_table
from tests.support import assert_matches_sql, rows, run_sql, read_output_lines


def lose_shuffles_before_the_last_stage(df):
    """Simulate executor loss by running all but the final stage and then unregistering their shuffle output."""
    df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    spark_env = df.sparkSession._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return df


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    "name",
    ["report_mean", "stockout_spells", "out_of_order_mean", "word_frequency_ranks"],
)
def test_lost_shuffle_output_does_not_change_results(spark, awkward_tables, name):
    result = lose_shuffles_before_the_last_stage(
        QUERIES[name].run(spark, awkward_tables)
    )
    assert_matches_sql(result, awkward_tables, QUERIES[name].sql)


def test_recomputed_lines_are_not_double_counted_in_metrics(spark, awkward_tables):
    prose = read_table(spark, awkward_tables, "prose_lines")
    lines, scan_observation = observe(prose, line_metrics())
    counts, observation = count_words_observed(lines, text_metrics(9))
    rows(lose_shuffles_before_the_last_stage(counts))
    assert scan_observation.get["count_bytes"] == 2 * prose.count()
    assert observation.get == measure_text(prose, text_metrics(9)).first().asDict()


def test_task_retry_does_not_change_output_or_metrics(spark, awkward_tables, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this attempt is meant to fail")

    prose = read_table(spark, awkward_tables, "prose_lines")
    result = write_word_counts(
        prose.mapInArrow(fail_first_attempt, prose.schema),
        str(tmp_path),
        text_metrics(9),
    )
    expected = run_sql(awkward_tables, QUERIES["report_word_count"].sql)[
        "report_line"
    ].to_pylist()
    assert sorted(read_output_lines(tmp_path)) == sorted(expected)
    assert result.metrics == measure_text(prose, text_metrics(9)).first().asDict()
