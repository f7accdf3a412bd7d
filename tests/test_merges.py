"""Merges produce the same tables regardless of how batches are split, replayed or interrupted."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyline.jobs import merges
from tallyline.plans import merges as plans
from tallyline.sources.keyed_table import KeyedTable
from tallyline.sources.tables import read_table
from tests.support import assert_matches_sql, make_df, physical_plan, rows


def test_register_upsert_is_idempotent(spark, awkward_tables, tmp_path):
    def merge():
        merges.initialize_register(
            read_table(spark, awkward_tables, "stock_register"), str(tmp_path)
        )
        return rows(
            merges.upsert_register(
                read_table(spark, awkward_tables, "stock_readings"), str(tmp_path)
            )
        )

    first_result = merge()
    assert {row[-1] for row in first_result} == {"inserted", "updated", "kept"}
    assert merge() == [(*row[:-1], "kept") for row in first_result]
    assert rows(merges.read_register(spark, str(tmp_path))) == [
        row[:-1] for row in first_result
    ]


def test_window_means_are_independent_of_batching_and_replays(
    spark, awkward_tables, tmp_path
):
    readings = read_table(spark, awkward_tables, "stock_readings")
    for bucket in (2, 0, 1, 0):
        batch = readings.filter(F.pmod("reading_id", F.lit(3)) == bucket)
        merged = merges.merge_window_means(batch, str(tmp_path), f"third {bucket}")
    expected_sql = f"""
        SELECT * REPLACE (mean_qty AS old_mean_qty, 0::BIGINT AS n_added) FROM ({plans.RESTATE_WINDOW_MEANS_SQL})
    """
    assert_matches_sql(merged.drop("window_end"), awkward_tables, expected_sql)


def test_word_count_merge_resumes_from_unmerged_days(
    spark, awkward_tables, tmp_path, monkeypatch
):
    lines = read_table(spark, awkward_tables, "timed_lines")
    merges.merge_daily_word_counts(
        lines.filter(F.day("received_at") == 12), str(tmp_path), before=date.max
    )
    attempted_batches = []
    original_publish = KeyedTable._publish

    def interrupt_second_commit(table, commit):
        attempted_batches.append(commit.batch_names[-1])
        if len(attempted_batches) == 2:
            raise InterruptedError
        original_publish(table, commit)

    monkeypatch.setattr(KeyedTable, "_publish", interrupt_second_commit)
    with pytest.raises(InterruptedError):
        merges.merge_daily_word_counts(lines, str(tmp_path), before=date.max)
    merged = merges.merge_daily_word_counts(lines, str(tmp_path), before=date.max)
    assert attempted_batches == ["2024-03-10", "2024-03-11", "2024-03-11"]
    assert_matches_sql(merged, awkward_tables, plans.MERGE_WORD_COUNTS_SQL)


def test_possibly_incomplete_day_is_not_merged(spark, tmp_path):
    def make_lines(*day_hour_pairs):
        data = [("word", datetime(2024, 3, *day_hour)) for day_hour in day_hour_pairs]
        return make_df(spark, data, "line string, received_at timestamp_ntz")

    day = date(2024, 3, 9)
    assert rows(merges.merge_daily_word_counts(make_lines((9, 8)), str(tmp_path))) == []
    complete_lines = make_lines((9, 8), (9, 20), (10, 1))
    assert rows(merges.merge_daily_word_counts(complete_lines, str(tmp_path))) == [
        ("word", 2, day, day)
    ]
    assert merges.count_unmerged_lines(complete_lines, str(tmp_path)) == {}
    assert merges.count_unmerged_lines(
        complete_lines.union(make_lines((9, 23))), str(tmp_path)
    ) == {day: 1}


def test_merged_days_filter_is_pushed_down(spark, awkward_tables):
    merged_days = [date(2024, 3, 9), date(2024, 3, 10), date(2024, 3, 12)]
    unmerged_lines = read_table(spark, awkward_tables, "timed_lines").filter(
        ~merges._is_received_on(merged_days)
    )
    assert rows(unmerged_lines.select(F.to_date("received_at")).distinct()) == [
        (date(2024, 3, 11),)
    ]
    assert "PushedFilters: [Or(LessThan(received_at" in physical_plan(unmerged_lines)
