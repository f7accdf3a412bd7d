"""Inventory tests on small synthetic datasets with hand-computed results. A 30-day window starts on day 0."""

from datetime import datetime, timedelta

import pytest

from tallyline.inventory import audit, feed, items, movements, stock
from tallyline.inventory.parsing import parse_counts, parse_readings
from tallyline.sources.tables import LINE_ORDER, SCHEMAS
from tallyline.text.hourly import late_line_losses
from tests.support import assert_rows, make_df

pytestmark = pytest.mark.usefixtures("tiny_slices")


def day(offset):
    return None if offset is None else datetime(2024, 2, 17) + timedelta(days=offset)


def make_readings(spark, *readings, item="NUT"):
    """Build a stock readings DataFrame from (reading ID, day, quantity[, description]) tuples, arriving in ID order."""
    data = [
        (
            reading_id,
            day(offset),
            item,
            (*description, "Nuts")[0],
            qty,
            day(100 + reading_id),
        )
        for reading_id, offset, qty, *description in readings
    ]
    return make_df(spark, data, SCHEMAS["stock_readings"])


def report_lines(spark, *files):
    data = [
        (file_id, *line)
        for file_id, lines in enumerate(files)
        for line in enumerate(lines, start=1)
    ]
    return make_df(spark, data, SCHEMAS["report_lines"])


def format_csv_record(day_offset, item, qty):
    return f"{day(day_offset).isoformat()},{item},x,{qty}"


def test_stock_movement_is_assigned_to_window_of_later_reading(spark):
    readings_df = make_readings(
        spark,
        (1, 0, 10),
        (2, 5, 25),
        (2, 5, 25),
        (3, 10, 20),
        (4, 12, None),
        (5, 31, 5),
        (6, 40, 8),
    )
    assert_rows(
        movements.compute_stock_movements(readings_df),
        [("NUT", day(0), 15, 5, 1), ("NUT", day(30), 3, 15, 1)],
    )


def test_time_weighted_mean_weights_readings_by_duration(spark):
    # Quantity 10 is valid for 10 days. Quantity 40 is valid for 30: the last 20 of one window and the first 10 of the next.
    means_df = movements.compute_time_weighted_means(
        make_readings(spark, (1, 0, 10), (2, 10, 99), (3, 10, 40))
    )
    assert_rows(
        means_df,
        [("NUT", day(0), 30.0, 30 * 86400.0), ("NUT", day(30), 40.0, 10 * 86400.0)],
    )


def test_stockout_ends_at_next_positive_reading(spark):
    readings_df = make_readings(
        spark, (1, 0, 4), (2, 1, 0), (2, 1, 0), (3, 2, -1), (4, 3, 6), (5, 9, 0)
    )
    assert_rows(
        movements.stockout_spells(readings_df),
        [("NUT", 2, day(1), day(3), 2), ("NUT", 5, day(9), None, 1)],
    )


def test_daily_stock_forward_fills_latest_reading_until_superseded_or_expired(spark):
    readings_df = make_readings(spark, (1, 0, 9), (2, 0.5, 4), (3, 1, 0)).union(
        make_readings(spark, (4, 0, 5), (5, 4, 7), item="BLT")
    )
    expected_totals = [
        (0, 2, 9, 0),
        (1, 2, 5, 1),
        (2, 1, 0, 1),
        (4, 1, 7, 0),
        (5, 1, 7, 0),
    ]
    assert_rows(
        stock.compute_daily_stock_on_hand(readings_df, valid_days=2),
        [(day(offset).date(), *rest) for offset, *rest in expected_totals],
    )


def test_outliers_exceed_six_median_absolute_deviations(spark):
    # The median is 12. The absolute deviations (0, 1, 1, 2, 2, 12, 108) have median 2, so 24 is exactly at the threshold and is not flagged.
    readings_df = make_readings(
        spark,
        *((i, i, qty) for i, qty in enumerate([10, 10, 11, 12, 13, 24, 120])),
        (6, 6, 120),
    )
    assert_rows(
        feed.find_quantity_outliers(readings_df), [(6, "NUT", day(6), 120, 12, 2)]
    )


def test_duplicate_files_have_identical_lines_in_same_order(spark):
    assert_rows(
        audit.find_duplicate_files(report_lines(spark, "ab", "ba", "ab", "a", "ab")),
        [(2, 0, 2), (4, 0, 2)],
    )


def test_pairwise_mean_error_is_difference_from_true_mean(spark):
    lines_df = report_lines(
        spark,
        [format_csv_record(3, "NUT000001", 10), format_csv_record(2, "NUT000001", 20)],
        [format_csv_record(1, "NUT000001", 60)],
    )
    errors_df = audit.compute_pairwise_mean_errors(parse_readings(lines_df), LINE_ORDER)
    assert_rows(errors_df, [("NUT000001", day(0), 3, 30.0, 37.5, 7.5)])


def test_late_line_is_dropped_once_watermark_reaches_window_end(spark):
    event_times = [datetime(2024, 3, 9, *time) for time in ((8, 10), (9, 30), (8, 50))]
    lines_df = make_df(
        spark,
        zip(range(3), event_times, ["a", "b c", "d e f"]),
        "n int, event_time timestamp_ntz, line string",
    )
    losses_df = late_line_losses(
        lines_df, arrival=["n"], waits=[timedelta(minutes=30), timedelta(minutes=31)]
    )
    assert_rows(losses_df, [(1800, 1, 3, 3, 6), (1860, 0, 0, 3, 6)])


def test_reverted_description_starts_new_version(spark, tmp_path):
    descriptions = [
        (0, " Nuts"),
        (1, "NUTS "),
        (2, "  "),
        (3, None),
        (4, "Écrous"),
        (4, "écrous"),
        (None, "x"),
        (9, "nuts"),
    ]
    readings_df = make_readings(
        spark,
        *(
            (i, offset, None, description)
            for i, (offset, description) in enumerate(descriptions)
        ),
        (1, 1, None, "NUTS "),
    )
    expected = [
        ("NUT", 1, " Nuts", day(0), day(4), 2),
        ("NUT", 2, "Écrous", day(4), day(4), 1),
        ("NUT", 3, "écrous", day(4), day(9), 1),
        ("NUT", 4, "nuts", day(9), None, 1),
    ]
    for _ in range(2):
        assert_rows(
            items.write_description_history(readings_df, str(tmp_path)), expected
        )


def test_item_id_suggestion_requires_unique_closest_match(spark):
    item_master_df = make_df(
        spark,
        zip(["NUT100", "NUT101", "BLT200", " blt200", "É", "WSH300"]),
        "item_id string",
    )
    reported_ids = [
        "NUT100",
        "nut100 ",
        "nut100 ",
        "NUT10",
        "Blt200",
        "WSH3000",
        "WSH30",
        "WXH300",
        "WHS300",
        "é",
        "",
    ]
    counts_df = parse_counts(
        report_lines(
            spark,
            [format_csv_record(0, item, 1) for item in reported_ids],
            [format_csv_record(0, "NUT1", "many")],
        )
    )
    expected = [
        ("nut100 ", 2, 0, 1, "NUT100"),
        ("NUT10", 1, 1, 2, None),
        ("Blt200", 1, 0, 2, None),
        *((item, 1, 1, 1, "WSH300") for item in ("WSH3000", "WSH30", "WXH300")),
        ("WHS300", 1, None, 0, None),
        *((item, 1, 1, 1, "É") for item in ("é", "")),
    ]
    assert_rows(items.suggest_item_ids(counts_df, item_master_df), expected)


def test_as_of_join_matches_latest_reading_at_or_before_report_time(spark):
    readings_df = make_readings(
        spark, (1, 2, 10), (3, 5, 30), (3, 5, 30), (2, 5, 20), (4, 6, None), (5, 99, 50)
    )
    report_rows = [
        (0, "NUT", day(1)),
        (1, "NUT", day(2)),
        (2, "NUT", day(5)),
        (3, "NUT", day(90)),
        (4, "BLT", day(5)),
    ]
    reports_df = make_df(
        spark, report_rows, "n int, item_id string, event_time timestamp_ntz"
    )
    expected_matches = [
        (None,) * 3,
        (1, day(2), 10),
        (3, day(5), 30),
        (3, day(5), 30),
        (None,) * 3,
    ]
    assert_rows(
        feed.join_feed_stock_as_of(reports_df, readings_df, ["n"]),
        map(tuple.__add__, report_rows, expected_matches),
    )
