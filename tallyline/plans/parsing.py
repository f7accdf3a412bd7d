"""Queries for each stage of parsing raw report lines into typed readings, plus data quality audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.inventory import audit, items, parsing
from tallyline.inventory.reports import get_latest_quantities
from tallyline.operators import aggregates, records
from tallyline.plans import sql
from tallyline.sources.tables import LINE_ORDER, read_table


def _read_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_lines")


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_records(_read_report_lines(spark, data_dir))


def regex_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report lines that match the item ID pattern, with their file ID and line number."""
    return parsing.data_lines(_read_report_lines(spark, data_dir))


REGEX_FILTER_SQL = (
    f"SELECT file_id, line_no, line FROM report_lines WHERE {sql.IS_DATA_LINE}"
)


def csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field of each report line that parses as strict CSV, including titles and headers."""
    fields = F.posexplode_outer("fields").alias("field_no", "field_value")
    return records.parse_csv(_read_report_lines(spark, data_dir)).select(
        *LINE_ORDER, fields
    )


CSV_RECORDS_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT file_id, line_no, (generate_subscripts(fields, 1) - 1)::INTEGER AS field_no,
       unnest(fields) AS field_value
FROM split
"""


def key_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's key (the item ID) and field count."""
    return _read_records(spark, data_dir).select(
        *LINE_ORDER, "item_id", F.array_size("fields").alias("n_fields")
    )


KEY_BY_FIELD_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT file_id, line_no, item_id, len(fields)::INTEGER AS n_fields FROM records
"""


def int_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item ID and quantity of each record with a valid integer quantity."""
    return parsing.with_quantity(_read_records(spark, data_dir)).select(
        *LINE_ORDER, "item_id", "qty"
    )


INT_MEASURE_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT file_id, line_no, item_id, qty FROM records WHERE qty IS NOT NULL
"""


def float_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer quantities as 32-bit floats, the input type of the pairwise mean."""
    quantities_df = records.float_measure(
        _read_records(spark, data_dir), parsing.QUANTITY_FIELD, "qty"
    )
    return quantities_df.select(*LINE_ORDER, "item_id", "qty")


FLOAT_MEASURE_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT file_id, line_no, item_id, qty::FLOAT AS qty FROM records WHERE qty IS NOT NULL
"""


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item ID and event time of each record with a valid timestamp."""
    return parsing.with_event_time(_read_records(spark, data_dir)).select(
        *LINE_ORDER, "item_id", "event_time"
    )


ASSIGN_EVENT_TIME_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT file_id, line_no, item_id, event_time FROM records WHERE event_time IS NOT NULL
"""


def count_per_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct report line to reveal duplicates."""
    return aggregates.count_per_element(_read_report_lines(spark, data_dir), ["line"])


COUNT_PER_ELEMENT_SQL = (
    "SELECT line, count(*) AS n_occurrences FROM report_lines GROUP BY line"
)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report lines that are not valid readings, each with the first validation check it fails."""
    return audit.rejected_lines(_read_report_lines(spark, data_dir))


REJECTED_LINES_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT file_id, line_no, line,
       CASE WHEN NOT {sql.IS_DATA_LINE} THEN 'no_id_pattern'
            WHEN fields IS NULL THEN 'bad_csv'
            WHEN item_id IS NULL THEN 'no_item_field'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN qty IS NULL THEN 'bad_quantity'
       END AS reason
FROM parsed
WHERE reason IS NOT NULL
"""


def report_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file's report date, valid and dropped line counts, and event-time range."""
    return audit.audit_files(
        _read_report_lines(spark, data_dir), read_table(spark, data_dir, "report_files")
    )


REPORT_FILE_AUDIT_SQL = rf"""
WITH {sql.REPORTS_CTE}, sizes AS (
    SELECT file_id, count(*) AS n_lines,
           arg_min(split_part(line, ',', 2), line_no) FILTER (line LIKE 'report date,%') AS stated
    FROM report_lines GROUP BY file_id
), periods AS (
    SELECT file_id, count(*) AS n_readings, min(event_time) AS first_event_time,
           max(event_time) AS last_event_time
    FROM readings GROUP BY file_id
)
SELECT file_id, file_name,
       if(regexp_full_match(stated, '\d{{4}}-\d\d-\d\d'), try_cast(stated AS DATE), NULL) AS report_date,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_readings, 0) AS n_readings,
       coalesce(n_lines, 0) - coalesce(n_readings, 0) AS n_dropped, first_event_time, last_event_time
FROM report_files FULL JOIN sizes USING (file_id) LEFT JOIN periods USING (file_id)
"""


def resent_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report files that are exact duplicates of an earlier file."""
    return audit.find_duplicate_files(_read_report_lines(spark, data_dir))


RESENT_REPORTS_SQL = """
SELECT file_id, min(file_id) OVER (PARTITION BY content) AS first_file_id, len(content) AS n_lines
FROM (SELECT file_id, list((line_no, line) ORDER BY line_no) AS content FROM report_lines GROUP BY file_id)
QUALIFY file_id <> first_file_id
"""


def suspect_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed item IDs that pass the permissive regex filter and become keys."""
    return audit.find_malformed_item_ids(_read_records(spark, data_dir))


SUSPECT_ITEM_IDS_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT item_id, count(*) AS n_records, count(DISTINCT file_id) AS n_files
FROM records
WHERE NOT regexp_full_match(item_id, '[A-Z]{{3}}[0-9]{{6}}')
GROUP BY item_id
"""


def latest_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose latest quantity differs between arrival order and event-time order."""
    return audit.find_latest_order_conflicts(
        parsing.parse_readings(_read_report_lines(spark, data_dir)), LINE_ORDER
    )


LATEST_ORDER_CONFLICTS_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT item_id,
       last(qty ORDER BY file_id, line_no) AS arrived_qty,
       last(event_time ORDER BY file_id, line_no) AS arrived_event_time,
       last(qty ORDER BY event_time, file_id, line_no) AS newest_qty,
       max(event_time) AS newest_event_time
FROM readings
GROUP BY item_id
HAVING arrived_qty <> newest_qty
"""


def pairwise_mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pairwise mean of reported quantities with the true mean, per item and 30-day window."""
    return audit.compute_pairwise_mean_errors(
        parsing.parse_readings(_read_report_lines(spark, data_dir)), LINE_ORDER
    )


PAIRWISE_MEAN_GAP_SQL = f"""
WITH {sql.REPORTS_CTE}, means AS (
    SELECT item_id, {sql.window_start("event_time")} AS window_start, count(*) AS n_readings,
           {sql.MEAN_QTY} AS mean_qty, {sql.pairwise_mean("file_id, line_no")} AS pairwise_qty
    FROM readings GROUP BY item_id, window_start
)
SELECT *, pairwise_qty - mean_qty AS gap FROM means
"""


def reconcile_reports_with_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each item's latest reported quantity with the stock register."""
    reported_df = get_latest_quantities(_read_records(spark, data_dir), LINE_ORDER)
    return audit.reconcile_with_register(
        reported_df, read_table(spark, data_dir, "stock_register")
    )


RECONCILE_REPORTS_WITH_REGISTER_SQL = f"""
WITH {sql.REPORTS_CTE}, reported AS (
    SELECT item_id, last(qty ORDER BY file_id, line_no) AS qty
    FROM records WHERE qty IS NOT NULL GROUP BY item_id
)
SELECT item_id, reported.qty AS reported_qty, stock_register.qty AS register_qty,
       CASE WHEN stock_register.item_id IS NULL THEN 'only_reported'
            WHEN reported.item_id IS NULL THEN 'only_registered'
            WHEN reported.qty = stock_register.qty THEN 'same'
            ELSE 'differs'
       END AS finding
FROM reported FULL JOIN stock_register USING (item_id)
"""


def match_unknown_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match reported item IDs that are missing from the register to registered IDs."""
    counts_df = parsing.parse_counts(_read_report_lines(spark, data_dir))
    return items.suggest_item_ids(
        counts_df, read_table(spark, data_dir, "stock_register")
    )


MATCH_UNKNOWN_ITEM_IDS_SQL = f"""
WITH {sql.REPORTS_CTE}, unknown AS (
    SELECT item_id, count(*) AS n_lines, {sql.normalize_text("item_id")} AS own
    FROM parsed ANTI JOIN stock_register USING (item_id)
    WHERE event_time IS NOT NULL AND qty IS NOT NULL
    GROUP BY item_id
), closest AS (
    SELECT unknown.item_id, registered_id, (own <> other)::INT AS distance
    FROM unknown, (SELECT item_id AS registered_id, {sql.normalize_text("item_id")} AS other FROM stock_register)
    WHERE list_bool_or(list_transform(range(length(own) + 1), lambda n: left(own, n) = left(other, n) AND (
        own[n + 2:] = other[n + 2:] OR own[n + 1:] = other[n + 2:] OR own[n + 2:] = other[n + 1:])))
    QUALIFY distance = min(distance) OVER (PARTITION BY unknown.item_id)
)
SELECT item_id, n_lines, min(distance) AS match_distance, count(registered_id) AS n_candidates,
       if(n_candidates = 1, min(registered_id), NULL) AS suggested_id
FROM unknown LEFT JOIN closest USING (item_id)
GROUP BY item_id, n_lines
"""
