"""DuckDB SQL fragments shared by the named queries' SQL equivalents."""

import string

IS_DATA_LINE = r"regexp_matches(line, '\w{3}\d{6}')"
IS_BLANK = r"regexp_full_match(line, '[\t-\r\x{85}\p{Z}]*')"
WORDS = "regexp_extract_all(line, '[a-zA-Z]+(''[a-z])?', 0)"
EVENT_ORDER = "event_time, received_at, reading_id"
NEWEST_FIRST = "event_time DESC, received_at DESC, reading_id DESC"

USABLE_CTE = """usable AS (
    SELECT * FROM stock_readings WHERE item_id IS NOT NULL AND event_time IS NOT NULL AND qty IS NOT NULL
)"""

# ``parsed`` holds all report lines, ``records`` the data lines with an item ID, and ``readings`` the valid records.
REPORTS_CTE = rf"""split AS (
    SELECT *,
           CASE WHEN line <> '' AND regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))*') THEN
               list_transform(
                   regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1),
                   lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field))
           END AS fields
    FROM report_lines
), parsed AS (
    SELECT *, fields[2] AS item_id, fields[3] AS description,
           CASE WHEN regexp_full_match(
                    fields[1], '\d{{4}}-\d\d-\d\dT([01]?\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,9}})?')
                THEN try_cast(regexp_replace(fields[1], '(\.\d{{3}})\d+', '\1') AS TIMESTAMP)
           END AS event_time,
           CASE WHEN regexp_full_match(fields[4], '[+-]?\d+') THEN try_cast(fields[4] AS BIGINT) END AS qty
    FROM split
), records AS (
    SELECT * FROM parsed WHERE {IS_DATA_LINE} AND item_id IS NOT NULL
), readings AS (
    SELECT * FROM records WHERE event_time IS NOT NULL AND qty IS NOT NULL
)"""

MEAN_QTY = "sum(qty)::DOUBLE / count(*)"

RECORD_LINE = "item_id || ': ' || array_to_string(fields, '|')"


def normalize_text(text_col: str) -> str:
    """Return SQL that trims leading and trailing spaces and uppercases ASCII letters only."""
    return f"translate(trim({text_col}, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


def window_start(time_col: str, window_size: str = "30 DAY") -> str:
    """Return SQL for the start of the tumbling window that contains ``time_col``."""
    return f"time_bucket(INTERVAL {window_size}, {time_col}, TIMESTAMP '1970-01-01')"


def windowed_word_counts_cte(window_size: str) -> str:
    """Return the ``counts`` CTE, which counts the words in ``timed_lines`` per window."""
    return f"""counts AS (
    SELECT {window_start("event_time", window_size)} AS window_start, word,
           count(*) AS word_count, min(event_time) AS first_event_time
    FROM (SELECT event_time, unnest({WORDS}) AS word FROM timed_lines WHERE event_time IS NOT NULL)
    GROUP BY ALL
)"""


def small_words(small_word_limit: int) -> str:
    """Return SQL that counts the words in a line that are shorter than ``small_word_limit``."""
    return f"len(list_filter({WORDS}, lambda word: length(word) < {small_word_limit}))"


def line_metrics(small_word_limit: int) -> str:
    """Return SQL aggregates for blank lines, small words and line lengths in bytes."""
    return f"""count(*) FILTER ({IS_BLANK}) AS blank_lines,
       coalesce(sum({small_words(small_word_limit)}), 0)::BIGINT AS small_words,
       count(line) AS n_lines, coalesce(sum(strlen(line)), 0)::BIGINT AS sum_bytes,
       min(strlen(line)) AS min_bytes, max(strlen(line)) AS max_bytes"""


def time_suffix(time_col: str) -> str:
    """Return SQL that formats the timestamp suffix of a report line."""
    return f"strftime({time_col}, ' (%Y-%m-%d %H:%M:%S +0000 UTC)')"


def mean_line(mean_col: str) -> str:
    """Return SQL that formats the report line for a mean.

    The mean uses the fewest digits that round-trip as a 32-bit float, without scientific notation.
    """
    abs_mean = f"abs({mean_col})::FLOAT"
    candidates = f"list_transform(range(9), lambda decimals: printf('%.' || decimals || 'e', {abs_mean}::DOUBLE))"
    digits = "replace(split_part(text, 'e', 1), '.', '')"
    exponent = "split_part(text, 'e', 2)::INTEGER"
    return f"""item_id || ': ' || if({mean_col} < 0, '-', '') || list_transform(
           list_filter({candidates}, lambda text: text::FLOAT = {abs_mean}),
           lambda text: CASE
               WHEN {exponent} < 0 THEN '0.' || repeat('0', -{exponent} - 1) || {digits}
               WHEN {exponent} + 1 >= length({digits}) THEN rpad({digits}, {exponent} + 1, '0')
               ELSE left({digits}, {exponent} + 1) || '.' || substr({digits}, {exponent} + 2)
           END)[1] || {time_suffix("first_event_time")}"""


def pairwise_mean(order: str) -> str:
    """Return a SQL aggregate that folds ``(a + b) / 2`` over the ordered quantities using 32-bit floats."""
    return f"list_reduce(list(qty::FLOAT ORDER BY {order}), lambda a, b: ((a + b) / 2)::FLOAT)"


def windowed_count_line(window_size: str) -> str:
    """Return SQL that formats a row of ``windowed_word_counts_cte`` as a report line."""
    window_end = f"window_start + INTERVAL {window_size}"
    return f"""strftime(first_event_time, '%H:%M:%S.%g') || '@[' || epoch_ms(window_start) || ':'
       || epoch_ms({window_end}) || ') ' || strftime({window_end} - INTERVAL 1 MILLISECOND, '%H:%M:%S.%g')
       || ' ' || word || ': ' || word_count"""
