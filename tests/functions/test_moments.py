from pyspark.sql.functions import expr, unix_micros

from curul.functions.moments import extract_date, event_time, format_month, format_time
from curul.functions.parsing import parse_timestamp
from tests.comparison import assert_rows
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently

# The second case falls in a DST gap of the test session's time zone, and the third in the Julian-Gregorian cutover gap.
DATE_TIME_CASES = [
    ("0001-01-01", "00:00:00"),
    ("2022-03-27", "02:30:00"),
    ("1582-10-10", "23:59:59"),
]


def test_timestamp_round_trips_date_and_time(frame):
    invalid = [
        ("2022-03-27 02:30:00", ""),
        ("2023-02-29", "02:30:00"),
        ("2022-03-27", None),
    ]
    parsed = frame("day string, time string", DATE_TIME_CASES + invalid).select(
        parse_timestamp("day", "time").alias("at")
    )
    parts = parsed.dropna().select(
        extract_date("at").cast("string"), format_time("at"), format_month("at")
    )
    assert_rows(parts, [(day, time, day[:7]) for day, time in DATE_TIME_CASES])


def test_event_time_is_after_epoch_and_preserves_intervals(frame):
    parsed = parse_timestamp("day", "time")
    start, end = (
        unix_micros(event_time(ts))
        for ts in (parsed, parsed + expr("INTERVAL 3600.000001 SECONDS"))
    )
    assert_rows(
        frame("day string, time string", DATE_TIME_CASES).select(
            start > 0, end - start
        ),
        [(True, 3_600_000_001)] * 3,
    )
