from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from curul.functions import parsing
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently

UUID = "0a1b2c3d-aaaa-bbbb-cccc-0123456789ab"

# Each case holds a parser, valid inputs with their expected values, and deliberately malformed inputs it must reject.
CASES = {
    "date": (
        parsing.parse_date,
        {
            "2024-02-29": date(2024, 2, 29),
            "0001-01-01": date(1, 1, 1),
            "1582-10-10": date(1582, 10, 10),
        },
        [
            "2023-02-29",
            "0000-01-01",
            "2024-2-29",
            " 2024-2-29",
            "2024-02-29\n",
            "2024-02-9T",
            "+024-01-01",
            "2024",
        ],
    ),
    "time": (
        parsing.parse_time,
        {"00:00:00": "00:00:00", "23:59:59": "23:59:59"},
        [
            "24:00:00",
            "09:60:00",
            "09:00:60",
            "9:15:00",
            "09:15",
            "09.15.00",
            "09:15:00\n",
        ],
    ),
    "month": (
        parsing.parse_month,
        {"2024-02-29": "2024-02"},
        ["2024-02-30", "2024-02"],
    ),
    "number": (
        parsing.parse_number,
        {"007": 7, "9" * 18: 10**18 - 1},
        ["1" * 19, "-7", "+7", "7 ", "7.0", "٧"],
    ),
    "smallint": (
        partial(parsing.parse_integer, width="smallint"),
        {"-32768": -32768, "01": 1},
        ["32768", "+1", "-"],
    ),
    "boolean": (
        parsing.parse_boolean,
        {"TRUE": True, "FALSE": False},
        ["true", "1", "TRUEFALSE"],
    ),
    "uuid": (
        parsing.parse_uuid,
        {UUID.upper(): UUID},
        [UUID[:-1], UUID.replace("-", ""), UUID.replace("a", "g")],
    ),
    "money": (
        parsing.parse_money,
        {
            " 1,234.50 ": Decimal("1234.50"),
            "No registra": Decimal(0),
            "-0.005": Decimal("-0.01"),
        },
        ["no registra", " No", "1.", ".5", "1e3", "1 000", "9999999999.995"],
    ),
}


@pytest.mark.parametrize("kind", CASES)
def test_parses_valid_input_and_returns_null_otherwise(apply, kind):
    parser, valid_cases, invalid_inputs = CASES[kind]
    expected = {**valid_cases, **dict.fromkeys([*invalid_inputs, "", None])}
    assert apply(parser, expected) == expected
