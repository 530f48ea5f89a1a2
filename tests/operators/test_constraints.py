import pytest

from curul.functions.parsing import parse_number
from curul.operators.constraints import (
    ForeignKey,
    Key,
    Unique,
    ValidationError,
    check,
    raise_on_violations,
    max_length,
    not_null,
    find_invalid_values,
    parseable,
)
from tests.comparison import assert_rows


@pytest.fixture
def tables(frame):
    child_rows = [
        ("007", "😀😀"),
        ("8", "abc"),
        ("8", "abc"),
        ("x", None),
        (None, None),
    ]
    return {
        "parent": frame("id bigint", [(7,), (7,), (None,)]),
        "child": frame("id string, name string", child_rows),
        "empty": frame("id bigint", []),
    }


def test_counts_violations_for_each_constraint_type(tables):
    constraints = [
        not_null("child", "name", given="id"),
        max_length("child", "name", 2),
        parseable("child", "id", "number", parse_number),
        Unique(Key("parent", "id"), primary=True),
        Unique(Key("child", ("id", "name"))),
        Unique(Key("empty", "id")),
        ForeignKey(Key("child", "id", parse_number), Key("parent", "id")),
        ForeignKey(Key("parent", "id"), Key("empty", "id")),
    ]
    assert_rows(
        check(tables, constraints),
        [
            ("child", "name", "not_null", 4, 1),
            ("child", "name", "length", 3, 2),
            ("child", "id", "number", 4, 1),
            ("parent", "id", "primary_key", 3, 2),
            ("child", "id, name", "unique", 5, 1),
            ("empty", "id", "unique", 0, 0),
            ("child", "id", "foreign_key", 3, 2),
            ("parent", "id", "foreign_key", 2, 2),
        ],
    )


def test_reports_invalid_values_with_row_counts(tables):
    rules = [not_null("child", "name", culprit="id"), max_length("child", "name", 2)]
    assert_rows(
        find_invalid_values(tables, rules).select("rule", "value", "row_count"),
        [("not_null", "x", 1), ("not_null", None, 1), ("length", "abc", 2)],
    )


def test_violations_raise_validation_error_with_findings(tables):
    raise_on_violations(check(tables, [not_null("empty", "id")]))
    with pytest.raises(ValidationError) as exc_info:
        raise_on_violations(
            check(tables, [not_null("parent", "id"), max_length("child", "name", 3)])
        )
    assert [(row.table_name, row.violations) for row in exc_info.value.findings] == [
        ("parent", 1)
    ]
