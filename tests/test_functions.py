"""Column functions: value rules and their edge cases."""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote


from billwise.functions.text import is_whole_number
from billwise.sources.responses import parse_sponsor_responses
from billwise.functions import (
    bill_label,
    canonical_url,
    contains_any,
    display_default,
    is_calendar_date,
    list_or_default,
    null_placeholders,
    percent_encode_uri,
    status_as_int,
    strip_spaces,
)


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_status_as_int(spark):
    values = ["4", "4.0", " 4 ", "\t4\n", "", None, "N/A", "4.5", "1e1", "-2", "NaN", "Infinity", "4d", "99999999999"]
    got = [r[0] for r in one_column(spark, values).select(status_as_int("v")).collect()]
    assert got == [4, 4, 4, 4, None, None, None, None, 10, -2, None, None, None, None]


def test_is_calendar_date(spark):
    values = ["2025-02-28", "2025-02-30", "0000-00-00", None, "2025-2-3", "2024-02-29", " 2025-01-01"]
    got = [r[0] for r in one_column(spark, values).select(is_calendar_date("v")).collect()]
    assert got == [True, False, False, False, False, True, False]


def test_contains_any_is_case_sensitive_substring(spark):
    rows = [("Energy storage", None), ("bioenergy", None), (None, "zero-emission cars"), ("ｅｎｅｒｇｙ", "x"), (None, None)]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(contains_any(["a", "b"], ["energy", "emission"])).collect()]
    assert got == [False, True, True, False, False]


def test_canonical_url_example_and_idempotence(spark):
    marker = "assembly.example.org"
    values = [
        "https://a07.assembly.example.org/x/https://assembly.example.org/p.jpg",
        "https://photos.example.com/a.jpg",
        None,
        "http://assembly.example.org",
    ]
    once = one_column(spark, values).select(canonical_url("v", marker).alias("v"))
    twice = once.select(canonical_url("v", marker).alias("v"))
    got = [r[0] for r in once.collect()]
    assert got == [
        "https://www.assembly.example.org/p.jpg",
        "https://photos.example.com/a.jpg",
        None,
        "https://www.assembly.example.org",
    ]
    assert [r[0] for r in twice.collect()] == got


def test_null_placeholders(spark):
    values = ["N/A", "n/a", "NA", "NULL", "null", "NaN", "nan", "None", "", " ", "07", "n/a "]
    got = [r[0] for r in one_column(spark, values).select(null_placeholders("v")).collect()]
    assert got == [None] * 9 + [" ", "07", "n/a "]


def test_percent_encode_matches_uri_component_rules(spark):
    # Made-up addresses for the test.
    values = ["482 Mission St,\nSuite 227", "Café \"Öl\" (2nd) ~ *!'", "a+b&c=d/é", "中文"]
    got = [r[0] for r in one_column(spark, values).select(percent_encode_uri("v")).collect()]
    assert got == [quote(v, safe="-_.!~*'()") for v in values]


def test_strip_spaces_keeps_tabs_and_case(spark):
    got = [r[0] for r in one_column(spark, ["AB 12", " sb\t7 ", None]).select(strip_spaces("v")).collect()]
    assert got == ["AB12", "sb\t7", None]


def test_display_rules(spark):
    df = spark.createDataFrame([("AB1", "Title", ""), ("AB2", "", None), ("AB3", None, "x")], "n string, t string, d string")
    got = df.select(bill_label("n", "t"), display_default("d")).collect()
    assert [tuple(r) for r in got] == [("AB1: Title", "N/A"), ("AB2", "N/A"), ("AB3", "x")]
    arrays = spark.createDataFrame([(["b", "a"],), ([],), (None,)], "a array<string>")
    assert [r[0] for r in arrays.select(list_or_default("a")).collect()] == ["b; a", "No committees listed", "No committees listed"]


def test_response_bodies(spark):
    """Bodies are made up for the test; each comes with whether it is JSON and whether it is usable."""
    whole = '{"results": [{"id": "a"}]}'
    bodies = {
        whole: (True, True),
        '{"results": [], "results": [{"id": "a"}]}': (True, True),
        whole[:-1]: (False, False),
        whole + " x": (False, False),
        whole + ", {}": (False, False),
        whole.replace('"', "'"): (False, False),
        "": (False, False),
        "<html></html>": (False, False),
        '{"results": "none"}': (True, False),
        "[]": (True, False),
        None: (False, False),
    }
    rows = spark.createDataFrame([(200, b) for b in bodies], "http_status int, body string")
    got = {r.body: (r.json_ok, r.usable) for r in parse_sponsor_responses(rows).collect()}
    assert got == bodies


def test_whole_numbers_of_any_size(spark):
    texts = {"4": True, " 4.0 ": True, "99999999999": True, "1" + "0" * 30: True, "4.5": False, "x": False, "": False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "status string")
    assert {r.status: r.whole for r in rows.select("status", is_whole_number("status").alias("whole")).collect()} == texts
