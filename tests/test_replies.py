"""Tests for parsing geocoder responses. All response bodies, including the malformed ones, are synthetic."""

import json

from firmatlas.operators.replies import parse_replies
from tests.support import as_dicts

INSIDE = {"lat": "-23.15", "lon": "-52.25"}
OUTSIDE = {"lat": "-23.14", "lon": "-52"}


def status(status_code, *locations, **extra_fields):
    return json.dumps(
        {
            "status": status_code,
            "results": [{"geometry": {"location": location}} for location in locations],
            **extra_fields,
        }
    )


# Maps (response format, HTTP status, body) to the expected (outcome, latitude or error text).
CASES = {
    ("list", 200, json.dumps([OUTSIDE, {"lat": "x", "lon": "1"}, 7, INSIDE])): (
        "hit",
        -23.15,
    ),
    ("list", 200, '[{"lat": "0", "lat": "-23.2", "lon": "-52"}]'): ("hit", -23.2),
    ("list", 200, json.dumps([OUTSIDE])): ("miss", None),
    ("list", 399, "[]"): ("miss", None),
    ("list", 400, json.dumps([INSIDE])): ("error", "http"),
    ("list", None, None): ("error", "http"),
    ("list", 200, json.dumps([INSIDE]) + "x"): ("error", "json"),
    ("list", 200, json.dumps(INSIDE)): ("error", "json"),
    ("first", 200, json.dumps([OUTSIDE, INSIDE])): ("hit", -23.14),
    ("first", 200, json.dumps([None, INSIDE])): ("error", "place"),
    ("list", 200, json.dumps([INSIDE]) + ',null],"x":[1'): ("error", "json"),
    (
        "status",
        200,
        status(
            "OK", results='[{"geometry": {"location": {"lat": -23.3, "lng": -52}}}]'
        ),
    ): ("miss", None),
    ("first", 200, "[]"): ("miss", None),
    (
        "status",
        200,
        status("OK", {"lat": "-23.2", "lng": "-52"}, {"lat": -23.3, "lng": -52}),
    ): ("hit", -23.3),
    ("status", 200, status("OK", {"lat": 0, "lng": 0})): ("miss", None),
    ("status", 200, status("ZERO_RESULTS", {"lat": -23.3, "lng": -52})): ("miss", None),
    ("status", 200, status("DENIED", error_message="no key")): ("error", "no key"),
    ("status", 200, status("DENIED", error_message="")): ("error", "DENIED"),
    ("status", 200, "{}"): ("error", "erro desconhecido"),
    ("status", 200, status("OK")[:-1]): ("error", "json"),
}


def test_parse_replies_returns_expected_outcomes(make):
    rows = [
        {"reply_id": n, "reply_form": f, "http_status": s, "body": b}
        for n, (f, s, b) in enumerate(CASES)
    ]
    parsed_rows = sorted(
        as_dicts(parse_replies(make("geocode_replies", *rows))),
        key=lambda reply: reply["reply_id"],
    )
    actual = [
        (
            row["outcome"],
            row["place"]["latitude"] if row["place"] else row["error_text"],
        )
        for row in parsed_rows
    ]
    assert dict(zip(CASES, actual)) == CASES
