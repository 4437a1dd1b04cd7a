"""Synthetic registry rows, cache entries and provider replies for the geocoding job tests."""

import json
from datetime import UTC, datetime, timedelta

NOON = datetime(2026, 6, 1, 12, tzinfo=UTC)


def row(row_id, latitude=None, **fields):
    coordinates = {} if latitude is None else {"latitude": latitude, "longitude": -52.0}
    return {"id": row_id, "cidade": "SARANDI", "uf": "PR", **coordinates, **fields}


def key(postcode, provider="nominatim", district=None):
    """Build the cache key for a postal code request or, given a district, a full-address request with no street."""
    query = (
        f"{district}, SARANDI, PR, {postcode}, Brasil"
        if district
        else f"{postcode}, SARANDI, PR, Brasil"
    )
    return json.dumps({"consulta": {"q": query}, "provider": provider}).upper()


def entry(cache_key, latitude=None):
    return {
        "cache_key": cache_key,
        "place": latitude and {"latitude": latitude, "longitude": -52.0},
    }


def make_reply(reply_id, cache_key, latitude=None, status=200, minute=0):
    return {
        "reply_id": reply_id,
        "received_at": NOON + timedelta(minutes=minute),
        "cache_key": cache_key,
        "reply_form": "list",
        "http_status": status,
        "body": json.dumps([{"lat": str(latitude), "lon": "-52"}] if latitude else []),
    }
