"""Edge-case copy of the sample tables: shuffled across several files, with nulls, duplicates and unusual rows.

All added rows are synthetic test data, including the corrupt archives and malformed responses.
"""

import json
import random
from datetime import UTC, datetime
from pathlib import Path

from firmatlas.sources.schemas import ESTABLISHMENT_FIELDS, SCHEMAS
from tests.support import archive, read_rows, write_table

NOON = datetime(2026, 6, 1, 12, tzinfo=UTC)

_NON_NULLABLE_COLUMNS = {
    "snapshot",
    "src_file",
    "src_line",
    "n_fields",
    "id",
    "staged_id",
    "staged_at",
    "cache_key",
    "reply_id",
    "received_at",
    "reply_form",
    "search_id",
}
_UNMODIFIED_TABLES = {"zip_archives", "cache_files", "city_centres"}
_DUPLICATE_ID_COLUMNS = {"staged_loads": "staged_id", "geocode_replies": "reply_id"}

EDGE_CASE_TEXTS = [
    "",
    " ",
    " a ",
    "\t",
    "\r",
    "\n",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#1",
    '"',
    '""',
    'a"b',
    '"a',
    "a,b",
    "a;b",
    "a\\",
    '\\"',
    "null",
    "\\N",
    "100%",
    "a_b",
    "a+b & (c)!~'*",
    "\x01\x7f",
    "\N{SUNFLOWER}",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{IDEOGRAPHIC SPACE}x\N{NO-BREAK SPACE}\N{EM SPACE}y\x85",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "[a]",
]
EDGE_CASE_POINTS = [
    (0.0, 0.0),
    (0.00005, -0.0000123),
    (-23.0, -52.0),
    (89.9999, 10.0),
    (89.9999, -170.0),
    (90.0, 0.0),
    (-10.0, 179.9999),
    (-10.0, -179.9999),
    (-10.0, 180.0),
    (-23.65, -52.25),
    (-23.15, -51.65),
    (-51.9331, -23.4205),
]
EDGE_CASE_NUMBERS = [
    "1e1",
    "+.5",
    "-5.",
    "1e999",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "1_0",
    " -23,42\t",
    ".",
    "-",
    "91",
    "1 2",
]

_IN_BOUNDS_POINT = {"lat": "-23.4", "lon": "-51.9"}
_GEOCODE_RESULT = {"geometry": {"location": {"lat": -23.4, "lng": -52}}}
EDGE_CASE_LIST_REPLIES = [
    "",
    " [] ",
    "[] x",
    "[]]",
    "[],[]",
    "[][]",
    "null",
    "{}",
    '"[]"',
    "[{'lat': '-23.4', 'lon': '-51.9'}]",
    json.dumps(_IN_BOUNDS_POINT),
    json.dumps([_IN_BOUNDS_POINT])[:-1],
    *(
        json.dumps([first, _IN_BOUNDS_POINT])
        for first in (
            None,
            5,
            [],
            [_IN_BOUNDS_POINT],
            json.dumps(_IN_BOUNDS_POINT),
            {},
            {"lat": "-23.4"},
        )
    ),
    *(
        json.dumps([{**_IN_BOUNDS_POINT, "lat": lat}])
        for lat in (-23.4, "-2.34e1", " -23.4", "nan", "1e999", None, True, {})
    ),
    json.dumps([{**_IN_BOUNDS_POINT, "display_name": None, "address": {"lat": [1]}}]),
]
EDGE_CASE_STATUS_REPLIES = [
    "",
    "[]",
    "{}",
    "null",
    '{"status": "OK"} x',
    '{"status": OK}',
    '{"status": "OK", "results": [',
    '[{"status": "OK"}]',
    *(
        json.dumps({"status": "OK", "results": results})
        for results in (None, 5, {}, _GEOCODE_RESULT, [None, 5, [], _GEOCODE_RESULT])
    ),
    *(
        json.dumps(
            {"status": "OK", "results": [{"geometry": geometry}, _GEOCODE_RESULT]}
        )
        for geometry in (None, 5, {"location": []})
    ),
    json.dumps(
        {
            "status": "OK",
            "results": [{"geometry": {"location": {"lat": "-23.4", "lng": "-51.9"}}}],
        }
    ),
    *(
        json.dumps(
            {"status": status, "error_message": "", "results": [_GEOCODE_RESULT]}
        )
        for status in ("ZERO_RESULTS", "ok", "")
    ),
]
_CACHE_HIT = {"latitude": -23, "longitude": -51.5}
EDGE_CASE_CACHE_FILES = [
    "",
    " {} ",
    '{"late": null} x',
    '{"late": null}}',
    '{"late": null}{}',
    "[{}]",
    "null",
    "{'late': null}",
    '{"twice": null, "twice": {"latitude": 1, "longitude": 2}, "tw\\u0069ce ": null, "": null}',
    '{"inner": {"latitude": 1, "latitude": 3, "longitude": 2}}',
    json.dumps(
        {
            "a": 5,
            "b": "x",
            "c": [_CACHE_HIT],
            "d": json.dumps(_CACHE_HIT),
            "e": {**_CACHE_HIT, "latitude": "-23"},
            "f": _CACHE_HIT,
        }
    ),
    json.dumps(
        {
            "g": {**_CACHE_HIT, "latitude": True},
            "h": {"latitude": 1.5, "display_name": "half"},
            "F": None,
        }
    ),
]
EDGE_CASE_CSV = 'a;"b""c"d;e"f;"g\r\n\r\nh";\\\r\r\n\r\n\n"";\n""\n \n;\n";";"\xe9\x85\x0c"\n"i";"open\n\nend'


def _make_edge_case_rows(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    base_row = {
        "cidade": "MARINGA",
        "uf": "PR",
        "cnae_principal": "9999999",
        "descricao_cnae": "Odd (a.b\\c) 100%",
    }
    text_columns = (
        "cnpj",
        "razao_social",
        "nome_fantasia",
        "bairro",
        "logradouro",
        "numero",
        "email",
        "geocoding_nivel",
    )
    registry = [
        *(
            {**base_row, "latitude": lat, "longitude": lon, "geocoding_nivel": "exato"}
            for lat, lon in EDGE_CASE_POINTS * 2
        ),
        *(
            {**base_row, **dict.fromkeys(text_columns, text), "cep": str(n)}
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *(
            {
                **base_row,
                **dict.fromkeys(text_columns, text),
                "latitude": -23.42,
                "longitude": -51.93,
            }
            for text in EDGE_CASE_TEXTS
        ),
        *(
            {
                **base_row,
                "bairro": "  ",
                "logradouro": " ",
                "numero": " ",
                "longitude": 1.0,
            }
            for _ in range(2)
        ),
    ]
    base_search = {
        "cidade": "Maringá",
        "uf": "PR",
        "latitude": -23.42,
        "longitude": -51.93,
        "raio_km": 1.0,
        "limite": 300,
    }
    searches = [
        *(
            {**base_search, "cnae": term}
            for term in (
                "9999999",
                "a.b\\c",
                "(a_b\\c)%0",
                "%",
                "9_9",
                "o%z",
                " - x",
                "99 - ",
            )
        ),
        *(
            {**base_search, "latitude": lat, "longitude": lon, "cnae": "9999999"}
            for lat, lon in EDGE_CASE_POINTS[:9:2]
        ),
        {**base_search, "raio_km": 900.0, "cnae": "01", "limite": 2**31 - 1},
        {**base_search, "pagina": -1, "sort_column": "x", "sort_desc": True},
        {**base_search, "raio_km": 0.000001, "texto": "A;B", "contato": "EMAIL"},
        {**base_search, "cidade": "\N{NO-BREAK SPACE}"},
        {**base_search, "raio_km": -1.0},
    ]
    staged = [
        {
            **base_row,
            "cnpj": f"odd {number}",
            "latitude": number,
            "longitude": "-51.93",
            "staged_at": NOON,
        }
        for number in EDGE_CASE_NUMBERS
    ] + [{**base_row, "cnpj": text, "staged_at": NOON} for text in EDGE_CASE_TEXTS]
    bodies = [
        (reply_form, body)
        for reply_form in ("list", "first")
        for body in EDGE_CASE_LIST_REPLIES
    ] + [("status", b) for b in EDGE_CASE_STATUS_REPLIES]
    replies = [
        {
            "received_at": NOON,
            "cache_key": f"ODD {index}",
            "reply_form": reply_form,
            "http_status": 200,
            "body": body,
        }
        for index, (reply_form, body) in enumerate(bodies)
    ]
    valid_archive = archive(EDGE_CASE_CSV * 50)
    archives = {
        "2026-01/Cnaes.zip": archive(EDGE_CASE_CSV, "second member"),
        "2026-01/Municipios.zip": valid_archive[:60] + bytes(8) + valid_archive[68:],
        "2026-01/Empresas.zip": valid_archive[:-30],
        "2026-01/Estabelecimentos.zip": archive(""),
        "2026-13x/Cnaes.zip": archive("1;x"),
        "old/2099-01/Cnaes.zip": archive("1;x\n"),
        "cnaes.zip": archive("\n\n1"),
    }
    latest_record = max(
        tables["establishments"],
        key=lambda row: (row["snapshot"], row["situacao_cadastral"] == "02"),
    )
    base_record = {
        **latest_record,
        "src_file": "Odd.zip",
        "n_fields": len(ESTABLISHMENT_FIELDS),
    }
    records = [
        {**base_record, "cnpj_basico": cnpj_base, "cnae_secundaria": secondary_cnaes}
        for cnpj_base, secondary_cnaes in [
            ("123456789", " 1 ,\t1,,2 3, "),
            ("x", ","),
            ("0", latest_record["cnae_principal"]),
            ("", None),
        ]
    ]

    def assign_ids(rows: list[dict], column: str) -> list[dict]:
        return [{**row, column: 9_000_000 + index} for index, row in enumerate(rows)]

    return {
        "registry": assign_ids(registry, "id"),
        "saved_searches": assign_ids(searches, "search_id"),
        "staged_loads": assign_ids(staged, "staged_id"),
        "geocode_replies": assign_ids(replies, "reply_id"),
        "cache_files": assign_ids(
            [{"saved_at": NOON, "content": text} for text in EDGE_CASE_CACHE_FILES],
            "file_id",
        ),
        "establishments": assign_ids(records, "src_line"),
        "zip_archives": [
            {"file_path": path, "modified_at": NOON, "content": data}
            for path, data in archives.items()
        ],
    }


def write(source: Path, target: Path) -> str:
    """Write the edge-case tables and return their directory."""
    rng = random.Random(7)
    tables = {name: read_rows(source, name) for name in SCHEMAS}
    edge_case_rows = _make_edge_case_rows(tables)
    for name, rows in tables.items():
        for row in rows if name not in _UNMODIFIED_TABLES else ():
            for values in filter(None, [row.get("place"), row]):
                values.update(
                    {
                        column: None
                        for column in values
                        if column not in _NON_NULLABLE_COLUMNS and rng.random() < 0.02
                    }
                )
        rows += edge_case_rows.get(name, [])
        if key := _DUPLICATE_ID_COLUMNS.get(name):
            # Rows sharing an id must remain exact duplicates, but the injected nulls may have made them differ.
            rows = list({row[key]: row for row in rows}.values())
            rows += rng.sample(rows, len(rows) // 20)
        rng.shuffle(rows)
        for part in range(3):
            write_table(target, name, rows[part::3], part)
    return str(target)
