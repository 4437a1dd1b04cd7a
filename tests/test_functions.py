import json
import random
import re
import unicodedata
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmatlas.functions import (
    accents,
    addresses,
    display,
    identifiers,
    json_text,
    matching,
    numbers,
    text,
)
from tests import brute_force
from tests.support import configured


@pytest.fixture
def apply(spark):
    """Evaluate a column function on each value, or on each tuple of values."""

    def evaluate(function, values):
        rows = [value if isinstance(value, tuple) else (value,) for value in values]
        df = spark.createDataFrame(
            pa.table({f"c{n}": column for n, column in enumerate(zip(*rows))})
        )
        return [
            row[0] for row in df.select(function(*map(F.col, df.columns))).collect()
        ]

    return evaluate


EXAMPLES = {
    text.strip: {None: "", "\xa0\t a b \r\n": "a b", "\N{IDEOGRAPHIC SPACE}": ""},
    text.trim_upper: {None: "", " \té ": "\tÉ"},
    text.digits: {None: "", "87.000-1": "870001", "\N{ARABIC-INDIC DIGIT ONE}": ""},
    text.squeeze: {None: "", " rua \xa0\t são\n": "RUA SÃO"},
    text.fold: {
        None: "",
        " Maringá ": "MARINGA",
        "Paic\N{COMBINING CEDILLA}andu": "PAICANDU",
    },
    identifiers.assemble_cnpj: {
        ("1", "2", "3"): "00000001000203",
        ("123456789", "1", "1"): "123456789000101",
        ("11.222.333", None, "x"): "11222333000000",
    },
    identifiers.masked_cnpj: {
        "11222333000181": "11.222.333/0001-81",
        "191": "00.000.000/0001-91",
        "1234567890123-45": "123456789012345",
        "": "",
        None: "",
    },
    identifiers.company_of: {
        "11222333000181": "11222333",
        "11222333000181\n": None,
        "191": None,
    },
    identifiers.phone_number: {
        ("(44)", "3222-1111"): "(44) 32221111",
        ("", "9"): "",
        ("44", None): "",
    },
    numbers.typed_coordinate: {" -23,5\t": -23.5, "1e2": 100, "-.5": -0.5}
    | dict.fromkeys([None, "", "abc", "1,2,3", "NaN", "inf", "1e999", "1d", "0x1p3"]),
    numbers.compact_date: {"20240229": date(2024, 2, 29)}
    | dict.fromkeys(["20230229", "00000101", "2024011", "0", None]),
    matching.activity_term: {
        "4711301 - Comércio - x": "4711301",
        " a-b ": "a-b",
        "47 - ": "47 -",
        None: "",
    },
    display.text_hash: {
        "11222333000181": 1211930299,
        "\N{SUNFLOWER}": 0xD83C * 31 + 0xDF3B,
        "polygenelubricants": 2**31,
    },
    display.url_component: {"a b+é/!~*'()%28": "a%20b%2B%C3%A9%2F!~*'()%2528"},
    json_text.array_items: {'[1, "{}", {"a": 1}]': ["1", '"{}"', '{"a":1}'], " [] ": []}
    | dict.fromkeys(
        [None, "", "[1,]", "[NaN]", "[1] 2", "[1],[2]", "{}", "null", "['a']"]
    ),
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_examples(spark, apply, function, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(function, EXAMPLES[function]) == list(EXAMPLES[function].values())


def test_fold_matches_unicode_decomposition_for_european_alphabets(apply):
    letters = [
        f"x{chr(code)}x"
        for code in (*range(0x20, 0x180), *range(0x300, 0x500), *range(0x1E00, 0x2000))
    ]
    expected = [
        "".join(
            char
            for char in unicodedata.normalize("NFD", letter)
            if not 0x300 <= ord(char) <= 0x36F
        ).upper()
        for letter in letters
    ]
    assert apply(text.fold, letters) == expected


def test_accents_are_removed_after_nfd_normalization_in_every_script(apply):
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code <= 0xDFFF]
    special_chars = [
        char
        for char in characters
        if unicodedata.combining(char) or unicodedata.normalize("NFD", char) != char
    ]
    rng = random.Random(4)
    rng.shuffle(special_chars)
    marks = [*filter(unicodedata.combining, special_chars), "\u034f", "a", "\n"]
    texts = [
        "".join(special_chars[start : start + 9])
        for start in range(0, len(special_chars), 9)
    ] + characters[:0x2100]
    texts += [
        "".join(rng.choices(alphabet, k=8))
        for alphabet in (marks, characters)
        for _ in range(300)
    ]
    expected = [
        re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", value))
        for value in texts
    ]
    assert apply(accents.without_accents, texts) == expected


def test_plain_decimals_use_shortest_representation(apply):
    rng = random.Random(1)
    values = [0.0, -0.0, 10.0, -23.0, 1e-7, -1.05e-4]
    values += [
        round(rng.uniform(-180, 180), rng.randrange(17)) / 10 ** rng.randrange(9)
        for _ in range(2000)
    ]
    assert apply(numbers.plain_decimals, values) == list(map(brute_force.plain, values))


def test_wildcard_matching_agrees_with_equivalent_regex(apply):
    rng = random.Random(2)

    def random_string(alphabet, length_limit):
        return "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))

    alphabet = "aab.\\(*[$^\n\N{SUNFLOWER}"
    pairs = [
        (random_string(alphabet, 8), random_string(alphabet + "A%%__", 5))
        for _ in range(3000)
    ]
    regexes = [
        "(?s)"
        + "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in term.lower())
        for _, term in pairs
    ]
    for predicate, regex_matcher in [
        (matching.starts_like, re.match),
        (matching.contains_like, re.search),
    ]:
        actual = apply(
            lambda value, term, like=predicate: like(
                value, matching.build_wildcard_pattern(term)
            ),
            pairs,
        )
        assert actual == [
            bool(regex_matcher(regex, value))
            for regex, (value, _) in zip(regexes, pairs)
        ]


def test_request_keys_are_normalized_json_and_can_be_parsed(apply):
    streets = [
        "10 rua a",
        'a":"b", \\',
        "tab\tand\x01",
        "two  spaces\xa0",
        "[\N{SUNFLOWER}]/",
        "%s",
    ]

    def build_key(street):
        request = addresses.build_structured_request(
            street, F.lit("Maringá"), F.lit(""), F.lit(None)
        )
        return addresses.build_request_key(request, "google")

    def build_expected_key(street):
        request = {
            "street": street,
            "city": "Maringá",
            "state": "",
            "country": "Brasil",
            "postalcode": None,
        }
        serialized = json.dumps(
            {"provider": "google", "consulta": request},
            sort_keys=True,
            ensure_ascii=False,
        )
        return " ".join(serialized.upper().split())

    assert apply(build_key, streets) == list(map(build_expected_key, streets))
    parsed_keys = apply(
        lambda street: addresses.parse_request_key(build_key(street)), streets
    )
    assert [parsed.consulta.street for parsed in parsed_keys] == [
        re.sub("[ \xa0]+", " ", street) for street in streets
    ]
    assert {parsed.provider for parsed in parsed_keys} == {"google"}


def test_address_key_preserves_position_of_whitespace_only_field(make):
    df = make(
        "registry",
        {
            "logradouro": " rua  a ",
            "numero": " ",
            "bairro": "",
            "cidade": "x",
            "cep": "87-1",
        },
    )
    assert (
        df.select(addresses.build_address_key()).first()[0]
        == "RUA  A, , X, 87-1, BRASIL"
    )
