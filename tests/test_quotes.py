import random

from pricelake.operators.quotes import (
    FIELD_ALIASES,
    assign_quote_ordinals,
    parse_quote_fields,
)
from pricelake.queries import collection
from pricelake.schemas import LOOSE_QUOTE_SCHEMA
from tests import brute_force
from tests.compare import assert_rows_equal, records
from tests.samples import make_timestamp


def feed(payloads):
    metadata = {"source_name": "a", "source_url": "u", "collected_at": make_timestamp()}
    return [
        {"quote_id": n, "payload": text, **metadata} for n, text in enumerate(payloads)
    ]


def test_normalizes_field_aliases(table):
    payloads = [
        '{"name": "Barley", "symbol": "BRL", "price": "123.45", "currency": "EUR"}',
        '{"commodity": " maße ", "ticker": "M", "last": 88.70, "ccy": "USD", "date": "2024-01"}',
    ]
    result = assign_quote_ordinals(
        parse_quote_fields(table(LOOSE_QUOTE_SCHEMA, feed(payloads)))
    )
    assert_rows_equal(
        result.select(
            "record_id", "symbol", "price_text", "currency", "unit", "run_id"
        ),
        [
            (
                "BARLEY_NODATE_1",
                "BRL",
                "123.45",
                "EUR",
                "index_points",
                "20251002_013000",
            ),
            ("MASSE_2024-01_2", "M", "88.70", "USD", "index_points", "20251002_013000"),
        ],
    )


def test_missing_value_handling_depends_on_json_type(table):
    price_by_payload = {
        '{"price": 0, "last": "7"}': "7",
        '{"price": "0", "last": "7"}': "0",
        '{"price": 0}': None,
        '{"price_index": 0.0}': "0.0",
        '{"price_index": false}': "False",
        '{"price": true}': "True",
        '{"price": " ", "last": 7}': None,
        '{"price": [1], "last": {"price": 2}, "value": 1E+3}': "1E+3",
        '{"price": 1, "price": null, "Price": 2, "last": -0.0e5, "value": 3}': "3",
        '{"pr\\u0069ce": "a:\\"b\\":1"}': 'a:"b":1',
    }
    parsed = parse_quote_fields(table(LOOSE_QUOTE_SCHEMA, feed(price_by_payload)))
    assert_rows_equal(parsed.select("payload", "price_text"), price_by_payload.items())


def test_random_and_malformed_payloads_match_json_parser(table, as_if_large):
    # Synthetic payloads, about a third of them deliberately corrupted.
    rng = random.Random(7)
    keys = [alias for aliases in FIELD_ALIASES.values() for alias in aliases] + [
        "x",
        "Name",
    ]
    values = 'null true false 0 -0 0.00 1.50 -2e3 "" "0" ":" "end" "x\\\\" "\\u00e9\\t"'.split()
    values += ["[]", "{}"]
    values += [
        '" a: 1 "',
        '["a", ":1"]',
        '{"price": 5}',
        '"\u3000ß"',
        "NaN",
        "01",
        "'a'",
    ]

    def generate_payload():
        members = (f'"{rng.choice(keys)}" : {rng.choice(values)}' for _ in range(4))
        text = "{" + ",\n".join(members) + "}"
        offset = rng.randrange(len(text) + 1)
        corrupted = (
            text[:offset]
            + rng.choice('"{}[],:\\ 1')
            + text[offset + rng.randrange(2) :]
        )
        return rng.choice([text, text, corrupted])

    edge_cases = [
        None,
        "",
        "null",
        "1",
        '"a"',
        "[{}]",
        " {} ",
        "{}{}",
        "{},{}",
        '{},{"name":"end"}]',
    ]
    long_payload = '{"x": "' + 'a\\"' * 50_000 + '", "price": 1}'
    quotes = feed(
        [*edge_cases, long_payload, *(generate_payload() for _ in range(3_000))]
    )
    for quote in quotes:
        quote["collected_at"] = make_timestamp(rng.choice([0, 0.2, 0.9, 1]))
    quotes += quotes[::10]
    result = assign_quote_ordinals(
        parse_quote_fields(table(LOOSE_QUOTE_SCHEMA, quotes))
    )
    assert_rows_equal(result, brute_force.build_quote_records(quotes))


def test_input_feed_matches_json_parser(spark, data_dir, duck):
    expected = brute_force.build_quote_records(records(duck.table("loose_quotes")))
    assert_rows_equal(collection.normalize_quotes(spark, data_dir), expected)
