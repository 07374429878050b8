from datetime import date

from pricelake.operators.cleaning import clean_prices
from pricelake.schemas import PROCESSED_PRICE_SCHEMA, RAW_RECORD_SCHEMA
from tests.compare import assert_rows_equal, get_physical_plan, records, rows
from tests.samples import INF, month, make_raw_record


def clean_column_values(table, input_column, values, output_column):
    """Map each raw value to its cleaned ``output_column`` value, omitting dropped rows."""
    raw_df = table(
        RAW_RECORD_SCHEMA,
        [make_raw_record(n, **{input_column: value}) for n, value in enumerate(values)],
    )
    return {
        list(values)[n]: value
        for n, value in rows(clean_prices(raw_df), "ordinal", output_column)
    }


def test_missing_unparseable_and_negative_prices_become_zero(table):
    invalid = [
        None,
        "",
        "nan",
        "abc",
        "1,5",
        "1d",
        "0x1p3",
        "1_0",
        "１２",
        "\u00a01",
        ".",
        "-4",
        "-inf",
    ]
    valid = {
        "1e3": 1e3,
        ".5": 0.5,
        "7.": 7.0,
        " +2\t\n": 2.0,
        "INF": INF,
        "+Infinity\n": INF,
    }
    expected = {**dict.fromkeys(invalid, 0.0), **valid, "1e999": INF, "-0": 0.0}
    prices = clean_column_values(table, "price_text", expected, "price_value")
    assert prices == expected
    assert str(prices["-0"]) == "0.0"


def test_drops_rows_with_invalid_periods(table):
    valid = {"2024-01": month(1), "2024-2": month(2), "1500-12": date(1500, 12, 1)}
    invalid = [
        None,
        "2024-13",
        "2024-00",
        "2024-01-15",
        "0000-01",
        "24-01",
        " 2024-01",
        "2024-01\n",
    ]
    assert (
        clean_column_values(table, "ref_period", [*valid, *invalid], "price_month")
        == valid
    )


def test_commodity_code_lookup_ignores_case_and_surrounding_whitespace(table):
    known = {" meat\u3000": "MEAT", "\tFood Price Index\n": "FOOD_PRICE_INDEX"}
    expected = {
        **known,
        **dict.fromkeys([None, "", "FOOD_PRICE_INDEX", "\ufeffMeat"], "UNKNOWN"),
    }
    assert (
        clean_column_values(table, "commodity_name", expected, "commodity_code")
        == expected
    )


def test_nulls_get_defaults_and_unused_columns_are_optional(table):
    raw_df = table(
        RAW_RECORD_SCHEMA,
        [
            make_raw_record(1),
            make_raw_record(2, currency="", unit="kg", source_url="u"),
        ],
    )
    prices = clean_prices(raw_df.drop("symbol", "collected_at"))
    assert prices.columns == PROCESSED_PRICE_SCHEMA.names
    assert "Exchange" not in get_physical_plan(prices)
    assert_rows_equal(
        prices.select("region_code", "currency_code", "unit", "source_url"),
        [("GLOBAL", "INDEX_POINTS", "index_points", ""), ("GLOBAL", "", "kg", "u")],
    )


def test_commodity_codes_and_region_are_configurable(table):
    raw_df = table(RAW_RECORD_SCHEMA, [make_raw_record(1, commodity_name="Café")])
    (row,) = records(clean_prices(raw_df, {"CAFÉ": "COFFEE"}, "NORTH"))
    assert (row["commodity_code"], row["region_code"]) == ("COFFEE", "NORTH")
