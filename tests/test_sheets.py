import pytest

from pricelake.operators import sheets
from pricelake.queries import collection
from pricelake.vocabulary import SERIES_CODES
from tests import brute_force
from tests.compare import assert_rows_equal, get_physical_plan, records
from tests.samples import HEADER, write_table

# Synthetic sheets, most of them deliberately malformed.
EDGE_CASE_BODIES = [
    f"Title\r\n\r\nNote\r{HEADER},Extra\n,,,,,,,\n2024-01,1,2,3,4,5,6,9\n \t\n2024-02,1,,3",
    f'{HEADER}\n"2024-01","1,5","say ""hi""","",NA, NA ,"NA"\nNA,1\n"",2\n ,3\n\u00a0\nfootnote',
    'Date,Sugar,Meat,Meat,"Oils", Dairy,x,Cereals\n2024-01,1,2,3,4,5,6,7\n2024-01,a"b,2',
    "Date,a,b,c,d,e,f\n2024-01,1,2,3,4,5,6",
    f"\n\r\n\r{HEADER}",
    f"\u00a0{HEADER}\n2024-01,1",
    f"\ufeff{HEADER}\n2024-01,1",
    f'Date,"a,b",c,d,e,f\n{HEADER}\n2024-01,1',
    HEADER.lower(),
    "",
    None,
]


@pytest.fixture(params=["given", "odd"])
def folder_and_bodies(request, data_dir, duck, tmp_path):
    if request.param == "given":
        return data_dir, duck.sql("SELECT sheet_id, body FROM price_sheets").fetchall()
    bodies = list(enumerate(EDGE_CASE_BODIES))
    write_table(
        tmp_path, "price_sheets", [{"sheet_id": n, "body": body} for n, body in bodies]
    )
    return str(tmp_path), bodies


def test_headers_match_csv_parser(spark, folder_and_bodies):
    folder, bodies = folder_and_bodies
    parsed = [(n, *brute_force.parse_sheet(body)) for n, body in bodies]
    expected = [
        (n, index, header and len(header), status)
        for n, index, header, status, _ in parsed
    ]
    assert_rows_equal(collection.locate_sheet_headers(spark, folder), expected)
    unparseable = collection.unparseable_sheets(spark, folder).select(
        "sheet_id", "sheet_status"
    )
    assert_rows_equal(
        unparseable, [(n, status) for n, *_, status in expected if status != "OK"]
    )


def test_wide_rows_match_csv_parser(spark, folder_and_bodies):
    folder, bodies = folder_and_bodies
    expected = []
    for sheet_id, body in bodies:
        _, header, _, data_rows = brute_force.parse_sheet(body)
        for row_no, row in enumerate(data_rows, 1):
            first_by_column = dict(reversed(list(zip(header, row))))
            expected.append(
                (sheet_id, row_no, row[0], *map(first_by_column.get, SERIES_CODES))
            )
    assert_rows_equal(collection.parse_wide_sheets(spark, folder), expected)


def test_unpivoted_records_match_csv_parser(spark, folder_and_bodies):
    folder, bodies = folder_and_bodies
    expected = [
        {"sheet_id": n, **r}
        for n, body in bodies
        for r in brute_force.parse_sheet_records(body)
    ]
    assert_rows_equal(collection.unpivot_sheet_series(spark, folder), expected)


def test_unpivot_numbers_records_in_series_order_without_shuffle(table):
    unpivoted = sheets.unpivot_series(table("body string", [(EDGE_CASE_BODIES[0],)]))
    assert "Exchange" not in get_physical_plan(unpivoted)
    price_by_id = {row["record_id"]: row["price_text"] for row in records(unpivoted)}
    assert len(price_by_id) == 12
    assert (price_by_id["MEAT_2024-01_3"], price_by_id["MEAT_2024-02_4"]) == ("2", None)


def test_parses_custom_sheet_layout(table):
    layout = sheets.SheetLayout("Mês (fim)", 3, ("Farmer's Rye", "Café"))
    bodies = table("body string", [("Mês (fim),Café,Farmer's Rye\n2024-01,1,2",)])
    assert records(sheets.parse_wide(bodies, layout)) == [
        {"row_no": 1, "date_text": "2024-01", "farmer_s_rye": "2", "café": "1"}
    ]
