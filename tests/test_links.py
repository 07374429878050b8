import random
from itertools import groupby

from pricelake.operators import links
from pricelake.queries import collection
from pricelake.schemas import LANDING_PAGE_SCHEMA, PRICE_SHEET_SCHEMA
from tests import brute_force
from tests.compare import assert_rows_equal, records
from tests.samples import HEADER, make_timestamp

# Pairs of synthetic HTML and the expected link. Some of the HTML is deliberately malformed.
HTML_LINK_CASES = [
    ('<a href="/a">Get <b>CSV</b></a><a href="/b.csv">x</a>', "/a"),
    ('<a href="/B.CSV?x=1&amp;y=2">data</a>', "/B.CSV?x=1&y=2"),
    ('<a href="/a">C<b>SV</b></a><a href="/b">C<!-- -->SV</a>', None),
    ("<A title='a > b'\n HREF = 'q.csv'>x</A>", "q.csv"),
    ("<a href=bare.csv?a=1 rel=x>x</a>", "bare.csv?a=1"),
    ('<a href="it\'s.csv">x</a>', "it's.csv"),
    (
        '<a data-href="no.csv" title="csv" href="/x">x</a><abbr href="no.csv">csv</abbr>',
        None,
    ),
    ('<a title=" href=no.csv " href="yes.csv" href="second.csv">x</a>', "yes.csv"),
    ('<a name="csv">csv</a><a href="/x"><img alt="csv"></a> csv', None),
    ('<!-- <a href="a.csv"> --><script>"<a href=b.csv>"</script>', None),
    ("<STYLE media=all><a href=c.csv></style >", None),
    ('<script>var s = "<!--";</script><a href="after.csv">x</a><!-- -->', "after.csv"),
    ('<!-- <script> --><a href="after.csv">x</a><script></script>', "after.csv"),
    ('<img alt="<a href=no.csv>"><p title="<!--"><a href="yes.csv">x</a>', "yes.csv"),
    (
        '<a href="f&#46;c&#x73;v?&eacute;&sol;&#128512;&#0;&#99999999999;">x</a>',
        "f.csv?é/😀��",
    ),
    ('<a href="f.csv?a=1&copy=2&region=3">x</a>', "f.csv?a=1&copy=2&region=3"),
    ('<a href="f.csv?&amp;amp;&nope;&">x</a>', "f.csv?&amp;&nope;&"),
    ('<a href="&#128;&#150;&#159;.csv">x</a>', "€–Ÿ.csv"),
    ('<a href="/coded">&#67;SV</a>', "/coded"),
    ('<a href="">csv</a><a href="later.csv">x</a>', ""),
    ("<a href>csv</a>", ""),
    ('<a href="/less">1 < 2 csv</a>', "/less"),
    ('<a href="/open">no<a href="/next">csv', "/next"),
    (
        '<p a="1" ' * 30_000 + ">" + "<b>x</b>" * 30_000 + '<a href="end.csv">x</a>',
        "end.csv",
    ),
    ('<a href="/long">' + "<i>x</i> < " * 30_000 + "csv</a>", "/long"),
    ("<a " * 50_000, None),
    ("", None),
    (None, None),
]


def test_extracts_links_from_edge_case_html(table):
    pages = table(
        "page_id int, html string",
        [(n, html) for n, (html, _) in enumerate(HTML_LINK_CASES)],
    )
    expected = [
        (n, url, "NO_LINK" if url is None else "FOUND")
        for n, (_, url) in enumerate(HTML_LINK_CASES)
    ]
    assert_rows_equal(links.extract_csv_links(pages), expected)


def test_links_match_reference_html_parser(spark, data_dir, duck):
    pages = records(duck.table("landing_pages"))
    actual = collection.discover_csv_links(spark, data_dir).drop("link_status")
    assert_rows_equal(
        actual,
        [
            (page["page_id"], brute_force.extract_csv_link(page["html"]))
            for page in pages
        ],
    )


def test_collection_outcomes_match_reference_implementation(spark, data_dir, duck):
    sheets = records(duck.table("price_sheets"))
    expected = [
        brute_force.get_collection_outcome(page, sheets)
        for page in records(duck.table("landing_pages"))
    ]
    assert_rows_equal(collection.collection_outcomes(spark, data_dir), expected)


def generate_skewed_pages(count):
    """Generate pages skewed toward one source and one link, with many duplicate timestamps."""
    choice = random.Random(1).choice
    hrefs = ["hot.csv"] * 12 + ["HOT.csv", "", None]
    return [
        {
            "page_id": page_id,
            "source_name": choice("aaaab"),
            "url": "page",
            "collected_at": make_timestamp(choice(range(40))),
            "http_status": choice([200] * 8 + [404, None]),
            "html": (
                None if (href := choice(hrefs)) is None else f'<a href="{href}">csv</a>'
            ),
        }
        for page_id in range(count)
    ]


def test_skewed_url_matches_downloads_across_multiple_blocks(table, as_if_large):
    pages = generate_skewed_pages(400)
    downloads = [
        (9, "hot.csv", make_timestamp(3), 200, HEADER),
        (8, "hot.csv", make_timestamp(3), 500, HEADER),
        (7, "hot.csv", make_timestamp(37), 200, "Date,Meat"),
        (6, "", make_timestamp(20), 200, HEADER),
    ]
    sheets = [dict(zip(PRICE_SHEET_SCHEMA.names, row)) for row in downloads]
    outcomes = links.compute_collection_outcomes(
        table(LANDING_PAGE_SCHEMA, pages), table(PRICE_SHEET_SCHEMA, sheets)
    )
    assert_rows_equal(
        outcomes, [brute_force.get_collection_outcome(page, sheets) for page in pages]
    )


def compute_link_streaks(pages):
    keyed_pages = [
        (p["source_name"], p["collected_at"], p["page_id"], p) for p in pages
    ]
    visits = [
        (s, brute_force.get_usable_link(p), timestamp)
        for s, timestamp, _, p in sorted(keyed_pages)
    ]
    for source, source_visits in groupby(
        (v for v in visits if v[1] is not None), lambda v: v[0]
    ):
        previous_url = None
        for streak_number, (url, streak) in enumerate(
            groupby(source_visits, lambda v: v[1]), 1
        ):
            timestamps = [timestamp for *_, timestamp in streak]
            yield source, streak_number, url, previous_url, timestamps[0], timestamps[
                -1
            ], len(timestamps)
            previous_url = url


def test_link_changes_match_reference_implementation(spark, data_dir, duck):
    expected = compute_link_streaks(records(duck.table("landing_pages")))
    assert_rows_equal(collection.csv_link_changes(spark, data_dir), expected)


def test_link_streaks_span_block_boundaries(table, as_if_large):
    pages = generate_skewed_pages(400)
    assert_rows_equal(
        links.find_link_changes(table(LANDING_PAGE_SCHEMA, pages)),
        compute_link_streaks(pages),
    )
