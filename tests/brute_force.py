"""Per-document reference implementations of the collection steps, using stdlib parsers."""

import csv
import json
import re
from collections import Counter
from html.parser import HTMLParser

from pricelake.functions.delimited import MISSING_VALUES
from pricelake.operators.quotes import FIELD_ALIASES
from pricelake.vocabulary import SERIES_CODES


class _LinkParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.links, self.text = [], []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.text = []
            hrefs = [value or "" for name, value in attrs if name == "href"]
            self.links += [(href, self.text) for href in hrefs[:1]]

    def handle_endtag(self, tag):
        if tag == "a":
            self.text = []

    def handle_data(self, data):
        self.text.append(data)


def extract_csv_link(html):
    parser = _LinkParser()
    parser.feed(html or "")
    parser.close()
    for href, text_parts in parser.links:
        if ".csv" in href.lower() or any("csv" in part.lower() for part in text_parts):
            return href
    return None


def is_failed_response(response):
    return response["http_status"] is None or response["http_status"] >= 400


def get_usable_link(page):
    return None if is_failed_response(page) else extract_csv_link(page["html"])


def parse_sheet(body):
    """Return the header index, header cells, status and first seven cells of each dated row."""
    lines = re.split(r"\r\n|\n|\r", body or "")
    is_header = [line.strip().startswith("Date,") for line in lines]
    if True not in is_header:
        return None, None, "NO_HEADER", []
    index = is_header.index(True)
    header, *data_rows = (
        next(csv.reader([line])) for line in lines[index:] if line.strip(" \t")
    )
    if len(header) < 7 or header[0] != "Date":
        return index, header, "TOO_NARROW" if len(header) < 7 else "NO_DATE_COLUMN", []
    cells = [
        [None if c in MISSING_VALUES else c for c in (row + [""] * 7)[:7]]
        for row in data_rows
    ]
    return index, header, "OK", [row for row in cells if row[0] is not None]


def _strip_or_none(text):
    return (text or "").strip() or None


def _with_record_id(record):
    parts = (
        record["commodity_name"],
        record["ref_period"] or "NODATE",
        str(record["ordinal"]),
    )
    return {**record, "record_id": "_".join(parts)}


def parse_sheet_records(body):
    _, header, _, rows = parse_sheet(body)
    series_names = [
        name for name in dict.fromkeys((header or [])[:7]) if name in SERIES_CODES
    ]
    cells = [
        (name, row[0], row[header.index(name)]) for name in series_names for row in rows
    ]
    return [
        _with_record_id(
            {
                "ordinal": ordinal,
                "commodity_name": name.upper(),
                "ref_period": _strip_or_none(period),
                "price_text": _strip_or_none(value),
            }
        )
        for ordinal, (name, period, value) in enumerate(cells, 1)
    ]


def get_collection_outcome(page, sheets):
    link = get_usable_link(page)
    candidates = [
        s
        for s in sheets
        if s["url"] == link and s["fetched_at"] >= page["collected_at"]
    ]
    if not candidates:
        outcome = (
            "PAGE_ERROR"
            if is_failed_response(page)
            else "NO_LINK" if link is None else "NOT_FETCHED"
        )
        return {**page, "csv_url": link, "outcome": outcome}
    sheet = min(candidates, key=lambda s: (s["fetched_at"], s["sheet_id"]))
    outcome = (
        "SHEET_ERROR" if is_failed_response(sheet) else parse_sheet(sheet["body"])[2]
    )
    return {**sheet, **page, "csv_url": link, "outcome": outcome}


def build_collected_runs(pages, sheets):
    """Return the raw records of each collected run, keyed by source and run ID."""
    runs = {}
    for page in sorted(
        (get_collection_outcome(page, sheets) for page in pages),
        key=lambda p: p["page_id"],
    ):
        if page["outcome"] == "OK":
            collected_at = page["collected_at"].replace(microsecond=0)
            run_fields = {
                "source_name": page["source_name"],
                "run_day": f"{collected_at:%Y-%m-%d}",
                "run_id": f"{collected_at:%Y%m%d_%H%M%S}",
                "currency": "INDEX_POINTS",
                "unit": "index_points",
                "source_url": page["url"],
                "collected_at": collected_at.isoformat(),
            }
            run_key = run_fields["source_name"], run_fields["run_id"]
            runs[run_key] = [
                {**run_fields, **record} for record in parse_sheet_records(page["body"])
            ]
    return runs


class _JsonNumber(str):
    """A JSON number that preserves its original text and is falsy when zero."""

    def __bool__(self):
        return float(self) != 0


def parse_quote_fields(payload):
    """Parse the fields of a feed item, or return None if the payload is not a JSON object."""
    try:
        item = json.loads(
            payload or "",
            parse_int=_JsonNumber,
            parse_float=_JsonNumber,
            parse_constant=int,
        )
    except ValueError:
        return None
    if not isinstance(item, dict):
        return None
    scalars = {
        key: value for key, value in item.items() if not isinstance(value, (list, dict))
    }
    fields = {}
    for field, aliases in FIELD_ALIASES.items():
        value = next(filter(None, map(scalars.get, aliases)), scalars.get(aliases[-1]))
        fields[field] = None if value is None else _strip_or_none(f"{value}")
    return {**fields, "commodity_name": (fields["commodity_name"] or "unknown").upper()}


def build_quote_records(quotes):
    counts_by_run, records = Counter(), []
    for _, quote in sorted({quote["quote_id"]: quote for quote in quotes}.items()):
        if fields := parse_quote_fields(quote["payload"]):
            run_key = quote["source_name"], f"{quote['collected_at']:%Y%m%d_%H%M%S}"
            counts_by_run[run_key] += 1
            metadata = {
                "run_id": run_key[1],
                "ordinal": counts_by_run[run_key],
                "unit": "index_points",
            }
            records.append(_with_record_id({**quote, **fields, **metadata}))
    return records
