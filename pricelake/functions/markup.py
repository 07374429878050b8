"""Extract the CSV link from an HTML page using regular expressions.

The patterns follow HTML's tag and attribute syntax and do not backtrack, so matching is linear in
page size. Malformed markup is not repaired: an unclosed anchor ends at the next anchor, and an
unclosed comment or script runs to the end of the page.
"""

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    conv,
    decode,
    from_json,
    get,
    length,
    lit,
    lpad,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

_ATTRIBUTE_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE_PATTERN = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE_PATTERN})?"
_TAG_NAME_END_PATTERN = r"(?=[\s/>])"
_TAG_REST_PATTERN = rf"(?:[\s/]++|{_ATTRIBUTE_PATTERN})*+(?:>|\z)"

_MARKUP_PATTERN = "(?is)" + "|".join(
    [
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        rf"<(script|style){_TAG_NAME_END_PATTERN}{_TAG_REST_PATTERN}.*?(?:</\1{_TAG_NAME_END_PATTERN}{_TAG_REST_PATTERN}|\z)",
        rf"(</?a{_TAG_NAME_END_PATTERN}{_TAG_REST_PATTERN})",
        rf"</?[a-z][^\s/>]*+{_TAG_REST_PATTERN}",
        r"<[!?][^>]*+>?",
    ]
)
_ANCHOR_PATTERN = rf"(?i)<a{_TAG_NAME_END_PATTERN}{_TAG_REST_PATTERN}((?:[^<]++|<(?!/?a{_TAG_NAME_END_PATTERN}))*+)"
_HREF_PREFIX_PATTERN = rf"(?i)^<a(?:[\s/]++|(?!href[\s/>=]){_ATTRIBUTE_PATTERN})*+href"
_HREF_PATTERN = (
    rf"""{_HREF_PREFIX_PATTERN}\s*+=\s*+["']?((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
)

# A name followed by "=" is a query parameter. It misses the entity lookup and is left unchanged.
_ENTITY_OR_TEXT_PATTERN = r"(?i)&#x[0-9a-f]++;?|&#\d++;?|&[a-z0-9]*+[;=]?|[^&]++"
_NAMED_ENTITIES_JSON = json.dumps({f"&{name}": text for name, text in html5.items()})
# HTML interprets numeric entities 128 to 159 as Windows-1252.
_WINDOWS_1252_CHARACTERS = "".join(
    unescape(f"&#{code_point};") for code_point in range(128, 160)
)


def _decode_numeric_entity(entity: Column) -> Column:
    digits = btrim(entity, lit("&#xX;"))
    is_too_long = length(ltrim(digits, lit("0"))) > 7
    decimal = when(entity.rlike("[xX]"), conv(digits, 16, 10)).otherwise(digits)
    code_point = when(~is_too_long, decimal.cast("int"))
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    return (
        when(
            code_point.between(128, 159),
            substr(lit(_WINDOWS_1252_CHARACTERS), code_point - 127, lit(1)),
        )
        .when(is_valid, character)
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )


def decode_characters(text: Column) -> Column:
    """Decode named and numeric HTML entities in ``text``, such as ``&amp;`` and ``&#38;``."""
    named_entities = from_json(lit(_NAMED_ENTITIES_JSON), "map<string,string>")

    def decode_token(token: Column) -> Column:
        return (
            when(token.startswith("&#"), _decode_numeric_entity(token))
            .when(
                token.startswith("&"),
                coalesce(try_element_at(named_entities, token), token),
            )
            .otherwise(token)
        )

    return array_join(
        transform(
            regexp_extract_all(text, lit(_ENTITY_OR_TEXT_PATTERN), 0), decode_token
        ),
        "",
    )


def extract_anchors(html: Column | str) -> Column:
    """Extract the start tag and text of each ``a`` element, in document order.

    Nested tags are replaced with spaces. Elements inside comments, scripts and styles are ignored.
    """
    stripped_html = regexp_replace(html, _MARKUP_PATTERN, " $2")
    return regexp_extract_all(stripped_html, lit(_ANCHOR_PATTERN), 0)


def find_first_csv_link(html: Column | str) -> Column:
    """Return the decoded href of the first link with ``.csv`` in its href or ``csv`` in its text."""

    def is_candidate(anchor: Column) -> Column:
        return anchor.rlike("(?i)csv|&#") & anchor.rlike(_HREF_PREFIX_PATTERN)

    def extract_href_and_text(anchor: Column) -> Column:
        parts = array(
            regexp_extract(anchor, _HREF_PATTERN, 1),
            regexp_extract(anchor, _ANCHOR_PATTERN, 1),
        )
        return transform(parts, decode_characters)

    def is_csv_link(link: Column) -> Column:
        return link[0].rlike(r"(?i)\.csv") | link[1].rlike("(?i)csv")

    links = transform(
        F.filter(extract_anchors(html), is_candidate), extract_href_and_text
    )
    return get(get(F.filter(links, is_csv_link), 0), 0)
