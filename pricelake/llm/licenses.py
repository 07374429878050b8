"""License detection by hashing canonicalized text, using only built-in Spark functions.

Canonicalization normalizes case and spelling and strips punctuation, whitespace, list markers,
copyright lines and copyright holder names. The SHA-256 of the result is joined against the digests
of known licenses. Paragraphs and lines are matched as well as full texts, to detect headers and
notices in longer documents. Any other change in wording is treated as a different license.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    contains,
    explode,
    expr,
    from_json,
    lit,
    lower,
    nvl,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from pricelake.functions.evaluation import evaluate_once
from pricelake.llm.corpus import deduplicate_by_id
from pricelake.llm.license_digests import LONG_LICENSE_DIGESTS
from pricelake.llm.license_texts import KNOWN_TEXTS
from pricelake.operators.joins import join_lookup

# Stems of spelling variants that the SPDX matching guidelines treat as equivalent.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "willful": "wilful",
}
# Patterns for equivalent phrases, matched with whitespace removed since they may span lines.
# Most contain a wildcard for the copyright holder's name.
EQUIVALENT_WORDINGS = {
    "^(?:all)?rightsreserved(?=.)": "",
    "copyrightowner": "copyrightholder",
    "innoeventshall.{1,100}?beliable": "innoeventshallanyonebeliable",
    "neitherthenames?of.{1,150}?maybeusedtoendorse": "nonamemaybeusedtoendorse",
    "softwareisprovidedby.{1,100}?asisandany": "softwareisprovidedasisandany",
    "thenames?of.{1,100}?maynotbeusedtoendorse": "nonamemaybeusedtoendorse",
}

_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_PATTERN = r"(?:©|\(c\) *\d{4}|copyright:? *(?:©|\(c\)|\d{4}|[\[<{]))[^\n]*+"
_RIGHTS_RESERVED_PATTERN = rf"(?:\n{_LINE_PREFIX_PATTERN}all rights reserved)?"
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-z])[.)](?= )"
_IGNORED_LINE_START_PATTERN = rf"\n{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}{_RIGHTS_RESERVED_PATTERN}|{_LIST_MARKER_PATTERN})"


def canonicalize_lines(text: Column) -> Column:
    """Normalize text to lowercase letters, digits and line breaks, treating null as empty."""
    lowercased = lower(concat(lit("\n"), nvl(text, lit(""))))
    lines = regexp_replace(
        regexp_replace(lowercased, r"\r\n?", "\n"), _IGNORED_LINE_START_PATTERN, "\n"
    )
    normalized = regexp_replace(
        replace(lines, lit("&"), lit("and")), r"[^\p{L}\p{N}\n]+", ""
    )
    for variant, replacement in EQUIVALENT_SPELLINGS.items():
        normalized = replace(normalized, lit(variant), lit(replacement))
    return normalized


def _digest(lines: Column) -> Column:
    normalized = replace(lines, lit("\n"), lit(""))
    for pattern, replacement in EQUIVALENT_WORDINGS.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    return sha2(normalized, 256)


def _create_license_df(
    spark: SparkSession, pairs: list[tuple[str, str]], column: str
) -> DataFrame:
    pairs_array = from_json(lit(json.dumps(pairs)), "array<array<string>>")
    pairs_df = spark.range(1, numPartitions=1).select(
        explode(pairs_array).alias("pair")
    )
    return pairs_df.selectExpr("pair[0] AS license", f"pair[1] AS {column}")


def compute_license_digests(texts: DataFrame) -> DataFrame:
    """Return ``license`` and ``digest`` for each row of ``license`` and ``text``.

    Rows whose text is blank after canonicalization are dropped.
    """
    lines = evaluate_once(canonicalize_lines(col("text"))).alias("lines")
    non_empty = texts.select("license", lines).filter(col("lines").rlike(r"[^\n]"))
    return non_empty.select("license", _digest(col("lines")).alias("digest"))


def load_known_digests(spark: SparkSession) -> DataFrame:
    """Return the built-in ``license`` and ``digest`` lookup table, which callers can extend."""
    short_digests = compute_license_digests(
        _create_license_df(spark, KNOWN_TEXTS, "text")
    )
    return short_digests.union(
        _create_license_df(spark, LONG_LICENSE_DIGESTS, "digest")
    )


def read_license_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read ``license`` and ``text`` from ``IDENTIFIER.txt`` files, as in the SPDX license list."""
    files = spark.read.text(path, wholetext=True)
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(license_id.alias("license"), col("value").alias("text"))


def scan_licenses(docs: DataFrame, known_digests: DataFrame | None = None) -> DataFrame:
    """Detect licenses in each document using ``known_digests`` (default: ``load_known_digests``).

    Returns one row per document with ``doc_id``, ``digest`` (of the full canonical text),
    ``license`` (the full-text match, or null) and ``licenses`` (all full-text, paragraph and line
    matches, sorted). If known licenses share a digest, the first identifier by code point is used.

    Texts that are null or blank after canonicalization match nothing. Null and duplicate IDs are
    handled by ``deduplicate_by_id``. Empty input returns no rows.
    """
    lines = evaluate_once(canonicalize_lines(col("text"))).alias("lines")
    known_digests = (
        load_known_digests(docs.sparkSession)
        if known_digests is None
        else known_digests
    )
    license_lookup = known_digests.groupBy("digest").agg(
        F.min("license").alias("license")
    )

    canonical = deduplicate_by_id(docs.select("doc_id", "text")).select("doc_id", lines)
    paragraphs = when(contains("lines", lit("\n\n")), split("lines", r"\n\n+"))
    candidates = concat(array("lines"), nvl(paragraphs, array()), split("lines", "\n"))
    passages = canonical.select(
        "doc_id", posexplode(candidates).alias("place", "passage")
    )
    hashed = passages.select("doc_id", "place", _digest(col("passage")).alias("digest"))
    joined = join_lookup(hashed, license_lookup, ["digest"], "left")
    return (
        joined.filter("place = 0 OR license IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            expr("max(digest) FILTER (WHERE place = 0) AS digest"),
            expr("max(license) FILTER (WHERE place = 0) AS license"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )
