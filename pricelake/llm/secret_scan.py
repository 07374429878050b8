"""Secret scans: generous patterns propose candidates, and a random forest removes false alarms.

Finding, describing and scoring candidates use built-in functions only. Positions count characters
from 0.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    greatest,
    lit,
    lower,
    nvl,
    overlay,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sign,
    size,
    sort_array,
    split,
    struct,
    when,
)

from pricelake.functions.evaluation import evaluate_once
from pricelake.llm.corpus import deduplicate_by_id
from pricelake.llm.forest import Forest, fit_forest
from pricelake.operators.joins import broadcast_if_small

# The published formats of common credentials.
KNOWN_FORMATS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]*+(?:-----END [A-Z ]+-----)?",
    "aws_access_key": r"(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "github_token": r"gh[pousr]_[A-Za-z0-9]{36,}+",
    "google_api_key": r"AIza[\w-]{35}",
    "slack_token": r"xox[abprs]-[A-Za-z0-9-]{10,}+",
    "stripe_key": r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}+",
    "web_token": r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
}
# Words near a candidate that speak for a secret, and words that speak against one.
SECRET_WORDS = "password passwd pwd secret token key credential auth bearer".split()
HARMLESS_WORDS = (
    """build checksum commit digest dummy etag example hash md5 placeholder request
    revision sample sha test trace uuid version""".split()
)
# Parts of paths where secrets tend to be real, and where they tend to be made up.
SENSITIVE_PATHS = "config credentials deploy env prod secrets settings".split()
HARMLESS_PATHS = "doc example fixture lock mock readme sample test tutorial".split()
# Words that placeholders and identifiers are made of, and random strings are not.
DICTIONARY = (
    """access account admin api auth change client config data default dummy enter env
    example fake file from get here hidden input insert key load manager name none null pass
    password placeholder read redacted replace request sample secret service settings string test
    the this todo token user value xxx your""".split()
)

FEATURES = [
    "length",
    "transition_share",
    "digit_share",
    "distinct_share",
    "dictionary_coverage",
    "has_known_format",
    "in_sensitive_path",
    "in_harmless_path",
    "follows_secret_word",
    "secret_words_near",
    "harmless_words_near",
]

_CONTEXT_CHARS = 40
_ASSIGNMENT_PATTERN = (
    r"""(?i:pass(?:word|wd)|pwd|secret|token|key)["']?[ \t]{0,3}[:=][ \t]{0,3}["']?"""
)
_ASSIGNED_VALUE_PATTERN = r"""[^\s"',;]{6,}+"""
_RANDOM_TOKEN_PATTERN = r"(?=[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z])[\w+/-]{20,}+={0,2}"
_KNOWN_FORMAT_PATTERN = "|".join(KNOWN_FORMATS.values())
# The first group is the assignment before the value, if there is one.
_CANDIDATE_PATTERN = (
    rf"({_ASSIGNMENT_PATTERN})(?:{_KNOWN_FORMAT_PATTERN}|{_ASSIGNED_VALUE_PATTERN})"
    rf"|(?<![A-Za-z0-9])(?:{_KNOWN_FORMAT_PATTERN}|(?<![_+/-])(?![\w+/-]{{0,64}}?{_ASSIGNMENT_PATTERN}){_RANDOM_TOKEN_PATTERN})"
)
_CHARACTER_RUN_PATTERN = r"[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Everything in ``text`` that has a known format, is assigned to a secret name or looks random.

    Returns per candidate ``doc_id``, ``path`` (from the named column), ``start``, ``value``,
    ``kind``, and the text just ``before`` and ``after`` it, up to the next candidate. Null texts
    have none. Null and repeated ids follow ``one_row_per_id``.
    """
    texts = deduplicate_by_id(docs).select("doc_id", col(path).alias("path"), "text")
    parted = texts.filter(col("text").rlike(_CANDIDATE_PATTERN)).select(
        "doc_id",
        "path",
        regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0).alias("matches"),
        regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 1).alias("leads"),
        evaluate_once(split("text", _CANDIDATE_PATTERN)).alias("gaps"),
    )
    found = parted.selectExpr(
        "doc_id",
        "path",
        f"""inline(transform(matches, (match, i) -> struct(
            i AS place,
            length(gaps[i]) + length(match) AS advance,
            substr(match, length(leads[i]) + 1) AS value,
            right(concat(gaps[i], leads[i]), {_CONTEXT_CHARS}) AS before,
            left(gaps[i + 1], {_CONTEXT_CHARS}) AS after)))""",
    )
    end = F.sum("advance").over(Window.partitionBy("doc_id").orderBy("place"))
    formats = [
        when(col("value").rlike(f"^{p}"), name) for name, p in KNOWN_FORMATS.items()
    ]
    is_assigned = col("before").rlike(rf"{_ASSIGNMENT_PATTERN}\z")
    kind = coalesce(
        *formats, when(is_assigned, "assignment").otherwise("random_string")
    )
    start = (end - F.length("value")).alias("start")
    return found.select(
        "doc_id", "path", start, "value", kind.alias("kind"), "before", "after"
    )


def _build_alternation(words: list[str]) -> str:
    return "|".join(sorted(words, key=len, reverse=True))


def with_features(findings: DataFrame) -> DataFrame:
    """Add ``FEATURES`` from ``value``, ``path``, ``before`` and ``after``; nulls count as empty."""
    value, path, before, after = (
        nvl(name, lit("")) for name in ("value", "path", "before", "after")
    )
    length = greatest(F.length(value), lit(1))
    near = lower(concat_ws(" ", before, after))

    def share_of(text: Column, pattern: str) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    def mentions(text: Column, words: list[str]) -> Column:
        return regexp_count(
            text, lit(f"(?<![a-z])(?:{_build_alternation(words)})s?(?![a-z])")
        )

    features = [
        F.length(value).cast("long"),
        (regexp_count(value, lit(_CHARACTER_RUN_PATTERN)) - 1) / length,
        share_of(value, "[0-9]"),
        size(array_distinct(split(value, ""))) / length,
        share_of(lower(value), _build_alternation(DICTIONARY)),
        value.rlike(f"^(?:{_KNOWN_FORMAT_PATTERN})").cast("int"),
        sign(mentions(lower(path), SENSITIVE_PATHS)),
        sign(mentions(lower(path), HARMLESS_PATHS)),
        lower(before)
        .rlike(rf"(?:{_build_alternation(SECRET_WORDS)})\W*\z")
        .cast("int"),
        mentions(near, SECRET_WORDS),
        mentions(near, HARMLESS_WORDS),
    ]
    return findings.withColumns(dict(zip(FEATURES, features, strict=True)))


def fit_secret_filter(findings: DataFrame, trees: int = 41, depth: int = 8) -> Forest:
    """Learn from labelled rows of ``find_candidates`` with a boolean ``is_secret``.

    Rows without a verdict are ignored and repeated rows count each time. Without any verdict, the
    filter removes nothing.
    """
    labelled = findings.select("value", "path", "before", "after", "is_secret")
    return fit_forest(with_features(labelled), FEATURES, "is_secret", trees, depth)


def scan_secrets(
    docs: DataFrame, forest: Forest, path: str = "source", least_score: float = 0.5
) -> DataFrame:
    """Score every row of ``find_candidates``, without repeating the secrets themselves.

    Returns ``doc_id``, ``start``, ``length``, ``kind``, ``score`` (the share of trees that take it
    for a secret) and ``is_secret`` (that share is at least ``least_score``). A document without
    candidates has no row, so an empty table gives none.
    """
    scored = with_features(find_candidates(docs, path)).withColumn(
        "score", forest.vote_share()
    )
    is_secret = (col("score") >= least_score).alias("is_secret")
    return scored.select("doc_id", "start", "length", "kind", "score", is_secret)


def redact_secrets(
    docs: DataFrame, findings: DataFrame, mask: str = "<SECRET>"
) -> DataFrame:
    """The documents, with all their columns, and ``mask`` in place of each secret that was found.

    Null and repeated ids follow ``one_row_per_id``.
    """
    secrets = broadcast_if_small(
        findings.filter("is_secret").select("doc_id", "start", "length")
    )
    spans = sort_array(collect_list(struct("start", "length")), asc=False).alias(
        "spans"
    )
    docs = deduplicate_by_id(docs)
    affected = docs.join(secrets, "doc_id", "left_semi").selectExpr(
        "doc_id", "struct(*) AS row"
    )
    masked = aggregate(
        "spans",
        col("row.text"),
        lambda text, span: overlay(text, lit(mask), span.start + 1, span.length),
    )
    marked = affected.join(secrets.groupBy("doc_id").agg(spans), "doc_id")
    redacted = marked.select(col("row").withField("text", masked).alias("row")).select(
        "row.*"
    )
    return redacted.unionByName(docs.join(secrets, "doc_id", "left_anti"))
