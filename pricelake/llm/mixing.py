"""Mixing sources to target weights by entropy balancing, with built-in functions only.

The sampling rates are those closest in relative entropy to taking every document once, given that
each source contributes its target number of words and no rate exceeds a cap (after Hainmueller,
2012). They have the form ``min(cap, exp(tilt * size))`` with one tilt per source, which Newton's
method finds as the minimum of the convex dual. Sources may be as many as documents, so their
figures stay in tables throughout.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    create_map,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    nvl,
    pmod,
    regexp_count,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pricelake.cluster import checkpoint, checkpoint_with_metric
from pricelake.llm.corpus import deduplicate_by_id
from pricelake.operators.joins import broadcast_if_small, join_lookup
from pricelake.operators.ordering import (
    with_row_number,
    sort_into_blocks,
    with_running_sum,
)

# Takes a source and its place, from 0, among all sources by code point with null last.
SourceWeight = Callable[[Column, Column], Column]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_NEWTON_STEPS = 100
_CORRECTION_PASSES = 2


def round_robin_weights(weights: Sequence[float]) -> SourceWeight:
    """Deal ``weights`` out to the sources in order, starting again when they run out."""
    cycle = [float(weight) for weight in weights]
    return lambda source, place: lit(cycle)[(place % len(cycle)).cast("int")]


def named_weights(weights: dict[str, float], default: float = 0.0) -> SourceWeight:
    """Weights by source name; other sources and the null source get ``default``."""
    pairs = [
        lit(value)
        for name, weight in weights.items()
        for value in (name, float(weight))
    ]
    by_name = create_map(*pairs).cast("map<string, double>")
    return lambda source, place: nvl(by_name[source], lit(default))


def _with_targets(sources: DataFrame, total_share: float, cap: int) -> DataFrame:
    """Share out the words by weight, and again whatever exceeds a source's cap, until none does."""
    level, full_before = 0.0, None
    while True:
        is_full = col("weight") * level > cap * col("source_size")
        words, full_count, full_words, open_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_full),
            F.sum(when(is_full, col("source_size")).otherwise(0)),
            F.sum(when(~is_full, col("weight"))),
        ).first()
        if full_count == full_before or not open_weight:
            target = least(col("weight") * level, cap * col("source_size"))
            return sources.withColumn("target", target)
        level = max(level, (total_share * words - cap * full_words) / open_weight)
        full_before = full_count


def _sampling_rate(cap: int) -> Column:
    """A document's rate. Sources that give nothing or all they may have no finite tilt."""
    return expr(f"""
        CASE WHEN size = 0 OR target <= 0 THEN 0D
             WHEN target >= {cap} * source_size THEN {cap}D
             ELSE least({cap}D, exp(tilt * size)) END""")


def _with_tilts(
    sizes: DataFrame, sources: DataFrame, cap: int, tolerance: float
) -> DataFrame:
    """Minimise the dual for all sources at once, from their documents' counts by size.

    The gradient is a source's expected words less its target. Every step narrows a bracket around
    the minimum, and a Newton step that would leave the bracket goes to its middle instead. Sizes
    are at least 1, so the logarithm of the source's overall rate bounds the first bracket.
    """
    overall = "nvl(ln(try_divide(target, source_size)), 0D)"
    state = sources.selectExpr(
        "*",
        "0D AS tilt",
        f"least({overall}, 0) AS low",
        f"greatest({overall}, 0) AS high",
    )
    words = col("count") * col("size") * _sampling_rate(cap)
    gradient = (F.sum(words) - col("target")).alias("gradient")
    curvature = F.sum(when(_sampling_rate(cap) < cap, words * col("size"))).alias(
        "curvature"
    )
    for _ in range(_MAX_NEWTON_STEPS):
        tilted = join_lookup(sizes, state, ["key"]).groupBy(*state.columns)
        probed = tilted.agg(gradient, curvature).withColumns(
            {
                "is_settled": F.abs("gradient") <= tolerance * col("target"),
                "newton": expr("tilt - try_divide(gradient, curvature)"),
                "low": expr("if(gradient < 0, tilt, low)"),
                "high": expr("if(gradient > 0, tilt, high)"),
            }
        )
        probed, unsettled = checkpoint_with_metric(
            probed, expr("count_if(NOT is_settled)")
        )
        if not unsettled:
            return probed.select("key", "source_size", "target", "tilt")
        step = """CASE WHEN is_settled THEN tilt WHEN newton BETWEEN low AND high THEN newton
                       ELSE (low + high) / 2 END"""
        state = probed.withColumn("tilt", expr(step)).select(*state.columns)
    raise ArithmeticError("The sampling rates did not converge.")


def _correct_rounding(rounded: DataFrame) -> DataFrame:
    """Make the one change in each source that best fills its ``room``, if any helps.

    A change rounds one document the other way, alone or while rounding up the next in the queue.
    """
    undecided = rounded.filter("turn IS NOT NULL")
    gaps = undecided.groupBy("key").agg(
        expr("max(room) - sum(if(is_up, size, 0)) AS gap"),
        expr("min_by(doc_id, so_far) FILTER (WHERE NOT is_up) AS next_id"),
        expr("min_by(size, so_far) FILTER (WHERE NOT is_up) AS next_size"),
    )
    change = "struct(abs(if(is_up, -size, size) + {} - gap) AS miss, doc_id AS one, {} AS other)"
    alone = change.format(0, "doc_id")
    paired = change.format("next_size", "next_id")
    best = expr(f"min(least({alone}, if(next_id != doc_id, {paired}, NULL))) AS best")
    options = join_lookup(undecided, gaps, ["key"]).groupBy("key", "gap").agg(best)
    changes = options.filter("best.miss < abs(gap)").select("key", "best.*")
    is_up = expr("is_up != (doc_id <=> one OR doc_id <=> other)")
    changed = join_lookup(rounded, changes, ["key"], "left").withColumn("is_up", is_up)
    return changed.select(*rounded.columns)


def _with_copies(rated: DataFrame, seed: int) -> DataFrame:
    """Round each rate down or up so that every source's words come close to its target.

    Documents queue for rounding up in a random order that favours large fractions (Pareto
    sampling), and are taken while they fit. After the corrections a source misses its target by
    half a document at most, and usually by a few words.
    """
    draw = (pmod(xxhash64("doc_id", lit(seed)), lit(2**40)) + 0.5) / 2**40
    fraction = col("rate") - floor("rate")
    turn = when(fraction > 0, log(draw / (1 - draw)) - log(fraction / (1 - fraction)))
    queue = sort_into_blocks(
        rated.withColumn("turn", turn), ["key"], ["turn", "doc_id"]
    )
    waiting = col("turn").isNotNull()
    queued = with_running_sum(
        queue, ["key"], "so_far", when(waiting, col("size")).otherwise(0)
    )
    rooms = queue.groupBy("key").agg(
        expr("max(target) - sum(floor(rate) * size) AS room")
    )
    fits = waiting & (col("so_far") <= col("room"))
    rounded = join_lookup(queued, rooms, ["key"]).withColumn("is_up", fits)
    for _ in range(_CORRECTION_PASSES):
        rounded = _correct_rounding(checkpoint(rounded))
    return rounded.selectExpr(*rated.columns, "floor(rate) + int(is_up) AS copies")


def plan_mix(
    docs: DataFrame,
    weight: SourceWeight,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Decide how often to take each document, so that the sources' words follow ``weight``.

    The mix has ``total_share`` times the words of ``docs``. No source gives more than
    ``max_copies`` times its words; its excess is shared among the others. Returns per document
    ``doc_id``, ``size`` (in words), its source's ``source_size`` and ``target``, its ``rate``, and
    ``copies``, the rate rounded down or up. The same rows and ``seed`` give the same result.

    The null source is a source of its own, and a null or negative weight counts as 0. A null or
    wordless text gets no copy. Null and repeated ids follow ``one_row_per_id``, and an empty table
    gives no rows.
    """
    # The key is never null and sorts like the source, with null last.
    key = nvl(concat(lit("0"), "source"), lit("1")).alias("key")
    size = (
        zeroifnull(regexp_count("text", lit(_WORD_PATTERN))).cast("long").alias("size")
    )
    sized = checkpoint(deduplicate_by_id(docs).select("doc_id", key, size))
    sizes = checkpoint(sized.groupBy("key", "size").count())

    totals = sizes.groupBy("key").agg(expr("sum(count * size) AS source_size"))
    source = expr("if(key = '1', NULL, substr(key, 2))")
    share = greatest(weight(source, col("number") - 1).cast("double"), lit(0.0))
    weighted = checkpoint(
        with_row_number(totals, [], ["key"], "number").withColumn("weight", share)
    )
    sources = _with_targets(weighted, total_share, max_copies)
    tilts = _with_tilts(sizes, sources, max_copies, tolerance)

    rated = join_lookup(sized, tilts, ["key"]).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    columns = ["doc_id", "size", "source_size", "target", "rate", "copies"]
    return _with_copies(rated, seed).select(*columns)


def repeat_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Each document's row, with all its columns, as many times as the plan's ``copies`` say."""
    whole = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    planned = whole.join(broadcast_if_small(plan.select("doc_id", "copies")), "doc_id")
    return planned.selectExpr("inline(array_repeat(row, CAST(copies AS INT)))")
