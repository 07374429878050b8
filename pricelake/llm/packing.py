"""Pack documents into training sequences with little padding and few document splits.

Each document first fills as many full sequences as it can. The remainder is its *tail*. The
histogram of tail lengths defines a cutting-stock problem whose rounded patterns become runs of
slots, and each tail is assigned a slot by its rank within its length class. The few tails not
covered by a well-filled pattern are concatenated and split at sequence boundaries, which keeps
padding low for any length distribution.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)

from pricelake.cluster import checkpoint, session_setting
from pricelake.llm.cutting_stock import compute_length_classes, build_integer_plan
from pricelake.llm.tokens import BYTES_PER_BATCH, ID_BYTES, Encoder
from pricelake.operators.ordering import (
    sort_into_blocks,
    with_running_count,
    with_running_sum,
)

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_RUN_COLUMNS = [
    "tail",
    "first_rank",
    "end_rank",
    "first_slot",
    "first_position",
    "step",
    "cycle",
]


def _plan_slot_runs(
    histogram: np.ndarray, capacity: int, max_classes: int, min_fill: float
) -> list[tuple[int, ...]]:
    """Plan tail slots as rows of ``_RUN_COLUMNS``, with token positions across all tail sequences.

    Tails are ranked by length. Ranks in ``[first_rank, end_rank)`` map to consecutive slots from
    ``first_slot``, and slot ``n`` starts at ``first_position + n % cycle * step``. The number of
    rows is bounded by the capacity and the square of ``max_classes``.
    """
    if not histogram.any():
        return []
    sizes = compute_length_classes(histogram, max_classes)
    end_ranks = np.cumsum(histogram)
    cumulative_tokens = np.cumsum(histogram * np.arange(capacity))
    demand = np.diff(end_ranks[sizes], prepend=0)
    mean_lengths = np.diff(cumulative_tokens[sizes], prepend=0) / demand
    next_rank, position, runs = end_ranks[sizes] - demand, 0, []

    def split_ranks_by_length(start: int, end: int) -> list[tuple[int, int, int]]:
        min_length, max_length = np.searchsorted(
            end_ranks, [start, end - 1], side="right"
        )
        tail_lengths = range(min_length, max_length + 1)
        spans = [
            (t, max(start, end_ranks[t - 1]), min(end, end_ranks[t]))
            for t in tail_lengths
        ]
        return [span for span in spans if span[1] < span[2]]

    for pattern, repeats in build_integer_plan(
        sizes, mean_lengths, demand, capacity, min_fill
    ):
        for length_class in np.flatnonzero(pattern):
            start = next_rank[length_class]
            next_rank[length_class] += pattern[length_class] * repeats
            spans = split_ranks_by_length(start, next_rank[length_class])
            runs += [
                (*span, span[1] - start, position, capacity, repeats) for span in spans
            ]
        position += repeats * capacity
    for start, end in zip(next_rank, end_ranks[sizes]):
        for tail_length, low, high in split_ranks_by_length(start, end):
            runs.append((tail_length, low, high, 0, position, tail_length, high - low))
            position += tail_length * (high - low)
    return runs


def place_pieces(
    lengths: DataFrame,
    capacity: int = 2048,
    max_classes: int = 384,
    min_fill: float = 0.98,
) -> DataFrame:
    """Split documents into pieces and assign each piece a sequence and offset.

    ``lengths`` must have a unique ``row_id``, a ``doc_id`` to rank by, and ``doc_tokens`` > 0.

    Returns one row per piece with ``row_id``, ``start``, ``length``, ``sequence_id`` (dense, from
    0) and ``offset`` (contiguous, from 0). Lengths are rounded up into at most ``max_classes``
    classes for the linear program. If ``min_fill`` is 0, only tails left over by rounding can be
    split.
    """
    sized = lengths.selectExpr(
        "row_id",
        "doc_id",
        f"doc_tokens DIV {capacity} AS whole",
        f"doc_tokens % {capacity} AS tail",
    )
    sorted_docs = sort_into_blocks(
        checkpoint(sized), [], ["tail", "doc_id", "whole", "row_id"]
    )
    histogram = np.zeros(capacity, np.int64)
    num_full_sequences = 0
    for tail, count, num_full in (
        sorted_docs.groupBy("tail").agg(F.count("*"), F.sum("whole")).collect()
    ):
        histogram[tail] = count if tail else 0
        num_full_sequences += num_full
    rows = np.array(
        _plan_slot_runs(histogram, capacity, max_classes, min_fill), np.int64
    )
    runs = pa.table(list(rows.reshape(-1, len(_RUN_COLUMNS)).T), _RUN_COLUMNS)
    slots = broadcast(lengths.sparkSession.createDataFrame(runs))

    long_docs = with_running_sum(
        sorted_docs.filter("whole > 0"), [], "end", col("whole")
    )
    full_pieces = long_docs.selectExpr(
        "*", "explode(sequence(0, whole - 1)) AS n"
    ).selectExpr(
        "row_id",
        f"n * {capacity} AS start",
        f"{capacity}L AS length",
        "end - whole + n AS sequence_id",
        "0L AS offset",
    )

    ranked_tails = with_running_count(
        sorted_docs.filter("tail > 0"), [], "number", lit(True)
    )
    slotted = ranked_tails.join(slots, "tail").filter(
        "number > first_rank AND number <= end_rank"
    )
    position = "first_position + (first_slot + number - 1 - first_rank) % cycle * step AS position"
    placed_tails = slotted.selectExpr(
        "row_id", "whole", "tail", "number", position
    ).selectExpr(
        "*",
        f"whole * {capacity} AS before",
        f"least(tail, {capacity} - position % {capacity}) AS fitting",
        f"{num_full_sequences} + position DIV {capacity} AS home",
    )
    tail_pieces = placed_tails.selectExpr(
        "row_id",
        """stack(2, before, fitting, home, before + fitting, tail - fitting, home + 1)
           AS (start, length, sequence_id)""",
        "position",
        "number",
    ).filter("length > 0")
    sequence_window = Window.partitionBy("sequence_id").orderBy("position", "number")
    offset = F.sum("length").over(sequence_window) - col("length")
    return full_pieces.union(
        tail_pieces.withColumn("offset", offset).select(*full_pieces.columns)
    )


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048
) -> DataFrame:
    """Tokenise ``text`` and assign every token to exactly one piece of a sequence.

    Returns one row per piece with ``doc_id``, ``doc_tokens`` (including the separator), ``start``
    (in the document), ``length``, ``sequence_id``, ``offset`` (in the sequence) and ``token_ids``
    (little-endian uint32). Length ties are broken by id, so partitioning does not affect results.

    Every row is packed, including duplicates from upsampling in a mix, and null ids stay null.
    A null or empty text yields only the separator. Empty input returns no rows.
    """
    width = encoder.id_bytes
    encoded = docs.select("doc_id", encoder.encode(col("text")).alias("ids"))
    # Checkpoint to keep row ids stable and avoid re-tokenising after an executor is lost.
    with session_setting(docs.sparkSession, _BATCH_BYTES_SETTING, BYTES_PER_BATCH):
        checkpointed = checkpoint(
            encoded.withColumn("row_id", monotonically_increasing_id())
        )
    with_lengths = checkpointed.withColumn(
        "doc_tokens", expr(f"length(ids) DIV {width}")
    )
    placement_columns = ["start", "length", "sequence_id", "offset"]
    by_row = place_pieces(with_lengths, capacity).groupBy("row_id")
    placements = by_row.agg(collect_list(struct(*placement_columns)).alias("pieces"))
    slice_sql = f"substr(own, CAST(p.start * {width} + 1 AS INT), CAST(p.length * {width} AS INT))"
    # Bind the ids to a lambda argument to read them once; a column would be copied for every piece.
    split_sql = f"transform(array(ids), own -> transform(pieces, p -> struct(p AS piece, {slice_sql} AS run)))"
    pieces = with_lengths.join(placements, "row_id").selectExpr(
        "doc_id", "doc_tokens", f"inline({split_sql}[0])"
    )
    token_ids = encoder.widen(col("run")).alias("token_ids")
    return pieces.select("doc_id", "doc_tokens", "piece.*", token_ids)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``doc_ids``, ``offsets``, ``length`` and ``token_ids``.

    Sequences are padded to ``capacity`` unless their length is a power of two. They are numbered
    by packing pattern, so shuffle them before training.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("length")
    )
    token_ids = expr("aggregate(parts.token_ids, X'', (ids, run) -> concat(ids, run))")
    size = expr(
        f"CAST(if(bit_count(length) = 1, length, {capacity}) * {ID_BYTES} AS INT)"
    )
    padded = rpad(token_ids, size, lit(pad_id.to_bytes(ID_BYTES, "little"))).alias(
        "token_ids"
    )
    doc_columns = [
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    ]
    return sequences.select("sequence_id", *doc_columns, "length", padded)
