import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from pricelake.llm import queries, recipe
from pricelake.llm.corpus import tokenizer_file
from pricelake.llm.cutting_stock import (
    compute_length_classes,
    find_max_value_patterns,
    solve_lp_relaxation,
)
from pricelake.llm.packing import assemble_sequences, pack_documents, place_pieces
from pricelake.llm.tokens import Encoder
from tests.compare import records, rows
from tests.llm.samples import generate_random_text

# Synthetic texts that cover common tokenizer edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "It's  A\tb\x0b\x1cc\xa0d",
    "e ́é ΟΔΟΣ İ 価😀",
]
EDGE_CASE_TEXTS += ["a<|endoftext|>b <|startoftext|>", " 3.14 , 'll", "x" * 5000]
# Characters that normalization composes, decomposes, reorders or removes.
EDGE_CASE_FRAGMENTS = [*"   \n\t\x0b\x1c\x85\xa0\u2000aeS'1.İΣẞﬁ😀", "<|endoftext|>"]
EDGE_CASE_FRAGMENTS += (
    "\u0301\u0323\u0344\u0958\u0f73\u1100\u1161\u11a8\u212b\ufb2c\U0001d160"
)


def make_reference_encoder(name=recipe.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def token_ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def get_validated_sequence_lengths(pieces, capacity):
    """Return sequence lengths after checking for consecutive IDs, no gaps and no overflow."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == end_offsets[piece["sequence_id"]] and piece["length"] > 0
        )
        end_offsets[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= capacity
    )
    return list(end_offsets.values())


def get_document_coverage(pieces, id_col):
    """Return the number of tokens covered per document, asserting no gaps or overlaps."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == end_offsets[piece[id_col]]
        end_offsets[piece[id_col]] += piece["length"]
    return end_offsets


def test_packs_every_token_exactly_once_on_sample_data(spark, data_dir, duck):
    encode = make_reference_encoder()
    tokens_by_doc = {
        n: encode(text)
        for n, text in duck.sql("SELECT doc_id, text FROM documents").fetchall()
    }
    pieces = records(queries.packed_pieces(spark, data_dir))
    assert get_document_coverage(pieces, "doc_id") == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for piece in pieces:
        token_ids, start = tokens_by_doc[piece["doc_id"]], piece["start"]
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids_to_bytes(token_ids[start : start + piece["length"]])
        )
        assert piece["doc_tokens"] == len(token_ids)
    assert np.mean(get_validated_sequence_lengths(pieces, 2048)) > 0.995 * 2048


@pytest.mark.parametrize("name", [recipe.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_on_full_text(documents, name):
    encoder = Encoder(tokenizer_file(name), 1)
    encode = make_reference_encoder(name)
    rng = random.Random(2)
    token_ids_col = encoder.widen(encoder.encode(col("text")))
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=12)) for _ in range(3000)
    ]
    actual = documents(enumerate(texts)).select("doc_id", token_ids_col)
    assert dict(rows(actual)) == {
        n: token_ids_to_bytes(encode(text)) for n, text in enumerate(texts)
    }


def test_edge_case_and_duplicate_rows_round_trip_through_packing(documents):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_random_text(random.Random(1), 9000)),
        (None, "no id"),
    ]
    input_rows += [(21, "said twice")] * 2
    encoder = Encoder(tokenizer_file(recipe.TOKENIZER_FILE), 1)
    encode = make_reference_encoder()
    pieces = pack_documents(documents(input_rows), encoder, capacity=64)
    assembled = records(assemble_sequences(pieces, 64, pad_id=7))
    sequences = {row["sequence_id"]: row for row in assembled}

    actual = Counter()
    for piece in records(pieces):
        sequence_tokens = np.frombuffer(
            sequences[piece["sequence_id"]]["token_ids"], "<u4"
        )
        piece_tokens = sequence_tokens[piece["offset"] :][: piece["length"]].tolist()
        actual.update(
            (piece["doc_id"], *indexed_token)
            for indexed_token in enumerate(piece_tokens, piece["start"])
        )
    assert actual == Counter(
        (n, *indexed_token)
        for n, text in input_rows
        for indexed_token in enumerate(encode(text))
    )
    for row in sequences.values():
        padding = 0 if row["length"].bit_count() == 1 else 64 - row["length"]
        assert row["token_ids"][4 * row["length"] :] == token_ids_to_bytes(
            [7] * padding
        )
    assert rows(
        pack_documents(documents(input_rows[::-1]).repartition(3), encoder, 64)
    ) == rows(pieces)


@pytest.mark.parametrize(
    ("lengths", "sequences", "cuts"),
    [
        ([51] * 60 + [27] * 60 + [26] * 60 + [22] * 60 + [24] * 60, 90, 0),
        ([1] * 1000, 10, 0),
        ([100, 300], 4, 2),
        ([60] * 50, 30, 20),
    ],
)
def test_splits_documents_only_to_fit_capacity_or_avoid_padding(
    table, lengths, sequences, cuts
):
    input_df = table("row_id long, doc_tokens long", enumerate(lengths))
    pieces = records(
        place_pieces(input_df.withColumn("doc_id", col("row_id")), capacity=100)
    )
    assert get_document_coverage(pieces, "row_id") == dict(enumerate(lengths))
    assert (
        len(get_validated_sequence_lengths(pieces, 100)),
        len(pieces) - len(lengths),
    ) == (sequences, cuts)


def test_length_bucketing_rarely_splits_documents(spark, as_if_large):
    token_count_expr = "if(id % 3 = 0, 333, 1 + pmod(xxhash64(id), 1500)) AS doc_tokens"
    lengths = spark.range(30_000).selectExpr(
        "id AS row_id", "id AS doc_id", token_count_expr
    )
    pieces = records(place_pieces(lengths))
    assert (
        len(get_document_coverage(pieces, "row_id")) == 30_000 and len(pieces) < 30_300
    )
    assert np.mean(get_validated_sequence_lengths(pieces, 2048)) > 0.995 * 2048


def test_empty_input_returns_no_rows(documents):
    assert rows(assemble_sequences(recipe.pack(documents([])))) == []


def test_knapsack_finds_optimal_pattern_containing_each_size():
    sizes = np.array([3, 5, 7, 11])
    prices = np.array([0.1, 0.23, -0.1, 0.45])
    feasible = np.array(
        [p for p in product(range(8), repeat=4) if np.dot(p, sizes) <= 23]
    )
    patterns = find_max_value_patterns(sizes, prices, 23)
    assert (patterns @ sizes <= 23).all() and patterns.diagonal().all()
    optimal_values = [
        max(feasible[feasible[:, size_index] > 0] @ prices) for size_index in range(4)
    ]
    assert patterns @ prices == pytest.approx(optimal_values)


def test_lp_relaxation_reaches_known_optimum():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, pattern_counts = solve_lp_relaxation(sizes, demand, 100)
    assert pattern_counts.sum() == pytest.approx(
        452.25
    ) and pattern_counts @ patterns == pytest.approx(demand)


def test_rare_lengths_round_up_to_next_length_class():
    assert compute_length_classes(
        np.bincount([10] * 50 + [11, 12, 40, 41, 41]), 3
    ).tolist() == [10, 12, 41]
