import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    DOCS_SCHEMA,
    edge_case_docs,
    edge_case_rows,
    explain_plan,
    token_ids,
)
from tests.support import create_df, collect_records
from velolake.llm import packing, queries
from velolake.llm.packing import Piece, SumOfSquaresPacker

TOKENIZER_FILE = "byte_bpe_50k.json"


def document(doc_id, length):
    return Piece(doc_id, length, 0, np.arange(length, dtype="<u4"))


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 11), max_size=60))
def test_each_placement_minimizes_sum_of_squares(sizes):
    packer, level_counts = SumOfSquaresPacker(12, min_cut=12), Counter()
    for size in sizes:
        candidate_levels = [level for level in (0, *level_counts) if level + size <= 12]
        counts_after = {
            level: level_counts
            - Counter([level])
            + Counter([level + size])
            - Counter([12])
            for level in candidate_levels
        }
        best_level = min(
            candidate_levels,
            key=lambda level: (
                sum(count**2 for count in counts_after[level].values()),
                -level,
            ),
        )
        assert len(list(packer.add(document(0, size)))) == (best_level + size == 12)
        level_counts = counts_after[best_level]
        assert packer.counts.tolist() == [level_counts[level] for level in range(12)]


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=50), st.integers(1, 16))
def test_each_token_is_packed_once_and_no_window_overflows(sizes, min_cut):
    packer, windows = SumOfSquaresPacker(16, min_cut), []
    for doc_id, size in enumerate(sizes):
        windows += packer.add(document(doc_id, size))
    windows += packer.close()
    pieces = [piece for window in windows for piece in window]
    assert all(0 < sum(len(piece.ids) for piece in window) <= 16 for window in windows)
    assert all(piece.ids[0] == piece.start for piece in pieces)
    packed_tokens = sorted(
        (piece.doc_id, position) for piece in pieces for position in piece.ids
    )
    assert packed_tokens == [
        (doc_id, position)
        for doc_id, size in enumerate(sizes)
        for position in range(size)
    ]
    if min_cut == 16:
        assert len(pieces) == sum(-(-size // 16) for size in sizes)


def test_sum_of_squares_rule_holds_with_many_open_windows():
    packer = SumOfSquaresPacker(1024, min_cut=16)
    sizes = np.random.default_rng(0).integers(520, 901, 20_000)
    assert not [
        window
        for doc_id, size in enumerate(sizes)
        for window in packer.add(document(doc_id, size))
    ]
    assert packer.counts.tolist() == np.bincount(sizes, minlength=1024).tolist()
    window_lengths = [
        sum(len(piece.ids) for piece in window) for window in packer.close()
    ]
    assert sum(window_lengths) == sizes.sum() and np.mean(window_lengths) > 0.99 * 1024


def test_packs_all_edge_case_rows_without_shuffle(spark):
    packed_df = packing.pack(
        edge_case_docs(spark), TOKENIZER_FILE, end_id=9, capacity=256
    )
    pieces = collect_records(packed_df)
    assert max(sequence_lengths(pieces)) == 256
    packed_tokens = Counter(
        (piece["doc_id"], piece["doc_tokens"], position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    tokenized_docs = [
        (doc_id, token_ids(TOKENIZER_FILE, text, 9))
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in tokenized_docs
        for entry in enumerate(ids)
    )
    assert "Exchange" not in explain_plan(packed_df)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def encode_ids(*tokens):
        return np.array(tokens, "<u4").tobytes()

    pieces = [
        (1, 2, 1, encode_ids(300)),
        (1, 0, 2, encode_ids(5, 0)),
        (2, 0, 4, encode_ids(1, 2, 3, 4)),
    ]
    schema = "sequence_id long, offset long, length long, ids binary"
    sequences = collect_records(
        packing.assemble_sequences(
            create_df(spark, schema, pieces), pad_id=258, capacity=6
        ).orderBy("sequence_id")
    )
    assert [(row["offsets"], row["ids"]) for row in sequences] == [
        ([0, 2], encode_ids(5, 0, 300, 258, 258, 258)),
        ([0], encode_ids(1, 2, 3, 4)),
    ]


def test_empty_input_yields_empty_output(spark):
    assert packing.pack(
        create_df(spark, DOCS_SCHEMA, []), TOKENIZER_FILE, end_id=0
    ).isEmpty()


def test_sample_corpus_is_fully_packed_with_minimal_padding(spark, data_dir, duck):
    pieces = collect_records(queries.packed_pieces(spark, data_dir))
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024 and np.mean(lengths) > 0.995 * 1024
    texts = duck.sql("SELECT doc_id, text FROM documents").fetchall()
    tokens_by_doc = {
        doc_id: np.array(token_ids(TOKENIZER_FILE, text, 0), "<u4")
        for doc_id, text in texts
    }
    packed_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == packed_counts[piece["doc_id"]]
        packed_counts[piece["doc_id"]] += piece["length"]
        assert piece["ids_crc32"] == zlib.crc32(
            tokens_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
