import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.corpora import DOCS_SCHEMA, edge_case_docs, edge_case_rows, token_ids
from tests.support import create_df, collect_records, values
from velolake.llm import queries, simple8b, token_files
from velolake.session import session_options

TOKENIZER_FILE = "word_bpe_49k.json"
RUNS_STRATEGY = st.lists(
    st.tuples(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        st.integers(1, 400),
    )
)


@settings(deadline=None)
@given(RUNS_STRATEGY, st.booleans())
def test_blocks_decode_together_and_independently(runs, ignore_run_lengths):
    ids = np.array(
        [
            value
            for value, count in runs
            for _ in range(1 if ignore_run_lengths else count)
        ],
        "<u4",
    )
    words, escapes, word_offsets, escape_offsets = simple8b.encode(ids)
    assert simple8b.decode(words, escapes).tolist() == ids.tolist()
    blocks = zip(
        np.split(words, word_offsets[1:]), np.split(escapes, escape_offsets[1:])
    )
    for index, block in enumerate(blocks):
        assert (
            simple8b.decode(*block).tolist()
            == ids[index * simple8b.IDS_PER_BLOCK :][: simple8b.IDS_PER_BLOCK].tolist()
        )


def test_selectors_pack_max_ids_per_word():
    words = simple8b.encode(
        np.array([0] * 360 + [2] * 30 + [30_000] * 4 + [2**32 - 1], "<u4")
    ).words
    assert (words & 15).tolist() == [0, 1, 3, 12, 15]
    assert words[3] == 12 + sum(30_001 << 4 + 15 * slot for slot in range(4))


def test_escapes_large_outlier_id():
    blocks = simple8b.encode(np.array([5] * 9 + [49_000] + [5] * 10, "<u4"), "<u2")
    assert (len(blocks.words), blocks.escapes.tolist()) == (1, [49_000])


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    output_dir = str(tmp_path / "with space")
    token_files.write_tokens(
        edge_case_docs(spark), output_dir, TOKENIZER_FILE, end_id=70_000
    )
    rows = collect_records(token_files.read_tokens(spark, output_dir).orderBy("start"))
    assert [row["doc_id"] for row in rows] == [None, -7, 1, 2, 3, 4, 5, 5, 6, 6]
    assert [row["start"] for row in rows] == list(
        accumulate((row["n_tokens"] for row in rows[:-1]), initial=0)
    )
    assert Counter((row["doc_id"], row["ids"]) for row in rows) == Counter(
        (doc_id, np.array(token_ids(TOKENIZER_FILE, text, 70_000), "<u4").tobytes())
        for doc_id, text, *_ in edge_case_rows()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_tokens(
            edge_case_docs(spark), output_dir, TOKENIZER_FILE, end_id=2
        )


def test_full_files_roll_over_and_only_files_in_manifest_are_read(spark, tmp_path):
    text = "ten green bottles " * 70_000
    docs_df = create_df(spark, DOCS_SCHEMA, [(n, text) for n in range(3)])
    with session_options(spark, {"spark.sql.shuffle.partitions": "1"}):
        token_files.write_tokens(docs_df, str(tmp_path), TOKENIZER_FILE, 2, file_ids=10)
    files = sorted((tmp_path / "data").iterdir())
    assert len(files) == 3
    with pa.OSFile(str(files[1])) as source:
        cross_block_ids = token_files.TokenFile(source).ids(1020, 3000)
        assert (
            cross_block_ids.tolist()
            == token_ids(TOKENIZER_FILE, text[:20_000], 2)[1020:3000]
        )

    # Simulate a partial file left behind by a failed task.
    orphan_file = tmp_path / "data" / "0000000-00000-999999.s8b"
    orphan_file.write_bytes(files[0].read_bytes()[:5000])
    assert values(token_files.read_tokens(spark, str(tmp_path)), "start") == [
        0,
        210_001,
        420_002,
    ]
    with pa.OSFile(str(orphan_file)) as source, pytest.raises(
        ValueError, match="not a complete"
    ):
        token_files.TokenFile(source)


def test_empty_input_round_trips(spark, tmp_path):
    token_files.write_tokens(
        create_df(spark, DOCS_SCHEMA, []), str(tmp_path), TOKENIZER_FILE, end_id=2
    )
    assert token_files.read_tokens(spark, str(tmp_path)).isEmpty()


def test_sample_corpus_round_trips(spark, data_dir, duck):
    expected, start = [], 0
    for doc_id, text in duck.sql(
        "SELECT doc_id, text FROM documents ORDER BY 1"
    ).fetchall():
        ids = np.array(token_ids(TOKENIZER_FILE, text, 2), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert values(queries.token_round_trip(spark, data_dir)) == expected
