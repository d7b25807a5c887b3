import os
import zlib
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartcast.llm import queries
from cartcast.llm.packing import (
    Packing,
    assemble_sequences,
    hilbert_keys,
    pack_documents,
)
from cartcast.llm.tokens import BatchTokenizer, default_tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"   \n\t\r\0\x1c\x85\xa0 　 é日😀1.<",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def batch_tokenizer(request):
    return BatchTokenizer(
        Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_batch_encoding_matches_per_text_encoding(batch_tokenizer, texts):
    batch_ids = batch_tokenizer.encode(pa.array(texts))
    encodings = [
        batch_tokenizer.tokenizer.encode(text, add_special_tokens=False)
        for text in texts
    ]
    assert [ids.tolist() for ids in batch_ids] == [
        encoding.ids for encoding in encodings
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_sequences_preserve_tokens_of_edge_case_rows(spark, ids_of):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (20, generate_text(30_000, 1), None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "x")]), "ids row position"
    )
    config = Packing(sequence_length=64)
    sequences = sorted(
        assemble_sequences(pack_documents(docs, config), config).collect()
    )
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {64}
    token_stream = np.frombuffer(
        b"".join(sequence.ids for sequence in sequences), "<u4"
    )
    token_doc_ids = [
        p.doc_id for s in sequences for p in s.documents for _ in range(p.length)
    ]
    assert (
        len(token_stream) == 64 * len(sequences)
        and not token_stream[len(token_doc_ids) :].any()
    )
    for (doc_id, text), count in Counter(row[:2] for row in rows).items():
        assert (
            token_stream[np.flatnonzero(np.equal(token_doc_ids, doc_id))].tolist()
            == ids_of(text) * count
        )
    assert pack_documents(documents(spark, [])).collect() == []


def test_similar_documents_are_packed_together(spark):
    alphabets = ["abcde", "klmno", "vwxyz", "01234"]
    docs = documents(
        spark, [(n, generate_text(200, n, alphabets[n % 4])) for n in range(200)]
    )
    pieces = (
        pack_documents(docs)
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert sum(a.doc_id % 4 != b.doc_id % 4 for a, b in pairwise(pieces)) < 20


def test_query_packs_all_tokens_contiguously_in_hilbert_order(spark, small_dir, ids_of):
    expected = {doc_id: ids_of(text) for doc_id, text in load_texts(small_dir).items()}
    pieces = (
        queries.packed_pieces(spark, small_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    position, packed_token_counts = 0, Counter()
    for piece in pieces:
        ids = expected[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert 0 < piece.length <= 2048 - piece.offset
        assert (piece.start, piece.doc_tokens) == (
            packed_token_counts[piece.doc_id],
            len(ids),
        )
        piece_ids = np.array(ids[piece.start : piece.start + piece.length], "<u4")
        assert piece.ids_crc32 == zlib.crc32(piece_ids.tobytes())
        position += piece.length
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    sort_keys = [(piece.curve_key, piece.doc_id) for piece in pieces]
    assert sort_keys == sorted(sort_keys)
