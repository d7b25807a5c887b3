import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm import arrays
from tests.llm.corpora import split_words

property_test_settings = settings(deadline=None, database=None, derandomize=True)


@property_test_settings
@given(st.lists(st.text("ab \t\n\r\0é ", max_size=40), min_size=1, max_size=6))
def test_finds_word_spans_and_hashes_them_by_content(texts):
    buffer = arrays.to_text_buffer(pa.array(["sliced away", *texts]).slice(1))
    spans = arrays.find_word_spans(buffer)
    words = [
        w.decode()
        for w in arrays.extract_byte_spans(
            buffer.data, spans.starts, spans.ends
        ).to_pylist()
    ]
    assert words == [word for text in texts for word in split_words(text)]
    assert np.diff(spans.bounds).tolist() == [len(split_words(text)) for text in texts]
    hashes = arrays.hash_spans(buffer.data, spans.starts, spans.ends).tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@property_test_settings
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 14))
def test_window_hash_and_argmin_depend_only_on_window_contents(values, window_size):
    hashes = arrays.mix64(np.array(values, np.uint64))
    windows = [
        tuple(hashes[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    window_hashes = arrays.hash_windows(hashes, window_size).tolist()
    assert (
        len(set(zip(windows, window_hashes, strict=True)))
        == len(set(windows))
        == len(set(window_hashes))
    )
    expected_argmins = [
        start + window.index(min(window)) for start, window in enumerate(windows)
    ]
    assert arrays.sliding_argmin(hashes, window_size).tolist() == expected_argmins


@property_test_settings
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_aligned_batches_never_split_a_group(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        b["key"].to_pylist()
        for b in arrays.align_batches_to_groups(table.to_batches(batch_size), "key")
    ]
    assert [key for batch in batches for key in batch] == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))
