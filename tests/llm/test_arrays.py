from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.llm.kernels import arrays
from tests.llm import plain

fast_settings = settings(max_examples=100, deadline=None, database=None)


@fast_settings
@given(st.lists(st.text("aAÉ \n\v\x1c\xa0")))
def test_word_splitting_respects_row_boundaries_in_sliced_array(texts):
    distinct_words, indices, offsets = arrays.lower_case_words(
        pa.array(["x", *texts], pa.binary())[1:]
    )
    words = [word.decode() for word in distinct_words.take(indices).to_pylist()]
    assert [words[a:b] for a, b in pairwise(offsets)] == list(
        map(plain.lowered_words, texts)
    )


@fast_settings
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 13))
def test_rolling_hashes_match_iff_windows_are_equal(values, width):
    hashes = arrays.rolling_hashes(np.array(values, np.uint8), width).tolist()
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


@fast_settings
@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(1, 12))
def test_rebatching_never_splits_groups(keys, batch_size, min_bytes):
    table = pa.table(
        {
            "key": pa.array(sorted(keys), pa.int64()),
            "text": pa.array([b"ab"] * len(keys), pa.binary()),
        }
    )
    batches = [
        batch["key"].to_pylist()
        for batch in arrays.rebatch_by_group(
            table.to_batches(batch_size), "key", min_bytes
        )
    ]
    assert sum(batches, []) == sorted(keys) and all(
        a[-1] != b[0] for a, b in pairwise(batches)
    )
    assert all(2 * batch.index(batch[-1]) < min_bytes for batch in batches)
