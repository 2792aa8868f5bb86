"""Suffix arrays against sorting, on random and repetitive bytes."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldstats.llm.suffix_arrays import common_prefixes, suffix_array


# Long passages that occur several times, with different bytes after them.
repeats = st.tuples(st.binary(min_size=60, max_size=90), st.lists(st.binary(max_size=3), min_size=2, max_size=6)).map(lambda r: r[0].join(r[1]))


@settings(max_examples=200, deadline=None)
@given(st.one_of(st.binary(min_size=1, max_size=200), st.text("ab", min_size=1, max_size=300).map(str.encode), repeats), st.sampled_from([8, 20, 50]))
def test_order_and_common_prefixes(text, limit):
    places = suffix_array(np.frombuffer(text, np.uint8))
    padded = text + bytes(1_200)
    assert sorted(places) == list(range(len(text)))
    begins = [padded[p : p + 600] for p in places]
    assert begins == sorted(begins)
    shared = common_prefixes(np.frombuffer(text, np.uint8), places, limit)
    assert list(shared) == [0, *(min(limit, len(os.path.commonprefix(pair))) for pair in zip(begins, begins[1:]))]
