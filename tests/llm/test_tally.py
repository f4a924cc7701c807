import numpy as np
import pytest

from playtally.llm.tally import _distinct


@pytest.mark.parametrize("width", [1, 2, 3, 4])
@pytest.mark.parametrize(
    ("count", "values"),
    [(0, 1), (1, 1), (50, 1), (2_000, 3), (2_000, 40), (2_000, 5_000)],
)
def test_indexes_fingerprints_in_first_seen_order_despite_shared_prefixes(
    width, count, values
):
    rng = np.random.default_rng(count + values)
    value_pool = np.append(2**32 - 1, rng.integers(2**32, size=values - 1)).astype(
        "<u4"
    )
    keys = rng.choice(value_pool, (count, width))
    index_by_key = {}
    expected = [
        index_by_key.setdefault(tuple(row), len(index_by_key)) for row in keys.tolist()
    ]

    distinct, inverse_indices = _distinct(keys)
    assert list(map(tuple, distinct.tolist())) == list(index_by_key)
    assert inverse_indices.tolist() == expected
