from __future__ import annotations

import random
from collections import Counter

import numpy as np

from tablewright.llm import bundles
from tests.llm.support import make_df
from tests.support import collect_multiset


def test_bundles_respect_size_limit_and_partition_all_entries_by_key(
    spark, monkeypatch
):
    limits = {
        "BLOCK_BYTES": 5000,
        "PACKED_AT_ONCE": 3000,
        "BUNDLE_BYTES": 100,
        "LEAST_BLOCKS_PER_TASK": 1,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(bundles, name, limit)
    rng = random.Random(1)
    vocabulary = [-(2**31), 2**31 - 1, *rng.sample(range(-(2**30), 2**30), 998)]
    item_keys = [rng.sample(vocabulary, count) for count in [0, 1000, *range(60), 0]]
    bitmaps = [rng.randbytes(rng.choice([8, 16, 64])) for _ in item_keys]
    rows = [
        (n << 33, n, bitmaps[n], np.array(keys, "<i4").tobytes())
        for n, keys in enumerate(item_keys)
    ]
    bundles_df = bundles.bundle_entries(
        make_df(spark, rows, "item bigint, size int, bitmap binary, keys binary")
    )
    [batch] = bundles_df.toArrow().combine_chunks().to_batches()

    expected = [
        (n << 33, n, pos, key, bitmaps[n])
        for n, keys in enumerate(item_keys)
        for pos, key in enumerate(keys)
    ]
    assert collect_multiset(bundles.unbundle_entries(batch)) == Counter(expected)
    unbundled = [
        (block, bundles.unbundle_entries(batch[n : n + 1]))
        for n, block in enumerate(batch["block"].to_pylist())
    ]
    assert max(len(entries) for _, entries in unbundled) in (3, 4)
    assert (
        len(
            {
                (block, key)
                for block, entries in unbundled
                for key in entries["key"].to_pylist()
            }
        )
        == 1000
    )
    assert len({block for block, _ in unbundled}) > 16
