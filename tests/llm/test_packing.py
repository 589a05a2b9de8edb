"""Small rows gathered by a key, on made-up numbers and texts."""

import numpy as np
import pandas as pd

from pairmatch.llm import packing

FIELDS = {"key": "i8", "value": "i4", "flag": "u1"}


def test_equal_keys_come_together_whole(spark):
    def places(batches):
        for batch in batches:
            n = batch.id.to_numpy()
            yield {"key": n % 700 - 350, "value": n, "flag": n % 200}

    def tell(batches):
        for part in packing.unpacked(batches, FIELDS):
            keys, at = np.unique(part["key"], return_inverse=True)
            assert (part["flag"] == part["value"] % 200).all()
            yield pd.DataFrame({"key": keys, "total": np.bincount(at, part["value"]).astype(int)})

    got = packing.gathered(spark.range(0, 7000, 1, 5), places, "key", FIELDS).mapInPandas(tell, "key long, total long")
    assert sorted(map(tuple, got.collect())) == [(k - 350, sum(range(k, 7000, 700))) for k in range(700)]
