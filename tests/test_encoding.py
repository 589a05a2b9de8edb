import os

import numpy as np

from pairmatch.operators import encoding


def test_each_row_gets_the_vector_of_its_own_text(spark, small_catalog):
    text = spark.read.parquet(os.path.join(small_catalog, "listing_text.parquet"))
    rows = text.select("item_id", "description")
    # Made-up rows: a repeated text and a null text, appended to the real ones.
    extra = spark.createDataFrame([(-1, "same text"), (-2, "same text"), (-3, None)],
                                  "item_id bigint, description string")
    rows = rows.unionByName(extra)
    got = encoding.encode(rows, "description", "vec", dim=32).collect()
    assert len(got) == rows.count()
    predict = encoding.hashed_token_encoder(32)()
    for r in got:
        if r["description"] is None:
            assert r["vec"] is None
        else:
            want = predict([r["description"]])[0]
            assert np.allclose(np.array(r["vec"], dtype=np.float32), want)
