"""The learnt text encoder on small made-up texts."""

import random

import numpy as np

from pairmatch.operators.word_vectors import WordVectors


def cosines(vectors, spark, *texts):
    x = vectors.encoder(spark)()(np.array(texts, dtype=object))
    return x @ x.T


def test_words_with_the_same_company_are_similar(spark, tmp_path):
    """``sofa`` and ``couch`` never share a text, but stand among the same words."""
    rng = random.Random(1)
    rooms = ["leather", "cushion", "seats", "corner", "velvet", "armrest"]
    tools = ["drill", "torque", "battery", "chuck", "cordless", "speed"]
    texts = []
    for _ in range(150):
        for word, company in (("sofa", rooms), ("couch", rooms), ("hammer", tools)):
            texts.append(" ".join(rng.sample(company, 2) + [word] + rng.sample(company, 2)))
    docs = spark.createDataFrame([(t,) for t in texts] + [(None,), ("",)], "text string")
    learnt = WordVectors.learn(docs)
    learnt.save(spark, f"{tmp_path}/vectors")
    again = WordVectors.load(spark, f"{tmp_path}/vectors")
    assert again.terms == learnt.terms and np.array_equal(again.vectors, learnt.vectors)
    c = cosines(again, spark, "sofa", "couch", "hammer", "SOFA", "unheard of", "")
    assert c[0, 1] > 0.3 > 0.15 > c[0, 2] and c[0, 3] > 0.999 and c[4, 4] == c[5, 5] == 0


def test_no_texts_give_an_encoder_that_knows_no_word(spark, tmp_path):
    learnt = WordVectors.learn(spark.createDataFrame([], "text string"))
    learnt.save(spark, f"{tmp_path}/none")
    assert not cosines(WordVectors.load(spark, f"{tmp_path}/none"), spark, "word").any()
