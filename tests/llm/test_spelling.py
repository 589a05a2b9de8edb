"""Spelling variants against a brute-force search.  All texts are made up."""

import random
from collections import Counter

from pairmatch.llm.spelling import spelling_variants


def brute_force(texts):
    uses = Counter(w for t in texts for w in (t or "").lower().split())
    uses = {w: n for w, n in uses.items() if len(w) >= 7 and n >= 2}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(b) - len(a) > 1 or a == b:
            return False
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a[i + (len(a) == len(b)):] == b[i + 1:]

    around = {w: [x for x in uses if near(w, x)] for w in uses}
    form = {}
    for w, others in around.items():
        best = min(others, key=lambda x: (-uses[x], x), default=None)
        form[w] = best if best and uses[best] >= 10 * uses[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), uses[w], len(around[w]), uses.get(form[w])) for w in uses}


def found(spark, texts):
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, id int, word string")
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}


def test_equal_to_brute_force(spark):
    rng = random.Random(5)
    words = ["aaaaaaa", "abababab", "straßen", "émigrés"] + ["".join(rng.choices("abcé", k=rng.randint(7, 9))) for _ in range(12)]
    uses = [w for w in words for _ in range(rng.choice([3, 40, 500]))]
    for word in words:  # some edits lead to the same word, some to each other
        for _ in range(25):
            at, kind, letter = rng.randrange(len(word)), rng.randrange(3), rng.choice("abcé")
            uses += [word[:at] + (letter if kind else "") + word[at + (kind < 2):]] * rng.choice([1, 2, 4])
    texts = [" ".join(uses[i::7]) for i in range(7)] + [None, "", "short", "9 - 9"]
    assert found(spark, texts) == brute_force(texts)


def test_only_ascii_letters_change_case_and_other_signs_part_words(spark):
    got = found(spark, ["Étrangère étrangère_ÉTRANGèRE", "Étrangère étrangère"])
    assert {w: r[2] for w, r in got.items()} == {"Étrangère": 3, "étrangère": 2}
    assert got["Étrangère"][3] == 1 and got["Étrangère"][0] is None


def test_a_word_of_a_hundred_thousand_letters(spark):
    word = "ab" * 50_000
    got = found(spark, [f"{word} {word}", f"{word}a {word}a"])
    assert {r[3] for r in got.values()} == {1} and len(got) == 2


def test_no_texts_give_no_words(spark):
    assert found(spark, []) == {}
    assert found(spark, [None]) == {}
