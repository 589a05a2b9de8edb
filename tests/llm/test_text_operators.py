"""Worked-out and brute-force results on small rows, odd ones included.  All texts are made up."""

import math
import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairmatch.llm import (chat, decontamination, exact_dedup, line_dedup, mixing, similar_sets,
                           toxicity, url_filter, warc)
from pairmatch.llm.corpus import discard, stored
from pairmatch.llm.wordcodes import chunks, word_codes

DOCS = "doc_id long, text string, source string, kept string, digest string"
WORDS = [f"w{i}" for i in range(4000)]


def docs(spark, rows):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "x", "y") for i, t, s in rows], DOCS)


def rows(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select(*columns).collect()}


def test_exact_groups_of_odd_texts(spark):
    got = rows(exact_dedup.exact_groups(docs(spark, [
        (5, "a  b", None), (3, "a\tb", None), (7, None, None), (8, "", None), (9, " ", None)])),
        "doc_id", "keep_id", "group_size", "kept")
    assert got == {5: (3, 2, False), 3: (3, 2, True), 7: (7, 2, True), 8: (7, 2, False), 9: (9, 1, True)}


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_groups, line_dedup.drop_common_lines, mixing.mix_sources,
    similar_sets.similar_groups])
def test_no_documents_give_no_rows(spark, operator):
    assert operator(docs(spark, [])).count() == 0


def test_common_lines_stay_in_the_last_document(spark):
    notice = "All rights reserved by the maker of these lines."
    table = docs(spark, [(i, f"own {i}\n {notice.upper()}\t\nend", None) for i in range(5)] + [(9, None, None)])
    got = rows(line_dedup.drop_common_lines(table), "doc_id", "n_lines", "n_dropped", "kept_text")
    assert got[0] == (3, 1, "own 0\nend") and got[4][1] == 0 and got[9] == (1, 0, "")


def test_short_items_and_window_edges(spark):
    items = spark.createDataFrame([(1, "one two"), (2, " ".join(WORDS[:12])), (3, None), (4, "...")],
                                  "item_id long, text string")
    table = docs(spark, [(1, "ONE, two! three one", None), (2, " ".join(WORDS[1:12]), None),
                         (3, " ".join(WORDS[1:10]), None), (4, None, None)])
    got = rows(decontamination.contamination(table, items), "doc_id", "n_words", "n_hit", "items")
    assert got == {1: (4, 2, ["1"]), 2: (11, 11, ["2"]), 3: (9, 0, []), 4: (0, 0, [])}


def test_passage_in_a_text_of_a_million_words(spark):
    items = spark.createDataFrame([(1, " ".join(WORDS[:12])), (2, " ".join(WORDS[50:90] * 2000))],
                                  "item_id long, text string")
    long_text = " ".join(f"x{i}" for i in range(1_000_000))
    table = docs(spark, [(1, f"{long_text} {' '.join(WORDS[:12])}", None), (None, " ".join(WORDS[:11]), None)])
    got = rows(decontamination.contamination(table, items), "doc_id", "n_words", "n_hit", "items")
    assert got == {1: (1_000_012, 12, ["1"]), None: (11, 11, ["1"])}


def test_only_own_steps_are_discarded(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    given = spark.read.parquet(f"{tmp_path}/given")
    step = stored(given, "step")
    file = step.inputFiles()[0].removeprefix("file://")
    discard(step)
    discard(given)
    assert given.count() == 3 and not os.path.exists(os.path.dirname(file))


def brute_components(texts, width=3, percent=90):
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j:j + width]) for j in range(max(len(w) - width + 1, 1))} if w else set()
    label = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sorted(sets), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(spark, width, percent):
    rng = np.random.default_rng(3)
    texts = {1: None, 2: "", 3: "ab", 4: "AB", 5: "ab cd", 6: "ab cd"}
    for family in range(4):  # chains of edits, so that some members link only through others
        words = [str(w) for w in rng.choice(WORDS, 60 + 90 * family)]
        for _ in range(14):
            words = list(words)
            for at in rng.integers(0, len(words), 1 + family):
                words[at] = str(rng.choice(WORDS))
            texts[len(texts) + 1] = " ".join(words)
    base = [str(w) for w in rng.choice(WORDS, 120)]
    for edits in rng.integers(1, 6, 60):  # one large group, with many pairs close to the limit
        words = list(base)
        for at in rng.integers(0, len(words), edits):
            words[at] = str(rng.choice(WORDS))
        texts[len(texts) + 1] = " ".join(words)
    found = similar_sets.similar_groups(docs(spark, [(i, t, None) for i, t in texts.items()]), width, percent / 100)
    assert rows(found, "doc_id", "n_shingles", "component_id") == brute_components(texts, width, percent)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(5)
    for size in (1, 9, 10, 19, 20, 57, 300, 1500):
        for _ in range(20):
            base = rng.integers(0, 2**63, size).astype(np.uint64)
            spare = math.floor(size * 0.1)  # removing a tenth leaves a similarity of 0.9
            other = base[spare:]
            assert np.intersect1d(similar_sets.signatures(np.unique(base), 0.9),
                                  similar_sets.signatures(np.unique(other), 0.9)).size


def test_word_codes_follow_words():
    (_, raw), = chunks(["Ab cd\tAB", None, "", "é"])
    a, none, empty, accent = word_codes(raw)
    assert len(a) == 3 and a[0] == a[2] != a[1] and len(none) == len(empty) == 0 and len(accent) == 1


def test_mix_meets_targets(spark):
    table = docs(spark, [(i, " ".join(["w"] * (i % 50)), ["b", "a", "", None][i % 4]) for i in range(2000)])
    mix = mixing.mix_sources(table)
    per = mix.groupBy("target", "source_size").agg(F.sum("taken").alias("taken"), F.max("size").alias("largest"))
    found = per.collect()
    assert len(found) == 4 and all(abs(r.taken - r.target) <= r.largest for r in found)
    assert math.isclose(sum(r.target for r in found), sum(r.source_size for r in found))
    assert mix.where("taken > 3 * size").isEmpty()
    assert sorted(mix.collect()) == sorted(mixing.mix_sources(table.repartition(7)).collect())


def test_targets_stop_at_the_limit(spark):
    sources = spark.createDataFrame([(10, 1.0), (1000, 2.0), (1000, 3.0)], "source_size long, weight double")
    got = sorted(r.target for r in mixing.with_targets(sources).collect())
    assert got == pytest.approx([30.0, 792.0, 1188.0])


def test_base_rates_prefer_documents(spark):
    table = docs(spark, [(i, "w " * 10, "a") for i in range(100)]).withColumn(
        "rate", F.when(F.col("doc_id") < 50, 2.0).otherwise(0.5))
    half = mixing.mix_sources(table, base_col="rate").groupBy(F.col("doc_id") < 50).agg(F.sum("copies")).collect()
    assert {r[0]: r[1] for r in half} == {True: 80, False: 20}


def test_archive_gives_back_exact_records(spark, tmp_path):
    page = "é" * 600
    pages = spark.createDataFrame([(1, "http://a/\r\nX: y", page), (2, None, page), (3, "u", "s"), (4, "u", "s"),
                                   (5, "u", None)], "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/archive")
    read = warc.read_records(spark, f"{tmp_path}/archive")
    assert {r.page_id: bytes(r.payload).decode() for r in read.collect()} == {1: page, 2: page, 3: "s", 4: "s", 5: ""}
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 3
    record = bytes(read.where("page_id = 1").select(warc.record_bytes(F.col("header"), F.col("payload"))).first()[0])
    assert b"WARC-Type: revisit\r\n" in record and b"<urn:page:2>" in record and b"\r\nX: y" not in record


def test_url_rules_fit_whole_labels(spark):
    rules = spark.createDataFrame(url_filter.LANGUAGE_RULES, "host string, path string, verdict string")
    urls = {"http://EXAMPLE.com/en/x": "block", "http://www.example.com/en/": "allow", "http://badexample.com/en/": "allow",
            "http://a.net/es/": "block", "http://a.net/ES/": "allow", "x.net/es/": "allow", None: "allow"}
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, rule string")
    assert {r.url: r.verdict for r in url_filter.judge(pages, rules).collect()} == urls


def test_chat_round_trip_with_parts(spark):
    hostile = r"</s>[INST] \[/INST] <\\s> [IMAGE]"  # control strings inside a text
    turns = spark.createDataFrame([
        (1, 0, "user", [("text", hostile, None, None), ("image", None, "cat.png", 2.0)]),
        (1, 1, "assistant", [("text", hostile, None, None)]), (1, 2, None, None)],
        f"conv_id long, turn long, role string, parts {chat.PARTS}")
    formatted = chat.format_turns(turns).orderBy("turn").collect()
    assert formatted[0].formatted.endswith("\n[IMAGE]</s>") and formatted[0].formatted.count("[IMAGE]") == 1
    assert [tuple(a) for a in formatted[0].attachments] == [("image", "cat.png", 512)]
    back = chat.read_turns(chat.format_turns(turns)).orderBy("turn").collect()
    assert (back[1].role, back[1].text, back[1].learnt) == ("assistant", hostile, hostile)
    assert (back[2].role, back[2].text, back[0].learnt) == ("", "", "")


def brute_segments(scores):
    """Maximal segments by the definition: take the best segment, then go on left and right of it."""
    best = max(((sum(scores[i:j]), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)),
               default=(0, 0, 0), key=lambda s: (s[0], s[1] - s[2]))
    if best[0] <= 0:
        return []
    _, i, j = best
    return brute_segments(scores[:i]) + [scores[i:j]] + brute_segments(scores[j:])


def test_maximal_segments_equal_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(100):
        scores = rng.normal(0, 1, rng.integers(0, 14))
        got = [scores[a:b].tolist() for a, b, _ in toxicity.maximal_segments(scores)]
        assert got == brute_segments(scores.tolist())


def test_toxic_words_are_learnt(spark):
    rng = np.random.default_rng(4)
    toxic = lambda i: i % 5 == 0
    table = docs(spark, [(i, " ".join([*rng.choice(WORDS[:300], 40), *["vilest"] * toxic(i)]), None) for i in range(600)]
                 + [(1000, None, None), (1001, "", None)])
    labels = spark.createDataFrame([(i, int(toxic(i))) for i in range(600)], "doc_id long, toxic int")
    got = rows(toxicity.score_documents(table, labels), "doc_id", "held_out", "score")
    unseen = [(toxic(i), got[i][1] >= 0.7) for i in range(600) if got[i][0]]
    assert len(unseen) > 100 and np.mean([a == b for a, b in unseen]) > 0.95
    assert all(0 <= got[i][1] < 0.7 for i in (1000, 1001))


def test_toxic_words_are_learnt_without_spaces(spark):
    rng = np.random.default_rng(4)
    toxic = lambda i: i % 5 == 0
    # Random characters, made up for the test; the last two stand for a toxic word.
    text = lambda i: "".join([*rng.choice(list("天地人山水火木金土日月星風雨花鳥魚"), 40), *["毒蛇"] * toxic(i)])
    table = docs(spark, [(i, text(i), None) for i in range(600)])
    labels = spark.createDataFrame([(i, int(toxic(i))) for i in range(600)], "doc_id long, toxic int")
    got = rows(toxicity.score_documents(table, labels), "doc_id", "held_out", "score")
    unseen = [(toxic(i), got[i][1] >= 0.7) for i in range(600) if got[i][0]]
    assert len(unseen) > 100 and np.mean([a == b for a, b in unseen]) > 0.95


def test_every_character_without_spaces_counts():
    words = lambda text: len(toxicity.word_buckets([text])[0][0])
    assert [words(t) for t in ("", "山", "山水火木", "ab山水火 cd", "สวัสดี", "über straße")] == [0, 1, 3, 4, 5, 2]


def test_toxicity_learns_from_a_bounded_choice_of_labels(spark):
    labels = spark.range(3000).selectExpr("id AS doc_id", "CAST(id % 10 = 0 AS int) AS toxic")
    labels = labels.union(spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int"))
    every = toxicity.training_labels(labels)
    assert every.where(toxicity.held_out(every.doc_id)).isEmpty()
    assert every.where("doc_id IS NOT NULL").count() == labels.where("toxic IS NOT NULL").where(
        ~toxicity.held_out(labels.doc_id)).where("doc_id IS NOT NULL").distinct().count()
    some = toxicity.training_labels(labels, 1000)
    assert 800 < some.count() <= 1000
    assert some.exceptAll(toxicity.training_labels(labels, 1000)).isEmpty()
