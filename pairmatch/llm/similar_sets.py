"""Exact Jaccard join of word-shingle sets with PartEnum signatures.

Two sets of similar size that overlap enough differ in few elements.  Sets are put into
bands of sizes; each band has a largest number ``k`` of differing elements.  The feature
domain is cut into more partitions than ``k`` differences can spoil, each partition into
parts, and every subset of the parts that may survive gives one signature.  Two sets that
are similar enough thus share a signature for certain.

Sets that share one are compared, but never all with all.  A few words of bits travel with
each set and show in how many elements two sets differ at least; only pairs that pass this are
compared exactly.  Each group's members are first compared with the one that shares the most
signatures.  Where that leaves a group in several components, the members outside its largest
one are tried on all others, nearest first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmatch.llm.corpus import SPACES, read, stored
from pairmatch.llm.wordcodes import chunks, mix, shingle_codes, word_codes
from pairmatch.operators.components import connected

SHINGLE_WORDS = 3
SIMILARITY = 0.9
#: Differences a partition may have, and its parts; each way to leave out one part is a signature.
SPOILT, PARTS = 1, 3
#: Partitions beyond those that can be spoilt, as a share of them.
SPARE = 0.25
#: Sets are compared with a group's hub if they meet it this part of the times they must.
FAIR_PART = 4
#: 64-bit words of a set's parity.
PARITY_WORDS = 8
ROWS_PER_BATCH = 2000


def band_differences(band: int, similarity: float) -> int:
    """Most elements by which two similar sets of a band can differ."""
    largest = math.floor(similarity ** -(band + 1) + 1e-6)
    return math.floor(2 * largest * (1 - similarity) / (1 + similarity) + 1e-9)


def size_bands(size: int, similarity: float) -> list[int]:
    """The band of a size, and the next one if a similar set may lie there."""
    width = 1 / similarity
    band = math.floor(math.log(size) / math.log(width) + 1e-9)
    return [band, band + 1] if size / similarity >= width ** (band + 1) - 1e-6 else [band]


def counted_signatures(codes: np.ndarray, similarity: float) -> tuple[np.ndarray, int]:
    """The PartEnum signatures of one set of distinct 64-bit codes.

    Also returns how many of them any similar set has at least.
    """
    found, common = [], []
    for band in size_bands(len(codes), similarity) if len(codes) else ():
        spoilt = band_differences(band, similarity) // (SPOILT + 1)
        n = spoilt + 2 + math.ceil(SPARE * spoilt)
        spread = mix(codes ^ np.uint64(band + 1))
        part = (spread % np.uint64(n * PARTS)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(spread + np.uint64(1))[order])))
        edge = np.searchsorted(part[order], np.arange(n * PARTS + 1))
        parts = (sums[edge[1:]] - sums[edge[:-1]]).reshape(n, PARTS)
        rest = (parts.sum(axis=1, keepdims=True) - parts).ravel()  # all parts of a partition but one
        place = np.arange(n * PARTS, dtype=np.uint64) + (np.uint64(band + 1) << np.uint64(40))
        # Signatures of parts without any element say nothing, and unrelated sets share them.  Of two
        # similar sets, ``n - spoilt`` partitions survive.  If that is more than either has with
        # such signatures, the two share another one, so only sets with too many keep them.
        held = np.diff(edge).reshape(n, PARTS)
        filled = held.sum(axis=1, keepdims=True) > held
        common.append(n - spoilt - int((~filled).any(axis=1).sum()))
        found.append(mix(mix(rest) + mix(place))[filled.ravel() | (common[-1] <= 0)])
    return (np.concatenate(found), max(min(common), 1)) if found else (np.zeros(0, np.uint64), 1)


def signatures(codes: np.ndarray, similarity: float) -> np.ndarray:
    """The PartEnum signatures alone."""
    return counted_signatures(codes, similarity)[0]


def parity(codes: np.ndarray) -> np.ndarray:
    """``PARITY_WORDS`` words of bits; each tells if an odd number of codes falls on it.

    A code that only one of two sets holds turns one bit, so two sets differ in at least as
    many codes as their parities differ in bits.
    """
    bits = np.bincount((mix(codes + np.uint64(1)) % np.uint64(64 * PARITY_WORDS)).astype(np.int64),
                       minlength=64 * PARITY_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _per_text(batches: Iterator[pd.DataFrame], width: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """(nodes, sets of codes) of different texts, some thousand at a time."""
    for batch in batches:
        batch = batch.drop_duplicates("node")
        for at in range(0, len(batch), ROWS_PER_BATCH):
            piece = batch.iloc[at:at + ROWS_PER_BATCH]
            yield piece.node.to_numpy(), [np.unique(shingle_codes(w, width))
                                          for _, raw in chunks(piece.text.tolist()) for w in word_codes(raw)]


def _shared_signatures(texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """``grp``, ``node``: the signatures that several texts have, and which texts have them.

    Most signatures stand in one text only.  They travel packed, many in one row, and are
    left out as soon as a task has seen all that could equal them.
    """
    buckets = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches):
        for nodes, sets in _per_text(batches, width):
            found = [signatures(c, similarity) for c in sets]
            codes = np.concatenate(found)
            owner = np.repeat(nodes, [len(f) for f in found])
            bucket = (codes % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            edge = np.searchsorted(bucket[order], np.arange(buckets + 1))
            used = np.flatnonzero(np.diff(edge))
            # Six bytes of a signature, beside its bucket, tell it from any other well enough:
            # texts that meet by chance are compared in vain, none is missed.
            rest = (codes // np.uint64(buckets))[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
            owner = owner[order]
            yield pd.DataFrame({"bucket": used,
                                "codes": [rest[edge[i]:edge[i + 1]].tobytes() for i in used],
                                "nodes": [owner[edge[i]:edge[i + 1]].tobytes() for i in used]})

    def unpack(batches):
        """Holds each signature once, with its first text until a second one comes."""
        seen = np.zeros(0, dtype=np.uint64)
        first = np.zeros(0, dtype=np.int64)
        alone = np.zeros(0, dtype=bool)
        for batch in batches:
            raw = np.frombuffer(b"".join(batch.codes), dtype=np.uint8).reshape(-1, 6)
            codes = np.zeros((len(raw), 8), dtype=np.uint8)
            codes[:, :6] = raw
            bucket = np.repeat(batch.bucket.to_numpy(), [len(c) // 6 for c in batch.codes]).astype(np.uint64)
            codes = mix(codes.view("<u8").ravel() + (bucket << np.uint64(48)))
            nodes = np.frombuffer(b"".join(batch.nodes), dtype=np.int64)
            order = np.lexsort((nodes, codes))
            codes, nodes = codes[order], nodes[order]
            keys, at, often = np.unique(codes, return_index=True, return_counts=True)
            old = np.searchsorted(seen, keys)
            known = old < len(seen)
            known[known] = seen[old[known]] == keys[known]
            shared = known | (often > 1)
            out = np.repeat(shared, often)
            woken = old[known][alone[old[known]]]
            yield pd.DataFrame({"grp": np.concatenate((codes[out], seen[woken])).view(np.int64),
                                "node": np.concatenate((nodes[out], first[woken]))})
            alone[woken] = False
            merged = np.concatenate((seen, keys[~known]))
            order = np.argsort(merged, kind="stable")
            seen = merged[order]
            first = np.concatenate((first, nodes[at[~known]]))[order]
            alone = np.concatenate((alone, often[~known] == 1))[order]

    packed = texts.mapInPandas(pack, "bucket long, codes binary, nodes binary")
    return packed.repartition("bucket").mapInPandas(unpack, "grp long, node long").distinct()


def _sets(texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """``node``, ``n``, ``codes``, ``parity``, ``common``: the whole set of each text."""
    def run(batches):
        for nodes, sets in _per_text(batches, width):
            yield pd.DataFrame({"node": nodes, "n": [len(c) for c in sets], "codes": [c.view(np.int64) for c in sets],
                                "parity": [parity(c) for c in sets],
                                "common": [counted_signatures(c, similarity)[1] for c in sets]})

    return texts.mapInPandas(run, "node long, n long, codes array<long>, parity array<long>, common long")


def _sizes(texts: DataFrame, width: int) -> DataFrame:
    def run(batches):
        for nodes, sets in _per_text(batches, width):
            yield pd.DataFrame({"node": nodes, "n": [len(c) for c in sets]})

    return texts.mapInPandas(run, "node long, n long").distinct()


def _differences() -> Column:
    """The least number of codes in which two sets differ, from their parities."""
    return sum((F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_WORDS)),
               F.lit(0))


def _may_link(similarity: float) -> Column:
    """Whether sets of sizes ``n_a`` and ``n_b`` with these parities can be similar enough."""
    percent = round(similarity * 100)
    return ((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            & (_differences() * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)))


def _side(table: DataFrame, c: str, *columns: str) -> DataFrame:
    return table.select(F.col("node").alias(c), *[F.col(x).alias(f"{x}_{c}") for x in columns])


def _linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough, by exact comparison."""
    common = F.size(F.array_intersect("codes_a", "codes_b"))
    union = F.size("codes_a") + F.size("codes_b") - common
    # In whole hundredths, so that no rounding decides.
    return (pairs.select("a", "b").join(_side(sets, "b", "codes"), "b").join(_side(sets, "a", "codes"), "a")
            .where(common * 100 >= union * round(similarity * 100)).select("a", "b"))


def _distinct_groups(groups: DataFrame) -> DataFrame:
    """The groups of two and more, once for all ``times`` that a group has the same members."""
    members = groups.groupBy("grp").agg(
        F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("sum"))
    kept = members.where("size > 1").groupBy("size", "sum").agg(F.min("grp").alias("grp"), F.count(F.lit(1)).alias("times"))
    return groups.join(kept.select("grp", "times"), "grp")


def similar_groups(docs: DataFrame, width: int = SHINGLE_WORDS, similarity: float = SIMILARITY,
                   id_col: str = "doc_id", text_col: str = "text", sizes: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``.

    A document's set holds its distinct runs of ``width`` words, or its whole sequence if it
    has fewer.  Documents link when the Jaccard similarity of their sets is at least
    ``similarity`` (in whole hundredths).  ``component_id`` is the smallest id reachable by
    links.  Null texts and texts without words have an empty set and link with nothing.  Rows
    with a null id keep a null component.  Rows that repeat an id are one document.  Without
    ``sizes``, ``n_shingles`` is left out, which saves a pass over the texts.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Equal texts are one node, named by a hash; another one is taken if two texts share a name.
    has_words = F.col("text").rlike(f"[^{SPACES}]").alias("has_words")
    digests = stored(docs.select("doc_id", F.md5("text").alias("digest"), has_words), "digests")
    salt = 0
    while not digests.groupBy(F.xxhash64("digest", F.lit(salt))).agg(
            F.min("digest").alias("lo"), F.max("digest").alias("hi")).where("lo <> hi").isEmpty():
        salt += 1
    texts = docs.select(F.xxhash64(F.md5("text"), F.lit(salt)).alias("node"), "text")
    copies = digests.select("doc_id", "has_words", F.xxhash64("digest", F.lit(salt)).alias("node"))

    groups = stored(_distinct_groups(stored(_shared_signatures(texts, width, similarity), "signatures")), "groups")
    nodes = groups.select("node").distinct()
    sets = stored(_sets(texts.join(nodes, "node", "left_semi"), width, similarity).dropDuplicates(["node"]), "shingle_sets")
    brief = stored(sets.select("node", "n", "parity", "common"), "parities")

    # First, each group's members are compared with the one that shares most signatures, if they
    # meet it in a fair part of the groups in which similar sets would.
    degree = groups.groupBy("node").agg(F.sum("times").alias("degree"))
    hubs = groups.join(degree, "node").groupBy("grp").agg(F.max(F.struct("degree", "node")).alias("top"))
    spokes = (groups.join(hubs.select("grp", F.col("top.node").alias("a")), "grp").where("a <> node")
              .groupBy("a", F.col("node").alias("b")).agg(F.sum("times").alias("times")))
    enough = F.greatest("common_a", "common_b")
    brief_of = lambda c: _side(brief, c, "n", "parity", "common")
    likely = (spokes.join(brief_of("a"), "a").join(brief_of("b"), "b")
              .where(_may_link(similarity) & (F.col("times") * FAIR_PART >= enough)))
    links = stored(_linked(likely, sets, similarity), "links")
    component = _components(links, nodes)

    # Then, in groups that still fall apart, those outside the largest part with all others.  All groups
    # that two unconnected sets share are among these, so their number can be held to what it must be.
    placed = groups.join(component, "node")
    parts = placed.groupBy("grp", "component").agg(F.count(F.lit(1)).alias("size")).groupBy("grp").agg(
        F.max(F.struct("size", "component")).alias("main"), F.count(F.lit(1)).alias("parts"))
    rows = (placed.join(parts.where("parts > 1").select("grp", "main"), "grp").join(brief, "node")
            .withColumn("outside", F.col("component") != F.col("main.component")))
    columns = ("component", "outside", "n", "parity", "common")
    side = lambda c: rows.select("grp", "times", *[F.col(x).alias(f"{x}_{c}") for x in ("node", *columns)])
    left, right = side("a").where("outside_a"), side("b").drop("times")
    met = left.join(right, (left["grp"] == right["grp"]) & (F.col("component_a") != F.col("component_b"))
                    & (~F.col("outside_b") | (F.col("node_a") < F.col("node_b"))) & _may_link(similarity))
    likely = stored(met.groupBy(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).agg(
        F.sum("times").alias("times"), F.max(enough).alias("enough"), F.min(_differences()).alias("differ"))
        .where("times >= enough").select("a", "b", "differ"), "likely_pairs")
    # The nearest partners settle most of them.
    nearest = likely.groupBy("a").agg(F.min(F.struct("differ", "b")).alias("near")).select("a", "near.b")
    links = stored(links.union(_linked(nearest, sets, similarity)), "links")
    component = _components(links, nodes)
    apart = (likely.join(nearest, ["a", "b"], "left_anti")
             .join(_side(component, "a", "component"), "a").join(_side(component, "b", "component"), "b")
             .where("component_a <> component_b"))
    late = stored(_linked(apart, sets, similarity), "late_links")
    if not late.isEmpty():
        component = _components(links.union(late), nodes)

    placed = copies.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    result = placed.join(smallest, "component").select("doc_id", "node", F.when(
        F.col("has_words"), F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).otherwise(F.col("doc_id")).alias("component_id"))
    if sizes:
        result = result.join(_sizes(texts, width), "node").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return result.drop("node")


def _components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all nodes, those without links included."""
    return stored(connected(links.union(nodes.select("node", "node"))), "components")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies in ``documents``: the component each belongs to."""
    return similar_groups(read(spark, tables_dir, "documents"))
