"""Join of all pairs of texts whose word shingles have a high Jaccard similarity."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from strata.llm.text import split_words
from strata.plans.storage import stage_table

DEPTH = 3  # shared tokens on a path, and on each further part of it that splits a large bucket
TILE = 2000  # texts that are compared at once; a task gets buckets with about so many rows at a time
SAMPLE = 500  # texts of a large bucket that show whether it can be split
ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


class Codes(dict):
    """Hashes of the words seen."""

    LIMIT = 500_000  # words kept at once

    def __missing__(self, word: str) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = value = xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def mix(values: np.ndarray) -> np.ndarray:
    values = values * ODD[0]
    values ^= values >> np.uint64(32)
    values *= ODD[1]
    return values ^ values >> np.uint64(29)


def shingles(text: str | None, size: int, codes: Codes) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words; a shorter text is one shingle, an empty one has none."""
    words = np.array([codes[w] for w in split_words(text)], np.uint64)
    size = min(size, len(words))
    hashes = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for k in range(size):
        hashes = mix(hashes ^ words[k:k + len(hashes)])
    return np.unique(hashes)


def runs_for(recall: float) -> int:
    """Runs after which a pair at the threshold has shared a path with probability ``recall``.

    Such a pair extends a shared path by one token on average, so the paths die out as in a critical
    branching process.
    """
    lost = 0.0
    for _ in range(DEPTH):
        lost = math.exp(lost - 1)
    return math.ceil(math.log(1 - recall) / math.log(lost))


def chosen_paths(tokens: np.ndarray, threshold: float, runs: int, start: int = 0) -> np.ndarray:
    """The paths of sampled tokens that lead from ``start`` to this set, in all runs.

    A path grows by each token whose hash, together with the path, falls below 1 / (threshold * size). Sets
    that share most tokens make mostly the same choices.
    """
    if not len(tokens):
        return np.empty(0, np.int64)
    below = np.uint64(min(2.0 ** 64 - 2 ** 11, 2.0 ** 64 / (threshold * len(tokens))))
    paths = mix(np.arange(1, runs + 1, dtype=np.uint64) ^ np.uint64(start % 2 ** 64))
    for _ in range(DEPTH):
        drawn = np.bitwise_xor.outer(paths, tokens).ravel()
        drawn *= ODD[0]
        chosen = np.flatnonzero(drawn <= below)
        paths = mix(drawn[chosen] ^ paths[chosen // len(tokens)])
    return np.unique(paths).view(np.int64)


def shared(lists: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the lists have in common."""
    n = len(lists)
    owner = np.repeat(np.arange(n), [len(x) for x in lists])
    _, value, uses = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    column = np.cumsum(uses > 1) - 1
    often = uses[value] > 1
    owner, value = owner[often], column[value[often]]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    both = np.zeros((n, n), np.float32)
    width = 4096  # values in one product; bounds the memory
    for start in range(0, int(value[-1]) + 1 if len(value) else 0, width):
        a, b = np.searchsorted(value, [start, start + width])
        block = np.zeros((n, int(value[b - 1]) + 1 - start), np.float32)
        block[owner[a:b], value[a:b] - start] = 1
        both += block @ block.T
    return both


def compare(path: int, tokens: list, paths: list, tile: np.ndarray, across: bool,
            threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between the texts of one bucket, and the place of the first text that links lead each to.

    A link is left to the first bucket that both texts share. ``across`` asks only for links between two tiles.
    """
    n, sizes = len(tokens), np.array([len(x) for x in tokens])
    common = shared(tokens)
    linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(linked, False)
    if across:
        linked &= tile[:, None] != tile
    root = np.arange(n)
    if linked.any():
        while True:
            after = np.minimum(root, np.where(linked, root, n).min(1))
            after = after[after]
            if (after == root).all():
                break
            root = after
        linked &= shared([x[x < path] for x in paths]) == 0
    return linked, root


def compare_buckets(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of each text in each of many buckets: (text, linked_texts, linked_docs, root)."""
    rows = rows.sort_values(["path", "low", "high", "text"], ignore_index=True)
    key = rows[["path", "low", "high"]].to_numpy()
    starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(1)])
    text, copies, tile = (rows[c].to_numpy() for c in ("text", "copies", "tile"))
    tokens, paths = [*rows.tokens], [*rows.paths]
    texts, docs, roots = (np.zeros(len(rows), np.int64) for _ in range(3))
    for a, b in zip(starts, np.r_[starts[1:], len(rows)]):
        path, low, high = key[a]
        linked, root = compare(path, tokens[a:b], paths[a:b], tile[a:b], low != high, threshold)
        texts[a:b], docs[a:b], roots[a:b] = linked.sum(1), linked @ copies[a:b], text[a:b][root]
    return pd.DataFrame({"text": text, "linked_texts": texts, "linked_docs": docs, "root": roots})


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the least node that can be reached over ``edges`` (a, b), for each node that has any.

    Every round ties the neighbours of a node to the least of them, first the larger ones, then the others,
    until nothing changes; long chains shrink by a factor each time.
    """
    def star(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        return pairs.join(least, "a")

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stage_table(edges.where("a != b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "edges")
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.union(edges.selectExpr("b", "a"))
        large = star(both).where("b > a").selectExpr("b a", "least(a, least) b").distinct()
        small = star(large).selectExpr("explode(array(struct(b a, least b), struct(a, least b))) e") \
            .select("e.*").where("a != b").distinct()
        edges = stage_table(small, "edges")
    return edges.selectExpr("a node", "b root").union(edges.selectExpr("b node", "b root").distinct())


def shared_buckets(members: DataFrame) -> DataFrame:
    """(path, text, n): the buckets of ``members`` (text, path) with ``n`` > 1 texts, one of those with the same texts."""
    buckets = members.groupBy("path").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("text").cast("decimal(38,0)")).alias("who")).where("n > 1")
    buckets = stage_table(buckets.groupBy("n", "who").agg(F.min("path").alias("path")).drop("who"), "buckets")
    return stage_table(members.join(buckets, "path").select("path", "text", "n"), "members")


def split_buckets(members: DataFrame, sets: DataFrame, threshold: float, runs: int) -> DataFrame:
    """``members`` (path, text, n) with buckets of more than :data:`TILE` texts split on further shared tokens.

    In a bucket, all runs are made again, so similar texts meet as surely as before. A sample of its texts tells how many
    comparisons that leaves. A bucket that would not lose half of them stays whole: its texts are near copies, or share more
    than about a quarter of their tokens.
    """
    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(text, parent, path) for text, parents, tokens in zip(batch.text, batch.parents, batch.tokens)
                   for parent in parents for path in chosen_paths(tokens.view(np.uint64), threshold, runs, int(parent))]
            yield pd.DataFrame(out, columns=["text", "parent", "path"])

    def further(texts: DataFrame) -> DataFrame:
        return texts.groupBy("text").agg(F.collect_list("path").alias("parents")).join(sets, "text") \
            .mapInPandas(extend, "text long, parent long, path long")

    done = []
    while not (large := members.where(F.col("n") > TILE)).isEmpty():
        sample = large.where(F.pmod(F.xxhash64("text", "path"), "n") < SAMPLE)
        left = further(sample).groupBy("parent", "path").count().groupBy("parent").agg(
            F.sum(F.expr("count * (count - 1)")).alias("pairs"))
        split = stage_table(sample.groupBy("path").count().join(left, F.col("path") == F.col("parent"), "left")
                            .where("2 * coalesce(pairs, 0) < count * (count - 1)").select("path"), "split")
        done.append(members.join(split, "path", "left_anti"))
        members = shared_buckets(further(large.join(split, "path", "left_semi")).select("text", "path"))
    return reduce(DataFrame.union, done, members)


def task_groups(members: DataFrame) -> int:
    """Groups of about :data:`TILE` rows each, after the texts of large buckets are copied to all pairs of tiles."""
    rows = members.agg(F.sum(F.ceil(F.col("n") / TILE))).first()[0]
    return max(1, (rows or 0) // TILE)


def similar_texts(docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.999) -> DataFrame:
    """Class and number of links of every document; texts link at a Jaccard similarity of ``threshold``.

    Equal texts are joined first and count as one from then on. Each text follows paths of sampled tokens of its
    set of ``size``-word shingles; texts at the end of one path form a bucket. Buckets with the same texts are
    compared once, by exact similarity; large ones are split on further tokens, or compared in tiles. As many runs are made as a pair just at the threshold
    needs to meet with probability ``recall``; more similar pairs meet more surely.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): doc_id, class_id (least doc_id that links lead to),
    copy_of (least doc_id with the same text), n_links (other documents that are similar, equal ones among them) and
    n_linked_texts (different texts among those). A null text equals an empty one; both have no shingles and link only to
    their like. Ids may be missing or repeated: texts are told apart by what they say. An empty table gives no rows.
    """
    runs = runs_for(recall)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = Codes()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "same": batch.same, "paths": [
                chosen_paths(shingles(text, size, codes), threshold, runs) for text in batch.text]})

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = Codes()
        for batch in batches:
            yield pd.DataFrame({"text": batch.doc_id, "tokens": [
                shingles(text, size, codes).view(np.int64) for text in batch.text]})

    filled = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("same", F.md5("text"))  # ids are text, as pandas would round long ones
    signed = stage_table(filled.mapInPandas(sign, "doc_id string, same string, paths array<long>")
                         .withColumn("doc_id", F.col("doc_id").cast("long")), "signed")
    texts = stage_table(signed.groupBy("same").agg(
        F.min("doc_id").alias("copy_of"), F.count("*").alias("copies"), F.first("paths").alias("paths"))
        .withColumn("text", F.monotonically_increasing_id()), "texts")

    members = shared_buckets(texts.select("text", F.explode("paths").alias("path")))
    row = F.struct(F.col("doc_id").cast("long").alias("id"), "same").alias("row")  # one row of each text brings its words
    wanted = stage_table(members.select("text").distinct().join(texts, "text").select(
        F.col("text").alias("doc_id"), F.struct(F.col("copy_of").alias("id"), "same").alias("row")), "wanted")
    sets = stage_table(filled.select(row, "text").join(wanted.hint("merge"), "row").dropDuplicates(["row"])
                       .select("doc_id", "text").mapInPandas(tokens, "text long, tokens array<long>"), "sets")

    members = split_buckets(members, sets, threshold, runs)
    own = members.groupBy("text").agg(F.sort_array(F.collect_list("path")).alias("paths"))
    tiles = F.ceil(F.col("n") / TILE)
    placed = members.withColumn("tile", F.pmod(F.xxhash64("text"), tiles)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1))).select(
        "path", "text", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    rows = placed.join(own.join(sets, "text").join(texts.select("text", "copies"), "text"), "text")
    chunks = F.lit(task_groups(members))
    found = stage_table(rows.groupBy(F.pmod(F.xxhash64("path", "low", "high"), chunks)).applyInPandas(
        lambda group: compare_buckets(group, threshold), "text long, linked_texts long, linked_docs long, root long"), "links")

    links = found.groupBy("text").agg(F.sum("linked_texts").alias("linked_texts"), F.sum("linked_docs").alias("linked_docs"))
    roots = components(found.selectExpr("text a", "root b"))
    rooted = texts.drop("paths").join(links, "text", "left").join(roots, texts.text == roots.node, "left") \
        .withColumn("root", F.coalesce("root", "text"))
    classes = rooted.groupBy("root").agg(F.min("copy_of").alias("class_id"))
    known = rooted.join(classes, "root").select(
        "same", "class_id", "copy_of",
        (F.coalesce("linked_docs", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("linked_texts", F.lit(0)).alias("n_linked_texts"))
    return signed.select("doc_id", "same").join(known, "same").drop("same")
