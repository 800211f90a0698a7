"""Find hard negatives: vectors of another label that lie nearly as close to an anchor as its positives do.

Anchors meet all vectors in blocks of bounded size, one task for each pair of blocks. There, a threshold join finds all
pairs whose inner product reaches a threshold. Its inverted index leaves out the last components of a vector once their norm
is too small to reach the threshold alone. Partial scores grow component by component, and a pair is dropped when even the
norms of what remains cannot lift it over the threshold. Anchors that lack partners try again with a lower threshold.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.storage import stage_table

BLOCK = 10_000  # vectors or anchors
TILE = 256  # anchors compared at once within a block
STEP = 8  # components added at once
LEVELS = (0.8, 0.4, 0.2, 0.0, -1.0)  # thresholds as shares of the highest possible product
SCALE = 256


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    """One row of whole numbers per vector; short vectors end in zeros."""
    width = -max(map(len, vectors), default=0) // STEP * -STEP
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = np.floor(np.asarray(vector, float) * SCALE)
    return out


def tail_norms(rows: np.ndarray) -> np.ndarray:
    """Norms of what is left of each row from every ``STEP``-th component on, and of nothing."""
    squares = (rows ** 2).reshape(len(rows), -1, STEP).sum(2)
    left = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([left, np.zeros((len(rows), 1))]))


def threshold_join(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> Iterator[tuple]:
    """All pairs of places in ``anchors`` and ``rows`` with an inner product of at least ``least``, one per anchor, and
    their products; a tile of anchors at a time."""
    anchor_tails, tails = tail_norms(anchors), tail_norms(rows)
    lowest = np.divide(least, anchor_tails[:, 0], out=np.full(len(least), -np.inf), where=anchor_tails[:, 0] > 0).min()
    steps = (tails >= lowest - 1e-6).sum(1)  # a row is indexed until its tail is too short to reach any threshold
    steps = np.minimum(steps, tails.shape[1] - 1)
    order = np.argsort(-steps, kind="stable")
    indexed = [np.searchsorted(-steps[order], -step) for step in range(tails.shape[1])]  # rows with more steps come first
    rows, ends = rows[order], steps[order]
    rest = tails[order, ends]
    for tile in range(0, len(anchors), TILE):
        part = anchors[tile:tile + TILE]
        scores = np.zeros((len(part), len(rows)))
        for step, count in enumerate(indexed[:-1]):
            columns = slice(step * STEP, (step + 1) * STEP)
            scores[:, :count] += part[:, columns] @ rows[:count, columns].T
        bound = scores + anchor_tails[tile:tile + TILE][:, ends] * rest
        a, b = np.nonzero(bound >= least[tile:tile + TILE, None] - 1e-6)
        products, short = scores[a, b], np.flatnonzero(rest[b] > 0)
        for at in range(0, len(short), 1 << 16):
            chosen = short[at:at + (1 << 16)]
            products[chosen] = np.einsum("ij,ij->i", part[a[chosen]], rows[b[chosen]])
        enough = products >= least[tile:tile + TILE][a]
        yield a[enough] + tile, order[b[enough]], products[enough]


def first_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Places of the first ``count`` entries of each group by falling score, then by id."""
    order = np.lexsort([rows, ids, -score, group])
    group = group[order]
    return order[np.arange(len(order)) - np.searchsorted(group, group) < count]


def search_blocks(anchors: pd.DataFrame, rows: pd.DataFrame, same_label: bool, count: int, low: int) -> pd.DataFrame:
    """For each anchor and window the first ``count`` rows of the block that lie in it.

    The list ``tops`` of an anchor holds the highest score of each window; a window reaches down to ``low`` percent of it,
    or has no bounds if its top is infinite. Thresholds fall until all windows are full or passed.
    """
    vectors = whole_numbers(pd.concat([anchors["embedding"], rows["embedding"]]))
    q, x = vectors[:len(anchors)], vectors[len(anchors):]
    tops = np.full((len(q), max(map(len, anchors["tops"]))), -1.0)
    for own, given in zip(tops, anchors["tops"]):
        own[:len(given)] = given
    floors = np.where(np.isinf(tops), -np.inf, np.where(tops < 0, np.inf, np.ceil(low * tops / 100)))
    highest = np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max()
    labels, ids, keys = (rows[c].to_numpy() for c in ("label", "vec_id", "row"))
    own, own_label = anchors["row"].to_numpy(), anchors["label"].to_numpy()

    todo, out = np.flatnonzero((tops >= 0).any(1)), []
    for level in LEVELS:
        if not len(todo):
            break
        least = np.maximum(highest[todo] * level - (level < 0), floors[todo].min(1))
        full = np.zeros((len(todo), tops.shape[1]), np.int64)
        found = []
        for a, b, score in threshold_join(q[todo], x, least):
            right = ((labels[b] == own_label[todo[a]]) == same_label) & (keys[b] != own[todo[a]])
            a, b, score = a[right], b[right], score[right]
            for window in range(tops.shape[1]):
                inside = np.flatnonzero((score <= tops[todo[a], window]) & (score >= floors[todo[a], window]))
                best = inside[first_of_each(a[inside], score[inside], ids[b[inside]], keys[b[inside]], count)]
                full[:, window] += np.bincount(a[best], minlength=len(todo))
                found.append((a[best], b[best], np.full(len(best), window), score[best]))
        done = ((full >= count) | (floors[todo] >= least[:, None])).all(1) | (level < 0)
        a, b, window, score = (np.concatenate(part)[done[np.concatenate([f[0] for f in found])]] for part in zip(*found))
        out.append(pd.DataFrame({"anchor": own[todo[a]], "window": window, "vec_id": ids[b], "row": keys[b],
                                 "score": score.astype(np.int64)}))
        todo = todo[~done]
    return pd.concat([pd.DataFrame({c: np.empty(0, np.int64) for c in FOUND}), *out])


FOUND = ("anchor", "window", "vec_id", "row", "score")


def search(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], same_label: bool, count: int, low: int = 100) -> DataFrame:
    """The first ``count`` rows of each anchor and window among all rows."""
    def cell(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return search_blocks(a, b, same_label, count, low) if len(a) and len(b) else \
            pd.DataFrame({c: np.empty(0, np.int64) for c in FOUND})

    a, b = (F.pmod(F.xxhash64("row"), F.lit(n)) for n in blocks)
    all_a, all_b = (F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in blocks)
    left = anchors.withColumn("a", a).withColumn("b", all_b)
    right = rows.select(*[F.col(c).alias(c) for c in rows.columns], b.alias("b"), all_a.alias("a"))  # columns of its own
    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(
        cell, "anchor long, window int, vec_id long, row long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id", "row"))
    return found.withColumn("rank", place).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80) -> DataFrame:
    """For each anchor and each of its first ``positives`` other rows of the same label, the first ``negatives`` rows of
    other labels that score from ``low`` to 100 percent of the positive.

    ``vectors`` needs ``vec_id``, ``label`` (whole numbers) and ``embedding``. Components become floor(256 * x), and a score
    is the inner product of these whole numbers, exact below 2 ** 53. Higher scores come first, then smaller ids. Rows with
    a null id or label, or a null or non-finite component, take no part; a short vector counts as ending in zeros. Repeated
    rows count as rows of their own.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = stage_table(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"), "embedding", is_anchor.alias("is_anchor")), "vectors")
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    counts = rows.count(), anchors.count()
    blocks = max(1, -counts[1] // BLOCK * -1), max(1, -counts[0] // BLOCK * -1)

    near = stage_table(search(anchors.withColumn("tops", F.array(F.lit(float("inf")))), rows, blocks, True, positives), "positives")
    tops = near.groupBy(F.col("anchor").alias("row")).agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("score").cast("double").alias("score"))))["score"].alias("tops"))
    asked = anchors.join(tops, "row")
    found = search(asked, rows, blocks, False, negatives, low)
    names = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return found.join(names, ["anchor", "window"]).join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor") \
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score"))
