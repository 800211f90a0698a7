"""Delete passages that an earlier document already holds, by joining runs of neighbouring lines."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import WORD, free_name
from strata.plans.storage import stage_table

BASES = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)  # odd, so that they have an inverse


def shortest_runs(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the shortest runs of lines with ``min_words`` words from each line on, and up to each line.

    Together those inside a longer run cover all of its lines.
    """
    total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.searchsorted(total, total[1:] - min_words, "right") - 1
    from_each, to_each = np.flatnonzero(ends < len(total)), np.flatnonzero(starts >= 0)
    runs = np.unique(np.concatenate([
        np.stack([from_each, ends[from_each]], 1), np.stack([starts[to_each], to_each + 1], 1)]), axis=0)
    return runs[:, 0], runs[:, 1]


def hash_runs(lines: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hashes of runs of line hashes, each from two prefix sums, so that long runs cost no more than short ones."""
    def powers(x: int) -> np.ndarray:
        return np.cumprod(np.r_[np.uint64(1), np.full(len(lines), x, np.uint64)], dtype=np.uint64)

    total = np.r_[np.uint64(0), np.cumsum(lines * powers(base)[:-1], dtype=np.uint64)]
    hashes = (total[ends] - total[starts]) * powers(pow(base, -1, 2 ** 64))[starts]
    return hashes ^ hashes >> np.uint64(32)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from each document the runs of lines that an earlier document holds.

    A passage is a run of neighbouring lines with ``min_words`` words or more. From each line on and up to each line, the
    shortest such run is hashed, and each hash names the earliest document (by ``doc_id``) with that run. All runs that an
    earlier document holds are deleted, wherever and however often they stand in either text; the earliest document of a
    passage always keeps it. Runs are joined by hash, so a passage shared by many documents makes no pairs of them.

    Returns the columns of ``docs`` (``doc_id`` and ``text`` are needed) with ``removed_lines`` (places from 0) and
    ``clean_text``; input columns of these names are replaced. Rows with equal id and text count as one document and get
    the same result. Null and empty texts stay as they are.
    """
    def find_runs(lines: pd.Series, words: pd.Series) -> pd.DataFrame:
        out = []
        for hashes, counts in zip(lines, words):
            starts, ends = shortest_runs(np.asarray(counts), min_words)
            values = np.asarray(hashes, np.int64).view(np.uint64)
            run, check = (hash_runs(values, starts, ends, base).view(np.int64) for base in BASES)
            out.append((run, check.astype(np.int32), starts.astype(np.int32), ends.astype(np.int32)))
        return pd.DataFrame(out, columns=["run", "check", "start", "end"])

    def covered(starts: pd.Series, ends: pd.Series) -> pd.Series:
        """Places in any of the runs."""
        out = []
        for a, b in zip(starts, ends):
            steps = np.bincount(a, minlength=max(b) + 1) - np.bincount(b, minlength=max(b) + 1)
            out.append(np.flatnonzero(np.cumsum(steps)).astype(np.int32))
        return pd.Series(out)

    key = F.struct("doc_id", F.xxhash64("text").alias("same"))
    lines = F.split("text", "\n")
    runs_of = F.pandas_udf(find_runs, "run array<long>, check array<int>, start array<int>, end array<int>")
    found = docs.where("text is not null").select(key.alias("id"), runs_of(
        F.transform(lines, lambda x: F.xxhash64(x)),
        F.transform(lines, lambda x: F.regexp_count(x, F.lit(WORD)))).alias("runs"))
    runs = stage_table(found.select("id", F.explode(F.arrays_zip(
        "runs.run", "runs.check", "runs.start", "runs.end")).alias("run")).select("id", "run.*"), "runs")

    first = runs.groupBy("run", "check").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    places = F.pandas_udf(covered, "array<int>")
    removed = runs.join(first, ["run", "check"]).where("first != id").groupBy("id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")) \
        .select("id", places("starts", "ends").alias("places"))
    kept = docs.drop("removed_lines", "clean_text")
    own, gone = free_name(kept, "id"), free_name(kept, "places")
    return kept.withColumn(own, key).join(removed.toDF(own, gone), own, "left").withColumns({
        "removed_lines": F.coalesce(gone, F.array().cast("array<int>")),
        "clean_text": F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(
            F.filter(lines, lambda _, i: ~F.array_contains(gone, i)), "\n"))}).drop(own, gone)
