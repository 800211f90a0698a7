"""Remove every run of words that an earlier document already holds, however lines and blanks break it.

A window is a run of ``length`` words. Each window names an anchor: the least hash among the shorter runs inside it.
Equal windows have equal anchors, and neighbouring windows mostly share theirs, so there are far fewer anchors than
windows. Windows are handled in two passes over the texts:

1. Every partition counts its anchors in a count-min sketch. The merged sketch never counts too few.
2. Windows whose anchor may stand in two places are grouped exactly. Neighbouring windows with one anchor travel as one
   run: equal runs are grouped first, then the windows of different runs.

The merged sketch becomes a bitmap of fixed size. A corpus that outgrows it sends more windows to the exact grouping,
and the result stays the same.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.bitmaps import broadcast_bitmap, in_bitmap
from strata.llm.tokens import find_words, hash_runs, join_hashes, least_in_runs, mix, text_chunks
from strata.plans.storage import stage_table

SKETCH_ROWS = 2
SKETCH_BITS = 27  # two rows of 2 ** 27 cells make a bitmap of 32 MB


def cells_of(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of each anchor in a row of the sketch; rows lie behind one another."""
    return (mix(anchors + np.uint64(row + 1)) >> np.uint64(64 - bits)).astype(np.int64) + (row << bits)


def anchored_windows(hashes: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows that lie within one text, their anchors, and whether each starts a run of one anchor."""
    part = max(1, length // 5)
    anchors = least_in_runs(hash_runs(hashes, part), length - part + 1)
    starts = np.flatnonzero(text[:len(anchors)] == text[length - 1:])
    anchors = anchors[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[starts[1:]] != text[starts[:-1]])
    return starts, anchors, new


def later(doc_id: Column, first: Column) -> Column:
    """Whether a document comes after the one with the id ``first``; one without an id comes after all with an id."""
    return F.coalesce(first < doc_id, doc_id.isNull() & first.isNotNull())


def repeated_anchors(docs: DataFrame, length: int, bits: int) -> DataFrame:
    """Cells of the merged sketch that count two anchors or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch["text"]):
                words = find_words(data, offsets)
                _, anchors, new = anchored_windows(words.hashes, words.text, length)
                cells, counts = np.unique(np.concatenate(
                    [cells_of(anchors[new], row, bits) for row in range(SKETCH_ROWS)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts)], ["cell", "n"])

    return docs.select("text").mapInArrow(count, "cell long, n long") \
        .groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1").select("cell")


def candidate_runs(docs: DataFrame, length: int, bits: int) -> DataFrame:
    """Runs of neighbouring windows whose common anchor may stand in two places, with the hashes of their windows."""
    bitmap = broadcast_bitmap(repeated_anchors(docs, length, bits), SKETCH_ROWS << bits)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch["text"]):
                words = find_words(data, offsets)
                starts, anchors, new = anchored_windows(words.hashes, words.text, length)
                heads = np.flatnonzero(new)
                often = np.logical_and.reduce([in_bitmap(bitmap.value, cells_of(anchors[heads], row, bits))
                                               for row in range(SKETCH_ROWS)])
                sizes = np.diff(np.append(heads, len(starts)))
                chosen = np.repeat(often, sizes)
                heads, sizes = heads[often], sizes[often]
                windows = hash_runs(words.hashes, length)[starts]
                text = words.text[starts[heads]]
                start = starts[heads] - np.searchsorted(words.text, text)
                run = join_hashes(windows[heads], windows[heads + sizes - 1]) + sizes.astype(np.uint64)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                rows = batch.slice(first, last - first).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["same"], pa.array(anchors[heads].view(np.int64)), pa.array(run.view(np.int64)),
                     pa.array(start.astype(np.int32)), pa.ListArray.from_arrays(ends, windows[chosen].view(np.int64))],
                    ["doc_id", "same", "anchor", "run", "start", "windows"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("same"), "text").mapInArrow(
        find, f"doc_id {kind}, same long, anchor long, run long, start int, windows array<long>")


def repeated_places(docs: DataFrame, length: int, bits: int) -> DataFrame:
    """Per document (``doc_id`` and ``same``, the hash of its text) the first and last starts of repeated windows."""
    runs = stage_table(candidate_runs(docs, length, bits), "window_runs")
    first = F.min("doc_id").alias("first")
    distinct = runs.groupBy("anchor", "run").agg(first)
    mixed = runs.groupBy("anchor").agg((F.min("run") != F.max("run")).alias("mixed")).where("mixed")  # others share no window
    windows = runs.join(mixed, "anchor", "left_semi").groupBy("anchor", "run").agg(first, F.any_value("windows").alias("windows")) \
        .select("anchor", "run", "first", F.posexplode("windows").alias("at", "window"))
    shared = windows.groupBy("anchor", "window").agg(F.min("first").alias("earliest"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    parts = windows.join(shared, ["anchor", "window"]).where(later(F.col("first"), F.col("earliest"))) \
        .groupBy("anchor", "run").agg(F.collect_list("at").alias("early"))

    whole = later(F.col("doc_id"), F.col("first"))
    places = F.when(whole, F.array(F.struct(F.col("start").alias("a"), (F.col("start") + F.col("n") - 1).alias("b")))) \
        .otherwise(F.transform("early", lambda at: F.struct((F.col("start") + at).alias("a"), (F.col("start") + at).alias("b"))))
    return runs.select("doc_id", "same", "anchor", "run", "start", F.size("windows").alias("n")) \
        .join(distinct, ["anchor", "run"]).join(parts, ["anchor", "run"], "left") \
        .where(whole | F.col("early").isNotNull()) \
        .groupBy("doc_id", "same").agg(F.flatten(F.collect_list(places)).alias("places"))


def remove_repeated_windows(docs: DataFrame, length: int = 50, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Remove each word that lies in a window of ``length`` words which also starts in a document with a smaller ``doc_id``.

    Windows are judged on the texts as given, not on what is left of them. Words are compared byte for byte; they end at
    ASCII blanks and line ends. Returns the columns of ``docs`` (``doc_id`` and ``text`` are needed) with ``n_words``,
    ``n_removed`` and ``clean_text``, the kept words joined by one blank; input columns of these names are replaced.

    A null text has no words and becomes an empty one. Documents without an id come after all others. Rows that share an
    id are never held against each other.
    """
    def remove(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        out = []
        for text, ranges in zip(texts, places):
            words = (text or "").encode().split()  # bytes split at ASCII blanks only
            kept, at = [], 0
            for window in sorted(ranges, key=lambda x: x["a"]) if ranges is not None else ():
                kept += words[at:window["a"]]
                at = max(at, window["b"] + length)
            kept += words[at:]
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "clean_text"])

    names = ("n_words", "n_removed", "clean_text")
    cleaned = F.pandas_udf(remove, "n_words long, n_removed long, clean_text string")
    found = repeated_places(docs, length, sketch_bits).select(F.struct("doc_id", "same").alias("key"), "places")
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in names]).alias("doc"),
                       F.struct("doc_id", F.xxhash64("text").alias("same")).alias("key"))
    return rows.join(found, "key", "left").select("doc", cleaned("doc.text", "places").alias("new")).select("doc.*", "new.*")
