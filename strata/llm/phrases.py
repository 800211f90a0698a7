"""Find phrases whose words stand together more often than chance would have it, per language.

A phrase can only be frequent if all of its words and pairs of neighbours are. Passes over the texts therefore count words,
then pairs, then longer phrases by hash, which never counts too few. The last pass only deals with what may be frequent.

That pass splits the texts into shards and builds an index of each over word numbers: the Burrows-Wheeler transform of the
words, sorted by the words that follow. A phrase is an interval of the index. All intervals are extended by one word at a
time, which gives every phrase up to a given length with its count. Counts are summed over all shards.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.bitmaps import broadcast_bitmap, in_bitmap
from strata.llm.tokens import find_words, hash_runs, hash_words, join_hashes, least_in_runs, text_chunks
from strata.plans.storage import stage_table

BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
LOWER = np.arange(256, dtype=np.uint8) + np.uint8(32) * np.isin(np.arange(256), np.arange(65, 91)).astype(np.uint8)
SHARD_WORDS = 1_000_000  # bounds the memory of a task
CELL_BITS = 32  # phrases are counted in 2 ** 32 cells
BITMAP_BITS = 27  # those that may be frequent make a bitmap of 16 MB
BUCKET_BITS = 10
TASKS_PER_CORE = 2  # of the last pass


def word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Words of the texts, a chunk at a time: hashes that tell languages apart, whether each follows the word before
    it without a break, the words themselves, and the languages of all texts."""
    for batch in batches:
        for first, last, data, offsets in text_chunks(batch["text"]):
            words = find_words(LOWER[data], offsets, BLANKS, BREAKS)
            langs = batch["lang"].slice(first, last - first)
            _, _, names, ends = next(text_chunks(langs))
            hashes = join_hashes(words.hashes, hash_words(names, ends[:-1], ends[1:])[words.text])
            follows = np.zeros(len(hashes), bool)
            follows[1:] = (words.text[1:] == words.text[:-1]) & (words.piece[1:] == words.piece[:-1])
            yield hashes, follows, words, langs


def may_be_frequent(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return in_bitmap(bitmap, (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64))


def frequent_links(hashes: np.ndarray, follows: np.ndarray, words: np.ndarray,
                   pairs: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which words may be frequent, and which of them may be so together with the word before them."""
    frequent = may_be_frequent(words, hashes)
    linked = follows & frequent
    linked[1:] &= frequent[:-1]
    if pairs is not None:
        places = np.flatnonzero(linked)
        linked[places] = may_be_frequent(pairs, join_hashes(hashes[places - 1], hashes[places]))
    return frequent, linked


def frequent_cells(docs: DataFrame, min_count: int, lengths: range, *known: Broadcast) -> Broadcast:
    """A bitmap of the hashes of phrases of some ``lengths`` that may occur ``min_count`` times.

    ``known`` holds the bitmaps of words and of pairs, for phrases longer than those.
    """
    def emit(parts: list[np.ndarray]) -> pa.RecordBatch:
        cells, counts = np.unique(np.concatenate(parts), return_counts=True)
        bucket = cells >> np.uint64(CELL_BITS - BUCKET_BITS)
        heads = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][:len(cells)])
        ends = np.append(heads, len(cells)).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[heads].astype(np.int32)), pa.ListArray.from_arrays(ends, cells.astype(np.uint32).view(np.int32)),
             pa.ListArray.from_arrays(ends, counts.astype(np.int32))], ["bucket", "cells", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for hashes, linked, _, _ in word_batches(batches):
            if known:
                _, linked = frequent_links(hashes, linked, *(bitmap.value for bitmap in known))
            for length in lengths:
                if len(hashes) >= length:
                    phrases = hash_runs(hashes, length)
                    if length > 1:
                        phrases = phrases[least_in_runs(linked[1:], length - 1)]
                    parts.append(phrases >> np.uint64(64 - CELL_BITS))
                    size += len(phrases)
            if size > 2 * SHARD_WORDS:
                yield emit(parts)
                parts, size = [], 0
        if size:
            yield emit(parts)

    counted = docs.mapInArrow(count, "bucket int, cells array<int>, counts array<int>").repartition("bucket") \
        .select("bucket", F.explode(F.arrays_zip("cells", "counts")).alias("x")).select("bucket", "x.*") \
        .groupBy("bucket", "cells").agg(F.sum("counts").alias("n")).where(F.col("n") >= min_count)
    cell = F.shiftright(F.col("cells").cast("long").bitwiseAND((1 << CELL_BITS) - 1), CELL_BITS - BITMAP_BITS)
    return broadcast_bitmap(counted.select(cell), 1 << BITMAP_BITS)


def index_words(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The index of a text of word numbers that ends with 0: the words sorted by themselves and the ``depth`` - 1 words
    after them, and for each the row of the word after it."""
    rank, size = text, 1
    while size < depth:
        step = min(size, depth - size)
        rank = np.unique(rank.astype(np.int64) << 32 | np.roll(rank, -step), return_inverse=True)[1]
        size += step
    order = np.argsort(rank, kind="stable")
    before = text[order - 1]  # the Burrows-Wheeler transform
    rest = np.argsort(before, kind="stable")
    return before[rest], rest


def count_phrases(text: np.ndarray, depth: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """All phrases of 1 to ``depth`` words: the numbers of their first, second, ... words, and their counts.

    ``text`` holds word numbers from 1; 0 cuts the text and ends it.
    """
    first, rest = index_words(text, depth)
    interval, columns = np.zeros(len(text), np.int64), []
    for length in range(1, depth + 1):
        after = interval[rest]  # the interval that is extended to the left by the word of the row
        inside = (first > 0) & (after > 0) if length > 1 else first > 0
        new = inside.copy()
        new[1:] &= (first[1:] != first[:-1]) | (after[1:] != after[:-1])
        heads = np.flatnonzero(new)
        if not len(heads):
            return
        columns = [first[heads], *(column[after[heads] - 1] for column in columns)]
        interval = np.where(inside, np.cumsum(new), 0)
        yield columns, np.bincount(interval, minlength=len(heads) + 1)[1:]


def phrase_counts(docs: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Every phrase of up to ``max_words`` words that occurs ``min_count`` times in its language; the empty phrase
    counts all words."""
    known = [frequent_cells(docs, min_count, range(1, 2))]
    known.append(frequent_cells(docs, min_count, range(2, 3), *known))
    longer = frequent_cells(docs, min_count, range(3, max_words + 1), *known)

    def phrases(hashes: list[np.ndarray], follows: list[np.ndarray], names: dict) -> Iterator[pa.RecordBatch]:
        numbers, text = np.unique(np.concatenate(hashes), return_inverse=True)
        gaps = ~np.concatenate(follows)
        cut = np.zeros(len(text) + gaps.sum() + 1, np.int64)
        cut[np.arange(len(text)) + np.cumsum(gaps)] = text + 1
        cut = np.append(cut, 0)
        langs, words = zip(*(names[number] for number in numbers.tolist()))
        langs, words = pa.array(langs, pa.string()), pa.array(words, pa.string())
        for columns, counts in count_phrases(cut, max_words):
            if len(columns) > 2:
                runs = hash_runs(numbers[np.stack(columns, 1) - 1].ravel(), len(columns))[::len(columns)]
                often = may_be_frequent(longer.value, runs)
                columns, counts = [column[often] for column in columns], counts[often]
            parts = [words.take(pa.array(column - 1)) for column in columns]
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(columns[0] - 1)), pc.binary_join_element_wise(*parts, " "),
                                              pa.array(counts)], ["lang", "phrase", "n"])

    def summed(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(parts).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
        return table.rename_columns({"n_sum": "n"}).select(["lang", "phrase", "n"]).combine_chunks().to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = []
        for part in shard_counts(batches):  # the shards of a task are summed before they leave it
            counts.append(part)
            if sum(map(len, counts)) > SHARD_WORDS:
                counts = summed(counts)
                if sum(map(len, counts)) > SHARD_WORDS // 2:
                    yield from counts
                    counts = []
        if counts:
            yield from summed(counts)

    def shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, joined, names, size, totals = [], [], {}, 0, {}
        for hashes, follows, words, langs in word_batches(batches):
            for lang, n in zip(langs.to_pylist(), np.bincount(words.text, minlength=len(langs)).tolist()):
                totals[lang] = totals.get(lang, 0) + n
            frequent, linked = frequent_links(hashes, follows, *(bitmap.value for bitmap in known))
            places = np.flatnonzero(frequent)
            for number, at in zip(*(x.tolist() for x in np.unique(hashes[places], return_index=True))):
                if number not in names:
                    names[number] = langs[int(words.text[places[at]])].as_py(), words.word(places[at]).decode()
            kept.append(hashes[places])
            joined.append(linked[places])
            size += len(places)
            if size > SHARD_WORDS:
                yield from phrases(kept, joined, names)
                kept, joined, names, size = [], [], {}, 0
        if size:
            yield from phrases(kept, joined, names)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array([""] * len(totals), pa.string()),
                                          pa.array(list(totals.values()), pa.int64())], ["lang", "phrase", "n"])

    # Each task sends a count of every frequent phrase it meets. A few tasks a core therefore read all the texts, so that the
    # counts sent grow with the phrases and not with phrases times files.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.coalesce(TASKS_PER_CORE * cores).mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase") \
        .agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def find_collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000,
                      within: int = 100) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each language by how much more often they occur than chance.

    Texts are lower-cased (A-Z only) and cut at ``.,;:!?`` and line ends; words end at blanks. A phrase with ``min_count``
    or more occurrences is cut in two after each of its words, and scores floor(1000 * a * n / (l * r)) there: ``a``, ``l``
    and ``r`` count the phrase and its two parts, ``n`` all words of the language. The lowest score counts, in the
    shortest first part. A phrase goes if a longer frequent one holds it and has ``within`` percent of its occurrences.

    Needs ``text`` (null: empty) and ``lang`` (null: ``und``). Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` and ``score``. Ties go to the higher ``a``, then to the lesser phrase by its bytes.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = stage_table(phrase_counts(texts, min_count, max_words), "phrases")
    total = counts.where("phrase = ''").select("lang", F.col("n").alias("n"))
    size = F.regexp_count("phrase", F.lit(" ")) + 1
    phrases = counts.where("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"), size.alias("size"))

    first = F.expr("substring_index(phrase, ' ', cut)")
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")) \
        .withColumn("first", first).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    part = counts.where("phrase != ''")
    scored = cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]) \
        .join(part.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(total, "lang")
    a, left, right, n = (F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r", "n"))
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a * n, left * right)
    best = scored.withColumn("score", score).groupBy("lang", "phrase") \
        .agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best")).select("lang", "phrase", "best.*")

    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")))
    longer = phrases.where("size > 2").select("lang", inner.alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return best.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * within, F.lit(True))) \
        .withColumn("rank", place).where(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
