"""Find documents that quote benchmark items, also with other numbers, names and units."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from strata.llm.text import split_words
from strata.plans.storage import stage_table

WINDOW = 8  # words hashed together
LITERAL = 5  # words of a window that must not be placeholders
MAX_WINDOWS = 5_000_000  # benchmark windows that each task may hold (8 bytes each); more go by a shuffle join
UNITS = frozenset("""mm cm m km in ft yd mi mg g kg t oz lb ml l gal s sec min h hr hrs ms
    seconds minutes hours days weeks months years meters metres kilometers kilometres miles feet inches
    grams kilograms pounds liters litres gallons degrees percent dollars euros cents usd eur gbp""".split())
NUMBER = re.compile(r"[^\w]*[+-]?\d[\d.,:/]*(st|nd|rd|th|%|\w{1,2})?[^\w]*")
EDGES = re.compile(r"^\W+|\W+$")
AROUND = "\"'`“”„‘’«»()[]{}<>.,;:!?…。！？।۔*_"  # marks around a word that do not change a literal quote
MIX = np.uint64(0x9E3779B97F4A7C15)


SLOT, CAPITAL, STOP = 1, 2, 4  # flags in the lowest bits of a word's code


def code(text: str, flags: int = 0) -> int:
    return xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) & ~7 | flags


class Vocabulary(dict):
    """Codes of the words seen: a hash of what they are in a template, and flags."""

    LIMIT = 500_000  # words kept at once

    def __missing__(self, word: str) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        plain = (word if word.isalnum() else EDGES.sub("", word)).lower()
        slot = ("<unit>" if plain in UNITS else None if word.isalpha() or not NUMBER.fullmatch(word)
                else "<number>")
        flags = SLOT if slot else CAPITAL * word[:1].isupper()
        self[word] = value = code(slot or plain, flags | STOP * (word[-1] in ".!?:"))
        return value


class Literals(dict):
    """Codes of the words seen, as they are but for case and the marks around them."""

    def __missing__(self, word: str) -> int:
        if len(self) >= Vocabulary.LIMIT:
            self.clear()
        self[word] = value = code((word.strip(AROUND) or word).lower())
        return value


def hash_windows(values: np.ndarray, size: int, start: int = 0) -> np.ndarray:
    """Hash of each run of ``size`` values; another ``start`` gives other hashes."""
    n = max(0, len(values) - size + 1)
    hashes = np.full(n, start, np.uint64)
    for k in range(size):
        hashes = (hashes ^ values[k:k + n]) * MIX
        hashes ^= hashes >> np.uint64(29)
    return hashes


def template(words: list[str], known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window of a text's template, and which of its words are slots.

    Numbers, units and names (capitalised words inside a sentence) are slots; other words lose their
    case and outer punctuation. A text shorter than a window has none.
    """
    values = np.array([known[w] for w in words], np.uint64)
    flags = values & np.uint64(7)
    names = (flags & np.uint64(CAPITAL)) > 0
    names[:1] = False
    names[1:] &= (flags[:-1] & np.uint64(STOP)) == 0
    slots = names | ((flags & np.uint64(SLOT)) > 0)
    values ^= flags
    values[names] = code("<name>")
    return hash_windows(values, WINDOW), slots


def is_in(wanted: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are in the ascending list ``wanted``; all if there is no list."""
    if wanted is None or not len(wanted):
        return np.full(len(hashes), wanted is None)
    return wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes


def windows(batches: Iterator[pd.DataFrame], wanted: np.ndarray | None = None,
            literal: list[int] | None = None) -> Iterator[pd.DataFrame]:
    """(id, window, at, slots, literal) for each window with enough literal words, and in ``wanted`` if given.

    ``at`` is the place of its first word. ``slots`` are the words that the template leaves open, without case and outer
    punctuation. ``literal`` is 0, or the words of a window without placeholders. Such windows are added in each of the
    sizes ``literal``. Without these, only a text that has no other window gets them, as long as the text or
    :data:`WINDOW`.
    """
    known, spelled = Vocabulary(), Literals()
    for batch in batches:
        out = []
        for key, text in zip(batch.id, batch.text):
            words = split_words(text)
            hashes, slots = template(words, known)
            filled = np.concatenate([[0], np.cumsum(slots)])
            use = filled[WINDOW:] - filled[:-WINDOW] <= WINDOW - LITERAL if len(hashes) else np.empty(0, bool)
            use = use & is_in(wanted, hashes)
            for i in np.flatnonzero(use):
                out.append((key, int(hashes[i].view(np.int64)), i,
                            [EDGES.sub("", words[j]).lower() for j in range(i, i + WINDOW) if slots[j]], 0))
            lengths = literal
            if lengths is None:
                lengths = [min(len(words), WINDOW)] if words and not use.any() else []
            values = np.array([spelled[w] for w in words], np.uint64) if lengths else None
            for size in lengths:
                hashes = hash_windows(values, size, size)
                out += [(key, int(hashes[i].view(np.int64)), i, [], size) for i in np.flatnonzero(is_in(wanted, hashes))]
        yield pd.DataFrame(out, columns=["id", "window", "at", "slots", "literal"])


def best_occurrence(hits: list[dict]) -> tuple[int, bool]:
    """Windows in the fullest consistent occurrence of an item in a document, and whether it changes a value.

    Windows at one distance between their places in both texts belong to one occurrence. Words put in or left out shift
    the rest of a quote, so an occurrence also takes the windows at other distances, nearest first, that agree with it.
    """
    found, filled = defaultdict(set), defaultdict(set)
    for hit in hits:
        for shift in (hit["at"] - hit["item_at"], None):  # None: the whole document
            found[shift].add(hit["window"])
            filled[shift].update(zip(hit["item_slots"], hit["slots"]))
    whole, values = found.pop(None), filled.pop(None)
    if len(dict(values)) == len(values):
        return len(whole), any(a != b for a, b in values)
    shifts = sorted(x for x in found if len(dict(filled[x])) == len(filled[x]))
    reach = max(hit["item_at"] for hit in hits) + WINDOW
    best = (0, False)
    for start in shifts:
        near = shifts[bisect_left(shifts, start - reach):bisect_right(shifts, start + reach)]
        held, value = set(), {}
        for shift in sorted(near, key=lambda x: abs(x - start)):
            if all(value.get(a, b) == b for a, b in filled[shift]):
                held |= found[shift]
                value.update(filled[shift])
        best = max(best, (len(held), any(a != b for a, b in value.items())), key=lambda x: (x[0], not x[1]))
        if best == (len(whole), False):
            break
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Pairs of documents and benchmark items whose template they hold.

    Every text becomes a template in which numbers, names and units are typed placeholders. Windows of
    :data:`WINDOW` template words are hashed and joined. An occurrence of an item counts only if its slots are
    consistent: wherever the item repeats a value, the document repeats its own value for it. Other occurrences in the
    same document may have other values. An item leaks into a document if one occurrence holds at least ``min_share`` of
    the item's windows. Items without a window of enough literal words, such as short questions and sums, are looked for
    word for word instead, in windows as long as the item or :data:`WINDOW` words.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``. Returns (doc_id,
    item_id, share, changed), where ``changed`` says that numbers, names or units differ from the item's. Null and
    empty texts match nothing. Rows with equal ids count as one text. Either table may be empty.
    """
    schema = "id string, window long, at int, slots array<string>, literal int"
    items = stage_table(benchmark.select(F.col("item_id").cast("string").alias("id"), "text").mapInPandas(windows, schema),
                        "benchmark_windows")
    texts = docs.select(F.col("doc_id").cast("string").alias("id"), "text")
    wanted = None
    if items.select("window").distinct().count() <= MAX_WINDOWS:
        found = items.select("window").distinct().toPandas().window
        wanted = np.sort(found.to_numpy(np.int64).view(np.uint64))
    literal = [r.literal for r in items.where("literal > 0").select("literal").distinct().collect()]
    hits = texts.mapInPandas(lambda batches: windows(batches, wanted, literal), schema)
    of_item = items.select(F.col("id").alias("item_id"), "window", F.col("at").alias("item_at"),
                           F.col("slots").alias("item_slots"))
    sizes = items.groupBy(F.col("id").alias("item_id")).agg(F.count_distinct("window").alias("n_windows"))
    pairs = hits.join(of_item, "window").groupBy(F.col("id").alias("doc_id"), "item_id").agg(
        F.collect_list(F.struct("window", "at", "item_at", "slots", "item_slots")).alias("hits"))
    enough = F.size(F.array_distinct("hits.window")) >= min_share * F.col("n_windows")

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = [best_occurrence(hits) for hits in batch.hits]
            yield batch[["doc_id", "item_id", "n_windows"]].assign(n=[n for n, _ in best], changed=[c for _, c in best])

    return pairs.join(sizes, "item_id").where(enough) \
        .mapInPandas(judge, "doc_id string, item_id string, n_windows long, n long, changed boolean") \
        .where(F.col("n") >= min_share * F.col("n_windows")) \
        .select(F.col("doc_id").cast(docs.schema["doc_id"].dataType), F.col("item_id").cast(benchmark.schema["item_id"].dataType),
                (F.col("n") / F.col("n_windows")).alias("share"), "changed")
