"""Phrase mining, window removal and hard negatives against plain versions, on rows made up for these tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import tokens
from strata.llm.negatives import hard_negatives
from strata.llm.phrases import find_collocations, phrase_counts
from strata.llm.repeats import remove_repeated_windows

SCHEMA = "doc_id long, text string, lang string, places string, n string"


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(4)
    words = ["the", "Red", "fox", "über", "x" * 300, "a-b", "ran", "\x00", "12", "far\x85away", " ", "Él"]

    def text(n, blanks=" ", marks=("", "", "", ",", ". ", "\n", "\t", "\x0b")):
        return blanks.join(pick.choice(words[:pick.choice((3, 12))]) + pick.choice(marks) for _ in range(n))

    shared = text(90)
    rows = [(i, text(40) + " " + " ".join(shared.split(" ")[i:i + 45]) + " " + text(30), ("en", "de", None)[i % 3], "p", "1") for i in range(40)]
    rows += [(41, None, "en", None, None), (42, "", "", "", ""), (43, " \n ", "de", "x", "y"), (44, text(9000), "en", "", ""),
             (2 ** 60 + 1, shared, "en", "", ""), (2 ** 60 + 1, rows[3][1], "en", "", ""), (None, shared, "de", "", ""),
             (None, rows[5][1], None, "", ""), (3, rows[3][1], "en", "", ""), (50, shared + " " + shared, "fr", "", "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_words_are_found_and_told_apart(docs):
    texts = [r.text for r in docs.select("text").collect()]
    found = {}
    for _, _, data, offsets in tokens.text_chunks(docs.select("text").toArrow()["text"].combine_chunks()):
        words = tokens.find_words(data, offsets)
        for i, hashed in enumerate(words.hashes.tolist()):
            found.setdefault(hashed, Counter())[words.word(i)] += 1
    assert all(len(same) == 1 for same in found.values())
    assert sum(found.values(), Counter()) == Counter(w for t in texts for w in (t or "").encode().split())


def test_repeated_windows_match_brute_force(docs):
    size, first = 20, {}
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    place = {None: float("inf")}
    for doc_id, words in rows:
        for i in range(len(words) - size + 1):
            key = tuple(words[i:i + size])
            first[key] = min(first.get(key, float("inf")), place.get(doc_id, doc_id))
    expected = []
    for doc_id, words in rows:
        gone = {j for i in range(len(words) - size + 1) for j in range(i, i + size)
                if first[tuple(words[i:i + size])] < place.get(doc_id, doc_id)}
        kept = [w for i, w in enumerate(words) if i not in gone]
        expected.append((str(doc_id), len(words), len(gone), b" ".join(kept).decode()))
    got = remove_repeated_windows(docs.withColumn("n_words", F.lit("old")), size, sketch_bits=16)
    assert set(got.columns) == {*docs.columns, "n_words", "n_removed", "clean_text"}
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.clean_text) for r in got.collect()) == sorted(expected)
    assert sum(r[2] for r in expected) > 1000
    crowded = remove_repeated_windows(docs, size, sketch_bits=4)  # a full sketch only sends more windows to be grouped
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.clean_text) for r in crowded.collect()) == sorted(expected)
    assert remove_repeated_windows(docs.limit(0)).count() == 0


def test_collocations_match_brute_force(docs):
    least, counts, total = 12, Counter(), Counter()
    for row in docs.collect():
        lang = row.lang if row.lang is not None else "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    inner = {(lang, words[i:i + k]) for (lang, words), n in frequent.items() for k in range(2, len(words))
             for i in range(len(words) - k + 1) if n >= counts[lang, words[i:i + k]]}
    ranked = {}
    for (lang, words), a in frequent.items():
        if (lang, words) not in inner:
            parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((1000 * a * total[lang] // (left * right), k) for k, (left, right) in enumerate(parts))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *parts[k]))
    expected = {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score) for lang, rows in ranked.items()
                for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:30], 1)}
    assert {tuple(r) for r in find_collocations(docs, least, top=30).collect()} == expected and len(expected) > 60
    assert find_collocations(docs.limit(0)).count() == 0


def test_phrases_are_counted_in_few_tasks_however_many_files(spark):
    texts = spark.range(0, 400, 1, 100).select(F.lit("en").alias("lang"), F.lit("a b c").alias("text"))
    counts = phrase_counts(texts, 12, 3)
    assert f"Coalesce {2 * spark.sparkContext.defaultParallelism}\n" in counts._jdf.queryExecution().executedPlan().toString()
    assert {(r.phrase, r.n) for r in counts.collect()} == {(p, 400) for p in ("a", "b", "c", "a b", "b c", "a b c")} | {("", 1200)}


def test_hard_negatives_match_brute_force(spark):
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(6, 10)) / 2
    rows = [(i, int(pick.integers(0, 3)), [float(x) for x in centres[i % 6] + pick.normal(size=10) * 0.1], "old") for i in range(400)]
    rows += [(400, 1, rows[8][2], ""), (401, 2, rows[8][2], ""), (402, 1, [0.0] * 10, ""), (403, 0, [], ""), (404, 0, rows[5][2][:7], "")]
    odd = [(405, None, [1.0] * 10, ""), (406, 1, None, ""), (407, 1, [None] + [1.0] * 9, ""), (408, 1, [float("nan")] * 10, ""),
           (409, 1, [float("inf")] * 10, ""), (None, 1, [1.0] * 10, "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, row string")
    vectors = np.array([np.floor(256 * np.array(v + [0.0] * (10 - len(v)))) for _, _, v, _ in rows])
    labels, expected = np.array([r[1] for r in rows]), set()
    for i in range(0, len(rows), 6):
        scores = (vectors @ vectors[i]).astype(int)
        order = np.lexsort([np.arange(len(rows)), -scores])
        for near in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            hard = [j for j in order if labels[j] != labels[i] and 80 * scores[near] <= 100 * scores[j] <= 100 * scores[near]][:5]
            expected |= {(i, int(near), rank, int(j), int(scores[near]), int(scores[j])) for rank, j in enumerate(hard, 1)}
    got = hard_negatives(table, F.col("vec_id") % 6 == 0).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 300
    assert hard_negatives(table.limit(0), F.col("vec_id") % 6 == 0).count() == 0
