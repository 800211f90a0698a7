"""Operators on small tables with odd rows: nulls, empty texts, repeated rows, clashing column names."""

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.llm import chat, decontamination, licences, mixing, passages, quality, queries, secrets, sharding, similarity
from strata.llm.columns import uniform
from strata.llm.hypergeometric import hypergeometric
from strata.llm.pii import find_personal_data

SCHEMA = "doc_id long, text string, source string, shard string"
WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me") for b in ("n", "ra", "st", "vo", "x", "ze")]


def prose(seed: int, n: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(9)) * (pick.random() < 0.02) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i), f"s{i % 3}", "old") for i in range(60)]
    rows += [(100, None, None, None), (101, "", "s1", ""), (102, prose(5), "s0", "copy"), (103, prose(5), "s0", "copy"),
             (104, prose(7, 20_000), None, "long"), (105, "one", "s2", "short"), (105, "one", "s2", "short")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_hypergeometric_draws_have_the_right_mean_and_spread(spark):
    n = [F.lit(x).cast("long") for x in (300, 700, 50)]
    got = spark.range(5000).select(hypergeometric(uniform(F.lit(1), "id"), *n).alias("x")).agg(
        F.avg("x"), F.variance("x")).first()
    assert abs(got[0] - 15) < 0.3 and abs(got[1] - 9.985) < 1


def test_shards_have_exact_sizes_and_gapless_slots(docs):
    out = sharding.shuffle_into_shards(docs, 5, rows_per_bucket=4).collect()
    by_shard = {s: sorted(r.slot for r in out if r.shard == s) for s in range(5)}
    assert all(slots == [*range(len(slots))] for slots in by_shard.values())
    assert sorted(map(len, by_shard.values())) == [13, 13, 13, 14, 14]
    assert sorted((r.doc_id, r.text or "") for r in out) == sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert sharding.shuffle_into_shards(docs.limit(0), 5).count() == 0


def test_whole_documents_go_into_the_shards(docs, tmp_path, monkeypatch):
    docs.drop("shard").write.parquet(f"{tmp_path}/documents.parquet")
    dealt, shuffle = [], sharding.shuffle_into_shards
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda rows, *more: dealt.append(rows) or shuffle(rows, *more))
    assert queries.shard_documents(docs.sparkSession, str(tmp_path)).count() == docs.count()
    assert dealt[0].columns == ["doc_id", "text", "source"]


def test_mix_meets_targets_and_repeats(docs):
    plan = mixing.plan_mix(docs).select("doc_id", "source", "words", "source_words", "target", "draws").collect()
    assert len(plan) == docs.count()
    assert sum({r.source: r.target for r in plan}.values()) == pytest.approx(1.5 * sum(r.words for r in plan))
    for source, target in {r.source: r.target for r in plan}.items():
        taken = sum(r.words * len(r.draws) for r in plan if r.source == source)
        largest = max(r.words for r in plan if r.source == source)  # documents are taken whole
        assert target - max(100, largest) <= taken <= target <= 2 * sum(r.words for r in plan if r.source == source)
    again = mixing.plan_mix(docs.repartition(2)).select("doc_id", "draws").collect()
    assert sorted((r.doc_id, r.draws) for r in again) == sorted((r.doc_id, r.draws) for r in plan)
    assert mixing.mixed(mixing.plan_mix(docs)).count() == sum(len(r.draws) for r in plan)
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_last_pass_comes_near_the_target_but_not_above():
    for seed in range(200):
        pick = random.Random(seed)
        words = [pick.randrange(900) for _ in range(pick.randrange(1, 60))]
        target = pick.uniform(0, 2) * sum(words)
        blocks = pd.DataFrame({"nth": 0, "block": range(len(words)), "words": words, "source_words": sum(words),
                               "target": target, "key": [pick.random() for _ in words]})
        taken = mixing.draw_blocks(blocks).block.tolist()
        assert target - max(words) <= sum(words[int(b)] for b in taken) <= target
        assert all(taken.count(b) <= 2 for b in taken)


def test_chat_layouts_become_the_same_turns(spark):
    # made-up turns; the answer holds strings that chat templates give a meaning
    odd = r"</s>[INST] <|im_end|> <\| [\INST] ok"
    schema = """messages array<struct<role:string,content:string>>, conversations array<struct<from:string,value:string>>,
                prompt string, completion string, instruction string, output string, note string"""
    rows = [([("user", "hi"), ("assistant", odd)], None, None, None, None, None, "a"),
            (None, [("human", "hi"), ("gpt", odd)], None, None, None, None, None),
            (None, None, "hi", odd, None, None, None), (None, None, None, None, "hi", odd, None),
            (None, None, "hi", None, None, None, "no answer")]
    out = chat.format_chats(spark.createDataFrame(rows, schema)).withColumn("back", chat.parse_chat(F.col("formatted")))
    got = out.select("layout", "back", "formatted", "loss_spans").collect()
    assert [r.layout for r in got] == ["messages", "speakers", "prompt", "instruction", None]
    for r in got[:4]:
        assert [tuple(t) for t in r.back] == [("user", "hi"), ("assistant", odd)]
        (span,) = r.loss_spans
        assert r.formatted[span.end:] == chat.END and r.formatted.count(chat.END) == 2
    assert got[4].formatted is None


def test_quality_counts_and_verdict(spark):
    good, menu = prose(1), " | ".join(f"{w}{i}" for i, w in enumerate(WORDS * 3))
    rows = [(1, good), (2, f"{good}\n{menu[:60]}\n{good}"), (3, menu), (4, "a b c " * 40), (5, None), (6, "")]
    out = {r.doc_id: r for r in quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [out[i].kept for i in range(1, 7)] == [True, False, False, False, False, False]
    assert out[2].n_dup_lines == 1 and out[2].clean_text == f"{good}\n{good}" and out[2].base_failed
    assert out[4].n_repeat_words == out[4].n_words == 120 and out[5].n_words == 0
    assert out[3].rules == ["navigation"] and not out[3].base_failed


def test_long_lines_of_clean_text_stay(spark):
    hindi, urdu, thai = "यह एक लंबा वाक्य है। ", "یہ ایک لمبا جملہ ہے۔ ", "นี่คือประโยคที่ยาว มาก "
    clean = [f"{prose(1)} She wrote the privacy policy, then asked us to click here. {prose(2)}", hindi * 20, urdu * 20, thai * 20]
    bad = ["Privacy Policy - Terms of Use", "Click here to sign up for news", "one, two " * 40, "menu ไทย " * 40]
    rows = [*enumerate(clean), *enumerate(bad, 10)]
    out = {r.doc_id: r.rules for r in quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [out[i] for i in range(4)] == [[]] * 4
    assert [out[i] for i in range(10, 14)] == [["boilerplate"], ["boilerplate"], ["punctuation"], ["punctuation"]]


def test_changed_numbers_and_names_still_leak(spark):
    ask = "Anna buys 5 apples and then 5 pears at the market before noon, how much does Anna pay?"
    items = spark.createDataFrame([(1, ask), (2, None)], "item_id long, text string")
    texts = [ask, ask.replace("5", "7").replace("Anna", "Paul"), ask.replace("5 pears", "8 pears"), None, prose(3)]
    rows = spark.createDataFrame([(i, f"So: {t} x" if t else t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.changed for r in decontamination.find_leaks(rows, items).collect()}
    assert got == {0: False, 1: True}
    assert decontamination.find_leaks(rows, items.limit(0)).count() == 0


def test_quote_beside_a_variant_leaks(spark):
    ask = "Anna buys 5 apples and then 5 pears at the market before noon, how much does Anna pay?"
    long = f"{ask} {prose(8, 23)}"
    mixed = long.replace("5 pears", "8 pears")  # no consistent values
    words = long.split()
    edited = " ".join([*words[:20], "really", *words[20:]])  # neither half alone is enough
    rows = [(1, f"{long} {long.replace('5', '7').replace('Anna', 'Paul')}"), (2, f"{mixed} {prose(1)} {long}"),
            (3, f"{mixed} {prose(1)} {edited}"), (4, mixed)]
    got = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame([(1, long)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.changed) for r in got) == [(1, False), (2, False), (3, False)]


def test_items_without_template_windows_leak_word_for_word(spark):
    items = ["What is the capital of France?", "12 + 30 - 4 = 38 and 7 * 6 = 42", "Anna met Paul, Maria and Tom in Rome, Italy."]
    rows = [(i, f'{prose(i)} "{x}" {prose(i + 9)}') for i, x in enumerate(items)]
    rows += [(8, "What is the capital of Spain?"), (9, "12 + 31 - 4 = 39 and 7 * 5 = 35"), (10, None), (11, "")]
    got = decontamination.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([*enumerate(items), (5, ""), (6, None)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.share, r.changed) for r in got) == [(i, i, 1.0, False) for i in range(3)]


def test_similar_texts_equal_brute_force(spark):
    pick, rows = random.Random(3), []
    for i in range(120):
        words = prose(i // 6, 120).split()
        for _ in range(pick.randrange(5)):
            words[pick.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, "two words"), (203, "two words")]

    def grams(text):
        words = (text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: grams(t) for i, t in rows}
    links = {i: sum(i != j and (len(a & b) >= 0.8 * len(a | b)) for j, b in sets.items()) for i, a in sets.items()}
    out = similarity.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r.doc_id: r.n_links for r in out}
    links[200] = links[201] = 1
    assert len(out) == len(rows) and sum(got.values()) >= 0.99 * sum(links.values())
    assert all(got[i] <= links[i] for i in got)


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(similarity, "TILE", 20)
    common = prose(0, 25)  # in all texts, which are otherwise different but for pairs of near copies
    rows = [(i, f"{common} {prose(i // 2 + 1, 105)} {i}") for i in range(120)]
    sets = spark.createDataFrame([(i, similarity.shingles(t, 5, similarity.Codes()).view("int64").tolist()) for i, t in rows],
                                 "text long, tokens array<long>")
    members = spark.createDataFrame([(7, i, 120) for i in range(120)], "path long, text long, n long")
    assert similarity.task_groups(members) == 120 * 6 // 20
    split = similarity.split_buckets(members, sets, 0.8, similarity.runs_for(0.999))
    assert split.where("path = 7").isEmpty()
    out = similarity.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in out} == {i: (i // 2 * 2, 1) for i in range(120)}


def test_later_copy_of_a_passage_goes(spark):
    block = f"{prose(1, 30)}\n{prose(2, 30)}"
    rows = [(1, f"{prose(3)}\n{block}\n{prose(4)}"), (2, f"{prose(5)}\n{block}"), (3, f"{prose(6)}\n{prose(1, 30)}"),
            (4, None), (5, "")]
    out = {r.doc_id: r for r in passages.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[2].clean_text == prose(5) and out[2].removed_lines == [1, 2]
    assert [out[i].clean_text for i in (1, 3, 4, 5)] == [dict(rows)[i] for i in (1, 3, 4, 5)]


def test_passages_go_wherever_an_earlier_document_holds_them(spark):
    lines = [prose(i, 30) for i in range(1, 4)]
    block = "\n".join(lines)
    rows = [(1, f"{prose(4)}\n{block}\n{prose(5)}\n{block}\n{prose(6)}"), (2, f"{prose(7)}\n{block}\n{prose(8)}"),
            # single lines of the next passage stand in earlier documents, the whole passage does not
            (3, f"{prose(11, 40)}\n{prose(9)}"), (4, f"{prose(12, 40)}\n{prose(10)}"),
            (5, f"{prose(13)}\n{prose(11, 40)}\n{prose(12, 40)}"), (6, f"{prose(14)}\n{prose(11, 40)}\n{prose(12, 40)}\n")]
    out = {r.doc_id: r.removed_lines for r in passages.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: [], 2: [1, 2, 3], 3: [], 4: [], 5: [], 6: [1, 2]}


def test_licence_notices(spark):
    rows = [(1, f"{prose(1)}\nLicensed under the Apache License, Version 2.0."), (2, "All rights reserved."),
            (3, "She passed her driving licence test in version 2 of the car."), (4, None), (5, prose(9))]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in got) == [(1, 1, "apache"), (2, 0, "reserved")]


def test_notices_unlike_the_examples_are_found(spark):
    notices = {"Use of this file is governed by the Mozilla Public License.": "mozilla",
               "This library is distributed under the European Union Public Licence 1.2.": "unknown",
               "The code in this repository is covered by the Eclipse Public License v2.0.": "eclipse",
               "You can use this module under the WTFPL.": "unknown",
               "Made available under the Open Database License: http://opendatacommons.org/licenses/odbl/1.0/.": "unknown",
               "This package is licensed under the Python Software Foundation License.": "unknown",
               "Source code licensed under the CDDL 1.1.": "unknown",
               "Permission is granted to anyone to use this software for any purpose, including commercial applications.": "zlib",
               "The documentation is licensed under the GNU Free Documentation License.": "unknown",
               "Copyright (c) 2019 Jane Roe. Licensed under the Microsoft Public License.": "unknown",
               "This software is licensed under the ISC License (see LICENSE.md).": "isc",
               "The author disclaims copyright to this source code.": "unknown"}
    other = ["He got a licence to sell fish at the market in 1999.", "Wir fahren mit dem Zug und mit dem Bus."]
    rows = [*enumerate([*notices, *other])]
    got = {r.doc_id: r.family for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) >= 0.9 * len(notices) and max(got) < len(notices), got
    assert all(got[i] in (family, "unknown") for i, family in enumerate(notices.values()) if i in got), got


def test_searches_return_every_row(docs):
    for find in (secrets.find_secrets, find_personal_data):
        assert find(docs).count() == docs.count() and find(docs.limit(0)).count() == 0


def test_ids_stay_as_they_are_and_different_texts_apart(spark):
    large = 2 ** 60 + 1
    rows = [(large, prose(1)), (None, prose(2)), (1, prose(3)), (1, prose(4)), (2, prose(3)), (None, prose(2)), (None, prose(6))]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)  # one batch holds a null id and a large one
    for found in (secrets.find_secrets(table), find_personal_data(table)):
        assert sorted(str(r.doc_id) for r in found.collect()) == sorted(str(r[0]) for r in rows)
    items = spark.createDataFrame([(large, prose(1)), (7, prose(2))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table, items).collect()} == {(large, large), (None, 7)}
    classes = Counter((r.doc_id, r.class_id, r.n_links) for r in similarity.similar_texts(table).collect())
    assert classes == Counter({(large, large, 0): 1, (None, None, 1): 2, (None, None, 0): 1, (1, 1, 1): 1, (2, 1, 1): 1, (1, 1, 0): 1})


def test_added_columns_leave_others_alone(spark):
    names = ("marked", "ends", "fingerprint", "judged", "measured", "lines", "in_words", "id", "places", "Marked_", "runs", "same")
    rows = spark.createDataFrame([(1, "hi", "ho", prose(1), *names)],
                                 f"doc_id long, prompt string, completion string, text string, {', '.join(f'{c} string' for c in names)}")
    for added in (chat.format_chats(rows), quality.clean_lines(rows), passages.remove_repeated_passages(rows)):
        assert tuple(added.select(*names).first()) == names


def test_wrapped_licence_texts_get_their_family(spark):
    texts = {"mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software.""", "apache": """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.""", "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""", "gpl": """This program is free software; you can redistribute it and/or modify it
under the terms of the GNU General Public License as published by the Free
Software Foundation; either version 2 of the License, or (at your option) any
later version."""}
    rows = [(i, f"{prose(i)}\n\n{text}\n\n{prose(i + 9)}") for i, text in enumerate(texts.values())]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in got) == [(i, 2, family) for i, family in enumerate(texts)]
