"""Stages of the corpus pipeline on documents with missing and repeated ids."""

import corpus_pipeline
from tests.llm.test_tables import prose

SCHEMA = "doc_id long, text string"


def test_near_duplicates_keep_different_texts_whatever_their_ids(spark):
    rows = [(None, prose(1)), (None, prose(2)), (3, prose(3)), (3, prose(4)), (3, prose(4)), (4, prose(2)), (5, prose(3))]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, prose(1)), (4, prose(2)), (3, prose(3)), (3, prose(4))}
    assert len(kept) == 4


def test_leaks_go_by_text_whatever_their_ids(spark, scratch):
    spark.createDataFrame([(1, prose(1))], "item_id long, text string").write.parquet(f"{scratch}/leaks/benchmark.parquet")
    rows = [(None, prose(1)), (None, prose(2)), (3, prose(1)), (3, prose(4)), (5, None)]
    kept = corpus_pipeline.drop_leaks(spark, spark.createDataFrame(rows, SCHEMA), f"{scratch}/leaks").collect()
    assert {tuple(r) for r in kept} == {(None, prose(2)), (3, prose(4)), (5, None)}


# Names that the operators give to columns of their own.
EXTRA = ("words", "lines", "row", "same", "rules", "kept", "clean_text", "n_words", "draws", "target", "class_id", "shard", "slot", "order")


def test_every_stage_keeps_extra_columns(spark, scratch):
    spark.createDataFrame([(1, prose(99))], "item_id long, text string").write.parquet(f"{scratch}/extra/benchmark.parquet")
    rows = [(i, prose(i), f"s{i % 2}", *(f"{name} {i}" for name in EXTRA)) for i in range(12)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string, {', '.join(f'{c} string' for c in EXTRA)}")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, f"{scratch}/extra")
        last = name == "shards"
        assert sorted(out.columns) == sorted(docs.columns) and (last or out.columns == docs.columns)
        got = {tuple(r[c] for c in docs.columns if not last or c not in ("shard", "slot")) for r in out.collect()}
        want = {tuple(v for c, v in zip(docs.columns, r) if not last or c not in ("shard", "slot")) for r in rows}
        assert got == want if name != "source mix" else got and got <= want
        assert stage(spark, docs.limit(0), f"{scratch}/extra").count() == 0


def test_clean_text_sets_its_length(spark):
    menu = "Home | News | Sport | Weather | Travel"
    docs = spark.createDataFrame([(1, f"{menu}\n{prose(1)}", 0)], "doc_id long, text string, n_chars int")
    assert corpus_pipeline.keep_clean(spark, docs, "").first() == (1, prose(1), len(prose(1)))
