"""Text operators against plain Python versions, on texts made up for the test."""

import hashlib
import random
import re
import zlib

import pytest

from strata.llm import chat, passages, pii, quality, queries

PARTS = ["one", "two", "three", "Ünder", "#5", "a|b", "\x1c", " ", " ", "  ", "\t", "\n", "\n", "\r\n", "\x0b", "😀", "一二", "$"]


def texts(n: int, seed: int, longest: int = 90) -> list[str | None]:
    pick = random.Random(seed)
    return [None, "", " \n\t"] + ["".join(pick.choice(PARTS) + pick.choice(["", " "]) for _ in range(pick.randrange(longest)))
                                 for _ in range(n)]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(spark):
    rows = [*enumerate(texts(300, 1)), (900, "same three words " * 40)]
    got = quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r in got:
        text = dict(rows)[r.doc_id] or ""
        found = words(text)
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        want = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (len(found) < 50 or 100 * len(repeated) > 50 * len(found))
    assert len(got) == len(rows)


def test_conversation_digests(spark):
    pick = random.Random(2)
    marks = ["<|im_end|>", "</s>", r"<\/s>", "[INST]", "[/INST]", r"[\\/INST]", "<|", "|>", "hello", "\n", "😀", "<", "\\", " "]
    rows = [(c, t, pick.choice(["user", "assistant", "system"]), pick.choice([None, "", *[
        "".join(pick.choice(marks) for _ in range(pick.randrange(1, 9))) for _ in range(4)]]))
        for c in range(80) for t in range(pick.randrange(1, 7))]
    got = chat.chat_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)).collect()
    assert len(got) == 80
    for r in got:
        turns = [(role, text or "") for c, _, role, text in rows if c == r.conv_id]
        trained = "".join(text for role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_shard_columns(spark, scratch):
    rows = [*enumerate(texts(100, 3))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/sharded/documents.parquet")
    got = {r.doc_id: r for r in queries.shard_documents(spark, f"{scratch}/sharded").collect()}
    for i, text in rows:
        data = (text or "").encode()
        assert (got[i].size, got[i].text_crc32) == (len(data) + 8, zlib.crc32(data))
    counts = [sum(r.shard == s for r in got.values()) for s in range(24)]
    assert len(got) == len(rows) == sum(counts) and max(counts) - min(counts) <= 1


def test_passages_equal_comparison_of_all_runs(spark):
    pick = random.Random(4)
    lines = [" ".join(f"w{i}" for _ in range(pick.randrange(0, 30))) for i in range(12)]
    rows = [(i, "\n".join(pick.choice(lines) for _ in range(pick.randrange(1, 12)))) for i in range(60)]

    def runs(text: str) -> dict[tuple[str, ...], set[int]]:
        """All runs of lines with 50 words or more that are no longer than they must be, and the places of each."""
        parts, found = text.split("\n"), {}
        for a in range(len(parts)):
            for b in range(a + 1, len(parts) + 1):
                sizes = [len(words(x)) for x in parts[a:b]]
                if sum(sizes) >= 50:
                    found.setdefault(tuple(parts[a:b]), set()).update(range(a, b))
        return found

    got = {r.doc_id: r for r in passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    earlier: set[tuple[str, ...]] = set()
    for i, text in rows:
        own = runs(text)
        gone = {at for run, places in own.items() if run in earlier for at in places}
        assert set(got[i].removed_lines) == gone, i
        assert got[i].clean_text == (text if not gone else "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone))
        earlier |= own.keys()


@pytest.mark.parametrize("seed", [1, 2])
def test_field_finds_most_personal_data_in_unseen_sentences(seed):
    """Recall of phone numbers in forms that the exact rules do not know, and false finds among other numbers."""
    pick, field = random.Random(seed), pii.fit(pii.LABELLED)

    def number(form: str) -> str:
        return re.sub("9", lambda _: str(pick.randrange(2, 10)), form)

    frames = ["You may reach us at {} all day.", "Her number is {}, she said.", "For tickets phone {} now.", "{} is my phone."]
    plain = ["They sold {} units in spring.", "About {} people came.", "It was {} in the morning.", "See page {} for more."]
    found = wrong = 0
    for _ in range(200):
        for frame, form, personal in ((pick.choice(frames), pick.choice(["(999) 555-0199", "555-0199", "999-555-0199", "999.555.0199"]), True),
                                      (pick.choice(plain), pick.choice(["999", "9,999", "9.9", "99:99", "19999"]), False)):
            value = number(form)
            text = frame.format(value)
            runs = [*pii.chains(text)]
            spans = [text[a:b] for _, a, b in pii.labelled_spans(text, runs, field.decode([pii.features(text, run) for run in runs]))]
            found += personal and value in spans
            wrong += not personal and bool(spans)
    assert found >= 180 and wrong <= 10, (found, wrong)
