"""Find personal data with exact rules and a linear-chain conditional random field."""

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import joined_spans

KINDS = ("email", "ip", "card", "phone")
LABELS = ("O", *(f"{part}-{kind}" for kind in KINDS for part in "BI"))

# Labelled sentences; {kind:text} marks personal data. All names and numbers are made up.
LABELLED = """
Write to {email:jo.doe7@mail.example.com} before Monday 12.
My new address is {email:k_lee99@post.example.org}, please use it.
Mail {email:info2@shop.example.net}; we answer in 3 days.
Contact:{email:a.b1@example.com} or visit room 14.
The server {ip:10.20.30.40} answered 200 times.
Login from {ip:192.168.7.15}, port 8080.
Host {ip:172.16.254.1}: 3 errors in 24 hours.
Blocked {ip:203.0.113.77} after 5 tries.
Release 2.4.1 replaces 2.3.9 and runs 15% faster.
Licensed under version 2.0. of 2004.
See chapter 3.2.1 on page 117.
Pay with {card:4111 1111 1111 1111} today.
Card {card:5500-0000-0000-0004} expires 09/27.
His card number {card:4012888888881881} was refused.
Cards {card:7453331478932888} {card:4040723862551182} are blocked.
They stored {card:3782 822463 10005} in plain text.
The number {card:6011000990139424} is on the slip.
Charge {card:4929123412341234}, please.
Old card {card:9487333113879819} was replaced in 2019.
Call {phone:+1 (415) 555-0132} after 6 pm.
Call {phone:(212) 555-0187} or {phone:(212) 555-0188} for help.
Ring {phone:555-0143} and ask for Ann.
Her phone is {phone:+44 20 7946 0958} now.
Dial {phone:+49-30-901820} in the morning.
Fax {phone:212-555-0199}, room 305.
Office {phone:212.555.0142} is open 24/7.
Phone {phone:+33 1 99 00 12 34} rang 3 times.
In 1999 we sold 12,500 units at $3.50 each.
Population rose from 8,336,817 to 8,804,190 by 2020.
The match ended 3-1 in front of 45000 fans.
On 2021-03-15 at 10:45 the 2nd train left track 9.
Order 10023 was shipped on 12/05/2020.
It is 384400 km away, or 1.28 light seconds.
Add 250 g flour, 2 eggs and 1/2 l milk.
Samples 1 2 3 4 5 6 7 8 9 10 were lost.
Table 12: 0.13 0.27 0.55 0.91 0.99
The id cd28d6e89c6a198f69a0 has 20 signs.
Commit be3e00fc36480de2bd5ce366b517da60fb69e070 broke 2 tests.
Key 93af0473184cf29a1677cffcd988d7c654313a3b is 40 signs long.
Results improved by 10-15 percent in 2018-2019.
Flight LH400 lands at 13.40 at gate B22.
""".strip().split("\n")

FILLED = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*")  # a word with a digit or @
WORD_BEFORE = re.compile(r"([^\x20\x09-\x0D]*)[\x20\x09-\x0D]*$")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, leftmost first. Each @ is looked at once, so long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        else:
            done = max(done, at)
        at = text.find("@", max(at + 1, done))


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of well-formed personal data, by kind and start."""
    spans = [("email", *span) for span in emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(
        len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    return spans + [("phone", *m.span()) for m in PHONE.finditer(text)
                    if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15]


def chains(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or @.

    Personal data of the kinds here never spans a word without either, so such a word always has label O
    and splits the chain: decoding the runs one by one gives what decoding the whole text would.
    """
    run: list[tuple[int, int]] = []
    for m in FILLED.finditer(text):
        if run and text[run[-1][1]:m.start()] != " ":
            yield run
            run = []
        run.append(m.span())
    if run:
        yield run


def shape(word: str) -> str:
    return re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "9", word))


def features(text: str, run: list[tuple[int, int]]) -> list[list[str]]:
    """Word-shape features of each word in a run."""
    words = [text[a:b].strip(",;:!?\"'") for a, b in run]
    before = WORD_BEFORE.search(text[max(0, run[0][0] - 30):run[0][0]])[1].lower()
    shapes = [re.sub(r"(a)\1+", r"\1", shape(w)) for w in words]
    short = [re.sub(r"(.)\1+", r"\1", s).rstrip(".") for s in shapes]
    out = []
    for i, word in enumerate(words):
        digits = sum(c.isdigit() for c in word)
        near = [short[j] if 0 <= j < len(words) else "-" for j in (i - 1, i + 1)]
        out.append(["", f"shape {shapes[i].rstrip('.')[:24]}", f"short {short[i][:24]}", f"digits {min(digits, 20)}",
                    f"at {'@' in word[1:]}", f"dots {min(word.rstrip('.').count('.'), 4)}", f"before {near[0][:24]}",
                    f"after {near[1][:24]}", f"lead {before if i == 0 else ''}", f"long {word.isdigit() and digits >= 13}"])
    return out


class Field:
    """A linear-chain conditional random field: weights for (feature, label) and (label, next label)."""

    def __init__(self, index: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.index, self.weights, self.moves = index, weights, moves

    def scores(self, runs: list[list[list[str]]]) -> list[np.ndarray]:
        last = len(self.index)  # the row of zeros, for features never seen
        return [self.weights[[[self.index.get(f, last) for f in word] for word in run]].sum(1) for run in runs]

    def decode(self, runs: list[list[list[str]]]) -> list[list[int]]:
        """The best labels of each run, by the Viterbi algorithm over all runs side by side."""
        order = sorted(range(len(runs)), key=lambda i: -len(runs[i]))
        scores = self.scores([runs[i] for i in order])
        lengths = np.array([len(s) for s in scores])
        best = np.stack([s[0] for s in scores]) + self.moves[0]
        back = []
        for t in range(1, lengths[0]):
            n = int((lengths > t).sum())  # the longest runs come first
            through = best[:n, :, None] + self.moves
            back.append(through.argmax(1))
            best[:n] = through.max(1) + np.stack([s[t] for s in scores[:n]])
        out: list[list[int]] = [[]] * len(runs)
        for i, run in enumerate(order):
            labels = [int((best[i] + self.moves[:, 0]).argmax())]
            for t in range(lengths[i] - 2, -1, -1):
                labels.append(int(back[t][i, labels[-1]]))
            out[run] = labels[::-1]
        return out


def fit(sentences: list[str], rounds: int = 150, rate: float = 0.5, decay: float = 0.002) -> Field:
    """Train by gradient ascent on the likelihood of a small table of labelled sentences."""
    runs, labels = [], []
    for sentence in sentences:
        text, marks = "", []
        for kind, inside, outside in re.findall(r"\{(\w+):([^}]*)\}|([^{]+)", sentence):
            if kind:
                marks.append((kind, len(text), len(text) + len(inside)))
            text += inside or outside
        for run in chains(text):
            runs.append(features(text, run))
            labels.append([next((LABELS.index(f"{'B' if a <= start or i == 0 else 'I'}-{kind}")
                                 for kind, start, end in marks if a < end and b > start), 0)
                           for i, (a, b) in enumerate(run)])
    index = {f: i for i, f in enumerate(sorted({f for run in runs for word in run for f in word}))}
    n = len(LABELS)
    field = Field(index, np.zeros((len(index) + 1, n)), np.zeros((n, n)))
    for i, label in enumerate(LABELS):  # a part inside needs one before it
        if label[0] == "I":
            field.moves[[j for j in range(n) if LABELS[j][2:] != label[2:]], i] = -1e3
    ids = [np.array([[index[f] for f in word] for word in run]) for run in runs]
    for _ in range(rounds):
        slope, turn = -decay * field.weights, -decay * field.moves * (field.moves > -1e2)
        for run, want, scores in zip(ids, labels, field.scores(runs)):
            alpha, beta = [scores[0] + field.moves[0]], [field.moves[:, 0]]
            for s in scores[1:]:
                alpha.append(np.logaddexp.reduce(alpha[-1][:, None] + field.moves, 0) + s)
            for s in scores[:0:-1]:
                beta.append(np.logaddexp.reduce(field.moves + s + beta[-1], 1))
            beta.reverse()
            total = np.logaddexp.reduce(alpha[-1] + beta[-1])
            for t, label in enumerate(want):
                miss = np.eye(n)[label] - np.exp(alpha[t] + beta[t] - total)
                np.add.at(slope, run[t], miss / len(run[t]))
                if t:
                    both = np.exp(alpha[t - 1][:, None] + field.moves + scores[t] + beta[t] - total)
                    turn -= both
                    turn[want[t - 1], label] += 1
        field.weights += rate * slope
        field.moves += 0.1 * turn
    return field


def labelled_spans(text: str, runs: list[list[tuple[int, int]]], labels: list[list[int]]) -> list[tuple]:
    """Spans of the labelled words, without punctuation around them."""
    spans = []
    for run, marks in zip(runs, labels):
        open_kind = None
        for (a, b), mark in zip(run, marks):
            kind = LABELS[mark][2:]
            if LABELS[mark][0] == "I" and kind == open_kind:
                spans[-1][2] = b
            elif kind:
                spans.append([kind, a, b])
            open_kind = kind
    out = []
    for kind, a, b in spans:
        if core := re.search(r"[(+]?\w.*\w", text[a:b], re.S):
            out.append((kind, a + core.start(), a + core.end()))
    return out


def find_personal_data(docs: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """Personal data in the whole ``text`` of every document.

    Exact rules find well-formed addresses, card numbers and phone numbers. A conditional random field over
    word shapes, trained from ``labelled`` (default: :data:`LABELLED`), adds spans that the rules miss and that
    overlap none of theirs.

    Returns (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans): counts of the rules' spans, their
    SHA-256, and all spans as ``kind:start:end`` in code points, joined by commas. A null text is empty. Every
    input row gives one row, also repeated ones. Each task holds one batch of rows at a time.
    """
    field = fit(labelled or LABELLED)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or "" for text in batch.text]
            runs = [[*chains(text)] for text in texts]
            flat = [features(text, run) for text, own in zip(texts, runs) for run in own]
            labels = iter(field.decode(flat) if flat else [])
            rows = []
            for text, own in zip(texts, runs):
                base = exact_spans(text) if own else []
                more = [s for s in labelled_spans(text, own, [next(labels) for _ in own])
                        if not any(s[1] < end and s[2] > start for _, start, end in base)]
                rows.append([*(sum(s[0] == kind for s in base) for kind in KINDS),
                             hashlib.sha256(joined_spans(base).encode()).hexdigest(),
                             joined_spans(sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1])))])
            out = pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])
            out.insert(0, "doc_id", batch.doc_id.to_numpy())
            yield out

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    found = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(  # pandas would round long ids
        search, f"doc_id string, {counts}, base_sha256 string, spans string")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
