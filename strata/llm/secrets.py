"""Find secrets in texts with one automaton for all rules."""

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.automaton import Automaton, compile_rules, rules_in, spans_in
from strata.llm.text import joined_spans


class Rule(NamedTuple):
    """``pattern`` matches a candidate; group ``part`` must have ``least`` characters."""
    kind: str
    pattern: str
    part: int = 0
    least: int = 0

    def long_enough(self, more: str = ",") -> str:
        """The pattern with its last repeat bounded below, so that it matches long candidates only.

        Without ``more``, it ends as soon as a candidate is long enough."""
        if not self.least:
            return self.pattern
        head, last = re.fullmatch(r"(.*?)(\[[^\]]+\])\+(\)?)", self.pattern).group(1, 2)
        fixed = len(head) if not self.part else 0
        return f"{head.rpartition('(')[0] if self.part else head}{last}{{{self.least - fixed}{more}}}"


def either_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


NAMES = "|".join(map(either_case, ("password", "passwd", "secret", "token", "api_?key")))
RULES = (
    Rule("assign", f"({NAMES})" + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+"),
    Rule("chat_token", r"xox[abprs]-[0-9A-Za-z-]+"),
)
BASE = 3  # the first rules, which have counts of their own


class Scanner(NamedTuple):
    """``search`` sees in one pass over the bytes of a text which lines hold a secret; ``match`` says where."""
    search: Automaton
    match: Automaton

    @classmethod
    def of(cls, rules: tuple[Rule, ...]) -> "Scanner":
        return cls(compile_rules([rule.long_enough("") for rule in rules]),
                   compile_rules([*(rule.pattern for rule in rules), *(rule.long_enough() for rule in rules)], anywhere=False))

    def as_lists(self) -> "Scanner":
        return Scanner(self.search.as_lists(), self.match.as_lists())


def find_spans(text: str, rules: tuple[Rule, ...], scanner: Scanner) -> list[tuple]:
    """(kind, start, end) in code points, by start and then in the order of the rules; no rule matches across lines."""
    spans, offset = [], 0
    for line in text.split("\n"):
        data = line.encode("utf-8", "surrogatepass")
        if rules_in(data, scanner.search):
            for start, i, end in spans_in(data, scanner.match, len(rules)):
                before = start if line.isascii() else len(data[:start].decode("utf-8", "surrogatepass"))
                spans.append((rules[i].kind, offset + before, offset + before + end - start))  # a secret is ASCII
        offset += len(line) + 1
    return spans


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in the whole ``text`` of every document.

    Returns (doc_id, n_assign, n_access, n_hex, base_sha256, spans): counts of the first three kinds, the
    SHA-256 of their spans, and all spans as ``kind:start:end`` joined by commas. A null text is empty.
    Every input row gives one row, also repeated ones. Matches that are too short are dropped, and the
    search goes on behind them. Each task reads one batch of rows at a time.
    """
    scanner = Scanner.of(rules)
    base = [rule.kind for rule in rules[:BASE]]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lists = scanner.as_lists()
        for batch in batches:
            rows = []
            for text in batch.text:
                spans = find_spans(text or "", rules, lists)
                own = [s for s in spans if s[0] in base]
                rows.append([*(sum(s[0] == kind for s in own) for kind in base),
                             hashlib.sha256(joined_spans(own).encode()).hexdigest(), joined_spans(spans)])
            out = pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in base), "base_sha256", "spans"])
            out.insert(0, "doc_id", batch.doc_id.to_numpy())
            yield out

    counts = ", ".join(f"n_{kind} long" for kind in base)
    found = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(  # pandas would round long ids
        search, f"doc_id string, {counts}, base_sha256 string, spans string")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
