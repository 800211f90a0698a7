"""Spans of secrets and personal data against plain expressions, on random strings made up for the test."""

import random
import re

from strata.llm import pii, secrets


def strings(parts: list[str], n: int):
    pick = random.Random(1)
    return ("".join(pick.choice(parts) for _ in range(pick.randint(0, 14))) for _ in range(n))


def test_automaton_finds_what_the_rules_match():
    scanner = secrets.Scanner.of(secrets.RULES).as_lists()
    patterns = [re.compile(rule.pattern) for rule in secrets.RULES]
    parts = ["password", "Secret", "api_key", "APIKEY", "=", ":", " ", '"', "AKIA", "ABCD1234EFGH", "deadbeef" * 2,
             "0123456789abcdef", "é", "\n", "xoxb-1", "eyJab", ".", "short", "longenough1",
             "-----BEGIN ", "PRIVATE KEY-----", "eyJa.eyJ"]
    for text in strings(parts, 5000):
        want = sorted((m.start(), i, m.end()) for i, rule in enumerate(secrets.RULES)
                      for m in patterns[i].finditer(text) if len(m[rule.part]) >= rule.least)
        assert secrets.find_spans(text, secrets.RULES, scanner) == [
            (secrets.RULES[i].kind, a, b) for a, i, b in want]


def test_long_runs_take_linear_time():
    scanner = secrets.Scanner.of(secrets.RULES).as_lists()
    text = "é " + "deadbeef" * 50_000 + " token=short token=" + "A1" * 50_000  # made up
    assert secrets.find_spans(text, secrets.RULES, scanner) == [("hex", 2, 400_002), ("assign", 400_015, 500_021)]


def test_exact_personal_data():
    rules = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in text.split(".")),
                "card": 13 <= len(digits) <= 19 and pii.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    parts = ["a", "b.c", "@", "@x.y", ".", "-", "1", "23", "255", "4111111111111111", " ", "+1", "(", ")", "é", "\n", "256"]
    for text in strings(parts, 20000):
        assert pii.exact_spans(text) == [(k, *m.span()) for k, r in rules.items() for m in re.finditer(r, text)
                                         if valid(k, m[0])]


def test_field_finds_unusual_forms_in_new_sentences():
    field = pii.fit(pii.LABELLED)
    for text, want in (("Reach me at (646) 555-0111 today", ["(646) 555-0111"]), ("Ring 555-0177.", ["555-0177"]),
                       ("It costs 3.99 in 2021", []), ("No digits here", [])):
        runs = [*pii.chains(text)]
        labels = field.decode([pii.features(text, run) for run in runs]) if runs else []
        assert [text[a:b] for _, a, b in pii.labelled_spans(text, runs, labels)] == want
