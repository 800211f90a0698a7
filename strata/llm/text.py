"""Helpers for text in Python workers."""

import re

from strata.llm.columns import WORD

WORDS = re.compile(WORD)
OTHER_BLANKS = re.compile("[\x1c-\x1f\x85\xa0  -     　]")


def split_words(text: str | None) -> list[str]:
    """The words of a text: ``str.split`` where it agrees with :data:`WORD`."""
    text = text or ""
    return WORDS.findall(text) if OTHER_BLANKS.search(text) else text.split()


def joined_spans(spans: list[tuple]) -> str:
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
