"""Regular expressions compiled together into one minimal deterministic automaton over bytes."""

from re import _constants as ops
from re import _parser as parser
from typing import NamedTuple

import numpy as np


class Nfa:
    """States joined by byte sets; ``free`` holds moves that read nothing."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, node, start: int) -> int:
        """Add what a parsed expression matches after ``start``; returns its last state."""
        for op, value in node:
            if op is ops.SUBPATTERN:
                start = self.add(value[-1], start)
            elif op is ops.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, start)].append(end)
                start = end
            elif op is ops.MAX_REPEAT:
                low, high, body = value
                for _ in range(low):
                    start = self.add(body, start)
                if high is ops.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(body, loop)].append(loop)
                    start = loop
                else:
                    ends = [start := self.add(body, start) if i else start for i in range(high - low + 1)]
                    start = self.state()
                    for end in ends:
                        self.free[end].append(start)
            else:
                end = self.state()
                self.moves[start].append((byte_set(op, value), end))
                start = end
        return start

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def byte_set(op, value) -> frozenset[int]:
    if op is ops.LITERAL:
        return frozenset([value])
    if op is ops.IN:
        return frozenset(b for kind, v in value for b in (
            range(v[0], v[1] + 1) if kind is ops.RANGE else [v]))
    raise ValueError(f"{op} is not supported in a rule")


class Automaton(NamedTuple):
    """``kinds`` translates bytes to columns. ``table[state + column]`` is the next state, and a scan
    starts at ``begin``. A state from ``first`` on ends a match; ``found[state // width]`` has a bit for each
    pattern that it ends, ``live`` one for each that it may still end later on."""
    kinds: bytes
    width: int
    table: np.ndarray
    found: np.ndarray
    live: np.ndarray
    begin: int
    first: int

    def as_lists(self) -> "Automaton":
        """The same with lists, which a loop reads faster; arrays travel to the workers better."""
        return self._replace(table=self.table.tolist(), found=self.found.tolist(), live=self.live.tolist())


def compile_rules(patterns: list[str], anywhere: bool = True) -> Automaton:
    """An automaton that looks for all ``patterns`` at once: ``anywhere``, or only from where a scan starts.

    Patterns use ASCII literals, sets, groups, alternatives and repeats. Subset construction makes the
    automaton deterministic, and merging states that no input tells apart makes it minimal.
    """
    nfa = Nfa()
    begin = nfa.state()
    ends = [nfa.add(parser.parse(p), begin) for p in patterns]
    # Bytes that no pattern tells apart share a column.
    sets = list({chars for moves in nfa.moves for chars, _ in moves})
    kinds: dict[tuple, int] = {}
    column = [kinds.setdefault(tuple(b in chars for chars in sets), len(kinds)) for b in range(256)]
    sample = [column.index(k) for k in range(len(kinds))]

    root, again = nfa.closure([begin]), {begin} if anywhere else set()
    numbers, todo, rows = {root: 0}, [root], []
    for states in todo:
        row = []
        for byte in sample:
            after = nfa.closure({*again, *(end for s in states for chars, end in nfa.moves[s] if byte in chars)})
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append(numbers[after])
        rows.append(row)
    rows = np.array(rows)
    found = np.array([sum(1 << i for i, end in enumerate(ends) if end in states) for states in numbers])

    group, n = np.unique(found, return_inverse=True)[1], 0
    while group.max() + 1 > n:
        n = group.max() + 1
        group = np.unique(np.column_stack([group, group[rows]]), axis=0, return_inverse=True)[1].ravel()
    one = np.unique(group, return_index=True)[1]
    order = sorted(range(n), key=lambda g: (found[one[g]] > 0, g != group[0]))
    place = np.argsort(order)
    marks = found[one[order]]
    after = place[group[rows[one[order]]]]
    live, before = marks, None
    while not np.array_equal(live, before):
        live, before = live | np.bitwise_or.reduce(live[after], axis=1), live
    width = len(sample)
    return Automaton(bytes(column), width, (after * width).ravel().astype(np.int32), marks, live,
                     int(place[group[0]]) * width, int((marks == 0).sum()) * width)


def rules_in(data: bytes, scan: Automaton) -> int:
    """A bit for each pattern that occurs in ``data``, found in one pass over its bytes."""
    table, first = scan.table, scan.first
    state, rules = scan.begin, 0
    for column in data.translate(scan.kinds):
        state = table[state + column]
        if state >= first:
            rules |= scan.found[state // scan.width]
    return rules


def spans_in(data: bytes, scan: Automaton, rules: int) -> list[tuple[int, int, int]]:
    """(start, rule, end) of every match, for an automaton that matches from where a scan starts.

    Each rule takes its leftmost match, as long as it can be, and goes on behind it. The automaton holds the patterns of
    all ``rules`` and then, in the same order, those of matches that are long enough; other matches are dropped, but
    the search goes on behind them all the same. A scan ends once no rule that is free at its start can match.
    """
    table, found, live, width = scan.table, scan.found, scan.live, scan.width
    columns = data.translate(scan.kinds)
    spans, taken, free = [], [0] * rules, (1 << rules) - 1
    for start in range(len(columns)):
        if start in taken:
            free = sum(1 << i for i in range(rules) if taken[i] <= start)
        state, ends = scan.begin, {}
        for at in range(start, len(columns)):
            state = table[state + columns[at]]
            here = state // width
            if not live[here] & free:
                break
            if found[here] & free:
                ends[found[here]] = at + 1
        for i in range(rules) if ends else ():
            end, kept = max(((end, bits >> rules + i & 1) for bits, end in ends.items() if bits >> i & 1), default=(0, 0))
            if end and free >> i & 1:
                taken[i] = end
                free &= ~(1 << i)
                if kept:
                    spans.append((start, i, end))
    return spans
