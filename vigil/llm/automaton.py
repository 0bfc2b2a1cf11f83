"""Regular expressions compiled together into one small deterministic automaton over bytes.

Supported syntax: literals, escapes (``\\xHH`` and escaped characters), classes
with ranges, groups, ``|``, and the repeats ``? * + {n} {n,}``. ``compiled``
numbers the rules; a state accepts the rules that end there. Matches may start
anywhere, so one pass over the bytes finds the ends of all matches of all rules.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Automaton:
    """``moves[state, kind[byte]]`` is the next state; ``accepts[state]`` is a bitmask of rules; state 0 is the start."""

    kind: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray

    @property
    def resets(self) -> np.ndarray:
        """Bytes that no match holds: after them the automaton is in its start state, whatever came before."""
        return (self.moves == 0).all(axis=0)[self.kind]


class _Builder:
    """A nondeterministic automaton built while reading an expression."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.skips: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.skips.append([])
        return len(self.steps) - 1

    def build(self, node: tuple, start: int) -> int:
        """Add ``node`` behind ``start`` and return the state in which it ends."""
        kind, *parts = node
        if kind == "bytes":
            end = self.state()
            self.steps[start].append((parts[0], end))
            return end
        if kind == "all":
            for part in parts[0]:
                start = self.build(part, start)
            return start
        if kind == "any":
            end = self.state()
            for part in parts[0]:
                self.skips[self.build(part, start)].append(end)
            return end
        part, least, most = parts
        for _ in range(least):
            start = self.build(part, start)
        end = self.state()
        self.skips[start].append(end)
        if most is None:
            again = self.state()
            self.skips[start].append(again)
            last = self.build(part, again)
            self.skips[last] += [again, end]
        for _ in range(0 if most is None else most - least):
            start = self.build(part, start)
            self.skips[start].append(end)
        return end


def _parsed(rule: str) -> tuple:
    at = 0

    def symbol() -> int:
        nonlocal at
        c, at = rule[at], at + 1
        if c != "\\":
            return ord(c)
        c, at = rule[at], at + 1
        if c == "x":
            at += 2
            return int(rule[at - 2:at], 16)
        return ord({"n": "\n", "t": "\t", "r": "\r"}.get(c, c))

    def one() -> tuple:
        nonlocal at
        if rule[at] == "(":
            at += 1
            node = choice()
            at += 1
            return node
        if rule[at] != "[":
            return ("bytes", frozenset([symbol()]))
        at += 1
        chars: set[int] = set()
        while rule[at] != "]":
            low = symbol()
            if rule[at] == "-" and rule[at + 1] != "]":
                at += 1
                chars |= set(range(low, symbol() + 1))
            else:
                chars.add(low)
        at += 1
        return ("bytes", frozenset(chars))

    def sequence() -> tuple:
        nonlocal at
        parts = []
        while at < len(rule) and rule[at] not in "|)":
            part = one()
            if at < len(rule) and rule[at] in "?*+":
                part = ("repeat", part, *{"?": (0, 1), "*": (0, None), "+": (1, None)}[rule[at]])
                at += 1
            elif at < len(rule) and rule[at] == "{":
                least, comma, most = rule[at + 1:rule.index("}", at)].partition(",")
                part = ("repeat", part, int(least), int(most) if most else None if comma else int(least))
                at = rule.index("}", at) + 1
            parts.append(part)
        return ("all", parts)

    def choice() -> tuple:
        nonlocal at
        parts = [sequence()]
        while at < len(rule) and rule[at] == "|":
            at += 1
            parts.append(sequence())
        return ("any", parts)

    return choice()


def compiled(rules: list[str]) -> Automaton:
    """One minimal automaton for all ``rules``, by subset construction."""
    nfa = _Builder()
    start = nfa.state()
    ends = {nfa.build(_parsed(rule), start): 1 << i for i, rule in enumerate(rules)}

    # Bytes that every rule treats alike share a column.
    classes = {chars for steps in nfa.steps for chars, _ in steps}
    kinds: dict[tuple, int] = {}
    kind = np.array([kinds.setdefault(tuple(b in c for c in classes), len(kinds)) for b in range(256)], dtype=np.uint8)
    sample = [int(np.flatnonzero(kind == k)[0]) for k in range(len(kinds))]

    def closed(states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for x in nfa.skips[todo.pop()]:
                if x not in found:
                    found.add(x)
                    todo.append(x)
        return frozenset(found)

    first = closed({start})
    number, order, moves = {first: 0}, [first], []
    for states in order:
        row = []
        for byte in sample:
            to = closed({end for s in states for chars, end in nfa.steps[s] if byte in chars}) | first
            if to not in number:
                number[to] = len(order)
                order.append(to)
            row.append(number[to])
        moves.append(row)
    table = np.array(moves)
    accepts = np.array([sum({ends[s] for s in states if s in ends}) for states in order], dtype=np.int64)

    # Minimise: states stay together as long as they accept alike and move to states that stay together.
    group = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    _, shown = np.unique(group, return_index=True)
    place = np.argsort(np.argsort(np.where(np.arange(len(shown)) == group[0], -1, np.arange(len(shown)))))
    shown = shown[np.argsort(place)]
    return Automaton(kind, place[group[table[shown]]].astype(np.int32), accepts[shown])


_FEW = 64  # pieces


def scan(automaton: Automaton, data: np.ndarray, offsets: np.ndarray, piece: int = 1024) -> list[tuple[int, int, int]]:
    """Pieces of the texts ``data[offsets[d]:offsets[d + 1]]`` that hold the end of a match: (start, end, rules).

    Texts are cut behind bytes that no match can hold, about every ``piece``
    bytes, and the pieces take their steps side by side. A match lies within
    one piece.
    """
    if not len(data):
        return []
    after = np.flatnonzero(automaton.resets[data]) + 1
    marks = np.unique(np.concatenate([offsets, np.arange(0, len(data), piece)]))
    inner = np.searchsorted(after, marks)
    cuts = np.where(inner < len(after), after[np.minimum(inner, len(after) - 1)], len(data)) if len(after) else offsets
    bounds = np.unique(np.concatenate([offsets, cuts]))
    starts, sizes = bounds[:-1], np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    width = automaton.moves.shape[1]
    moves = (automaton.moves * width).ravel()
    symbols = automaton.kind[data]
    state = np.zeros(len(starts), dtype=moves.dtype)
    found = np.zeros(len(starts), dtype=np.int64)
    accepts = np.zeros(len(moves), dtype=np.int64)
    accepts[::width] = automaton.accepts
    running = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    few = int(np.searchsorted(-running, -_FEW, side="left"))
    for step, n in enumerate(running[:few].tolist()):
        state = moves[state[:n] + symbols[starts[:n] + step]]
        found[:n] |= accepts[state]
    # The few longest pieces go on one by one, which takes less time than array steps over so few.
    rest = np.flatnonzero(sizes > few)
    to, rules = (moves.tolist(), accepts.tolist()) if len(rest) else ([], [])
    for i in rest.tolist():
        at, hits = int(state[i]), 0
        for symbol in memoryview(symbols[starts[i] + few:starts[i] + sizes[i]]):
            at = to[at + symbol]
            hits |= rules[at]
        found[i] |= hits
    hit = np.flatnonzero(found)
    return sorted(zip(starts[hit].tolist(), (starts + sizes)[hit].tolist(), found[hit].tolist()))
