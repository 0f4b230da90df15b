"""What a regular expression demands of a text's trigrams.

A demand is a set of alternatives, each a set of trigrams that must all occur: every matching text satisfies one of
them. It is read off Python's own parse tree of the expression: literal text in a row demands its trigrams,
branches are alternatives, and whatever may be left out or can be anything demands nothing. Trigrams are three
bytes of UTF-8 with A-Z in lower case, as numbers.
"""

from __future__ import annotations

import re
from itertools import product
from re import _constants as op
from re import _parser as parser

Demand = frozenset[frozenset[int]]

ANYTHING: Demand = frozenset([frozenset()])
#: Longer lists of possible literals or alternatives are given up for a weaker demand, which is still right.
MAX_ALTERNATIVES = 64


def trigrams(literal: str) -> frozenset[int]:
    data = literal.encode().lower()
    return frozenset(int.from_bytes(data[at: at + 3], "big") for at in range(len(data) - 2))


def _fewest(alternatives) -> Demand:
    """Alternatives without those that demand more than another one."""
    kept: list[frozenset[int]] = []
    for one in sorted(set(alternatives), key=len):
        if not any(other <= one for other in kept):
            kept.append(one)
    return frozenset(kept) if len(kept) <= MAX_ALTERNATIVES else ANYTHING


def _both(one: Demand, other: Demand) -> Demand:
    if len(one) * len(other) > MAX_ALTERNATIVES:
        return max(one, other, key=lambda demand: min(map(len, demand)))
    return _fewest(a | b for a, b in product(one, other))


def _literals(kind, value) -> set[str] | None:
    """The texts that one node can stand for, where they are few."""
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and all(item[0] is op.LITERAL for item in value) and len(value) <= 8:
        return {chr(item[1]) for item in value}
    if kind is op.AT:
        return {""}
    if kind is op.SUBPATTERN:
        return _possible(value[-1])
    if kind is op.BRANCH:
        parts = [_possible(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 3 and (inner := _possible(value[2])) is not None:
        found = {"".join(parts) for times in range(value[0], value[1] + 1) for parts in product(inner, repeat=times)}
        return found if len(found) <= MAX_ALTERNATIVES else None
    return None


def _possible(nodes) -> set[str] | None:
    found = {""}
    for kind, value in nodes:
        part = _literals(kind, value)
        if part is None or len(found) * len(part) > MAX_ALTERNATIVES:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def _demand(nodes) -> Demand:
    total, run = ANYTHING, {""}
    for kind, value in nodes:
        part = _literals(kind, value)
        if part is not None and len(run) * len(part) <= MAX_ALTERNATIVES:
            run = {a + b for a, b in product(run, part)}
            continue
        total = _both(total, _fewest(map(trigrams, run)))
        run = part or {""}
        if part is None:
            if kind is op.SUBPATTERN:
                total = _both(total, _demand(value[-1]))
            elif kind is op.BRANCH:
                total = _both(total, _fewest(one for branch in value[1] for one in _demand(branch)))
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0]:
                total = _both(total, _demand(value[2]))
    return _both(total, _fewest(map(trigrams, run)))


def demand(pattern: str) -> Demand:
    """The demand of ``pattern``; ``ANYTHING`` if a match needs no particular trigram."""
    return _demand(parser.parse(pattern, re.ASCII))
