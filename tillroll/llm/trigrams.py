"""Boolean trigram queries derived from regular expressions.

A query is a list of clauses that must all hold; a clause is a set of alternatives,
each a set of trigrams that must all occur in the lower-cased text. A text that fails
the query cannot match the expression. An empty query demands nothing, so texts must
be scanned in full.
"""

from __future__ import annotations

from itertools import product
from re import _constants as sre
from re import _parser as sre_parser

Clause = frozenset[frozenset[str]]

#: Most literal strings that one stretch of an expression is expanded to.
MAX_STRINGS = 64


def _spellings(op, arg) -> set[str] | None:
    """All lower-case strings that one parsed item can match, or None if too many."""
    if op is sre.LITERAL:
        return {chr(arg).lower()}
    if op is sre.AT:
        return {""}
    if op is sre.IN:
        if any(kind is not sre.LITERAL for kind, _ in arg):
            return None
        return {chr(code).lower() for _, code in arg}
    if op is sre.SUBPATTERN:
        return _joined(arg[-1])
    if op is sre.BRANCH:
        parts = [_joined(branch) for branch in arg[1]]
        return None if None in parts else set().union(*parts)
    if op is sre.MAX_REPEAT and arg[1] == 1:
        once = _joined(arg[2])
        return None if once is None else once | ({""} if arg[0] == 0 else set())
    return None


def _joined(items) -> set[str] | None:
    out = {""}
    for op, arg in items:
        more = _spellings(op, arg)
        if more is None or len(out) * len(more) > MAX_STRINGS:
            return None
        out = {a + b for a, b in product(out, more)}
    return out


def _clause(strings: set[str]) -> list[Clause]:
    if any(len(s) < 3 for s in strings):
        return []
    return [frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)]


def _clauses(items) -> list[Clause]:
    out: list[Clause] = []
    run = {""}
    for op, arg in items:
        more = _spellings(op, arg)
        if more is not None and len(run) * len(more) <= MAX_STRINGS:
            run = {a + b for a, b in product(run, more)}
            continue
        out += _clause(run)
        run = {""}
        if op is sre.SUBPATTERN:
            out += _clauses(arg[-1])
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and arg[0] > 0:
            out += _clauses(arg[2])
    return out + _clause(run)


def trigram_query(pattern: str) -> list[Clause]:
    """The clauses that every text matching ``pattern`` fulfils."""
    return _clauses(sre_parser.parse(pattern))
