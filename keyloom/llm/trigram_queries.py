"""Boolean trigram queries that every match of a regular expression must satisfy.

The analysis follows Russ Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams
are lowercased and restricted to ASCII, so a query is valid regardless of the regex flags.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser

# Exact-match sets that would exceed this size are converted to a query instead of expanded further.
_MAX_STRINGS = 32
_MAX_CLASS = 8


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR of trigrams and subqueries."""

    needs_all: bool
    terms: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query and its subqueries."""
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a trigram query that any text containing a match for ``pattern`` must satisfy.

    Returns :data:`MATCH_ALL` if no constraint can be derived, or if Java and Python parse the
    pattern differently.
    """
    if re.search(r"\\[v0]|&&|\[[^\]]*\[|\(\?[a-z]*x", pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore"):
            return _as_query(_analyze_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | TrigramQuery:
    """Return the exact-match set of concatenated regex nodes if it is small, otherwise a query."""
    required, strings = [], {""}
    for node in nodes:
        match_info = _part(*node)
        if isinstance(match_info, TrigramQuery):
            required += [_as_query(strings), match_info]
            strings = {""}
        elif len(strings) * len(match_info) > _MAX_STRINGS:
            required.append(_as_query(strings))
            strings = match_info
        else:
            strings = {prefix + suffix for prefix in strings for suffix in match_info}
    return _all_of([*required, _as_query(strings)]) if required else strings


def _part(opcode, argument) -> set[str] | TrigramQuery:
    match str(opcode):
        case "LITERAL" if argument < 0x80:
            return {chr(argument).lower()}
        case "RANGE" if argument[1] < 0x80:
            return {
                chr(code_point).lower()
                for code_point in range(argument[0], argument[1] + 1)
            }
        case "IN":
            members = _analyze_alternation([_part(*member) for member in argument])
            return (
                members
                if isinstance(members, set) and len(members) <= _MAX_CLASS
                else MATCH_ALL
            )
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {""}
        case "SUBPATTERN":
            return _analyze_sequence(argument[-1])
        case "ATOMIC_GROUP":
            return _analyze_sequence(argument)
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_count, max_count, body = argument
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([{""}, _analyze_sequence(body)])
            repeated = _analyze_sequence(list(body) * min(min_count, 3))
            return repeated if min_count == max_count <= 3 else _as_query(repeated)
    return MATCH_ALL


def _analyze_alternation(
    branches: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    term_sets = (query.terms if query.needs_all else {query} for query in queries)
    return TrigramQuery(True, frozenset().union(*term_sets))


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    """OR the queries, dropping redundant branches whose terms are a superset of another's."""
    branches = {_all_of([query]) for query in queries}
    minimal = {
        branch
        for branch in branches
        if not any(other.terms < branch.terms for other in branches)
    }
    return (
        minimal.pop() if len(minimal) == 1 else TrigramQuery(False, frozenset(minimal))
    )
