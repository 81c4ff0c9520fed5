"""Derive the trigrams that a text must contain to match a regular expression (based on Cox, 2012).

A trigram is three UTF-8 bytes with ASCII letters lowercased, so queries are case-insensitive. A query may produce
false positives, but never false negatives.
"""

import re
from collections.abc import Iterable
from re import _parser as syntax

# A single trigram, an ("and" | "or", subqueries) tuple, or None, which matches every text.
Query = bytes | tuple[str, tuple] | None

_MAX_EXACT_STRINGS = 16
_MAX_CHAR_CLASS_SIZE = 6
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a pattern matched with ``re.ASCII``, or return None if it requires no trigrams."""
    return _required_trigrams_query(*_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def trigrams_of(query: Query) -> set[bytes]:
    if isinstance(query, tuple):
        return set().union(*map(trigrams_of, query[1]))
    return {query} if query else set()


def _analyze_sequence(nodes: Iterable) -> tuple[set[bytes] | None, Query]:
    """Return ``(exact_strings, None)`` if the possible matches are few enough to enumerate, else ``(None, query)``."""
    exact_strings, clauses = {b""}, []
    for node_strings, query in map(_analyze_node, nodes):
        if (
            node_strings is not None
            and len(exact_strings) * len(node_strings) <= _MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_strings
            }
        else:
            clauses += [_required_trigrams_query(exact_strings, None), query]
            exact_strings = node_strings or {b""}
    return (
        (
            None,
            _combine_queries(
                "and", [*clauses, _required_trigrams_query(exact_strings, None)]
            ),
        )
        if clauses
        else (exact_strings, None)
    )


def _analyze_node(node: tuple) -> tuple[set[bytes] | None, Query]:
    opcode, operand = node
    if opcode is syntax.LITERAL:
        return {_to_lowercase_bytes(operand)}, None
    if (
        opcode is syntax.IN
        and len(operand) <= _MAX_CHAR_CLASS_SIZE
        and all(op is syntax.LITERAL for op, _ in operand)
    ):
        return {_to_lowercase_bytes(code_point) for _, code_point in operand}, None
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}, None
    if opcode is syntax.SUBPATTERN and not operand[1] & re.UNICODE:
        return _analyze_sequence(operand[-1])
    if opcode is syntax.BRANCH:
        branches = [_analyze_sequence(branch) for branch in operand[1]]
        if all(exact_strings is not None for exact_strings, _ in branches):
            return set().union(*(exact_strings for exact_strings, _ in branches)), None
        return None, _combine_queries(
            "or", [_required_trigrams_query(*branch) for branch in branches]
        )
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, subpattern = operand
        exact_strings, query = _analyze_sequence(subpattern)
        if exact_strings is not None and (min_repeats, max_repeats) == (0, 1):
            return exact_strings | {b""}, None
        return None, (
            _required_trigrams_query(exact_strings, query) if min_repeats else None
        )
    return None, None


def _required_trigrams_query(exact_strings: set[bytes] | None, query: Query) -> Query:
    if exact_strings is None:
        return query
    trigram_lists = (
        [string[i : i + 3] for i in range(len(string) - 2)]
        for string in sorted(exact_strings)
    )
    return _combine_queries(
        "or", [_combine_queries("and", trigrams) for trigrams in trigram_lists]
    )


def _combine_queries(operator: str, queries: list[Query]) -> Query:
    if operator == "or" and None in queries:
        return None
    clauses = tuple(dict.fromkeys(query for query in queries if query is not None))
    return (operator, clauses) if len(clauses) > 1 else next(iter(clauses), None)


def _to_lowercase_bytes(code_point: int) -> bytes:
    return chr(code_point).encode(errors="surrogatepass").lower()
