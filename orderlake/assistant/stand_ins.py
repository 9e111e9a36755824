"""Normalize filter literals so that statements differing only in those literals share one canonical form.

Spark's analysis of `city = 'Aldwick'` or `order_key IN (3, 5)` depends only on the literal types. Elsewhere the value
itself can affect validity, as in `GROUP BY 3`, `DATE '2024-02-30'` or a function argument. Literals are therefore
replaced only in the simple predicates at the start of the outermost WHERE clause; all other text is left unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.assistant.answers import JAVA_CALL
from orderlake.sources.tables import PUBLISHED_ORDERS

_MIN_BIGINT_LITERAL = 2**31

# Possessive quantifiers throughout prevent backtracking and stack overflows on long lists.
_STRING_LITERAL = r"(?:'[^'\\]*+')++"
_LITERAL = rf"(?:{_STRING_LITERAL}|(?<![\w.])[0-9]{{1,18}}+(?![^\s,);]))"
_COLUMN = rf"(?:[a-z_]\w*+\.)?(?:{'|'.join(PUBLISHED_ORDERS.columns)})(?![\w.])"
_CALL_ON_COLUMN = rf"[a-z_]\w*+\(\s*+{_COLUMN}\s*+\)"
_IN_LIST_PREFIX = rf"{_COLUMN}\s++(?:not\s++)?in\s*+\(\s*+"
_IN_LIST = rf"{_IN_LIST_PREFIX}{_LITERAL}(?:\s*+,\s*+{_LITERAL})*+(?=\s*+\))"
_OPERATOR = rf"(?:and|or|not|is|null|true|false|between|i?like(?=\s*+{_STRING_LITERAL}))(?![\w.])|[\s()=<>!]++"
_PREDICATE_TOKEN = (
    rf"(?i:{_IN_LIST}|{_LITERAL}|{_COLUMN}|{_CALL_ON_COLUMN}|{_OPERATOR})"
)

# Excludes subqueries, comments and escapes, any of which could cause the wrong WHERE to be matched.
_SELECT_BODY = (
    rf"""(?:{_STRING_LITERAL}|"[^"\\]*+"|`[^`]*+`|(?!select|where|--|/\*)[^'"`\\$])*+"""
)
_FILTERED_QUERY = (
    rf"(?is)\A(select{_SELECT_BODY}where(?=[\s(]))({_PREDICATE_TOKEN}*+)(.*)"
)
_WHERE_AFTER_TABLE = r"(?i)\sfrom\s++[\w.]++\s++(?:as\s++)?(?:\w++\s++)?where\z"


def stand_in(statement: Column) -> Column:
    """Replace filter literals with one placeholder per type. The result is valid if and only if the original is."""
    prefix, predicates, suffix = (
        F.regexp_extract(statement, _FILTERED_QUERY, group) for group in (1, 2, 3)
    )
    tokens = F.transform(
        F.regexp_extract_all(predicates, F.lit(_PREDICATE_TOKEN), 0), _replace_literals
    )
    # The Java call guard also matches inside literals, so leave those statements unchanged.
    is_replaceable = prefix.rlike(_WHERE_AFTER_TABLE) & ~statement.contains(JAVA_CALL)
    return F.when(
        is_replaceable, F.concat(prefix, F.array_join(tokens, ""), suffix)
    ).otherwise(statement)


def _replace_literals(piece: Column) -> Column:
    placeholders = F.array_distinct(
        F.transform(
            F.regexp_extract_all(piece, F.lit(_LITERAL), 0), _placeholder_literal
        )
    )
    replaced = F.concat(
        F.regexp_extract(piece, rf"(?i)\A{_IN_LIST_PREFIX}", 0),
        F.array_join(placeholders, ", "),
    )
    return F.when(piece.rlike(_LITERAL), replaced).otherwise(piece)


def _placeholder_literal(value: Column) -> Column:
    numeric_placeholder = F.when(
        value.try_cast("bigint") < _MIN_BIGINT_LITERAL, "0"
    ).otherwise(str(_MIN_BIGINT_LITERAL))
    return F.when(value.startswith("'"), "'x'").otherwise(numeric_placeholder)
