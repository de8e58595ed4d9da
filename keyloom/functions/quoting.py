"""SQL quoting and escaping for identifiers and literals that come from the data."""

from __future__ import annotations


def literal(value: str | int | None) -> str:
    """Return ``value`` as a SQL literal.

    ``${`` is also escaped, because Spark substitutes variables even inside string literals.
    """
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    escaped = (
        str(value).replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    )
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier. It may contain dots, quotes or backticks."""
    quoted = "`" + name.replace("`", "``") + "`"
    return f"IDENTIFIER({literal(quoted)})" if "${" in name else quoted


def let(name: str, value: str, body: str) -> str:
    """Return SQL for ``body`` with ``name`` bound to ``value``, which is evaluated only once.

    Uses ``aggregate`` on an empty array. ``transform`` would also work, but deep-copies its result.
    """
    return f"aggregate(array(), {value}, (_bound, _unused) -> _bound, {name} -> {body})"
