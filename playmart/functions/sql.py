"""Safe quoting of identifiers and Python values for Spark SQL."""

import datetime as dt
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | bool | dt.date) -> str:
    """Format a Python value as a SQL literal of the matching type."""
    if isinstance(value, str):
        # Unicode-escape dollar signs to prevent ``${name}`` variable substitution by the parser.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value:.17e}D"
    return str(value)


def is_in(value: str, constants: Iterable) -> str:
    """Build a ``value IN (...)`` predicate, or ``false`` if ``constants`` is empty."""
    in_list = ", ".join(literal(constant) for constant in constants)
    return f"{value} IN ({in_list})" if in_list else "false"


def fingerprint(columns: Iterable[str]) -> tuple[str, str]:
    """Return two 64-bit hash expressions that together fingerprint the values of ``columns``.

    Spark's hash skips nulls, so the positions of the nulls are hashed as well; otherwise
    ``('a', NULL)`` and ``(NULL, 'a')`` would collide.
    """
    quoted_names = list(map(quoted, columns))
    bits = [
        f"if({name} IS NULL, {1 << i % 63}L, 0L)" for i, name in enumerate(quoted_names)
    ]
    null_masks = [
        " | ".join(bits[start : start + 63]) for start in range(0, len(bits), 63)
    ]
    hash_args = ", ".join(quoted_names + null_masks)
    return f"xxhash64(1, {hash_args})", f"xxhash64(2, {hash_args})"
