"""String expressions for byte-length truncation, normalization and blank-line detection."""


def truncate_to_bytes(text: str, max_bytes: int) -> str:
    """Truncate a string to at most ``max_bytes`` UTF-8 bytes without splitting a character.

    Counts the characters that start within the first ``max_bytes + 1`` bytes and drops the last.
    """
    num_chars = (
        f"length(cast(substring(cast({text} AS binary), 1, {max_bytes + 1}) AS string))"
    )
    return f"if(octet_length({text}) > {max_bytes}, substring({text}, 1, {num_chars} - 1), {text})"


def normalize_name(text: str) -> str:
    """Lowercase a name and trim surrounding spaces. No Unicode normalization is applied."""
    return f"lower(trim({text}))"


def has_content(line: str) -> str:
    """Check whether a line contains more than spaces and tabs. JSON records skip the regex."""
    return f"(startswith({line}, '{{') OR {line} RLIKE r'[^ \\t]')"
