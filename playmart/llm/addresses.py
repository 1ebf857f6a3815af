"""Column expressions for URL components. Each is empty if the URL has no ``://``."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
)

_URL_PATTERN = r"(?s)://([^/?#]*)(([^?#]*).*)"

# Second-level labels that form a public suffix under a country-code TLD, as in "co.uk".
_SECOND_LEVEL_LABELS = ("ac", "co", "com", "edu", "gob", "gouv", "gov", "net", "org")


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the host, from ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_relative_url(url: Column) -> Column:
    """Extract the path, query and fragment."""
    return _extract_url_part(url, 2)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 3)


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "")


def extract_tld(hostname: Column) -> Column:
    """Extract the top-level domain, or an empty string for a single-label hostname."""
    return when(hostname.contains("."), substring_index(hostname, ".", -1)).otherwise(
        ""
    )


def extract_registered_domain(hostname: Column) -> Column:
    """Extract the registered domain: the last two labels, or three for suffixes like ``co.uk``."""
    has_second_level_suffix = hostname.rlike(
        rf"\.({'|'.join(_SECOND_LEVEL_LABELS)})\.[a-z][a-z]\z"
    )
    last_labels = {count: substring_index(hostname, ".", -count) for count in (2, 3)}
    return when(has_second_level_suffix, last_labels[3]).otherwise(last_labels[2])


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))
