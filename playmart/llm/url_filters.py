"""URL filtering with allowlists and blocklists of any size, using only DataFrame functions.

A rule is a regular expression plus the tokens (alphanumeric runs) that every matching URL must
contain. Each rule is indexed under its token that appears in the fewest URLs. Joining URL tokens to
this index yields the candidate rules, and only those are evaluated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    when,
)

from playmart.llm.addresses import (
    extract_relative_url,
    ascii_lower,
    extract_host,
    extract_path,
)
from playmart.llm.batches import named
from playmart.operators.frames import aggregate_by
from playmart.operators.skew import spread_join
from playmart.warehouse.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords in advertising, tracking, gambling, adult and spam hostnames.
_UNWANTED_HOSTS = (
    "ads adserver adult bets betting casino pills porn spam tracker xxx".split()
)
# Patterns for ads, logins, carts, sessions and downloads in the part of a URL after the host.
_UNWANTED_PAGES = (
    "/adclick^ /banners/ /wp-login. /cart/add^ ^sessionid= .exe| .torrent|".split()
)

UNWANTED_PATTERNS = (
    *(
        (BLOCK, fmt.format(w))
        for w in _UNWANTED_HOSTS
        for fmt in ("||{}.", "||{}-", "-{}.*/")
    ),
    *((BLOCK, pattern) for pattern in _UNWANTED_PAGES),
)

_HOST_START = r"(?:[^/?#]*?\.)??"
_SEPARATOR = r"(?:[^A-Za-z0-9_.%-]|\z)"
# Catch-all token added to every URL. Rules with no complete literal token are indexed under it.
_ANY_TOKEN = ""


def create_rules_df(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from a small list of rules defined in code."""
    structs = (
        struct(*(lit(v).alias(name) for name, v in zip(columns, row))) for row in rows
    )
    return spark.range(0, 1, 1, 1).select(inline(array(*structs)))


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of ``verdict``, ``host`` and ``path``, treating a null path as empty.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path.
    """
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    host_end = lit(r"(?![^/?#])")
    regex = concat(
        lit(f"^{_HOST_START}"), _escape_regex(host), host_end, _escape_regex(path)
    )
    tokens = _whole_tokens(concat(host, lit("/"), path, lit("*")))
    return _compile_rules(rules, concat(host, path), regex, tokens, is_site=True)


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of ``verdict`` and ``pattern``, matched case-insensitively from the host onward.

    Patterns use Adblock-style syntax: ``*`` matches any text, ``^`` a separator or the end of the
    URL, a leading ``||`` the start of the host or one of its labels, and a trailing ``|`` the end.
    """
    pattern = col("pattern")
    host_anchored = pattern.startswith("||")
    end_anchored = pattern.endswith("|")
    body = _escape_regex(regexp_replace(pattern, r"^\|\||\|\z", ""))
    body = replace(body, lit(r"\^"), lit(_SEPARATOR))
    # Atomic groups pin each segment between wildcards to its first match, preventing backtracking.
    body = replace(body, lit(r"\*"), lit(")(?>.*?"))
    prefix = when(host_anchored, f"(?is)^(?>{_HOST_START}").otherwise("(?is)^(?>.*?")
    regex = concat(prefix, body, when(end_anchored, r"\z)").otherwise(")"))
    tokens = _whole_tokens(concat(lit("*"), pattern, lit("*")))
    return _compile_rules(rules, pattern, regex, tokens, is_site=False)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` for each row.

    ``rules`` holds compiled site or pattern rules. Site rules take precedence over patterns, then
    longer rules over shorter ones, then block over allow. The deciding rule is reported in ``rule``
    for a site rule or ``pattern`` for a pattern. Unmatched URLs are allowed. URLs that are null or
    lack ``://`` are also allowed, with an empty host and path. URLs are matched without truncation,
    duplicate rows are preserved, and other columns are ignored.
    """
    url = named(url_column).cast("string")
    url_parts = pages.select(
        named(id_column).alias("page_id"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        extract_relative_url(url).alias("rest"),
    )
    urls = url_parts.selectExpr("page_id", "host", "path", "host || rest AS address")
    tokens = regexp_extract_all(ascii_lower(col("address")), lit("[a-z0-9]+"), 0)
    token = explode(array_append(array_distinct(tokens), _ANY_TOKEN)).alias("token")
    url_tokens = urls.filter("address != ''").select("page_id", "address", token)

    rule_index = materialize(index_rules(rules, url_tokens))
    candidates = spread_join(
        url_tokens, rule_index, ["token"], spread_by=["page_id", "address"]
    )
    matches = candidates.filter("address RLIKE regex")
    best_matches = aggregate_by(
        matches,
        ["page_id AS won_id", "address AS won_address"],
        best="max(struct(is_site, length(name), verdict, name))",
    )
    joined = urls.join(
        best_matches, expr("page_id <=> won_id AND address = won_address"), "left"
    )
    return joined.selectExpr(
        "page_id",
        "host",
        "path",
        "if(best.is_site, best.name, NULL) AS rule",
        f"coalesce(best.verdict, '{ALLOW}') AS verdict",
        "if(best.is_site, NULL, best.name) AS pattern",
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct compiled rule, keyed by its ``token`` found in the fewest URLs."""
    token_counts = aggregate_by(url_tokens, ["token"], uses="count(*)")
    rule_columns = ["is_site", "name", "verdict", "regex"]
    rule_tokens = rules.select(
        *rule_columns, explode(array_append("tokens", _ANY_TOKEN)).alias("token")
    )
    with_counts = spread_join(
        rule_tokens, token_counts, ["token"], "left", spread_by=["name"]
    )
    rarest_token = "min(struct(coalesce(uses, 0), -length(token), token)).token"
    return aggregate_by(with_counts, rule_columns, token=rarest_token)


def _compile_rules(
    rules: DataFrame, name: Column, regex: Column, tokens: Column, *, is_site: bool
) -> DataFrame:
    """Build rule rows, dropping any without a host or pattern. An unknown verdict fails the job."""
    verdict_error = raise_error(concat(lit("a rule must allow or block: "), name))
    return rules.filter(name != "").select(
        lit(is_site).alias("is_site"),
        name.alias("name"),
        when(col("verdict").isin(ALLOW, BLOCK), col("verdict"))
        .otherwise(verdict_error)
        .alias("verdict"),
        regex.alias("regex"),
        tokens.alias("tokens"),
    )


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _whole_tokens(pattern: Column) -> Column:
    """Extract tokens that aren't adjacent to a wildcard, and so can't be part of a longer token."""
    return regexp_extract_all(
        ascii_lower(pattern), lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"), 0
    )
