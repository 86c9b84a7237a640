"""Rule-based URL allowlisting and blocklisting, using only built-in DataFrame functions.

Testing every rule against every URL costs O(rules x URLs). Instead, each rule is indexed by the
literal token in its pattern that occurs in the fewest URLs. Joining on a URL's tokens then yields
a few candidate rules, and only their regular expressions are evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.frames import SizedTable

ALLOW, BLOCK = "allow", "block"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
TOKEN_PATTERN = "[A-Za-z0-9]+"
# A path token next to a wildcard or the pattern's end may be partial, so it cannot be a join key.
DELIMITED_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL's tokens. Rules with no literal token are indexed under it.
MATCH_ALL_TOKEN = ""


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, key: str = "page_id"
) -> DataFrame:
    """Classify each `url`; return `key`, host, path, the winning `rule` and the `verdict` per row.

    `rules` has columns verdict, host and path. A rule matches its host and all subdomains if the
    URL's path starts with the rule's path, where `*` matches any characters. A null or empty host
    or path matches everything; rules whose verdict is neither `allow` nor `block` are ignored. The
    longest matching rule wins, with ties broken by `block` first and then by rule text. If no rule
    matches, `rule` is null and the verdict is `default`.

    The host spans from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased; the path
    continues up to `?` or `#`. Both are empty if the URL is null or lacks `://`. Rows with
    duplicate or null keys are each classified by their own URL.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", HOST_AND_PATH_PATTERN, n), F.lit(""))
        for n in (1, 2)
    )
    parsed_url = F.struct(
        F.col(key).alias("id"), _ascii_lower(host).alias("host"), path.alias("path")
    )
    urls = pages.select(parsed_url.alias("url"))
    tokens = _extract_url_tokens(F.col("url.host"), F.col("url.path"), TOKEN_PATTERN)
    url_tokens = urls.select("url", F.explode(tokens).alias("token"))

    candidates = SizedTable.of(index_rules(rules, url_tokens)).onto(url_tokens, "token")
    matches = candidates.filter(
        F.rlike(F.concat_ws("#", "url.host", "url.path"), F.col("regex"))
    )
    precedence = F.struct(
        -F.length("rule"), F.col("verdict") == ALLOW, "rule", "verdict"
    )
    best_matches = matches.groupBy("url").agg(F.min(precedence).alias("winner"))
    return urls.join(best_matches, "url", "left").select(
        F.col("url.id").alias(key),
        "url.host",
        "url.path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its `regex` and its least frequent `token` in `url_tokens`."""
    host = _ascii_lower(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    rule_tokens = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        F.concat(host, path).alias("rule"),
        "verdict",
        _build_rule_regex(host, path).alias("regex"),
        F.explode(_extract_url_tokens(host, path, DELIMITED_TOKEN_PATTERN)).alias(
            "token"
        ),
    )
    frequencies = SizedTable.of(rule_tokens.select("token").distinct()).counted_in(
        url_tokens, "token"
    )
    with_counts = SizedTable.of(frequencies).onto(rule_tokens, "token", "left")
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return with_counts.groupBy("rule", "verdict", "regex").agg(
        F.min(sort_key)["token"].alias("token")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER_CASE, UPPER_CASE.lower())


def _extract_url_tokens(host: Column, path: Column, path_token_pattern: str) -> Column:
    """Return the distinct tokens of a host and path. Path tokens are prefixed with a slash."""
    host_tokens = F.regexp_extract_all(host, F.lit(TOKEN_PATTERN), 0)
    path_tokens = F.regexp_extract_all(path, F.lit(path_token_pattern), 0)
    prefixed_tokens = F.transform(
        path_tokens, lambda token: F.concat(F.lit("/"), token)
    )
    return F.array_distinct(
        F.concat(host_tokens, prefixed_tokens, F.array(F.lit(MATCH_ALL_TOKEN)))
    )


def _build_rule_regex(host: Column, path: Column) -> Column:
    """Build a rule's regex over `host#path`; a URL's host and path can never contain a `#`."""
    escaped_host = F.regexp_replace(host, r"\p{Punct}", r"\\$0")
    escaped_path = F.regexp_replace(path, r"[\p{Punct}&&[^*]]", r"\\$0")
    # The first match of each literal segment is sufficient, so atomic groups prevent backtracking.
    path_pattern = F.regexp_replace(escaped_path, r"\*+([^*]*)", "(?>.*?$1)")
    host_pattern = F.when(host == "", "[^#]*").otherwise(
        F.concat(F.lit(r"(?:[^#]*\.)?"), escaped_host)
    )
    return F.concat(F.lit("(?s)^"), host_pattern, F.lit("#"), path_pattern)
