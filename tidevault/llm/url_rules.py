"""URL filtering with allow and block rules, using only built-in Spark functions.

Rules are DataFrame rows, so a list can hold millions. Each rule is indexed by the rarest token that every match
must contain. URLs are joined to the index by token, and regexes are evaluated only for the few candidate rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    translate,
    when,
)

from tidevault.llm.corpus import (
    ROW_KEY_COLUMNS,
    read_corpus,
    build_row_key,
    unnest_input_columns,
    nest_input_columns,
)
from tidevault.llm.steps import materialize_step
from tidevault.operators.rows import first_per_key, literal_rows

# The default rules: (action, host, path) for whole sites, and patterns for spam, adverts and downloads.
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
PATTERNS = (
    *(
        f"^{word}^"
        for word in (
            "casino",
            "bets",
            "betting",
            "poker",
            "pills",
            "viagra",
            "porn",
            "xxx",
            "warez",
        )
    ),
    "^payday^loans^",
    "||ads.",
    "/wp-login.php^",
    ".exe|",
    ".apk|",
    "@@||wikipedia.org/",
)

# Added to every URL's tokens. Rules without a complete literal token use it as their join key.
_MATCH_ALL_TOKEN = ""


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from `action`, `host` and `path` columns, treating null paths as empty and skipping missing hosts.

    A rule matches its host and all subdomains when the URL's path starts with the rule's path.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    regex = concat(
        lit(r"^(?:[^/]*\.)?"),
        _escape_regex(host),
        lit(r"(?=/|\z)"),
        _escape_regex(path),
    )
    tokens = _extract_complete_tokens(
        concat(lit("."), host, lit("/"), _ascii_lower(path))
    )
    return _select_rule_columns(
        sites.where("host != ''"),
        concat(host, path),
        col("action"),
        True,
        regex,
        tokens,
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from an Adblock-style `pattern` column, skipping null and empty patterns.

    A pattern blocks URLs that contain it, ignoring ASCII case; an `@@` prefix allows them instead. `*` matches
    any text, and `^` matches the end of the URL or one character other than an ASCII letter or digit. `|` anchors
    to the start or end of the URL, and a leading `||` anchors to the start of a host label.
    """
    pattern = col("pattern")
    body = _ascii_lower(regexp_replace(pattern, "^@@", ""))
    body_regex = _escape_regex(regexp_replace(body, r"^\|\|?|\|\z", ""))
    body_regex = replace(
        replace(body_regex, lit(r"\*"), lit(".*")), lit(r"\^"), lit(r"(?:[^a-z0-9]|\z)")
    )
    start_anchor = when(body.startswith("||"), r"^[^/?#]*://(?:[^/?#]*[.@])?").when(
        body.startswith("|"), "^"
    )
    regex = concat_ws(
        "", lit("(?s)"), start_anchor, body_regex, when(body.endswith("|"), r"\z")
    )
    action = when(pattern.startswith("@@"), "allow").otherwise("block")
    return _select_rule_columns(
        patterns.where(body != ""),
        pattern,
        action,
        False,
        regex,
        _extract_complete_tokens(body),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, id_column: str = "page_id"
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the matching site `rule` or else `pattern`, and a `verdict`.

    `rules` is any union of `build_site_rules` and `build_pattern_rules` results. The longest matching site rule
    takes precedence, and patterns apply only if no site rule matches; ties resolve to `allow`. An unmatched URL is
    allowed if it has a host. A null URL, or one without `://`, has an empty host and path. Every row is classified
    independently, even if its id is null or duplicated.
    """
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_df = nest_input_columns(
        pages,
        **build_row_key(id_column, "url"),
        url=_ascii_lower(url),
        host=_ascii_lower(host),
        path=path,
    )
    tokens = array_union(
        regexp_extract_all("url", lit("[a-z0-9]+"), 0), array(lit(_MATCH_ALL_TOKEN))
    )
    url_tokens = parsed_df.drop("given").withColumn("token", explode(tokens))

    candidates = url_tokens.join(build_rule_index(rules, url_tokens), "token")
    match_target = when(col("is_site"), concat("host", "path")).otherwise(col("url"))
    best_rule = expr(
        "max(struct(is_site, IF(is_site, length(rule), 0) AS length, action = 'allow' AS allows, rule))"
    )
    best_matches = (
        candidates.where(regexp_like(match_target, "regex"))
        .groupBy(ROW_KEY_COLUMNS)
        .agg(best_rule.alias("best"))
    )
    return unnest_input_columns(
        parsed_df.join(best_matches, ROW_KEY_COLUMNS, "left"),
        "host",
        "path",
        rule=expr("IF(best.is_site, best.rule, NULL)"),
        verdict=expr("IF(coalesce(best.allows, host != ''), 'allow', 'block')"),
        pattern=expr("IF(best.is_site, NULL, best.rule)"),
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its rarest `token`, the one that occurs in the fewest URLs.

    The index is materialized so Spark knows its size: a small index is broadcast, and a large one uses skew join
    optimization for hot tokens.
    """
    tokens = coalesce(nullif("tokens", array()), array(lit(_MATCH_ALL_TOKEN)))
    rule_tokens = rules.withColumn("token", explode(tokens)).drop("tokens")
    rule_tokens = rule_tokens.join(
        materialize_step(url_tokens.groupBy("token").count()), "token", "left"
    )
    rule_index = first_per_key(
        rule_tokens, ["is_site", "action", "rule"], [coalesce("count", lit(0)), "token"]
    )
    return materialize_step(rule_index.drop("count"))


def _select_rule_columns(
    df: DataFrame,
    rule: Column,
    action: Column,
    is_site: bool,
    regex: Column,
    tokens: Column,
) -> DataFrame:
    validated_action = when(action.isin("allow", "block"), action).otherwise(
        raise_error("an action is allow or block")
    )
    columns = {
        "rule": rule,
        "action": validated_action,
        "is_site": lit(is_site),
        "regex": regex,
        "tokens": tokens,
    }
    return df.select(*(column.alias(name) for name, column in columns.items()))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _extract_complete_tokens(pattern: Column) -> Column:
    """Extract tokens delimited on both sides. Next to a wildcard or unanchored end, the URL's token may be longer."""
    return regexp_extract_all(pattern, lit("(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"), 0)


def build_default_rules(spark: SparkSession) -> DataFrame:
    """Build the rules DataFrame from `SITE_RULES` and `PATTERNS`."""
    sites = literal_rows(
        spark,
        (
            {"action": action, "host": host, "path": path}
            for action, host, path in SITE_RULES
        ),
    )
    return build_site_rules(sites).unionByName(
        build_pattern_rules(
            literal_rows(spark, ({"pattern": pattern} for pattern in PATTERNS))
        )
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with the default rules, returning the verdict and the matching rule."""
    classified_df = classify_urls(
        read_corpus(spark, data_dir, "pages"), build_default_rules(spark)
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "pattern")
