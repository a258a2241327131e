"""URL allowlist and blocklist filtering by host and path, using only built-in Spark functions.

A reversed host, such as ``com.example.www.``, has each of its parent domains as a prefix. One
prefix join on these keys finds the rule hosts that match a URL, and a second finds the longest
matching path among each host's rules. The rules table can be of any size.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.columns import named, unique_column_name
from tripcast.llm.prefix_join import join_matching_prefixes
from tripcast.llm.rows import text_or_empty
from tripcast.operators.skew import join_spread

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small in-memory collection of (verdict, host, path) rules."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def classify_urls(
    df: DataFrame, rules_df: DataFrame, default: str = "allow", url_column: str = "url"
) -> DataFrame:
    """Add the ``host``, ``path``, best-matching ``rule`` and ``verdict`` for each URL.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path runs from there to the next ``?`` or ``#``. Both are empty if the URL is
    null or has no ``://``.

    ``rules_df`` has the columns verdict, host and path. A rule matches its host and all subdomains
    if its path is a prefix of the URL's path; an empty host matches every host. The rule with the
    longest combined host and path takes precedence, with ties broken by the longer host, then in
    favour of block. If no rule matches, ``rule`` is null and the verdict is ``default``. A null
    rule path is treated as empty, and rules with a null host or verdict are ignored. A verdict
    other than allow or block raises an error.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    url = text_or_empty(url_column)
    host = _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    parsed_df = df.withColumns(
        {"host": host, "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )
    key_column = unique_column_name("_address", parsed_df)
    match_column = unique_column_name("_winner", parsed_df)
    best_rules_df = _find_best_matching_rules(
        parsed_df.select("host", "path").distinct(), _normalize_rules(rules_df)
    )
    keyed_df = parsed_df.withColumn(key_column, F.concat("host", "path"))
    joined_df = join_spread(
        keyed_df, best_rules_df.toDF(key_column, match_column), key_column, "left"
    )
    verdict = F.coalesce(named(match_column)["verdict"], F.lit(default))
    output_columns = {"rule": named(match_column)["rule"], "verdict": verdict}
    return joined_df.withColumns(output_columns).drop(key_column, match_column)


def _normalize_rules(rules_df: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path into (domain, path, value); larger values take priority."""
    verdict_error = F.raise_error(
        F.concat(F.lit("a rule has the unknown verdict "), "verdict")
    )
    valid_df = rules_df.filter(
        "verdict IS NOT NULL AND NOT contains(host, '/')"
    ).select(
        _lower_ascii(F.col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict"))
        .otherwise(verdict_error)
        .alias("said"),
    )
    priority = F.struct(
        F.length(F.concat("host", "path")).alias("length"),
        F.length("host").alias("host_length"),
        F.concat("host", "path").alias("rule"),
        F.max("said").alias("verdict"),
    )
    deduplicated_df = valid_df.groupBy("host", "path").agg(priority.alias("value"))
    domain = F.when(F.col("host") == "", "").otherwise(_reverse_host(F.col("host")))
    return deduplicated_df.select(domain.alias("domain"), "path", "value")


def _find_best_matching_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    domains_df = rules_df.selectExpr("domain AS prefix", "domain AS value").distinct()
    host_matches_df = join_matching_prefixes(
        urls_df, _reverse_host(F.col("host")), domains_df
    )
    url_domains_df = host_matches_df.select(
        "host", "path", F.explode("matches").alias("domain")
    )
    join_key = F.concat("domain", F.lit("/"), "path")
    path_matches_df = join_matching_prefixes(
        url_domains_df, join_key, rules_df.select(join_key.alias("prefix"), "value")
    )
    matches_by_url = path_matches_df.filter("size(matches) > 0").groupBy("host", "path")
    best_rules_df = matches_by_url.agg(
        F.max(F.element_at("matches", -1)).alias("winner")
    )
    return best_rules_df.select(F.concat("host", "path"), "winner")


def _reverse_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
