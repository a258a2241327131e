import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import samples
from tests.support import assert_matches_sql, assert_same_rows, collect_rows
from tripcast.llm import jobs, jobs_sql
from tripcast.llm.prefix_join import join_matching_prefixes
from tripcast.llm.url_filter import classify_urls, create_rule_table
from tripcast.sources.tables import create_local_table

RULE_SCHEMA = "verdict string, host string, path string"


def reference_verdict(url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = parts.groups() if parts else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if (not domain or f".{host}".endswith(f".{domain}"))
        and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("block", None))
    return url, host, path, rule, verdict


def test_nested_rules_match_brute_force(spark, as_if_large):
    rng = random.Random(0)

    def random_host():
        return ".".join(rng.choices(["a", "ab", "b", "a-b", "é"], k=rng.randint(1, 3)))

    def random_path():
        return "".join(
            rng.choices(["/a", "/ab", "/", "/\U0010ffff"], k=rng.randint(0, 3))
        )

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(300)
    ]
    rules += [("allow", "", "/any"), ("allow", "tie", "/"), ("block", "tie", "/")]
    urls = [
        f"http://{random_host()}{random_path()}{rng.choice(['', '?/a', '#b'])}"
        for _ in range(1500)
    ]
    urls += [None, "", "a/a", "://", "x://TIE/", "x://É/any", "x://a:80/", "x://a./"]
    urls += ["x://a?b://b/", "http://a/" + "a" * 100_000] + urls[:1] * 200
    ignored_rules = [(None, "a", "/"), ("block", None, "/"), ("block", "/a.a", None)]
    df = create_local_table(spark, [(url,) for url in urls], "url string")
    classified_df = classify_urls(
        df,
        create_local_table(spark, rules + ignored_rules, RULE_SCHEMA),
        default="block",
    )
    assert_same_rows(
        collect_rows(classified_df), [reference_verdict(url, rules) for url in urls]
    )


def test_job_matches_sql_and_uses_no_python_udfs(spark, medium_dir, python_steps):
    verdicts = jobs.url_verdicts(spark, medium_dir)
    assert_matches_sql(verdicts, medium_dir, jobs_sql.URL_VERDICTS)
    assert python_steps(verdicts) == []


def test_preserves_extra_columns_and_overwrites_output_columns_with_no_rules(spark):
    schema = "url string, host int, _address int"
    df = samples.with_conflicting_columns(
        create_local_table(spark, [("x://A/b", 1, 2)], schema)
    )
    (row,) = classify_urls(df, create_rule_table(spark, [])).collect()
    assert (row.host, row["_address"], row.key) == ("a", 2, "key")
    assert (row.rule, row.verdict) == (None, "allow")


def test_empty_input_returns_no_rows(spark):
    df = create_local_table(spark, [], "url string")
    assert classify_urls(df, create_rule_table(spark, jobs.URL_RULES)).isEmpty()


def test_rejects_unknown_verdict(spark):
    df = create_local_table(spark, [("x://a/",)], "url string")
    with pytest.raises(Exception, match="unknown verdict deny"):
        classify_urls(df, create_rule_table(spark, [("deny", "a", "/")])).collect()


def test_prefix_join_spreads_skewed_key_across_partitions(spark):
    prefixes = create_local_table(
        spark, [("h", 1), ("hot", 2), ("hotter", 3)], "prefix string, value int"
    )
    joined_df = join_matching_prefixes(spark.range(4000), F.lit("hot"), prefixes)
    actual = collect_rows(joined_df.select("matches", F.spark_partition_id()))
    assert [matches for matches, _ in actual] == [[1, 2]] * 4000
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 1000
