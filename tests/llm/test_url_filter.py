import random
import re

import duckdb
from pyspark.sql import functions as F

from reelwise.llm import queries
from reelwise.llm.corpus import build_production_url_rules
from reelwise.llm.url_filter import filter_urls, index_rules
from tests.llm.support import assert_native_plan, with_conflicting_columns
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "verdict string, host string, path string"


def test_url_verdicts_match_reference_sql(spark, corpus):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus.folder}/pages.parquet").create_view("pages")
    result = queries.url_verdicts(spark, corpus.folder)
    assert_same_rows(result, connection.sql(queries.URL_VERDICTS_SQL).fetchall())
    assert_native_plan(result)


def test_handles_edge_case_urls(spark, frame):
    long_path = "/en/1" + "/x" * 100_000
    cases = [
        (1, None, "", "", None, "allow"),
        (2, "example.org/es/", "", "", None, "allow"),
        (3, "http://example.org", "example.org", "", None, "allow"),
        (
            4,
            "http://A.EXAMPLE.org/es/É?x",
            "a.example.org",
            "/es/É",
            "example.org/es/",
            "block",
        ),
        (5, "http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (6, "http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (
            7,
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/en/1",
            "block",
        ),
        (8, "x://É.com?u=http://a.com/de/", "É.com", "", None, "allow"),
        (9, "http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        (9, "://com/de/\n#top", "com", "/de/\n", "com/de/", "block"),
        (None, "http://a.com/de/", "a.com", "/de/", "com/de/", "block"),
        (None, "http://a.com/de/", "a.com", "/de/", "com/de/", "block"),
    ]
    pages_df = frame([case[:2] for case in cases], PAGE_SCHEMA)
    pages_df = with_conflicting_columns(pages_df, "host", "token", "rule")
    expected = [(case[0], *case[2:]) for case in cases]
    assert_same_rows(filter_urls(pages_df, build_production_url_rules(spark)), expected)


def test_indexed_matching_equals_brute_force(frame, either_plan):
    rng = random.Random(1)

    def random_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(0, max_parts)))

    host_parts = ["a", "b", ".", ".", "-"]
    path_parts = ["/", "/", "a", "b1", ".", "(", "\\", "$"]
    urls = [
        (random_string(host_parts, 5), "/" + random_string(path_parts, 5))
        for _ in range(400)
    ]
    verdicts = ["allow", "block"]
    rules = [
        (
            rng.choice(verdicts),
            random_string(host_parts, 3),
            rng.choice("/*") + random_string([*path_parts, "*"], 4),
        )
        for _ in range(150)
    ]

    def find_best_match(host, path):
        matches = [
            (
                -len(rule_host + rule_path),
                verdict == "allow",
                rule_host + rule_path,
                verdict,
            )
            for verdict, rule_host, rule_path in rules
            if (not rule_host or f".{host}".endswith(f".{rule_host}"))
            and re.match(".*".join(map(re.escape, rule_path.split("*"))), path)
        ]
        return min(matches)[2:] if matches else (None, "block")

    pages_df = frame(
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(urls)],
        PAGE_SCHEMA,
    )
    rules_df = frame(
        [*rules, rules[0], (None, None, None), ("maybe", "a", "/////////")], RULE_SCHEMA
    )
    expected = [(n, *url, *find_best_match(*url)) for n, url in enumerate(urls)]
    assert len({row[3] for row in expected}) > 15
    assert_same_rows(filter_urls(pages_df, rules_df, default="block"), expected)


def test_rule_is_indexed_by_rarest_complete_token(frame):
    url_tokens = ["", "", "", "org", "org", "example", "example", "/en"]
    rules_df = frame(
        [("block", "example.org", "/en/1"), ("allow", None, "/e*")], RULE_SCHEMA
    )
    index_df = index_rules(rules_df, frame(zip(url_tokens), "token string"))
    assert_same_rows(
        index_df.select("rule", "token"), [("example.org/en/1", "/en"), ("/e*", "")]
    )


def test_handles_empty_tables(spark, frame):
    assert (
        filter_urls(frame([], PAGE_SCHEMA), build_production_url_rules(spark)).collect()
        == []
    )
    unmatched_df = filter_urls(
        frame([(1, "a://b/")], PAGE_SCHEMA), frame([], RULE_SCHEMA)
    )
    assert unmatched_df.select(F.isnull("rule"), "verdict").collect() == [
        (True, "allow")
    ]
