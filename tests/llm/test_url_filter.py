from tests.building import frame
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tests.llm.corpus import with_conflicting_columns
from tickframe.llm.bloom import bloom_join, apply_bloom_filter
from tickframe.llm.queries import URL_RULES, URL_RULES_SQL, url_verdicts
from tickframe.llm.url_filter import classify_urls, build_rule_table

PAGES_SCHEMA = "page_id long, url string"


def run_url_filter(spark, urls, rules=URL_RULES, blocked=()):
    pages = with_conflicting_columns(frame(spark, list(enumerate(urls)), PAGES_SCHEMA))
    blocklist = frame(spark, [(url,) for url in blocked], "url string")
    return [
        row[1:]
        for row in to_sorted_tuples(
            classify_urls(pages, build_rule_table(spark, rules), blocklist)
        )
    ]


def test_bloom_filter_has_no_false_negatives_and_join_removes_false_positives(spark):
    df = spark.range(100_000)
    keys = spark.range(0, 100_000, 20)
    candidates = apply_bloom_filter(df, keys, "id", ["id"])
    assert to_sorted_tuples(
        candidates.selectExpr("count_if(id % 20 = 0)", "count_if(id % 20 > 0) < 300")
    ) == [(5_000, True)]
    assert to_sorted_tuples(
        bloom_join(df, keys, "id", ["id"], bits_per_key=2)
    ) == to_sorted_tuples(keys)


def test_longest_rule_matching_host_or_parent_domain_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/en/12?x=/es/#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "x://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "http://a.net?next=http://b.com/de/": ("a.net", "", None, "allow"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://"
        + "a." * 50_000
        + "com/de/\n": ("a." * 50_000 + "com", "/de/\n", "com/de/", "block"),
    }
    assert [row[:4] for row in run_url_filter(spark, expected)] == list(
        expected.values()
    )


def test_blocklist_matches_normalized_urls_and_allow_rules_override_it(spark):
    urls = [
        "https://user@WWW.bad.net:443//x/./y/?utm_source=feed&b=2&a=1#top",
        "http://bad.net/x/y?a=1",
        "http://sub.bad.net/x/y?a=1&b=2",
        "http://bad.org/x",
    ]
    blocked = [
        "http://bad.net/x/y?a=1&b=2",
        "http://bad.org/x",
        "http://bad.org/x",
        None,
    ]
    assert [row[3:] for row in run_url_filter(spark, urls, blocked=blocked)] == [
        ("block", True),
        ("allow", False),
        ("allow", False),
        ("allow", True),
    ]


def test_block_rule_wins_ties_and_duplicate_or_null_page_ids_are_preserved(
    spark, no_broadcasts
):
    rules = build_rule_table(spark, {"a.com/": "allow", "com/xy": "block"})
    pages = frame(
        spark, [(None, "http://a.com/xyz")] + [(1, "http://a.com/")] * 2, PAGES_SCHEMA
    )
    assert to_sorted_tuples(classify_urls(pages, rules), "page_id", "rule") == [
        (None, "com/xy"),
        (1, "a.com/"),
        (1, "a.com/"),
    ]


def test_empty_rules_allow_all_urls_and_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, ["http://a.com/de/"], rules={}) == [
        ("a.com", "/de/", None, "allow", False)
    ]
    assert run_url_filter(spark, []) == []


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        url_verdicts(spark, sample_dir), run_sql(URL_RULES_SQL, sample_dir)
    )
