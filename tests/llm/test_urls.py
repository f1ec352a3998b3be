import random
import re

from metricroll.cluster import create_small_df
from metricroll.llm import queries
from metricroll.llm.prefix_join import join_prefixes
from metricroll.llm.urls import apply_url_rules
from tests.helpers import collect_sorted
from tests.llm.corpus import ascii_lower, sort_rows, read_sample_rows

COLUMNS = ("page_id", "host", "path", "rule", "verdict")
# Synthetic test URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://org/",
    "HTTP://WWW.Example.ORG/es/x?next=http://a.com/de/",
    "http://example.org/ES/",
    "http://myexample.org/es/",
    "http://example.org.evil.com/de/",
    "http://example.org:8080/es/",
    "http://example.org./es/",
    "http://.org/",
    "http://user@a.example.org/en/1",
    "http://example.org/en/",
    "http://example.org?/es/",
    "http://example.org/en/1#x",
    "http://É.com/de/\n😀\U0010ffff",
    "http://a.com/fr",
    "http://" + "a." * 5_000 + "com/de/" + "x" * 100_000,
]


def reference_url_verdicts(pages, rules):
    verdicts = []
    for page_id, url in pages:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, rest = host_and_path.partition("/")
        host, path = ascii_lower(host), slash + rest
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        *_, verdict, rule = max(
            ((len(h + p), len(h), v, h + p) for h, p, v in matching_rules),
            default=("allow", None),
        )
        verdicts.append((page_id, host, path, rule, verdict))
    return sort_rows(verdicts)


def judge(spark, pages, rules):
    records = [
        {"page_id": page_id, "url": url, "key": "mine"} for page_id, url in pages
    ]
    pages = create_small_df(
        spark,
        records,
        "page_id long, url string, key string, host int, rule int, stack int",
    )
    rules = [dict(zip(("host", "path", "verdict"), rule)) for rule in rules]
    return apply_url_rules(
        pages, create_small_df(spark, rules, "host string, path string, verdict string")
    )


def test_query_matches_brute_force_reference(spark, medium_dir):
    expected = reference_url_verdicts(
        read_sample_rows(medium_dir, "pages", "page_id", "url"),
        collect_sorted(spark.sql(queries.URL_RULES)),
    )
    assert collect_sorted(queries.url_verdicts(spark, medium_dir)) == expected


def test_edge_case_and_duplicate_urls(spark):
    pages = [*enumerate(EDGE_CASE_URLS), *[(None, "http://a.com/de/")] * 3]
    rules = collect_sorted(spark.sql(queries.URL_RULES))
    assert collect_sorted(judge(spark, pages, rules), *COLUMNS, "key") == [
        (*row, "mine") for row in reference_url_verdicts(pages, rules)
    ]


def test_nested_rules_across_many_range_partitions(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", 11)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(0)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))

    def random_path():
        return "".join(rng.choices(["/", "/x", "/" + "é" * 17], k=rng.randint(0, 5)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    pages = [(n, f"https://{random_host()}{random_path()}") for n in range(1_500)]
    assert collect_sorted(
        judge(spark, pages, rules), *COLUMNS
    ) == reference_url_verdicts(pages, rules)


def test_incomplete_rules_and_empty_tables(spark):
    pages = [(1, "http://a.com/x"), (2, "http://b.com/x"), (3, None)]
    rules = [
        ("A.com", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("b.com", "/", None),
    ]
    verdicts_df = judge(spark, pages, rules)
    assert collect_sorted(verdicts_df, "rule", "verdict") == [
        (None, "allow"),
        (None, "allow"),
        ("a.com", "block"),
    ]
    assert collect_sorted(judge(spark, pages, []), *COLUMNS) == reference_url_verdicts(
        pages, []
    )
    assert collect_sorted(judge(spark, [], rules)) == []


def test_prefix_join_returns_all_matching_prefixes_longest_last(spark):
    words_df = create_small_df(
        spark, [{"word": word} for word in ("abc", "ab", "b", None)], "word string"
    )
    prefixes = [
        {"prefix": prefix, "value": len(prefix) % 2}
        for prefix in ("a", "a", "abc", "abcd", "aa")
    ]
    joined_df = join_prefixes(
        words_df,
        words_df["word"],
        create_small_df(spark, prefixes, "prefix string, value int"),
    )
    assert collect_sorted(joined_df) == [
        ("ab", [("a", 1)]),
        ("abc", [("a", 1), ("abc", 1)]),
    ]
