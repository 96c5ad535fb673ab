"""Tests for URL rules and the tree-based fallback classifier. All URLs are synthetic."""

import random

from chartmill.llm.queries import URL_RULES, url_verdicts
from chartmill.llm.url_filter import UrlRule, fit_url_model, classify_urls
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    collect_and_check_passthrough,
    generate_random_text,
    table,
    with_clashing_columns,
)

# Maps each URL to its expected host, path, rule and verdict when the model blocks nothing.
URL_RULE_CASES = {
    "https://Shop.EXAMPLE.com/en/1?x=/de/#top": (
        "shop.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
    "http://a.www.example.com/en/1": (
        "a.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "http://example.com?to=http://b.net/fr/": ("example.com", "", None, "allow"),
    "http://example.net:80/fr/": ("example.net:80", "/fr/", None, "allow"),
    "://É.net/fr/\nx": ("É.net", "/fr/\nx", "net/fr/", "block"),
    "example.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def create_labelled_urls_df(spark, rows):
    return table(spark, "url string, blocked boolean", rows)


def made_up_url(number: int) -> tuple[str, bool]:
    """Generate a (url, blocked) pair. Blocked URLs have a random hex host, many query parameters or a .invalid TLD."""
    rng, category = random.Random(number), number % 6
    host = (
        f"{rng.getrandbits(60):x}"
        if category == 0
        else generate_random_text(number, 1, "abcdefgh")
    )
    query_string = "&".join(
        f"p{n}=x"
        for n in range(rng.randint(5, 9) if category == 1 else rng.randint(0, 2))
    )
    suffix = "invalid" if category == 2 else rng.choice(["example", "test"])
    return (
        f"https://{host}.{suffix}/{generate_random_text(-number, rng.randint(1, 3)).replace(' ', '/')}?{query_string}",
        category < 3,
    )


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = with_clashing_columns(
        table(spark, "url string", [(url,) for url in [*URL_RULE_CASES, None]]),
        "host",
        "Verdict",
    )
    classified_df = classify_urls(
        pages_df, fit_url_model(create_labelled_urls_df(spark, [])), URL_RULES
    )
    expected = [(url, *URL_RULE_CASES[url]) for url in [*URL_RULE_CASES, None]]
    assert_same_rows(
        collect_and_check_passthrough(
            classified_df, "url", "host", "path", "rule", "verdict"
        ),
        expected,
    )


def test_rule_ties_block_and_unmatched_urls_use_single_class_model(spark):
    model = fit_url_model(
        create_labelled_urls_df(
            spark, [("http://a.test/", True), (None, False), ("http://b.test/", None)]
        )
    )
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "test", "/xy")]
    pages_df = table(
        spark,
        "url string",
        [("http://a.test/xy",), ("http://a.test/",), ("http://b.example/",)],
    )
    classified_rows = collect_rows(
        classify_urls(pages_df, model, rules), "rule", "verdict"
    )
    assert classified_rows == [
        ("test/xy", "block"),
        ("a.test/", "allow"),
        (None, "block"),
    ]


def test_model_classifies_held_out_and_edge_case_urls(spark):
    model = fit_url_model(
        create_labelled_urls_df(spark, map(made_up_url, range(1500))),
        sample_size=600,
        trees=5,
    )
    edge_case_rows = [(None, None), ("", None), ("http://" + "é%9" * 50_000, None)]
    pages_df = with_clashing_columns(
        create_labelled_urls_df(
            spark, [*map(made_up_url, range(2000, 2600)), *edge_case_rows]
        )
    )
    classified_rows = collect_and_check_passthrough(
        classify_urls(pages_df, model), "blocked", "verdict", "block_score"
    )
    assert len(classified_rows) == 603 and all(
        0 <= score <= 1 for *_, score in classified_rows
    )
    assert (
        sum(blocked == (verdict == "block") for blocked, verdict, _ in classified_rows)
        >= 0.98 * 600
    )
    assert classify_urls(create_labelled_urls_df(spark, []), model).count() == 0


def test_rare_suffix_does_not_cause_target_leakage(spark):
    def make_unique_suffix_url(number: int) -> tuple[str, bool]:
        """Generate a (url, blocked) pair where deep paths are blocked, with 10% label noise."""
        is_deep = number % 3 == 0
        return f"https://a.test/{'x/' * 6 * is_deep}file.{number}", is_deep != (
            random.Random(number).random() < 0.1
        )

    model = fit_url_model(
        create_labelled_urls_df(spark, map(make_unique_suffix_url, range(1000, 1900))),
        trees=3,
        depth=2,
    )
    classified_rows = collect_rows(
        classify_urls(
            create_labelled_urls_df(
                spark, map(make_unique_suffix_url, range(2000, 2600))
            ),
            model,
        ),
        "blocked",
        "verdict",
    )
    assert (
        sum(blocked == (verdict == "block") for blocked, verdict in classified_rows)
        >= 0.85 * 600
    )


def test_model_blocks_adult_hosts_when_no_rule_matches(spark, large_sample):
    unmatched_df = url_verdicts(spark, large_sample).filter("rule IS NULL")
    assert set(
        collect_rows(unmatched_df.selectExpr("host LIKE '%adult%'", "verdict"))
    ) == {(True, "block"), (False, "allow")}
