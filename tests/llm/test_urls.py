"""Tests for URL classification. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col

from reelfold.llm.jobs import URL_RULES
from reelfold.llm.urls import classify_urls, looks_like_junk
from tests.llm.corpus import with_conflicting_columns
from tests.made_up import make_dataframe

# Maps each URL to its expected (host, path, matching rule).
EXPECTED_PARSED_URLS = {
    None: ("", "", None),
    "example.net/en/": ("", "", None),
    "http://WWW.Example.NET/en/A?x=/de/#y": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
    ),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/"),
    "http://example.net?to=http://a.org/fr/": ("example.net", "", None),
    "http://example.com:80/de/": ("example.com:80", "/de/", None),
    "://É.org/fr/\n#/": ("É.org", "/fr/\n", "org/fr/"),
    "x://net//": ("net", "//", "net/"),
    "x://deep" + "/a" * 50_000: ("deep", "/a" * 50_000, None),
}


def make_slug(number: int) -> str:
    return "".join(chr(ord("g") + int(digit)) for digit in str(number))


def collect_url_results(spark, rows: list[tuple]) -> list:
    pages_df = with_conflicting_columns(
        make_dataframe(spark, "url string, bad boolean", rows)
    )
    return classify_urls(pages_df, col("bad"), URL_RULES).collect()


@pytest.fixture(scope="module")
def by_url(spark) -> dict:
    rows = [(url, None) for url in EXPECTED_PARSED_URLS] * 2
    for i in range(40):
        rows += [
            (f"http://shop.test/tag/{make_slug(i)}", i != 0),
            (f"http://shop.test/item/{i}.html", i == 0),
            (f"http://other.test/tag/{make_slug(i)}", False),
            (f"http://spam.example.net/en/{i}", True),
        ]
    rows += [(f"http://shop.test/search/{make_slug(i)}", True) for i in range(6)]
    rows += [(f"http://shop.test/help/{make_slug(i)}", None) for i in range(6)]
    rows += [("http://shop.test/tag/unlabelled", None), ("http://once.test/a", True)]
    results = collect_url_results(spark, rows)
    assert len(results) == len(rows)
    return {row.url: row for row in results}


def test_parses_host_and_path_and_applies_longest_matching_rule(by_url):
    verdicts = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for url, (host, path, rule) in EXPECTED_PARSED_URLS.items():
        row = by_url[url]
        assert (row.host, row.path, row.rule, row.shape) == (host, path, rule, "extra")
        assert row.verdict == verdicts.get(rule, "allow")


def test_junk_template_is_blocked_only_on_its_own_host(by_url):
    tag_row = by_url["http://shop.test/tag/unlabelled"]
    item_row = by_url["http://shop.test/item/0.html"]
    assert (tag_row.template, tag_row.verdict) == ("/tag/*", "block")
    assert (item_row.template, item_row.verdict) == ("/item/<n>.html", "allow")
    assert by_url["http://other.test/tag/h"].verdict == "allow"


def test_merges_similar_sibling_templates_but_not_unlabeled_ones(by_url):
    similar_row = by_url["http://shop.test/search/g"]
    unlabeled_row = by_url["http://shop.test/help/g"]
    assert (similar_row.template, unlabeled_row.template, unlabeled_row.verdict) == (
        "/tag/*",
        "/help/*",
        "allow",
    )
    host_junk_rate = (46 + 5 * 0.1) / (86 + 5)
    item_junk_rate = (1 + 5 * 0.1) / (40 + 5)
    assert (unlabeled_row.purity, similar_row.purity) == pytest.approx(
        (host_junk_rate, (45 + 5 * item_junk_rate) / (46 + 5))
    )


def test_single_bad_page_is_allowed_and_rules_override_template_tree(by_url):
    allowlisted_row = by_url["http://spam.example.net/en/1"]
    assert allowlisted_row.purity == pytest.approx((40 + 5 * 0.1) / (40 + 5))
    assert allowlisted_row.verdict == by_url["http://once.test/a"].verdict == "allow"


def test_distinguishes_site_sections_at_any_path_depth(spark):
    rows, expected = [], {}
    for depth, n_spam_pages in ((5, 100), (6, 900), (300, 100)):
        for section, n_pages, verdict in (
            ("spam", n_spam_pages, "block"),
            ("news", 100, "allow"),
        ):
            path_prefix = f"{'/a' * depth}/{section}"
            urls = [f"http://deep{depth}.test{path_prefix}/{i}" for i in range(n_pages)]
            rows += [(url, section == "spam") for url in urls]
            expected |= dict.fromkeys(urls, (f"{path_prefix}/<n>", verdict))
    for path, template in (("/a/a", "/a/a"), ("/x/y/z/x/y/z/x", "/*" * 7), ("", "")):
        rows.append((f"http://deep5.test{path}", None))
        expected[f"http://deep5.test{path}"] = (template, "allow")
    results = collect_url_results(spark, rows)
    assert len(results) == len(rows)
    assert {row.url: (row.template, row.verdict) for row in results} == expected


def test_empty_input_returns_no_verdicts(spark):
    assert collect_url_results(spark, []) == []


def test_junk_detection_uses_only_visible_text(spark):
    pages = [
        "<script>a=$$$;{};'</p>'</script><!-- ### --><p>Plain words &amp; more.",
        "<p>WIN$$$ now!!!</p>",
        "<br>",
        None,
    ]
    pages_df = make_dataframe(spark, "html string", [(html,) for html in pages])
    results = pages_df.select(looks_like_junk(col("html"))).collect()
    assert [label for (label,) in results] == [False, True, None, None]
