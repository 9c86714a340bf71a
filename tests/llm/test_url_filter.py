"""All URLs in this file are synthetic test data."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import lit

from tallymark.llm import jobs, segmentation, url_filter
from tests.llm.corpus import with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
HTML = "<p>best garden news, lucky spins and loads of <b>roses</b></p><script>bestcasino</script>"

# Each case is a URL followed by its expected host, path, rule and verdict.
CASES = [
    (
        "https://W.Example.NET/en/1?q=/de/#x",
        "w.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    (
        "https://casino.example.net/en/",
        "casino.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("https://example.net?a=/b", "example.net", "", None, "allow"),
    (
        "ftp://example.com/de/x://y",
        "example.com",
        "/de/x://y",
        "example.com/de/",
        "block",
    ),
    ("://org/fr/", "org", "/fr/", "org/fr/", "allow"),
    ("http://É.cabinet:80/a\nb", "É.cabinet:80", "/a\nb", None, "allow"),
    ("http://bestcasino.example.com/", "bestcasino.example.com", "/", None, "block"),
    (
        "http://loadsofroses.example.com/",
        "loadsofroses.example.com",
        "/",
        None,
        "allow",
    ),
    (f"http://{'x' * 5000}/", "x" * 5000, "/", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("cases", [CASES, []], ids=["odd", "empty"])
def test_applies_longest_matching_rule_and_falls_back_to_classifier(
    spark, tmp_path, cases
):
    indexed_cases = [(n or None, case) for n, case in enumerate(cases)] * 2
    pages = [(n, case[0], HTML if n else None) for n, case in indexed_cases]
    pages = with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA))
    pages.withColumn("host", lit(1)).write.parquet(str(tmp_path / "pages.parquet"))
    actual = jobs.url_verdicts(spark, str(tmp_path)).collect()
    assert Counter(row[:5] for row in actual) == Counter(
        (n, *case[1:]) for n, case in indexed_cases
    )


def test_classifier_blocks_only_blocklisted_hosts_in_sample(spark, sample_dir):
    unmatched_rows = (
        jobs.url_verdicts(spark, sample_dir).where("rule IS NULL").collect()
    )
    assert {row.verdict for row in unmatched_rows} == {"allow", "block"}
    for row in unmatched_rows:
        is_blocklisted = any(word in row.host for word in url_filter.BLOCKLIST_WORDS)
        assert (row.verdict == "block") == is_blocklisted


def test_classifier_generalizes_to_unseen_hosts_made_of_known_words(spark):
    def tokenize(*hosts: str):
        pages = spark.createDataFrame(
            [(f"http://{host}",) for host in hosts], "url string"
        )
        return url_filter.tokenize_urls(pages, unigrams)

    text = url_filter.extract_visible_text(lit(HTML))
    unigrams = segmentation.build_unigram_model(spark.range(1), text, ["casino"])
    train_df = tokenize(
        "luckycasino/spins", "casinospins/lucky", "gardennews/roses", "bestroses/news"
    )
    classifier = url_filter.UrlClassifier.fit(
        train_df, url_filter.has_blocklisted_host()
    )
    scored_df = classifier.score(
        tokenize("luckyspins24/zzz", "rosesgarden/news")
    ).orderBy("host")
    blocked, allowed = scored_df.select("host_words", "block_log_odds").collect()
    assert blocked == (["lucky", "spins"], pytest.approx(2 * math.log(0.95 / 0.05)))
    assert allowed == (["roses", "garden"], pytest.approx(3 * math.log(0.05 / 0.95)))


def test_viterbi_finds_most_probable_segmentation():
    log_probs = {"a": -3.0, "ab": -4.1, "ba": -3.7, "aba": -9.5, "bb": -12.3}

    def score(words: list[str]) -> float:
        unknown = (
            segmentation.UNKNOWN_WORD_LOG_PROB,
            segmentation.UNKNOWN_LETTER_LOG_PROB,
        )
        return sum(
            log_probs.get(word, unknown[0] + unknown[1] * len(word)) for word in words
        )

    def all_splits(name: str) -> list[list[str]]:
        split_points = range(1, len(name) + 1)
        return [
            [name[:n], *rest] for n in split_points for rest in all_splits(name[n:])
        ] or [[]]

    for name in map("".join, product("abc", repeat=5)):
        best = segmentation.segment_name(name, log_probs)
        assert "".join(best) == name
        assert score(best) == pytest.approx(max(map(score, all_splits(name))))
