"""Allows or blocks URLs by rule, falling back to a classifier when no rule matches.

Hosts and paths are segmented into words and scored by a multinomial naive Bayes classifier. Word
counts and weights are joined as DataFrames, so neither has to fit in a single process.
"""

from __future__ import annotations

import math
import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    lit,
    log,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from tallymark.llm.expressions import null_to_empty
from tallymark.llm.segmentation import extract_letter_runs, segment
from tallymark.llm.skew import skew_aware_lookup
from tallymark.storage import materialize

ALLOW, BLOCK = "allow", "block"

# Words that flag a host for blocking: adult content, gambling, drug sales, advertising, abuse.
BLOCKLIST_WORDS = frozenset(
    {
        "adult",
        "escort",
        "porn",
        "xxx",
        "bets",
        "betting",
        "casino",
        "gambling",
        "jackpot",
        "poker",
        "pills",
        "steroids",
        "viagra",
        "ads",
        "adserver",
        "popunder",
        "malware",
        "phishing",
        "spam",
        "warez",
    }
)


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none.

    Only ASCII letters are lowercased.
    """
    host = regexp_extract(null_to_empty(url), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``; empty if the URL is null or lacks ``://``."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def extract_visible_text(html: Column) -> Column:
    """Strip tags, scripts and styles from HTML. Approximate, but sufficient for word counts."""
    return regexp_replace(
        html, r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*+>)", " "
    )


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return a struct with the ``name`` and ``verdict`` of the longest matching rule, or null.

    Ties go to the rule listed first.
    """
    matches = [
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def tokenize_urls(
    pages: DataFrame, unigrams: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Return each distinct ``host`` and ``path`` with ``n_pages``, ``host_words`` and ``path_words``.

    ``address`` is a hash of the host and path, used as a surrogate key in tables with a row per word.
    """
    by_address = pages.groupBy(_url_columns(col(url_col)))
    addresses = materialize(by_address.agg(F.count("*").alias("n_pages"))).rows

    def explode_names(part: str) -> DataFrame:
        names = posexplode(extract_letter_runs(col(part))).alias("place", "name")
        return addresses.select("address", lit(part).alias("part"), names)

    def collect_words(part: str) -> Column:
        part_words = collect_list(when(col("part") == part, struct("place", "words")))
        return flatten(sort_array(part_words)["words"]).alias(f"{part}_words")

    names = explode_names("host").union(explode_names("path"))
    name_counts = materialize(names.groupBy("name").count()).rows
    segmentations = materialize(
        name_counts.join(segment(name_counts, unigrams), "name")
    ).rows
    words_by_address = skew_aware_lookup(
        names, segmentations, ["name"], "count"
    ).groupBy("address")
    joined = addresses.join(
        words_by_address.agg(collect_words("host"), collect_words("path")),
        "address",
        "left",
    )
    filled_cols = {
        name: coalesce(name, array()) for name in ("host_words", "path_words")
    }
    return materialize(joined.withColumns(filled_cols)).rows


def has_blocklisted_host(blocklist: Collection[str] = BLOCKLIST_WORDS) -> Column:
    """Check whether any host word is blocklisted. Used as a fallback label for tokenized URLs."""
    return arrays_overlap("host_words", lit(sorted(blocklist)))


@dataclass(frozen=True)
class UrlClassifier:
    """Multinomial naive Bayes model: a ``prior`` and per-token weights, as log odds of blocking."""

    prior: float
    weights: DataFrame

    @classmethod
    def fit(
        cls, tokenized: DataFrame, blocked: Column, smoothing: float = 0.1
    ) -> UrlClassifier:
        """Fit the classifier on the URLs whose ``blocked`` label is not null.

        Each class's token frequencies are interpolated with the overall frequencies, weighted by
        ``smoothing``. Additive smoothing would bias every rare token toward the minority class.
        """
        labelled = tokenized.select(
            blocked.alias("blocked"), _url_tokens().alias("tokens")
        ).dropna()
        class_stats = (
            labelled.groupBy("blocked")
            .agg(F.count("*"), F.sum(size("tokens")))
            .collect()
        )
        url_counts = {True: 0, False: 0} | {
            label: count for label, count, _ in class_stats
        }
        token_counts = {True: 1, False: 1} | {
            label: max(count, 1) for label, _, count in class_stats
        }

        def token_likelihood(label: bool) -> Column:
            class_frequency = count_if(col("blocked") == label) / token_counts[label]
            return (1 - smoothing) * class_frequency + smoothing * F.count("*") / sum(
                token_counts.values()
            )

        occurrences = labelled.select("blocked", explode("tokens").alias("token"))
        weight = log(token_likelihood(True) / token_likelihood(False)).alias("weight")
        weights = occurrences.groupBy("token").agg(weight)
        return cls(
            math.log((url_counts[True] + 1) / (url_counts[False] + 1)),
            materialize(weights).rows,
        )

    def score(self, tokenized: DataFrame) -> DataFrame:
        """Add ``block_log_odds`` to tokenized URLs. Out-of-vocabulary tokens are ignored."""
        occurrences = tokenized.select("address", explode(_url_tokens()).alias("token"))
        weight_lookup = materialize(
            occurrences.groupBy("token").count().join(self.weights, "token")
        ).rows
        weighted_tokens = skew_aware_lookup(
            occurrences, weight_lookup, ["token"], "count"
        )
        evidence = weighted_tokens.groupBy("address").agg(
            F.sum("weight").alias("evidence")
        )
        log_odds = F.round(self.prior + coalesce("evidence", lit(0.0)), 6)
        scored = tokenized.join(evidence, "address", "left").withColumn(
            "block_log_odds", log_odds
        )
        return scored.drop("evidence")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    unigrams: DataFrame,
    classifier: UrlClassifier | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, nullable ``rule``, ``verdict`` and ``block_log_odds``.

    If no ``classifier`` is given, one is fitted to these URLs, labelled by
    :func:`has_blocklisted_host`. A null or malformed URL has an empty host and path, and is scored
    on the prior alone. The classifier allows URLs with log odds of exactly 0.
    """
    tokenized = tokenize_urls(pages, unigrams, url_col)
    classifier = classifier or UrlClassifier.fit(tokenized, has_blocklisted_host())
    scores = materialize(
        classifier.score(tokenized).select("address", "n_pages", "block_log_odds")
    ).rows
    parsed_urls = pages.select(col(id_col).alias("id"), *_url_columns(col(url_col)))
    rule = longest_matching_rule(col("host"), col("path"), rules)
    prediction = when(col("block_log_odds") > 0, BLOCK).otherwise(ALLOW)
    return skew_aware_lookup(parsed_urls, scores, ["address"], "n_pages").select(
        col("id").alias(id_col),
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], prediction).alias("verdict"),
        "block_log_odds",
    )


def _url_columns(url: Column) -> list[Column]:
    host, path = extract_host(url), extract_path(url)
    address = unhex(md5(concat_ws("?", host, path)))
    return [host.alias("host"), path.alias("path"), address.alias("address")]


def _url_tokens() -> Column:
    """Return a tokenized URL's words, prefixing path words to distinguish them from host words.

    Tokens are deduplicated per URL so that one highly repetitive name cannot bias a whole class.
    """
    path_tokens = transform("path_words", lambda word: concat(lit("/"), word))
    return array_union("host_words", path_tokens)
