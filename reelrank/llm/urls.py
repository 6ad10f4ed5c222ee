"""URL filtering with explicit rules, falling back to logistic regression when no rule matches.

Parsing, rules, n-gram hashing and scoring are column expressions: one scan and no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    get,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from reelrank.llm.columns import null_to_empty

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NGRAM_LENGTHS = (3, 4, 5)
_N_FEATURES = 1 << 15

# Vocabulary for the seed examples: words typical of gambling, drug, adult, advertising, scam and
# link-farm sites, and words typical of benign sites.
_BLOCKED_WORDS = (
    "casino poker bets betting slots jackpot roulette lottery pills viagra cialis pharma steroids "
    "adult porn xxx escort webcams ads adserver adclick track tracker popunder affiliate spam "
    "linkfarm backlinks cheap payday replica warez keygen phishing malware giveaway"
).split()
_BENIGN_WORDS = (
    "news daily journal science research library museum university school city council health "
    "garden kitchen recipes travel weather history music theatre books review sports nature photo "
    "software docs wiki forum support market energy family design learning archive report about "
    "article story guide people world local open north green river"
).split()


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model over a fixed number of hashed n-gram features."""

    weights: np.ndarray
    bias: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that the URL should be blocked."""
        weights = from_json(
            lit(json.dumps(self.weights.round(5).tolist())), "array<double>"
        )
        logit = aggregate(
            _extract_features(host, path),
            lit(self.bias),
            lambda acc, index: acc + get(weights, index),
        )
        return 1 / (1 + exp(-logit))


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1)
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each ``url``.

    The longest matching rule applies, and block rules win ties. If no rule matches, ``rule`` is
    null and the URL is blocked when its score exceeds ``threshold``. A null URL, or one without
    ``://``, is scored with an empty host and path. URLs are never truncated.

    Every URL is tested against every rule, which suits hundreds of rules but not a full blocklist.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    host, path = col("host"), col("path")
    rule = _match_rule(rules, host, path)
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .withColumns(
            {"rule": rule["name"], "block_score": model.block_probability(host, path)}
        )
        .withColumn("verdict", coalesce(rule["verdict"], model_verdict))
    )


def fit_url_model(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    l2: float = 3e-4,
    n_steps: int = 150,
) -> UrlModel:
    """Train a model on ``url`` and the boolean label ``blocked``, ignoring unlabelled rows.

    Runs accelerated gradient descent on a hash-based sample of at most ``max_examples`` rows.
    With no training rows, the model scores every URL 0.5.
    """
    rows = (
        labelled_df.filter(col("blocked").isNotNull())
        .orderBy(xxhash64("url", "blocked"))
        .limit(max_examples)
        .select(
            _extract_features(extract_host("url"), extract_path("url")),
            col("blocked").cast("double"),
        )
        .collect()
    )
    if not rows:
        return UrlModel(np.zeros(_N_FEATURES), 0.0)
    # Append an intercept feature to every example; its weight is the bias.
    feature_lists = [np.array([*indices, _N_FEATURES], np.int64) for indices, _ in rows]
    feature_ids = np.concatenate(feature_lists)
    sizes = np.array([len(indices) for indices in feature_lists])
    example_ids = np.repeat(np.arange(len(rows)), sizes)
    labels = np.array([row[1] for row in rows])
    penalty = np.append(np.full(_N_FEATURES, l2 * len(rows)), 1e-9)
    # Upper bound on the loss curvature along each feature, so its inverse is a safe step size.
    curvature = np.bincount(feature_ids, sizes[example_ids] / 4) + penalty

    weights = prev_weights = np.zeros(_N_FEATURES + 1)
    for step in range(n_steps):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        errors = (
            1 + np.tanh(np.bincount(example_ids, lookahead[feature_ids]) / 2)
        ) / 2 - labels
        gradient = np.bincount(feature_ids, errors[example_ids]) + penalty * lookahead
        prev_weights = weights
        weights = lookahead - gradient / curvature
    return UrlModel(weights[:-1], float(weights[-1]))


def generate_seed_examples(spark: SparkSession, n_rows: int = 4000) -> DataFrame:
    """Generate a small synthetic training set (``url``, ``blocked``) for use without real labels.

    Both classes use the same URL templates. Blocked URLs have a blocked word in the host or path.
    """

    def choose(salt: str, choices: Sequence[str]) -> Column:
        index = pmod(xxhash64("id", lit(salt)), len(choices)).cast("int")
        return split(lit(" ".join(choices)), " ")[index]

    def generate_benign_word(component: str) -> Column:
        """Return a benign word, usually a made-up one so that unseen names are not penalized."""
        words = _BENIGN_WORDS + [word for word in _BLOCKED_WORDS if len(word) > 4]
        start, middle, end = (choose(f"{component}{part}", words) for part in range(3))
        pseudoword = concat(start.substr(1, 3), middle.substr(2, 2), end.substr(-3, 3))
        use_pseudoword = (
            choose(f"{component}?", ["coined", "coined", "word"]) == "coined"
        )
        return when(use_pseudoword, pseudoword).otherwise(
            choose(component, _BENIGN_WORDS)
        )

    blocked = col("id") % 4 == 1
    blocked_component = when(
        blocked, choose("place", ["name", "name", "suffix", "topic"])
    )
    name, suffix, topic = (
        when(
            blocked_component == component, choose(component, _BLOCKED_WORDS)
        ).otherwise(generate_benign_word(component))
        for component in ("name", "suffix", "topic")
    )
    suffix = concat(choose("joint", ["-", "-", "", "."]), suffix)
    page_id = pmod(xxhash64("id"), 10_000).cast("string")
    url = concat(
        lit("https://"),
        choose("subdomain", ["", "", "www.", "www.", "m.", "blog.", "shop."]),
        name,
        when((blocked_component == "suffix") | (col("id") % 3 == 0), suffix).otherwise(
            ""
        ),
        choose(
            "domain",
            [".example", ".test", ".example.com", ".example.net", ".example.org"],
        ),
        choose("section", ["/", "/", "/en/", "/de/", "/es/", "/fr/", "/posts/"]),
        when((blocked_component == "topic") | (col("id") % 5 == 0), topic).otherwise(
            page_id
        ),
        choose("ending", ["", "", "/", ".html", ".php"]),
    )
    return spark.range(n_rows, numPartitions=1).select(
        url.alias("url"), blocked.alias("blocked")
    )


def _extract_features(host: Column, path: Column) -> Column:
    """Return the distinct hashed character n-grams. Host and path are hashed separately."""

    def hash_ngrams(component: str, text: Column) -> Column:
        # Normalize separators so that a word yields the same n-grams wherever it appears.
        padded = concat(lit("."), translate(lower(text), "-_/", "..."), lit("."))
        ngrams = (
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))"))
            for n in _NGRAM_LENGTHS
        )
        return transform(
            concat(*ngrams),
            lambda ngram: pmod(F.hash(lit(component), ngram), _N_FEATURES),
        )

    return array_union(hash_ngrams("host", host), hash_ngrams("path", path))


def _match_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    records = [{**rule._asdict(), "name": rule.host + rule.path} for rule in rules]
    records.sort(
        key=lambda rule: (-len(rule["name"]), rule["verdict"] != BLOCK, rule["name"])
    )
    sorted_rules = from_json(
        lit(json.dumps(records)),
        "array<struct<verdict: string, host: string, path: string, name: string>>",
    )

    def matches_url(rule: Column) -> Column:
        host_matches = concat(lit("."), host).endswith(
            concat(lit("."), lower(rule["host"]))
        )
        return host_matches & path.startswith(rule["path"])

    return get(F.filter(sorted_rules, matches_url), 0)
