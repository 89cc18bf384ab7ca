"""Classify URLs by rules, falling back to a logistic regression on hashed character n-grams.

Classification is a single projection of built-in expressions, so it needs no shuffle and no Python worker.
"""

import json
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.sources.scratch import materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """One weight per hash bucket. The bucket count is fixed, so the weights are embedded in the plan as a literal."""

    weights: Sequence[float]
    intercept: float
    gram_sizes: Sequence[int]

    def block_probability(self, url: Column) -> Column:
        weights = F.from_json(F.lit(json.dumps(list(self.weights))), "array<double>")
        buckets = F.transform(
            url_ngram_hashes(url, self.gram_sizes),
            lambda ngram: F.pmod(F.hash(ngram), len(self.weights)),
        )

        def compute_margin(weight_array: Column) -> Column:
            return F.aggregate(
                F.array_distinct(buckets),
                F.lit(self.intercept),
                lambda acc, i: acc + weight_array[i],
            )

        # Spark evaluates local relations before constant folding. A lambda variable avoids parsing weights per n-gram.
        return 1 / (1 + F.exp(-F.transform(F.array(weights), compute_margin)[0]))


def url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def url_ngram_hashes(url: Column, sizes: Sequence[int]) -> Column:
    """Hash the character n-grams of the host and path. Each part is hashed separately, with boundary markers."""

    def hash_part(characters: Column, part_index: Column) -> Column:
        def hash_ngrams(size: int) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.lit(1), F.size(characters) - size + 1)
            )
            return F.transform(
                starts,
                lambda start: F.xxhash64(part_index, F.slice(characters, start, size)),
            )

        return F.concat(*map(hash_ngrams, sizes))

    parts = (
        F.split(F.concat(F.lit("^"), part, F.lit("$")), "")
        for part in (url_host(url), url_path(url))
    )
    return F.flatten(F.transform(F.array(*parts), hash_part))


def longest_matching_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the first rule listed."""
    host = F.concat(F.lit("."), url_host(url))
    path = url_path(url)
    matches = (
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 5000,
    num_buckets: int = 2**14,
    gram_sizes: Sequence[int] = (3, 4, 5),
    reg_param: float = 0.01,
) -> UrlModel:
    """Fit the model on a DataFrame with a ``url`` column and a boolean ``blocked`` label.

    Training samples at most ``max_examples`` distinct rows, those with the smallest hashes. Unlabelled rows are
    ignored. Unless both classes are present, the model predicts the smoothed fraction of blocked examples for every
    URL, which is 0.5 if there are no examples.
    """
    distinct = (
        labelled.where(F.col("blocked").isNotNull()).select("url", "blocked").distinct()
    )
    sampled = distinct.orderBy(F.xxhash64("url"), "url", "blocked").limit(max_examples)
    ngrams = url_ngram_hashes(F.col("url"), gram_sizes).alias("grams")
    examples = materialize(
        sampled.select(F.col("blocked").cast("double").alias("label"), ngrams), "urls"
    )
    num_blocked, num_allowed = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not (num_blocked and num_allowed):
        return UrlModel(
            [0.0], math.log((num_blocked + 1) / (num_allowed + 1)), gram_sizes
        )

    # HashingTF maps a long to bucket pmod(hash(long), num_buckets), which matches the lookup in UrlModel.
    features = HashingTF(
        numFeatures=num_buckets, binary=True, inputCol="grams", outputCol="features"
    ).transform(examples)
    fitted = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=40, tol=1e-4
    ).fit(features)
    return UrlModel(
        fitted.coefficients.toArray().round(6).tolist(), fitted.intercept, gram_sizes
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` columns.

    A matching rule sets the verdict; without one it is ``block`` above the threshold and ``allow`` otherwise.
    A ``url`` that is null or lacks ``://`` has an empty host and path. All rows are preserved, including duplicates.
    """
    url = F.col("url").cast("string")
    scored = pages.withColumns(
        {
            "host": url_host(url),
            "path": url_path(url),
            "rule": longest_matching_rule(url, rules),
            "block_probability": model.block_probability(url),
        }
    )
    prediction = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return scored.withColumns(
        {"verdict": F.coalesce("rule.verdict", prediction), "rule": F.col("rule.name")}
    )
