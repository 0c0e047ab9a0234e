"""Allowing or blocking pages by their address: by rules first, and else by a learned model.

The model is a logistic regression on the hashed character n-grams of host and path. Rules and
model are both applied as built-in expressions, in one pass and without a shuffle.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
    xxhash64,
)

from shoalmark.cluster.scratch import stage
from shoalmark.llm.documents import bounded_sample

ALLOW, BLOCK = "allow", "block"

_NGRAM_WIDTHS = (3, 4, 5)


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, on the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """The log odds of blocking are ``bias`` plus the weight of each hashed n-gram present."""

    weights: tuple[float, ...]
    bias: float


def split_urls(pages: DataFrame) -> DataFrame:
    """Add the ``host``, with A to Z in lower case, and the ``path`` of each ``url``.

    The host runs from the first '://' to a '/', '?' or '#', and the path on to a '?' or '#'. Both
    are empty if the address is null or has no '://'.
    """
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, r"://([^/?#]*)([^?#]*)", part) for part in (1, 2))
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": path})


def _hash_url_ngrams() -> Column:
    """Hashes of the n-grams of ``host`` and ``path``, which keep the two parts and their ends."""

    def of(part: str, width: int) -> Column:
        marked = concat(lit("^"), lower(part), lit("$"))
        ngrams = regexp_extract_all(marked, lit(rf"(?s)(?=(.{{{width}}}))"))
        return transform(ngrams, lambda ngram: xxhash64(lit(part), ngram))

    return concat(
        *(of(part, width) for part in ("host", "path") for width in _NGRAM_WIDTHS)
    )


def train_url_model(
    labelled: DataFrame,
    features: int = 1 << 14,
    ridge: float = 1e-4,
    max_examples: int = 20_000,
) -> UrlModel:
    """Fit a model to a table of ``url`` and boolean ``blocked``.

    The fit sees a sample of at most ``max_examples`` different rows, half from either class. Rows
    without a label or a host are ignored. If a class is missing, all addresses get one score:
    above a half if there are only blocked ones, and otherwise not.
    """
    usable = split_urls(labelled).filter(col("host") != "")
    usable = usable.select("host", "path", col("blocked").cast("double").alias("label"))
    allowed, blocked = (
        bounded_sample(usable.filter(col("label") == label), max_examples // 2)
        for label in (0, 1)
    )
    examples = stage(
        allowed.union(blocked).select("label", _hash_url_ngrams().alias("ngrams"))
    )
    least, greatest = examples.agg(F.min("label"), F.max("label")).first()
    if least == greatest:
        return UrlModel((0.0,), 1.0 if greatest else -1.0)
    hashing = HashingTF(
        inputCol="ngrams", outputCol="features", numFeatures=features, binary=True
    )
    regression = LogisticRegression(regParam=ridge, standardization=False, tol=1e-4)
    fitted = regression.fit(hashing.transform(examples))
    return UrlModel(
        tuple(fitted.coefficients.toArray().round(5).tolist()), fitted.intercept
    )


def _block_probability(model: UrlModel) -> Column:
    # One JSON literal, which is folded to an array, is far quicker to build than one per weight.
    weights = from_json(lit(json.dumps(model.weights)), "array<double>")
    # This is the place that HashingTF gives a whole number.
    places = transform(
        _hash_url_ngrams(), lambda ngram: pmod(F.hash(ngram), lit(len(model.weights)))
    )
    log_odds = aggregate(
        array_distinct(places),
        lit(model.bias),
        lambda total, place: total + weights[place],
    )
    return 1 / (1 + exp(-log_odds))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    host, path = col("host"), col("path")
    ranked = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, -len(r.host))
    )
    fitting = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in ranked
    ]
    return coalesce(*fitting, lit(None).cast("array<string>"))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` of each ``url``.

    The longest rule that fits decides, and of equally long ones a blocking one. Where none fits,
    ``rule`` is null and the page is blocked if its probability exceeds ``threshold``. A null or
    malformed address has no n-grams, so the model's bias decides, and a very long one is judged by
    all of them. Each row is judged alone, so repeated rows get the same result and an empty table
    gives no rows. Input columns named like the five results are replaced, and all others kept.
    """
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"A verdict is '{ALLOW}' or '{BLOCK}', not {sorted(unknown)}.")
    rule = _match_longest_rule(rules)
    learned = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return (
        split_urls(pages)
        .withColumns({"rule": rule[0], "block_probability": _block_probability(model)})
        .withColumn("verdict", coalesce(rule[1], learned))
    )
