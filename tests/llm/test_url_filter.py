"""Tests for URL rules on hand-computed cases and the model on held-out URLs, all synthetic."""

import math
import random
import re

import pytest
from pyspark.sql.functions import crc32, lit

from shoalmark.llm import jobs
from shoalmark.llm.url_examples import generate_seed_labels
from shoalmark.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    classify_urls,
    split_urls,
    train_url_model,
)
from shoalmark.sources.tables import MissingColumnsError
from tests.llm.addresses import ALLOWED_URLS, BLOCKED_URLS
from tests.llm.corpus import (
    assert_other_columns_preserved,
    with_clashing_columns,
    words,
    write_corpus,
)
from tests.support import collect_by_key

CASES = {
    "http://a.com/": ("a.com", "/", "com/", ALLOW),
    "http://com/x": ("com", "/x", "com/", ALLOW),
    "https://Shop.EXAMPLE.com/en/1?q=/x#y": (
        "shop.example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        BLOCK,
    ),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "://x.net/fr/a\nb#://y.com/": ("x.net", "/fr/a\nb", "net/fr/", BLOCK),
    "a?b=http://x.net/es/": ("x.net", "/es/", "net/es/", BLOCK),
    "http://x.net/es": ("x.net", "/es", None, ALLOW),
    "http://a.com?/en/": ("a.com", "", None, ALLOW),
    "http://a.com:80/": ("a.com:80", "/", None, ALLOW),
    "http://ÉA.telecom/": ("Éa.telecom", "/", None, ALLOW),
    "http://a.org/" + "x" * 50_000: ("a.org", "/" + "x" * 50_000, None, ALLOW),
    "example.com/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_labelled_urls_df(spark, count):
    rng, rows = random.Random(0), []
    for i in range(count):
        host, path, blocked = *words(2, i), i % 3 == 0
        if blocked and i % 2:
            host = rng.choice(["{}jackpot", "freespins{}"]).format(host)
        elif blocked:
            path = f"cracked/{path}"
        rows.append((f"https://{host}.example.org/{path}/{i}", blocked))
    return spark.createDataFrame(rows, "url string, blocked boolean")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    pages = [*enumerate(CASES), (None, "http://a.com/")]
    data_dir = write_corpus(tmp_path, pages=pages)
    empty_labels_path = f"{data_dir}/url_labels.parquet"
    result = collect_by_key(
        jobs.url_verdicts(spark, data_dir, labelled_urls=empty_labels_path), "page_id"
    )
    assert [result[page_id][1:5] for page_id in range(len(CASES))] == list(
        CASES.values()
    )
    assert result[None][1:] == result[0][1:]


def test_held_out_accuracy(spark):
    urls = make_labelled_urls_df(spark, 900)
    is_held_out = crc32("url") % 3 == 0
    result = classify_urls(
        urls.filter(is_held_out), train_url_model(urls.filter(~is_held_out))
    ).toPandas()
    assert ((result.verdict == BLOCK) == result.blocked).mean() > 0.98


def test_seed_label_model_outperforms_keyword_blocklist_on_held_out_hosts(spark):
    labelled = generate_seed_labels(spark)
    labels = dict.fromkeys(ALLOWED_URLS.split(), False) | dict.fromkeys(
        BLOCKED_URLS.split(), True
    )
    eval_urls = split_urls(spark.createDataFrame(list(labels.items()), labelled.schema))
    held_out = eval_urls.join(split_urls(labelled), "host", "anti")
    result = classify_urls(held_out, train_url_model(labelled)).collect()
    assert len(result) > 150
    blocklist = set(
        "casino poker bet bets betting slots lottery pills viagra cialis".split()
    )
    blocklist |= set("adult porn xxx escort ads adserver tracker spam".split())
    blocklist_correct = sum(
        bool(blocklist & set(re.split("[^a-z]+", row.url))) == row.blocked
        for row in result
    )
    model_correct = sum((row.verdict == BLOCK) == row.blocked for row in result)
    assert model_correct > max(blocklist_correct, 0.9 * len(result))


def test_job_default_model_generalises_to_unseen_hosts_and_paths(spark, tmp_path):
    expected = {
        "http://kalocasinos.example.org/": BLOCK,
        "http://mira.example.org/cheapviagra": BLOCK,
        "http://soba.example.org/warez/keygens": BLOCK,
        "http://kalomira.example.org/": ALLOW,
        "http://mira.example.org/recipes/soup": ALLOW,
    }
    result = jobs.url_verdicts(spark, write_corpus(tmp_path, pages=enumerate(expected)))
    assert [row.verdict for row in result.orderBy("page_id").collect()] == list(
        expected.values()
    )


def test_job_block_rate_is_low_when_no_rule_matches(spark, medium_dir):
    unmatched = jobs.url_verdicts(spark, medium_dir).filter("rule IS NULL").toPandas()
    assert 0 < (unmatched.verdict == BLOCK).mean() < 0.2


def test_probabilities_match_reference_ngram_scoring(spark):
    rng = random.Random(1)
    model = UrlModel(tuple(rng.gauss(0, 0.2) for _ in range(64)), -0.5)
    pages = spark.createDataFrame(zip(CASES), "url string")
    result = classify_urls(pages, model).collect()
    ngrams = [
        {
            (part, text[start : start + width])
            for part, text in (
                ("host", f"^{row.host.lower()}$"),
                ("path", f"^{row.path.lower()}$"),
            )
            for width in (3, 4, 5)
            for start in range(len(text) - width + 1)
        }
        for row in result
    ]
    ngrams_df = spark.createDataFrame(
        list(set().union(*ngrams)), "part string, ngram string"
    )
    buckets = dict(
        ngrams_df.selectExpr("struct(*)", "pmod(hash(xxhash64(*)), 64)").collect()
    )
    for row, row_ngrams in zip(result, ngrams):
        log_odds = model.bias + sum(
            model.weights[i] for i in set(map(buckets.get, row_ngrams))
        )
        assert row.block_probability == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_model_trained_on_labelled_table_applies_when_no_rule_matches(spark, tmp_path):
    path = str(tmp_path / "labelled")
    make_labelled_urls_df(spark, 300).write.parquet(path)
    hosts = ["bigjackpot.example.org", "bigjackpot.example.com", "kalo.example.org"]
    data_dir = write_corpus(
        tmp_path, pages=enumerate(f"http://{host}/mi/1" for host in hosts)
    )
    result = (
        jobs.url_verdicts(spark, data_dir, labelled_urls=path)
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in result] == [BLOCK, ALLOW, ALLOW]


def test_rejects_labelled_table_without_label_column(spark, tmp_path):
    data_dir = write_corpus(tmp_path, pages=[(1, "http://a.org/")])
    with pytest.raises(MissingColumnsError, match="blocked"):
        jobs.url_verdicts(spark, data_dir, labelled_urls=f"{data_dir}/pages.parquet")


@pytest.mark.parametrize(
    ("labels", "verdict"),
    [([], ALLOW), ([None, False], ALLOW), ([True, True, None], BLOCK)],
)
def test_handles_missing_classes_duplicate_rows_and_clashing_columns(
    spark, labels, verdict
):
    rows = [("http://a.example.org/", label) for label in labels] + [
        (None, True),
        ("", False),
    ]
    labelled = with_clashing_columns(
        spark.createDataFrame(rows, "url string, blocked boolean")
    )
    pages = labelled.withColumns(
        {name: lit(0) for name in ("host", "path", "rule", "verdict")}
    )
    result = classify_urls(pages, train_url_model(pages)).collect()
    assert [row.verdict for row in result] == [verdict] * len(rows)
    assert_other_columns_preserved(result[0])


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark):
    pages = spark.sql("SELECT 'http://a.org/x' AS url")
    model = UrlModel((0.0,), -1.0)
    rules = [Rule(ALLOW, "a.org", "/"), Rule(BLOCK, "a.org", "/")]
    assert classify_urls(pages, model, rules).first().verdict == BLOCK
    with pytest.raises(ValueError, match="deny"):
        classify_urls(pages, model, [Rule("deny", "org", "/")])
