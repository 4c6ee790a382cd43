"""Test quality metrics against a pure Python reference, and host filtering on unambiguous cases."""

import re
from collections import Counter

import numpy as np
import pytest

from hullmark.llm import quality, queries, queries_sql
from hullmark.llm.quality import (
    drop_low_quality,
    fit_beta_prior,
    evaluate_quality,
    url_domain,
)
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_equals_sql,
    make_documents_df,
    collect_document_rows,
    generate_text,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 5 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_python_reference(spark, odd_docs):
    text_at_threshold = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    extra_rows = [
        (1, "ha " * 6, "a"),
        (2, "x\n\nx\n \n \nx\r\nx", "a"),
        (3, text_at_threshold, "a"),
        (4, "la " * 50_000, "a"),
    ]
    quality_df = evaluate_quality(odd_docs.union(make_documents_df(spark, extra_rows)))
    expected = Counter(
        (doc_id, *expected_metrics(text))
        for doc_id, text, _ in [*EDGE_CASE_ROWS, *extra_rows]
    )
    assert (
        Counter(collect_sorted_tuples(quality_df, "doc_id", *METRIC_COLUMNS))
        == expected
    )
    assert quality_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_drops_large_low_quality_host_but_not_host_with_few_documents(spark):
    host_counts = {f"site-{i}": (36, 4) for i in range(30)} | {
        None: (8, 32),
        "unlucky": (1, 2),
    }
    good_docs = [
        (host, generate_text(f"{host} {n}", 30))
        for host, (n_good, _) in host_counts.items()
        for n in range(n_good)
    ]
    bad_docs = [
        (host, "Buy now")
        for host, (_, n_bad) in host_counts.items()
        for _ in range(n_bad)
    ]
    rows = [
        (doc_id, text, host) for doc_id, (host, text) in enumerate(good_docs + bad_docs)
    ]
    expected = [row for row in rows[: len(good_docs)] if row[2] is not None]
    assert (
        sorted(collect_document_rows(drop_low_quality(make_documents_df(spark, rows))))
        == expected
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 5000)
    counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, sizes.size)).tolist()
    )
    hosts_df = spark.createDataFrame(counts, "host_docs bigint, host_failures bigint")
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.15)
    assert sum(fit_beta_prior(hosts_df.limit(1))) == pytest.approx(
        quality.MIN_PRIOR_DOCS
    )


def test_url_domain_extracts_normalized_host(spark):
    urls_df = spark.createDataFrame(
        [("https://WWW.Ships.example:80/a?b",), ("no url",), (None,)], "url string"
    )
    assert [row[0] for row in urls_df.select(url_domain("url")).collect()] == [
        "ships.example",
        None,
        None,
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert evaluate_quality(no_docs).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_equals_sql(
        queries.quality_verdicts(spark, sample_dir),
        queries_sql.QUALITY_VERDICTS,
        sample_dir,
    )
