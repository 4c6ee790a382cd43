"""Quality rules for documents, and verdicts on the hosts that they come from. Built-in functions only.

A host whose documents mostly break the rules is not trusted with the rest of them either. A small host's failure
rate says little, so every rate is first pulled towards that of the typical host, by as much as the spread among
hosts warrants.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    named_struct,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_samp,
    when,
    xxhash64,
)

from hullmark.llm.columns import WORD_PATTERN, bind_once, indices, text_or_empty
from hullmark.llm.selection import replicate_rows, row_key
from hullmark.primitives.skew import join_lookup
from hullmark.session import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
NGRAM_SIZE = 5

# The prior counts for at least and at most this many documents of each host.
MIN_PRIOR_DOCS, MAX_PRIOR_DOCS = 2.0, 1000.0

_OFFSET_BITS = 30


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document, and a host, must keep. The first two are the base rules."""

    min_words: int = 10
    max_repeated_word_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2.0, 20.0)
    max_host_failure_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        return {
            "too_short": col("n_words") < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeated_word_percent * col("n_words"),
        }

    def failures(self) -> dict[str, Column]:
        return self.base_failures() | {
            "symbols": col("n_symbols") > self.max_symbols_per_word * col("n_words"),
            "duplicate_lines": col("n_dup_lines")
            > self.max_duplicate_line_share * col("n_lines"),
            "word_length": ~col("word_chars").between(
                *(each * col("n_words") for each in self.mean_word_length)
            ),
        }


def evaluate_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per row of ``docs``: its ``text_measures``, ``failed_rules``, its host's figures, and ``kept``.

    A document is kept if it breaks no rule and its host is not rejected. ``base_failed`` says whether it breaks a
    base rule. A null or empty text has no words and is too short. Rows without a host form one host together.
    Repeated rows each count, ids may be null, and a figure exactly at its limit passes. Texts of any length are
    measured whole. Other columns are ignored, and an empty table gives an empty result.
    """
    return _compute_quality_decisions(docs, host, rules).drop("row_key")


def drop_low_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that ``judge_documents`` keeps, with all their columns unchanged."""
    return replicate_rows(docs, _compute_quality_decisions(docs, host, rules), "kept")


def url_domain(url: Column | str) -> Column:
    """A URL's host in lower case and without ``www.``, for use as ``host``; null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def evaluate_hosts(hosts: DataFrame, max_failure_rate: float) -> DataFrame:
    """To each host's ``host_docs`` and ``host_failures``, add the shrunk ``host_rate`` and ``host_rejected``."""
    alpha, beta = fit_beta_prior(hosts)
    rate = (col("host_failures") + alpha) / (col("host_docs") + alpha + beta)
    return hosts.withColumns(
        {"host_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution of the hosts' true failure rates, by the moment method of Kleinman (1973).

    Every host counts alike, so one giant cannot set the prior. Only the spread beyond what chance would give
    weakens it. Where that cannot be told, as with a single host, the prior is as weak as allowed.
    """
    rate = col("host_failures") / col("host_docs")
    mean, variance, noise = hosts.agg(
        avg(rate), var_samp(rate), avg(1 / col("host_docs"))
    ).first()
    mean, strength = mean or 0.0, MIN_PRIOR_DOCS
    if variance is not None and 0 < mean < 1 and noise < 1:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        strength = max(
            1 / max(correlation, 1 / (MAX_PRIOR_DOCS + 1)) - 1, MIN_PRIOR_DOCS
        )
    return mean * strength, (1 - mean) * strength


def compute_text_metrics(text: Column) -> Column:
    """A struct of counts, all found within the text's own row.

    ``n_words``; ``word_chars``, the code points in them; ``n_symbols``; ``n_dup_lines``, the lines with a word that
    equal an earlier line; ``n_repeat_words``, the words in any five in a row that occur twice; and ``n_lines``.
    """

    def measures(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": bind_once(
                _find_repeated_ngrams(words), _count_covered_words
            ),
            "n_lines": size(lines),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        all_words,
        lambda words: bind_once(worded_lines, lambda lines: measures(words, lines)),
    )


def _find_repeated_ngrams(words: Column) -> Column:
    """The ascending starts of the windows that occur more than once.

    Sorting numbers that hold a window's hash above its start finds the suspects. Only those are spelt out and
    sorted again, so the result is exact, and the work is near linear in the length of the text.
    """

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(NGRAM_SIZE)]

    def hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*window(start)), _OFFSET_BITS).bitwiseOR(
            start.cast("bigint")
        )

    def spelt_out(start: Column) -> Column:
        return struct(
            concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    codes = transform(indices(size(words) - NGRAM_SIZE + 1), hash_and_start)
    suspects = _filter_duplicates_by_key(
        codes, lambda code: shiftright(code, _OFFSET_BITS)
    )
    starts = transform(
        suspects, lambda code: code.bitwiseAND(2**_OFFSET_BITS - 1).cast("int")
    )
    return sort_array(
        _filter_duplicates_by_key(
            transform(starts, spelt_out), lambda each: each["text"]
        )["start"]
    )


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose ``key``, by which they also sort, is that of another item."""

    def twins(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                key(get(ordered, i - 1)), key(get(ordered, i + 1))
            ),
        )

    return bind_once(sort_array(items), twins)


def _count_covered_words(starts: Column) -> Column:
    new_words = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(NGRAM_SIZE))
    )
    return aggregate(new_words, lit(0), lambda total, count: total + count)


def _compute_quality_decisions(
    docs: DataFrame, host: Column | str, rules: QualityRules
) -> DataFrame:
    # Inside a struct, a null host joins like any other.
    host_key = named_struct(lit("name"), host).alias("host_key")
    measures = inline(array(compute_text_metrics(text_or_empty())))
    measured = materialize(
        docs.select(row_key(docs), host_key, "doc_id", measures), "measures"
    )
    failed_rules = array_compact(
        array(*(when(fails, name) for name, fails in rules.failures().items()))
    )
    has_failed = size(failed_rules) > 0
    counts = F.count("*").alias("host_docs"), count_if(has_failed).alias(
        "host_failures"
    )
    hosts = measured.groupBy("host_key").agg(*counts)
    verdicts = evaluate_hosts(materialize(hosts, "hosts"), rules.max_host_failure_rate)
    return join_lookup(measured, verdicts, ["host_key"]).select(
        *measured.drop("host_key", "n_lines").columns,
        greatest(*rules.base_failures().values()).alias("base_failed"),
        (~has_failed & ~col("host_rejected")).alias("kept"),
        "n_lines",
        array_join(failed_rules, ",").alias("failed_rules"),
        col("host_key.name").alias("host"),
        *verdicts.drop("host_key").columns,
    )
