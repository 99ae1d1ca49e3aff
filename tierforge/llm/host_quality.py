"""Host-level quality filtering: a host's failure rate, smoothed by an empirical beta prior, applies to all its pages.

Uses only built-in Spark functions. Text metrics are computed in one pass without a shuffle; later steps never read text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.basic import let
from tierforge.llm.frames import broadcast_if_small
from tierforge.llm.words import WORD_PATTERN
from tierforge.tables.scratch import materialize

REPEAT_WINDOW = 8
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two (base) rules reject a document outright; all five feed the host failure rate."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    mean_word_length: tuple[int, int] = (3, 12)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def any_failed(self) -> Column:
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return (
            self.base_failed()
            | (100 * F.col("n_symbols") > self.max_symbols_per_100_words * n_words)
            | (
                100 * F.col("n_dup_lines")
                > self.max_dup_line_percent * F.col("n_lines")
            )
            | ~F.col("word_chars").between(min_length * n_words, max_length * n_words)
        )


def evaluate_quality_by_host(
    docs: DataFrame, host: Column | str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``QUALITY_METRICS`` and ``base_failed, kept, any_failed, host, host_failure_rate`` per row.

    A document is kept if it passes the base rules and its host's smoothed failure rate is within the limit. Texts are
    never truncated, and a null text has no words. A row with a null host has a null rate and is checked against the
    base rules only. Ids are passed through unchanged, and duplicate rows are counted each time.
    """
    host = F.col(host) if isinstance(host, str) else host
    metrics = docs.select(
        "doc_id",
        host.alias("host"),
        compute_text_metrics(F.col("text")).alias("measures"),
    )
    metrics = materialize(metrics).select("doc_id", "host", "measures.*")
    metrics = metrics.withColumns(
        {"base_failed": rules.base_failed(), "any_failed": rules.any_failed()}
    )
    host_rates = estimate_host_failure_rates(metrics).select(
        "host", "host_failure_rate"
    )
    is_kept = ~F.col("base_failed") & (
        F.coalesce("host_failure_rate", F.lit(0.0)) <= rules.max_host_failure_rate
    )
    return metrics.join(broadcast_if_small(host_rates), "host", "left").select(
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        is_kept.alias("kept"),
        "any_failed",
        "host",
        "host_failure_rate"
    )


def estimate_host_failure_rates(metrics: DataFrame) -> DataFrame:
    """Aggregate rows of ``host, any_failed`` into ``host, documents, failures, host_failure_rate``.

    The rate is the posterior mean under a beta prior fitted to all hosts: a host with few documents stays near the
    prior mean, and one with many approaches its observed rate.
    """
    by_host = metrics.filter(F.col("host").isNotNull()).groupBy("host")
    host_counts = materialize(
        by_host.agg(
            F.count("*").alias("documents"), F.count_if("any_failed").alias("failures")
        )
    )
    prior_mean, prior_strength = fit_beta_prior(host_counts)
    posterior_mean = (F.col("failures") + prior_mean * prior_strength) / (
        F.col("documents") + prior_strength
    )
    return host_counts.withColumn("host_failure_rate", posterior_mean)


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (in documents) by the beta-binomial method of moments (Kleinman, 1973).

    Hosts are weighted equally so that one very large host does not dominate the prior. If there is no overdispersion,
    the strength falls back to the mean number of documents per host.
    """
    rate = F.col("failures") / F.col("documents")
    moments = host_counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents")), F.avg("documents")
    )
    mean, variance, mean_inverse_size, mean_size = (
        value or 0.0 for value in moments.first()
    )
    excess_variance = variance - mean * (1 - mean) * mean_inverse_size
    if excess_variance <= 0 or mean_inverse_size == 1:
        return mean, max(mean_size, 1.0)
    return mean, max(
        mean * (1 - mean) * (1 - mean_inverse_size) / excess_variance - 1, 1.0
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the ``QUALITY_METRICS`` and ``n_lines``, the number of non-blank lines."""
    text = F.coalesce(text, F.lit(""))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by duplicate windows. Windows are compared by 64-bit hash and sorted only if any repeat."""
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def count_covered_words(keys: Column) -> Column:
        entries = F.transform(
            keys, lambda key, index: F.struct(key.alias("key"), index.alias("start"))
        )
        duplicate_starts = let(F.sort_array(entries), _find_duplicate_window_starts)
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(
            let(duplicate_starts, _covered_length)
        )

    return F.when(
        F.size(words) > REPEAT_WINDOW, let(hashes, count_covered_words)
    ).otherwise(0)


def _find_duplicate_window_starts(entries: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        return (F.get(entries, index - 1)["key"] == entry["key"]) | (
            F.get(entries, index + 1)["key"] == entry["key"]
        )

    return F.sort_array(F.filter(entries, is_duplicate)["start"])


def _covered_length(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
