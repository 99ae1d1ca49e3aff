"""Apply time-varying URL blocklists and allowlists to each capture as of its fetch time.

Dated entries are converted to validity intervals per list and pattern. Each capture is expanded into its host suffixes
and path prefixes, and an as-of join keeps the intervals that contain its fetch time. To reduce skew, time is split into
equal-frequency buckets (the ``era`` column) used in the window and join keys. This spreads a pattern with a long
history, or a host with most of the captures, across tasks, and joins each capture only to the intervals in its own
bucket. No broadcast hint is applied to the lists.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierforge.functions.basic import let
from tierforge.tables.scratch import materialize

NUM_TIME_BUCKETS = 32
# Matches scheme and userinfo, host (group 1), port, and path with query (group 2), stopping at the fragment.
_URL = r"(?s)^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^#\s]*)"
# Percent-encoded letters, digits and "-._~", which RFC 3986 treats as equivalent to the unencoded characters.
_UNRESERVED_ESCAPE = r"(?i)^%(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
_ESCAPE = r"%\p{XDigit}{2}"
_ENTRY_KEYS = ("list_name", "pattern")


def filter_captures(
    captures: DataFrame, entries: DataFrame, key: str = "page_id"
) -> DataFrame:
    """Return ``key, url, fetched_at, blocked, active_entries`` and the highest-precedence interval for each capture.

    ``entries`` has columns ``list_name, pattern, action, effective_at, expires_at``. A pattern is a domain with an
    optional path, and also matches subdomains and subpaths. The action is ``block``, ``allow`` or ``remove``. Among the
    entries active at ``fetched_at``, the longest domain takes precedence, then the longest path; ties resolve to
    ``block``. Scheme, userinfo, port, fragment and host case are ignored. Paths are normalised, so ``/%61dmin``,
    ``//admin`` and ``/x/../admin`` are all equivalent to ``/admin``.

    A capture with no URL, host or fetch time matches nothing and is not blocked. The key column is passed through, and
    duplicate captures are preserved. See ``build_validity_intervals`` for invalid or conflicting entries.
    """
    changes_df = materialize(_deduplicate_changes(entries))
    boundaries = _compute_time_bucket_boundaries(changes_df)
    max_labels, max_depth = changes_df.agg(
        F.max(_count_domain_labels("pattern")),
        F.max(F.regexp_count("pattern", F.lit("[/?&]"))),
    ).first()
    last_bucket = F.when(F.col("valid_to").isNull(), len(boundaries)).otherwise(
        _assign_time_bucket("valid_to", boundaries)
    )
    intervals_df = _changes_to_intervals(changes_df, boundaries).withColumn(
        "era",
        F.explode(
            F.sequence(_assign_time_bucket("valid_from", boundaries), last_bucket)
        ),
    )

    fetched_df = captures.select(
        key, "url", F.col("fetched_at").cast("timestamp").alias("fetched_at")
    )
    lookups_df = (
        fetched_df.select("url", "fetched_at")
        .dropna()
        .distinct()
        .withColumn("era", _assign_time_bucket("fetched_at", boundaries))
    )
    lookups_df = lookups_df.withColumn(
        "pattern",
        F.explode(
            _build_candidate_patterns(F.col("url"), max_labels or 1, max_depth or 0)
        ),
    )
    active_df = lookups_df.join(intervals_df, ["pattern", "era"]).filter(
        "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)"
    )
    interval_cols = ("list_name", "pattern", "valid_from", "valid_to")
    precedence = F.struct(
        _count_domain_labels("pattern"),
        F.length("pattern"),
        F.expr("action = 'block' AS blocked"),
        *interval_cols,
    )
    decisions_df = active_df.groupBy("url", "fetched_at").agg(
        F.max(precedence).alias("best"), F.count("*").alias("active")
    )
    return fetched_df.join(decisions_df, ["url", "fetched_at"], "left").select(
        key,
        "url",
        "fetched_at",
        F.coalesce("best.blocked", F.lit(False)).alias("blocked"),
        F.coalesce("active", F.lit(0)).alias("active_entries"),
        *(f"best.{name}" for name in interval_cols),
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each entry's half-open validity interval as ``list_name, pattern, action, valid_from, valid_to``.

    An entry is valid until it expires or the next entry for the same list and pattern takes effect; a null ``valid_to``
    is open-ended. Entries with the same effective time are resolved by action (block, then allow, then remove) and then
    by latest expiry; duplicates count once. Entries with no host, recognised action or effective time are ignored. A
    null ``list_name`` is treated as its own list.
    """
    changes_df = materialize(_deduplicate_changes(entries))
    return _changes_to_intervals(
        changes_df, _compute_time_bucket_boundaries(changes_df)
    )


def _deduplicate_changes(entries: DataFrame) -> DataFrame:
    action = F.lower(F.trim("action"))
    priority = F.array_position(F.lit(["remove", "allow", "block"]), action)
    expiry = F.col("expires_at").cast("timestamp").alias("expires_at")
    valid_df = entries.filter(
        (priority > 0)
        & F.col("effective_at").isNotNull()
        & (_extract_host(F.col("pattern")) != "")
    )
    pattern = F.concat(_extract_host(F.col("pattern")), _path(F.col("pattern"))).alias(
        "pattern"
    )
    grouped = valid_df.groupBy(
        "list_name",
        pattern,
        F.col("effective_at").cast("timestamp").alias("valid_from"),
    )
    deduped_df = grouped.agg(
        F.max(
            F.struct(priority, F.isnull("expires_at"), expiry, action.alias("action"))
        ).alias("entry")
    )
    return deduped_df.select(
        *_ENTRY_KEYS, "valid_from", "entry.action", "entry.expires_at"
    )


def _changes_to_intervals(
    changes_df: DataFrame, boundaries: Sequence[int]
) -> DataFrame:
    """Convert changes to intervals that end at their expiry or the next change, whichever comes first.

    The next change is the following one in the same time bucket, or else the first in the next non-empty bucket.
    """
    changes_df = changes_df.withColumns(
        {
            "era": _assign_time_bucket("valid_from", boundaries),
            "timeline": F.struct(*_ENTRY_KEYS),
        }
    )
    starts_df = changes_df.groupBy("timeline", "era").agg(
        F.min("valid_from").alias("first")
    )
    next_starts_df = starts_df.withColumn(
        "first", F.lead("first").over(Window.partitionBy("timeline").orderBy("era"))
    )
    next_in_bucket = F.lead("valid_from").over(
        Window.partitionBy("timeline", "era").orderBy("valid_from")
    )
    valid_to = F.least(F.coalesce(next_in_bucket, "first"), "expires_at").alias(
        "valid_to"
    )
    intervals_df = changes_df.join(next_starts_df, ["timeline", "era"]).select(
        *_ENTRY_KEYS, "action", "valid_from", valid_to
    )
    return intervals_df.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def _compute_time_bucket_boundaries(changes_df: DataFrame) -> list[int]:
    quantiles = F.percentile_approx(
        F.unix_micros("valid_from"),
        [bucket / NUM_TIME_BUCKETS for bucket in range(1, NUM_TIME_BUCKETS)],
    )
    return sorted(set(changes_df.agg(quantiles).first()[0] or ()))


def _assign_time_bucket(time_col: str, boundaries: Sequence[int]) -> Column:
    return F.size(
        F.filter(
            F.lit(boundaries).cast("array<long>"),
            lambda boundary: boundary <= F.unix_micros(time_col),
        )
    )


def _extract_host(url: Column) -> Column:
    return F.btrim(F.lower(F.regexp_extract(url, _URL, 1)), F.lit("*."))


def _path(url: Column) -> Column:
    unescaped = let(F.regexp_extract(url, _URL, 2), _normalise_percent_encoding)
    return F.rtrim(let(unescaped, _remove_dot_segments), F.lit("/?&"))


def _normalise_percent_encoding(path: Column) -> Column:
    """Decode unreserved characters in a single pass and uppercase other escapes. Bare percent signs are preserved."""

    def normalise_escape(chunk: Column) -> Column:
        prefix = F.substring(chunk, 1, 3)
        decoded = F.when(
            prefix.rlike(_UNRESERVED_ESCAPE),
            F.unhex(F.substring(chunk, 2, 2)).cast("string"),
        )
        return F.concat(
            decoded.when(prefix.rlike(_ESCAPE), F.upper(prefix)).otherwise(prefix),
            F.substr(chunk, F.lit(4)),
        )

    normalised = F.array_join(
        F.transform(F.split(path, f"(?={_ESCAPE})"), normalise_escape), ""
    )
    return F.when(path.contains("%"), normalised).otherwise(path)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve empty, ``.`` and ``..`` segments before the query string, never traversing above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_case = F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*+\z", ""))
        return parent_case.when(segment.isin("", "."), acc).otherwise(
            F.concat(acc, F.lit("/"), segment)
        )

    resolved = F.aggregate(
        F.split(F.substring_index(path, "?", 1), "/"), F.lit(""), apply_segment
    )
    return F.when(
        path.rlike("/[/.]"), F.concat(resolved, F.regexp_extract(path, r"(?s)\?.*", 0))
    ).otherwise(path)


def _count_domain_labels(pattern_col: str) -> Column:
    return F.size(F.split(F.regexp_extract(pattern_col, "^[^/?]*", 0), r"\."))


def _build_candidate_patterns(url: Column, max_labels: int, max_depth: int) -> Column:
    """Return every combination of the URL's host suffixes and path prefixes, up to ``max_labels`` and ``max_depth``."""

    def combine(host: Column, segments: Column) -> Column:
        label_counts = F.sequence(
            F.lit(1), F.least(F.size(F.split(host, r"\.")), F.lit(max_labels))
        )
        domains = F.transform(
            label_counts,
            lambda count: F.call_function("substring_index", host, F.lit("."), -count),
        )
        depths = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_depth)))
        paths = F.array_distinct(
            F.transform(
                depths, lambda depth: F.array_join(F.slice(segments, 1, depth), "")
            )
        )
        domain_patterns = F.transform(
            domains,
            lambda domain: F.transform(paths, lambda path: F.concat(domain, path)),
        )
        return F.flatten(domain_patterns)

    segments = F.split(_path(url), "(?=[/?&])", max_depth + 1)
    return let(
        _extract_host(url),
        lambda host: let(segments, lambda parts: combine(host, parts)),
    )
