"""Main text extraction from web pages, using one inferred wrapper per host.

Each task aligns its input pages into partial wrappers, so inference does not shuffle pages and a large host is spread
across many tasks. The partial wrappers are then merged in a two-stage salted aggregation.

Page-specific element names, such as heading anchors, make a wrapper grow with its host's page count. Such a host is
refitted on all its pages, without a size limit, with those names replaced by a placeholder.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.llm.article_slots import (
    Slots,
    select_article_slots,
    extract_slot_texts,
    extract_marker_keywords,
)
from tierforge.llm.frames import broadcast_if_small
from tierforge.llm.markup import Token, tokenize
from tierforge.llm.words import iter_text_slices
from tierforge.llm.wrappers import MIN_CONTEXTS, Term
from tierforge.tables.scratch import materialize

# A host whose wrapper exceeds this many terms is refitted with rare names masked and no size limit.
MAX_TERMS = 2_000
# A task flushes its partial wrappers once it has buffered this many.
MAX_OPEN_HOSTS = 500
MERGE_SALT_BUCKETS = 64
# Replaces rare names. A bare tag would make their elements indistinguishable from the template's unnamed ones.
_RARE_NAME_PLACEHOLDER = "*"
_NAMES_ARROW_SCHEMA = pa.schema(
    {"host": pa.string(), "page": pa.int64(), "names": pa.list_(pa.string())}
)
_WRAPPERS_ARROW_SCHEMA = pa.schema({"host": pa.string(), "wrapper": pa.string()})
_WRAPPERS_SCHEMA = "host string, wrapper string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer ``host, wrapper`` rows from all rows of ``url, html``. Deserialise a wrapper with ``Term.from_json``.

    Pages without a host or without text are ignored. Duplicate pages are counted each time, but duplicates of an
    article never cause its text to be treated as part of the template.
    """
    pages = pages.select(_extract_host(), "html").filter("host != ''")
    wrappers = materialize(
        _fit_host_wrappers(
            pages.withColumn("names", F.lit(None).cast("string")), MAX_TERMS
        )
    )
    oversized_hosts = wrappers.filter("wrapper IS NULL").select("host")
    if oversized_hosts.isEmpty():
        return wrappers
    common_names = _find_common_names(
        pages.join(broadcast_if_small(oversized_hosts), "host", "left_semi")
    )
    common_names = materialize(
        oversized_hosts.join(common_names, "host", "left").fillna({"names": ""})
    )
    refitted = _fit_host_wrappers(
        pages.join(broadcast_if_small(common_names), "host"), math.inf
    )
    return materialize(wrappers.filter("wrapper IS NOT NULL").unionByName(refitted))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id, url, text, matched`` for each input row of ``page_id, url, html``.

    ``text`` contains the article's blocks in page order, with character references decoded and whitespace collapsed.
    By default, ``wrappers`` is inferred from ``pages``. A page that does not match its host's wrapper is aligned with
    it first, and a page with no host or wrapper uses one inferred from itself alone; ``matched`` is false for both.

    Pages are never truncated, and malformed markup is closed as a browser would. Null or empty html, or a page with
    only boilerplate, yields an empty text. Ids are passed through unchanged, and rows are not deduplicated.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    joined = pages.select("page_id", "url", "html", _extract_host()).join(
        broadcast_if_small(wrappers), "host", "left"
    )
    output_schema = pages.select(
        "page_id", "url", F.lit("").alias("text"), F.lit(False).alias("matched")
    ).schema
    return joined.mapInArrow(_extract_text_batches, output_schema)


def _extract_host() -> Column:
    return F.lower(
        F.regexp_extract("url", r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:\s]*)", 1)
    ).alias("host")


def _rows(batch: pa.RecordBatch, *extra_columns: str) -> Iterator[tuple]:
    """Yield ``(*extra_columns, html)`` for each row, converting to Python strings one slice at a time."""
    for row_slice in iter_text_slices(batch["html"]):
        columns = [
            *(batch[name][row_slice] for name in extra_columns),
            batch["html"][row_slice].fill_null(""),
        ]
        yield from zip(*(column.to_pylist() for column in columns), strict=True)


def _find_common_names(pages: DataFrame) -> DataFrame:
    """Return ``host, names``: the dot-separated names found on enough distinct pages to be part of a template."""

    def extract_page_names(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [
                list(_extract_names(_iter_labels(tokenize(html))))
                for (html,) in _rows(batch)
            ]
            yield pa.record_batch(
                [batch["host"], batch["page"], names], _NAMES_ARROW_SCHEMA
            )

    hashed = pages.withColumn("page", F.xxhash64("html"))
    page_names = hashed.mapInArrow(
        extract_page_names, "host string, page long, names array<string>"
    )
    counts = (
        page_names.select("host", "page", F.explode("names").alias("name"))
        .distinct()
        .groupBy("host", "name")
        .count()
    )
    common_names = counts.filter(F.col("count") >= MIN_CONTEXTS)
    return common_names.groupBy("host").agg(
        F.array_join(F.collect_list("name"), ".").alias("names")
    )


def _iter_labels(tokens: Sequence[Token]) -> Iterator[str]:
    for token in tokens:
        yield token.label
        yield from _iter_labels(token.children)


def _extract_names(labels: Iterable[str]) -> set[str]:
    return {name for label in labels for name in label.partition(">")[0].split(".")[1:]}


def _mask_rare_names(tokens: Sequence[Token], common_names: set[str]) -> list[Token]:
    """Replace names not in ``common_names`` with the placeholder, keeping boilerplate and article marker keywords."""

    def mask_label(label: str) -> str:
        tag, *names = label.split(".")
        names = {
            (
                name
                if name in common_names
                else "-".join(
                    [_RARE_NAME_PLACEHOLDER, *sorted(extract_marker_keywords(name))]
                )
            )
            for name in names
        }
        return ".".join([tag, *sorted(names)])

    return [
        token._replace(
            label=">".join(map(mask_label, token.label.split(">"))),
            children=_mask_rare_names(token.children, common_names),
        )
        for token in tokens
    ]


def _fit_host_wrappers(pages: DataFrame, max_terms: float) -> DataFrame:
    """Fit one wrapper per host (null if it exceeds ``max_terms``). Where ``names`` is set, other names are masked."""

    def merge_group(group: pa.Table) -> pa.Table:
        return _align_wrappers(group, max_terms)

    partials = pages.mapInArrow(
        lambda batches: _align_pages(batches, max_terms), _WRAPPERS_SCHEMA
    )
    salted = partials.withColumn(
        "salt", F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_SALT_BUCKETS))
    ).groupBy("host", "salt")
    return (
        salted.applyInArrow(merge_group, _WRAPPERS_SCHEMA)
        .groupBy("host")
        .applyInArrow(merge_group, _WRAPPERS_SCHEMA)
    )


def _align_pages(
    batches: Iterable[pa.RecordBatch], max_terms: float
) -> Iterator[pa.RecordBatch]:
    def build_output_batch() -> pa.RecordBatch:
        serialised = [_serialise(wrapper, max_terms) for wrapper in wrappers.values()]
        return pa.record_batch([list(wrappers), serialised], _WRAPPERS_ARROW_SCHEMA)

    @lru_cache(MAX_OPEN_HOSTS)
    def parse_names(names: str) -> set[str]:
        return set(names.split("."))

    wrappers = {}
    for batch in batches:
        for host, names, html in _rows(batch, "host", "names"):
            if (tokens := tokenize(html)) and (
                wrapper := wrappers.setdefault(host, Term())
            ):
                wrapper.absorb(
                    tokens
                    if names is None
                    else _mask_rare_names(tokens, parse_names(names))
                )
                if wrapper.seen % 16 == 1 and _is_too_large(wrapper, max_terms):
                    wrappers[host] = None
            if len(wrappers) >= MAX_OPEN_HOSTS:
                yield build_output_batch()
                wrappers = {}
    yield build_output_batch()


def _align_wrappers(group: pa.Table, max_terms: float) -> pa.Table:
    merged = Term()
    for partial in group.sort_by("wrapper")["wrapper"]:
        if not partial.is_valid or _is_too_large(merged, max_terms):
            merged = None
            break
        merged.merge(Term.from_json(partial.as_py()))
    return pa.table(
        [group["host"][:1], [_serialise(merged, max_terms)]], _WRAPPERS_ARROW_SCHEMA
    )


def _is_too_large(wrapper: Term, max_terms: float) -> bool:
    return max_terms < math.inf and sum(1 for _ in wrapper.walk()) > max_terms


def _serialise(wrapper: Term | None, max_terms: float) -> str | None:
    return (
        None
        if wrapper is None or _is_too_large(wrapper, max_terms)
        else wrapper.to_json()
    )


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    @lru_cache(MAX_OPEN_HOSTS)
    def load_wrapper(wrapper_json: str) -> tuple[Term, Slots, set[str] | None]:
        """Return the wrapper, its article slots and, if it was fitted with rare names masked, its names."""
        wrapper = Term.from_json(wrapper_json)
        names = _extract_names(term.label for term in wrapper.walk())
        return (
            wrapper,
            select_article_slots(wrapper),
            (
                names
                if any(name.startswith(_RARE_NAME_PLACEHOLDER) for name in names)
                else None
            ),
        )

    def extract_text(wrapper_json: str | None, html: str) -> tuple[str, bool]:
        tokens = tokenize(html)
        if wrapper_json and (names := load_wrapper(wrapper_json)[2]):
            tokens = _mask_rare_names(tokens, names)
        if matched := wrapper_json is not None and load_wrapper(wrapper_json)[
            0
        ].matches(tokens):
            slots = load_wrapper(wrapper_json)[1]
        else:
            wrapper = Term.from_json(wrapper_json) if wrapper_json else Term()
            wrapper.absorb(tokens)
            slots = select_article_slots(wrapper)
        return " ".join(extract_slot_texts(tokens, slots)), matched

    for batch in batches:
        results = [
            extract_text(wrapper_json, html)
            for wrapper_json, html in _rows(batch, "wrapper")
        ]
        results = pa.array(
            results, pa.struct({"text": pa.string(), "matched": pa.bool_()})
        )
        texts, matched = results.flatten()
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": texts,
                "matched": matched,
            }
        )
