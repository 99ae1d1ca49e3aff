import random
from datetime import datetime, timedelta

from tests.llm.corpus import documents
from tests.support import assert_rows, create_df
from tierforge.llm.url_lists import filter_captures, build_validity_intervals

CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"
LIST_ENTRY_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
# Maps each URL to its matching patterns, most specific first. The credentials in one URL are fake.
MATCHING_PATTERNS_BY_URL = {
    "https://a.example/": ["a.example"],
    "HTTP://user:pw@WWW.A.example.:8080/x/y?q=1#top": [
        "www.a.example",
        "a.example/x/y",
        "a.example/x",
        "a.example",
    ],
    "a.example/x?q": ["a.example/x", "a.example"],
    "https://a.example/xy": ["a.example"],
    "https://a.example/x" + "/deep" * 5_000: ["a.example/x", "a.example"],
    "https://nota.example/x": [],
    "https://b.example/a.example": [],
    "": [],
    None: [],
}


def day(number: int | None) -> datetime | None:
    return None if number is None else datetime(2024, 1, 1) + timedelta(days=number)


def verdict(
    entries: list[tuple], url: str | None, fetched_at: datetime | None
) -> tuple:
    active_entries = []
    for pattern in MATCHING_PATTERNS_BY_URL[url] if fetched_at else []:
        for list_name in ("one", None):
            history = [
                entry
                for entry in entries
                if entry[:2] == (list_name, pattern) and entry[3] <= fetched_at
            ]
            action_priority = ["remove", "allow", "block"].index
            latest = max(
                history,
                key=lambda entry: (
                    entry[3],
                    action_priority(entry[2]),
                    entry[4] or datetime.max,
                ),
                default=None,
            )
            if (
                latest
                and latest[2] != "remove"
                and fetched_at < (latest[4] or datetime.max)
            ):
                active_entries.append(
                    (
                        MATCHING_PATTERNS_BY_URL[url].index(pattern),
                        latest[2] != "block",
                        pattern,
                    )
                )
    _, is_allowed, pattern = min(active_entries, default=(0, True, None))
    return not is_allowed, len(active_entries), pattern


def test_filters_captures_by_entries_active_at_fetch_time(spark, many_partitions):
    rng, patterns = (
        random.Random(0),
        MATCHING_PATTERNS_BY_URL["HTTP://user:pw@WWW.A.example.:8080/x/y?q=1#top"],
    )
    days = list(map(day, range(30)))
    column_choices = [
        ("one", None),
        patterns,
        ("block", "allow", "remove", "remove"),
        days,
        [None] * 30 + days,
    ]
    entries = [tuple(map(rng.choice, column_choices)) for _ in range(120)]
    invalid_entries = [
        (None, "block", day(0)),
        ("b.example", "ban", day(0)),
        ("b.example", "block", None),
    ]
    ignored_rows = [("one", *entry, None) for entry in invalid_entries]
    captures = [
        (day_offset, url, day(day_offset))
        for url in MATCHING_PATTERNS_BY_URL
        for day_offset in (None, 5, *range(-1, 32))
    ]

    entries_df = documents(
        spark, entries + entries[:9] + ignored_rows, LIST_ENTRY_SCHEMA
    )
    result_df = filter_captures(documents(spark, captures, CAPTURE_SCHEMA), entries_df)

    expected = [
        (page_id, url, *verdict(entries, url, fetched_at))
        for page_id, url, fetched_at in captures
    ]
    assert_rows(
        result_df.select("page_id", "url", "blocked", "active_entries", "pattern"),
        expected,
    )


def test_builds_half_open_validity_intervals(spark):
    events = [
        ("Block", 1, None),
        ("remove", 3, None),
        ("block", 5, 6),
        ("allow", 8, None),
    ]
    rows = [
        ("one", "https://*.A.example/", action, day(start), day(end))
        for action, start, end in events
    ]
    entries_df = create_df(spark, LIST_ENTRY_SCHEMA, rows)
    intervals_df = build_validity_intervals(entries_df).selectExpr(
        "pattern", "action", "day(valid_from) - 1", "day(valid_to) - 1"
    )
    assert_rows(
        intervals_df,
        [
            ("a.example", *interval)
            for interval in (("block", 1, 3), ("block", 5, 6), ("allow", 8, None))
        ],
    )


def test_empty_lists_block_nothing_and_empty_captures_return_no_rows(spark):
    captures_df = create_df(spark, CAPTURE_SCHEMA, [(1, "https://a.example/", day(1))])
    assert_rows(
        filter_captures(captures_df, create_df(spark, LIST_ENTRY_SCHEMA, [])).select(
            "blocked"
        ),
        [(False,)],
    )
    assert_rows(
        filter_captures(
            captures_df.limit(0),
            create_df(spark, LIST_ENTRY_SCHEMA, [("one", "a", "block", day(0), None)]),
        ),
        [],
    )


def test_normalizes_url_paths_before_matching(spark):
    blocked_paths = [
        "/%61dm%69n",
        "//admin",
        "/./admin/",
        "/x/y/../../admin/z",
        "/../admin",
        "/x/%2e%2E/admin?next=/../a",
    ]
    blocked_paths += ["/~me/caf%C3%A9", "/100%/%zz", "/x/.." * 2_000 + "/admin"]
    allowed_paths = [
        "/admin/../public",
        "/admin%2Fx",
        "/%2561dmin",
        "/Admin",
        "/.admin",
        "/x?to=/../../admin",
        "/%",
        "/..",
    ]
    expected = {
        f"https://site.example{path}": path in blocked_paths
        for path in blocked_paths + allowed_paths
    }
    nested_host = "a." * 500 + "example"
    expected |= {
        f"https://b.{nested_host}/": True,
        f"https://{nested_host[2:]}/": False,
    }
    patterns = [
        "site.example/admin",
        "site.example/%7Eme//caf%c3%a9",
        "site.example/100%",
        nested_host,
    ]
    entry_exprs = (
        "'list' AS list_name",
        "'block' AS action",
        "timestamp'2024-01-01' AS effective_at",
        "NULL AS expires_at",
    )
    entries_df = documents(spark, zip(patterns), "pattern string").selectExpr(
        "pattern", *entry_exprs
    )
    captures_df = documents(spark, enumerate(expected), "page_id long, url string")
    result_df = filter_captures(
        captures_df.selectExpr("*", "timestamp'2024-02-01' AS fetched_at"), entries_df
    )
    assert_rows(result_df.select("url", "blocked"), expected.items())
