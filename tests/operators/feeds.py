"""Random CDC feeds with frequent ordering ties, and pure-Python reference implementations for expected results."""

import itertools
import random
from datetime import datetime
from typing import NamedTuple

from tierforge import ChangeSpec

SCHEMA = "id int, key int, at timestamp_ntz, sequence int, operation string, colour string, amount int, run int"
SPEC = ChangeSpec(("key",), ("at", "sequence"), ("id",), "operation = 'D'")
DAYS = [datetime(2024, 1, day) for day in range(1, 13)]


class Change(NamedTuple):
    id: int
    key: int | None
    at: datetime | None
    sequence: int | None
    operation: str | None
    colour: str | None
    amount: int | None
    run: int

    @property
    def position(self) -> tuple:
        return self.at, self.sequence

    @property
    def rank(self) -> tuple:
        return self.at, -1 if self.sequence is None else self.sequence


def random_feed(seed: int, count: int = 150) -> list[Change]:
    """Generate out-of-order changes across three runs, with some duplicates and about half on one hot key."""
    rng = random.Random(seed)
    field_choices = (
        [None, *[0] * 12, *range(1, 12)],
        [None, *DAYS],
        [None, 0, 1],
        ["I", "U", "U", "D", "d", None],
        ["red", "red", "red", None],
        [None, *range(5)],
        range(3),
    )
    changes = [
        Change(change_id, *map(rng.choice, field_choices)) for change_id in range(count)
    ]
    return changes + changes[::7]


def deduplicate_changes_by_key(feed: list[Change]) -> list[list[Change]]:
    """Return each key's changes in order, keeping the one with the highest ID at each position."""
    valid_changes = sorted(
        (c for c in feed if None not in (c.key, c.at)),
        key=lambda c: (c.key, c.rank, c.id),
    )
    by_key = itertools.groupby(valid_changes, lambda change: change.key)
    return [
        list({change.position: change for change in changes}.values())
        for _, changes in by_key
    ]


def current(feed: list[Change]) -> list[Change]:
    return [
        timeline[-1]
        for timeline in deduplicate_changes_by_key(feed)
        if timeline[-1].operation != "D"
    ]


def versions(feed: list[Change]) -> list[tuple]:
    return [
        (*change, change.position, next_change and next_change.position)
        for timeline in deduplicate_changes_by_key(feed)
        for change, next_change in itertools.pairwise([*timeline, None])
        if change.operation != "D"
    ]


def colour_versions(feed: list[Change]) -> list[tuple]:
    result = []
    for timeline in deduplicate_changes_by_key(feed):
        groups = [
            list(group)
            for _, group in itertools.groupby(
                timeline, lambda c: (c.operation == "D", c.colour)
            )
        ]
        for group, next_group in itertools.pairwise([*groups, None]):
            first = group[0]
            end = next_group and next_group[0].position
            if first.operation != "D":
                result.append(
                    (
                        *group[-1],
                        first.position,
                        end,
                        (*first.position, first.id),
                        len(group),
                    )
                )
    return result
