"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "size draw row score verdict node count leaks key rank host kept start weight ids _range _source".split()


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: object, num_words: int) -> str:
    """Generate seeded random text that includes a few high-frequency stop words."""
    rng = random.Random(str(seed))
    return " ".join(
        rng.choice(["the", "of", *(f"w{rng.randrange(5000)}" for _ in range(6))])
        for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "x") -> str:
    words = text.split()
    for position in positions:
        words[position] = f"edit{tag}at{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    return (
        create_df(spark, schema, rows)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})
    )
