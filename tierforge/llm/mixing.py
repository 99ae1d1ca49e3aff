"""Mix sources according to target weights, sampling each to its exact word budget.

Each row gets a pseudorandom hash key. A range sort on (source, key) with distributed prefix sums finds the row where
a source's final, partial epoch ends. This per-source cutoff determines the whole sample, so texts are never sorted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.errors import ConfigError
from tierforge.llm.frames import broadcast_if_small, add_running_totals
from tierforge.llm.words import WORD_PATTERN
from tierforge.tables.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class DataMix:
    """A sampling plan for ``docs``. ``cuts`` has one row per source and ``sizes`` has one row per document."""

    docs: DataFrame
    sizes: DataFrame
    cuts: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` for each input row. Amounts are in words."""
        size, sampling_key = F.col("size"), F.col("draw")
        partial_words = F.when(sampling_key < F.col("cut_draw"), size).when(
            sampling_key == F.col("cut_draw"), F.least(size, "cut_words")
        )
        sampled_words = F.col("epochs") * size + F.coalesce(partial_words, F.lit(0))
        report_df = self._with_cuts(self.sizes).withColumn("taken", sampled_words)
        return report_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, truncating the cutoff row to fit the word budget."""
        keyed_df = self.docs.filter(F.col("text").rlike(WORD_PATTERN)).select(
            F.struct("*").alias("row"), "source", _sampling_hash(self.seed)
        )
        at_cutoff = (F.col("draw") == F.col("cut_draw")) & (F.col("cut_words") > 0)
        n_copies = F.col("epochs") + F.when(
            at_cutoff | (F.col("draw") < F.col("cut_draw")), 1
        ).otherwise(0)
        exploded_df = (
            self._with_cuts(keyed_df)
            .filter(n_copies > 0)
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), n_copies)))
        )
        truncated_text = F.array_join(
            F.slice(
                F.split("row.text", r"(?<=\S)(?=\s)"), 1, F.col("cut_words").cast("int")
            ),
            "",
        )
        text = F.when(
            at_cutoff & (F.col("epoch") > F.col("epochs")), truncated_text
        ).otherwise(F.col("row.text"))
        return exploded_df.select(
            F.col("row").withField("text", text).alias("row")
        ).select("row.*")

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        return _join_on_source(df, broadcast_if_small(self.cuts))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: float,
    seed: int = 0,
) -> DataMix:
    """Allocate ``budget_share`` times the word count of ``docs`` across sources by ``weights`` (``source, weight``).

    Each source is capped at ``max_epochs`` times its size, and any excess is redistributed to the others by weight.
    A source yields its target rounded down to whole words, deterministically and regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and multiple weights for
    a source are summed. A null or blank text has size 0 and is never sampled. Rows with the same id, source and text are
    sampled identically: at a cutoff they split the remaining words equally, rounded down.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ConfigError(["a mix needs a budget of 0 or more, and more than 0 epochs"])
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count.alias("size"), _sampling_hash(seed))
    )

    key_sizes_df = sizes_df.groupBy("source", "draw").agg(
        F.sum("size").alias("size"), F.count("*").alias("copies")
    )
    offsets_df = add_running_totals(key_sizes_df, ["source", "draw"], before="size")
    sources_df = offsets_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("before").alias("start")
    )

    target_words = F.floor("target")
    epoch_words = F.greatest("source_size", F.lit(1))
    budgets_df = _allocate_targets(
        sources_df, weights, budget_share, max_epochs
    ).withColumns(
        {
            "epochs": F.call_function("div", target_words, epoch_words),
            "end": F.col("start") + target_words % epoch_words,
        }
    )
    budgets_df = materialize(budgets_df)
    remaining_words = F.col("end") - F.col("before")
    boundary_df = _join_on_source(offsets_df, broadcast_if_small(budgets_df)).filter(
        remaining_words.between(0, F.col("size") - 1)
    )
    words_per_copy = F.call_function("div", remaining_words, F.col("copies")).alias(
        "cut_words"
    )
    cutoffs_df = _join_on_source(
        budgets_df,
        boundary_df.select("source", F.col("draw").alias("cut_draw"), words_per_copy),
    )
    return DataMix(docs, sizes_df, materialize(cutoffs_df.drop("start", "end")), seed)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``pattern`` round-robin to sources sorted by code point, nulls last."""
    sources_df = docs.select("source").distinct().withColumn("one", F.lit(1))
    ranked_df = add_running_totals(
        sources_df, [F.col("source").asc_nulls_last()], rank="one"
    )
    weight = F.get(
        F.lit([float(weight) for weight in pattern]),
        (F.col("rank") % len(pattern)).cast("int"),
    )
    return ranked_df.select("source", weight.alias("weight"))


def _allocate_targets(
    sources_df: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target = min(cap, level * weight)``, choosing the level by water-filling so targets sum to the budget.

    Sources saturate in order of cap / weight. Each source gives a candidate level by treating all earlier sources as
    saturated and splitting the remaining budget among the rest. No candidate exceeds the true level, and the first
    unsaturated source attains it, so the level is their maximum.
    """
    weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    capped_df = _join_on_source(sources_df, weights).withColumn(
        "cap", F.col("source_size") * float(max_epochs)
    )
    capped_df, totals = materialize_with_metrics(
        capped_df, size=F.sum("source_size"), weight=F.sum("weight")
    )
    sort_keys = [F.col("cap") / F.col("weight"), "source"]
    cumulative_df = add_running_totals(
        capped_df.filter("weight > 0"),
        sort_keys,
        caps_before="cap",
        weight_before="weight",
    )
    remaining_budget = F.lit(budget_share * (totals["size"] or 0)) - F.col(
        "caps_before"
    )
    level = cumulative_df.agg(
        F.max(
            F.try_divide(
                remaining_budget, F.lit(totals["weight"]) - F.col("weight_before")
            )
        )
    ).first()[0]
    target = F.least("cap", F.coalesce("weight", F.lit(0.0)) * (level or 0.0))
    return capped_df.select(*sources_df.columns, target.alias("target"))


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")


def _join_on_source(df: DataFrame, per_source_df: DataFrame) -> DataFrame:
    renamed_df = per_source_df.withColumnRenamed("source", "_source")
    return df.join(
        renamed_df, F.col("source").eqNullSafe(F.col("_source")), "left"
    ).drop("_source")
