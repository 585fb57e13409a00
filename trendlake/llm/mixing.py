"""Resample a corpus to target token proportions using iterative proportional fitting (raking).

Documents are aggregated into strata, one per combination of source, language and topic. Raking rescales the strata's
sampling rates to fit each marginal in turn until all are satisfied. The result is the mix that meets the targets with
minimum KL divergence from the corpus. Implemented entirely with DataFrame expressions.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm import id_sets
from trendlake.llm.corpus import doc_id
from trendlake.operators.skew import lookup_join
from trendlake.session import materialize

_SWEEPS_PER_JOB = 8
_CELLS_PER_TASK = 100_000
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class MixConfig:
    """Target distribution and sampling settings for a corpus mix.

    ``targets`` maps each column to either relative weights for its values (omitted values get zero weight) or an
    exponent applied to the corpus proportions (1 preserves them, 0 makes them uniform). The token budget is
    ``token_share`` times the corpus token count, and each document is sampled at most ``max_copies`` times.
    """

    targets: Mapping[str, Mapping[str | None, float] | float] = field(
        default_factory=lambda: {"source": 0.7, "lang": 0.7, "topic": 0.9}
    )
    token_share: float = 0.6
    max_copies: int = 1
    seed: int = 0
    tolerance: float = 1e-4
    max_sweeps: int = 200

    def __post_init__(self):
        weight_maps = [
            target for target in self.targets.values() if isinstance(target, Mapping)
        ]
        weights = [weight for target in weight_maps for weight in target.values()]
        if (
            not self.targets
            or self.token_share <= 0
            or self.max_copies < 1
            or min(weights, default=0) < 0
        ):
            raise ValueError(
                "a mix needs targets without negative weights, a positive token_share and max_copies"
            )


def sample_profiles(profiles: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Sample ``profiles``, which must contain ``doc_id``, ``n_tokens`` and the target columns.

    Returns those columns for each row, plus its stratum's calibrated ``rate`` (the expected number of copies, or a
    probability when ``max_copies`` is 1) and the sampled number of ``copies``. Sampling hashes the seed and the id, so
    it is deterministic across partitionings and retries. Rows in the same stratum with the same id, including a null
    id, get the same number of copies.

    Null is treated as a regular value in target columns. Null or negative token counts become zero, and those rows are
    sampled at their stratum's rate. Empty input returns no rows. Other columns are ignored.
    """
    target_cols = [F.col(name).cast("string") for name in config.targets]
    n_tokens = F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0)).alias("n_tokens")
    normalized = materialize(profiles.select(doc_id(), *target_cols, n_tokens))
    join_key = F.to_json(F.array(*config.targets)).alias("cell")
    rates = rake(
        normalized.groupBy(*config.targets).agg(F.sum("n_tokens").alias("n_tokens")),
        config,
    )
    joined = lookup_join(
        normalized.select("*", join_key),
        rates.select(join_key, "rate"),
        ["cell"],
        spread_by="doc_id",
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id"), 11) / 2.0**53
    )
    copies = F.floor("rate") + (uniform < F.col("rate") % 1).cast("bigint")
    return joined.select(*normalized.columns, "rate", copies.alias("copies"))


def resample(docs: DataFrame, sampled: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count in ``sampled``, keeping all columns and dropping null ids."""
    return id_sets.replicate_rows(docs, sampled)


def rake(strata: DataFrame, config: MixConfig) -> DataFrame:
    """Add a sampling ``rate`` column to ``strata``, which must contain the target columns and ``n_tokens``.

    A value with too few tokens to meet its target is capped at its capacity, and the shortfall is redistributed
    proportionally across the column's other values. Raking converges when every marginal's relative error is within
    ``tolerance``. If targets conflict, it stops once the rates stabilize, with the last column fitting best, and logs
    a warning. Use ``marginals`` to inspect the resulting distribution.
    """
    strata = materialize(strata)
    n_strata, total = strata.agg(F.count("*"), F.sum("n_tokens")).first()
    if not total:
        return strata.withColumn(
            "rate", F.lit(float(min(config.token_share, config.max_copies)))
        )

    def coalesce_if_small(df: DataFrame) -> DataFrame:
        # Use a single partition when the strata fit in one task, to avoid a shuffle at every step.
        return df.coalesce(1) if n_strata <= _CELLS_PER_TASK else df

    rate = F.least("weight", F.lit(float(config.max_copies)))
    corrections = [
        F.try_divide(
            f"{name}_target",
            F.sum(F.col("n_tokens") * rate).over(Window.partitionBy(name)),
        )
        for name in config.targets
    ]
    state = _with_targets(
        coalesce_if_small(strata), config, config.token_share * total
    ).withColumn("weight", F.lit(config.token_share))
    for _ in range(0, config.max_sweeps, _SWEEPS_PER_JOB):
        state = coalesce_if_small(state).withColumn("earlier", rate)
        for correction in corrections * _SWEEPS_PER_JOB:
            corrected = F.col("weight") * F.nvl(correction, F.lit(1))
            state = state.withColumn("weight", F.least(corrected, F.lit(_MAX_WEIGHT)))
        relative_error = F.greatest(
            F.lit(0.0), *(F.abs(correction - 1) for correction in corrections)
        )
        state = materialize(state.withColumn("misfit", relative_error))
        max_error, max_rate_change = state.agg(
            F.max("misfit"), F.max(F.abs(rate - F.col("earlier")))
        ).first()
        if (
            max_error <= config.tolerance
            or max_rate_change <= config.tolerance * config.token_share
        ):
            break
    if max_error > config.tolerance:
        logging.getLogger(__name__).warning(
            "the targets were not met: a marginal is off by %.3g%%", 100 * max_error
        )
    return state.select(*strata.columns, rate.alias("rate"))


def marginals(sampled: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the corpus, expected and sampled token counts for each ``dimension`` and ``value``."""
    tokens = F.col("n_tokens")
    return (
        sampled.unpivot(
            ["n_tokens", "rate", "copies"], list(config.targets), "dimension", "value"
        )
        .groupBy("dimension", "value")
        .agg(
            F.sum(tokens).alias("corpus_tokens"),
            F.sum(tokens * F.col("rate")).alias("expected_tokens"),
            F.sum(tokens * F.col("copies")).alias("drawn_tokens"),
        )
    )


def _with_targets(strata: DataFrame, config: MixConfig, budget: float) -> DataFrame:
    """Add ``<column>_target`` for each target column: the target token count for the stratum's value in that column."""
    columns = strata.columns
    for name, target in config.targets.items():
        supply = F.col(f"{name}_supply")
        strata = strata.withColumn(
            f"{name}_supply", F.sum("n_tokens").over(Window.partitionBy(name))
        )
        weight = (
            _lookup_weight(F.col(name), target)
            if isinstance(target, Mapping)
            else F.pow(supply, float(target))
        )
        strata = strata.withColumn(
            f"{name}_weight", F.when(supply > 0, weight).otherwise(0.0)
        )
    strata = materialize(strata)
    targets = []
    for name in config.targets:
        capacity = F.col(f"{name}_supply") * config.max_copies
        weight = F.col(f"{name}_weight")
        scale = _solve_tokens_per_weight(
            strata.select(
                name, capacity.alias("most"), weight.alias("weight")
            ).distinct(),
            budget,
        )
        targets.append(F.least(capacity, scale * weight).alias(f"{name}_target"))
    return strata.select(*columns, *targets)


def _solve_tokens_per_weight(capacities: DataFrame, budget: float) -> float:
    """Solve for the tokens per unit weight at which the allocations, each capped at ``most``, sum to ``budget``."""
    scale = 0.0
    while True:
        is_capped = F.col("most") <= scale * F.col("weight")
        capped_tokens, uncapped_weight, next_breakpoint = capacities.agg(
            F.sum(F.when(is_capped, F.col("most")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.min(F.when(~is_capped, F.try_divide("most", "weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (budget - capped_tokens) / uncapped_weight) <= scale
        ):
            return scale
        if next_scale <= next_breakpoint:
            return next_scale
        scale = next_scale


def _lookup_weight(value: Column, weights: Mapping[str | None, float]) -> Column:
    non_null = {
        str(key): float(weight) for key, weight in weights.items() if key is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(non_null)), F.lit(list(non_null.values()))
    ).cast("map<string,double>")
    weight = F.nvl(F.try_element_at(weight_map, value), F.lit(0.0))
    return F.when(value.isNull(), float(weights.get(None, 0))).otherwise(weight)
