"""Resample a corpus to target mixture weights when documents have soft domain membership.

A document's sampling *rate* is its expected number of copies in the mixture. It contributes
rate * tokens * posterior tokens to each domain, and rate * tokens to its source. Projected gradient
descent finds bounded rates that minimize the squared errors of these totals.

Each step needs only one residual per domain and source, computed in a single aggregation over the documents.
A document's rate is a fold over the step history, so rates are never stored, shuffled or collected.
The number of sources is unbounded: their targets and steps stay in a DataFrame that is joined to the documents.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.text import quoted_col
from sluiceway.llm.arrays import nested_literal
from sluiceway.llm.domains import DomainClassifier, with_posteriors
from sluiceway.operators import placement
from sluiceway.sources.storage import materialize

log = logging.getLogger(__name__)
_RANDOM_BITS = 52
_MAX_STEP_SIZE = 50.0
# To guarantee termination, a larger step must achieve this fraction of the safe step's loss reduction.
_MIN_GAIN = 0.1
# The broadcast limit is in JSON bytes. This is the maximum size of one step; per-row overhead counts as two steps.
_BYTES_PER_STEP = 25
# A group is a domain or a source. Each domain has its own slot; sources share one slot and are keyed by name.
_SOURCE_SLOT, _FIRST_DOMAIN_SLOT = 0, 1


@dataclass(frozen=True)
class MixtureTargets:
    """Relative token weights for the mixture's `domains` and `sources`. Either may be empty to leave it unconstrained.

    `sources` may also be a DataFrame of `source` and `weight`, of any size; weights of duplicate sources are summed.
    The key None covers all unlisted values, including a null source. Without it, they get zero weight.
    """

    domains: Mapping[str | None, float] = field(default_factory=dict)
    sources: Mapping[str | None, float] | DataFrame = field(default_factory=dict)

    def __post_init__(self) -> None:
        for weights in (self.domains, self.sources):
            if isinstance(weights, Mapping) and weights:
                _validate_weights(min(weights.values()), sum(weights.values()))


def compute_temperature_targets(
    scored_df: DataFrame, exponent: float = 0.5
) -> MixtureTargets:
    """Weight each domain and source in the output of `with_posteriors` by its token count raised to `exponent`.

    1 preserves the corpus distribution and 0 makes it uniform. Source weights are a DataFrame, with null as one source.
    """

    def compute_weights(df: DataFrame, key: str, tokens: Column) -> DataFrame:
        totals_df = (
            df.groupBy(key)
            .agg(F.sum(tokens).alias("tokens"))
            .filter(F.col("tokens") > 0)
        )
        return totals_df.select(key, F.pow("tokens", F.lit(exponent)).alias("weight"))

    shares_df = scored_df.select(
        "n_tokens", F.explode("posteriors").alias("name", "share")
    )
    domains = dict(
        sorted(
            compute_weights(
                shares_df, "name", F.col("n_tokens") * F.col("share")
            ).collect()
        )
    )
    sources_df = compute_weights(
        scored_df.select("n_tokens", F.col("source").cast("string")),
        "source",
        F.col("n_tokens"),
    )
    return MixtureTargets(domains, sources_df)


def with_sampling_rates(
    scored_df: DataFrame,
    targets: MixtureTargets,
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int | None = None,
    grow: bool = False,
) -> DataFrame:
    """Add a `rate` in [0, `max_rate`] to the output of `with_posteriors`. The input is read twice, so materialize it first.

    The target size is `budget` times the corpus token count. Fitting converges when a plain gradient step changes
    at most a `tolerance` fraction of any group's tokens; reaching `max_steps` first logs a warning. Infeasible targets
    yield the least-squares solution and a warning. Rows with no tokens are assigned a rate like any other row.

    With `grow`, `budget` is only a lower bound: the mixture grows to the largest size at which every domain and
    source, considered independently, can meet its target share at `max_rate`.
    """
    if not tolerance > 0:
        raise ValueError("the tolerance must be positive")
    groups_df, has_sources = _build_target_groups(scored_df.sparkSession, targets)
    num_axes = bool(targets.domains) + has_sources
    source = (F.col("source") if has_sources else F.lit(None)).cast("string")
    memberships = _memberships(targets.domains, has_sources)
    docs_df = scored_df.select(
        "n_tokens", source.alias("source"), memberships.alias("memberships")
    )
    docs_df = materialize(docs_df, "memberships")
    members_df = _members(docs_df, groups_df, _collect_group_summary(groups_df))
    groups_df = materialize(
        _with_expected_tokens(groups_df, members_df, available=F.lit(1.0)), "groups"
    )
    non_empty_df = groups_df.filter(F.col("available") > 0)
    available, max_feasible_tokens = non_empty_df.agg(
        F.sum("available"), F.min(F.try_divide("available", "wanted"))
    ).first()
    total_tokens = available / num_axes if available else 0.0
    if grow and max_feasible_tokens:
        budget = max(budget, max_rate * min(max_feasible_tokens / total_tokens, 1.0))
    initial_rate = min(budget, max_rate)

    if total_tokens:
        groups_df = groups_df.withColumn(
            "excess",
            initial_rate * F.col("available") - budget * total_tokens * F.col("wanted"),
        )
        # With errors normalized by the available tokens, the gradient's Lipschitz constant is the number of axes.
        groups_df = _run_gradient_descent(
            docs_df,
            groups_df,
            initial_rate,
            max_rate,
            1.0 if num_axes < 2 else 0.8,
            tolerance,
            max_steps,
        )
        abs_error = groups_df.agg(F.sum(F.abs("excess"))).first()[0] / num_axes
        if abs_error > tolerance * total_tokens:
            log.warning(
                "the mixture misses its targets by %.1f%%",
                100 * abs_error / (budget * total_tokens),
            )
    joined_df, match, updates = _join_group_steps(
        scored_df, groups_df, _collect_group_summary(groups_df), source, memberships
    )
    return joined_df.withColumn(
        "rate", _compute_rate(updates, initial_rate, max_rate)
    ).drop(match)


def copies(seed: int = 0) -> Column:
    """Return a row's number of copies: its `rate`, stochastically rounded using a hash of its id and token count.

    The result is deterministic across task retries and duplicate rows.
    """
    uniform = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", "n_tokens"), 64 - _RANDOM_BITS
        )
        / 2**_RANDOM_BITS
    )
    return (F.floor("rate") + (uniform < F.col("rate") % 1).cast("int")).cast("int")


def sample_mixture(
    docs_df: DataFrame,
    classifier: DomainClassifier,
    targets: MixtureTargets | float = 0.5,
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
    grow: bool = False,
) -> DataFrame:
    """Resample `docs_df`, emitting each row unchanged once per sampled copy. Requires a `source` column.

    A numeric `targets` is the exponent for `compute_temperature_targets`.
    See `with_sampling_rates` for `budget` and `grow`.
    """
    other_cols = F.struct(
        *[quoted_col(name) for name in docs_df.columns if name != "text"]
    ).alias("others")
    scored_df = materialize(
        with_posteriors(
            docs_df.select("doc_id", "text", "source", other_cols), classifier
        ),
        "classified",
    )
    weights = (
        targets
        if isinstance(targets, MixtureTargets)
        else compute_temperature_targets(scored_df, targets)
    )
    with_rates_df = with_sampling_rates(scored_df, weights, budget, max_rate, grow=grow)
    sampled_df = with_rates_df.select(
        "text", "others", F.explode(F.array_repeat(F.lit(0), copies(seed)))
    )
    return sampled_df.select("text", "others.*").select(
        *map(quoted_col, docs_df.columns)
    )


def _validate_weights(min_weight: float, total_weight: float) -> None:
    if not (min_weight >= 0 and 0 < total_weight < math.inf):
        raise ValueError("weights must be finite, not negative and not all zero")


def _build_target_groups(
    spark: SparkSession, targets: MixtureTargets
) -> tuple[DataFrame, bool]:
    """Return each `group` with its target share (`wanted`) and empty `steps`, and whether there are source targets."""
    domains, sources = targets.domains, targets.sources

    def create_df(records: list[dict], fields: str) -> DataFrame:
        return spark.range(1, numPartitions=1).select(
            F.inline(nested_literal(records, f"array<struct<{fields}>>"))
        )

    if isinstance(sources, Mapping):
        records = [
            {"source": name, "weight": float(weight)}
            for name, weight in sources.items()
        ]
        sources = create_df(records, "source: string, weight: double")
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(math.nan)).alias("weight")
    sources = sources.select(F.col("source").cast("string"), weight)
    min_weight, total_weight = sources.agg(F.min("weight"), F.sum("weight")).first()

    slots = enumerate(
        [None, *_get_non_null_names(domains)] if domains else [], _FIRST_DOMAIN_SLOT
    )
    slot_targets = [
        {"slot": slot, "wanted": float(domains.get(name, 0) / sum(domains.values()))}
        for slot, name in slots
    ]
    if has_sources := total_weight is not None:
        _validate_weights(min_weight, total_weight)
        slot_targets.append({"slot": _SOURCE_SLOT, "wanted": 0.0})
    shares_df = create_df(slot_targets, "slot: int, source: string, wanted: double")
    if has_sources:
        shares_df = shares_df.union(
            sources.select(
                F.lit(_SOURCE_SLOT), "source", F.col("weight") / total_weight
            )
        )
    groups_df = shares_df.groupBy("slot", "source").agg(F.sum("wanted").alias("wanted"))
    steps = F.array().cast("array<double>").alias("steps")
    return (
        materialize(groups_df.select(_group_key(), "wanted", steps), "groups"),
        has_sources,
    )


def _group_key() -> Column:
    """Return the group key. `source` is null for domains and for sources not listed in the targets."""
    return F.struct("slot", "source").alias("group")


def _get_non_null_names(weights: Mapping[str | None, float]) -> list[str]:
    return [name for name in weights if name is not None]


def _memberships(domains: Mapping[str | None, float], has_sources: bool) -> Column:
    """Return a row's group memberships as an array of (slot, share) structs."""

    def to_membership(entry: Column) -> Column:
        position = F.coalesce(
            F.array_position(
                nested_literal(_get_non_null_names(domains), "array<string>"),
                entry["key"],
            ),
            F.lit(0),
        )
        return F.struct(
            (_FIRST_DOMAIN_SLOT + position).cast("int").alias("slot"),
            entry["value"].alias("share"),
        )

    source_records = [{"slot": _SOURCE_SLOT, "share": 1.0}] if has_sources else []
    source_membership = nested_literal(
        source_records, "array<struct<slot: int, share: double>>"
    )
    return (
        F.concat(
            source_membership, F.transform(F.map_entries("posteriors"), to_membership)
        )
        if domains
        else source_membership
    )


def _run_gradient_descent(
    docs_df: DataFrame,
    groups_df: DataFrame,
    initial_rate: float,
    max_rate: float,
    safe_step_size: float,
    tolerance: float,
    max_steps: int | None,
) -> DataFrame:
    """Return the groups with their fitted `steps` (rate decrements at full membership) and residual `excess` tokens.

    Rates clipped at their bounds stop responding, so step sizes follow the Barzilai-Borwein rule. A step that
    overshoots is reduced, but never below `safe_step_size`. Convergence is tested on the projected gradient, because
    groups with infeasible targets keep the loss high no matter how well the others fit.

    Each iteration runs as a single query, because the driver retains metadata for every query. The metrics that
    determine the next step are collected with an `Observation` while the result is materialized.
    """

    def normalize(tokens: Column) -> Column:
        return F.when(F.col("available") > 0, tokens / F.col("available")).otherwise(
            0.0
        )

    error = normalize(F.col("excess"))
    updates = F.col("moves")
    rate = F.col("rate")
    step_size = safe_step_size
    # Append the errors as an extra step, so each row's last update is its gradient.
    steps_with_error = F.array_append("steps", error)
    summary = _collect_group_summary(groups_df.withColumn("steps", steps_with_error))
    for _ in itertools.islice(itertools.count(), max_steps):
        members_df = _members(
            docs_df, groups_df.withColumn("steps", steps_with_error), summary
        )
        current_rate = _compute_rate(
            F.slice(updates, 1, F.size(updates) - 1), initial_rate, max_rate
        )
        members_df = members_df.withColumns(
            {"rate": current_rate, "gradient": F.element_at(updates, -1)}
        )
        step_sizes = {
            "long": step_size,
            "short": max(step_size / 4, safe_step_size),
            "safe": safe_step_size,
        }
        decrements = {
            name: rate - _clip_rate(rate - size * F.col("gradient"), max_rate)
            for name, size in step_sizes.items()
        }
        candidates_df = _with_expected_tokens(
            groups_df, members_df, **decrements, moved=F.abs(decrements["safe"])
        )
        steps = {
            name: F.array_append("steps", size * error)
            for name, size in step_sizes.items()
        }
        residuals = {name: F.col("excess") - F.col(name) for name in step_sizes}

        slopes = F.struct(
            *[F.sum(error * F.col(name)).alias(name) for name in step_sizes]
        )
        curvatures = F.struct(
            *[F.sum(normalize(F.col(name) ** 2)).alias(name) for name in step_sizes]
        )
        next_summaries = F.struct(
            *[
                _summarize_groups(
                    F.array_append(steps[name], normalize(residuals[name]))
                ).alias(name)
                for name in step_sizes
            ]
        )
        observation = Observation()
        metrics = F.struct(
            slopes, curvatures, next_summaries, F.max(normalize(F.col("moved")))
        )
        candidates_df = materialize(
            candidates_df.observe(observation, metrics.alias("figures")), "groups"
        )
        slope, curvature, summaries, max_change = observation.get["figures"]
        gains = {name: 2 * slope[name] - curvature[name] for name in step_sizes}
        accepted = next(
            (
                name
                for name, gain in gains.items()
                if gain > max(_MIN_GAIN * gains["safe"], 0)
            ),
            "safe",
        )
        groups_df = candidates_df.select(
            "group",
            "available",
            steps[accepted].alias("steps"),
            residuals[accepted].alias("excess"),
        )
        summary = summaries[accepted]
        if not max_change > tolerance:
            return groups_df
        step_size = min(
            max(
                step_sizes[accepted] * slope[accepted] / curvature[accepted],
                safe_step_size,
            ),
            _MAX_STEP_SIZE,
        )
    log.warning("the fit of the rates has not converged in %d steps", max_steps)
    return groups_df


def _summarize_groups(steps: Column) -> Column:
    """Aggregate the slots and `steps` of the few null-source groups (`unnamed`), and estimate the others' size (`bytes`)."""
    source_name = F.col("group")["source"]
    slot = F.col("group")["slot"]
    slot_steps = F.collect_list(
        F.when(source_name.isNull(), F.struct(slot.alias("slot"), steps.alias("steps")))
    )
    row_bytes = F.octet_length(source_name) + _BYTES_PER_STEP * (F.size(steps) + 2)
    return F.struct(
        slot_steps.alias("unnamed"),
        F.sum(F.when(source_name.isNotNull(), row_bytes)).alias("bytes"),
    )


def _collect_group_summary(groups_df: DataFrame) -> Row:
    return groups_df.agg(_summarize_groups(F.col("steps"))).first()[0]


def _join_group_steps(
    docs_df: DataFrame,
    groups_df: DataFrame,
    summary: Row,
    source: Column,
    memberships: Column,
) -> tuple[DataFrame, Column, Column]:
    """Join each row to its source's steps. Return the joined DataFrame, the added column and the per-step rate updates."""
    source_name = F.col("group")["source"]
    steps_by_slot = dict(summary.unnamed)
    zeros = [0.0] * max(map(len, steps_by_slot.values()), default=0)
    slot_steps = nested_literal(
        [
            steps_by_slot.get(slot, zeros)
            for slot in range(max(steps_by_slot, default=0) + 1)
        ],
        "array<array<double>>",
    )
    sources_df = groups_df.filter(source_name.isNotNull()).select(
        F.struct(source_name.alias("source"), "steps").alias("match")
    )
    match = sources_df["match"]

    def accumulate_updates(acc: Column, membership: Column) -> Column:
        steps = F.coalesce(
            F.when(membership["slot"] == _SOURCE_SLOT, match["steps"]),
            slot_steps[membership["slot"]],
        )
        return F.zip_with(
            acc, steps, lambda update, step: update + membership["share"] * step
        )

    can_broadcast = (summary.bytes or 0) <= placement.BROADCAST_BYTES
    joined_df = docs_df.join(
        F.broadcast(sources_df) if can_broadcast else sources_df,
        source == match["source"],
        "left",
    )
    return (
        joined_df,
        match,
        F.aggregate(
            memberships, nested_literal(zeros, "array<double>"), accumulate_updates
        ),
    )


def _members(docs_df: DataFrame, groups_df: DataFrame, summary: Row) -> DataFrame:
    """Add each row's rate updates (`moves`), and set `source` to null unless it has its own group."""
    joined_df, match, updates = _join_group_steps(
        docs_df, groups_df, summary, F.col("source"), F.col("memberships")
    )
    return joined_df.select(
        "n_tokens",
        "memberships",
        match["source"].alias("source"),
        updates.alias("moves"),
    )


def _clip_rate(rate: Column, max_rate: float) -> Column:
    return F.least(F.greatest(rate, F.lit(0.0)), F.lit(float(max_rate)))


def _compute_rate(updates: Column, initial_rate: float, max_rate: float) -> Column:
    return F.aggregate(
        updates,
        F.lit(float(initial_rate)),
        lambda rate, update: _clip_rate(rate - update, max_rate),
    )


def _with_expected_tokens(
    groups_df: DataFrame, members_df: DataFrame, **rates: Column
) -> DataFrame:
    """Add one column per entry in `rates`, holding each group's expected token count at that rate."""
    tokens = [(rate * F.col("n_tokens")).alias(name) for name, rate in rates.items()]
    exploded_df = members_df.select("source", "memberships", *tokens).select(
        "source", *rates, F.inline("memberships")
    )
    source = F.when(F.col("slot") == _SOURCE_SLOT, F.col("source")).alias("source")
    totals_df = exploded_df.groupBy("slot", source).agg(
        *[F.sum(F.col(name) * F.col("share")).alias(name) for name in rates]
    )
    return groups_df.join(
        totals_df.select(_group_key(), *rates), "group", "left"
    ).fillna(0.0, list(rates))
