"""Source mixing to target weights with pivotal sampling (Deville and Tillé, 1998), using only DataFrame operations.

Upsampling a source by 2.3 gives each document two copies and a 30% probability of a third. With independent sampling,
the error grows with the square root of the document count. Pivotal sampling instead transfers expected word counts
between two candidates until one is selected or rejected, preserving their inclusion probabilities and expected total.
Candidates are combined in a tree reduction, so a task only holds a small node even for the largest source, and one
residual candidate remains per source.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickframe.llm.documents import document_key, join_decisions
from tickframe.operators.lookup import lookup_join
from tickframe.operators.ranking import with_row_number
from tickframe.workspace import materialize

Weights = Sequence[float] | Mapping[str | None, float]

# Documents above this fraction of their source's target are sampled first, so smaller ones absorb the rounding error.
_COARSE_FRACTION = 0.05


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as zero."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def plan_mix(
    documents: DataFrame,
    weights: Weights = (5, 2, 1),
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    A budget of ``share`` times the total word count is split across sources by ``weights``: either a mapping by source
    name, where unlisted sources get zero, or a sequence cycled over the sources in code point order, nulls last.
    Targets are capped at ``max_copies`` times the source size, and the excess is redistributed by weight. A source's
    sampled word count is within half a document of its target. The plan is deterministic for a given ``seed``,
    regardless of partitioning.

    A null source is treated as its own source, and null IDs are allowed. Texts without words are never sampled.
    Identical rows are all counted and get the same number of copies. Empty input returns no rows, and extra columns
    are ignored.
    """
    document_sizes = materialize(
        documents.select(
            document_key("source").alias("key"),
            struct(isnull("source").alias("is_null"), "source").alias("origin"),
            word_count("text").alias("size"),
        )
    )
    sources = materialize(
        _with_source_weights(
            document_sizes.groupBy("origin").agg(F.sum("size").alias("source_size")),
            weights,
        )
    )
    with_targets = lookup_join(
        document_sizes, _with_targets(sources, share, max_copies), ["origin"], ["key"]
    )
    size = col("size")
    target = col("target")
    source_size = col("source_size")
    is_coarse = size > target * _COARSE_FRACTION
    coarse_plan = materialize(
        _with_sampled_copies(
            with_targets.where(is_coarse), target / source_size, seed, fan_in
        )
    )
    coarse_totals = coarse_plan.groupBy("origin").agg(
        F.sum(size).alias("settled"), F.sum(size * col("copies")).alias("taken")
    )
    fine_documents = lookup_join(
        with_targets.where(~is_coarse), coarse_totals, ["origin"], ["key"], "left"
    ).fillna(0, ["settled", "taken"])
    rate = when(size > 0, (target - col("taken")) / (source_size - col("settled")))
    fine_plan = _with_sampled_copies(
        fine_documents, least(greatest(rate, lit(0)), lit(max_copies)), seed, fan_in
    )
    plan = coarse_plan.union(fine_plan.select(*coarse_plan.columns))
    return plan.select(
        "key.doc_id", "key", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    documents: DataFrame, weights: Weights = (5, 2, 1), **options
) -> DataFrame:
    """Replicate each row by its ``copies`` from ``plan_mix`` with the same options, preserving all columns."""
    copy_counts = (
        plan_mix(documents, weights, **options)
        .where("copies > 0")
        .select("key", "copies")
        .distinct()
    )
    joined = join_decisions(documents, copy_counts, "inner", "source")
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            when(col("origin.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return with_row_number(sources, ["origin"], data_type="long").withColumn(
        "weight", lit(list(map(float, weights)))[weight_index]
    )


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the remainder."""
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = F.sum(
            col("source_size") * share - when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.select(
                "origin", "source_size", least(weight * level, cap).alias("target")
            )
        level = next_level


def _with_sampled_copies(
    df: DataFrame, rate: Column, seed: int, fan_in: int
) -> DataFrame:
    """Add ``copies`` by randomly rounding ``rate`` up or down, preserving each source's expected word count."""
    with_rates = materialize(df.withColumn("rate", rate))
    fractional = (
        with_rates.where("rate > floor(rate)")
        .groupBy("origin", "rate", "key")
        .agg(F.sum("size").alias("words"))
    )
    words = col("words").cast("double")
    candidates = fractional.select(
        "origin", _make_candidate(words, col("key"), words * (col("rate") % 1))
    )
    selected = _run_pivotal_sampling(materialize(candidates), seed, fan_in).withColumn(
        "extra", lit(1)
    )
    copies = floor("rate") + coalesce("extra", lit(0))
    return with_rates.join(selected, "key", "left").select(
        *df.columns, copies.alias("copies")
    )


def _make_candidate(words: Column, key: Column, mass: Column) -> Column:
    """Build a candidate struct, where ``words`` is its word count and ``mass`` its expected sampled word count."""
    return struct(words.alias("words"), key.alias("key"), mass.alias("mass")).alias(
        "entrant"
    )


def _run_pivotal_sampling(candidates: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Return the ``key`` of each document selected for an extra copy.

    Each tree node reduces about ``fan_in`` candidates and passes the residual to its parent. The longest are processed
    first so that the residual tends to be short. The root's residual is rounded to the nearest outcome, which halves
    the worst-case error.
    """
    counts = candidates.groupBy("origin").count()
    (max_candidates,) = counts.select(coalesce(F.max("count"), lit(0))).first()
    leaf = pmod(xxhash64(lit(seed), "entrant.key"), col("count"))
    candidates = lookup_join(candidates, counts, ["origin"], ["entrant"]).withColumn(
        "node", leaf
    )
    selected_by_level = []
    while fan_in ** len(selected_by_level) < max_candidates:
        by_parent = candidates.groupBy(
            "origin", expr(f"node div {fan_in}").alias("node")
        )
        nodes = by_parent.agg(
            sort_array(collect_list("entrant"), asc=False).alias("entrants")
        )
        reduced = nodes.select(
            "origin",
            "node",
            _reduce_candidates(col("entrants"), seed, len(selected_by_level)).alias(
                "settled"
            ),
        )
        candidates = materialize(reduced).select("origin", "node", "settled.*")
        selected_by_level.append(candidates.select(explode("winners").alias("key")))
    selected_by_level.append(
        candidates.where("entrant.mass >= entrant.words / 2").select("entrant.key")
    )
    return reduce(DataFrame.union, selected_by_level)


def _reduce_candidates(candidates: Column, seed: int, level: int) -> Column:
    """Reduce a node's candidates pairwise to a residual candidate (``entrant``) and the selected keys (``winners``)."""

    def apply_pivotal_step(state: Column, incoming: Column) -> Column:
        current = state.entrant
        mass = current.mass + incoming.mass
        # Move the current candidate's mass to one of these bounds, with probabilities that preserve its expected value.
        min_mass = greatest(mass - incoming.words, lit(0.0))
        max_mass = least(mass, current.words)
        uniform_draw = (
            pmod(xxhash64(lit(seed), lit(level), current.key, incoming.key), 2**53)
            / 2**53
        )
        current_gains_mass = (
            uniform_draw * (max_mass - min_mass) < current.mass - min_mass
        )
        return when(
            current_gains_mass, transfer_mass(state, current, incoming)
        ).otherwise(transfer_mass(state, incoming, current))

    def transfer_mass(state: Column, recipient: Column, donor: Column) -> Column:
        mass = recipient.mass + donor.mass
        state_if_selected = make_state(
            donor, mass - recipient.words, array_append(state.winners, recipient.key)
        )
        return when(mass >= recipient.words, state_if_selected).otherwise(
            make_state(recipient, mass, state.winners)
        )

    def make_state(residual: Column, mass: Column, selected_keys: Column) -> Column:
        return struct(
            _make_candidate(residual.words, residual.key, mass),
            selected_keys.alias("winners"),
        )

    initial_state = make_state(
        candidates[0], candidates[0].mass, F.slice(candidates.key, 1, 0)
    )
    return aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, apply_pivotal_step
    )
