"""Mix sources to target weights by sampling whole documents with minimal sampling error.

If a source's target is 1.4 times its size, each document is included once, and a second time with
probability 0.4. Independent draws would add variance to the total. Pivotal sampling (Deville and
Tillé, 1998) instead randomly transfers expected word counts between two undecided documents until
one is selected or rejected. This preserves both the inclusion probabilities and the total. A tree
reduction passes one undecided document from each bounded group to the next level, so a large source
is never collected in a single task.

Uses only built-in Spark expressions.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerlake.llm.rows import join_text_results, packed, unpack_rows, text_or_empty
from ledgerlake.staging import StagedResult, stage

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixRules:
    """Source mixing settings. Sizes are measured in words delimited by ASCII whitespace.

    Attributes:
        total_share: Output size as a multiple of the corpus size.
        max_epochs: Maximum number of copies of a document. A capped source's shortfall is
            redistributed to the other sources by weight.
        seed: Random seed. The same seed and rows give the same sample regardless of partitioning.
        fan_in: Approximate number of documents per node of the reduction tree.
    """

    total_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0
    fan_in: int = 64

    def __post_init__(self):
        if self.fan_in < 2:
            raise ValueError("fan_in must be at least 2")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order.

    Nulls sort last. Sources are numbered within sorted partitions, so only the partition counts
    are shuffled to a single task.
    """
    sort_order = asc_nulls_last("source")
    sorted_df = docs.select("source").distinct().orderBy(sort_order)
    sources = stage(sorted_df.withColumn("part", spark_partition_id())).rows
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    partition_offsets = sources.groupBy("part").count().withColumn("before", offset)
    source_idx = (
        col("before")
        + row_number().over(Window.partitionBy("part").orderBy(sort_order))
        - 1
    )
    weight = lit(list(cycle))[source_idx % len(cycle)]
    return sources.join(broadcast(partition_offsets), "part").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, rules: MixRules = MixRules()
) -> DataFrame:
    """Return each row's ID, size, source, copies and sampled words, plus source size and target.

    ``weights`` maps each ``source`` to a ``weight``. Sources without a positive weight are not
    sampled, and null is treated as a regular source. The words ``taken`` from a source are within
    half a document of its ``target``, because the last undecided document is rounded to nearest.
    Rows with the same ID, source and text are sampled together as one document. Texts without
    words are never sampled.
    """
    return _build_plan(docs, weights, rules).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source.name AS source",
        "copies",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, rules: MixRules = MixRules()
) -> DataFrame:
    """Replicate each row according to ``plan_mix``, adding a 1-based ``copy_no``."""
    sampled_df = _build_plan(docs, weights, rules).where("copies > 0")
    copy_counts = sampled_df.select(
        struct("source", "unit").alias("key"), "copies"
    ).distinct()
    packed_df = packed(
        docs, struct(_source_join_key(), _sampling_unit_hash()).alias("key")
    )
    copy_no = explode(sequence(lit(1), "copies"))
    return unpack_rows(
        join_text_results(packed_df, copy_counts, "key", how="inner"), copy_no=copy_no
    )


def apply_pivotal_sampling(
    units: DataFrame, n_leaves: int, rules: MixRules
) -> StagedResult:
    """Sample units with probability ``mass / weight`` and return their ``source`` and ``unit``.

    ``node`` is the unit's leaf index in its source's tree and must be less than ``n_leaves``.
    """
    selected_dfs = []
    with ExitStack() as stack:
        while True:
            level_df = stack.enter_context(
                stage(_reduce_nodes(units, rules.seed, len(selected_dfs)))
            ).rows
            selected_dfs.append(
                level_df.select("source", explode("raised").alias("unit"))
            )
            units = level_df.selectExpr(
                "source", f"node div {rules.fan_in} AS node", "open.*"
            )
            if n_leaves <= rules.fan_in ** (len(selected_dfs) - 1):
                selected_roots = units.where("2 * mass > weight").select(
                    "source", "unit"
                )
                return stage(reduce(DataFrame.union, selected_dfs, selected_roots))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("name")).alias("source")


def _sampling_unit_hash() -> Column:
    return xxhash64(col("doc_id").cast("bigint"), text_or_empty()).alias("unit")


def _build_plan(docs: DataFrame, weights: DataFrame, rules: MixRules) -> DataFrame:
    word_count = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint")
    doc_sizes = stage(
        docs.select(
            "doc_id",
            _source_join_key(),
            _sampling_unit_hash(),
            word_count.alias("size"),
        )
    ).rows
    targets = _compute_source_targets(doc_sizes, weights, rules)
    units = (
        doc_sizes.where("size > 0")
        .groupBy("source", "unit")
        .agg(F.sum("size").alias("weight"))
    )
    fractional_units = targets.join_to(units, "source", like=doc_sizes).where(
        "rate % 1 > 0"
    )
    fractional_units = fractional_units.selectExpr(
        "source",
        f"pmod(xxhash64({rules.seed}L, unit), n_leaves) AS node",
        "unit",
        "double(weight) AS weight",
        "weight * (rate % 1) AS mass",
    )
    selected_units = apply_pivotal_sampling(
        fractional_units, targets.metrics["n_leaves"] or 0, rules
    ).rows
    joined_df = doc_sizes.join(
        selected_units.withColumn("extra", lit(1)).hint("merge"),
        ["source", "unit"],
        "left",
    )
    copies = expr("IF(size > 0, int(rate) + coalesce(extra, 0), 0)")
    return targets.join_to(joined_df, "source", like=doc_sizes).withColumn(
        "copies", copies
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, rules: MixRules
) -> StagedResult:
    """Compute each source's size, target, sampling ``rate`` and reduction tree leaf count."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") / rules.fan_in).alias("n_leaves"),
    )
    positive_weights = (
        weights.where("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.max("weight").alias("weight"))
    )
    cap = col("source_size").cast("double") * rules.max_epochs
    with stage(totals.join(positive_weights, "source", "left")) as sources:
        uncapped_target = zeroifnull("weight") * _compute_words_per_weight(
            sources.rows, cap, rules.total_share
        )
        rate = zeroifnull(try_divide("target", "source_size"))
        targets = sources.rows.withColumn(
            "target", least(uncapped_target, cap)
        ).withColumn("rate", rate)
        return stage(targets.drop("weight"), n_leaves=F.max("n_leaves"))


def _compute_words_per_weight(
    sources: DataFrame, cap: Column, total_share: float
) -> float:
    """Compute words per unit of weight by water-filling until no more sources reach their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * col("weight")
        remaining_words = total_share * F.sum("source_size") - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        (estimate,) = sources.agg(
            remaining_words / F.sum(when(~is_capped, col("weight")))
        ).first()
        if estimate is None or estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = estimate


def _reduce_nodes(units: DataFrame, seed: int, level: int) -> DataFrame:
    """Reduce each node to its selected units (``raised``) and one undecided unit (``open``)."""
    members = sort_array(collect_list(struct("unit", "weight", "mass"))).alias(
        "members"
    )
    initial_state = expr("struct(members[0] AS open, array()::array<bigint> AS raised)")
    salt = xxhash64(lit(seed), lit(level))
    remaining = F.slice("members", 2, size("members"))
    outcome = aggregate(
        remaining, initial_state, lambda acc, unit: _apply_pivotal_step(acc, unit, salt)
    )
    nodes = units.groupBy("source", "node").agg(members).withColumn("outcome", outcome)
    return nodes.select("source", "node", "outcome.*")


def _apply_pivotal_step(state: Column, incoming: Column, salt: Column) -> Column:
    """Randomly transfer mass between two units, selecting the recipient or rejecting the donor."""
    current = state["open"]
    total_mass = current.mass + incoming.mass
    max_mass = least(total_mass, current.weight)
    min_mass = greatest(total_mass - incoming.weight, lit(0.0))
    draw = shiftrightunsigned(xxhash64(salt, incoming.unit), 11) / 2.0**53
    current_is_recipient = draw * (max_mass - min_mass) < current.mass - min_mass

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_selected = struct(
            donor.withField("mass", total_mass - recipient.weight).alias("open"),
            array_append(state.raised, recipient.unit).alias("raised"),
        )
        donor_rejected = struct(
            recipient.withField("mass", total_mass).alias("open"),
            state.raised.alias("raised"),
        )
        return when(total_mass >= recipient.weight, recipient_selected).otherwise(
            donor_rejected
        )

    return when(current_is_recipient, transfer_mass(current, incoming)).otherwise(
        transfer_mass(incoming, current)
    )
