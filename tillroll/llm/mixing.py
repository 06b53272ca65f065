"""Mix possibly overlapping sources in given proportions while minimizing repetition.

Sources, source sets and rows are all DataFrames. Only a few aggregates are collected to the driver,
so this scales to as many sources as there are web hosts.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import aliased_columns
from tillroll.llm.components import find_connected_components
from tillroll.llm.flow import solve_min_cost_flow
from tillroll.llm.frames import column, unique_column_name
from tillroll.scale.joins import broadcast_if_small, broadcast_or_salted_join
from tillroll.scale.running import with_running_totals
from tillroll.scale.scratch import ScratchSlot, checkpointed, staged

# A mapping from source name to weight, or a function of the name and 1-based rank columns.
Weights = Mapping[str | None, float] | Callable[[Column, Column], Column]

# Independent flow networks are batched into tasks of about this many arcs.
_ARCS_PER_TASK = 100_000


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    sources: Column,
    size: Column,
    identity: Column,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row is sampled, and for which of its sources.

    ``sources`` is the array of a row's source names and ``size`` is its word or token count. A
    budget of ``share`` times the corpus size is split across sources by ``compute_source_targets``.

    Rows are aggregated by *pattern* (their set of sources), and a minimum-cost flow allocates each
    pattern's words to the targets. Sources that overlap, directly or transitively, are solved in
    one task. Each pattern then contributes full passes over its rows and a final partial pass. The
    partial pass takes rows in an order determined by ``seed`` and ``identity`` until one does not
    fit, then adds the smallest remaining rows while they reduce the error. A non-overlapping source
    therefore falls short of its target only if no further row would help. An overlapping source
    deviates from its allocation by at most one row per pattern.

    Adds ``copies`` (at most ``max_repeats``) and ``shares``, an array of ``(source, source_size,
    target, copies)``, overwriting input columns with those names. Null is a valid source name. A
    row without sources gets no copies, and a null size counts as 0. Rows with the same identity are
    sampled individually. Empty input returns no rows.
    """
    temp_cols = [
        unique_column_name(docs, name) for name in ("pattern", "draw", "words")
    ]
    pattern_col, sample_key_col, size_col = temp_cols
    source_names = F.coalesce(sources.cast("array<string>"), F.array())
    keyed_docs = docs.withColumns(
        {
            pattern_col: F.to_json(F.array_sort(F.array_distinct(source_names))),
            sample_key_col: F.xxhash64(F.lit(seed), identity),
            size_col: F.greatest(size.cast("long"), F.lit(0)),
        }
    )
    sample_keys = staged(keyed_docs.select(*temp_cols))
    if not (
        duplicate_keys := sample_keys.groupBy(sample_key_col)
        .count()
        .filter("count > 1")
    ).isEmpty():
        keyed_docs = _disambiguate_sample_keys(
            keyed_docs, staged(duplicate_keys.select(sample_key_col))
        )
        sample_keys = staged(keyed_docs.select(*temp_cols))
    sample_keys = sample_keys.toDF("pattern", "draw", "size")

    def build_sampling_plans() -> DataFrame:
        pattern_totals = staged(
            sample_keys.groupBy("pattern").agg(*aliased_columns(total="sum(size)"))
        )
        pattern_totals = pattern_totals.withColumn(
            "names", F.from_json("pattern", "array<string>")
        )
        summary_exprs = ("sum(total)", "sum(size(names))", "any(size(names) > 1)")
        n_words, n_arcs, has_overlap = (
            n or 0 for n in pattern_totals.selectExpr(*summary_exprs).first()
        )

        arcs = pattern_totals.selectExpr("*", "posexplode(names) AS (place, source)")
        source_sizes = arcs.groupBy("source").agg(
            *aliased_columns(source_size="sum(total)")
        )
        targets = compute_source_targets(
            source_sizes, weights, share * n_words, max_repeats
        )
        assigned_arcs = _assign_arcs_to_tasks(
            arcs, n_arcs // _ARCS_PER_TASK + 1, has_overlap
        )
        return _compute_cutoffs(
            sample_keys,
            staged(_allocate_intervals(assigned_arcs, targets, max_repeats)),
        )

    plan_col = unique_column_name(docs, "plan")
    sort_key = _sampling_sort_key(
        F.col(sample_key_col), F.col(size_col), F.col(plan_col).last_draw
    )

    def count_copies_up_to(cutoff: Column) -> Column:
        return cutoff.passes + F.coalesce(
            F.col(sample_key_col) <= cutoff.last_turn, F.lit(False)
        ).cast("long")

    def build_source_share(interval: Column) -> Column:
        copies = count_copies_up_to(interval.end) - F.coalesce(
            count_copies_up_to(interval.begin), F.lit(0)
        )
        return interval.dropFields("place", "begin", "end").withField("copies", copies)

    plans = ScratchSlot().replace(build_sampling_plans).toDF(pattern_col, plan_col)
    # The explode stops Catalyst from re-evaluating a row's size expression for each of its sources.
    return (
        keyed_docs.join(broadcast_if_small(plans), pattern_col, "left")
        .withColumn(sample_key_col, F.explode(F.array(sort_key)))
        .withColumn(
            "shares",
            F.coalesce(
                F.transform(F.col(plan_col).stretches, build_source_share), F.array()
            ),
        )
        .withColumn(
            "copies", F.expr("aggregate(shares.copies, 0L, (total, n) -> total + n)")
        )
        .drop(plan_col, *temp_cols)
    )


def repeat_rows(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row of the ``mix_sources`` output ``copies`` times."""
    copy_col = unique_column_name(mixed_docs, "copy")
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixed_docs.withColumn(copy_col, repeats).drop(copy_col, "copies", "shares")


def compute_source_targets(
    source_sizes: DataFrame, weights: Weights, budget: float, max_repeats: int
) -> DataFrame:
    """Add ``target``, each source's weighted share of ``budget``, to ``(source, source_size)``.

    Targets are capped at ``max_repeats`` times the source size. The excess is redistributed by
    weight, with one scan of the sources per iteration, until no more sources reach the cap. Sources
    are ranked by name in code point order, nulls last. A source without a positive weight gets 0.
    """
    weighted = staged(_add_weights(source_sizes, weights))
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    budget_per_weight = 0.0
    while True:
        is_capped = cap / weight < budget_per_weight
        uncapped_aggs = (
            F.sum(F.when(~is_capped, weight)),
            F.min(F.when(~is_capped, cap / weight)),
        )
        totals = (
            weighted.filter(weight > 0)
            .agg(F.sum(F.when(is_capped, cap)), *uncapped_aggs)
            .first()
        )
        remaining_budget = budget - (totals[0] or 0.0)
        remaining_weight = totals[1] or 0.0
        if (
            not remaining_weight
            or (budget_per_weight := remaining_budget / remaining_weight) <= totals[2]
        ):
            break
    target = F.when(
        weight > 0,
        F.least(F.try_divide(weight * remaining_budget, F.lit(remaining_weight)), cap),
    )
    return weighted.select(
        "source", "source_size", target.otherwise(0.0).alias("target")
    )


def _add_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    if callable(weights):
        single_group = source_sizes.withColumn("everyone", F.lit(0))
        sort_order = [F.asc_nulls_last("source")]
        ranked = with_running_totals(
            single_group, ["everyone"], sort_order, {"rank": "1L"}
        )
        return ranked.withColumn(
            "weight", weights(F.col("source"), F.col("rank")).cast("double")
        )
    names = pa.array([*weights], pa.string())
    values = pa.array([*weights.values()], pa.float64())
    weight_table = pa.table({"name": names, "weight": values})
    return source_sizes.join(
        source_sizes.sparkSession.createDataFrame(weight_table),
        F.expr("source <=> name"),
        "left",
    )


def _disambiguate_sample_keys(docs: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Assign a distinct sample key to each row whose key is in ``duplicate_keys``.

    Duplicates are numbered in content order, so reruns are deterministic. The numbering is
    range-partitioned, so even a huge group of identical rows is spread across tasks. The other rows
    are not shuffled.
    """
    (sample_key_col,), row_id_col, copy_col = (
        duplicate_keys.columns,
        unique_column_name(docs, "serial"),
        unique_column_name(docs, "copy"),
    )
    duplicates, unique_docs = (
        docs.join(broadcast_if_small(duplicate_keys), sample_key_col, how)
        for how in ("semi", "anti")
    )
    duplicates = checkpointed(
        duplicates.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    content_hash = F.xxhash64(*(column(name).cast("string") for name in docs.columns))
    keys = duplicates.select(sample_key_col, content_hash, row_id_col).toDF(
        "draw", "content", "serial"
    )
    copy_numbers = with_running_totals(
        keys, ["draw"], ["content", "serial"], {"copy": "1L"}
    )
    numbered = duplicates.join(
        copy_numbers.select("serial", "copy").toDF(row_id_col, copy_col), row_id_col
    )
    return unique_docs.union(
        numbered.withColumn(sample_key_col, F.xxhash64(sample_key_col, copy_col)).drop(
            row_id_col, copy_col
        )
    )


def _assign_arcs_to_tasks(
    arcs: DataFrame, n_tasks: int, has_overlap: bool
) -> DataFrame:
    """Assign a ``task`` to each pattern-to-source arc, keeping each connected network together."""
    # A hash collision between source names is harmless: it only puts two networks in one task.
    arcs = arcs.withColumn("node", F.xxhash64("source"))
    network_id = F.col("node")
    if has_overlap:
        edges = arcs.filter("place > 0").selectExpr(
            "node AS a", "xxhash64(names[0]) AS b"
        )
        arcs = arcs.join(find_connected_components(edges.distinct()), "node", "left")
        network_id = F.coalesce("root", "node")
    return arcs.withColumn("task", F.pmod(F.xxhash64(network_id), F.lit(n_tasks)))


def _allocate_intervals(
    arcs: DataFrame, targets: DataFrame, max_repeats: int
) -> DataFrame:
    """Concatenate each pattern's passes and allocate one interval to each of its sources.

    An interval ends after ``passes`` full passes plus ``rest`` half-words. Half-word units allow a
    row's midpoint to be compared with a target using integers.
    """

    def solve_network(network: pa.Table) -> pa.Table:
        network = network.sort_by([("pattern", "ascending"), ("place", "ascending")])
        sources_by_pattern = defaultdict(list)
        totals = {}
        quotas = {}
        columns = (
            network.select(["pattern", "total", "source", "target"])
            .to_pydict()
            .values()
        )
        for key, total, source, target in zip(*columns, strict=True):
            sources_by_pattern[key].append(source)
            totals[key], quotas[source] = 2 * total, math.ceil(round(2 * target, 6))
        capacities = {
            tuple(sources_by_pattern[key]): total for key, total in totals.items()
        }
        interval_ends = [
            divmod(end, capacities[pattern] or 1)
            for pattern, flows in solve_min_cost_flow(
                capacities, quotas, max_repeats
            ).items()
            for end in accumulate(flows.values())
        ]
        passes, remainders = map(pa.array, zip(*interval_ends, strict=True))
        return (
            network.select(passthrough_cols)
            .append_column("passes", passes)
            .append_column("rest", remainders)
        )

    passthrough_cols = [
        "pattern",
        "place",
        "is_last",
        "source",
        "source_size",
        "target",
    ]
    arcs = (
        arcs.join(
            targets.withColumnRenamed("source", "name"), F.expr("source <=> name")
        )
        .withColumn("is_last", F.col("place") == F.size("names") - 1)
        .select(*passthrough_cols, "total", "task")
    )
    schema = f"{arcs.select(*passthrough_cols).schema.toDDL()}, passes long, rest long"
    return arcs.groupBy("task").applyInArrow(solve_network, schema)


def _sampling_sort_key(
    sample_key: Column, size: Column, last_sample_key: Column
) -> Column:
    """Order a pass by sample key up to ``last_sample_key``, then by size, with empty rows last."""
    size_key = (
        F.when(sample_key <= last_sample_key, 0)
        .when(size > 0, size)
        .otherwise(2**63 - 1)
    )
    return F.struct(size_key.alias("by_size"), sample_key.alias("draw"))


def _compute_cutoffs(sample_keys: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return each pattern's intervals, with each end expressed as the last sort key it includes.

    A row belongs to the interval that contains its midpoint. Each row can be checked against these
    cutoffs independently, so the texts are never sorted.
    """
    final_passes = intervals.filter("is_last").select("pattern", "rest")
    totals_by_sample_key = with_running_totals(
        sample_keys, ["pattern"], ["draw"], {"through": "size"}
    )
    within_budget = broadcast_or_salted_join(
        totals_by_sample_key, final_passes, ["pattern"]
    ).filter("2 * through <= rest")
    last_sample_keys = staged(
        within_budget.groupBy("pattern").agg(*aliased_columns(last_draw="max(draw)"))
    )

    sort_key = _sampling_sort_key(*map(F.col, ("draw", "size", "last_draw"))).alias(
        "turn"
    )
    sort_keys = broadcast_or_salted_join(
        sample_keys, last_sample_keys, ["pattern"], "left"
    )["pattern", "size", sort_key]
    totals_by_sort_key = with_running_totals(
        sort_keys, ["pattern"], ["turn"], {"through": "size"}
    )
    last_sort_keys = (
        broadcast_or_salted_join(
            totals_by_sort_key,
            intervals.select("pattern", "place", "rest"),
            ["pattern"],
        )
        .filter("2 * through - size < rest")
        .groupBy("pattern", "place")
        .agg(F.max("turn").alias("last_turn"))
    )
    interval = F.struct("place", "source", "source_size", "target", "begin", "end")
    return (
        intervals.join(last_sort_keys, ["pattern", "place"], "left")
        .withColumn("end", F.struct("passes", "last_turn"))
        .withColumn(
            "begin", F.lag("end").over(Window.partitionBy("pattern").orderBy("place"))
        )
        .groupBy("pattern")
        .agg(F.sort_array(F.collect_list(interval)).alias("stretches"))
        .join(last_sample_keys, "pattern", "left")
        .select("pattern", F.struct("last_draw", "stretches"))
    )
