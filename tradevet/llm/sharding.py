"""Partition a corpus into balanced shards that co-locate linked documents.

This is balanced label propagation (Ugander and Backstrom, "Balanced Label Propagation for
Partitioning Massive Graphs", 2013). Documents are initially assigned round-robin. In each step a
linked document proposes a move to the shard where it has the most neighbours, and the moves with
the largest gain are applied, subject to quotas. Unlinked documents then fill the remaining capacity.
Only Spark's built-in functions are used, and the driver collects only counts per pair of shards.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradevet.functions.logic import count_below
from tradevet.llm.corpus import checkpoint
from tradevet.operators.joins import lookup, lookup_each
from tradevet.operators.ordering import with_global_row_number

# Maps rows of a ``node`` id and a ``document`` struct to ``(node, other)`` edges.
LinkBuilder = Callable[[DataFrame], DataFrame]
Move = tuple[int, int]


def link_by_column(column: str) -> LinkBuilder:
    """Link documents that share a non-null value in ``column`` to one representative of the group."""

    def build_edges(nodes: DataFrame) -> DataFrame:
        values = nodes.select("node", F.col("document")[column].alias("value")).dropna()
        groups = values.groupBy("value").agg(
            F.min("node").alias("other"), F.count("*").alias("n")
        )
        return lookup(
            values, groups.filter(F.col("n") > 1).drop("n"), ["value"], "inner"
        )

    return build_edges


def link_by_pairs(pairs: DataFrame) -> LinkBuilder:
    """Link documents by ``(doc_id, other_id)`` pairs. Null and unknown ids are ignored."""

    def build_edges(nodes: DataFrame) -> DataFrame:
        node_ids = checkpoint(
            nodes.groupBy("document.doc_id").agg(F.min("node").alias("node"))
        )
        id_pairs = pairs.select("doc_id", "other_id")
        return lookup_each(
            id_pairs,
            {"doc_id": node_ids, "other_id": node_ids.toDF("other_id", "other")},
        )

    return build_edges


def assign_shards(
    documents: DataFrame, link_builder: LinkBuilder, num_shards: int, steps: int = 10
) -> DataFrame:
    """Add each document's zero-based ``shard`` and its contiguous, zero-based ``slot`` within it.

    Shard row counts differ by at most one, and slots are ordered by a hash of ``doc_id``. Label
    propagation runs for up to ``steps`` iterations, and the assignment with the smallest edge cut
    is used. A group too large for a shard fills one and stays spread over the rest.

    Every row gets a unique slot, including duplicates and rows with a null id. Ties between shards
    go to the lower one. All columns pass through, but existing ``shard`` and ``slot`` are replaced.
    """
    rows = checkpoint(
        documents.select(
            F.struct("*").alias("document"),
            F.xxhash64("doc_id").alias("lot"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    node_ids = with_global_row_number(
        rows.select("lot", "row"), ["lot", "row"], "node", after=-1
    ).drop("lot")
    num_rows = node_ids.count()
    capacity = [len(range(shard, num_rows, num_shards)) for shard in range(num_shards)]

    edges = checkpoint(
        _symmetrize_edges(
            link_builder(rows.join(node_ids, "row").select("node", "document"))
        )
    )
    linked = _propagate_labels(edges, capacity, steps)
    unlinked = _fill_shards(
        node_ids.select("node").join(linked, "node", "anti"),
        _remaining_capacity(linked, capacity),
    )

    assignments = node_ids.join(linked.unionByName(unlinked), "node")
    shard_offset = F.get(_array_literal(accumulate(capacity, initial=0)), "shard")
    document = (
        F.col("document")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("position") - shard_offset)
    )
    return (
        rows.join(
            with_global_row_number(
                checkpoint(assignments), ["shard", "node"], "position", after=-1
            ),
            "row",
        )
        .select(document.alias("document"))
        .select("document.*")
    )


def write_shards(sharded_documents: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with its files sorted by slot."""
    sorted_documents = sharded_documents.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_documents.write.partitionBy("shard").parquet(path)


def _array_literal(values: Iterable[int]) -> Column:
    """Build an array literal in a single call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward_edges = edges.select("node", "other").filter(
        F.col("node") != F.col("other")
    )
    reverse_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return forward_edges.select(
        F.inline(F.array(F.struct("node", "other"), reverse_edge))
    ).distinct()


def _remaining_capacity(assignments: DataFrame, capacity: list[int]) -> list[int]:
    shard_sizes = dict(assignments.groupBy("shard").count().collect())
    return [limit - shard_sizes.get(shard, 0) for shard, limit in enumerate(capacity)]


def _propagate_labels(edges: DataFrame, capacity: list[int], steps: int) -> DataFrame:
    """Assign a ``shard`` to every linked ``node`` using balanced label propagation."""
    initial_shard = (F.col("node") % len(capacity)).cast("int").alias("shard")
    assignments = checkpoint(edges.select("node", initial_shard).distinct())
    best_assignments = assignments
    best_cut_size = None
    idle_steps = 0
    for step in range(steps + 1):
        proposals = checkpoint(
            _propose_moves(edges, assignments, towards_smaller=step % 2 == 0)
        )
        move_stats = (
            proposals.groupBy("shard", "target")
            .agg(F.count("*"), F.sum("cut"))
            .collect()
        )
        cut_size = sum(num_cut_edges for *_, num_cut_edges in move_stats)
        if best_cut_size is None or cut_size < best_cut_size:
            best_assignments = assignments
            best_cut_size = cut_size
        if cut_size == 0 or step == steps:
            break

        free_capacity, move_counts = list(capacity), {}
        for shard, target, num_nodes, _ in move_stats:
            free_capacity[shard] -= num_nodes
            if target is not None:
                move_counts[shard, target] = num_nodes
        quotas = compute_move_quotas(move_counts, free_capacity)
        idle_steps = 0 if any(quotas.values()) else idle_steps + 1
        if idle_steps == 2:
            break
        if not idle_steps:
            assignments = checkpoint(
                _apply_moves(proposals, move_counts, quotas, len(capacity))
            )
    return best_assignments


def _propose_moves(
    edges: DataFrame, assignments: DataFrame, towards_smaller: bool
) -> DataFrame:
    """Return each node's ``cut`` edge count, proposed ``target`` shard (if any) and ``gain``.

    Steps alternate between allowing moves towards neighbours with smaller and with larger node ids,
    which prevents two neighbours from oscillating between each other's shards.
    """
    is_allowed_direction = (F.col("other") < F.col("node")) == towards_smaller
    neighbour_counts = (
        lookup(edges, assignments.toDF("other", "target"), ["other"], "inner")
        .groupBy("node", "target")
        .agg(
            F.count("*").alias("votes"),
            F.bool_or(is_allowed_direction).alias("is_open"),
        )
    )
    is_current_shard = F.col("target") == F.col("shard")
    candidate = F.struct("votes", (-F.col("target")).alias("preference"), "target")
    gain = F.col("offer.votes") - F.col("home_votes")
    return (
        neighbour_counts.join(assignments, "node")
        .groupBy("node", "shard")
        .agg(
            F.sum(F.when(is_current_shard, F.col("votes")).otherwise(0)).alias(
                "home_votes"
            ),
            F.sum(F.when(is_current_shard, 0).otherwise(F.col("votes"))).alias("cut"),
            F.max(F.when(~is_current_shard & F.col("is_open"), candidate)).alias(
                "offer"
            ),
        )
        .withColumns({"gain": gain, "target": F.when(gain > 0, F.col("offer.target"))})
        .select("node", "shard", "cut", "target", "gain")
    )


def compute_move_quotas(
    move_counts: Mapping[Move, int], free_capacity: list[int]
) -> Counter[Move]:
    """Compute how many proposed ``(source, target)`` moves fit within the shards' capacity.

    Moves in opposite directions cancel out and are always allowed. The others consume free
    capacity, including any capacity that they release.
    """
    quotas = Counter(
        {
            move: min(n, move_counts.get(move[::-1], 0))
            for move, n in move_counts.items()
        }
    )
    free_capacity, total = list(free_capacity), None
    while total != (total := quotas.total()):
        for (source, target), count in sorted(move_counts.items()):
            extra = min(count - quotas[source, target], free_capacity[target])
            quotas[source, target] += extra
            free_capacity[target] -= extra
            free_capacity[source] += extra
    return quotas


def _apply_moves(
    proposals: DataFrame,
    move_counts: Mapping[Move, int],
    quotas: Counter[Move],
    num_shards: int,
) -> DataFrame:
    """Apply the highest-gain moves up to each shard pair's quota and return the new assignments."""
    if quotas == move_counts:
        return proposals.select("node", F.coalesce("target", "shard").alias("shard"))
    moves = [
        (source, target) for source in range(num_shards) for target in range(num_shards)
    ]
    offsets = accumulate((move_counts.get(move, 0) for move in moves), initial=0)
    cutoffs = _array_literal(
        offset + quotas[move] for offset, move in zip(offsets, moves)
    )
    has_target = F.col("target").isNotNull()
    ranked = with_global_row_number(
        proposals.filter(has_target),
        ["shard", "target", F.desc("gain"), "node"],
        "position",
    )
    is_within_quota = F.col("position") <= F.get(
        cutoffs, F.col("shard") * num_shards + F.col("target")
    )
    shard = (
        F.when(is_within_quota, F.col("target"))
        .otherwise(F.col("shard"))
        .alias("shard")
    )
    return ranked.select("node", shard).union(
        proposals.filter(~has_target).select("node", "shard")
    )


def _fill_shards(nodes: DataFrame, free_capacity: list[int]) -> DataFrame:
    """Assign the nodes, in pseudorandom order, to the shards that have free capacity."""
    shard = count_below(
        _array_literal(accumulate(free_capacity)), F.col("position")
    ).alias("shard")
    return with_global_row_number(
        nodes, [F.xxhash64("node"), "node"], "position"
    ).select("node", shard)
