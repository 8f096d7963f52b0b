"""Bulk first-come, first-served allocation of limited resource pools to all-or-nothing requests.

A request claims amounts from several pools, such as a product's stock or a code's redemptions, and is granted
either all of them or none. A rejected request leaves its capacity to later ones, so a running sum alone
would reject too many. Instead, the result of sequential allocation is computed in iterative passes:

* A request is granted if it would fit even if every earlier pending request were granted.
* A request is rejected if it exceeds the capacity left by the granted requests.
* A pool that can satisfy all its pending claims is pruned.

Most claims are resolved within a few passes. The rest form dependency chains, in which each request depends
on the previous one, so a chain cannot be parallelized. Chains that share no pool are independent, though,
so they are processed in parallel, each by at most about ``get_rows_per_task`` claims per step.
The passes then resume on the remaining claims.
"""

import logging
from collections import Counter
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_list, explode, expr, when

from tillworks.operators import windows
from tillworks.operators.components import (
    preaggregate_edges,
    find_component_representatives,
)
from tillworks.operators.rows import flag_known_ids, union_all
from tillworks.session import get_rows_per_task
from tillworks.sources.scratch import materialize, materialize_with_count

log = logging.getLogger(__name__)


def find_shortages(claims: DataFrame) -> DataFrame:
    """Return the claims that exceed their pool's remaining capacity when their request is processed.

    ``claims`` is scanned several times and must have at least these columns:

    * ``turn`` and ``request_id``: the processing order.
    * ``pool`` and its ``capacity``.
    * ``amount``, and ``wanted``: the amount plus the request's earlier claims on the same pool.
    * ``eligible``: false for all claims of a request that fails regardless. It consumes no capacity.

    An eligible request is granted if and only if none of its claims is returned.
    """
    oversubscribed_pools = (
        claims.groupBy("pool")
        .agg(expr("sum(greatest(amount, 0)) > max(capacity) AS tight"))
        .filter("tight")
    )
    contested, pending_count = materialize_with_count(
        claims.join(materialize(oversubscribed_pools), "pool", "left_semi"), "eligible"
    )
    pending = contested.filter("eligible").select(
        "request_id", "turn", "pool", "amount", "wanted", "capacity"
    )
    decisions = flag_known_ids(
        contested,
        "request_id",
        _find_rejected_requests(pending, pending_count),
        "refused",
    )
    allocations, row_count = materialize_with_count(
        decisions.withColumn("taken", expr("if(eligible AND NOT refused, amount, 0)"))
    )
    return (
        _with_running_total(allocations, row_count, "taken")
        .filter("taken = 0 AND wanted > capacity - so_far")
        .select(*claims.columns)
    )


def _with_running_total(
    claims: DataFrame, row_count: int, amount_col: str
) -> DataFrame:
    """Add ``so_far``, the inclusive running total of ``amount_col`` per pool. ``row_count`` is the number of claims."""
    running_total = windows.running_sum(amount_col)
    return windows.over(
        claims,
        by=["pool"],
        order=["turn"],
        tiebreak="request_id",
        row_count=row_count,
        so_far=running_total,
    )


def _find_rejected_requests(pending: DataFrame, pending_count: int) -> DataFrame:
    """Return the distinct ids of the requests rejected for insufficient capacity.

    A pass that fails to halve ``pending_count`` has stalled. Each stall triggers chain resolution with twice
    as many steps as the last one, so the pending claims are rewritten only a logarithmic number of times.
    """
    rejected = [pending.select("request_id").limit(0)]
    stalled, num_steps = False, 1
    while pending_count:
        decisions = (
            _resolve_chains(pending, num_steps)
            if stalled
            else _resolve_in_parallel(pending, pending_count)
        )
        decisions, unresolved_count = materialize_with_count(
            decisions, "granted IS NULL"
        )
        rejected.append(decisions.filter("NOT granted").select("request_id"))
        if unresolved_count:
            unresolved, unresolved_count = materialize_with_count(
                _get_unresolved_claims(decisions), "NOT hopeless"
            )
            rejected.append(unresolved.filter("hopeless").select("request_id"))
            pending = unresolved.filter("NOT hopeless").drop("hopeless")
        log.info("%d of %d claims are still undecided", unresolved_count, pending_count)
        num_steps *= 2 if stalled else 1
        stalled = not stalled and 2 * unresolved_count > pending_count
        pending_count = unresolved_count
    return union_all(rejected).distinct()


def _resolve_in_parallel(pending: DataFrame, row_count: int) -> DataFrame:
    """Add ``granted`` to the claims: true if the request is guaranteed to fit, otherwise null."""
    within_capacity = F.min(expr("so_far <= capacity")).over(
        Window.partitionBy("request_id")
    )
    return _with_running_total(pending, row_count, "amount").select(
        *pending.columns, when(within_capacity, True).alias("granted")
    )


def _resolve_chains(pending: DataFrame, num_steps: int) -> DataFrame:
    """Add ``granted`` to the claims: true or false in the first ``num_steps`` steps of each chain, otherwise null."""
    scheduled = pending.join(
        _schedule_requests(pending).filter(col("step") < num_steps), "request_id"
    )
    scheduled = scheduled.withColumn("pool", col("pool").cast("string"))
    if num_steps > 1:
        scheduled = materialize(
            scheduled.repartitionByRange("step", "chain").sortWithinPartitions("step")
        )
    step_results = [_allocate_sequentially(scheduled.filter("step = 0"))]
    pool_usage = scheduled.select("pool", "amount").limit(0)
    for step in range(1, num_steps):
        step_results[-1] = materialize(step_results[-1])
        allocations = pool_usage.unionByName(
            step_results[-1].filter("granted").select("pool", "amount")
        )
        pool_usage = materialize(
            allocations.groupBy("pool").agg(F.sum("amount").alias("amount"))
        )
        claims = scheduled.filter(col("step") == step).join(
            pool_usage.toDF("pool", "taken"), "pool", "left"
        )
        step_results.append(
            _allocate_sequentially(
                claims.withColumn("capacity", expr("capacity - coalesce(taken, 0)"))
            )
        )
    return pending.join(
        union_all(step_results).select("request_id", "granted").distinct(),
        "request_id",
        "left",
    )


def _schedule_requests(pending: DataFrame) -> DataFrame:
    """Assign each request a ``chain`` (its connected component via shared pools) and the ``step`` that processes it."""
    requests = pending.groupBy("request_id", "turn").agg(
        collect_list("pool").alias("pools")
    )
    requests = requests.withColumn("node", array_min("pools"))
    edges = preaggregate_edges(requests.select("node", explode("pools")))
    with_components = requests.join(
        find_component_representatives(edges), "node", "left"
    )
    queued, row_count = materialize_with_count(
        with_components.selectExpr(
            "request_id",
            "turn",
            "size(pools) AS claims",
            "coalesce(leader, node) AS chain",
        )
    )
    end_offset = windows.running_sum("claims")
    with_offsets = windows.over(
        queued,
        by=["chain"],
        order=["turn"],
        tiebreak="request_id",
        row_count=row_count,
        end=end_offset,
    )
    return with_offsets.selectExpr(
        "request_id",
        "chain",
        f"(end - claims) DIV {get_rows_per_task(pending.sparkSession)} AS step",
    )


def _get_unresolved_claims(decisions: DataFrame) -> DataFrame:
    """Return unresolved claims on oversubscribed pools with the remaining capacity. ``hopeless`` flags requests exceeding it.

    It is safe to subtract a granted amount from the capacity even for earlier requests, because it was
    granted only if all of those fit as well.
    """
    oversubscribed_pools = (
        decisions.groupBy("pool")
        .agg(
            expr("max(capacity) - sum(if(granted, amount, 0)) AS capacity"),
            expr("sum(amount) FILTER (WHERE granted IS NULL) AS demand"),
        )
        .filter("demand > capacity")
    )
    return (
        decisions.filter("granted IS NULL")
        .drop("granted", "capacity")
        .join(materialize(oversubscribed_pools.drop("demand")), "pool")
        .withColumn(
            "hopeless",
            F.max(expr("wanted > capacity")).over(Window.partitionBy("request_id")),
        )
    )


def _allocate_sequentially(claims: DataFrame) -> DataFrame:
    """Process one step of each chain in request order, returning each claim with its request's ``granted`` flag."""

    def allocate_chain(chain):
        pool_usage = Counter()
        for _, group in groupby(chain, itemgetter("request_id")):
            request_claims = list(group)
            granted = all(
                pool_usage[claim["pool"]] + claim["wanted"] <= claim["capacity"]
                for claim in request_claims
            )
            for claim in request_claims:
                pool_usage[claim["pool"]] += claim["amount"] if granted else 0
                yield claim["request_id"], claim["pool"], claim["amount"], granted

    def allocate_partition(batches):
        chains = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("chain")
        )
        for rows in batched(
            (row for _, chain in chains for row in allocate_chain(chain)), 10_000
        ):
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))),
                ["request_id", "pool", "amount", "granted"],
            )

    return (
        claims.repartition("chain")
        .sortWithinPartitions("chain", "turn", "request_id")
        .select("chain", "request_id", "pool", "amount", "wanted", "capacity")
        .mapInArrow(
            allocate_partition,
            "request_id bigint, pool string, amount bigint, granted boolean",
        )
    )
