"""Revenue balancing across each territory's reps, with few account reassignments.

An account belongs to the rep who made the customer's latest sale. Accounts can't be split, so a rep
whose largest account exceeds an equal share keeps it, and the other reps split the remainder. A
rep's *excess* is how far their revenue falls outside a tolerance band around their target load.
Accounts are moved greedily, one (rep, size class) group at a time, choosing the group that reduces
the total excess most, until no move gains enough.

To avoid having to fit a whole territory in one task, its reps are partitioned into teams of bounded
size that mix high and low loads, and each rep's accounts are aggregated by size class. Teams are
rebuilt after every iteration, until an iteration makes no moves. If a team's targets are within
tolerance of the territory's, it uses the territory's. Otherwise each rebuild would shift the bands
slightly, and accounts would keep moving without improving the balance.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_years
from tallyhouse.functions.money import exact_sum
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranking import number_rows, running_totals
from tallyhouse.schemas import EXACT_MONEY, FEED_ORDER, REPORTING_YEARS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import checkpoint, materialize

# Accounts in a size class differ by under 1%, and the money type spans at most 9,000 classes.
_SIZE_CLASSES_PER_LOG_UNIT = 100

# A move must reduce the excess by more than this fraction of the revenue moved.
MIN_GAIN = 0.25

_MOVE_COLUMNS = ("rep_id", "size_class", "taker", "first", "last")


def propose_account_assignments(
    sales: DataFrame,
    reps: DataFrame,
    tolerance: float = 0.05,
    years: range = REPORTING_YEARS,
    team_size: int = 256,
) -> DataFrame:
    """Return each customer's `current_rep` and a `proposed_rep` in the same territory.

    The band extends `tolerance` to either side of a rep's target load. At convergence, no account
    can be moved within a team to reduce the excess by more than `MIN_GAIN` of its revenue. Accounts
    are not reassigned if they have no revenue, or if their rep is unknown or has no territory.
    """
    territories = reps.select("rep_id", F.col("region").alias("territory"))
    accounts = (
        sales.where(in_years(years))
        .groupBy("cust")
        .agg(
            F.max_by("rep_id", F.struct("txn_date", *FEED_ORDER)).alias("rep_id"),
            exact_sum("amount").alias("revenue"),
        )
    )
    accounts = lookup(checkpoint(accounts), territories, ["rep_id"], spread=["cust"])
    accounts = accounts.withColumn(
        "size_class", F.floor(_SIZE_CLASSES_PER_LOG_UNIT * F.log("revenue"))
    )
    accounts = materialize(accounts.withColumn("current_rep", F.col("rep_id")))
    schema = ", ".join(f"{name} bigint" for name in _MOVE_COLUMNS)
    while True:
        teams = _build_teams(accounts, territories.dropna(), team_size).groupBy(
            "territory", "team"
        )
        moves = checkpoint(
            teams.applyInArrow(lambda team: _plan_moves(team, tolerance), schema)
        )
        if moves.isEmpty():
            break
        accounts = materialize(_apply_moves(accounts, moves))
    return accounts.select(
        "cust",
        "territory",
        "revenue",
        "current_rep",
        F.col("rep_id").alias("proposed_rep"),
        (F.col("rep_id") != F.col("current_rep")).alias("moved"),
    )


def compute_target_loads(total: float, largest_accounts: np.ndarray) -> np.ndarray:
    """Split `total` equally across reps, except that no target is below the rep's largest account."""
    descending = np.sort(largest_accounts)[::-1]
    candidate_targets = (total - np.cumsum(descending) + descending) / np.arange(
        len(largest_accounts), 0, -1
    )
    return np.maximum(largest_accounts, candidate_targets.min())


def _build_teams(
    accounts: DataFrame, rep_territories: DataFrame, team_size: int
) -> DataFrame:
    """Assign each rep a `team`, with their account count `n` and `revenue` per size class.

    In territories with multiple teams, each row also has the territory's base target (`level`).
    """
    revenue = F.sum("revenue").alias("revenue")
    grouped = accounts.groupBy("rep_id", "size_class")
    class_totals = checkpoint(grouped.agg(F.count("*").alias("n"), revenue))
    account_size = F.when(
        F.col("size_class").isNotNull(), F.col("revenue") / F.col("n")
    )
    rep_totals = class_totals.groupBy("rep_id").agg(
        revenue, F.max(account_size).cast(EXACT_MONEY).alias("largest")
    )
    loads = checkpoint(
        rep_territories.join(rep_totals, "rep_id", "left").withColumn("reps", F.lit(1))
    )
    ranked, base_targets = run_concurrently(
        accounts.sparkSession,
        lambda: running_totals(loads, ["revenue", "rep_id"], ["reps"], ["territory"]),
        lambda: _compute_base_targets(loads),
    )
    # Assign reps in snake order to keep team totals balanced.
    n_teams = F.ceil(F.col("all_reps") / team_size)
    cycle_position = (F.col("running_reps") - 1) % (2 * n_teams)
    team_id = F.least(cycle_position, 2 * n_teams - 1 - cycle_position)
    teams = lookup(
        ranked, base_targets, ["territory"], spread=["rep_id"], usage=loads
    ).select(
        "rep_id",
        "territory",
        team_id.alias("team"),
        F.when(n_teams > 1, F.col("level")).alias("level"),
    )
    return teams.join(
        class_totals.withColumn("revenue", F.col("revenue").cast("double")),
        "rep_id",
        "left",
    )


def _compute_base_targets(loads: DataFrame) -> DataFrame:
    """Compute each territory's base target (`level`).

    This is the target that `compute_target_loads` assigns to a rep with no oversized account.
    """
    measures = ["revenue", "largest", "reps"]
    order_by = [F.desc("largest"), "rep_id"]
    cumulative = running_totals(
        loads.fillna(0, measures), order_by, measures, ["territory"]
    )
    remaining_revenue = (
        F.col("all_revenue") - F.col("running_largest") + F.col("largest")
    )
    candidate_target = remaining_revenue.cast("double") / (
        F.col("all_reps") - F.col("running_reps") + 1
    )
    return cumulative.groupBy("territory").agg(F.min(candidate_target).alias("level"))


def _plan_moves(team: pa.Table, tolerance: float) -> pa.Table:
    """Plan moves that each reassign accounts `first` to `last` of a rep's size class to `taker`."""
    class_totals = team.to_pandas().sort_values(["rep_id", "size_class"])
    rep_ids, owners = np.unique(class_totals.rep_id, return_inverse=True)
    loads = np.bincount(owners, class_totals.revenue.fillna(0))
    owners = owners[class_totals.size_class.notna()]
    class_totals = class_totals.dropna(subset="size_class")
    sizes = (class_totals.revenue / class_totals.n).to_numpy()
    size_classes = class_totals.size_class.to_numpy(np.int64)
    largest_accounts = np.zeros(len(rep_ids))
    np.maximum.at(largest_accounts, owners, sizes)
    targets = compute_target_loads(loads.sum(), largest_accounts)
    if (base_target := team["level"][0].as_py()) is not None:
        territory_targets = np.maximum(largest_accounts, base_target)
        if np.allclose(targets, territory_targets, rtol=tolerance, atol=0):
            targets = territory_targets
    n_movable = class_totals.n.to_numpy(np.int64) - (sizes >= targets[owners])

    def excess(reps: np.ndarray, delta: np.ndarray | float) -> np.ndarray:
        return (
            np.abs(loads[reps] + delta - targets[reps]) - tolerance * targets[reps]
        ).clip(0)

    moves = []
    while len(sizes):
        dest = loads.argmin()
        gain = (
            excess(owners, 0)
            - excess(owners, -sizes)
            + excess(dest, 0)
            - excess(dest, sizes)
        )
        # To ensure termination, a move must narrow the load gap, with a margin for the class width.
        narrows_gap = (
            loads[owners] - loads[dest] > (1 + 4 / _SIZE_CLASSES_PER_LOG_UNIT) * sizes
        )
        candidates = np.flatnonzero(
            (n_movable > 0) & narrows_gap & (gain > MIN_GAIN * sizes)
        )
        if not len(candidates):
            break
        best = candidates[gain[candidates].argmax()]
        source = owners[best]
        # Batch several accounts into one move, as long as neither rep crosses a tolerance bound.
        bounds = (
            np.outer([-1, 1], [1 - tolerance, 1 + tolerance])
            * targets[[source, dest], None]
        )
        headroom = bounds + [[loads[source]], [-loads[dest]]]
        desired_transfer = headroom[headroom > 0].min(
            initial=(loads[source] - loads[dest]) / 2
        )
        count = int(np.clip(desired_transfer // sizes[best], 1, n_movable[best]))
        last, n_movable[best] = n_movable[best], n_movable[best] - count
        moves.append(
            (rep_ids[source], size_classes[best], rep_ids[dest], last - count + 1, last)
        )
        loads[[source, dest]] += count * sizes[best] * np.array([-1, 1])
    return pa.table(
        list(np.array(moves, np.int64).reshape(-1, len(_MOVE_COLUMNS)).T),
        list(_MOVE_COLUMNS),
    )


def _apply_moves(accounts: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply the moves, preferring previously moved accounts within each rep and size class."""
    group_keys = ["rep_id", "size_class"]
    has_moved = F.col("rep_id") != F.col("current_rep")
    row_numbers = F.explode(F.sequence("first", "last")).alias("place")
    numbered = number_rows(accounts, [has_moved, "cust"], "place", group_keys)
    with_moves = numbered.join(
        moves.select(*group_keys, row_numbers, "taker"), [*group_keys, "place"], "left"
    )
    return with_moves.withColumn("rep_id", F.coalesce("taker", "rep_id")).select(
        accounts.columns
    )
