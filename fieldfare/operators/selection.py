"""Exact squad selection under role quotas and a budget, as relational dynamic programming.

Problem, per pool: choose exactly ``quota[role]`` candidates of each role with
total cost at most the budget and the highest total score.  Ties go to the
lower total cost, then to the smaller list of player ids (roles in their
listed order, ids ascending within a role), which makes the answer unique.

No general solver is needed: one additive objective, disjoint roles with exact
quotas and a single budget make this a dynamic program over undominated
partial squads (Nemhauser and Ullmann, 1969).  Every step is a DataFrame
operation and nothing is collected to the driver:

1. **Top k per cost.**  Within ``(pool, role, cost)`` only the k best
   (score, then smaller id) can ever be chosen: any other one could be swapped
   for an unused better one at the same cost.  A window group-limit, run in
   parallel over all rows; afterwards a pool's role holds at most
   ``k * (budget + 1)`` rows, whatever the pool size.
2. **Dominance.**  A candidate beaten by k others of its role (costing no more
   and scoring no less, or equal with a smaller id) can also be swapped out.
   Counted in one ordered pass over each pool-role's bounded list.
3. **Role subsets.**  Role by role, sets of k ids grow by joining on a larger
   id, keeping the best set per ``(pool, last id, cost)`` after each step and
   per ``(pool, cost)`` at the end.
4. **Roles combined.**  Joined one role at a time on the pool, dropping
   totals over the budget and keeping the best squad per ``(pool, cost)``.

After steps 3 and 4 only the cost frontier survives: a state that costs more
than another of its key without scoring more is dropped, which is exact and
keeps every table to a few rows per pool.  The rows left after step 2 are
shuffled by pool once; every later join and window works on a pool's rows where
they are.  The joins hash their smaller side, which spares a sort and its memory
for each of them.
5. **Best squad** per pool, exploded to one row per player.

Costs must be non-negative integers (the budget prunes partial totals).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldfare.session import cut_lineage

# Squad shape of the original model: 1 goalkeeper, 4 defenders, 3 midfielders, 3 forwards.
DEFAULT_QUOTAS = {"GKP": 1, "DEF": 4, "MID": 3, "FWD": 3}
DEFAULT_BUDGET = 800
#: Pools solved by one task, which bounds its memory.
POOLS_PER_TASK = 256


def _quota_of(quotas: dict[str, int]) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for kv in quotas.items() for x in kv]), F.col("role"))


def prune_candidates(candidates: DataFrame, quotas: dict[str, int], max_cost: int) -> DataFrame:
    """Steps 1 and 2: drop every candidate that some optimal squad never needs.

    Input columns: ``pool_id, player_id, role, cost, score``.  Output: the same
    columns for the survivors.
    """
    c = candidates.filter(
        F.col("role").isin(*quotas) & F.col("cost").isNotNull() & F.col("score").isNotNull()
        & (F.col("cost") <= max_cost)
    ).withColumn("_k", _quota_of(quotas))
    per_cost = Window.partitionBy("pool_id", "role", "cost").orderBy(F.desc("score"), F.asc("player_id"))
    # The literal bound lets Spark keep only the top rows of each group in every
    # task before the shuffle, so a crowded (pool, role, cost) never moves whole.
    top = c.withColumn("_r", F.row_number().over(per_cost)).filter(
        (F.col("_r") <= max(quotas.values())) & (F.col("_r") <= F.col("_k"))
    )

    # Ordered by cost, then score descending, then id: every row that beats a
    # candidate comes before it, and a row before it beats it exactly when its
    # score is at least as high.  So a candidate is dominated k times when the
    # k-th best score seen so far reaches its own.
    listed = top.groupBy("pool_id", "role", "_k").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("cost").alias("cost"), (-F.col("score")).alias("neg_score"), F.col("player_id").alias("player_id")
        ))).alias("_rows")
    )
    empty_scores = F.array().cast("array<int>")
    empty_rows = F.filter(F.col("_rows"), lambda x: F.lit(False))

    def step(acc: Column, row: Column) -> Column:
        score = -row["neg_score"]
        seen = acc["top"]
        dominated = (F.size(seen) >= F.col("_k")) & (F.element_at(seen, F.col("_k")) >= score)
        keep = F.when(dominated, acc["keep"]).otherwise(F.concat(acc["keep"], F.array(row)))
        best = F.slice(F.sort_array(F.concat(seen, F.array(score)), asc=False), 1, F.col("_k"))
        return F.struct(best.alias("top"), keep.alias("keep"))

    folded = F.aggregate(F.col("_rows"), F.struct(empty_scores.alias("top"), empty_rows.alias("keep")), step)
    survivors = listed.select("pool_id", "role", F.inline(folded["keep"]))
    return survivors.select(
        "pool_id", "player_id", "role", F.col("cost").cast("long").alias("cost"),
        (-F.col("neg_score")).cast("long").alias("score"),
    )


def cost_frontier(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of ``keys``: the best row of each cost, kept only if it scores more than every cheaper one.

    "Best" is the highest score, then the smallest ``ids``.  A state that costs
    more and scores no more than another of its group can always be swapped for
    it without losing score or raising cost, so dropping it never changes the
    best squad at any budget.  Both steps are windows over the group, so input
    already partitioned by a prefix of ``keys`` (as the join on the pool leaves
    it) is not shuffled again, and one sort serves both.
    """
    per_cost = Window.partitionBy(*keys, "cost").orderBy(F.desc("score"), F.asc("ids"))
    cheaper = Window.partitionBy(*keys).orderBy("cost").rangeBetween(Window.unboundedPreceding, -1)
    best = df.withColumn("_r", F.row_number().over(per_cost)).filter(F.col("_r") == 1).drop("_r")
    marked = best.withColumn("_best_before", F.max("score").over(cheaper))
    kept = marked.filter(F.col("_best_before").isNull() | (F.col("score") > F.col("_best_before")))
    return kept.drop("_best_before")


def spread_pools(survivors: DataFrame) -> DataFrame:
    """``survivors`` with each pool in one task and at most about ``POOLS_PER_TASK`` pools in any.

    A pool's few rows grow a thousandfold in the joins below, so the number of tasks follows the number of pools
    and not the size of these rows.
    """
    pools = survivors.select("pool_id").distinct().count()
    cores = survivors.sparkSession.sparkContext.defaultParallelism
    return survivors.repartition(max(1, min(pools, cores), -(-pools // POOLS_PER_TASK)), "pool_id")


def role_subsets(survivors: DataFrame, role: str, quota: int) -> DataFrame:
    """Step 3: per ``(pool, cost)`` the best set of exactly ``quota`` players of ``role``.

    Output: ``pool_id, cost, score, ids`` with ``ids`` ascending.
    """
    members = survivors.filter(F.col("role") == role)
    sets = members.select("pool_id", F.col("player_id").alias("_last"), "cost", "score", F.array("player_id").alias("ids"))
    added = members.select("pool_id", F.col("player_id").alias("_next"), F.col("cost").alias("_c"), F.col("score").alias("_s"))
    for _ in range(1, quota):
        grown = sets.join(added.hint("shuffle_hash"), "pool_id").filter(F.col("_next") > F.col("_last")).select(
            "pool_id", F.col("_next").alias("_last"), (F.col("cost") + F.col("_c")).alias("cost"),
            (F.col("score") + F.col("_s")).alias("score"), F.concat("ids", F.array("_next")).alias("ids"),
        )
        # Sets ending in the same id extend the same way, so only their cost frontier matters.
        sets = cost_frontier(grown, ["pool_id", "_last"])
    return cost_frontier(sets.drop("_last"), ["pool_id"])


def squads_by_cost(survivors: DataFrame, quotas: dict[str, int], role_order: Sequence[str], max_cost: int) -> DataFrame:
    """Steps 3 and 4: per ``(pool, total cost <= max_cost)`` the best complete squad.

    Output: ``pool_id, cost, score, ids`` with ids listed role by role.
    """
    acc = None
    for role in role_order:
        part = role_subsets(survivors, role, quotas[role]).select(
            "pool_id", F.col("cost").alias("_c"), F.col("score").alias("_s"), F.col("ids").alias("_ids")
        )
        if acc is None:
            joined = part.select("pool_id", F.col("_c").alias("cost"), F.col("_s").alias("score"),
                                 F.col("_ids").alias("ids"))
        else:
            joined = acc.join(part.hint("shuffle_hash"), "pool_id").select(
                "pool_id", (F.col("cost") + F.col("_c")).alias("cost"), (F.col("score") + F.col("_s")).alias("score"),
                F.concat("ids", "_ids").alias("ids"),
            )
        acc = cost_frontier(joined.filter(F.col("cost") <= max_cost), ["pool_id"])
    return acc


def _roles_layout(quotas: dict[str, int], role_order: Sequence[str]) -> Column:
    return F.array(*[F.lit(r) for r in role_order for _ in range(quotas[r])])


def select_squads(candidates: DataFrame, quotas: dict[str, int] | None = None, budget: int = DEFAULT_BUDGET,
                  role_order: Sequence[str] | None = None) -> DataFrame:
    """The best squad of every pool: one row per chosen player, ``pool_id, player_id, role``.

    ``candidates`` has ``pool_id, player_id, role, cost, score`` (eligible
    players only).  Pools without a feasible squad give no rows.
    """
    quotas = dict(quotas or DEFAULT_QUOTAS)
    order = list(role_order or quotas)
    survivors = spread_pools(cut_lineage(prune_candidates(candidates, quotas, budget)))
    by_cost = squads_by_cost(survivors, quotas, order, budget)
    best = by_cost.groupBy("pool_id").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("cost").alias("cost"), F.col("ids").alias("ids"))).alias("_b")
    )
    picks = best.select("pool_id", F.inline(F.arrays_zip(F.col("_b.ids").alias("player_id"),
                                                         _roles_layout(quotas, order).alias("role"))))
    return picks.select("pool_id", F.col("player_id").cast("long").alias("player_id"), "role")


def budget_frontier(candidates: DataFrame, budgets: Sequence[int], quotas: dict[str, int] | None = None,
                    role_order: Sequence[str] | None = None) -> DataFrame:
    """Per pool and budget with a feasible squad: the best score and the least cost that reaches it.

    One dynamic program at the largest budget serves every smaller one.
    """
    quotas = dict(quotas or DEFAULT_QUOTAS)
    order = list(role_order or quotas)
    top = max(budgets)
    survivors = spread_pools(cut_lineage(prune_candidates(candidates, quotas, top)))
    by_cost = squads_by_cost(survivors, quotas, order, top)
    spread = by_cost.select(
        "pool_id", "cost", "score", F.explode(F.array(*[F.lit(b) for b in sorted(budgets)])).alias("budget")
    ).filter(F.col("cost") <= F.col("budget"))
    best = spread.groupBy("pool_id", "budget").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("cost").alias("cost"))).alias("_b")
    )
    return best.select(
        "pool_id", F.col("budget").cast("int").alias("budget"), (-F.col("_b.neg")).cast("long").alias("best_score"),
        F.col("_b.cost").cast("long").alias("min_cost"),
    )
