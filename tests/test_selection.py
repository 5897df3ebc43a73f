"""Squad selection against exhaustive search on small random pools."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldfare.operators import selection
from fieldfare.operators.selection import DEFAULT_QUOTAS, budget_frontier, select_squads

ROLES = ("GKP", "DEF", "MID", "FWD")
SCHEMA = T.StructType([
    T.StructField("pool_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("cost", T.IntegerType()),
    T.StructField("score", T.IntegerType()),
])


def brute_force(rows, quotas, budget):
    """Best squad per pool by trying every combination: {pool: (score, cost, ids)}."""
    best = {}
    for pool in sorted({r[0] for r in rows}):
        by_role = {role: sorted((r for r in rows if r[0] == pool and r[2] == role), key=lambda r: r[1]) for role in ROLES}
        choice = None
        for combo in itertools.product(*[itertools.combinations(by_role[role], quotas[role]) for role in ROLES]):
            members = [m for part in combo for m in part]
            cost = sum(m[3] for m in members)
            if cost > budget:
                continue
            score = sum(m[4] for m in members)
            ids = [m[1] for part in combo for m in sorted(part, key=lambda m: m[1])]
            key = (-score, cost, ids)
            if choice is None or key < choice:
                choice = key
        if choice is not None:
            best[pool] = (-choice[0], choice[1], choice[2])
    return best


def random_pools(seed, pools=12):
    rng = random.Random(seed)
    rows, next_id = [], 1
    sizes = {"GKP": 3, "DEF": 6, "MID": 5, "FWD": 5}
    for pool in range(pools):
        for role in ROLES:
            n = sizes[role] - (1 if rng.random() < 0.1 else 0)
            for _ in range(n):
                # Few distinct costs and scores, so ties and dominance are common.
                rows.append((pool, next_id, role, rng.choice([40, 45, 50, 55, 60, 70, 90]), rng.randint(-3, 6)))
                next_id += 1
    rng.shuffle(rows)
    return rows


def test_select_squads_matches_brute_force(spark):
    rows = random_pools(7)
    budget = 650
    expected = brute_force(rows, DEFAULT_QUOTAS, budget)
    got = select_squads(spark.createDataFrame(rows, SCHEMA), DEFAULT_QUOTAS, budget).collect()
    by_pool = {}
    for r in got:
        by_pool.setdefault(r.pool_id, []).append(r)
    assert set(by_pool) == set(expected)
    info = {r[1]: r for r in rows}
    for pool, picks in by_pool.items():
        score, cost, ids = expected[pool]
        assert sorted(p.player_id for p in picks) == sorted(ids)
        assert sum(info[p.player_id][3] for p in picks) == cost
        assert all(info[p.player_id][2] == p.role for p in picks)


def test_budget_frontier_matches_brute_force(spark):
    rows = random_pools(11, pools=6)
    budgets = [560, 620, 700]
    got = {(r.pool_id, r.budget): (r.best_score, r.min_cost)
           for r in budget_frontier(spark.createDataFrame(rows, SCHEMA), budgets).collect()}
    for b in budgets:
        for pool, (score, cost, _) in brute_force(rows, DEFAULT_QUOTAS, b).items():
            assert got[(pool, b)] == (score, cost)
    assert len(got) == sum(len(brute_force(rows, DEFAULT_QUOTAS, b)) for b in budgets)


def test_budget_edges_and_identical_candidates(spark):
    def squad(pool, base_id, costs):
        out = []
        layout = ["GKP"] + ["DEF"] * 4 + ["MID"] * 3 + ["FWD"] * 3
        for i, (role, cost) in enumerate(zip(layout, costs)):
            out.append((pool, base_id + i, role, cost, 1))
        return out

    exact = squad(1, 100, [80] * 10 + [0])          # costs exactly 800
    over = squad(2, 200, [80] * 10 + [1])           # costs 801
    no_keeper = [r for r in squad(3, 300, [10] * 11) if r[2] != "GKP"]
    twins = squad(4, 400, [10] * 11) + [(4, 399, "GKP", 10, 1)]  # a second, identical goalkeeper
    df = spark.createDataFrame(exact + over + no_keeper + twins, SCHEMA)
    got = select_squads(df, DEFAULT_QUOTAS, 800).collect()
    pools = {}
    for r in got:
        pools.setdefault(r.pool_id, set()).add(r.player_id)
    assert set(pools) == {1, 4}
    assert len(pools[1]) == 11
    assert 399 in pools[4] and 400 not in pools[4]


def test_tasks_follow_the_number_of_pools(spark, monkeypatch):
    monkeypatch.setattr(selection, "POOLS_PER_TASK", 5)
    rows = spark.range(200).select((F.col("id") % 100).alias("pool_id"), F.col("id").alias("player_id"))
    spread = selection.spread_pools(rows)
    assert spread.rdd.getNumPartitions() == 20
    assert spread.select("pool_id", F.spark_partition_id()).distinct().count() == 100


def test_squads_are_joined_where_their_pool_lies(spark):
    plan = budget_frontier(spark.createDataFrame(random_pools(3), SCHEMA), [700])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    assert "ENSURE_REQUIREMENTS" not in plan
