"""Parallel ordered work: running sums, dense positions, shuffles and batches against direct computations."""

import random

from pyspark.sql import functions as F

from cardlens.operators import ordering as od


def test_running_sums_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 2), rng.randint(-20, 20), rng.randint(0, 3)) for _ in range(500)]
    df = spark.createDataFrame(rows, "g int, s int, n long")
    got = {(r["g"], r["s"]): r["n_before"] for r in od.running_sums(df, ["g"], "s", ["n"], n_buckets=5).collect()}
    for (g, s), v in got.items():
        assert v == sum(n for gg, ss, n in rows if gg == g and ss < s)


def test_dense_positions_with_repeated_rows(spark):
    # a hot row repeated 300 times plus distinct rows: positions are still exactly 0..n-1 per group
    rows = [(0, 7)] * 300 + [(0, i) for i in range(50)] + [(1, i) for i in range(20)]
    df = spark.createDataFrame(rows, "g int, v int")
    out = od.dense_positions(df, ["g"], F.col("v"), n_buckets=4).collect()
    for g, n in ((0, 350), (1, 20)):
        pos = sorted(r["row_pos"] for r in out if r["g"] == g)
        assert pos == list(range(n))
    # the order follows the key
    by_pos = sorted((r["row_pos"], r["v"]) for r in out if r["g"] == 0)
    assert [v for _, v in by_pos] == sorted(v for _, v in by_pos)


def test_shuffle_is_a_repeatable_permutation(spark):
    rows = [(i, i % 7) for i in range(400)] + [(3, 3)] * 5
    df = spark.createDataFrame(rows, "id long, card long")
    a = {(r["id"], r["card"], r["row_pos"]) for r in od.shuffle_rows(df, seed=42).collect()}
    b = {(r["id"], r["card"], r["row_pos"]) for r in od.shuffle_rows(df.repartition(7), seed=42).collect()}
    c = {(r["id"], r["card"], r["row_pos"]) for r in od.shuffle_rows(df, seed=43).collect()}
    assert sorted(p for _, _, p in a) == list(range(len(rows)))
    assert a == b
    assert a != c
    order = [i for i, _, _ in sorted(a, key=lambda t: t[2])]
    assert order != sorted(order)


def test_batches_per_epoch(spark):
    rows = [(i, i % 11) for i in range(103)]
    df = spark.createDataFrame(rows, "id long, card long")
    out = od.assign_batches(df, 10, [0, 1], seed=1).collect()
    for e in (0, 1):
        ep = [r for r in out if r["epoch"] == e]
        assert sorted(r["id"] for r in ep) == list(range(103))
        sizes = {}
        for r in ep:
            sizes[r["batch_id"]] = sizes.get(r["batch_id"], 0) + 1
        assert sorted(sizes) == list(range(11))
        assert all(sizes[b] == 10 for b in range(10)) and sizes[10] == 3
    b0 = {r["id"]: r["batch_id"] for r in out if r["epoch"] == 0}
    b1 = {r["id"]: r["batch_id"] for r in out if r["epoch"] == 1}
    assert b0 != b1


def test_positions_within_groups_use_one_set_of_quantiles(spark):
    # approximate quantiles computed twice can differ, and positions from two sets of ranges collide or leave gaps
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"))
    placed = od.dense_positions(df, ["g"], F.col("v"))
    assert "percentile_approx" not in placed._jdf.queryExecution().optimizedPlan().toString()
    for g in range(3):
        rows = sorted((r["row_pos"], r["v"]) for r in placed.where(F.col("g") == g).collect())
        assert [p for p, _ in rows] == list(range(len(rows)))
        assert [v for _, v in rows] == sorted(v for _, v in rows)
