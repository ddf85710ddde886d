from cadence.llm.sharding import assign_shards, longest_walk, shuffled_number


def places(spark, n, partitions):
    rows = spark.range(n).selectExpr("id * 7 as key", "'old' as shard").repartition(partitions)
    return {r.key: (r.shard, r.slot) for r in assign_shards(rows, ["key"], 5, seed=3).collect()}


def test_every_place_once_and_independent_of_partitioning(spark):
    for n in (0, 1, 2, 5, 999):
        got = places(spark, n, 3)
        assert got == places(spark, n, 7)
        assert sorted(got.values()) == sorted((i % 5, i // 5) for i in range(n))


def test_permutation_of_awkward_sizes(spark):
    for n in (1, 2, 3, 7, 10, 17, 1000, 1023):
        ids = spark.range(n)
        got = [r[0] for r in ids.select(shuffled_number(spark, ids["id"], n, 9)).collect()]
        assert sorted(got) == list(range(n))
        assert longest_walk(spark, n, 9) <= 64
    assert got != sorted(got)


def test_repeated_and_null_keys_get_places_of_their_own(spark):
    rows = spark.createDataFrame([(None,), (None,), (4,), (4,), (4,)], "key long")
    got = sorted((r.shard, r.slot) for r in assign_shards(rows, ["key"], 2).collect())
    assert got == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
