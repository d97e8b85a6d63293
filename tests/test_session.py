"""Size-driven helpers: broadcast only behind a row-count check, spread only small inputs."""

from flowsentry.session import run_dir, shared_dir, small_side, spread


def test_small_side_broadcasts_only_proven_small_frames(spark):
    small = spark.range(5)
    large = spark.range(50)
    assert "broadcast" in small_side(small, max_rows=5)._jdf.queryExecution().analyzed().toString().lower()
    assert small_side(large, max_rows=5) is large


def test_spread_only_touches_inputs_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == cores
    many = spark.range(0, 100, 1, cores * 2)
    assert spread(many) is many


def test_run_dirs_are_fresh_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
