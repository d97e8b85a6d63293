"""Stores that change date by date: upserts, packing, budgets, roll-ups, and what streams add to them."""

import datetime as dt
import random
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flowsentry import streaming
from flowsentry.operators.dated_table import create_dated_table, read_dated_table
from flowsentry.streaming.stored import ROLLUP_SCHEMA, CappedStore, follow_registry, keep_attack_profile, keep_rollups, read_attack_profile

COLUMNS = "flow_id long, ts timestamp, zone string, prediction int"
NOW = {"availableNow": True}
MARCH = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def flow(number, day=0, text="a", prediction=0, minutes=0):
    return number, MARCH + dt.timedelta(days=day, minutes=minutes), text, prediction


@pytest.fixture()
def table(spark, scratch):
    name = f"flows_{uuid.uuid4().hex}"
    create_dated_table(spark, name, spark.createDataFrame([], COLUMNS).schema, f"{scratch}/{name}")
    return name


def rows(spark, table):
    return sorted(tuple(r)[:-1] for r in read_dated_table(spark, table).select("flow_id", "zone", "prediction", "dt").collect())


def files(spark, table, day):
    return {r[0] for r in read_dated_table(spark, table).where(F.col("dt") == F.lit((MARCH + dt.timedelta(days=day)).date())).select("_metadata.file_path").distinct().collect()}


def newest_that_fit(flows, max_rows, max_bytes):
    kept, size = [], 0
    for f in sorted(set(flows), key=lambda f: (f[1], f[0]), reverse=True):
        size += 24 + len(f[2].encode())
        if len(kept) == max_rows or size > max_bytes:
            break
        kept.append((f[0], f[2], f[3]))
    return sorted(kept)


@pytest.mark.parametrize("max_rows,max_bytes", [(25, 10**6), (10**6, 1500), (0, 0)])
def test_capped_store_keeps_the_newest_of_all_rows(spark, table, max_rows, max_bytes):
    rng, seen = random.Random(max_rows), []
    store = CappedStore(table, max_rows, max_bytes)
    for number in range(6):
        batch = [flow(100 * number + i, rng.randrange(6), "é" * rng.randrange(30), minutes=rng.randrange(3)) for i in range(12)]
        batch += rng.choices(seen, k=4) if seen else []
        seen += batch
        df = spark.createDataFrame(batch, COLUMNS)
        store.add(df)
        assert rows(spark, table) == newest_that_fit(seen, max_rows, max_bytes)
        if number == 3:
            store = CappedStore(table, max_rows, max_bytes)
            store.add(df)
            assert rows(spark, table) == newest_that_fit(seen, max_rows, max_bytes)


def test_a_late_row_is_looked_up_in_its_own_date_only(spark, scratch):
    land = [0]

    def run(flows):
        spark.createDataFrame(flows, COLUMNS).write.parquet(f"{scratch}/feed/{land[0]}")
        land[0] += 1
        feed = spark.readStream.schema(COLUMNS).parquet(f"{scratch}/feed/*")
        streaming.run_until_caught_up(streaming.store_once(feed, f"{scratch}/store", f"{scratch}/checkpoint", "flow_id", NOW))

    run([flow(i, i % 10) for i in range(40)])
    # An unreadable file in a date between the late row's and the others': looking there would fail.
    Path(f"{scratch}/store/dt=2024-03-05/part-broken.parquet").write_bytes(b"not a Parquet file")
    run([flow(1, 1), flow(50, 1), *(flow(i, 9) for i in range(9, 2000, 10))])
    ids = [r[0] for d in ("02", "10") for r in spark.read.parquet(f"{scratch}/store/dt=2024-03-{d}").select("flow_id").collect()]
    assert sorted(ids) == sorted({*range(1, 40, 10), 50, *range(9, 2000, 10)})


def again(spark, checkpoint):
    """Forgets that the last batch was finished, so that a restart runs it again."""
    last = max((f for f in Path(checkpoint, "commits").iterdir() if f.name.isdigit()), key=lambda f: int(f.name))
    last.unlink()
    Path(last.parent, f".{last.name}.crc").unlink(missing_ok=True)


def test_live_counts_bear_repeated_batches(spark, scratch):
    flows = [flow(i, i % 3, "xy"[i % 2], i % 4, minutes=7 * i) for i in range(60)]
    counts = f"rollups_{uuid.uuid4().hex}"
    create_dated_table(spark, counts, spark.createDataFrame([], ROLLUP_SCHEMA).schema, f"{scratch}/rollups")

    def run():
        for keep, target, checkpoint in ((keep_attack_profile, f"{scratch}/profile", "p"), (keep_rollups, counts, "r")):
            feed = spark.readStream.schema(COLUMNS).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/flows/*")
            streaming.run_until_caught_up(keep(feed, target, f"{scratch}/{checkpoint}", NOW))

    assert read_attack_profile(spark, f"{scratch}/profile").count() == 0
    for part in range(3):
        spark.createDataFrame(flows[part::3], COLUMNS).coalesce(1).write.parquet(f"{scratch}/flows/{part}")
    run()
    again(spark, f"{scratch}/p")
    again(spark, f"{scratch}/r")
    run()
    expected = {}
    for _, _, zone, prediction in flows:
        expected[zone, prediction] = expected.get((zone, prediction), 0) + 1
    assert {(r.zone, r.prediction): r.flow_count for r in read_attack_profile(spark, f"{scratch}/profile").collect()} == expected
    found = read_dated_table(spark, counts)
    for width in ("minute", "hour", "day"):
        totals = found.where(F.col("width") == width).groupBy("zone", "prediction").agg(F.sum("flow_count").alias("n"))
        assert {(r.zone, r.prediction): r.n for r in totals.collect()} == expected
    truth = spark.createDataFrame(flows, COLUMNS).groupBy("zone", "prediction", F.date_trunc("hour", "ts").alias("at")).count()
    assert sorted(truth.select("zone", "prediction", "at", "count").collect()) == sorted(found.where("width = 'hour'").select("zone", "prediction", "bucket_start", "flow_count").collect())


def test_registry_changes_take_effect_between_batches(spark, scratch):
    zones = ["x", "x", "y"]

    def run(flows, part):
        spark.createDataFrame(flows, COLUMNS).write.parquet(f"{scratch}/flows/{part}")
        for repeat in range(2):
            feed = spark.readStream.schema(COLUMNS).parquet(f"{scratch}/flows/*")
            query = follow_registry(feed, lambda: spark.createDataFrame([(z,) for z in zones], "name string"), lambda: spark.read.schema(COLUMNS).parquet(f"{scratch}/flows/*"), f"{scratch}/shown", f"{scratch}/checkpoint", NOW)
            streaming.run_until_caught_up(query)
            if not repeat:
                again(spark, f"{scratch}/checkpoint")
        return sorted((r.flow_id, r.registry_version) for r in spark.read.parquet(f"{scratch}/shown/flows").collect())

    assert run([flow(1, 0, "x"), flow(2, 1, "y"), flow(3, 2, "z")], 0) == [(1, 1), (2, 1)]
    assert run([flow(4, 0, "x"), flow(2, 1, "y")], 1) == [(1, 1), (2, 1), (4, 1)]
    zones[:] = ["y", "z"]
    assert run([flow(5, 0, "x"), flow(6, 1, "y"), flow(7, 2, "z")], 2) == [(1, 1), (2, 1), (3, 2), (4, 1), (6, 2), (7, 2)]
