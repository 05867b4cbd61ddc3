"""The store after repeated and interrupted merges."""

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.functions.days import folder_of
from gaugeflow.operators.scan import preview_rows, range_scan
from gaugeflow.plans import ingest as PI
from gaugeflow.plans import store as PS
from gaugeflow.session import write_whole
from tests import fixtures as FX


def cells_of(rows):
    return sorted((r.ts, r.family, r.qualifier, r.raw) for r in rows.collect())


def test_merges_into_a_new_store_keep_all_cells(spark, scratch):
    path = scratch + "/store"
    PS.merge_into_store(spark, path, FX.cell_log(spark, FX.MESSAGES_F1[:6]))
    PS.merge_into_store(spark, path, FX.cell_log(spark, FX.MESSAGES_F1[6:]))
    assert cells_of(PS.read_store(spark, path)) == cells_of(FX.store(spark))


def test_merge_interrupted_between_delete_and_rename_is_repeated(spark, scratch):
    path, staging = scratch + "/store", scratch + "/staging"
    PS.merge_into_store(spark, path, FX.cell_log(spark, FX.MESSAGES_F1[:6]))
    PS.merge_into_store(spark, path, FX.cell_log(spark, FX.MESSAGES_F1[6:]), staging)
    shutil.rmtree(f"{path}/day={1447352139 // 86400}/family=data")
    PS.merge_into_store(spark, path, FX.cell_log(spark, FX.MESSAGES_F1[6:]), staging)
    assert cells_of(PS.read_store(spark, path)) == cells_of(FX.store(spark))


def test_keys_in_milliseconds_share_the_folder_of_their_real_day(spark, scratch):
    # Made-up messages: a reading every ten minutes of two days, keyed in seconds and in milliseconds.
    start = 20_240 * 86400
    keys = [at * unit for at in range(start, start + 2 * 86400, 600) for unit in (1, 1000)]
    cells = FX.cell_log(spark, [(seq, "site/sensor/t", f"{ts},data:t,level:1") for seq, ts in enumerate(keys)])
    PI.append_cells(spark, cells, scratch + "/log")
    PS.merge_into_store(spark, scratch + "/store", cells)
    for table, rows in (("log", PI.read_cell_log(spark, scratch + "/log")), ("store", PS.read_store(spark, scratch + "/store"))):
        days = {name for name in os.listdir(f"{scratch}/{table}") if name.startswith("day=")}
        assert days == {f"day={day}" for day in (20_240, 20_241, 20_240_000, 20_241_000)}
        assert sorted((r.ts, r.day) for r in rows.collect()) == sorted((ts, ts // 86400) for ts in keys)
    store = PS.read_store(spark, scratch + "/store")
    for low, high in ((start + 600, start + 86400), (1000 * start + 1, 1000 * (start + 90_000)), (None, None)):
        want = [ts for ts in keys if (low is None or ts >= low) and (high is None or ts < high)]
        assert sorted(r.ts for r in range_scan(store, low, high).collect()) == sorted(want)
    late = 1000 * (start + 86400) - 1
    assert sorted(r.ts for r in preview_rows(store, None, late, 3).collect()) == [late + 1 + 600_000 * k for k in range(3)]


def test_folders_keep_the_order_of_days():
    days = [0, 9, 99_999, 100_000, 100_009, 100_010, 20_240_999, 20_241_000, (2**63 - 1) // 86400]
    assert [folder_of(day) for day in days[:8]] == [0, 9, 99_999, 100_000, 100_000, 100_010, 20_240_000, 20_241_000]
    assert all(folder_of(a) <= folder_of(b) <= b for a, b in zip(days, days[1:]))


def test_message_stored_in_part_is_completed(spark, scratch):
    path, log = scratch + "/log", FX.cell_log(spark)
    PI.append_cells(spark, log.where("seq <> 2 or pos = 2"), path)
    PI.append_cells(spark, log, path)
    assert PI.read_cell_log(spark, path).count() == log.count() == 12


def test_replayed_archive_batch_writes_no_line_again(spark, scratch):
    messages = PI.prepare_messages(FX.messages(spark, FX.MESSAGES_F1), FX.PATTERNS, FX.FAMILIES)
    PI.write_archive(spark, messages, scratch, "b1")
    os.remove(f"{scratch}/lines/batch=b1/_SUCCESS")
    PI.write_archive(spark, messages, scratch, "b1")
    assert PI.read_archive(spark, scratch).count() == 11
    os.rename(f"{scratch}/lines/batch=b1", f"{scratch}/lost")     # stopped after the ledger was written
    PI.write_archive(spark, messages, scratch, "b1")
    PI.write_archive(spark, messages, scratch, "b2")
    assert PI.read_archive(spark, scratch).count() == 11


def test_batches_open_only_their_range_of_the_ledger(spark, scratch):
    far = [[(k * PI.LEDGER_SPAN + n, "m", "1") for n in range(3)] for k in range(4)]
    for number, rows in enumerate(far + [far[3]]):
        batch = spark.createDataFrame(rows, "seq long, payload string, reason string")
        fresh = PI.not_seen_before(spark, batch, scratch + "/ledger", f"b{number}")
        read = {path for path in fresh.inputFiles() if "/ledger/" in path}
        assert fresh.count() == (3 if number < 4 else 0)
        assert len(read) == (0 if number < 4 else 1)
        PI.record_seen(fresh, scratch + "/ledger", f"b{number}")
        PI.append_rejects(spark, batch, scratch + "/rejects")
    assert {name for name in os.listdir(scratch + "/ledger") if "=" in name} == {f"bucket={k}" for k in range(4)}
    assert PI.read_rejects(spark, scratch + "/rejects").count() == 12


def test_interrupted_write_leaves_no_folder(spark, scratch):
    rows = spark.range(3)

    def interrupted(folder):
        rows.write.parquet(folder)
        raise InterruptedError

    target = scratch + "/table"
    with pytest.raises(InterruptedError):
        write_whole(spark, target, interrupted)
    assert not os.path.exists(target)
    for _ in range(2):
        write_whole(spark, target, rows.write.parquet)
    assert spark.read.parquet(target).count() == 3


def test_lost_marker_repeats_no_cell_or_reject(spark, scratch):
    messages = PI.prepare_messages(FX.messages(spark, FX.MESSAGES_F1), FX.PATTERNS, FX.FAMILIES)
    cells, rejects = PI.I.parse_messages(messages), PI.I.reject_messages(messages)
    counts = []
    for _ in range(2):
        PI.append_cells(spark, cells, scratch + "/cells")
        PI.append_rejects(spark, rejects, scratch + "/rejects")
        counts.append((PI.read_cell_log(spark, scratch + "/cells").count(),
                       PI.read_rejects(spark, scratch + "/rejects").count()))
        for table in ("cells", "rejects"):
            os.remove(f"{scratch}/{table}/_SUCCESS")
    assert counts[0] == counts[1]


def test_rejects_of_a_range_share_a_file(spark, scratch):
    """Rejects lie in all tasks, so files would grow with tasks times ranges of seq."""
    rows = spark.range(0, 4 * PI.LEDGER_SPAN, PI.LEDGER_SPAN // 8, numPartitions=8).select(
        F.col("id").alias("seq"), F.lit("x").alias("payload"), F.lit("too_few_fields").alias("reason"))
    PI.append_rejects(spark, rows.repartition(8), scratch + "/rejects")
    stored = PI.read_rejects(spark, scratch + "/rejects")
    assert stored.count() == 32
    assert len(stored.inputFiles()) <= 8
