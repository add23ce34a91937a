"""Streaming jobs: the final tables equal the batch answers, across batches and restarts.

The feed is split into several files that arrive in two runs; the second run
starts again from the first run's checkpoint, like a job that was stopped.
"""

import os
import random

import pyarrow.parquet as pq
import pytest

from darkstore.functions.rows import current_orders
from darkstore.operators import sales
from darkstore.sources.tables import read_table, table_path
from darkstore.streaming import feeds
from darkstore.streaming.deltas import DeltaTable
from tests.conftest import data_root
from tests.oracle import compare


def _split(src: str, dest: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` files into ``dest``; return their paths in arrival order."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip("table folder missing")
    return path


def _two_runs(tmp_path, folder, name, run):
    """Feed the first half of the files, stop, feed the rest, restart; return the last result."""
    staging = tmp_path / "all"
    staging.mkdir()
    files = _split(table_path(folder, name), str(staging), 4)
    feed = tmp_path / "feed"
    feed.mkdir()
    out = str(tmp_path / "out")
    for path in files[:2]:
        os.link(path, feed / os.path.basename(path))
    run(str(feed), out)
    for path in files[2:]:
        os.link(path, feed / os.path.basename(path))
    return run(str(feed), out)


def test_orders_upsert_equals_current_state(spark, tmp_path, folder):
    got = _two_runs(tmp_path, folder, "shop_orders",
                    lambda feed, out: feeds.orders_stream_upsert(spark, feed, out, files_per_batch=1))
    assert compare(got, folder, feeds.ORDERS_STREAM_UPSERT_SQL) == []
    expected = current_orders(read_table(spark, folder, "shop_orders"))
    assert got.count() == expected.count()


def test_orders_upsert_rerun_changes_nothing(spark, tmp_path, folder):
    out = str(tmp_path / "out")
    first = feeds.orders_stream_upsert(spark, table_path(folder, "shop_orders"), out)
    rows = sorted(map(tuple, first.collect()), key=str)
    again = feeds.orders_stream_upsert(spark, table_path(folder, "shop_orders"), out)
    assert sorted(map(tuple, again.collect()), key=str) == rows


def test_monthly_sales_stream_equals_batch(spark, tmp_path, folder):
    got = _two_runs(tmp_path, folder, "shop_orders",
                    lambda feed, out: feeds.streaming_monthly_sales(spark, feed, out, files_per_batch=1))
    assert compare(got, folder, sales.MONTHLY_SALES_SQL) == []


def test_order_kpis_apply_corrections(spark, tmp_path, folder):
    got = _two_runs(tmp_path, folder, "shop_orders",
                    lambda feed, out: feeds.live_order_kpis(spark, feed, out, files_per_batch=1))
    assert compare(got, folder, feeds.LIVE_ORDER_KPIS_SQL) == []


def test_delivery_monitor_counts_resends_once(spark, tmp_path, folder):
    got = _two_runs(tmp_path, folder, "deliveries",
                    lambda feed, out: feeds.live_delivery_monitor(spark, feed, out, files_per_batch=1))
    assert compare(got, folder, feeds.LIVE_DELIVERY_MONITOR_SQL) == []


def test_negative_review_rate(spark, tmp_path, folder):
    customers = read_table(spark, folder, "customers")
    got = _two_runs(tmp_path, folder, "feedback",
                    lambda feed, out: feeds.live_negative_review_rate(spark, feed, customers, out,
                                                                      files_per_batch=1))
    assert compare(got, folder, feeds.LIVE_NEGATIVE_REVIEW_RATE_SQL) == []


def test_a_feed_without_rows_gives_empty_tables(spark, tmp_path, folder):
    feed = tmp_path / "feed"
    feed.mkdir()
    pq.write_table(pq.read_table(table_path(folder, "shop_orders")).slice(0, 0), feed / "part-0.parquet")
    assert feeds.orders_stream_upsert(spark, str(feed), str(tmp_path / "a")).collect() == []
    assert feeds.live_order_kpis(spark, str(feed), str(tmp_path / "b")).collect() == []


def _arrive(files, feed, batches):
    """Link files into a feed, dated so that they are read in this order; return the names per run."""
    for number, path in enumerate(files):
        os.utime(path, (1_700_000_000 + number,) * 2)
    step = -(-len(files) // batches)
    return [[(path, feed / f"{number:03}-{os.path.basename(path)}") for number, path in list(enumerate(files))[i:i + step]]
            for i in range(0, len(files), step)]


@pytest.mark.parametrize("seed, parts, runs, per_batch", [(0, 4, 1, None), (1, 4, 2, 1), (2, 7, 3, 2)])
def test_order_tracking_whatever_comes_first(spark, tmp_path, folder, seed, parts, runs, per_batch):
    arrivals = []
    for name in ("shop_orders", "deliveries"):
        (tmp_path / f"{name}-all").mkdir()
        (tmp_path / name).mkdir()
        files = _split(table_path(folder, name), str(tmp_path / f"{name}-all"), parts)
        random.Random(seed).shuffle(files)
        arrivals.append(_arrive(files, tmp_path / name, runs))
    if seed == 1:  # all deliveries before any order
        arrivals = [[[], [x for run in arrivals[0] for x in run]], [[x for run in arrivals[1] for x in run], []]]
    for of_orders, of_deliveries in zip(*arrivals, strict=True):
        for path, link in of_orders + of_deliveries:
            os.link(path, link)
        got = feeds.live_order_tracking(spark, str(tmp_path / "shop_orders"), str(tmp_path / "deliveries"), str(tmp_path / "out"), per_batch)
    assert compare(got, folder, feeds.LIVE_ORDER_TRACKING_SQL) == []


def _files(path):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(path) for f in names}


def test_a_later_batch_leaves_stored_rows_untouched(spark, tmp_path, folder):
    """The feed's last few rows come in a run of their own."""
    table = pq.read_table(table_path(folder, "shop_orders"))
    feed = tmp_path / "feed"
    feed.mkdir()
    pq.write_table(table.slice(0, table.num_rows - 5), feed / "a.parquet")
    for run, stored in ((feeds.orders_stream_upsert, "orders_current"), (feeds.live_order_kpis, "order_versions")):
        run(spark, str(feed), str(tmp_path / stored))
    before = {s: _files(tmp_path / s / s) for s in ("orders_current", "order_versions")}
    pq.write_table(table.slice(table.num_rows - 5), feed / "b.parquet")
    got = feeds.orders_stream_upsert(spark, str(feed), str(tmp_path / "orders_current"))
    assert compare(got, folder, feeds.ORDERS_STREAM_UPSERT_SQL) == []
    got = feeds.live_order_kpis(spark, str(feed), str(tmp_path / "order_versions"))
    assert compare(got, folder, feeds.LIVE_ORDER_KPIS_SQL) == []
    for stored, files in before.items():
        after = _files(tmp_path / stored / stored)
        assert files.items() <= after.items() and len(after) > len(files)


def test_parts_are_merged_and_batches_count_once(spark, tmp_path):
    def table():
        return DeltaTable(spark, str(tmp_path / "sums"), feeds._summed("k"), fan=3)

    for batch in range(11):
        rows = spark.createDataFrame([(batch % 2, 1), (7, batch)], "k bigint, n bigint")
        table().append(rows, batch)
        table().append(rows, batch)  # repeated after a stop
    assert {tuple(r) for r in table().read().collect()} == {(0, 6), (1, 5), (7, 55)}
    assert [part[:3] for part in table().parts()] == [(2, 0, 8), (0, 9, 9), (0, 10, 10)]
    # A part without its mark of completion doesn't count.
    os.remove(tmp_path / "sums" / table().parts()[-1][3] / "_SUCCESS")
    assert not table().has(10) and {tuple(r) for r in table().read().collect()} == {(0, 5), (1, 5), (7, 45)}
