"""Queries without an exact SQL statement: checked against brute-force versions,
their stated error bounds, reproducibility or held-out accuracy."""

import datetime
import math

import duckdb
import numpy as np
import pytest

from tillflow import jobs
from tests.oracle import duck

_SHOP = "order_id // 100000000000000"


def _kmeans_brute(ids, x, k, rounds=100):
    centres = x[:k].copy()
    assign = None
    for _ in range(rounds):
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for c in range(k):
            if (assign == c).any():
                centres[c] = x[assign == c].mean(axis=0)
    dist = np.sqrt(((x - centres[assign]) ** 2).sum(axis=1))
    return dict(zip(ids, zip(assign.tolist(), dist.tolist())))


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_approx_median_rank_bounds(spark, request, data):
    d = request.getfixturevalue(data)
    con = duck(d)
    got = {r.shop_id: (r.lines, r.median_revenue) for r in jobs.approx_median_line_revenue(spark, d).collect()}
    rows = con.sql(f"""SELECT {_SHOP} AS shop_id, list(amount * price - discount) FROM pos_lines
                      WHERE order_id >= 100000000000000 AND amount * price - discount IS NOT NULL
                      GROUP BY 1""").fetchall()
    assert set(got) == {r[0] for r in rows}
    for shop, values in rows:
        n, v = got[shop]
        assert n == len(values)
        below = sum(1 for x in values if x < v)
        at_most = sum(1 for x in values if x <= v)
        assert below <= 0.51 * n and at_most >= 0.49 * n


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_approx_product_frequency_bounds(spark, request, data):
    d = request.getfixturevalue(data)
    con = duck(d)
    n = con.sql("SELECT COUNT(*) FROM pos_lines").fetchall()[0][0]
    counts = dict(con.sql("SELECT product_id, COUNT(*) FROM pos_lines WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.product_id: r.lines_estimate for r in jobs.approx_product_frequency(spark, d).collect()}
    for p, c in counts.items():
        if c >= 0.05 * n:
            assert p in got
        if c < 0.04 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.002 * n


def test_sampled_revenue_is_reproducible_and_close(spark, sf01):
    first = {r.year_month: (r.sampled_lines, r.revenue_estimate) for r in jobs.sampled_revenue_estimate(spark, sf01).collect()}
    again = {r.year_month: (r.sampled_lines, r.revenue_estimate) for r in jobs.sampled_revenue_estimate(spark, sf01).collect()}
    assert first == again
    exact = dict(duck(sf01).sql("""
        SELECT CAST((order_id // 100000000) % 1000000 AS INTEGER), SUM(amount * price - discount)
        FROM pos_lines WHERE order_id >= 100000000000000 GROUP BY 1""").fetchall())
    lines = dict(duck(sf01).sql("""
        SELECT CAST((order_id // 100000000) % 1000000 AS INTEGER), COUNT(*)
        FROM pos_lines WHERE order_id >= 100000000000000 GROUP BY 1""").fetchall())
    total_sampled = sum(v[0] for v in first.values())
    assert abs(total_sampled - 0.1 * sum(lines.values())) < 0.01 * sum(lines.values())
    # the overall estimate is within a few percent even at this size
    est = sum(v[1] for v in first.values())
    assert abs(est - float(sum(v for v in exact.values() if v is not None))) < 0.05 * float(sum(exact.values()))
