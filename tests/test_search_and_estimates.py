"""Neighbour search against brute force, and estimates against exact answers."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quill.operators import weblog
from quill.plans.features import post_features
from quill.sources.tables import read_table


def brute_force(queries, corpus, k):
    out = {}
    for qid, q in queries:
        qn = np.asarray(q) / np.linalg.norm(q)
        scored = []
        for sid, c in corpus:
            if not any(c):
                continue
            cn = np.asarray(c) / np.linalg.norm(c)
            scored.append((round(float(((qn - cn) ** 2).sum()), 9), sid))
        out[qid] = [sid for _, sid in sorted(scored)[:k]]
    return out


def test_heavy_hitters_within_bounds(spark, tables_small, tables_odd):
    for tables in (tables_small, tables_odd):
        valid = weblog.parse_weblog(read_table(spark, tables, "weblog_lines")).valid
        n = valid.count()
        exact = {r.ip: r.c for r in valid.groupBy("ip").agg(F.count("*").alias("c")).collect()}
        got = {r.ip: r.est_hits for r in weblog.approx_top_ips(valid).collect()}
        for ip, c in exact.items():
            if c > n / 50:
                assert ip in got
        for ip, est in got.items():
            assert exact[ip] >= n / 200
            assert abs(est - exact[ip]) <= n / 1000
        users = {r.user_id: r.est_hits for r in weblog.approx_top_users(valid).collect()}
        exact_users = {r.user_id: r.c for r in valid.groupBy("user_id").agg(F.count("*").alias("c")).collect()}
        assert {u for u, c in exact_users.items() if c > n / 50} <= set(users)


def test_daily_users_and_quantiles_within_bounds(spark, tables_odd):
    lines = read_table(spark, tables_odd, "weblog_lines")
    est = {r.day: r.users for r in weblog.approx_daily_users(lines).collect()}
    valid = weblog._tokens(lines).where(F.col("_user_id").isNotNull())
    exact = {r.day: r.u for r in valid.select(weblog.request_day(F.col("line")).alias("day"), "_user_id")
             .where("day is not null").groupBy("day").agg(F.count_distinct("_user_id").alias("u")).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    assert close >= 0.95 * len(exact)
    assert all(abs(est[d] - exact[d]) <= 0.10 * exact[d] for d in exact)
    lengths = sorted(r.n for r in lines.select(F.length("line").alias("n")).collect())
    n = len(lengths)
    for r in weblog.approx_line_length_quantiles(lines).collect():
        assert r.length in lengths
        lo = sum(x < r.length for x in lengths)
        hi = sum(x <= r.length for x in lengths)
        assert lo <= (r.quantile + 0.01) * n and hi >= (r.quantile - 0.01) * n
