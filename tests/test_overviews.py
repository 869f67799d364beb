"""Visits and account overviews against hand-made logs."""

import datetime as dt

from quill.operators import weblog
from quill.plans import accounts
from quill.plans.weblog import web_sessions
from quill.sources.tables import read_table


def test_visits_end_after_a_pause(spark):
    # Made-up log lines, out of order.
    times = ["10:00:00", "10:30:00", "11:00:01", "09:00:00", "10:00:00"]
    lines = [(f"1.1.1.{i} - 07 [01/Mar/2026:{t} +0000] \"GET /\"",) for i, t in enumerate(times)]
    lines += [("1.1.1.1 - 7 [30/Feb/2026:10:00:00 +0000]",), ("1.1.1.1 - x [01/Mar/2026:10:00:00 +0000]",), ("",)]
    requests = weblog.timed_requests(spark.createDataFrame(lines, "line string"))
    got = sorted((r.started_at.time(), r.ended_at.time(), r.requests) for r in weblog.web_sessions(requests).collect())
    at = lambda *t: dt.time(*t)
    assert got == [(at(9), at(9), 1), (at(10), at(10, 30), 3), (at(11, 0, 1), at(11, 0, 1), 1)]


def test_jobs_account_for_every_row(spark, tables_small, tables_odd):
    for tables in (tables_small, tables_odd):
        timed = weblog.timed_requests(read_table(spark, tables, "weblog_lines")).where("ts is not null")
        assert web_sessions(spark, tables).groupBy().sum("requests").first()[0] == timed.count()
        overview = accounts.account_overview(spark, tables).cache()
        known = accounts.account_parse(spark, tables).select("account_id").distinct()
        assert overview.count() == known.count()
        hits = {r.account_id: r.hits for r in accounts.account_hits(spark, tables).collect()}
        assert {r.account_id: r.requests for r in overview.where("requests > 0").collect()} == hits
