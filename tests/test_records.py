"""Parsing rules of log, account and device records on hand-built rows."""

import datetime as dt

from quill.operators import accounts, devices, weblog

LOG_SCHEMA = "log_file string, line_no bigint, line string"


def logs(spark, lines):
    return spark.createDataFrame([("f.log", i + 1, x) for i, x in enumerate(lines)], LOG_SCHEMA)


def test_weblog_parse_keeps_valid_and_quarantines_the_rest(spark):
    lines = [
        '10.0.0.1 - 0042 [01/Mar/2026:00:00:01 +0000] "GET /a.jpg HTTP/1.0" 200 1',
        "::1 - 42 x",
        "host.example - - [01/Mar/2026:00:00:01 +0000]",
        "10.0.0.2, 10.0.0.3 - 7 x",
        "",
        "a  b 5",
        "1.2.3.4 - 99999999999999999999 x",
    ]
    parsed = weblog.parse_weblog(logs(spark, lines))
    valid = sorted((r.line_no, r.ip, r.user_id) for r in parsed.valid.collect())
    assert valid == [(1, "10.0.0.1", 42), (2, "::1", 42)]
    rejected = sorted(r.line_no for r in parsed.rejects.collect())
    assert rejected == [3, 4, 5, 6, 7]
    assert parsed.rejects.columns == ["log_file", "line_no", "line"]


def test_per_user_counts_lists_and_frequency(spark):
    lines = ["b - 1 x", "a - 01 x", "a - 1 x", "c - 2 x", "c - 2 x"]
    valid = weblog.parse_weblog(logs(spark, lines)).valid
    hits = {r.user_id: r.hits for r in weblog.requests_per_user(valid).collect()}
    assert hits == {1: 3, 2: 2}
    ips = {r.user_id: r.ips for r in weblog.ips_per_user(valid).collect()}
    assert ips == {1: ["a", "a", "b"], 2: ["c", "c"]}
    freq = {r.hits: r.users for r in weblog.visit_frequency(weblog.requests_per_user(valid)).collect()}
    assert freq == {3: 1, 2: 1}


def test_line_functions(spark):
    lines = ["  a  b  ", "", "x\tY JPG", "héllo 😀 jPg", "1.2.3.4.5 999.999.999.999 no"]
    df = logs(spark, lines)
    words = [r.words for r in weblog.log_line_words(df).orderBy("line_no").collect()]
    assert words == [["", "", "a", "", "b"], [""], ["x\tY", "JPG"], ["héllo", "😀", "jPg"], ["1.2.3.4.5", "999.999.999.999", "no"]]
    lengths = [r.length for r in weblog.log_line_lengths(df).orderBy("line_no").collect()]
    assert lengths == [8, 0, 7, 11, 28]
    assert [r.line_no for r in weblog.jpg_requests(df).collect()] == [3, 4]
    counts = weblog.log_line_counts(df).first()
    assert (counts.total_lines, counts.jpg_lines) == (5, 2)
    ips = [r.ip for r in weblog.weblog_ip_list(df).orderBy("line_no").collect()]
    assert ips == ["No IP address found!"] * 4 + ["1.2.3.4"]


def test_first_rows_are_ranked_in_file_then_line_order(spark):
    rows = [("b.log", 1, "x"), ("a.log", 2, "y"), ("a.log", 1, "z"), ("a.log", 1, "z")]
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    got = [(r.rank, r.log_file, r.line_no) for r in weblog.log_first_lines(df, 3).collect()]
    assert got == [(1, "a.log", 1), (2, "a.log", 1), (3, "a.log", 2)]
    assert weblog.log_first_lines(df, 10).count() == 4


def test_request_day_parses_english_months(spark):
    lines = ["a - 1 [05/Mar/2026:10:00:00 +0000] x", "a - 2 [05/Mar/2026:11:00:00 +0000] x", "a - 3 [bad:1] x"]
    got = {r.day: r.users for r in weblog.approx_daily_users(logs(spark, lines)).collect()}
    assert got == {dt.date(2026, 3, 5): 2.0}


def files(spark, contents):
    return spark.createDataFrame([(f"p{i}.csv", c) for i, c in enumerate(contents)], "path string, content string")


def test_account_lines_rules(spark):
    content = (
        "acct_num,created,closed,first,last,addr,city,st,zip,phone,created,modified\r\n"
        "007,a,,Ann , Lee,s,c,st, 02134,p,c,2024-01-01 00:00:00\r\n"
        "\r\n"
        "8,a,,Bo,\"Lee, Jr.\",s,c,st,99999,p,c,2024-01-01 00:00:00\n"
        "9,a,,short\n"
        "x9,a,,Cy,Do,s,c,st,1,p,c,m"
    )
    parsed = accounts.parse_accounts(files(spark, [content]))
    valid = sorted((r.line_no, r.account_id, r.first_name, r.last_name, r.postal_code) for r in parsed.valid.collect())
    assert valid == [(2, 7, "Ann ", " Lee", " 02134"), (4, 8, "Bo", '"Lee', "st")]
    assert sorted(r.line_no for r in parsed.rejects.collect()) == [1, 5, 6]


def test_account_joins_and_postal_reports(spark):
    content = "1,a,,Ann,Lee,s,c,st,200\n1,a,,Ann,Lee,s,c,st,200\n2,a,,Bo,Ng,s,c,st,100\n3,a,,Cy,Ab,s,c,st, 100\n"
    accts = accounts.parse_accounts(files(spark, [content])).valid
    valid = weblog.parse_weblog(logs(spark, ["x - 1 q", "y - 1 q", "z - 5 q"])).valid
    hits = weblog.requests_per_user(valid)
    got = sorted((r.account_id, r.hits) for r in accounts.account_hits(hits, accts).collect())
    assert got == [(1, 2), (1, 2)]
    assert [(r.user_id, r.ips) for r in accounts.account_ips(valid, accts).collect()] == [(1, ["x", "y"])]
    directory = [(r.rank, r.postal_code, [tuple(n) for n in r.names]) for r in accounts.postal_directory(accts, 2).collect()]
    assert directory == [(1, " 100", [("Ab", "Cy")]), (2, "100", [("Ng", "Bo")])]
    names = {r.postal_code: [tuple(n) for n in r.names] for r in accounts.names_by_postal_code(accts).collect()}
    assert names["200"] == [("Lee", "Ann"), ("Lee", "Ann")]


def test_current_accounts_take_latest_and_merge_idempotently(spark):
    old = "5,a,,Old,Name,s,c,st,111,p,c,2024-01-01 00:00:00\n6,a,,Six,Name,s,c,st,600,p,c,\n"
    new = "5,a,,New,Name,s,c,st,222,p,c,2025-01-01 00:00:00\n6,a,,Six,Later,s,c,st,601,p,c,bad\n"
    accts = accounts.parse_accounts(files(spark, [old, new])).valid
    latest = {r.account_id: (r.first_name, r.last_name, r.postal_code) for r in accounts.latest_accounts(accts).collect()}
    assert latest == {5: ("New", "Name", "222"), 6: ("Six", "Later", "601")}
    once = accounts.merge_current(None, accounts.latest_accounts(accts))
    twice = accounts.merge_current(once, accounts.latest_accounts(accts))
    assert sorted(once.collect()) == sorted(twice.collect())
    stale = accounts.latest_accounts(accounts.parse_accounts(files(spark, [old])).valid)
    merged = {r.account_id: r.first_name for r in accounts.merge_current(once, stale).collect()}
    assert merged[5] == "New"


def test_device_cleaning_and_reasons(spark):
    lines = [
        "2026-03-01:12:00:00,Maker Model (x),dev-1,x,x,x,x,x,x,x,x,x,1.5,-2.25",
        "2026-03-01:00:30:00|Mäker Z|dev-2|x|x|x|x|x|x|x|x|x|10|20||",
        "short line",
        "2026-03-01:13:00:00/M/d/x/x/x/x/x/x/x/x/x/1",
        "2026-02-30:13:00:00/M/d/x/x/x/x/x/x/x/x/x/1/2",
        "2026-03-01:24:00:00/M/d/x/x/x/x/x/x/x/x/x/1/2",
        "2026-03-01:10:00:00/M/d/x/x/x/x/x/x/x/x/x/N/A/2",
        "2026-03-01:10:00:00;M;d;x;x;x;x;x;x;x;x;x;N/A;2",
    ]
    df = spark.createDataFrame([("d", i + 1, x) for i, x in enumerate(lines)], "device_file string, line_no bigint, line string")
    cleaned = devices.clean_device_lines(df)
    valid = sorted((r.line_no, r.ts, r.manufacturer, r.device_id, r.latitude, r.longitude) for r in cleaned.valid.collect())
    assert valid == [
        (1, dt.datetime(2026, 3, 1, 12, 0), "Maker", "dev-1", 1.5, -2.25),
        (2, dt.datetime(2026, 3, 1, 0, 30), "Mäker", "dev-2", 10.0, 20.0),
    ]
    reasons = {r.line_no: r.reason for r in cleaned.rejects.collect()}
    assert reasons == {3: "short_line", 4: "field_count", 5: "bad_time", 6: "bad_time", 7: "field_count", 8: "bad_number"}
    text = sorted(r.line for r in devices.device_text(cleaned.valid).collect())
    assert text[0] == "2026-03-01 00:30:00,Mäker,dev-2,10.0,20.0"
