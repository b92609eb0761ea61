"""Access-log and course-log parsing, quarantine and sessions on small rows built here."""

import datetime

from logloom.plans.courselog import classify_course_lines
from logloom.plans.weblog import classify_access_lines, sessionize

LINE = '1.2.3.4 - - [02/Mar/2026:00:09:27 +0800] "GET /archives/297 HTTP/1.1" 304 2120 "https://ref/x" "agent"'


def messages(spark, values):
    rows = [("t", 0, i, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, msg_key string, value string")


def test_access_lines_and_reasons(spark):
    values = [
        LINE,
        '1.2.3.4 - - [02/Mar/2026:00:09:27 +0000] "GET /a HTTP/1.1" 200 -',   # no referer, bytes '-'
        '1.2.3.4 - - [02/Mar/2026:00:09:27 +0800] "GET',                        # short
        ' 1.2.3.4 - - [02/Mar/2026:00:09:27 +0800] "GET /a HTTP/1.1" 200 5 "r"',  # empty token 0
        '1.2.3.4 - - [32/Mar/2026:00:09:27 +0800] "GET /a HTTP/1.1" 200 5 "r"',   # impossible day
        None, "",
    ]
    rows = {r["offset"]: r for r in classify_access_lines(messages(spark, values)).collect()}
    good = rows[0]
    assert (good["url"], good["traffic"], good["referer"], good["ip"], good["time"], good["day"]) == (
        "/archives/297", "2120", "https://ref/x", "1.2.3.4", "2026-03-02 00:09:27", "20260302")
    assert rows[0]["reason"] is None
    assert (rows[1]["reason"], rows[1]["referer"], rows[1]["traffic"], rows[1]["time"]) == (
        None, "", "-", "2026-03-02 08:09:27")
    assert [rows[i]["reason"] for i in range(2, 7)] == ["short", "no_ip", "bad_time", "short", "short"]


def test_sessions_against_brute_force(spark):
    base = datetime.datetime(2026, 3, 2, 0, 0, 0)
    gaps = [0, 60, 1800, 1801, 5, 7200, 0, 30, 1799]  # exactly 30 minutes stays in the session
    visits, t = [], base
    for i, g in enumerate(gaps):
        t = t + datetime.timedelta(seconds=g)
        visits.append(("hot", f"/p{i % 3}", t.strftime("%Y-%m-%d %H:%M:%S")))
    visits += [("solo", "/x", "2026-03-03 10:00:00"), ("solo", "/x", "2026-03-03 10:00:00")]
    df = spark.createDataFrame(visits, "ip string, url string, time string")
    got = sorted(tuple(r) for r in sessionize(df).collect())

    expected = []
    for ip in ("hot", "solo"):
        times = sorted((v[2], v[1]) for v in visits if v[0] == ip)
        sessions, prev = [], None
        for ts, url in times:
            cur = datetime.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
            if prev is None or (cur - prev).total_seconds() > 1800:
                sessions.append([])
            sessions[-1].append((ts, url))
            prev = cur
        for s in sessions:
            expected.append((ip, s[0][0], s[-1][0], len(s), len({u for _, u in s})))
    assert got == sorted(expected)


COURSE = ('9.9.9.9 - - [02/Mar/2026:22:26:44 +0800] "POST /api HTTP/1.1" 200 {bytes} "www.learnhub.test" '
          '"{url}" "mid=1" "agent" "-" 10.0.0.1:80 200 0.004')


def test_course_lines(spark):
    lines = [COURSE.format(bytes=6608, url="http://www.learnhub.test/video/391"),
             COURSE.format(bytes=10, url="http://www.learnhub.test/code/12/"),
             COURSE.format(bytes=10, url="http://www.learnhub.test/code"),
             COURSE.format(bytes=10, url="http://other.test/video/3"),
             COURSE.format(bytes="-", url="http://www.learnhub.test/video/3"),
             COURSE.format(bytes=10, url="http://www.learnhub.test/video/3?x=1"),
             "short line", ""]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    rows = classify_course_lines(df).collect()
    by_line = {r["line"]: r for r in rows}
    first = by_line[lines[0]]
    assert first["formatted"] == "2026-03-02 22:26:44\thttp://www.learnhub.test/video/391\t6608\t9.9.9.9"
    assert (first["cmsType"], first["cmsId"], first["traffic"], first["day"], first["city"]) == (
        "video", 391, 6608, "20260302", "")
    assert (by_line[lines[1]]["cmsType"], by_line[lines[1]]["cmsId"]) == ("code", 12)
    assert (by_line[lines[2]]["cmsType"], by_line[lines[2]]["cmsId"], by_line[lines[2]]["reason"]) == ("", 0, None)
    assert (by_line[lines[3]]["cmsType"], by_line[lines[3]]["cmsId"]) == ("", 0)
    assert [by_line[l]["reason"] for l in lines[4:]] == ["bad_traffic", "bad_id", "short", "short"]
    assert by_line[lines[4]]["formatted"] is not None and by_line["short line"]["formatted"] is None
