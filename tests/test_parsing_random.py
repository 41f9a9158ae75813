"""Spark's parsing of random revision lines against a plain-Python statement of the same rules."""

from __future__ import annotations

import datetime as dt
import random
import re

from editpulse.operators import edits

BIGINT_MAX = 2**63 - 1
DIGITS = re.compile(r"[0-9]+")
EDIT_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z")


def as_long(tok: str | None):
    if tok is None or not DIGITS.fullmatch(tok):
        return None
    v = int(tok)
    return v if v <= BIGINT_MAX else None


def as_time(tok: str | None):
    if tok is None or not EDIT_TIME.fullmatch(tok):
        return None
    try:
        return dt.datetime.strptime(tok, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def expected(line: str):
    """(reason, typed fields) under the validation rules, reason None for a valid edit."""
    t = line.split(" ")
    if len(t) != 7:
        return "tokens", None
    if t[0] != "REVISION":
        return "tag", None
    if as_long(t[1]) is None:
        return "article_id", None
    if as_long(t[2]) is None:
        return "rev_id", None
    if as_time(t[4]) is None:
        return "edit_ts", None
    return None, (t[0], as_long(t[1]), as_long(t[2]), t[3], as_time(t[4]), t[5], as_long(t[6]))


def random_line(rnd: random.Random) -> str:
    """A made-up revision line, often broken in one of the ways real dumps break."""
    ids = ["7", "007", "+7", "-7", "7a", "", "٣", "9223372036854775807", "9223372036854775808", "12\r"]
    times = [
        "2024-01-31T03:57:09Z", "2024-02-29T23:59:59Z", "2023-02-29T00:00:00Z", "2024-01-31T24:00:00Z",
        "2024-1-31T03:57:09Z", "2024-01-31 03:57:09", "2024-01-31T03:57:09Z\r", "2024-13-01T00:00:00Z",
        "2024-01-31T03:57:60Z", "2024-01-31T03:57:09+01:00",
    ]
    titles = ["Page", "Café", "Two Words", "", "森川", "A" * 50]
    users = ["Ann", "ip:192.0.2.1", "Zo\u00eb", "Zoe\u0308", "ipomoea", "IP_x", ""]
    tags = ["REVISION", "REVISION", "REVISION", "revision", "REVISIONS", " REVISION"]
    if rnd.random() < 0.5:
        good_ids, good_times = ["7", "007", "9223372036854775807"], times[:2]
        parts = [
            "REVISION", rnd.choice(good_ids), rnd.choice(good_ids), rnd.choice(["Page", "Café", "森川"]),
            rnd.choice(good_times), rnd.choice(users), rnd.choice(ids),
        ]
        return " ".join(parts)
    parts = [
        rnd.choice(tags), rnd.choice(ids), rnd.choice(ids), rnd.choice(titles),
        rnd.choice(times), rnd.choice(users), rnd.choice(ids),
    ]
    line = " ".join(parts)
    if rnd.random() < 0.1:
        line = line.replace(" ", "  ", 1)
    if rnd.random() < 0.1:
        line += "\r"
    return line


def test_random_lines_parse_like_the_rules(spark):
    rnd = random.Random(2024)
    lines = [random_line(rnd) for _ in range(3000)]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file_name string, line_no bigint, value string")
    got = {r.line_no: r for r in edits.classify_lines(df).collect()}
    n_valid = 0
    for i, line in enumerate(lines):
        reason, fields = expected(line)
        if not line.startswith("REVISION"):
            assert i not in got
            continue
        row = got[i]
        assert row.reason == reason, (line, row.reason, reason)
        if fields is not None:
            n_valid += 1
            assert (row.revision, row.article_id, row.rev_id, row.article_title, row.edit_ts, row.username, row.user_id) == fields, line
    assert n_valid > 100


STAMP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def expected_message(value: bytes | None):
    """Reject reason of a broker message under the rules, None for a valid one."""
    if value is None:
        return "null"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "utf8"
    t = text.replace("\n", "").split(" ")
    if len(t) != 9:
        return "tokens"
    reason, _ = expected(" ".join(t[:7]))
    if reason is not None:
        return reason
    stamp = f"{t[7]} {t[8]}"
    if not STAMP.fullmatch(stamp):
        return "ingest_ts"
    try:
        dt.datetime.strptime(stamp, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return "ingest_ts"
    return None


def test_random_messages_parse_like_the_rules(spark):
    rnd = random.Random(7)
    stamps = ["2024-03-04 08:00:01", "2024-02-30 08:00:01", "2024-03-04 8:00:01", "2024-03-04T08:00:01", "x y"]
    values = []
    for _ in range(2000):
        roll = rnd.random()
        if roll < 0.03:
            values.append(None)
        elif roll < 0.06:
            values.append(b"\xff\xfe" + random_line(rnd).encode())
        else:
            sep = rnd.choice(["\n ", " ", "\n\n ", "  "])
            values.append((random_line(rnd) + sep + rnd.choice(stamps)).encode())
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset bigint, value binary")
    got = {r.offset: r.reason for r in edits.classify_messages(df).collect()}
    assert all(got[i] == expected_message(v) for i, v in enumerate(values)), [
        (values[i], got[i], expected_message(values[i])) for i in range(len(values)) if got[i] != expected_message(values[i])
    ][:3]
    assert sum(r is None for r in got.values()) > 100
