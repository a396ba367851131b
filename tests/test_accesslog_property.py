"""The Spark parser against a plain-Python reading of the log-line rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sluice.operators import logs

_TOKEN = r"[^ \t\n\x0b\f\r]+"
_LINE = re.compile(
    rf"({_TOKEN}) ({_TOKEN}) ({_TOKEN}) \[(\d\d)/([A-Za-z]{{3}})/(\d{{4}}):(\d\d):(\d\d):(\d\d) "
    r'([+-])(\d\d)(\d\d)\] "([^"\r\n]+)" (\d{3}) (-?\d+) ([+-]?(?:\d+(?:\.\d*)?|\.\d+)) '
    r'"([^"\r\n]*)" "([^"\r\n]*)"', re.ASCII)
_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def model(value):
    """(ip, ts, request, status, bytes, ms, referrer, agent) or None when invalid."""
    if value is None:
        return None
    m = _LINE.fullmatch(value)
    if not m:
        return None
    ip, _, _, d, mon, y, hh, mm, ss, sign, zh, zm, req, status, nbytes, secs, ref, agent = m.groups()
    if mon not in _MONTHS or not -2 ** 31 <= int(nbytes) < 2 ** 31:
        return None
    try:
        local = dt.datetime(int(y), _MONTHS.index(mon) + 1, int(d), int(hh), int(mm), int(ss))
    except ValueError:
        return None
    if int(zh) > 18 or int(zm) > 59:
        return None
    offset = dt.timedelta(hours=int(zh), minutes=int(zm)) * (1 if sign == "+" else -1)
    return (ip, local - offset, req, int(status), int(nbytes), float(secs) * 1000.0,
            None if ref == "-" else ref, agent)


# Made-up field values, including awkward ones.
ips = st.sampled_from(["10.0.0.1", "2001:db8::7", "\x01203.0.113.77", "a b", ""])
days = st.sampled_from(["01", "29", "31", "5", "00"])
months = st.sampled_from(["Jan", "Feb", "Dec", "Foo", "jul"])
years = st.sampled_from(["2026", "2024", "1999"])
times = st.sampled_from(["00:00:00", "23:59:59", "24:00:00", "12:61:00"])
zones = st.sampled_from(["+0800", "-0000", "+0000", "0800", "+08:00"])
requests = st.sampled_from(["GET / HTTP/1.1", "", "POST /a?b=\\x22c HTTP/1.1", 'GET "x"'])
statuses = st.sampled_from(["200", "404", "20", "2000"])
sizes = st.sampled_from(["0", "87", "-", "2147483647", "2147483648", "-5"])
secs = st.sampled_from(["0.010", "1", ".5", "1.", "-", "abc"])
quoted = st.sampled_from(["-", "", "http://example.test/", "agent/1 (x)"])
tails = st.sampled_from(["", "", "", " x", "\r", "\n"])


@st.composite
def lines(draw):
    return (f"{draw(ips)} - - [{draw(days)}/{draw(months)}/{draw(years)}:{draw(times)} "
            f"{draw(zones)}] \"{draw(requests)}\" {draw(statuses)} {draw(sizes)} {draw(secs)} "
            f"\"{draw(quoted)}\" \"{draw(quoted)}\"{draw(tails)}")


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines(), min_size=20, max_size=60))
def test_parser_matches_python_model(spark, values):
    rows = [("web01-access", 0, i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, channel_partition int, msg_offset long, "
                                     "value string")
    got = {r["msg_offset"]: tuple(r)[3:] for r in logs.access_log_rows(df).collect()}
    for i, v in enumerate(values):
        assert got.get(i) == model(v), v
