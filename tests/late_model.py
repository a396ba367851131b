"""Brute-force model of the late-row rule, for tests: a plain walk in table order."""

import datetime as dt

import duckdb

from sluice.plans.oracles import VALID_LOG_LINES


def valid_in_order(sf_dir: str, topic: str):
    """(key, ts, request_time) of valid records at their first copy, in table order."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW log_lines AS SELECT * FROM '{sf_dir}/log_lines.parquet'")
    valid = {(r[0], r[1], r[2]): (r[3], r[4]) for r in con.execute(
        VALID_LOG_LINES + "SELECT topic, channel_partition, msg_offset, epoch_us(ts), request_time "
                  "FROM valid").fetchall()}
    order = con.execute(f"SELECT topic, channel_partition, msg_offset FROM "
                        f"read_parquet('{sf_dir}/log_lines.parquet', file_row_number=true) "
                        f"ORDER BY file_row_number").fetchall()
    seen, out = set(), []
    for key in order:
        if key in seen:
            continue
        seen.add(key)
        if key[0] == topic and key in valid:
            out.append((key, *valid[key]))
    return out


def late_and_closed(rows, size_us=30_000_000, delay_us=5_000_000):
    """Late records and the statistics of every closed window, by the per-record rule."""
    top, late, windows = None, [], {}
    for key, ts, ms in rows:
        start = ts - ts % size_us
        if top is not None and start + size_us + delay_us <= top:
            late.append((key, ts, start, top))
        else:
            windows.setdefault(start, []).append(ms)
        top = ts if top is None else max(top, ts)
    closed = {s: v for s, v in windows.items() if top is not None and s + size_us + delay_us <= top}
    return late, closed


def to_dt(us: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)
