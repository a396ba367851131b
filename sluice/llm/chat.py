"""Formatting conversations as training windows of bounded length.

Turns are written as

    <|im_start|>role
    text<|im_end|>

A conversation longer than the budget is cut between turns.  Prefix sums of the
turns' tokens say how many turns fit.  Every window starts with the system turn,
if the conversation opens with one, and repeats a limited number of tokens of
the turns before it.  Loss falls on the texts of assistant turns, each in the
first window that holds it; repeated turns are masked.

Control strings inside texts are broken up by a backslash after their first
character, one more than is there already, so the text can be restored exactly.

A very long conversation is first cut into segments by the prefix sums, so no
task needs all its turns at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import stored
from sluice.operators.scan import running_aggregate

BUDGET = 2048
HISTORY = 256
SEGMENT = 64
TURNS = 4096
MARKER_TOKENS = 4
SYSTEM, BEFORE, OWN = range(3)
#: Strings that chat templates use to mark turns, without what they share.
_CONTROL = r"(?:<(\\*)(\||/?s>|/?SYS>)|\[(\\*)(/?INST\]))"
_BROKEN = re.compile(_CONTROL)
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return _BROKEN.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _BROKEN.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def parse(window: str) -> list[tuple[str, str, int, int]]:
    """Role, text, and the start and end of the escaped text, of each turn in a window."""
    role = lambda r: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(r))
    return [(role(m[1]), unescape(m[2]), m.start(2), m.end(2)) for m in _TURN.finditer(window)]


def spans(tokens: list[int], at: int, fixed: int, budget: int,
          history: int) -> list[tuple[int, int, int]]:
    """Cut the turns from ``at`` on into windows: (first repeated turn, first new turn, end).

    ``tokens`` are those of all turns, ``fixed`` those of the system turn in each
    window.  History gives way to the first new turn.  A turn over the budget has
    a window of its own.
    """
    total, found = np.concatenate(([0], np.cumsum(tokens))), []
    while at < len(tokens):
        back = np.searchsorted(total, max(total[at] - history, total[at + 1] - budget + fixed))
        back = min(at, int(back))
        end = int(np.searchsorted(total, total[back] + budget - fixed, "right")) - 1
        found.append((back, at, max(end, at + 1)))
        at = found[-1][2]
    return found


_WINDOW = pa.schema([
    ("conv_id", pa.int64()), ("segment", pa.int64()), ("window", pa.int32()),
    ("repeated", pa.int32()), ("text", pa.string()),
    ("loss", pa.list_(pa.struct([("lo", pa.int32()), ("hi", pa.int32())])))])


def _windows(budget: int, history: int):
    """Format one segment, given with the system turn and the turns just before it."""

    def cut(turns: pa.Table) -> pa.Table:
        rows = turns.sort_by([("kind", "ascending"), ("place", "ascending")]).to_pylist()
        if rows[-1]["kind"] != OWN:
            return _WINDOW.empty_table()
        opens = rows[0]["place"] == 0 and rows[0]["role"] == "system"
        new_system = opens and rows[0]["kind"] == OWN
        system, rows = rows[:opens], rows[opens:]
        before = sum(r["kind"] == BEFORE for r in rows)
        fixed = sum(r["tokens"] for r in system)
        cuts = spans([r["tokens"] for r in rows], before, fixed, budget, history) or [(0, 0, 0)]
        out = []
        for n, (back, new, end) in enumerate(cuts):
            repeated = new - back + (opens and not (new_system and n == 0))
            text, loss = "", []
            for i, row in enumerate(system + rows[back:end]):
                body = escape(row["text"])
                text += f"<|im_start|>{_role(row['role'])}\n"
                if i >= repeated and row["role"] == "assistant":
                    loss.append({"lo": len(text), "hi": len(text) + len(body)})
                text += f"{body}<|im_end|>\n"
            out.append({"conv_id": turns["conv_id"][0].as_py(), "text": text, "loss": loss,
                        "segment": turns["segment"][0].as_py(), "window": n, "repeated": repeated})
        return pa.Table.from_pylist(out, _WINDOW)
    return cut


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format turns (conv_id, turn, role, text) as windows of at most ``budget`` tokens.

    Returns one row per window: conv_id, ``segment`` and ``window`` (their order
    in the conversation), ``text``, ``repeated`` (leading turns that an earlier
    window has as new) and ``loss`` (character ranges of ``text`` under the loss).

    Tokens are white-space separated words and four for the turn's markers.
    Turns with equal numbers follow by role and text; repeated rows stay.  Null
    roles and texts are empty; turns without number come first; rows without
    conv_id are one conversation.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be shorter than the budget")
    empty = lambda c: F.coalesce(c, F.lit(""))
    rows = turns.select("conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
                        empty("role").alias("role"), empty("text").alias("text"))
    rows = rows.withColumn("tokens", F.size(F.split("text", r"\s+")) + MARKER_TOKENS)
    rows = running_aggregate(rows.withColumn("_conv", F.coalesce("conv_id", F.lit(-(1 << 62)))),
                             ["_conv"], ["turn", "role", "text"], F.floor(F.col("turn") / TURNS),
                             F.col("tokens"), "sum", "place")
    size = budget * SEGMENT
    own = F.floor(F.col("place") / size)
    # The last turns of a segment also open the next one, as history.
    near = F.col("place") + F.col("tokens") > (own + 1) * size - history
    kinds = F.array(F.struct(own.alias("segment"), F.lit(OWN).alias("kind")),
                    F.when(near, F.struct((own + 1).alias("segment"), F.lit(BEFORE).alias("kind"))))
    rows = stored(rows.withColumn("_at", F.explode(F.filter(kinds, lambda x: x.isNotNull())))
                  .select("*", "_at.*").drop("_at"), "turns")
    opening = rows.where(f"place = 0 and kind = {OWN} and role = 'system'").drop("segment", "kind")
    later = rows.where(f"segment > 0 and kind = {OWN}").select("_conv", "segment").distinct()
    return rows.unionByName(opening.join(later, "_conv").withColumn("kind", F.lit(SYSTEM))).groupBy(
        "_conv", "segment").applyInArrow(
        _windows(budget, history), "conv_id long, segment long, window int, repeated int, "
        "text string, loss array<struct<lo:int,hi:int>>")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests per conversation of windows that come in order."""
    now: list = []

    def closed() -> pa.RecordBatch:
        conv, turns, every, loss_chars, loss, chars = now
        return pa.RecordBatch.from_pylist(
            [{"conv_id": conv, "n_turns": turns, "turns_sha256": every.hexdigest(),
              "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(),
              "formatted_chars": chars}],
            pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()),
                       ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                       ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    for batch in batches:
        for row in batch.to_pylist():
            if now and now[0] != row["conv_id"]:
                yield closed()
                now = []
            if not now:
                now = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text, _, _ in parse(row["text"])[row["repeated"]:]:
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
            for part in row["loss"]:
                text = unescape(row["text"][part["lo"]:part["hi"]])
                now[3] += len(text)
                now[4].update(text.encode())
            now[5] += len(row["text"])
    if now:
        yield closed()


def read_windows(windows: DataFrame) -> DataFrame:
    """Restore conversations from their windows and return a digest of each.

    conv_id, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed
    per turn), ``loss_chars`` and ``loss_sha256`` (of all text under the loss)
    and ``formatted_chars``.  A digest needs a conversation's windows in order;
    they stream through one task, which holds one window at a time.
    """
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "window")
    return ordered.mapInArrow(_read, "conv_id long, n_turns long, turns_sha256 string, "
                              "loss_chars long, loss_sha256 string, formatted_chars long")
