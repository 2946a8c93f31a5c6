"""Keyed state that a stream updates itself: take-offs and visits as they happen.

State is kept per key and hour, so a message costs as much as the hours around
it hold, however long the key has been followed.  Messages may arrive late and
more than once; what they change is reported, nothing is computed again from
the start.  The state lives in the checkpoint and survives restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

HOUR = 3_600_000_000

REPORT_SCHEMA = "line_id bigint, callsign string, sent_at timestamp, transition string, country string, withdrawn boolean"

Flag = tuple[int, int, bool, str | None]


class GroundTransitions(StatefulProcessor):
    """Reports a key's take-offs and landings in the batch that shows them.

    Flags are ordered by time, then line id.  A late flag can make an earlier
    report wrong: then the report is withdrawn.  Hours that lie more than
    ``keep_hours`` behind the key's newest one are forgotten, and later
    arrivals for them are ignored.
    """

    def __init__(self, keep_hours: int):
        self.keep_hours = keep_hours

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.hours = handle.getValueState("hours", "hours array<bigint>, forgotten boolean")
        self.flags = handle.getMapState("flags", "hour bigint", "at array<bigint>, line_id array<bigint>, "
                                        "on_ground array<boolean>, country array<string>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known, forgotten = (list(self.hours.get()[0]), self.hours.get()[1]) if self.hours.exists() else ([], False)
        new: dict[int, set[Flag]] = {}
        for row in rows:
            new.setdefault(row.at // HOUR, set()).add((row.at, row.line_id, row.on_ground, row.country))
        # The oldest hour left after others were forgotten only says what came before the next one.
        new = {hour: flags for hour, flags in new.items() if not forgotten or hour > known[0]}
        if not new:
            return
        hours = sorted({*known, *new})
        near = {hours[i + step] for i, hour in enumerate(hours) if hour in new for step in (-1, 0, 1) if 0 <= i + step < len(hours)}
        before = {hour: sorted(zip(*self.flags.getValue((hour,)))) for hour in near if hour in known}
        after = {hour: sorted({*before.get(hour, []), *new.get(hour, [])}) for hour in near}
        old, now = (_transitions(x, order) for x, order in ((before, known), (after, hours)))
        for flag, withdrawn in [*((f, False) for f in now - old), *((f, True) for f in old - now)]:
            at, line_id, on_ground, country = flag
            yield Row(line_id=line_id, callsign=key[0], at=at, transition="landing" if on_ground else "takeoff",
                      country=country, withdrawn=withdrawn)
        for hour in new:
            self.flags.updateValue((hour,), tuple(map(list, zip(*after[hour]))))
        kept = [hour for hour in hours if hour >= hours[-1] - self.keep_hours]
        for hour in set(hours) - set(kept):
            self.flags.removeKey((hour,))
        self.hours.update((kept, forgotten or len(kept) < len(hours)))

    def close(self) -> None:
        pass


def _transitions(flags: dict[int, list[Flag]], hours: list[int]) -> set[Flag]:
    """Flags that differ from the one before, where the hour before is at hand."""
    found, last = set(), None
    for hour in hours:
        for flag in flags.get(hour, []):
            if last and last[2] != flag[2]:
                found.add(flag)
            last = flag
        if hour not in flags:
            last = None
    return found


def live_ground_transitions(flags: DataFrame, keep_hours: int = 72) -> DataFrame:
    """Stream of take-offs and landings from a stream of on-ground flags.

    ``flags`` has ``line_id, callsign, sent_at, on_ground, country``.  Each
    transition appears once, in the micro-batch that brings it: ``line_id,
    callsign, sent_at, transition, country, withdrawn``.  Rows with
    ``withdrawn`` take back a report that a late flag has shown to be wrong.
    """
    keyed = flags.select("callsign", F.unix_micros("sent_at").alias("at"), "line_id", "on_ground", "country").groupBy("callsign")
    found = keyed.transformWithState(
        GroundTransitions(keep_hours), REPORT_SCHEMA.replace("sent_at timestamp", "at bigint"),
        "Append", "None")
    return found.select("line_id", "callsign", F.timestamp_micros("at").alias("sent_at"), "transition", "country", "withdrawn")


def standing_reports(reports: DataFrame) -> DataFrame:
    """Reported transitions that were not withdrawn."""
    columns = [c for c in reports.columns if c != "withdrawn"]
    return reports.groupBy(*columns).agg(F.sum(F.when(F.col("withdrawn"), -1).otherwise(1)).alias("_n")).where("_n > 0").drop("_n")


class VisitParts(StatefulProcessor):
    """Keeps one key's messages of one hour and reports them as partial runs.

    A report replaces earlier ones of the key and hour with fewer messages.
    """

    def __init__(self, gap_seconds: int):
        self.gap = gap_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "at array<bigint>, partition array<int>, offset array<bigint>, inside array<boolean>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        old = set(zip(*self.seen.get())) if self.seen.exists() else set()
        seen = sorted(old | {(r.at, r.partition, r.offset, r.inside) for r in rows})
        if len(seen) == len(old):
            return
        self.seen.update(tuple(map(list, zip(*seen))))
        parts: list[list] = []
        for at, partition, offset, inside in seen:
            if parts and parts[-1][0] == inside and at - parts[-1][2] <= self.gap:
                parts[-1][2] = at
                parts[-1][5] += 1
            else:
                parts.append([inside, at, at, partition, offset, 1])
        yield Row(icao24=key[0], hour=key[1], seen=len(seen), parts=[tuple(p) for p in parts])

    def close(self) -> None:
        pass


def live_visit_parts(messages: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Stream of the partial runs of each aircraft and hour, whenever they change.

    ``messages`` has ``icao24, timestamp, partition, offset, inside``.  See
    :func:`streamlens.operators.runs.visits` for what they make up.
    """
    at = F.unix_micros("timestamp")
    keyed = messages.select("icao24", F.floor(at / HOUR).alias("hour"), at.alias("at"), "partition", "offset", "inside")
    return keyed.groupBy("icao24", "hour").transformWithState(
        VisitParts(gap_seconds), "icao24 string, hour bigint, seen bigint, parts array<struct<inside: boolean, first_at: bigint, "
        "last_at: bigint, partition: int, offset: bigint, messages: bigint>>", "Append", "None")
