"""Alarms for senders that stopped reporting, raised by event-time timers while they are still silent."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

SENDER_STATE = "last_us long, alarmed boolean"
#: Rows are a day's microseconds since 1970, so that no time zone touches them on the way.
ALARM = "sender long, last_us long, alarm_us long, cleared_us long"


def active_spans(times: np.ndarray, max_silence: int, known: list[tuple[int, int]] | None = None) -> list[tuple[int, int]]:
    """First and last time of each span without a silence of more than ``max_silence``, joined with ``known`` spans.

    The number of spans depends on the silences only, not on how many reports there are.
    """
    times = np.unique(times)
    cuts = np.flatnonzero(np.diff(times) > max_silence)
    spans = list(zip(times[np.concatenate(([0], cuts + 1))].tolist(), times[np.concatenate((cuts, [-1]))].tolist())) \
        if len(times) else []
    joined: list[tuple[int, int]] = []
    for first, last in sorted([*spans, *(known or [])]):
        if joined and first - joined[-1][1] <= max_silence:
            joined[-1] = joined[-1][0], max(last, joined[-1][1])
        else:
            joined.append((first, last))
    return joined


class SilenceWatch(StatefulProcessor):
    """Keeps each sender's last report, and a timer for the moment when its silence is too long."""

    def __init__(self, max_silence_us: int) -> None:
        self.max_silence = max_silence_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", SENDER_STATE)

    def _rows(self, rows: list[tuple]) -> Iterator[pd.DataFrame]:
        if rows:
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in ALARM.split(", ")]).astype("Int64")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        before = self.last.get() if self.last.exists() else None
        spans = [(before[0], before[0])] if before else []
        for part in rows:
            spans = active_spans(part["us"].to_numpy(), self.max_silence, spans)
        # An all-clear for each silence that ended, whether its alarm was raised in time or not.
        yield from self._rows([(key[0], last, last + self.max_silence, first)
                               for (_, last), (first, _) in zip(spans, spans[1:])])
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        last = spans[-1][1]
        self.last.update((last, bool(before and before[1] and before[0] == last)))
        self.handle.registerTimer((last + self.max_silence) // 1000 + 1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, alarmed = self.last.get()
        self.last.update((last, True))
        yield from self._rows([] if alarmed else [(key[0], last, last + self.max_silence, None)])

    def close(self) -> None:
        pass


def watch_silence(reports: DataFrame, max_silence_us: int) -> DataFrame:
    """Alarms and all-clears for a stream of ``sender, us, ts`` that has a watermark on ``ts``.

    A row without ``cleared_us`` is an alarm; the row with it that follows is the all-clear. Needs the RocksDB state store.
    """
    return reports.groupBy("sender").transformWithStateInPandas(
        SilenceWatch(max_silence_us), ALARM, "Append", "EventTime")
