"""How far a topic has been read, partition by partition.

A micro-batch may hold only part of a backlog, and its partitions may lie hours
apart.  A tick is complete once every partition was read past it, so the clock
of the topic is that of its slowest partition.  A partition without new records
follows real time, but only while nothing in it waits to be read.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple


class Reading(NamedTuple):
    """Which partitions had been read to their end at a time (epoch seconds), and which had not."""

    at: int
    ended: frozenset[str]
    behind: frozenset[str]


@dataclass
class TopicClock:
    """Times are epoch seconds; a partition's is that of its latest record or of the last time it was read to its end."""

    partitions: dict[str, int] = field(default_factory=dict)
    #: Whether all partitions are known: the topic was read to its end once.
    complete: bool = False
    #: The last tick that was published, and the first pane ever seen.
    published: int | None = None
    first_pane: int | None = None

    def advance(self, records: dict[str, int], beat: int | None = None, reading: Reading | None = None) -> None:
        """Take in a micro-batch: its latest record per partition and its latest heartbeat.

        A source hands over records whenever it has some, so a batch with a
        heartbeat and no record shows that nothing waits in any partition.
        """
        for partition, latest in records.items():
            self._read(partition, latest)
        if beat is not None and not records:
            self.complete = True
            for partition in self.partitions or {"": 0}:
                self._read(partition, beat)
        if reading is not None:
            self.complete = True
            for partition in reading.behind:
                self._read(partition, 0)
            for partition in reading.ended:
                self._read(partition, reading.at)

    def _read(self, partition: str, upto: int) -> None:
        if partition:
            self.partitions.pop("", None)
        self.partitions[partition] = max(upto, self.partitions.get(partition, 0))

    def slowest(self) -> int | None:
        """The latest tick that no record still to be read belongs to; None while that isn't known."""
        return min(self.partitions.values()) if self.complete and self.partitions else None

    def latest(self) -> int | None:
        return max(self.partitions.values(), default=None)


def kafka_reading(progress: str | None) -> Reading | None:
    """What the progress report (JSON) of a query's last batch says of its Kafka source.

    The report has the offsets that the batch read to and the latest ones when it began.
    """
    report = json.loads(progress) if progress else {}
    for source in report.get("sources", []):
        if source["description"].startswith("KafkaV2") and source.get("latestOffset"):
            read, latest = source["endOffset"] or {}, source["latestOffset"]
            behind = frozenset(
                f"{topic}/{partition}" for topic, ends in latest.items() for partition, end in ends.items()
                if read.get(topic, {}).get(partition, -1) < end)
            every = frozenset(f"{topic}/{partition}" for topic, ends in latest.items() for partition in ends)
            return Reading(int(datetime.fromisoformat(report["timestamp"]).timestamp()), every - behind, behind)
    return None
