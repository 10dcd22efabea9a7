"""Journal of deliveries, shared by scheduled, manual and streaming runs of one store.

Requests are sent in parts. The attempts of a part are committed before the next
part starts, so a run that stops repeats at most the part it was in, and its
requests carry the same idempotency keys then. A run stays open until its
attempts are in the delivery log and in the statuses. Whoever delivers next closes
the runs left open: what they sent counts, and the rest is free to be sent anew.

Let one run deliver at a time on a channel of a store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import TableStore

#: Requests that are sent again at most when a run stops.
PART_ROWS = 10_000


class DeliveryJournal:
    def __init__(self, store: TableStore, channel: str, part_rows: int | None = None):
        self.store, self.channel, self.part_rows = store, channel, part_rows or PART_ROWS
        self.root = f"{store.root}/_deliveries/{channel}"

    def open_runs(self) -> list[str]:
        """Runs that have begun to deliver and are not closed, oldest name first."""
        return [run for run in sorted(self.store.folders(self.root)) if not self.closed(run)]

    def closed(self, run_id: str) -> bool:
        return self.store.exists(f"{self.root}/{run_id}/closed")

    def close(self, run_id: str) -> None:
        self.store.make_folder(f"{self.root}/{run_id}/closed")

    def deliver(self, run_id: str, outbox: DataFrame, key: str, send: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Send an outbox in parts; returns all attempts of the run.

        ``outbox`` must not change between calls, so pass a committed step of the run.
        A run that another one has closed sends nothing more.
        """
        self.store.make_folder(f"{self.root}/{run_id}")
        parts = max(1, -(-outbox.count() // self.part_rows))
        rows = outbox
        if parts > 1:
            number = F.pmod(F.xxhash64(key), F.lit(parts)).alias("_part")
            rows = self.store.run_step(run_id, f"{self.channel}-parts", lambda: outbox.select("*", number), ("_part",))
        for part in range(parts):
            own = rows.where(F.col("_part") == part).drop("_part") if parts > 1 else rows
            if not self.closed(run_id):
                self.store.run_step(run_id, f"{self.channel}-sent-{part:06d}", lambda own=own: send(own))
        sent = self.attempts(run_id)
        return sent if sent is not None else send(outbox.limit(0))

    def attempts(self, run_id: str) -> DataFrame | None:
        """The committed attempts of a run."""
        return self.store.read_steps(run_id, f"{self.channel}-sent-")

    def close_others(self, run_id: str, settle: Callable[[str, DataFrame], None]) -> None:
        """Close the runs that were left open; ``settle`` writes the log and the statuses of their attempts."""
        for other in self.open_runs():
            if other != run_id:
                sent = self.attempts(other)
                if sent is not None:
                    settle(other, sent)
                self.close(other)
