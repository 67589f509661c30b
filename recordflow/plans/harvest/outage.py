"""Drain the queue of an unreachable host in parallel across all tasks.

A call that fails before sending anything does not count against the rate limit, so such calls need
not be confined to one task or one round's quota. Each DOI still gets its own attempt, but only the
reachability probe is run. Once a probe succeeds, the DOIs are returned to the queue unchanged, so
every request actually sent is rate limited. This module sends no requests, so it needs no task
journal.
"""

import json
import time
from collections.abc import Iterator

from recordflow.operators.enrich import CallRecorder
from recordflow.plans.harvest.pacing import (
    FINAL,
    HostProbe,
    Pacing,
    HostUnreachableError,
)

# While a host stays unreachable, the number of DOIs probed grows by this factor each round.
GROWTH_FACTOR = 8


def probe_unreachable_hosts(
    rows: Iterator[dict], probe: HostProbe, pacing: Pacing, record_call: CallRecorder
) -> Iterator[dict]:
    """Yield each pending row as a failed call, or unchanged once its host resolves or time ends."""
    reachable_hosts = set()
    deadline = time.monotonic() + pacing.shift_seconds
    for row in rows:
        if row["host"] in reachable_hosts or time.monotonic() > deadline:
            yield row
        elif (error := _get_probe_error(probe, row)) is None:
            reachable_hosts.add(row["host"])
            yield row
        else:
            record_call(row["doi"], error)
            sent_ms = pacing.clock.now()
            yield row | {
                "kind": FINAL,
                "sent_ms": sent_ms,
                "error": error,
                "pause_seconds": 0,
            }


def _get_probe_error(probe: HostProbe, row: dict) -> str | None:
    """Return the error message if the row's host is unreachable, otherwise None.

    Other errors are left for the actual request to report.
    """
    try:
        probe(json.loads(row["request"]))
    except Exception as error:
        return str(error) if isinstance(error, HostUnreachableError) else None
    return None
