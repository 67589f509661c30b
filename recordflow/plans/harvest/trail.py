"""Per-task request journals, written to shared storage while a round is in progress.

Requests cannot be rolled back, so a task that restarted from scratch would call a host during its
backoff and exceed a DOI's attempt limit. Each task therefore keeps a journal. An entry holds the
request, the row that requeues its DOI if there is one (`again`), and the earliest time its host may
be called (`not_before`). An entry that triggers a backoff is flushed immediately, and all others
every `FLUSH_INTERVAL_SECONDS`.

A task that Spark retries resumes from its own journal. If the whole job was interrupted, the next
run rebuilds the round from all journals, regardless of its own number of tasks.
"""

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import suppress
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from recordflow.operators.enrich import CallRecorder
from recordflow.operators.joins import anti_join
from recordflow.operators.unions import union_all
from recordflow.plans.harvest.pacing import (
    FINAL,
    HOST,
    INTERIM,
    ROUND_SCHEMA,
    TICKET,
    WAITING,
)
from recordflow.sources.filesystem import read_files, write_file

FLUSH_INTERVAL_SECONDS = 20


class TaskJournal:
    """One task's journal, as JSON Lines files in its own `folder`. None disables persistence."""

    def __init__(self, folder: str | None):
        self._folder = folder
        self._unsaved = []
        self._saved_at = time.monotonic()
        self._earlier = (
            sorted(_read_journal_entries(folder), key=itemgetter("number"))
            if folder
            else []
        )
        self._latest = {entry["request"]["doi"]: entry for entry in self._earlier}
        self._number = self._earlier[-1]["number"] if self._earlier else 0

    def replayed(self, record_call: CallRecorder) -> Iterator[dict]:
        """Yield the requests of earlier task attempts and the DOIs redirected to other hosts."""
        for entry in self._earlier:
            request = entry["request"]
            requeued_row = entry["again"]
            is_latest = self._latest[request["doi"]] is entry
            yield request | {
                "kind": FINAL if is_latest and not requeued_row else INTERIM
            }
            if is_latest and not requeued_row:
                record_call(request["doi"], request["error"])
            elif is_latest and requeued_row["host"] != request["host"]:
                yield requeued_row

    def remaining(self, rows: Iterator[dict]) -> Iterator[dict]:
        """Yield the task's host rows and pending DOIs, updated with earlier attempts' progress."""
        not_before_by_host = {}
        for entry in self._earlier:
            host = entry["request"]["host"]
            not_before_by_host[host] = max(
                entry["not_before"], not_before_by_host.get(host, 0)
            )
        for row in rows:
            if row["kind"] == HOST:
                yield row | {
                    "not_before": max(
                        row["not_before"], not_before_by_host.get(row["host"], 0)
                    )
                }
            elif row["doi"] not in self._latest:
                yield row
            elif (requeued_row := self._latest[row["doi"]]["again"]) and requeued_row[
                "host"
            ] == row["host"]:
                yield requeued_row

    def add(self, request: dict, requeued_row: dict | None, not_before: int) -> None:
        self._number += 1
        entry = {"request": request, "again": requeued_row, "not_before": not_before}
        self._unsaved.append(json.dumps(entry | {"number": self._number}))
        if (
            request["pause_seconds"]
            or time.monotonic() - self._saved_at >= FLUSH_INTERVAL_SECONDS
        ):
            self._save()

    def close(self) -> None:
        self._save()

    def _save(self) -> None:
        if self._folder and self._unsaved:
            write_file(
                f"{self._folder}/{uuid.uuid4().hex}.json",
                "\n".join(self._unsaved).encode(),
            )
        self._unsaved, self._saved_at = [], time.monotonic()


def recover_interrupted_round(folder: str, previous_round: DataFrame) -> DataFrame:
    """Rebuild an interrupted round from the journals under `folder` and the previous round."""
    row_schema = from_arrow_schema(ROUND_SCHEMA)
    entry_schema = StructType().add("request", row_schema).add("again", row_schema)
    entry_schema.add("not_before", "long").add("number", "long")
    reader = previous_round.sparkSession.read.schema(entry_schema)
    entries = reader.json(folder, mode="DROPMALFORMED", recursiveFileLookup=True)
    # Window partitions stay small: a DOI has only one entry per attempt or redirect.
    recency_rank = F.row_number().over(
        Window.partitionBy("request.doi").orderBy(F.desc("number"))
    )
    flagged_entries = entries.withColumn("is_latest", recency_rank == 1)
    is_final = F.col("is_latest") & F.col("again").isNull()
    request = F.col("request").withField(
        "kind", F.when(is_final, FINAL).otherwise(INTERIM)
    )

    host_backoffs = previous_round.where(F.col("kind") == HOST).select(
        "host", "not_before"
    )
    by_host = host_backoffs.union(entries.select("request.host", "not_before")).groupBy(
        "host"
    )
    parts = [
        flagged_entries.select(request.alias("request")).select("request.*"),
        flagged_entries.where(F.col("is_latest") & ~is_final).select("again.*"),
        anti_join(
            previous_round.where(F.col("kind") == WAITING),
            entries.select("request.doi"),
            ["doi"],
        ),
        previous_round.where(F.col("kind") == TICKET),
        by_host.agg(F.lit(HOST).alias("kind"), F.max("not_before").alias("not_before")),
    ]
    return union_all(parts)


def _read_journal_entries(folder: str) -> Iterator[dict]:
    for _, content in read_files(folder):
        for line in content.splitlines():
            # A task that dies mid-write can leave a truncated line.
            with suppress(json.JSONDecodeError):
                yield json.loads(line)
