"""Overflow storage for DOIs that arrive at a host faster than its rate limit allows.

Over HTTP, a DOI's host is only known after the resolver redirects it. The queue of a publisher with
a third of all DOIs and a tenth of the resolver's rate limit therefore grows every round. If kept as
pending rows, that whole queue would pass through one task and be rewritten in each round.

Long queues are instead deferred in batches (the `lot` column) of about one round's requests. The
journal keeps only a reference (a `TICKET` row) to each batch, and a host whose queue runs low
restores its oldest batch. A batch is valid only while the journal references it, so a job that
stops right after deferring neither loses nor duplicates DOIs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.joins import skew_join, semi_join, anti_join
from recordflow.operators.unions import union_all
from recordflow.plans.harvest.pacing import TICKET, WAITING
from recordflow.scratch import checkpointed
from recordflow.sources.store import Warehouse

# Defer a queue once it holds more than this many rounds of requests. A freshly refilled queue holds
# fewer than three, so a DOI is only deferred a second time if new DOIs arrive.
MAX_PENDING_ROUNDS = 4

DEFERRED_BATCH_KEYS = ["host", "lot"]


class DeferredStore:
    """Stores a host queue's deferred DOIs, with their requests and attempts, in `warehouse`."""

    def __init__(self, warehouse: Warehouse, lot_size: int):
        self._table = warehouse.table("parked", "struct(host, lot)")
        self._lot_size = lot_size
        self.most_waiting = MAX_PENDING_ROUNDS * lot_size

    def park(self, queue_state: DataFrame, hosts: DataFrame) -> DataFrame:
        """Defer the pending rows of overloaded `hosts`, replacing them with batch references."""
        num_batches = F.expr(f"waiting div {self._lot_size}").alias("lots")
        overloaded_hosts = hosts.filter(F.col("waiting") > self.most_waiting).select(
            "host", num_batches
        )
        is_pending = F.col("kind").eqNullSafe(WAITING)
        pending = skew_join(
            queue_state.filter(is_pending), overloaded_hosts, ["host"], "left", ["doi"]
        )
        # Each write uses its own ID range, so a reference can never point to an orphaned batch.
        batch_id_offset = (self._table.version() + 1) << 32
        batch_id = (F.pmod(F.xxhash64("doi"), "lots") + batch_id_offset).alias("lot")
        deferred = pending.dropna(subset="lots").select(
            "host", batch_id, "doi", "attempt", "request"
        )
        batch_refs = (
            self._table.append(deferred)
            .select(F.lit(TICKET).alias("kind"), *DEFERRED_BATCH_KEYS)
            .distinct()
        )
        retained = pending.filter(F.col("lots").isNull()).drop("lots")
        return union_all([queue_state.filter(~is_pending), retained, batch_refs])

    def call_up(
        self, queue_state: DataFrame, batches: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the DOIs in `batches` as pending rows, and the references to all other batches."""
        if not self._table.exists():
            return queue_state.limit(0), queue_state.limit(0)
        restored = (
            self._table.matching(batches, DEFERRED_BATCH_KEYS)
            .drop("lot")
            .withColumn("kind", F.lit(WAITING))
        )
        return restored, anti_join(
            _filter_tickets(queue_state), batches, DEFERRED_BATCH_KEYS
        )

    def carry_over(
        self, last_round: DataFrame, due_dois: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows a new run keeps from `last_round`'s batches, and the unbatched due DOIs.

        A batch stays deferred if all of its DOIs are due. Any other batch, such as one partly
        processed by an interrupted round, is discarded and its due DOIs become pending again.
        """
        if not self._table.exists():
            return last_round.limit(0), due_dois
        if _filter_tickets(last_round).isEmpty():
            self._table.replace(self._table.read().limit(0))
            return last_round.limit(0), due_dois
        deferred = self._table.matching(
            _filter_tickets(last_round), DEFERRED_BATCH_KEYS
        )
        stale_batches = checkpointed(
            anti_join(deferred, due_dois, ["doi"])
            .select(DEFERRED_BATCH_KEYS)
            .distinct()
        )
        restored, batch_refs = self.call_up(last_round, stale_batches)
        return union_all(
            [batch_refs, semi_join(restored, due_dois, ["doi"])]
        ), anti_join(due_dois, deferred, ["doi"])


def _filter_tickets(queue_state: DataFrame) -> DataFrame:
    return queue_state.filter(F.col("kind") == TICKET)
