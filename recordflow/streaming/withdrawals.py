"""Delete records that repositories have withdrawn, and stop late-arriving data from restoring them.

A withdrawal is a tombstone: a record with an identifier and a datestamp but no metadata. It deletes
every record with that identifier that has metadata and is not dated later, whether it has already
landed or arrives afterwards. A record with a later datestamp reinstates the work. Only the ID of a
deleted record is retained.

Deleted rows become unreadable immediately. Their data remains in earlier writes until `purge` has
rewritten the tables and a retention policy has removed the directories that it returns.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.joins import skew_join, anti_join
from recordflow.operators.unions import union_all
from recordflow.plans.works import REPOSITORY
from recordflow.plans.works.upkeep import select_works_to_upsert, works_table
from recordflow.scratch import temporary_folder, materialize_to_parquet
from recordflow.sources.store import Table, Warehouse
from recordflow.streaming.runner import StreamStage, Streams

WITHDRAWALS_TABLE = "repository_withdrawals"
STATE_SECTION = "withdrawals"

_WORK = ["identifier"]
_RECORD = ["identifier", "record_id"]


def start_withdrawals_stream(records_df: DataFrame, runner: Streams) -> StreamStage:
    """Start a stream that applies withdrawals. Records need a unique `record_id` and may arrive in any order."""
    return runner.each_portion(
        WITHDRAWALS_TABLE, records_df, WithdrawalTables(runner.warehouse).apply
    )


@dataclass(frozen=True)
class WithdrawalTables:
    """Tables maintained by the withdrawals job. All except `register` are in a dedicated warehouse section."""

    warehouse: Warehouse

    def register(self) -> Table:
        """Return the table of withdrawn identifiers with withdrawal time, status and erased/kept record counts."""
        return self.warehouse.table(WITHDRAWALS_TABLE, "identifier")

    def landing(self) -> Table:
        """Return the table of all non-deleted records, with `identifier` as the first column."""
        return self._section().table(REPOSITORY.table("landing"), "identifier")

    def works(self) -> Table:
        """Return the table of current works, excluding those withdrawn and not reinstated."""
        return works_table(REPOSITORY, self._section())

    def apply(self, batch_df: DataFrame) -> None:
        """Apply a micro-batch idempotently. Each step depends only on the batch and the stored data, and
        deletes are logged before they are applied, so a retry after any failure gives the same result.
        """
        landing = self.landing()
        erasures = self._section().table("erasures", "identifier")
        with temporary_folder(self.warehouse.spark, "withdrawals") as temp_dir:
            incoming_df = materialize_to_parquet(
                batch_df.select(REPOSITORY.key().alias("identifier"), "*"), temp_dir
            )
            withdrawals_df = materialize_to_parquet(self._marks(incoming_df), temp_dir)
            flagged_df = materialize_to_parquet(
                self._judged(incoming_df, withdrawals_df, landing), temp_dir
            )
            erased_df = flagged_df.filter("NOT is_kept").select(_RECORD)
            erasures.merge(erased_df, _RECORD)

            retained_df = anti_join(incoming_df, erased_df, ["record_id"])
            landing.merge(retained_df, _RECORD, delete=erased_df)
            entries_df = materialize_to_parquet(
                _build_register_entries(
                    withdrawals_df, flagged_df, erasures.matching(withdrawals_df, _WORK)
                ),
                temp_dir,
            )
            withdrawn_works_df = entries_df.filter("kept_records = 0")
            works = self.works()
            active_df = skew_join(
                retained_df,
                withdrawn_works_df.select(_WORK),
                _WORK,
                "left_anti",
                ["record_id"],
            )
            upserts_df = select_works_to_upsert(
                REPOSITORY, active_df.drop("identifier"), works, temp_dir
            )
            works.merge(upserts_df, _WORK, delete=withdrawn_works_df)
            self.register().merge(entries_df, _WORK)

    def purge(self) -> list[str]:
        """Compact the tables that held deleted data and return the superseded directories that still contain it."""
        tables = self.landing(), self.works()
        for table in tables:
            table.compact()
        return [path for table in tables for path in table.superseded()]

    def _section(self) -> Warehouse:
        return self.warehouse.section(STATE_SECTION)

    def _marks(self, incoming_df: DataFrame) -> DataFrame:
        """Return the latest withdrawal, incoming or stored, for each identifier in the batch that has one."""
        withdrawn_at = REPOSITORY.version().alias("withdrawn_at")
        register = self.register()
        withdrawals_df = (
            incoming_df.filter("metadata IS NULL")
            .select("identifier", withdrawn_at)
            .dropna()
        )
        if register.exists():
            batch_keys_df = incoming_df.select(_WORK).distinct()
            withdrawals_df = withdrawals_df.union(
                register.matching(batch_keys_df, _WORK).select(withdrawals_df.columns)
            )
        return withdrawals_df.groupBy(_WORK).agg(
            F.max("withdrawn_at").alias("withdrawn_at")
        )

    def _judged(
        self, incoming_df: DataFrame, withdrawals_df: DataFrame, landing: Table
    ) -> DataFrame:
        """Compute `is_kept` for each incoming or landed record that has metadata and a withdrawn identifier."""
        records_df = incoming_df
        if landing.exists():
            records_df = records_df.unionByName(landing.matching(withdrawals_df, _WORK))
        datestamps_df = (
            records_df.filter("metadata IS NOT NULL")
            .select(*_RECORD, "header.datestamp")
            .distinct()
        )
        is_kept = (F.col("datestamp") > F.col("withdrawn_at")).eqNullSafe(True)
        return (
            skew_join(datestamps_df, withdrawals_df, _WORK)
            .withColumn("is_kept", is_kept)
            .drop("withdrawn_at")
        )


def _build_register_entries(
    withdrawals_df: DataFrame, flagged_df: DataFrame, erasures_df: DataFrame
) -> DataFrame:
    combined_df = union_all(
        [
            withdrawals_df,
            flagged_df.filter("is_kept"),
            erasures_df.withColumn("is_kept", F.lit(False)),
        ]
    )
    kept_count = F.count_if("is_kept")
    sort_key = F.when(
        F.col("is_kept"), F.struct("datestamp", F.bitwise_not("record_id").alias("id"))
    )
    return combined_df.groupBy(_WORK).agg(
        F.max("withdrawn_at").alias("withdrawn_at"),
        F.when(kept_count > 0, "reinstated").otherwise("withdrawn").alias("status"),
        F.count_if(~F.col("is_kept")).alias("erased_records"),
        kept_count.alias("kept_records"),
        F.bitwise_not(F.max(sort_key)["id"]).alias("current_record_id"),
    )
