"""Streaming jobs that fetch the landing page of each new DOI and maintain the DOI index."""

from pyspark.sql import DataFrame

from recordflow.operators.joins import anti_join_history
from recordflow.plans.harvest.doi_index import HARVESTED, INDEXED, REGISTERED, DoiIndex
from recordflow.plans.harvest.frontier import (
    RESULT_KEY,
    get_attempted_dois,
    get_target_dois,
)
from recordflow.plans.harvest.runs import RESULTS_TABLE, Harvester, read_stored_results
from recordflow.plans.inputs import Inputs
from recordflow.plans.works import BIOMED, REGISTRY
from recordflow.scratch import temporary_folder, materialize_to_parquet
from recordflow.streaming.runner import StreamStage, Streams


def start_harvest_stream(
    records: DataFrame, harvester: Harvester, streams: Streams
) -> StreamStage:
    """Fetch and append a result for each DOI in the stream that does not have one yet.

    The results table is the only state needed: a DOI that reappears, in a later version or in a
    micro-batch replayed after a restart, is found there and skipped.
    """
    results_table = streams.warehouse.table(RESULTS_TABLE, RESULT_KEY)

    def fetch_new_dois(batch_df: DataFrame) -> None:
        with temporary_folder(results_table.spark, "harvest") as temp_dir:
            targets_df = materialize_to_parquet(get_target_dois(batch_df), temp_dir)
            pending_df = anti_join_history(
                targets_df,
                get_attempted_dois(read_stored_results(results_table, near=targets_df)),
                ["doi"],
            )
            harvester.append(pending_df, results_table)

    return streams.each_portion(RESULTS_TABLE, records.select("doi"), fetch_new_dois)


def start_index_streams(
    inputs: Inputs, index: DoiIndex, streams: Streams
) -> list[StreamStage]:
    """Stream new records and results into the index, skipping tables that do not exist yet."""
    feed_handlers = {
        REGISTERED: (REGISTRY, index.add_registry),
        INDEXED: (BIOMED, index.add_biomed),
    }
    stages = [
        streams.each_portion(name, inputs.record_stream(feed), add_to_index)
        for name, (feed, add_to_index) in feed_handlers.items()
        if inputs.has(feed.table("records")) or inputs.has(feed.table("landing"))
    ]
    if inputs.has(RESULTS_TABLE):
        stages.append(
            streams.each_portion(HARVESTED, inputs.result_stream(), index.add_results)
        )
    return stages
