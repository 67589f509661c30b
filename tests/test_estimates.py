"""Tests that approximate queries stay within their error bounds of the exact results."""

from collections import Counter, defaultdict
from itertools import combinations

from recordflow.plans.citations.queries import most_cited_estimate
from recordflow.plans.harvest.queries import fetch_time_quantiles
from recordflow.plans.quality.queries import source_overlap_estimate
from tests.support import to_dicts, input_rows, run_sql_spec


def test_source_overlap_estimate_matches_exact_counts(spark, data_dir):
    dois_by_source = {
        "biomed": run_sql_spec("biomed_identifiers", data_dir)["doi"].to_pylist(),
        "harvest": run_sql_spec("distinct_results", data_dir)["result_key"].to_pylist(),
        "registry": [
            record["doi"] for record in input_rows(data_dir, "registry_records")
        ],
        "repository": run_sql_spec("repository_identifiers", data_dir)[
            "doi"
        ].to_pylist(),
    }
    doi_sets = {
        name: {doi.lower() for doi in dois if doi is not None}
        for name, dois in dois_by_source.items()
    }
    expected = [
        (source_a, source_b, len(a), len(b), len(a | b), len(a & b))
        for (source_a, a), (source_b, b) in combinations(doi_sets.items(), 2)
    ]
    assert sorted(source_overlap_estimate(spark, data_dir).collect()) == expected


def test_fetch_time_quantiles_are_within_rank_error(spark, data_dir):
    times_by_host = defaultdict(list)
    for result in to_dicts(run_sql_spec("distinct_results", data_dir)):
        if (
            result["host"] is not None
            and result["elapsed"] is not None
            and result["elapsed"] >= 0
        ):
            times_by_host[result["host"]].append(result["elapsed"])
    rows = fetch_time_quantiles(spark, data_dir).collect()
    assert {row.host: row.fetches for row in rows} == {
        host: len(host_times) for host, host_times in times_by_host.items()
    }
    for row in rows:
        host_times = times_by_host[row.host]
        for quantile, estimate in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
            assert estimate in host_times
            assert (
                sum(time < estimate for time in host_times) / len(host_times)
                <= quantile + 0.01
            )
            assert (
                sum(time <= estimate for time in host_times) / len(host_times)
                >= quantile - 0.01
            )


def test_most_cited_estimate_finds_heavy_hitters_within_error_bound(spark, data_dir):
    works = to_dicts(run_sql_spec("registry_works", data_dir))
    references = [ref for work in works for ref in work["references"] or [] if ref]
    counts = Counter(ref["doi"].lower() for ref in references if ref["doi"] is not None)
    total = counts.total()
    rows = most_cited_estimate(spark, data_dir).collect()
    assert {doi for doi, count in counts.items() if count >= total / 1000} <= {
        row.doi for row in rows
    }
    for row in rows:
        assert row.total_mentions == total
        assert (
            counts[row.doi]
            >= total / 2000
            >= abs(row.estimated_mentions - counts[row.doi])
        )
