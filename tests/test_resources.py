import pytest

from tests.comparing import assert_matches_definition, to_multiset
from tripsieve.dataset import Dataset
from tripsieve.resources import queries
from tripsieve.resources.samples import parse_with_quarantine

QUERY_CASES = [
    (queries.parse_resource_samples, "resource_samples", []),
    (queries.peak_resources, "worker_peaks", []),
    (queries.resource_usage_summary, "worker_usage", ["mean_cpu_pct", "mean_mem_mib"]),
    (queries.worker_busy_periods, "busy_periods", ["mean_cpu_pct"]),
    (
        queries.worker_imbalance,
        "load_imbalance",
        ["busiest_load", "mean_load", "imbalance"],
    ),
]


@pytest.mark.parametrize(("query", "definition", "inexact"), QUERY_CASES)
def test_query_matches_sql_definition(result_of, any_dir, query, definition, inexact):
    assert_matches_definition(result_of(query), any_dir, definition, inexact)


def test_every_line_is_parsed_or_quarantined(spark, awkward_dir, tmp_path):
    lines = Dataset(spark, awkward_dir).table("resource_logs")
    samples = parse_with_quarantine(lines, str(tmp_path))
    tables = samples, spark.read.parquet(str(tmp_path)), lines
    parsed, quarantined, all_lines = (
        to_multiset(table.select("log_file", "line_no")) for table in tables
    )
    assert parsed and quarantined and parsed + quarantined == all_lines
