"""Every job over the test tables equals its DuckDB statement, row for row.

Run on the smallest scale and on the odd tables, which hold nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from pricebook.plans import duckdb_sql, on_tables, price_changes_sql
from tests.helpers import duckdb_rows, row_diff, same_rows, spark_rows

JOBS = [
    "scan_lines", "scan_with_source", "route_by_path", "validate_lines", "parse_names",
    "parse_prices", "tagged_union", "split_tagged", "join_keep_orphans", "join_one_to_many",
    "cogroup_items", "distinct_prices", "resolve_name", "sorted_price_set", "explode_prices",
    "label_by_first_row", "global_sort", "secondary_sort", "shard_by_modulo", "item_price_lists",
    "distinct_price_report", "full_price_report", "full_price_report_exact", "write_kv_text",
    "write_sharded_kv_text", "distinct_price_report_job", "full_price_report_job",
    "full_price_report_exact_job", "feed_quarantine", "feed_file_summary",
    "feed_item_price_lists", "orphan_prices", "unpriced_items", "name_conflicts",
    "shared_names", "routing_audit", "feed_offset_check", "item_price_history",
    "late_files", "feed_copy_audit", "item_price_summary", "catalog_load_job",
    "price_in_force", "price_runs", "repriced_together", "delivery_gaps", "price_screening_job",
]
STATEMENTS = vars(duckdb_sql) | vars(price_changes_sql)


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, request, folder, job):
    tables_dir = request.getfixturevalue(folder)
    got_cols, got = spark_rows(getattr(on_tables, job)(spark, tables_dir))
    want_cols, want = duckdb_rows(tables_dir, STATEMENTS[job.upper() + "_SQL"])
    assert got_cols == want_cols
    assert same_rows(got, want), row_diff(got, want)
