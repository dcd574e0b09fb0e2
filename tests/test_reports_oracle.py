"""Each report against the reference SQL run in DuckDB over the same tables."""

import pytest

from tracelake import jobs
from tracelake.plans.report_sql import REPORTS, report_sql

from oracle import diff_multisets, duckdb_rows

JOB_OF = {name: getattr(jobs, name) for name in REPORTS}


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, name, scale):
    folder = request.getfixturevalue(scale)
    df = JOB_OF[name](spark, folder)
    got = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(folder, report_sql(name))
    assert list(df.columns) == cols
    assert not diff_multisets(got, expected)
