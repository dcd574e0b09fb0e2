"""What the reports send through the deduplication shuffle."""

import re

import pytest

from tracelake import jobs


@pytest.mark.parametrize("name", ["weekly_tokens", "session_stats", "tool_usage"])
def test_reports_shuffle_only_the_fields_they_read(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    aggregates = [line for line in plan.splitlines() if re.search(r"Aggregate .*max_by", line)]
    assert len(aggregates) == 1
    winner = aggregates[0][aggregates[0].index("max_by"):]
    assert not re.search(r"\b(doc|text|line)#", winner)
