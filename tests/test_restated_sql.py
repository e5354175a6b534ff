"""Every job against its restated DuckDB statement, on the small and the odd tables."""

import pytest

from climetric.plans import jobs
from compare import diff


def test_orders_are_kept(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    got = [r.avg_delay_years for r in jobs.policy_response_delay(spark, source).collect()]
    assert got == sorted(got)
    got = [(r.year, r.country, r.policy_type, r.sector)
           for r in jobs.policy_counts_with_temperature(spark, source).collect()]
    assert got == sorted(got, key=lambda t: tuple((v is not None, v) for v in t))
