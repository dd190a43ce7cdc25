"""Plan shapes: filters reach the scan, no job pairs rows through a cartesian product."""

import contextlib
import io

import pytest

from helpers import data_dir
from stratum.plans import join_jobs, listing_jobs, range_jobs, skyline_jobs, version_jobs, window_jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    window_jobs.window_answers, window_jobs.exact_window_counts, range_jobs.exact_range_exists,
    join_jobs.bloom_join, skyline_jobs.skyline_three_dims, skyline_jobs.dominance_counts,
    listing_jobs.positional_join, version_jobs.as_of_reads,
])
def test_no_pairing_of_rows(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(skyline_jobs.skyline(spark, data_dir("sf0.001")))
    assert "IsNotNull(price)" in plan and "IsNotNull(age)" in plan
    plan = _plan(join_jobs.equi_join(spark, data_dir("sf0.001")))
    assert "IsNotNull(b)" in plan
    plan = _plan(window_jobs.jumping_window_counts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<seq:bigint,src_ip:string>" in plan
