"""Jobs and scans equal their reference SQL in DuckDB."""

import os

import pytest

from tests.oracle import assert_same, duck
from tickerlake.plans import job_sql, jobs, model_reports

QUERIES = {
    "publish_ranked_views": jobs.publish_ranked_views,
    "refresh_recent_view": jobs.refresh_recent_view,
    "refresh_board_merge": jobs.refresh_board_merge,
    "index_alphabetical": model_reports.index_alphabetical,
    "scan_api_envelopes": jobs.scan_api_envelopes,
    "ingest_api_history": jobs.ingest_api_history,
    "normalize_companies": jobs.normalize_companies,
    "restore_daily_dumps": jobs.restore_daily_dumps,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, folder, name):
    df = QUERIES[name](spark, folder)
    assert_same(df, duck(folder), getattr(job_sql, name.upper() + "_SQL"))
