"""Every job with a SQL statement of its result equals that SQL in DuckDB."""

import pytest

from streamlens.plans import feed, progress
from tests.conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("job", ["progress_watermark_lag", "progress_metrics",
                                 "progress_state_operators"])
def test_watermarked_progress_records(spark, job):
    # Only the largest data set logs queries with watermarks.
    folder = data_dir("sf0.1")
    sql = getattr(progress, job.upper() + "_SQL")
    expected = duck(folder, sql)
    assert expected
    assert_same(getattr(progress, job)(spark, folder), expected)
