import os

import pytest

from slotwise import jobs
from slotwise.__main__ import job_names, main
from slotwise.session import fresh_dir


def test_runner_writes_the_job_result_and_never_overwrites(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    out = fresh_dir(spark, "cli") + "/wind_rose"
    main(["wind_rose_by_station", folder, out])
    written = sorted(map(repr, spark.read.parquet(out).collect()))
    assert written == sorted(map(repr, jobs.wind_rose_by_station(spark, folder).collect()))
    with pytest.raises(Exception):
        main(["wind_rose_by_station", folder, out])
    assert "forecast_summary_by_station" in job_names()
