"""The command-line entry point runs a job and writes its result."""

import pytest

from climetric.__main__ import available_jobs, main


def test_cli_writes_result(spark, data_dir, scratch_dir):
    assert "policy_effect_on_energy" in available_jobs()
    out = f"{scratch_dir}/out"
    main(["warming_trend_by_country", f"{data_dir}/sf0.001", "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["region", "country", "years", "first_year", "last_year", "slope_per_decade"]
    assert written.count() > 0
    with pytest.raises(Exception):
        main(["warming_trend_by_country", f"{data_dir}/sf0.001", "--output", out])
