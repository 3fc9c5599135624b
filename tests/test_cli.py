"""The command line runs a job by name."""

from __future__ import annotations

from shopmarts.__main__ import main
from tests.conftest import scale_dir


def test_run_counts_rows(spark, capsys):
    assert main(["run", "reported_spend", scale_dir("sf0.001")]) == 0
    assert "reported_spend:" in capsys.readouterr().out


def test_list_names_every_job(capsys):
    from shopmarts.plans.jobs import JOBS

    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_stream_once_from_a_landing_folder(spark):
    import os
    import shutil
    import tempfile

    from shopmarts.streaming import jobs as SJ

    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="work-")
    shutil.copy(os.path.join(scale_dir("sf0.001"), "ad_spend.parquet"), os.path.join(landing, "load-1.parquet"))
    assert main(["stream", "reported_spend", landing, "--work", work, "--once"]) == 0
    sink = SJ.LatestRowSink(spark, f"{work}/sink", ["feed", "store_name", "date"], SJ.S.AD_SPEND)
    assert sink.result().count() == SJ.stream_reported_spend(spark, scale_dir("sf0.001")).count()
