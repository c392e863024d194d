"""Tests for the command-line interface."""

import pytest

from starmart.cli import main
from starmart.jobs import JOBS, PATH_JOBS
from starmart.operators.integrity import IntegrityError
from starmart.sources.scratch import materialize
from tests.support import make_birth, city, local_path, collect_rows


def test_passes_options_to_job_and_writes_output(spark, feeds, tmp_path):
    data_dir = feeds(
        cities_population=[city("A"), city("B")],
        births=[make_birth("A", "2010Q1", 1), make_birth("B", "2010Q1", 2)],
    )
    output_path = str(tmp_path / "result")
    main(
        [
            "report_birth_trend",
            data_dir,
            "--as-of-year",
            "2011",
            "--top",
            "1",
            "--output",
            output_path,
        ]
    )
    assert collect_rows(spark.read.parquet(output_path), "city", "current_births") == [
        ("B", 2)
    ]


def test_run_cleans_up_only_its_own_scratch_files(spark, odd_dir, store, capsys):
    existing_df = materialize(spark.range(1))
    scratch_dir = local_path(existing_df.inputFiles()[0]).parents[2]
    files_before = set(scratch_dir.rglob("*.parquet"))
    main(["load_births", odd_dir, "--target", store.root])
    assert "births_count" in capsys.readouterr().out
    assert (
        store.read("births").count() > 0
        and set(scratch_dir.rglob("*.parquet")) == files_before
    )


def test_strict_check_raises_integrity_error(odd_dir):
    with pytest.raises(IntegrityError):
        main(["check_foreign_keys", odd_dir, "--strict"])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {*JOBS, *PATH_JOBS} <= set(capsys.readouterr().out.split())
