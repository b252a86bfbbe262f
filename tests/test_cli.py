import pytest

from chalkline.catalog import JOBS
from chalkline.cli import build_parser, get_job_kwargs, main
from tests.odd_tables import DUO, make_registry_entry
from tests.support import collect_sorted_tuples


def parse_job_arguments(command: str) -> dict:
    return get_job_kwargs(
        build_parser().parse_args([*command.split(), "--data-dir", "tables"])
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_runs_job_and_saves_result(spark, odd_dir, out_dir):
    main(
        [
            "overnight_window_rows",
            "--data-dir",
            odd_dir,
            "--start",
            "23:50",
            "--end",
            "00:00",
            "--save",
            out_dir,
        ]
    )
    saved_df = spark.read.parquet(out_dir).selectExpr("string(ts)", "string(night_of)")
    assert collect_sorted_tuples(saved_df) == [
        ("2024-10-26 00:00:00", "2024-10-25"),
        ("2024-10-26 23:55:00", "2024-10-26"),
    ]
