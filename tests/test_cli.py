import pytest

from wardlens import jobs
from wardlens.cli import main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in jobs.__all__)


def test_passes_options_and_visit_rule_to_job(spark, ward_data, capsys):
    job_args = ["--as-of", "2013-11-20 23:59:01", "--unit", "Test", "--levels", "PCT"]
    main(["visit_detail", ward_data, *job_args, "--min-duration", "3000"])
    stdout = capsys.readouterr().out
    assert "01:00:55" in stdout and "10:10" not in stdout


def test_saves_result_as_csv(spark, ward_data, tmp_path):
    output_dir = tmp_path / "saved"
    csv_args = ["--save", str(output_dir), "--format", "csv"]
    main(["repeat_locations", ward_data, "--more-than", "8", *csv_args])
    assert [part.read_text() for part in output_dir.glob("*.csv")] == [
        "location_key,stay_count\n1,9\n"
    ]
