from collections.abc import Sequence

import pytest

from tallyloom.cli import JOBS, main
from tallyloom.sources.stored import StoredTable


def test_passes_options_to_job_and_saves_result(spark, source, tmp_path, capsys):
    main(["housing_preview", source, "--rows", "3", "--save", str(tmp_path)])
    assert StoredTable(spark, str(tmp_path)).read().count() == 3
    assert "unique_id" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_reports_missing_required_option(capsys):
    def score(spark, source, model: str):
        """Stub job with a required option."""

    with pytest.raises(SystemExit):
        main(["score", "anywhere"], {"score": score})
    assert "--model" in capsys.readouterr().err


def test_option_accepts_multiple_values(spark, capsys):
    def total(spark, source, depths: Sequence[int] = (1,)):
        """Stub job with a list-valued option."""
        return spark.range(sum(depths), sum(depths) + 1)

    main(["total", "anywhere", "--depths", "700", "77"], {"total": total})
    assert "777" in capsys.readouterr().out
