import pytest

from tests.support import assert_matches_sql, read_submission
from tripcast import cli
from tripcast.boosting.model import Model
from tripcast.boosting.settings import BoostSettings
from tripcast.plans.users_sql import REPAIRED_AGES


def test_every_job_prints_help(capsys):
    for job in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            cli.main([job, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_prints_result_or_writes_parquet(spark, small_dir, tmp_path, capsys):
    cli.main(["repair_ages", small_dir])
    assert "b_age_wrong" in capsys.readouterr().out
    cli.main(["repair_ages", small_dir, "--result", f"{tmp_path}/ages"])
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/ages"), small_dir, REPAIRED_AGES)


def test_applies_version_settings_and_top_k_options(spark, small_dir, tmp_path):
    (tmp_path / "settings.json").write_text('{"rounds": 1, "max_depth": 1}')
    cli.main(
        [
            "train_and_write_submission",
            small_dir,
            f"--output-dir={tmp_path}",
            "--feature-version=f1",
            "--model-version=m1",
            f"--settings={tmp_path}/settings.json",
            "--k=2",
        ]
    )
    assert (tmp_path / "features" / "f1").is_dir()
    assert Model.load(spark, f"{tmp_path}/models/m1").settings == BoostSettings(
        1, max_depth=1
    )
    assert {
        len(top) for top in read_submission(tmp_path / "submissions/res_m1").values()
    } == {2}


@pytest.mark.parametrize(
    "settings", ['{"depth": 3}', '{"rounds": 0}', "{", "no-such-file.json"]
)
def test_rejects_invalid_settings_before_running_job(
    spark, small_dir, settings, capsys
):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["train_destination_model", small_dir, "--settings", settings])
    assert "--settings:" in capsys.readouterr().err
