from datetime import date

import pytest

from spendprint import cli
from spendprint.sources.schemas import SchemaError
from spendprint.sources.store import Store


def test_options_are_derived_from_job_signature():
    arguments = "rebuild_chosen_blocks in out --chosen spend_trend --before 2017-06-01"
    options = cli.build_parser().parse_args(arguments.split())
    assert (options.chosen, options.before) == (["spend_trend"], date(2017, 6, 1))


def test_only_specified_model_settings_are_forwarded():
    arguments = (
        "boosted_cv in out --rate 0.1 --blocks spend_trend fm_card_embeddings --tuned"
    )
    options = vars(cli.build_parser().parse_args(arguments.split()))
    assert (options["rate"], options["tuned"], len(options["blocks"])) == (0.1, True, 2)
    assert "max_trees" not in options


def test_help_describes_every_job():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )


def test_main_runs_job_and_stores_result(spark, small_dir, tmp_path, capsys):
    cli.main(["earliest_purchases", small_dir, str(tmp_path), "--count", "2"])
    result = Store(spark, tmp_path / "results").current("earliest_purchases")
    assert result.read().count() == 4
    assert result.path() in capsys.readouterr().out


def test_invalid_input_raises_schema_error(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "cards.parquet"))
    with pytest.raises(SchemaError, match="card_id is missing"):
        cli.main(["pca_card_feature", str(tmp_path), str(tmp_path)])
