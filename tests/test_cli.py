import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from duecast.cli import build_parser, main
from duecast.jobs.prediction import load_model
from duecast.models.risk_model import score_assembled
from duecast.sources.files import read_data
from duecast.sources.tables import read_table, table_path
from duecast.streaming.clients import ClientRescorer
from tests.plain_python import client_histories
from tests.support import collect_sorted_tuples

TINY_MODEL_CONFIG = (
    "[model]\nhidden_size = 4\ndense_sizes = [4]\n[training]\nepochs = 2\n"
)


def run(job: str, **options) -> None:
    main(
        [
            job,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def split_table_in_half(df, key: str, output_dir) -> dict[str, str]:
    paths = {name: str(output_dir / name) for name in ("train_data", "val_data")}
    for parity, path in enumerate(paths.values()):
        df.filter(F.pmod(F.hash(key), F.lit(2)) == parity).write.parquet(path)
    return paths


def test_trained_model_can_predict_evaluate_and_embed(
    spark, small_dir, tmp_path, capsys
):
    config_path = tmp_path / "tiny.toml"
    model_path = tmp_path / "model"
    config_path.write_text(TINY_MODEL_CONFIG)
    vectors_path = table_path(small_dir, "word_vectors")
    split_paths = split_table_in_half(
        read_table(spark, small_dir, "bank_txns"), "client_id", tmp_path
    )
    run(
        "train",
        config=config_path,
        word_vectors=vectors_path,
        output=model_path,
        **split_paths,
    )
    assert "val_gini" in capsys.readouterr().out

    inputs = {
        "model": model_path,
        "word_vectors": vectors_path,
        "data": table_path(small_dir, "bank_txns"),
    }
    for job in ("predict", "embed", "explain"):
        run(job, output=tmp_path / job, config=config_path, **inputs)
        assert read_data(spark, str(tmp_path / job)).count() == len(
            client_histories(small_dir)
        )
    run("evaluate", **inputs)
    assert "gini" in capsys.readouterr().out


def test_scores_match_between_stored_batches_and_raw_transactions(
    spark, small_dir, tmp_path
):
    inputs = {
        "word_vectors": table_path(small_dir, "word_vectors"),
        "data": table_path(small_dir, "bank_txns"),
    }
    config_path, batches_path, model_path, scores_path = (
        str(tmp_path / name) for name in ("tiny.toml", "batches", "model", "scores")
    )
    Path(config_path).write_text(TINY_MODEL_CONFIG)
    run("batches", output=batches_path, **inputs)
    run("train-on-batches", config=config_path, batches=batches_path, output=model_path)
    run("predict", model=model_path, output=scores_path, **inputs)
    batch_scores = dict(
        collect_sorted_tuples(
            score_assembled(read_data(spark, batches_path), "client_id", model_path),
            "id",
            "score",
        )
    )
    transaction_scores = dict(
        collect_sorted_tuples(read_data(spark, scores_path), "id", "prediction")
    )
    assert batch_scores == pytest.approx(
        {client_id: transaction_scores[client_id] for client_id in batch_scores},
        abs=1e-6,
    )


def test_application_model_needs_only_transactions_and_applications(
    spark, small_dir, tmp_path
):
    tables = {
        "data": table_path(small_dir, "bank_txns"),
        "applications": table_path(small_dir, "loan_applications"),
    }
    config_path, vectors_path, model_path, scores_path = (
        str(tmp_path / name) for name in ("tiny.toml", "words", "model", "scores")
    )
    Path(config_path).write_text(
        TINY_MODEL_CONFIG.replace("[model]", '[model]\ncategories = ["product"]')
    )
    run("learn-words", data=tables["data"], width=8, output=vectors_path)
    run(
        "train-on-applications",
        config=config_path,
        word_vectors=vectors_path,
        output=model_path,
        **tables,
    )
    run(
        "predict-applications",
        model=model_path,
        word_vectors=vectors_path,
        output=scores_path,
        **tables,
    )
    scored_df = read_data(spark, scores_path).filter(
        "default_probability BETWEEN 0 AND 1"
    )
    assert (
        scored_df.count() == read_table(spark, small_dir, "loan_applications").count()
    )


def test_hyperparameter_search_saves_best_model(spark, small_dir, tmp_path):
    split_paths = split_table_in_half(
        read_table(spark, small_dir, "prepared_examples"), "example_id", tmp_path
    )
    run(
        "search",
        search_type="random",
        trials=2,
        output=tmp_path / "search",
        **split_paths,
    )
    (settings_path,) = (tmp_path / "search").glob("model/*/settings.json")
    assert {"pooling", "weight_decay", "val_gini"} <= set(
        json.loads(settings_path.read_text())
    )


def test_refresh_prints_merge_outcomes_and_profile_prints_statistics(
    spark, tmp_path, capsys
):
    for load_id, days in (("first", range(1, 9)), ("second", range(9, 11))):
        source = tmp_path / f"{load_id}.csv"
        source.write_text(
            "client_id,date,amount,target\n"
            + "".join(f"1,2024-01-{day:02},{day},0\n" for day in days)
        )
        run("refresh", data=source, output=tmp_path / "store", load_id=load_id)
        assert ("inserted" in capsys.readouterr().out) == (load_id == "second")
    run("profile", data=source)
    assert "|9.25" in capsys.readouterr().out


def test_watch_persists_predictions(spark, small_dir, tmp_path):
    input_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "live")
    read_table(spark, small_dir, "bank_txns").write.parquet(input_dir)
    model_paths = {
        "model": table_path(small_dir, "model_layers"),
        "word_vectors": table_path(small_dir, "word_vectors"),
    }
    run("watch", kind="predictions", folder=input_dir, output=output_dir, **model_paths)
    rescorer = ClientRescorer(spark, output_dir, load_model(spark, **model_paths))
    assert rescorer.predictions.read().count() == len(client_histories(small_dir))


def test_parser_rejects_invalid_split_ratios(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            [
                "batches",
                "--data=a",
                "--word-vectors=b",
                "--output=c",
                "--ratios=0.5,0.5,0.5",
            ]
        )
    assert "add up to 1" in capsys.readouterr().err
