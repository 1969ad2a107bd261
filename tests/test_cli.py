import pytest

from foreglass.cli import JOBS, main
from foreglass.sources.store import Store
from tests.support import rows


def test_report_accepts_options_and_writes_result_table(spark, tiny_dir, out, capsys):
    main(["cap_rows", "--input", tiny_dir, "--output", out, "--limit", "7"])
    assert Store(spark, out).read("result").count() == 7
    assert "pair_id" in capsys.readouterr().out


def test_job_publishes_its_own_tables(spark, tiny_dir, out):
    main(
        [
            "train_test_split",
            "--input",
            tiny_dir,
            "--output",
            out,
            "--train-share",
            "1",
            "--show",
            "0",
        ]
    )
    assert Store(spark, out).read("test").count() == 0


@pytest.mark.parametrize("via_store", [False, True])
def test_classifier_comparison_accepts_named_columns_and_custom_grids(
    spark, inputs, out, via_store
):
    examples = [
        {"note": i, "size.cm": i % 10, "tone": "ab"[i % 3 == 0], "hit": int(i % 10 > 6)}
        for i in range(200)
    ]
    headers = [
        ["note", "size.cm", "tone", "hit"],
        ["hit", "tone", "note", "note", "size.cm"],
    ]
    lines = [
        [header, *([str(example[name]) for name in header] for example in examples)]
        for header in headers
    ]
    bodies = ["\n".join(map(",".join, file)) for file in lines]
    inputs.add(
        "pair_files", enumerate([bodies[0] + "\n1,2", bodies[1], "hit,tone\n1,a"])
    )

    args = ["--features", "tone", "size.cm", "--label", "hit"]
    store_dir = out + "-examples" * via_store
    if via_store:
        main(
            [
                "features_by_header_name",
                "--input",
                inputs.dir,
                "--output",
                store_dir,
                "--table",
                "pair_files",
                *args,
            ]
        )
        args = ["--example-store", store_dir]
    grids = ["boosted_trees:rounds=1,2:depth=1", "naive_bayes:smoothing=2"]
    main(
        [
            "classifier_comparison",
            "--input",
            inputs.dir,
            "--output",
            out,
            *args,
            "--grids",
            *grids,
        ]
    )

    trees, bayes = Store(spark, out).read("comparison").collect()
    assert (trees.n_balanced, trees.accuracy, bayes.algorithm, bayes.param_1) == (
        240,
        1,
        "naive_bayes",
        2,
    )
    store = Store(spark, store_dir)
    assert rows(store.read("feature_kinds"), "name", "kind") == [
        ("size.cm", "numeric"),
        ("tone", "text"),
    ]
    assert rows(store.read("skipped_files")) == [(2, ["size.cm"])]
    assert rows(store.read("records/part=quarantine"), "text") == [("1,2",)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)
