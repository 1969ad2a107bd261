from foreglass.llm import queries, queries_sql
from foreglass.llm.line_frequency import apply_quality_rules
from foreglass.llm.tables import read_corpus
from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table, records


def test_quality_rule_verdicts_match_reference_sql(spark, sample_dir, tmp_path):
    texts = [
        None,
        "",
        "\n \n \n",
        "a b",
        "a a a a",
        "a b c x a b c\n#<😀>\xa0|\x0b\x0cy\n\na b c x a b c",
    ]
    texts.append(generate_text(1, 20_000))
    edge_cases_df = documents(spark, [(-1 - i, text) for i, text in enumerate(texts)])
    docs = read_corpus(spark, sample_dir, "documents").unionByName(edge_cases_df)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.quality_rule_verdicts(spark, str(tmp_path))
    assert_same_table(
        result.toArrow(),
        run_corpus_sql(queries_sql.QUALITY_RULE_VERDICTS, documents=docs),
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_removes_frequent_lines_per_host_and_rejects_depleted_documents(
    spark, without_broadcasts
):
    boilerplate = generate_text(0, 70)
    same_host_rows = [
        (i, f"{generate_text(i)}\n\n Page {i}  OF 9\n{boilerplate}", None, None)
        for i in range(1, 4)
    ]
    depleted_row = (None, f"{boilerplate}\nLittle else.", None, None)
    other_host_row = (5, f"{boilerplate}\n{boilerplate[:30]}", None, "quiet")
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *same_host_rows,
                depleted_row,
                *[other_host_row] * 12,
                (6, None, None, "quiet"),
            ],
        )
    )

    result = records(apply_quality_rules(docs).orderBy("doc_id"))
    assert [
        (row["clean_text"], row["n_removed_lines"], row["depleted"], row["kept"])
        for row in result
    ] == [
        ("Little else.", 1, True, False),
        *((generate_text(i) + "\n", 2, False, True) for i in range(1, 4)),
        *[(other_host_row[1], 0, False, True)] * 12,
        (None, 0, False, False),
    ]
    assert all(row["Key"] == row["host"] == "extra" for row in result)
