import random
import string
from concurrent.futures import ThreadPoolExecutor

import numpy as np

import corpus_pipeline
from foreglass.llm.__main__ import JOBS
from foreglass.llm.tables import read_corpus
from foreglass.runtime import materialize, create_local_df
from tests.llm.corpus import (
    documents,
    library_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records


def test_each_stage_drops_expected_documents_and_output_is_packed(spark, tmp_path):
    clean = {i: generate_text(i, 120) for i in range(40)}
    # Synthetic low-quality documents.
    low_quality = {
        i: generate_text(i).upper().replace(" ", "$$$ ") for i in range(40, 60)
    }
    words = clean[3].split()
    to_cyrillic = {
        letter: 0x430 + letter % 32 for letter in range(ord("a"), ord("z") + 1)
    }
    unknown_lang = {
        i: generate_text(i).translate(to_cyrillic) for i in range(60, 70)
    } | dict.fromkeys(range(70, 90))
    duplicates = {
        102: clean[1],
        103: f"{clean[2]}\n{generate_text(103)}",
        104: "\n".join(" ".join(words[i : i + 20]) for i in range(0, 120, 20)),
        None: generate_text(105),
    }
    input_rows = [
        (i, text, "aa" if i in clean else None)
        for i, text in (clean | low_quality | unknown_lang | duplicates).items()
    ]
    with_conflicting_columns(
        documents(spark, [*input_rows, input_rows[0]])
    ).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i not in low_quality)) for i, _, _ in input_rows]
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs = read_corpus(spark, str(tmp_path), "documents")
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (name, stage), expected_dropped_ids in zip(
        filter_stages, [set(low_quality), set(unknown_lang), {102}, {104}], strict=True
    ):
        filtered_df = materialize(stage(spark, docs, str(tmp_path)), name)
        assert filtered_df.dtypes == docs.dtypes
        assert {row["doc_id"] for row in records(docs)} - {
            row["doc_id"] for row in records(filtered_df)
        } == expected_dropped_ids, name
        docs = filtered_df

    expected_texts = clean | {103: generate_text(103), None: generate_text(105)}
    assert docs.count() == len(expected_texts)
    assert all(
        row["n_chars"] == len(expected_texts[row["doc_id"]]) and row["SCORE"] == "extra"
        for row in records(docs)
    )
    chunks = records(packing_stage(spark, docs, str(tmp_path)).orderBy("start"))
    for doc_id, text in expected_texts.items():
        packed = b"".join(
            chunk["token_ids"] for chunk in chunks if chunk["doc_id"] == doc_id
        )
        assert np.frombuffer(packed, "<u4").tolist() == [*library_ids(text), 2]


def test_drops_unknown_latin_script_languages_and_keeps_short_clean_texts(
    spark, sample_dir
):
    sample = records(read_corpus(spark, sample_dir, "documents").orderBy("doc_id"))
    known_lang_rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in sample
        if row["lang"] != "de"
    ]
    short_rows = [
        (None, " ".join(text.split()[:n_words]))
        for _, text, _ in known_lang_rows[:100]
        for n_words in (2, 5, 20)
    ]
    # Synthetic inputs: a sentence in a language excluded from training, and random letters.
    german = "Am frühen Morgen fuhr der Zug durch verschneite Wälder, während die Fahrgäste schweigend Zeitung lasen."
    random_letters = "".join(
        random.Random(0).choices(string.ascii_lowercase + " " * 5, k=600)
    )
    unknown_lang_rows = [
        (None, german),
        (None, generate_text(1, 120, "bb")),
        (None, random_letters),
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark,
        documents(spark, known_lang_rows + short_rows + unknown_lang_rows),
        sample_dir,
    )
    assert sorted(row["text"] for row in records(filtered_df)) == sorted(
        row[1] for row in known_lang_rows + short_rows
    )


def test_empty_tables_produce_empty_results(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels", "pages", "embeddings"):
        read_corpus(spark, tiny_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda job: records(job(spark, str(tmp_path))),
            [corpus_pipeline.run, *JOBS.values()],
        )
        assert not any(list(results))
