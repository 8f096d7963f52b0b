import corpus_pipeline
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text, write_corpus
from tests.support import collect_records, rows


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, tmp_path, tiktoken_ids
):
    clean_rows = [
        {"text": generate_text(seed, 100, lang), "lang": lang}
        for lang in ("aa", "bb")
        for seed in range(10)
    ]
    benchmark_item = generate_text("question", 30)
    rows_with_footer = [
        row | {"text": f"{row['text']}\nAll rights reserved"} for row in clean_rows
    ]
    unlabeled_row = {"text": generate_text("unlabelled", 100, "bb"), "lang": None}
    rejected_texts = [
        "too short",
        "again and again " * 30,
        " ".join(map(str, range(50))),
        clean_rows[0]["text"],
        f"{clean_rows[1]['text']} and a few words more",
        f"{generate_text('before')} {benchmark_item}",
    ]
    result = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path,
            [*rows_with_footer, unlabeled_row, *rejected_texts],
            [benchmark_item],
        ),
    )
    actual = rows(
        result.orderBy("doc_id"), "lang", "n_chars", "token_ids", "round_trip"
    )
    assert actual == [
        (row["lang"] or "bb", len(row["text"]), tiktoken_ids(row["text"]), True)
        for row in [*clean_rows, unlabeled_row]
    ]


def test_each_stage_handles_edge_case_rows(spark, tmp_path, odd_docs, vocabulary):
    corpus_dir = write_corpus(tmp_path, [], [generate_text("repeated"), None])
    results = {
        name: stage(spark, odd_docs, corpus_dir)
        for name, stage in corpus_pipeline.STAGES
    }
    assert [len(collect_records(result)) for result in results.values()][::2] == [
        6,
        12,
        13,
    ]
    assert results["decontamination"].count() == 11
    assert (
        results["language_id"]
        .filter("text IS NULL OR text IN ('', '1234 ?!')")
        .isEmpty()
    )
    for result in list(results.values())[:-1]:
        assert result.dtypes == odd_docs.select(DOCUMENTS_SCHEMA.names).dtypes


def test_empty_corpus_returns_no_rows(spark, tmp_path, vocabulary):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
