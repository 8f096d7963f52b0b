from tests.llm.support import documents, edge_case_rows, generate_text, write_corpus
from tests.support import to_multiset, physical_plan, collect_records, rows
from tillworks.llm import quality, queries

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_metrics_match_hand_computed_values(spark):
    def distinct_words(count):
        return " ".join(chr(0x4E00 + i) for i in range(count))

    expected_by_text = {
        None: (0, 0, 0, 0, 0, True),
        "a b\x0b🙂 <#>": (3, 7, 3, 0, 0, True),
        "x\n\n \n \nx\nx \nx": (4, 4, 0, 2, 0, True),
        "a a a a a": (5, 5, 0, 0, 0, True),
        "a a a a a a b": (7, 7, 0, 0, 6, True),
        distinct_words(10): (10, 10, 0, 0, 0, False),
        f"a b c d e {distinct_words(40)} a b c\nd e": (50, 50, 0, 0, 10, False),
        f"a b c d e {distinct_words(39)} a b c d e": (49, 49, 0, 0, 10, True),
    }
    assert rows(
        quality.apply_rules(documents(spark, expected_by_text)).orderBy("doc_id"),
        *METRIC_COLUMNS,
    ) == list(expected_by_text.values())


def test_removes_boilerplate_lines_only_above_per_host_limit(spark):
    boilerplate = "Sign up to our letter and never miss a single story of ours again"
    over_limit = [f"{generate_text(i)}\n{boilerplate}" for i in range(3)]
    over_limit += [
        f" {boilerplate.upper()}!\n\n{generate_text(3)}",
        f"Hi\n{boilerplate}",
    ]
    at_limit = [
        {"text": f"{generate_text(i)}\n{boilerplate}", "source": None} for i in range(4)
    ]
    duplicates = [generate_text("copied")] * 9
    verdicts = collect_records(
        quality.apply_rules(
            documents(spark, over_limit + at_limit + duplicates)
        ).orderBy("doc_id")
    )
    assert [row["clean_text"] for row in verdicts[:5]] == [
        generate_text(0),
        generate_text(1),
        generate_text(2),
        f"\n{generate_text(3)}",
        "Hi",
    ]
    assert all(row["clean_text"] == row["text"] for row in verdicts[5:])
    assert [
        (row["doc_id"], row["base_failed"]) for row in verdicts if not row["kept"]
    ] == [(5, False)]


def test_removes_line_from_large_host_only_above_max_line_share(spark):
    docs_df = documents(
        spark, [generate_text(i) + "\nShared" * (i < 10) for i in range(40)]
    )
    for max_share, expected_removed in [(0.25, 0), (0.24, 10)]:
        verdicts_df = quality.apply_rules(
            docs_df, quality.QualityThresholds(max_line_share=max_share)
        )
        assert verdicts_df.filter("n_removed_lines = 1").count() == expected_removed


def test_long_lines_use_absolute_limit_on_large_host(spark, tmp_path, defined):
    shared_lines = ["a" * 25] * 5 + ["b" * 24 + "!!!"] * 5 + ["c" * 25] * 4
    texts = [f"{generate_text(i)}\n{line}" for i, line in enumerate(shared_lines)]
    data_dir = write_corpus(tmp_path, texts + [f"filler {i}" for i in range(3000)])
    verdicts = collect_records(queries.quality_verdicts(spark, data_dir))
    assert sorted(row["doc_id"] for row in verdicts if row["n_removed_lines"]) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert to_multiset(verdicts) == to_multiset(defined("quality_verdicts", data_dir))


def test_verdicts_match_reference_without_python_udfs(
    spark, sample_dir, tmp_path, defined
):
    for data_dir in (sample_dir, write_corpus(tmp_path, edge_case_rows()[:7])):
        result_df = queries.quality_verdicts(spark, data_dir)
        assert to_multiset(collect_records(result_df)) == to_multiset(
            defined("quality_verdicts", data_dir)
        )
        assert "Python" not in physical_plan(
            result_df
        ) and "Arrow" not in physical_plan(result_df)


def test_preserves_input_columns_for_edge_case_rows(odd_docs, no_docs):
    verdicts_df = quality.apply_rules(odd_docs)
    assert (
        rows(verdicts_df, "key", "_key", "removal")
        == [("extra",) * 3] * odd_docs.count()
    )
    assert sorted(rows(verdicts_df.filter("kept"), "doc_id"), key=str) == [
        (50,),
        (50,),
        (50,),
        (6,),
        (9,),
        (None,),
    ]
    assert quality.apply_rules(no_docs).isEmpty()
