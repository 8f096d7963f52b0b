import random

import numpy as np
import pytest

from tests.llm.support import documents, generate_text, read
from tests.support import physical_plan, collect_records, rows
from tillworks.llm import decontamination, qgrams, queries
from tillworks.llm.arrays import code_points


def min_edit_distance(probe, text):
    """Return the minimum edit distance from the probe to any substring of the text, using the full DP table."""
    row = [0] * (len(text) + 1)
    for i, probe_char in enumerate(probe, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (probe_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(text, num_edits, rng):
    """Corrupt a synthetic text with random character deletions, substitutions and insertions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("max_hits", [50, 1 << 19])
def test_qgram_filter_and_banded_search_match_brute_force(monkeypatch, max_hits):
    monkeypatch.setattr(qgrams, "MAX_HITS", max_hits)
    rng = random.Random(0)
    probes = ["".join(rng.choices("ab c", k=length)) for length in (30, 45, 60, 60)] + [
        "ab" * 30
    ]
    max_edits = np.array([len(probe) // 8 for probe in probes])
    index = qgrams.ProbeIndex(
        np.stack([code_points(probe.ljust(60, "\0")) for probe in probes]),
        max_edits,
        q=5,
    )
    for _ in range(60):
        noise = [
            "".join(rng.choices("ab c", k=rng.choice([0, 3, 50]))) for _ in range(2)
        ]
        text = apply_random_edits(rng.choice(probes), rng.randrange(12), rng).join(
            noise
        )
        matches = index.search(np.pad(code_points(text), index.reach))
        distances = {
            probe_id: min_edit_distance(probe, text)
            for probe_id, probe in enumerate(probes)
        }
        expected = {
            probe_id: edits
            for probe_id, edits in distances.items()
            if edits <= max_edits[probe_id]
        }
        assert {
            probe_id: matches.edits[matches.probes == probe_id].min()
            for probe_id in matches.probes
        } == expected


@pytest.mark.parametrize("max_hits", [50, 1 << 19])
def test_sliding_window_search_matches_brute_force(monkeypatch, max_hits):
    monkeypatch.setattr(qgrams, "MAX_HITS", max_hits)
    rng = random.Random(0)
    probes = ["".join(rng.choices("ab c", k=length)) for length in (31, 55)]
    index = qgrams.ProbeIndex(
        list(map(code_points, probes)), np.array([3, 3]), q=5, widths=np.array([30, 30])
    )
    for _ in range(60):
        text = apply_random_edits(
            "".join(probes)[rng.randrange(55) :][:40], rng.randrange(6), rng
        )
        matches = index.search(np.pad(code_points(text), index.reach))
        distances = [
            min(
                min_edit_distance(probe[start : start + 30], text)
                for start in range(len(probe) - 29)
            )
            for probe in probes
        ]
        expected = {
            probe_id: edits for probe_id, edits in enumerate(distances) if edits <= 3
        }
        assert {
            probe_id: matches.edits[matches.probes == probe_id].min()
            for probe_id in matches.probes
        } == expected


def items(spark, records):
    return spark.createDataFrame(records, "item_id bigint, text string")


@pytest.mark.parametrize("block_chars", [2_000_000, 300])
def test_locates_exact_edited_reformatted_and_partial_leaks(spark, block_chars):
    short_item = generate_text("short", 12)
    long_item = generate_text("long", 120)
    benchmark = items(
        spark,
        [
            (1, short_item),
            (1, short_item),
            (2, long_item),
            (3, "Yes."),
            (4, None),
            (None, generate_text("nameless", 12)),
        ],
    )
    texts = [
        f"🙂 ... {short_item} #  {generate_text(1)}",
        generate_text(2, 50_000)
        + " "
        + apply_random_edits(short_item, 4, random.Random(1)),
        short_item.upper().replace(" ", ",\n  "),
        f"{long_item[200:360]} {short_item}",
        generate_text("nameless", 12),
        f"Yes. {long_item[200:260]} {generate_text(3)} {short_item[: len(short_item) // 2]}",
        short_item[len(short_item) // 2 :],
        f"Yes. {long_item[200:235]} {generate_text(3)} {short_item[: len(short_item) // 2]}",
    ]
    result = decontamination.find_leaks(
        documents(spark, texts), benchmark, block_chars=block_chars
    )
    actual = collect_records(result.orderBy("doc_id"))
    matched_item_ids = [
        [match["item_id"] for match in row["matches"]] for row in actual
    ]
    assert matched_item_ids == [[1], [1], [1], [1, 2], [None], [2], [], []]
    assert [row["contaminated"] for row in actual] == [True] * 6 + [False] * 2
    assert actual[0]["matches"] == [
        {"item_id": 1, "start": 6, "end": 6 + len(short_item), "edits": 0}
    ]
    assert 0 < actual[1]["matches"][0]["edits"] <= 4


def test_detects_short_quotes_at_every_item_offset(spark):
    item = generate_text("long", 120)
    words = item.split()
    quotes = [" ".join(words[start : start + 13]) for start in range(len(words) - 12)]
    quotes += [item[start : start + 45] for start in range(len(item) - 44)]
    docs = documents(
        spark,
        [
            f"{generate_text(1, lang='bb')} {quote} {generate_text(2, lang='bb')}"
            for quote in quotes
        ],
    )
    assert decontamination.find_leaks(docs, items(spark, [(1, item)])).filter(
        "contaminated"
    ).count() == len(quotes)


def test_allows_max_edits_in_middle_of_short_item(spark):
    item = generate_text("middle").replace(" ", "")[:80]
    # Deliberately corrupt the synthetic text, at the edit limit and one edit over it.
    docs = documents(
        spark, [item[:36] + "q" * edits + item[36 + edits :] for edits in (8, 9)]
    )
    assert rows(
        decontamination.find_leaks(docs, items(spark, [(1, item)])).filter(
            "contaminated"
        ),
        "doc_id",
    ) == [(1,)]


def test_detects_sample_leaks_without_shuffle(spark, sample_dir):
    passages = [row["text"] for row in read(sample_dir, "benchmark")]
    texts = {row["doc_id"]: row["text"] for row in read(sample_dir, "documents")}
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(passage in text for passage in passages)
    }
    result = queries.benchmark_leaks(spark, sample_dir)
    flagged_ids = {
        doc_id for (doc_id,) in rows(result.filter("contaminated"), "doc_id")
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids - exact_match_ids) <= len(exact_match_ids) / 10
    )
    assert "Exchange" not in physical_plan(result)


def test_handles_edge_case_rows_and_empty_tables(spark, odd_docs, no_docs):
    benchmark = items(spark, [(1, generate_text("repeated")), (2, "x" * 200), (3, "")])
    actual = rows(
        decontamination.find_leaks(odd_docs, benchmark), "doc_id", "contaminated"
    )
    assert len(actual) == odd_docs.count() and sorted(
        doc_id for doc_id, contaminated in actual if contaminated
    ) == [7, 50, 50]
    assert (
        decontamination.find_leaks(odd_docs, items(spark, []))
        .filter("contaminated")
        .isEmpty()
    )
    assert decontamination.find_leaks(no_docs, benchmark).isEmpty()
