"""Quality rules as native Spark expressions: repetition within a document, and lines repeated across a host.

A line shared by many documents of one host is boilerplate, such as a menu, notice or signature. Such lines
are removed, and documents with too little remaining content are rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    get,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tillworks.llm.frames import (
    fingerprint,
    let,
    sanitize_text,
    unique_column_name,
    with_struct_fields,
)
from tillworks.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document filtering and boilerplate removal.

    A document needs ``min_words`` words, of which at most ``max_repeat_percent`` may lie in repeated 5-grams.
    A line is removed if it appears in more than ``max_line_documents`` documents of its host. A line shorter
    than ``long_line_chars`` after normalization can recur by chance, so it must also appear in more than
    ``max_line_share`` of them. A document with removed lines is rejected if they make up more than
    ``max_removed_percent`` of its characters or leave fewer than ``min_chars_left``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 4
    max_line_share: float = 0.002
    max_removed_percent: int = 70
    min_chars_left: int = 40
    long_line_chars: int = 25


def apply_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Apply the quality rules to each document and remove its host's boilerplate lines. Adds these columns:

    - ``n_words``, ``word_chars`` and ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate an earlier
      line; and ``n_repeat_words``, the words in repeated 5-grams. All are computed on the original text.
    - ``base_failed``: the text is too short or too repetitive.
    - ``n_removed_lines``, ``n_removed_chars`` and ``clean_text``, the text without its boilerplate lines.
    - ``kept``: the document passed the base rules and has enough content left after boilerplate removal.

    Lines are compared by their lowercased letters and digits. Identical texts count as one document, so
    duplicates do not turn each other's lines into boilerplate; every input row still appears in the output.
    A value exactly at a threshold passes. A null text is treated as empty and fails. Null hosts are grouped as
    one host, ids are ignored, texts are never truncated, and empty input gives empty output.
    """
    key_col = unique_column_name(docs, "key")
    removal_col = unique_column_name(docs, "removal")
    host_key = xxhash64(col(host_col).cast("string"))
    document_key = fingerprint(
        concat(host_key.cast("string"), lit(" "), sanitize_text())
    )
    lines_df = materialize(
        docs.select(
            host_key.alias("host"),
            document_key.alias("key"),
            _lines(thresholds).alias("lines"),
        )
    )
    removals_df = materialize(_find_lines_to_remove(lines_df, thresholds)).toDF(
        key_col, removal_col
    )

    stats_df = with_struct_fields(
        docs.withColumn(key_col, document_key), text_statistics(sanitize_text())
    )
    joined_df = stats_df.join(removals_df, key_col, "left")
    removed_chars = col(removal_col).chars
    text_chars = col(removal_col).text_chars
    base_failed = (col("n_words") < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * col("n_words")
    )
    lacks_content = (
        100 * removed_chars > thresholds.max_removed_percent * text_chars
    ) | (text_chars - removed_chars < thresholds.min_chars_left)
    output_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~coalesce(lacks_content, lit(False)),
        "n_removed_lines": coalesce(
            array_size(col(removal_col).positions), lit(0)
        ).cast("bigint"),
        "n_removed_chars": coalesce(removed_chars, lit(0)),
        "clean_text": _remove_lines(sanitize_text(), col(removal_col).positions),
    }
    return joined_df.withColumns(output_columns).drop(key_col, removal_col)


def text_statistics(text: Column) -> Column:
    """Return a struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def build_stats(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": when(
                size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(regexp_extract_all(text, lit(WORD), 0), build_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent in O(n log n)."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = xxhash64(
            *(get(words, start + offset) for offset in range(WINDOW_WORDS))
        )
        return struct(ngram_hash.alias("content"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.content == get(ngrams, i - 1).content) | (
                ngram.content == get(ngrams, i + 1).content
            )

        return F.filter(ngrams, is_duplicate).start

    def count_covered_words(starts: Column) -> Column:
        covered_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(covered_lengths, lit(0), lambda acc, x: acc + x)

    sorted_ngrams = sort_array(
        transform(sequence(lit(0), size(words) - WINDOW_WORDS), hash_ngram)
    )
    return let(
        sort_array(let(sorted_ngrams, find_duplicate_starts)), count_covered_words
    )


def _lines(thresholds: QualityThresholds) -> Column:
    """Return a struct per line: the hash of its normalized form (null if empty), whether that is long, and its raw length."""

    def describe_line(line: Column) -> Column:
        normalized_line = trim(regexp_replace(lower(line), r"[^\p{L}\p{M}\p{N}]+", " "))

        def build_struct(normalized: Column) -> Column:
            line_hash = when(normalized != "", xxhash64(normalized))
            is_long = length(normalized) >= thresholds.long_line_chars
            return struct(
                line_hash.alias("line"),
                is_long.alias("is_long"),
                length(line).alias("chars"),
            )

        return let(normalized_line, build_struct)

    return transform(split(sanitize_text(), "\n"), describe_line)


def _find_lines_to_remove(docs: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the ``key`` of each text with boilerplate, and a struct of line positions, removed length and text length."""
    text_chars = aggregate(
        "lines.chars", lit(-1).cast("bigint"), lambda acc, chars: acc + chars + 1
    )
    lines_df = (
        docs.withColumn("text_chars", text_chars)
        .select(
            "host",
            "key",
            "text_chars",
            posexplode("lines").alias("position", "described"),
        )
        .select("host", "key", "text_chars", "position", "described.*")
        .filter("line IS NOT NULL")
    )
    host_counts_df = materialize(
        docs.groupBy("host").agg(count_distinct("key").alias("host_documents"))
    )
    line_counts_df = lines_df.groupBy("host", "line", "is_long").agg(
        count_distinct("key").alias("documents")
    )
    boilerplate_df = (
        line_counts_df.filter(col("documents") > thresholds.max_line_documents)
        .join(host_counts_df, "host")
        .filter(
            col("is_long")
            | (col("documents") > thresholds.max_line_share * col("host_documents"))
        )
    )
    removed_df = lines_df.join(
        materialize(boilerplate_df.select("host", "line")),
        ["host", "line"],
        "left_semi",
    )
    summary = struct(
        collect_list("position").alias("positions"),
        F.sum("chars").alias("chars"),
        "text_chars",
    )
    deduplicated_df = removed_df.select(
        "key", "text_chars", "position", "chars"
    ).distinct()
    return (
        deduplicated_df.groupBy("key", "text_chars")
        .agg(summary.alias("removal"))
        .drop("text_chars")
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: get(lines, position)), "\n"
        )

    return when(positions.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )
