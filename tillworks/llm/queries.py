"""Jobs that run each operator, with its production settings, on the tables of a corpus directory.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each as ``NAME.parquet``. A job reads only the tables it needs.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, octet_length, sha2, size

from tillworks.llm import (
    bpe,
    decontamination,
    jaccard,
    language,
    main_text,
    packing,
    pseudo_likelihood,
    quality,
    sharding,
    toxicity,
)
from tillworks.llm.frames import sanitize_text
from tillworks.session import apply_job_settings
from tillworks.sources.scratch import materialize, new_scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return apply_job_settings(spark).read.parquet(
        f"{folder.rstrip('/')}/{name}.parquet"
    )


def load_reference_query(name: str) -> str:
    """Load the DuckDB SQL that defines the named job's expected result with default arguments."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in ``fold``, using a CRC32 split that any tool can reproduce. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = 2048,
    ranks_file: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences, write them to a new directory and return the written rows."""
    sequences_df = packing.pack(
        read_table(spark, data_dir, "documents"),
        bpe.Vocabulary.load(ranks_file),
        length,
    )
    return packing.write_packed(
        sequences_df, output_dir or new_scratch_path(spark, "packed")
    )


def similar_documents(
    spark: SparkSession, data_dir: str, words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Label each document with the lowest id in its connected component of near-duplicates."""
    return jaccard.find_similar_groups(
        read_table(spark, data_dir, "documents"),
        jaccard.SimilarityConfig(words, threshold),
    )


def likelihood_scores(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Train a masked language model on all documents and score each one by pseudo-likelihood."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = pseudo_likelihood.score(docs, pseudo_likelihood.fit(docs, seed=seed))
    return scored_df.select("doc_id", "n_tokens", "log_likelihood", "pseudo_perplexity")


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Shuffle documents into shards of equal row counts and return each document's shard, slot, size and checksum."""
    entries_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(sanitize_text()).cast("bigint") + 1).alias("size"),
        crc32(sanitize_text()).alias("text_crc32"),
    )
    sharded_df = sharding.assign_shards(
        materialize(entries_df), shards, seed, tiebreak="text_crc32"
    )
    return sharded_df.selectExpr(
        *entries_df.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def token_digests(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count with checksums of the token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(ranks_file)
    decoded_df = bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    )
    return decoded_df.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_documents: int = 30_000
) -> DataFrame:
    """Score each document for toxicity. A fifth of the labels is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    model = toxicity.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out), max_documents
    )
    return toxicity.score(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def language_predictions(
    spark: SparkSession, data_dir: str, max_documents: int = 20_000
) -> DataFrame:
    """Predict the language of each document. A quarter of the documents is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    predictions_df = language.identify_language(
        docs, language.fit(docs.filter(~is_held_out), max_documents)
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flag whether to keep it after removing its source's boilerplate."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = quality.apply_rules(read_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_chars",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark passages, and return the match locations."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark_df).select(
        "doc_id", "contaminated", "matches"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))
