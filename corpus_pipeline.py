"""Convert raw documents to token ids: filter by quality and language, deduplicate, decontaminate and tokenize.

Every stage takes a SparkSession, the previous stage's output and the corpus directory. All but the last
return the ``documents`` columns and ignore any others. Stages accept nulls in any column, duplicate rows,
texts of any length and empty tables; the underlying operators document how each case is handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size

from tillworks.llm import bpe, decontamination, jaccard, language, quality
from tillworks.llm.frames import sanitize_text
from tillworks.llm.queries import read_table
from tillworks.session import apply_job_settings
from tillworks.sources.scratch import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _read_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Apply the job settings and select the document columns. Every stage calls this so it can run standalone."""
    apply_job_settings(spark)
    return docs.select(COLUMNS)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, and drop null, short, repetitive and boilerplate-heavy texts."""
    filtered_df = quality.apply_rules(_read_documents(spark, docs)).filter("kept")
    cleaned_columns = {
        "text": col("clean_text"),
        "n_chars": length("clean_text").cast("bigint"),
    }
    return filtered_df.withColumns(cleaned_columns).select(COLUMNS)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or of ambiguous language, and fill in ``lang`` where it is null.

    The classifier is trained on the labeled documents. If there are none, all documents are kept.
    """
    docs = _read_documents(spark, docs)
    model = language.fit(docs)
    if not model.languages:
        return docs
    filtered_df = language.identify_language(docs, model).filter(
        (col("lang_pred") != language.UNDETERMINED) & ~col("ambiguous")
    )
    return filtered_df.withColumn("lang", coalesce("lang", "lang_pred")).select(COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each group of exact or near duplicates (five-word shingles, Jaccard similarity >= 0.8)."""
    return jaccard.drop_near_duplicates(
        _read_documents(spark, docs), jaccard.SimilarityConfig(words=5, threshold=0.8)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    annotated_df = decontamination.find_leaks(
        _read_documents(spark, docs), read_table(spark, sf_dir, "benchmark")
    )
    return annotated_df.filter(~col("contaminated")).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``; ``round_trip`` flags whether they decode back to the sanitized text."""
    vocabulary = bpe.Vocabulary.load()
    decoded_df = bpe.decode(
        bpe.encode(_read_documents(spark, docs), vocabulary), vocabulary
    )
    return decoded_df.select(
        *(name for name in COLUMNS if name != "text"),
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == sanitize_text().cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
