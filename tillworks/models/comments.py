"""Detect negative review comments with a bag-of-words naive Bayes classifier."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, lower, regexp_extract_all

MAX_NEGATIVE_RATING = 2

# A term is a word, an emoji or other symbol, or one character of a script written without spaces.
UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
)
TERM_PATTERN = (
    rf"[{UNSPACED_SCRIPTS}\p{{So}}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPTS}]]+"
)

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_FEATURES = 2**18


def label_commented_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews with a non-blank comment, adding an ``is_negative`` label derived from the rating."""
    return reviews.filter("trim(comment) != ''").withColumn(
        "is_negative", col("rating") <= MAX_NEGATIVE_RATING
    )


def _with_features(comments: DataFrame) -> DataFrame:
    """Add hashed term features. Counts are binary, so repeated terms in a long comment get no extra weight."""
    tokenized = comments.withColumn(
        "terms", regexp_extract_all(lower("comment"), lit(TERM_PATTERN), 0)
    )
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    ).transform(tokenized)


@dataclass(frozen=True)
class CommentModel:
    """A sentiment classifier that falls back to the smoothed negative rate if the training data lacks either class."""

    classifier: NaiveBayesModel | None
    negative_share: float

    @classmethod
    def fit(cls, comments: DataFrame) -> "CommentModel":
        """Fit on the output of ``label_commented_reviews``, which is scanned several times."""
        total_count, negative_count = comments.agg(
            count("*"), count_if("is_negative")
        ).first()
        negative_share = (negative_count + 1) / (total_count + 2)
        if negative_count in (0, total_count):
            return cls(None, negative_share)
        labelled = _with_features(comments).withColumn(
            "label", col("is_negative").cast("double")
        )
        return cls(NaiveBayes().fit(labelled), negative_share)

    def score(self, comments: DataFrame) -> DataFrame:
        """Add the ``probability`` that each ``comment`` is negative."""
        if self.classifier is None:
            return comments.withColumn("probability", lit(self.negative_share))
        scored = self.classifier.transform(_with_features(comments))
        return scored.select(
            *comments.columns,
            vector_to_array(col("probability"))[1].alias("probability"),
        )
