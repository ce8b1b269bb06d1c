"""Issue type classification from ticket descriptions."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.sql import let, literal
from keyfold.functions.text import is_blank
from keyfold.plans.catalog import TICKETS
from keyfold.sources.scratch import materialize

NUM_FEATURES = 1 << 16

# Cap the model size: it has one weight per (issue type, feature) pair and is shipped to every task.
MAX_WEIGHTS = 1 << 24

_WORD = literal(r"[\p{L}\p{N}]+")


def _unigrams_and_bigrams(text: str) -> str:
    """Build a SQL expression for the word unigrams and bigrams of ``text``."""
    bigrams = "transform(_words, (_word, _i) -> concat_ws(' ', _word, coalesce(get(_words, _i + 1), '')))"
    return let(
        "_words",
        f"regexp_extract_all({text}, {_WORD}, 0)",
        f"concat(_words, {bigrams})",
    )


def predict_issue_types(
    tickets: DataFrame, split_date: date, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Train on labelled tickets created before ``split_date`` and classify all other tickets with a description.

    Uses naive Bayes over terms hashed into ``num_features`` buckets, which needs a single pass and no
    vocabulary. Raises ValueError if the model would exceed MAX_WEIGHTS (more than 256 types by default).
    """
    is_training = f"coalesce(created_at < {literal(split_date)}, false) AND NOT {is_blank('issue_type')}"
    with_text = tickets.filter(f"NOT {is_blank('description')}").selectExpr(
        "*", "lower(description) AS text"
    )
    scoring_df = with_text.filter(f"NOT ({is_training})").selectExpr(
        *TICKETS.key, "issue_type", f"{_unigrams_and_bigrams('text')} AS terms"
    )
    train_df = materialize(
        with_text.filter(is_training)
        .groupBy("issue_type", "text")
        .agg(F.expr("double(count(*)) AS weight"))
        .selectExpr("issue_type", "weight", f"{_unigrams_and_bigrams('text')} AS terms")
    )
    num_classes = train_df.selectExpr("issue_type").distinct().count()
    if num_classes * num_features > MAX_WEIGHTS:
        raise ValueError(
            f"{num_classes} issue types are too many to learn with {num_features} features"
        )
    if not num_classes:
        return scoring_df.selectExpr(
            *TICKETS.key, "issue_type", "CAST(NULL AS string) AS predicted_type"
        )
    label_indexer = StringIndexer(
        inputCol="issue_type", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    model = Pipeline(
        stages=[hashing_tf, NaiveBayes(weightCol="weight", smoothing=0.01)]
    ).fit(label_indexer.transform(train_df))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=label_indexer.labels
    )
    return label_converter.transform(model.transform(scoring_df)).selectExpr(
        *TICKETS.key, "issue_type", "predicted_type"
    )
