"""Learn text field weights from relevance judgments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    lit,
    size,
    struct,
)

from facetframe.collection import Collection
from facetframe.functions.text import tokens
from facetframe.operators.joins import LookupTable, any_of_table
from facetframe.scratch import checkpoint
from facetframe.sources.store import StoredTable

MATCH_COUNTS_COLUMN = "matches"
_REGULARISATION = 1e-3


@dataclass(frozen=True)
class FieldWeights:
    """Per-field coefficients: the increase in the log-odds of relevance for each matched query term.

    ``weights`` can be passed to a search as ``field_weights``.
    """

    weights: Mapping[str, float]
    intercept: float = 0.0

    def score(self) -> Column:
        """Return the log-odds of relevance for rows produced by :func:`with_match_counts`."""
        weighted_counts = (
            col(MATCH_COUNTS_COLUMN)[name] * weight
            for name, weight in self.weights.items()
        )
        return sum(weighted_counts, lit(self.intercept))

    def save(self, table: StoredTable) -> None:
        """Commit the weights to ``table`` as the latest version."""
        table.note(field_weights=asdict(self))

    @classmethod
    def load(cls, table: StoredTable) -> FieldWeights:
        return cls(**table.snapshot().notes["field_weights"])


def with_match_counts(
    pairs_df: DataFrame, query_col: str, collection: Collection, fields: Sequence[str]
) -> DataFrame:
    """Add per-field counts of distinct matching query terms to each pair of query text and document key.

    Pairs whose document does not exist are dropped. Each document is tokenized once, even if it has many judgments.
    """
    key, space = collection.key, lit(" ")
    token_cols = {
        f"_words{i}": array_distinct(collection.field(name).tokens())
        for i, name in enumerate(fields)
    }
    judged_df = any_of_table(collection, key, pairs_df.select(key)).docs
    judged_df = judged_df.select(
        key,
        *(
            concat_ws(" ", space, terms, space).alias(alias)
            for alias, terms in token_cols.items()
        ),
    )

    def count_matching_terms(token_col: str) -> Column:
        query_terms = array_distinct(tokens(col(query_col)))
        return size(
            F.filter(
                query_terms,
                lambda term: col(token_col).contains(concat(space, term, space)),
            )
        )

    match_counts = struct(
        *(
            count_matching_terms(alias).alias(name)
            for alias, name in zip(token_cols, fields)
        )
    )
    return (
        LookupTable(judged_df, [key])
        .join(pairs_df)
        .withColumn(MATCH_COUNTS_COLUMN, match_counts)
        .drop(*token_cols)
    )


def fit_field_weights(examples_df: DataFrame, label_col: str) -> FieldWeights:
    """Fit a logistic regression of the boolean ``label_col`` on the match counts, ignoring unlabeled rows.

    Identical examples are aggregated first, so training iterates over a small set of weighted rows. If either
    class is missing, no model can be fitted and every field gets a weight of 1.
    """
    fields = examples_df.schema[MATCH_COUNTS_COLUMN].dataType.names
    counts_df = checkpoint(
        examples_df.dropna(subset=label_col)
        .groupBy(MATCH_COUNTS_COLUMN, label_col)
        .count()
    )
    if counts_df.select(label_col).distinct().count() < 2:
        return FieldWeights(dict.fromkeys(fields, 1.0))
    training_df = counts_df.select(
        array_to_vector(
            array(*(col(MATCH_COUNTS_COLUMN)[name].cast("double") for name in fields))
        ).alias("features"),
        col(label_col).cast("double").alias("label"),
        col("count").cast("double").alias("weight"),
    )
    model = LogisticRegression(weightCol="weight", regParam=_REGULARISATION).fit(
        training_df
    )
    return FieldWeights(
        dict(zip(fields, map(float, model.coefficients))), model.intercept
    )
