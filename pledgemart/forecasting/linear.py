"""Linear models that are fitted with Spark ML, stored as a table and applied as an expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgemart.sources.local import create_local_df
from pledgemart.sources.stored import StoredTable

FeatureColumns = Mapping[str, Column]

_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per named feature."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: FeatureColumns,
        estimator: GeneralizedLinearRegression,
    ) -> LinearModel:
        """Fit on all rows. Each iteration aggregates only a small matrix, whatever the row count."""
        vector = array_to_vector(
            F.array(*(column.cast("double") for column in features.values()))
        )
        fitted_model = estimator.fit(train_df.withColumn("features", vector))
        weights = dict(
            zip(features, map(float, fitted_model.coefficients), strict=True)
        )
        return cls(fitted_model.intercept, weights)

    @classmethod
    def load(cls, table: StoredTable) -> LinearModel:
        """Load the model most recently saved to the table."""
        weights = dict(table.read().collect())
        return cls(weights.pop(_INTERCEPT), weights)

    def save(self, table: StoredTable) -> None:
        """Save the model as one row per weight."""
        rows = {_INTERCEPT: self.intercept, **self.weights}.items()
        table.replace(create_local_df(table.spark, rows, "input", "weight"))

    def score(self, features: FeatureColumns) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (weight * features[name] for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))
