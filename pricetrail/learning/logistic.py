"""Logistic regression, fitted by MLlib and applied as a plain column expression."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.sources.tables import Table


@dataclass(frozen=True)
class LogisticModel:
    """An intercept and weights keyed by feature column. The default model always predicts 0.5."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        reg_param: float = 1e-3,
    ) -> "LogisticModel":
        """Fit to a boolean label. If a class is missing, return a smoothed intercept-only model."""
        num_positive, num_negative = train_df.agg(
            F.count_if(label_col), F.count_if(~F.col(label_col))
        ).first()
        if not num_positive or not num_negative:
            return cls(math.log((num_positive + 1) / (num_negative + 1)))
        vectors_df = train_df.select(
            array_to_vector(F.array(*feature_cols)).alias("features"),
            F.col(label_col).cast("double").alias("label"),
        )
        # With few features, Newton steps need far fewer passes over the data than L-BFGS.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=reg_param, tol=1e-2
        )
        model = estimator.fit(vectors_df)
        weights = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
        return cls(model.intercept, dict(weights))

    @classmethod
    def load(cls, table: Table) -> "LogisticModel":
        return cls(*table.read().first())

    def save(self, table: Table) -> None:
        names = F.lit(list(self.weights)).cast("array<string>")
        values = F.lit(list(self.weights.values())).cast("array<double>")
        table.replace(
            table.spark.range(1, numPartitions=1).select(
                F.lit(self.intercept).alias("intercept"),
                F.map_from_arrays(names, values).alias("weights"),
            )
        )

    def probability(self) -> Column:
        terms = (weight * F.col(name) for name, weight in sorted(self.weights.items()))
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
