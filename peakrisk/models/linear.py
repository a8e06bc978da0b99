"""Linear and logistic models: fitted by MLlib, stored as a small table, and scored as a plain column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakrisk.storage import Location, save


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], family: str, penalty: float
    ) -> "LinearModel":
        """Fit an L2-regularized model. ``family`` is gaussian for a continuous ``label``, binomial for a 0/1 one."""
        train_df = df.select(
            "label", array_to_vector(F.array(*feature_cols)).alias("features")
        )
        model = GeneralizedLinearRegression(family=family, regParam=penalty).fit(
            train_df
        )
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, folder: Location) -> "LinearModel":
        return cls(**folder.spark.read.parquet(folder.uri).first().asDict())

    def save(self, folder: Location) -> None:
        map_args = (F.lit(item) for pair in self.weights.items() for item in pair)
        weights = F.create_map(*map_args).cast("map<string, double>")
        single_row_df = folder.spark.range(1, numPartitions=1)
        save(
            single_row_df.select(
                F.lit(self.intercept).alias("intercept"), weights.alias("weights")
            ),
            folder,
        )

    def response(self) -> Column:
        """Return the linear predictor: the prediction for a gaussian model, or the log odds for a binomial model."""
        return sum(
            (F.col(name) * weight for name, weight in sorted(self.weights.items())),
            F.lit(self.intercept),
        )
