"""Predict a fish's genotype from sleep and movement features using MLlib multinomial logistic regression."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    min_by,
    when,
)

from statecourse.functions.times import time_bucket
from statecourse.operators.rows import where_not_null
from statecourse.operators.sleep import is_asleep
from statecourse.operators.summaries import count_by, summarise
from statecourse.protocol import (
    DISTANCE,
    FISH_ID,
    GENOTYPES,
    PHASES,
    SAMPLE_PERIOD,
    TIME,
    WAKE,
)
from statecourse.sources.scratch import materialise

# Each feature is a ratio of two sums over short tumbling windows of one fish's samples. Restlessness is
# the amount of sleep/wake mixing within windows per sleep sample, and drowsiness is the same per wake
# sample. Both measure how short the bouts are without having to sort the samples.
_MIXING_EXPR = "try_divide(asleep * awake, asleep + awake - 1)"
_FEATURE_EXPRS = {
    "sleep": ("asleep", "asleep + awake"),
    "vigour": ("log_distance", "moving"),
    "restlessness": (_MIXING_EXPR, "if(asleep + awake > 1, asleep, 0)"),
    "drowsiness": (_MIXING_EXPR, "if(asleep + awake > 1, awake, 0)"),
}
_WINDOW_DURATION = 5 * SAMPLE_PERIOD

# Pseudo-count that shrinks features based on few samples towards the training mean.
_PRIOR_SAMPLES = 20


def _get_fish_labels(samples: DataFrame) -> DataFrame:
    labels_df = summarise(
        samples,
        [FISH_ID, "genotype"],
        row_id=F.min("row_id"),
        track_id=F.min("track_id"),
    )
    first_genotype = min_by(
        "genotype", when(col("genotype").isNotNull(), col("row_id"))
    )
    return summarise(
        labels_df, [FISH_ID], genotype=first_genotype, track_id=F.min("track_id")
    )


def extract_fish_features(samples: DataFrame) -> DataFrame:
    """Return one row per fish with its first non-null ``genotype``, minimum ``track_id`` and feature sums.

    Features are computed independently of the genotype to prevent label leakage.
    """
    samples = where_not_null(samples, FISH_ID)
    is_awake = col("state") == WAKE
    log_distance = when(is_awake, log(DISTANCE))
    windowed_df = summarise(
        samples,
        [time_bucket(TIME, _WINDOW_DURATION), FISH_ID, "daytime"],
        asleep=count_if(is_asleep()).cast("double"),
        awake=count_if(is_awake).cast("double"),
        moving=count(log_distance),
        log_distance=F.sum(log_distance),
    )
    agg_exprs = {
        f"{feature}_{phase}_{suffix}": expr(
            f"coalesce(sum({term}) FILTER (WHERE daytime = '{phase}'), 0D)"
        )
        for feature, terms in _FEATURE_EXPRS.items()
        for phase in PHASES
        for suffix, term in zip(("sum", "base"), terms, strict=True)
    }
    return _get_fish_labels(samples).join(
        summarise(windowed_df, [FISH_ID], **agg_exprs), FISH_ID
    )


def _assemble_features(expressions: list[str]) -> Column:
    return array_to_vector(expr(f"array({', '.join(expressions)})")).alias("features")


def _build_deviation_exprs(train_df: DataFrame) -> list[str]:
    """Build SQL expressions for each feature's deviation from the training mean: by day, by night and overall."""
    names = [f"{feature}_{phase}" for feature in _FEATURE_EXPRS for phase in PHASES]
    mean_exprs = [
        f"zeroifnull(try_divide(sum({name}_sum), sum({name}_base))) AS {name}"
        for name in names
    ]
    means = train_df.selectExpr(*mean_exprs).first()

    def deviation_expr(*prefixes: str) -> str:
        numerator = " + ".join(
            f"{prefix}_sum - {means[prefix]:.9f}D * {prefix}_base"
            for prefix in prefixes
        )
        return f"({numerator}) / ({' + '.join(f'{prefix}_base' for prefix in prefixes)} + {_PRIOR_SAMPLES})"

    overall_exprs = [
        deviation_expr(*(f"{feature}_{phase}" for phase in PHASES))
        for feature in _FEATURE_EXPRS
    ]
    return [*map(deviation_expr, names), *overall_exprs]


@dataclass(frozen=True)
class GenotypeModel:
    """A fitted classifier and the feature expression derived from its training data."""

    features: Column
    regression: LogisticRegressionModel

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Return each fish's recorded ``genotype``, ``predicted_genotype`` and prediction ``confidence``."""
        return self.regression.transform(
            features_df.withColumn("features", self.features)
        ).select(
            FISH_ID,
            "genotype",
            lit(list(GENOTYPES))[col("prediction").cast("int")].alias(
                "predicted_genotype"
            ),
            array_max(vector_to_array("probability")).alias("confidence"),
        )


def train_genotype_model(
    features_df: DataFrame, penalty: float = 0.03
) -> GenotypeModel:
    """Train on the rows from ``extract_fish_features`` whose genotype is in ``GENOTYPES``.

    One pseudo-observation at the feature means is added per genotype, so the fit exists even if a class is absent.
    """
    labelled_df = features_df.filter(col("genotype").isin(*GENOTYPES))
    deviation_exprs = _build_deviation_exprs(labelled_df)
    features = _assemble_features(deviation_exprs)
    label = (array_position(lit(list(GENOTYPES)), col("genotype")) - 1).alias("label")
    prior_df = features_df.sparkSession.range(len(GENOTYPES), numPartitions=1)
    train_df = labelled_df.select(label, features).union(
        prior_df.select("id", _assemble_features(["0D"] * len(deviation_exprs)))
    )
    estimator = LogisticRegression(family="multinomial", regParam=penalty, tol=1e-4)
    return GenotypeModel(features, estimator.fit(materialise(train_df)))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count the fish (``n_fish``) for each pair of recorded and predicted genotype."""
    return count_by(
        where_not_null(predictions, "genotype"),
        ["genotype", "predicted_genotype"],
        "n_fish",
    )
