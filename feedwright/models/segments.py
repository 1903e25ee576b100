"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
)

from feedwright.environment import Environment
from feedwright.marketing.buyers import compute_rfm
from feedwright.models.store import save_model
from feedwright.periods import PERIOD_END
from feedwright.scratch import materialize
from feedwright.sources import Sources

_MEASURES = ("recency_days", "frequency", "monetary")


def _log_transform_measures() -> list[Column]:
    return [expr(f"log1p(greatest({measure}, 0))") for measure in _MEASURES]


@dataclass(frozen=True)
class SegmentationModel:
    """The feature scaling parameters and cluster centroids needed for scoring."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, buyers: DataFrame, segments: int, seed: int = 1
    ) -> tuple[SegmentationModel, dict]:
        """Cluster buyers with k-means. Return the model and metrics, including the within-cluster share of variance."""
        row_count, means, stddevs = buyers.agg(
            count("*"),
            array(*map(avg, _log_transform_measures())),
            array(*map(stddev_pop, _log_transform_measures())),
        ).first()
        scaler = cls(means, stddevs, [])
        points = buyers.select(array(*scaler.point()).alias("point"))
        distinct_sample = points.distinct().take(segments + 1)
        if len(distinct_sample) <= segments:
            return replace(
                scaler, centres=sorted(row.point for row in distinct_sample)
            ), {"rows": row_count, "unexplained": 0.0}
        vectors = points.select(array_to_vector(col("point")).alias("features"))
        fitted = KMeans(k=segments, seed=seed, maxIter=100, tol=0.01).fit(vectors)
        unexplained_variance = fitted.summary.trainingCost / (
            row_count * sum(map(bool, stddevs))
        )
        centres = sorted(centre.tolist() for centre in fitted.clusterCenters())
        return replace(scaler, centres=centres), {
            "rows": row_count,
            "unexplained": unexplained_variance,
        }

    def point(self) -> list[Column]:
        measure_stats = zip(_log_transform_measures(), self.means, self.deviations)
        return [
            (value - mean) / stddev if stddev else lit(0.0)
            for value, mean, stddev in measure_stats
        ]

    def segment(self) -> Column:
        """Return the index of the nearest centroid. Segment 0 contains the most recent buyers."""
        point = self.point()
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(point, centre))
                for centre in self.centres
            )
        )
        nearest = (
            array_position(distances, array_min(distances)) - 1
            if self.centres
            else lit(None)
        )
        return nearest.cast("int")


def customer_segments(
    spark: SparkSession,
    folder: str,
    as_of: date = PERIOD_END.date(),
    segments: int = 5,
    environment: Environment | None = None,
) -> DataFrame:
    """Train and save a segmentation model, and return every buyer with their segment."""
    buyers = materialize(compute_rfm(Sources(spark, folder), as_of), "buyers")
    model, metrics = SegmentationModel.fit(buyers, segments)
    save_model(
        spark,
        environment or Environment.scratch(spark),
        "segments",
        asdict(model),
        metrics,
    )
    return buyers.withColumn("segment", model.segment())
