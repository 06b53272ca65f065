"""An interpretable quality classifier: an additive model over structural text features."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from tillroll.llm.frames import select_id_and_text
from tillroll.llm.text_measures import FEATURES, feature_matrix
from tillroll.llm.words import row_slices
from tillroll.scale.scratch import staged

DEFAULT_BOOSTING = BoostingParams()


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``FEATURES`` of each full text, staged for fitting and scoring.

    Features depend only on ``text``. Null or empty text yields all zeros.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in row_slices(batches):
            yield pa.record_batch(
                [rows["doc_id"], *feature_matrix(texts).T], ["doc_id", *FEATURES]
            )

    schema = ", ".join(["doc_id long", *(f"{name} double" for name in FEATURES)])
    return staged(select_id_and_text(docs).mapInArrow(extract_features, schema))


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    boosting: BoostingParams = DEFAULT_BOOSTING,
) -> AdditiveModel:
    """Fit ``labels.quality`` on a hash-based sample of at most ``max_rows`` labelled documents.

    Labels with a null id, or a quality other than 0 or 1, are ignored. Multiple labels for one
    document are averaged. With no labels, every score is 0.5.
    """
    mean_labels = (
        labels.select("doc_id", F.col("quality").cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sample_key = F.xxhash64("doc_id", *FEATURES) / 2.0**64 + 0.5
    examples = staged(
        features.join(staged(mean_labels), "doc_id").withColumn("draw", sample_key)
    )
    # Downsample first so the final sort and limit stay small, regardless of the number of tasks.
    downsampled = examples.filter(
        F.col("draw") <= 2 * max_rows / max(examples.count(), 1)
    )
    sample = downsampled.orderBy("draw").limit(max_rows).toArrow()
    return fit_additive_model(
        _to_feature_matrix(sample), sample["label"].to_numpy(), boosting
    )


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, P(quality = 1), for each row of ``extract_text_features``.

    Duplicate rows, null ids and empty texts are scored normally; identical texts get equal scores.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.probabilities(_to_feature_matrix(batch))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return features.mapInArrow(score_batches, "doc_id long, score double")


def _to_feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.array([rows[name].to_numpy() for name in FEATURES]).T
