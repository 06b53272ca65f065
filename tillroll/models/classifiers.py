"""Binary classifiers for checks, using logistic regression.

The features are the store, the time and a binned count of each product type. Checks with identical
features and label are aggregated into one weighted row, so training set size plateaus as data grows.
"""

import warnings
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import column_exprs, sql_literals, aliased_columns
from tillroll.functions.dates import day_group
from tillroll.models.holdout import Holdout
from tillroll.scale.scratch import checkpointed, staged
from tillroll.schemas import HEADER_COLUMNS
from tillroll.vocabulary import ALACARTE, CHANNELS, PACKAGE, PRODUCT_TYPES, UNDEFINED

TEST_DAYS = 14

NUM_FEATURES = 2**14

# L2 regularization strength, in number of checks: the evidence needed to move a coefficient.
PRIOR_STRENGTH = 10
DEFAULT_ITERATIONS = 200

_USED_COLUMNS = ("check_id", *HEADER_COLUMNS, *PRODUCT_TYPES)


def count_bin(units: str) -> str:
    """Return SQL that bins a unit count: one bin each for 0 to 4, then log2 bins (5-8, 9-16, ...)."""
    return f"int(ceil(IF({units} <= 4, greatest({units}, 0D), 2 + log2({units}))))"


def _with_probability(
    train_df: DataFrame,
    label: str,
    score_df: DataFrame,
    types: Sequence[str],
    max_iterations: int,
) -> DataFrame:
    """Add the training ``base_rate`` and predicted ``probability`` of the SQL condition ``label``."""
    count_bins = {f"{name}_count": count_bin(name) for name in types}
    feature_columns = column_exprs(**count_bins, day_group=day_group("business_date"))
    examples = checkpointed(
        train_df.withColumns(feature_columns)
        .groupBy(
            "store",
            "hour",
            *feature_columns,
            *aliased_columns(label=f"double({label})"),
        )
        .agg(*aliased_columns(weight="count(*)"))
    )
    num_checks, num_positives = examples.selectExpr(
        "sum(weight)", "sum(weight * label)"
    ).first()
    base_rate = num_positives / num_checks if num_checks else 0.0
    score_df = score_df.withColumn("base_rate", F.lit(base_rate))
    if base_rate in (0, 1):
        return score_df.withColumn("probability", F.col("base_rate"))

    feature_terms = [
        *("store", "hour", "day_group", *count_bins),
        *(f"{a}, {b}" for a, b in combinations(count_bins, 2)),
        *(f"hour DIV 3, {column} > 0" for column in count_bins),
        ", ".join(f"{column} > 0" for column in count_bins),
    ]
    hash_exprs = ", ".join(f"hash({i}, {term})" for i, term in enumerate(feature_terms))
    encoder = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES
    )

    def encode(df: DataFrame) -> DataFrame:
        return encoder.transform(
            df.withColumns(column_exprs(traits=f"array({hash_exprs})"))
        )

    model = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_STRENGTH / num_checks,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    ).fit(encode(examples))
    if model.summary.totalIterations >= max_iterations:
        message = (
            f"the model of {label} had not converged after {max_iterations} iterations"
        )
        warnings.warn(message, RuntimeWarning, stacklevel=3)
    return model.transform(encode(score_df.withColumns(feature_columns))).withColumn(
        "probability", vector_to_array(F.col("probability"))[1]
    )


def predict_dessert_probability(
    checks: DataFrame, max_iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Predict the dessert probability of each recent Alacarte check, ignoring its dessert lines.

    Training stops on convergence, or with a warning after ``max_iterations``.
    """
    checks = staged(checks.filter(f"order_type = '{ALACARTE}'").select(*_USED_COLUMNS))
    holdout = Holdout.latest(checks, TEST_DAYS)
    train_df = checks.filter(holdout.is_training)
    test_df = checks.filter(holdout.is_test)
    other_types = [name for name in PRODUCT_TYPES if name != "dessert"]
    scored = _with_probability(
        train_df, "dessert > 0", test_df, other_types, max_iterations
    )
    return scored.selectExpr(
        "check_id", "dessert > 0 AS has_dessert", "base_rate", "probability"
    )


def predict_order_types(
    checks: DataFrame, max_iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Predict the channel of every Undefined check and, for evaluation, of recent labelled checks.

    Training stops on convergence, or with a warning after ``max_iterations``.
    """
    checks = staged(checks.select(*_USED_COLUMNS))
    holdout = Holdout.latest(checks, TEST_DAYS)
    is_labelled = f"order_type IN ({sql_literals(CHANNELS.values())})"
    return _with_probability(
        checks.filter(f"{is_labelled} AND {holdout.is_training}"),
        f"order_type = '{PACKAGE}'",
        checks.filter(
            f"({is_labelled} AND {holdout.is_test}) OR order_type = '{UNDEFINED}'"
        ),
        list(PRODUCT_TYPES),
        max_iterations,
    ).selectExpr(
        "check_id",
        "order_type",
        "probability AS package_probability",
        f"IF(probability >= 0.5, '{PACKAGE}', '{ALACARTE}') AS predicted_type",
    )
