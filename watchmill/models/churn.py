"""The churn model: class-balanced logistic regression with L2 regularisation.

A fitted model is a table with one row per term, so it can be stored, queried and inspected like any
other table, and scoring needs only SQL.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame, Row

from watchmill.functions.sql import literal
from watchmill.models.churn_features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from watchmill.toolkit.frames import create_small_df, with_global_aggregates
from watchmill.toolkit.session import run_concurrently

MODEL_VERSION = "churn_logreg_v1"
RISK_TIERS = ("low", "medium", "high")
LOW_RISK_MAX_SCORE = 0.33
MEDIUM_RISK_MAX_SCORE = 0.66

MAX_ITERATIONS = 1000


class UntrainableError(ValueError):
    """Raised when a model cannot be fitted to the training data."""


@dataclass(frozen=True)
class _Term:
    feature: str
    user_count: int
    category: str = ""
    center: float | None = None
    spread: float | None = None


def fit(training: DataFrame) -> DataFrame:
    """Fit the model and return its terms: intercept, numeric features and observed categories.

    Minimises the class-balanced total log loss plus half the sum of squared coefficients.
    Numeric features are standardised first. ``training`` is scanned several times.
    """
    spark = training.sparkSession
    stats, categorical_terms = run_concurrently(
        spark,
        lambda: _compute_training_stats(training),
        lambda: _build_categorical_terms(training),
    )
    if not 0 < stats.churners < stats.users:
        raise UntrainableError(
            "the training users must include both churners and others"
        )
    numeric_terms = [
        _Term(name, stats.users, **stats[name].asDict()) for name in NUMERIC_FEATURES
    ]
    lr_model = LogisticRegression(
        labelCol="churn",
        weightCol="weight",
        family="binomial",
        # Spark averages the loss, so the penalty must also be divided by the total weight.
        regParam=1 / stats.users,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    ).fit(_build_training_examples(training, stats, numeric_terms, categorical_terms))
    terms = [_Term("intercept", stats.users), *numeric_terms, *categorical_terms]
    weights = zip(
        terms, [lr_model.intercept, *lr_model.coefficients.toArray()], strict=True
    )
    model = create_small_df(
        spark, (asdict(term) | {"coefficient": weight} for term, weight in weights)
    )
    return model.selectExpr(
        "feature", "category", "coefficient", "center", "spread", "user_count"
    )


def score(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``probability``, ``churn_probability`` (rounded to 5 decimals) and ``risk_tier``.

    Categories not seen in training contribute nothing to the score.
    """
    numeric_terms = {
        f"{name}_term": f"max(IF(feature = '{name}', struct(coefficient, center, spread), NULL))"
        for name in ("intercept", *NUMERIC_FEATURES)
    }
    joined = with_global_aggregates(features, model, **numeric_terms)
    logit_terms = ["intercept_term.coefficient"]
    for name in NUMERIC_FEATURES:
        term = f"{name}_term"
        logit_terms.append(
            f"{term}.coefficient * ({name} - {term}.center) / {term}.spread"
        )
    for name in CATEGORICAL_FEATURES:
        categories = model.filter(f"feature = '{name}'")
        coefficients = categories.selectExpr(
            f"category AS {name}", f"coefficient AS {name}_effect"
        )
        joined = joined.join(coefficients, name, "left")
        logit_terms.append(f"coalesce({name}_effect, 0)")
    probability = f"1 / (1 + exp(-({' + '.join(logit_terms)})))"
    return joined.selectExpr(
        *features.columns, f"{probability} AS probability"
    ).selectExpr(
        "*",
        "round(probability, 5) AS churn_probability",
        f"{risk_tier('probability')} AS risk_tier",
        f"{literal(MODEL_VERSION)} AS model_version",
    )


def risk_tier(probability: str) -> str:
    return f"""
        CASE WHEN {probability} <= {LOW_RISK_MAX_SCORE}D THEN 'low'
             WHEN {probability} <= {MEDIUM_RISK_MAX_SCORE}D THEN 'medium' ELSE 'high' END
    """


def _compute_training_stats(users: DataFrame) -> Row:
    """Return the user and churner counts, and the mean and scale of each numeric feature."""
    scaling_exprs = (
        f"""struct(avg(double({name})) AS center,
            IF(min({name}) = max({name}), 1D, stddev_pop({name})) AS spread) AS {name}"""
        for name in NUMERIC_FEATURES
    )
    return users.selectExpr(
        "count(*) AS users", "count_if(churn = 1) AS churners", *scaling_exprs
    ).first()


def _build_categorical_terms(users: DataFrame) -> list[_Term]:
    """Collect one term per distinct category, bounded by the number of model coefficients."""
    unpivoted = users.unpivot([], list(CATEGORICAL_FEATURES), "feature", "category")
    counts = unpivoted.groupBy("feature", "category").count().collect()
    return [
        _Term(feature, count, category) for feature, category, count in sorted(counts)
    ]


def _build_training_examples(
    users: DataFrame,
    stats: Row,
    numeric_terms: Sequence[_Term],
    categorical_terms: Sequence[_Term],
) -> DataFrame:
    """Build each user's label, class weight and sparse feature vector (in term order)."""
    class_size = f"IF(churn = 1, {stats.churners}D, {stats.users - stats.churners}D)"
    category_tokens = ", ".join(
        f"concat('{name}=', {name})" for name in CATEGORICAL_FEATURES
    )
    prepared = users.selectExpr(
        "churn",
        f"{stats.users} / (2 * {class_size}) AS weight",
        f"array({category_tokens}) AS tags",
        *(
            f"({t.feature} - {t.center!r}D) / {t.spread!r}D AS {t.feature}"
            for t in numeric_terms
        ),
    )
    encoder = CountVectorizerModel.from_vocabulary(
        [f"{term.feature}={term.category}" for term in categorical_terms],
        "tags",
        "indicators",
    )
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, "indicators"], outputCol="features"
    )
    return assembler.transform(encoder.transform(prepared))
