"""Predict query duration from resource usage and flag queries that run much longer than expected."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log1p, struct

from sparkmarts.functions.dates import load_time
from sparkmarts.plans.querylog.reports import finished

FEATURE_COLUMNS = ("read_rows", "read_bytes", "memory_usage")
DURATION_COLUMN = "query_duration_ms"
SLOW_FACTOR = 5


def fit_duration_model(training_df: DataFrame) -> PipelineModel:
    """Fit a quadratic regression of log duration on log resource usage. The fitted model adds ``expected_ms``.

    The log transform keeps large outliers from dominating the fit, and the quadratic terms capture the fixed overhead
    of small queries. Features and predictions are clamped to their range in ``training_df`` to avoid extrapolation.
    """
    bounds = training_df.agg(
        *(
            struct(F.min(name), F.max(name)).alias(name)
            for name in (*FEATURE_COLUMNS, DURATION_COLUMN)
        )
    ).first()

    def build_clamp_sql(expression: str, name: str) -> str:
        lower, upper = bounds[name]
        return f"greatest(least({expression}, {upper}), {lower})"

    log_features = {
        f"log_{name}": f"log1p({build_clamp_sql(name, name)})"
        for name in FEATURE_COLUMNS
    }
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in log_features.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(log_features), outputCol="log_work"),
        PolynomialExpansion(degree=2, inputCol="log_work", outputCol="features"),
        LinearRegression(solver="normal", regParam=1e-4),
        SQLTransformer(
            statement=f"SELECT *, {build_clamp_sql('expm1(prediction)', DURATION_COLUMN)} AS expected_ms FROM __THIS__"
        ),
    ]
    return Pipeline(stages=stages).fit(
        training_df.select(*FEATURE_COLUMNS, log1p(DURATION_COLUMN).alias("label"))
    )


def flag_slow_statements(query_log: DataFrame, learn_until: datetime) -> DataFrame:
    """Train on queries that finished before ``learn_until``, then score the later ones and flag those that are slow."""
    is_training = col("event_time") < load_time(learn_until)
    training_df = finished(query_log).filter(is_training)
    scoring_df = finished(query_log).filter(~is_training)
    if training_df.isEmpty():
        predictions = training_df.withColumn("expected_ms", lit(0.0))
    else:
        predictions = fit_duration_model(training_df).transform(scoring_df)
    is_slow = col(DURATION_COLUMN) > (col("expected_ms") + 1) * SLOW_FACTOR
    return predictions.select(
        "query_id",
        "event_time",
        DURATION_COLUMN,
        "expected_ms",
        is_slow.alias("is_slow"),
    )
