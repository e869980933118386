"""A two-part model of next-period churn probability and spend conditional on purchasing.

Both parts are regressions on ``log1p``-transformed features, which reduces their skew.
"""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, exp, log

from worthcast.errors import NotEnoughCustomersError
from worthcast.models.holdout import require_min_customers
from worthcast.operators.features import FEATURES


def with_churn_label(customers: DataFrame) -> DataFrame:
    """Add ``churned``, which is true for customers with zero future revenue."""
    return customers.withColumn("churned", col("future_clv") == 0)


def fit_churn(train_df: DataFrame) -> PipelineModel:
    """Fit an unregularized logistic regression to predict ``churned``."""
    require_min_customers(train_df.count())
    estimator = LogisticRegression(
        family="binomial", regParam=0.0, maxIter=300, tol=1e-12
    )
    return _build_log_feature_pipeline(estimator).fit(
        train_df.withColumn("label", col("churned").cast("double"))
    )


def predict_churn(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Add ``churn_probability``."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(customers).select(
        *customers.columns, probability.alias("churn_probability")
    )


def fit_spend(train_df: DataFrame) -> PipelineModel:
    """Fit a model of ``spend_if_active``, the expected future revenue of customers who do not churn.

    Fits least squares on log revenue, then corrects the retransformation bias with Duan's smearing factor, the mean
    ratio of actual to predicted spend. Unlike a gamma regression, this cannot diverge on widely dispersed amounts.
    """
    buyers = train_df.filter(~col("churned")).withColumn("label", log("future_clv"))
    if buyers.isEmpty():
        raise NotEnoughCustomersError(
            "no training customer bought again, so there is no spend to learn from"
        )
    log_model = _build_log_feature_pipeline(LinearRegression()).fit(buyers)
    smearing = (
        log_model.transform(buyers)
        .agg(avg(exp(col("label") - col("prediction"))))
        .first()[0]
    )
    back_transform = SQLTransformer(
        statement=f"SELECT *, {smearing!r}D * exp(prediction) AS spend_if_active FROM __THIS__"
    )
    return PipelineModel([*log_model.stages, back_transform])


def predict_expected_value(
    churn_model: PipelineModel, spend_model: PipelineModel, customers: DataFrame
) -> DataFrame:
    """Add ``churn_probability``, ``spend_if_active`` and ``expected_clv`` (spend times purchase probability).

    Back-transforming a log-scale prediction severely underestimates mean revenue, especially when many customers have
    zero revenue. This product estimates the mean directly, so it can be summed for budgeting.
    """
    columns = [*customers.columns, "churn_probability", "spend_if_active"]
    predictions = spend_model.transform(predict_churn(churn_model, customers)).select(
        columns
    )
    return predictions.withColumn(
        "expected_clv", (1 - col("churn_probability")) * col("spend_if_active")
    )


def _build_log_feature_pipeline(estimator: Estimator) -> Pipeline:
    log_exprs = {f"log_{name}": f"log1p({name}) AS log_{name}" for name in FEATURES}
    log_transform = SQLTransformer(
        statement=f"SELECT *, {', '.join(log_exprs.values())} FROM __THIS__"
    )
    return Pipeline(
        stages=[
            log_transform,
            VectorAssembler(inputCols=list(log_exprs), outputCol="features"),
            estimator,
        ]
    )
