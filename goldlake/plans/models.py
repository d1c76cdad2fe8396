"""A model of gold surges from macro predictors.

``gold_surge_classifier`` learns, from the macro-predictor view, the
probability that gold's forward 21-row return exceeds 5 percent.  Features
are the stored macro values and gold's trailing return; the split is
chronological (the earliest ``train_fraction`` of dates train, the rest are
held out), and a date whose outcome is only known in the held-out period teaches
nothing, so no future information reaches the model.  Training is Spark
ML's distributed logistic regression; every row of the view gets a
probability, including the newest dates whose outcome is not known yet.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldlake import config as C
from goldlake.functions.columns import pct_change
from goldlake.operators.timeseries import ordered
from goldlake.plans.market_frame import Staged
from goldlake.plans.views import macro_predictors_from
from goldlake.session import shared_dir

FEATURES = ["fed_rate", "treasury_10y", "treasury_2y", "real_rate_calc", "yield_curve_10y2y", "inflation_yoy",
            "unemployment", "gold_return_1m"]


def labelled_predictors(st: Staged, rows: int = C.RETURN_ROWS) -> DataFrame:
    mp = macro_predictors_from(st)
    w = ordered((), "indicator_date")
    fwd = pct_change(F.lead("gold_price", rows).over(w), F.col("gold_price"))
    return mp.select("indicator_date", *FEATURES, fwd.alias("fwd_return"), F.lead("indicator_date", rows).over(w).alias("known_on"),
                     F.when(fwd.isNotNull(), (fwd > F.lit(C.SURGE_PCT)).cast("double")).alias("label"))


def gold_surge_classifier(spark: SparkSession, source_dir: str, train_fraction: float = 0.7,
                          reg_param: float = 0.01) -> DataFrame:
    """Probability of a 5 percent forward gold surge for every macro-predictor date, with its split."""
    data = labelled_predictors(Staged(spark, source_dir))
    day = F.datediff(F.col("indicator_date"), F.lit("1970-01-01"))
    cut = data.filter(F.col("label").isNotNull()).select(day.cast("double").alias("d")) \
        .approxQuantile("d", [train_fraction], 0.001)
    cut_day = cut[0] if cut else 0.0
    data = data.withColumn("split", F.when(day <= F.lit(cut_day), F.lit("train")).otherwise(F.lit("test")))
    # The optimiser iterates over the training rows; a reliable checkpoint in the
    # shared folder keeps each pass from recomputing the window lineage.
    shared_dir(spark)
    data = data.checkpoint()
    imputed = [f"{c}_filled" for c in FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=30),
    ])
    known = F.datediff(F.col("known_on"), F.lit("1970-01-01")) <= F.lit(cut_day)
    train = data.filter(known & F.col("label").isNotNull())
    model = pipeline.fit(train)
    scored = model.transform(data)
    return scored.select("indicator_date", "split", "fwd_return", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("probability"))
