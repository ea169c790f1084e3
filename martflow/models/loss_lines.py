"""Classifier of money-losing order lines.

Lines are deduplicated by row_id and kept when profit and discount are plain
decimals and quantity is an integer.  The label is ``profit < 0``.  Features are the
line's category, sub-category, ship mode, segment, region (one-hot encoded),
discount and quantity; profit and sales never enter the features.  A gradient
boosted tree ensemble learns the interactions (discount thresholds differ by
product family).  Training and scoring are distributed MLlib stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.checks import decimal_value, integer_value
from martflow.operators.retail import dedupe_order_lines
from martflow.session import fresh_dir

CATEGORICAL = ["category", "sub_category", "ship_mode", "segment", "region"]
NUMERIC = ["discount", "quantity"]
# Training keeps its lines in memory, where they take far more room than in a file.
TASK_LINES = 250_000


def usable_lines(order_lines: DataFrame) -> DataFrame:
    """One row per row_id with valid profit, discount and quantity, and the loss label."""
    used = order_lines.select("row_id", *CATEGORICAL, *NUMERIC, "profit")
    typed = dedupe_order_lines(used).select(
        "row_id", *CATEGORICAL,
        decimal_value("discount").cast("double").alias("discount"),
        integer_value("quantity").cast("double").alias("quantity"),
        decimal_value("profit").alias("profit"))
    return (typed.where(F.col("profit").isNotNull() & F.col("discount").isNotNull() & F.col("quantity").isNotNull())
            .withColumn("label", (F.col("profit") < 0).cast("double")))


def holdout(row_id: str = "row_id", folds: int = 5) -> F.Column:
    """Held-out lines: row ids divisible by ``folds``."""
    return F.pmod(F.col(row_id), F.lit(folds)) == 0


def _pipeline(max_iter: int, max_depth: int, seed: int) -> Pipeline:
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                        outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                        seed=seed)
    return Pipeline(stages=[idx, enc, vec, gbt])


def _labelled(lines: DataFrame) -> DataFrame:
    # Category values become one-hot attribute names, which may not be empty.
    for c in CATEGORICAL:
        v = F.col(c)
        lines = lines.withColumn(c, F.when(v.isNull(), "(missing)").when(v == "", "(empty)").otherwise(v))
    return lines


def train(lines: DataFrame, max_iter: int = 10, max_depth: int = 4, seed: int = 7) -> PipelineModel:
    return _pipeline(max_iter, max_depth, seed).fit(_labelled(lines))


def score(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """(row_id, p_loss, is_loss) for ``lines``."""
    lines = _labelled(lines)
    p = vector_to_array(F.col("probability"))[1]
    return (model.transform(lines)
            .select("row_id", p.alias("p_loss"))
            .withColumn("is_loss", F.col("p_loss") >= 0.5))


def spread(lines: DataFrame) -> DataFrame:
    """The lines in partitions of about ``TASK_LINES`` or fewer, however small their files are."""
    parts = max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // TASK_LINES))
    return lines.select("row_id", *CATEGORICAL, *NUMERIC, "label").repartition(parts, "row_id")


def loss_line_classifier(order_lines: DataFrame) -> DataFrame:
    """Train on lines whose row_id is not divisible by 5 and score the held-out ones.

    The prepared lines are written once to the shared folder, since training reads them
    many times.
    """
    path = fresh_dir(order_lines.sparkSession, "loss-lines")
    usable_lines(order_lines).write.parquet(path)
    lines = order_lines.sparkSession.read.parquet(path)
    model = train(spread(lines.where(~holdout())))
    return score(model, lines.where(holdout()))
