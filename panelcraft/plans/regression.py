"""Elastic-net linear regression on labelled sparse rows, and its diagnostics.

The training rows are the valid lines of a LIBSVM text table; the fit is
MLlib's ``LinearRegression`` (at most 10 iterations, regParam 0.3,
elasticNetParam 0.8, intercept fitted and unpenalised, features
standardised).  Lines are parsed once and written to the checkpoint folder, as
rows with their line ids and as clean LIBSVM files, which MLlib reads as sparse
vectors.  The model's coefficients, iteration count and objective history are
returned as small DataFrames; residuals and metrics are computed by Spark over
the parsed rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.plans.views import load_table
from panelcraft.session import ensure_checkpoint_dir, new_work_dir
from panelcraft.sources.libsvm import feature_width, invalid_lines, parse_lines, sparse_vectors

log = logging.getLogger(__name__)

MAX_ITER = 10
REG_PARAM = 0.3
ELASTIC_NET_PARAM = 0.8

FOLDS = 5
REG_PARAMS = (0.03, 0.3, 3.0)
ELASTIC_NET_PARAMS = (0.0, 0.8)


@dataclass
class Fit:
    model: LinearRegressionModel
    training: DataFrame
    width: int


def training_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """(valid lines as sparse rows, parsed once and written; feature width)."""
    ensure_checkpoint_dir(spark)
    path = new_work_dir(spark, "libsvm-rows")
    parse_lines(load_table(spark, data_dir, "libsvm_lines")).write.parquet(path)
    rows = spark.read.parquet(path)
    return rows, feature_width(rows)


def fit(spark: SparkSession, data_dir: str) -> Fit:
    """Fit the regression on the valid lines.

    The solver passes over its input several times (statistics, then the
    summary), so the vectors are persisted, memory first and spilling to
    disk, for the duration of the fit.  A lost executor only means its
    partitions are read again.
    """
    training, width = training_rows(spark, data_dir)
    estimator = LinearRegression(maxIter=MAX_ITER, regParam=REG_PARAM, elasticNetParam=ELASTIC_NET_PARAM,
                                 fitIntercept=True, standardization=True)
    vectors = sparse_vectors(training, width, new_work_dir(spark, "libsvm")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = estimator.fit(vectors)
    finally:
        vectors.unpersist()
    if model.summary.totalIterations >= MAX_ITER:
        log.warning("the solver stopped at its limit of %d iterations", MAX_ITER)
    return Fit(model, training, width)


def tuned_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validation error of each pair of penalties; the best pair's model is saved.

    Folds are line ids modulo five.  The error is taken over all lines, each predicted by the
    fit without its fold.  The model of all lines goes to a folder below the checkpoint folder, named
    in the job log.
    """
    rows, width = training_rows(spark, data_dir)
    folded = rows.withColumn("fold", F.pmod("line_id", F.lit(FOLDS)).cast("int"))
    vectors = sparse_vectors(folded, width, new_work_dir(spark, "libsvm-folds"), "fold").persist(StorageLevel.MEMORY_AND_DISK)
    estimator = LinearRegression(maxIter=1000, tol=1e-9, fitIntercept=True, standardization=True)
    grid = (ParamGridBuilder().addGrid(estimator.regParam, REG_PARAMS)
            .addGrid(estimator.elasticNetParam, ELASTIC_NET_PARAMS).build())
    errors, lines = [0.0] * len(grid), 0
    try:
        for fold in range(FOLDS):
            held_out = vectors.where(F.col("fold") == fold)
            for i, model in enumerate(estimator.fit(vectors.where(F.col("fold") != fold), grid)):
                held_out = model.setPredictionCol(f"p{i}").transform(held_out)
            squares = [F.sum((F.col("label") - F.col(f"p{i}")) ** 2) for i in range(len(grid))]
            n, *sums = held_out.agg(F.count(F.lit(1)), *squares).first()
            lines += n
            errors = [total + (new or 0.0) for total, new in zip(errors, sums, strict=True)]
        best = errors.index(min(errors))
        kept = new_work_dir(spark, "regression-model")
        estimator.fit(vectors, grid[best]).write().save(kept)
    finally:
        vectors.unpersist()
    log.warning("regression model of the best penalties: %s", kept)
    report = [(pair[estimator.regParam], pair[estimator.elasticNetParam], (total / lines) ** 0.5, i == best)
              for i, (pair, total) in enumerate(zip(grid, errors, strict=True))]
    return spark.createDataFrame(report, "reg_param double, elastic_net_param double, rmse double, best boolean")


def coefficient_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the coefficient array (feature j at position j), intercept and width."""
    f = fit(spark, data_dir)
    schema = T.StructType([
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("num_features", T.IntegerType()),
    ])
    return spark.createDataFrame([([float(x) for x in f.model.coefficients], float(f.model.intercept), f.width)],
                                 schema)


def coefficient_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of (term, value): f1 ... fw, then intercept."""
    f = fit(spark, data_dir)
    rows = [(f"f{j}", float(b)) for j, b in enumerate(f.model.coefficients, start=1)]
    rows.append(("intercept", float(f.model.intercept)))
    return spark.createDataFrame(rows, "term string, value double")


def iteration_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of solver iterations."""
    f = fit(spark, data_dir)
    return spark.createDataFrame([(int(f.model.summary.totalIterations),)], "iterations int")


def objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The objective after each solver iteration, as rows (iteration, objective)."""
    f = fit(spark, data_dir)
    history = [(i, float(v)) for i, v in enumerate(f.model.summary.objectiveHistory)]
    return spark.createDataFrame(history, "iteration int, objective double")


def prediction(model: LinearRegressionModel) -> Column:
    """The model's prediction for a sparse row (indices, values)."""
    # One text, which Spark turns into one array when it plans the query, however wide the model.
    weights = F.split(F.lit(",".join(map(repr, model.coefficients.toArray().tolist()))), ",").cast("array<double>")
    terms = F.zip_with("indices", "values", lambda index, value: value * F.element_at(weights, index))
    return F.aggregate(terms, F.lit(float(model.intercept)), lambda total, term: total + term)


def residuals_of(f: Fit) -> DataFrame:
    """Each training row's label, prediction and residual, keyed by line id."""
    return f.training.select("line_id", "label", prediction(f.model).alias("prediction")).withColumn(
        "residual", F.col("label") - F.col("prediction"))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid line's label, prediction and residual under the fitted regression."""
    return residuals_of(fit(spark, data_dir))


def _metrics(f: Fit) -> DataFrame:
    r = residuals_of(f)
    mse = F.avg(F.col("residual") * F.col("residual"))
    return r.agg(F.sqrt(mse).alias("rmse"), (F.lit(1.0) - mse / F.var_pop("label")).alias("r2"))


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: root mean squared training residual."""
    return _metrics(fit(spark, data_dir)).select("rmse")


def r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: 1 - mean squared residual / population variance of the label."""
    return _metrics(fit(spark, data_dir)).select("r2")


def training_report(spark: SparkSession, data_dir: str, preview_rows: int = 20) -> DataFrame:
    """Rows (name, position, value): each coefficient at its feature position,
    the intercept, rmse and r2 at position 0.  Iterations, objective history and
    a preview of residuals go to the job log."""
    f = fit(spark, data_dir)
    summary = f.model.summary
    log.info("iterations: %d", summary.totalIterations)
    log.info("objective history: %s", list(summary.objectiveHistory))
    for row in residuals_of(f).take(preview_rows):
        log.info("residual: %s", row.asDict())
    rows = [("coefficient", j, float(b)) for j, b in enumerate(f.model.coefficients, start=1)]
    rows.append(("intercept", 0, float(f.model.intercept)))
    params = spark.createDataFrame(rows, "name string, position int, value double")
    metrics = _metrics(f)
    return params.unionByName(
        metrics.select(F.lit("rmse").alias("name"), F.lit(0).alias("position"), F.col("rmse").alias("value"))
    ).unionByName(
        metrics.select(F.lit("r2").alias("name"), F.lit(0).alias("position"), F.col("r2").alias("value")))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """LIBSVM lines that cannot be parsed, with the first reason that applies."""
    return invalid_lines(load_table(spark, data_dir, "libsvm_lines"))


def parsed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid LIBSVM lines as labelled sparse rows.

    Invalid lines are set aside with their ids and reasons in a folder below the
    checkpoint folder, named in the job log.  The feature width, the same for
    all rows, is in the metadata of column indices.
    """
    ensure_checkpoint_dir(spark)
    lines = load_table(spark, data_dir, "libsvm_lines")
    aside = new_work_dir(spark, "libsvm-quarantine")
    invalid_lines(lines).write.parquet(aside)
    log.warning("invalid LIBSVM lines: %s", aside)
    parsed = parse_lines(lines)
    return parsed.withMetadata("indices", {"num_features": feature_width(parsed)})
