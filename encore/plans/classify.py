"""Genre classification jobs: splits, resampling, scaling, models, tuning and metrics.

The labelled feature table is small relative to interactions (one row per labelled
track), but every step is still a Spark job: splits and resampling are hash-driven
column expressions, per-class ranks avoid single-task windows, and models are MLlib
pipelines fitted on training rows only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.hashing import uniform
from encore.functions.ranking import global_index
from encore.operators import metrics, models, sampling, tuning, profiling
from encore.plans.common import load_clean_genres
from encore.plans.genres import complete_tracks, kept_features, labelled_df
from encore.runtime import new_table_path, reliable_checkpoint, write_table

KEYS = ["track_id", "genre"]
LABEL = "is_rap"
THRESHOLDS = (0.2, 0.5, 0.7)
CV_PARALLELISM = 16


def _labelled(spark, data_dir):
    return labelled_df(spark, data_dir)


def random_split_df(spark, data_dir) -> DataFrame:
    """Labelled rows with an unstratified split column, checkpointed once per job."""
    return reliable_checkpoint(sampling.random_split(_labelled(spark, data_dir), KEYS, 0.8, "split"))


def stratified_split_df(spark, data_dir) -> DataFrame:
    """Labelled rows with a per-class exact split column, checkpointed once per job."""
    return reliable_checkpoint(sampling.stratified_split(_labelled(spark, data_dir), LABEL, KEYS, 0.8, "split"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible unstratified 80/20 split of the labelled rows."""
    return random_split_df(spark, data_dir).select(*KEYS, LABEL, "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 80/20 split within each Rap class."""
    return stratified_split_df(spark, data_dir).select(*KEYS, LABEL, "split")


def _split(spark, data_dir) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of one checkpointed stratified split."""
    rows = stratified_split_df(spark, data_dir)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def _train(spark, data_dir) -> DataFrame:
    return _split(spark, data_dir)[0]


def downsample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-Rap training rows thinned to about twice the Rap training rows."""
    return sampling.downsample(_train(spark, data_dir), LABEL, KEYS, 2.0).select(*KEYS, LABEL)


def upsample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rap training rows repeated a hash-driven Binomial(20, 0.1) number of times."""
    return sampling.upsample(_train(spark, data_dir), LABEL, KEYS, 20, 0.1).select(*KEYS, LABEL, "copy")


def hybrid_train_df(train: DataFrame) -> DataFrame:
    return sampling.hybrid_resample(train, LABEL, KEYS)


def hybrid_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsampled non-Rap rows and upsampled Rap rows of the training split."""
    return hybrid_train_df(_train(spark, data_dir)).select(*KEYS, LABEL, "copy")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with weight 20 for Rap and 1 otherwise."""
    return sampling.class_weights(_labelled(spark, data_dir), LABEL, {1: 20.0}).select(*KEYS, LABEL, "weight")


def weights_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct observation weights per class, to check that each class has exactly one."""
    return profiling.weights_by_class(class_weights(spark, data_dir), LABEL)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept feature columns divided by their training sample stddev (no centring)."""
    cols = kept_features(spark, data_dir)
    rows = stratified_split_df(spark, data_dir)
    stds = rows.where(F.col("split") == "train").agg(*[F.stddev_samp(c).alias(c) for c in cols]).head()
    scaled = [
        (F.col(c) / F.lit(float(stds[c]))) if stds[c] not in (None, 0.0) else F.lit(0.0) for c in cols
    ]
    return rows.select(*KEYS, "split", F.array(*[s.cast("double") for s in scaled]).alias("scaled"))


def genre_index_df(labelled: DataFrame) -> DataFrame:
    """Genre -> dense index by row count (desc), ties by genre text."""
    counts = labelled.groupBy("genre").agg(F.count(F.lit(1)).alias("rows"))
    indexed = global_index(counts, [F.col("rows").desc(), F.col("genre").asc()], "genre_index", partitions=1)
    return indexed.select("genre", F.col("genre_index").cast("int"), "rows")


def genre_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre label dictionary: index 0 for the most frequent genre."""
    return genre_index_df(_labelled(spark, data_dir))


def _binary_job(spark, data_dir, train: DataFrame, test: DataFrame, estimator, margin=False) -> DataFrame:
    cols = kept_features(spark, data_dir)
    model = models.fit(train, cols, LABEL, estimator)
    return models.binary_scores(model, test, [*KEYS, LABEL], margin=margin)


def logistic_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on an unstratified split; test-row scores."""
    rows = random_split_df(spark, data_dir)
    return _binary_job(spark, data_dir, rows.where("split = 'train'"), rows.where("split = 'test'"), models.logistic())


def logistic_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on the stratified split; test-row scores."""
    rows = stratified_split_df(spark, data_dir)
    return _binary_job(spark, data_dir, rows.where("split = 'train'"), rows.where("split = 'test'"), models.logistic())


def logistic_downsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on majority-downsampled training rows."""
    train, test = _split(spark, data_dir)
    return _binary_job(spark, data_dir, sampling.downsample(train, LABEL, KEYS, 2.0), test, models.logistic())


def logistic_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on hybrid-resampled training rows."""
    train, test = _split(spark, data_dir)
    return _binary_job(spark, data_dir, hybrid_train_df(train), test, models.logistic())


def weighted_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-sensitive logistic regression, weight 20 on Rap rows."""
    train, test = _split(spark, data_dir)
    weighted = sampling.class_weights(train, LABEL, {1: 20.0})
    return _binary_job(spark, data_dir, weighted, test, models.logistic(weight_col="weight"))


def random_forest_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (20 trees, depth 5) on hybrid-resampled rows."""
    train, test = _split(spark, data_dir)
    return _binary_job(spark, data_dir, hybrid_train_df(train), test, models.random_forest())


def gbt_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (20 rounds, depth 5) on hybrid-resampled rows."""
    train, test = _split(spark, data_dir)
    return _binary_job(spark, data_dir, hybrid_train_df(train), test, models.gbt())


def linear_svc_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM on hybrid-resampled rows, scored by class-1 margin."""
    train, test = _split(spark, data_dir)
    return _binary_job(spark, data_dir, hybrid_train_df(train), test, models.linear_svc(), margin=True)


def threshold_sweep(spark: SparkSession, data_dir: str, thresholds=THRESHOLDS) -> DataFrame:
    """The hybrid logistic model's test scores re-decided at several thresholds."""
    scores = reliable_checkpoint(logistic_hybrid(spark, data_dir))
    auroc = metrics.area_under_roc(scores, LABEL, "score").head()["auroc"]
    swept = scores.withColumn("threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])))
    swept = swept.withColumn("_p", F.when(F.col("score") > F.col("threshold"), 1).otherwise(0))
    y, p = F.col(LABEL), F.col("_p")
    counts = swept.groupBy("threshold").agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("_all"),
    )
    return counts.select(
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("recall"),
        F.try_divide(F.col("tp") + F.col("tn"), F.col("_all")).cast("double").alias("accuracy"),
        F.lit(auroc).cast("double").alias("auroc"),
    )


def _indexed_split(spark, data_dir) -> DataFrame:
    rows = random_split_df(spark, data_dir)
    index = genre_index_df(_labelled(spark, data_dir)).select("genre", F.col("genre_index").cast("double").alias("label"))
    return rows.join(index, "genre")


def _multiclass_job(spark, data_dir, estimator) -> DataFrame:
    cols = kept_features(spark, data_dir)
    rows = _indexed_split(spark, data_dir)
    model = models.fit(rows.where("split = 'train'"), cols, "label", estimator)
    return models.multiclass_scores(model, rows.where("split = 'test'"), [*KEYS, "label"])


def multinomial_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax regression over all genre labels; predicted index and its probability."""
    return _multiclass_job(spark, data_dir, models.logistic(family="multinomial"))


def multiclass_forest_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiclass random forest over all genre labels."""
    return _multiclass_job(spark, data_dir, models.random_forest())


def label_unlabelled_tracks(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """A genre and its probability for every complete track without a clean label (written).

    The softmax model is fitted on all labelled tracks and saved with its scaling, beside its
    label dictionary; the tracks are scored by the saved model.  Without labelled tracks
    there is nothing to predict, and the table is empty.
    """
    labelled = reliable_checkpoint(_labelled(spark, data_dir))
    index = write_table(genre_index_df(labelled), "genre_model_labels").select("genre", F.col("genre_index").cast("double").alias("label"))
    unlabelled = complete_tracks(spark, data_dir).join(load_clean_genres(spark, data_dir), "track_id", "left_anti")
    if labelled.isEmpty():
        none = unlabelled.where("false").select("track_id", F.lit("").alias("genre"), F.lit(0.0).alias("probability"))
        return write_table(none, "predicted_genres", output)
    path = new_table_path(spark, "genre_model")
    models.fit(labelled.join(index, "genre"), kept_features(spark, data_dir), "label", models.logistic(family="multinomial")).save(path)
    scores = models.multiclass_scores(PipelineModel.load(path), unlabelled, ["track_id"])
    named = scores.join(index, scores["prediction"] == index["label"]).select("track_id", "genre", "probability")
    return write_table(named, "predicted_genres", output)


# ---------------------------------------------------------------- stand-in predictions


def _binary_standin(spark, data_dir) -> DataFrame:
    test = _split(spark, data_dir)[1]
    return test.select(
        *KEYS,
        F.col(LABEL).alias("label"),
        F.col("feature_0000").alias("score"),
        F.when(F.col("feature_0000") > 1.5, 1).otherwise(0).alias("prediction"),
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates of a threshold rule on feature_0000 over the test rows."""
    return metrics.binary_metrics(_binary_standin(spark, data_dir), "label", "prediction")


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUROC of feature_0000 as a Rap score over the stratified test rows."""
    return metrics.area_under_roc(_binary_standin(spark, data_dir), "label", "score")


def _multiclass_standin(spark, data_dir) -> DataFrame:
    rows = _indexed_split(spark, data_dir).where("split = 'test'")
    label = F.col("label").cast("int")
    return rows.select(
        *KEYS,
        label.alias("label"),
        F.when(uniform("predict", *KEYS) < 0.6, label).otherwise(F.lit(0)).alias("prediction"),
    )


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of hash-driven stand-in predictions."""
    return metrics.multiclass_metrics(_multiclass_standin(spark, data_dir))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 with genre names."""
    index = genre_index_df(_labelled(spark, data_dir)).select(F.col("genre_index").alias("class_index"), "genre")
    per_class = metrics.per_class_metrics(_multiclass_standin(spark, data_dir))
    return per_class.join(index, "class_index", "left").select(
        F.col("class_index").cast("int"), "genre", "actual", "predicted", "tp", "precision", "recall", "f1"
    )


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per predicted class with genre names."""
    index = genre_index_df(_labelled(spark, data_dir)).select(F.col("genre_index").alias("prediction"), "genre")
    dist = metrics.prediction_distribution(_multiclass_standin(spark, data_dir))
    return dist.join(index, "prediction", "left").select(
        F.col("prediction").cast("int"), "genre", "rows", "share"
    )


# ---------------------------------------------------------------- tuning

LOGISTIC_GRID = [(r, e) for r in (0.0, 0.01, 0.1) for e in (0.0, 0.1, 0.2)]
FOREST_GRID = [(t, d, b) for t in (100, 200) for d in (2, 5) for b in (16, 32)]
GBT_GRID = [(d, b, s) for d in (2, 4, 8) for b in (24, 32, 48) for s in (0.01, 0.1)]
SVC_GRID = [(r,) for r in (0.0, 0.01, 0.1)]


def _has_both_classes(valid: DataFrame) -> bool:
    """AUROC is undefined on rows of one class."""
    return valid.select("_label").distinct().count() == 2


def _auroc_in_jvm():
    """Exact AUROC of a model that stays in the JVM, on held-out rows (MLlib's evaluator without binning).

    With ``numBins=0`` every distinct score is a point of the ROC curve, so the
    trapezoid area equals the pairwise probability with ties counting one half.
    """
    evaluator = BinaryClassificationEvaluator(
        labelCol="_label", rawPredictionCol="rawPrediction", metricName="areaUnderROC", numBins=0
    )
    in_jvm = evaluator._to_java()  # lives as long as the Python object

    def score(model, valid: DataFrame) -> float:
        return float(in_jvm.evaluate(model.transform(valid._jdf)))

    score.evaluator = evaluator

    return score


def _test_auroc(model, test: DataFrame, margin: bool) -> float | None:
    scored = models.binary_scores(model, test, [LABEL], margin=margin)
    value = metrics.area_under_roc(scored, LABEL, "score").head()["auroc"]
    return None if value is None else float(value)


def _scaled_training(spark, data_dir) -> tuple[DataFrame, DataFrame]:
    """Hybrid-resampled training rows and stratified test rows with a ``features`` vector.

    The scaler is fitted once on the training rows (as in ``scale_features``) and
    applied to both, so every fold fit only has to run the estimator.
    """
    cols = kept_features(spark, data_dir)
    train_rows, test = _split(spark, data_dir)
    hybrid = models.place_rows(hybrid_train_df(train_rows).withColumn("_label", F.col(LABEL).cast("double")))
    scaler = Pipeline(stages=models.feature_stages(cols)).fit(hybrid)
    keep = [*KEYS, LABEL, "_label", "features"]
    train = reliable_checkpoint(scaler.transform(hybrid).select(*keep))
    return train, scaler.transform(test.withColumn("_label", F.col(LABEL).cast("double"))).select(*keep)


def _cv_binary(spark, data_dir, make, grid, folds_list=(5, 10), margin=False, place=lambda train: train) -> list[tuple]:
    """Cross-validate each grid setting by exact AUROC; refit the best on all training rows.

    ``place`` may divide the training rows otherwise among tasks.
    """
    train, test = _scaled_training(spark, data_dir)
    train = place(train)

    def estimator(setting):
        est = make(*setting)
        est.setLabelCol("_label")
        return est

    out = []
    for folds in folds_list:
        data = train.withColumn("_fold", sampling.fold_column(KEYS, folds, "fold", "_fold"))
        in_jvm = lambda setting: tuning.JvmFit(estimator(setting))
        means = tuning.cross_validate(data, "_fold", folds, in_jvm, grid, _auroc_in_jvm(), CV_PARALLELISM, _has_both_classes)
        best = tuning.best_index(means)
        refit = estimator(grid[best]).fit(train)
        test_auroc = _test_auroc(refit, test, margin)
        for i, setting in enumerate(grid):
            out.append((folds, *setting, means[i], i == best, test_auroc if i == best else None))
    return out


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """5- and 10-fold search over logistic regression penalties by AUROC."""
    rows = _cv_binary(spark, data_dir, lambda r, e: models.logistic(reg=r, elastic_net=e), LOGISTIC_GRID)
    return spark.createDataFrame(
        rows, "folds int, reg_param double, elastic_net_param double, mean_auroc double, best boolean, test_auroc double"
    )


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """5- and 10-fold search over forest size, depth and bins by AUROC."""
    rows = _cv_binary(spark, data_dir, lambda t, d, b: models.random_forest(t, d, b), FOREST_GRID)
    return spark.createDataFrame(
        rows, "folds int, num_trees int, max_depth int, max_bins int, mean_auroc double, best boolean, test_auroc double"
    )


def tune_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """5- and 10-fold search over boosted-tree depth, bins and step size by AUROC."""
    rows = _cv_binary(spark, data_dir, lambda d, b, s: models.gbt(20, d, b, s), GBT_GRID, place=models.gather_rows)
    return spark.createDataFrame(
        rows, "folds int, max_depth int, max_bins int, step_size double, mean_auroc double, best boolean, test_auroc double"
    )


def tune_linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """5- and 10-fold search over the SVM penalty by AUROC of margins."""
    rows = _cv_binary(spark, data_dir, lambda r: models.linear_svc(reg=r), SVC_GRID, margin=True)
    return spark.createDataFrame(rows, "folds int, reg_param double, mean_auroc double, best boolean, test_auroc double")


def _weighted_f1(model, valid: DataFrame) -> float:
    scored = models.multiclass_scores(model, valid, ["label"]).select(
        F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")
    )
    value = metrics.multiclass_metrics(scored).head()["weighted_f1"]
    return float("nan") if value is None else float(value)


def tune_multinomial(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """5-fold search over softmax penalties by weighted F1; the best refit scored on test."""
    cols = kept_features(spark, data_dir)
    rows = reliable_checkpoint(_indexed_split(spark, data_dir))
    train = reliable_checkpoint(models.place_rows(rows.where("split = 'train'")))

    def pipeline(setting):
        est = models.logistic(reg=setting[0], elastic_net=setting[1], family="multinomial")
        est.setLabelCol("label")
        return Pipeline(stages=[*models.feature_stages(cols), est])

    data = train.withColumn("_fold", sampling.fold_column(KEYS, folds, "fold", "_fold"))
    means = tuning.cross_validate(data, "_fold", folds, pipeline, LOGISTIC_GRID, _weighted_f1, CV_PARALLELISM)
    best = tuning.best_index(means)
    test_f1 = _weighted_f1(pipeline(LOGISTIC_GRID[best]).fit(train), rows.where("split = 'test'"))
    out = [(r, e, float(means[i]), i == best, test_f1 if i == best else None) for i, (r, e) in enumerate(LOGISTIC_GRID)]
    return spark.createDataFrame(out, "reg_param double, elastic_net_param double, mean_f1 double, best boolean, test_f1 double")
