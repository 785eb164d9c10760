"""End-to-end model jobs over a folder of tables: scoring, ranking, recommendation,
evaluation, the model store and training.

The serving model is chosen by name (``model_name``); its global mean comes from the latest
registry record of that name, and its factors from the factor tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.model import scoring, search, training
from cinerank.model.factors import (FactorModel, complete_model_names, latest_records,
                                    load_factor_model)
from cinerank.model.store import ModelStore
from cinerank.operators.feed import merge_rating_feed, unique_events
from cinerank.session import current_version, new_run_dir, publish_table, state_dir, temporary_folder, tidy_shuffles
from cinerank.sources.tables import REGISTRY_COLUMNS, TableFolder

SERVING_MODEL = "SVD_Model_20261201_020000"
IN_SERVICE = "in-service"
DEFAULT_N = 10


def _t(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


def model_store(spark: SparkSession, folder: str) -> ModelStore:
    """The lasting store of models trained or saved for the tables in ``folder``."""
    return ModelStore(spark, state_dir(spark, "model_store", folder))


def stored_model(spark: SparkSession, folder: str, name: str = SERVING_MODEL, new_users: bool = False,
                 require_complete: bool = False) -> FactorModel:
    """Model ``name`` from the tables in ``folder`` or, if they don't hold it, from the model store.

    ``IN_SERVICE`` stands for the model that the last retraining put into service. With ``new_users``, the model also
    knows the users that ``recommend_new_users`` has learned for it."""
    t = _t(spark, folder)
    name = serving_model_name(spark, folder) if name == IN_SERVICE else name
    if t.model_registry.where(F.col("model_name") == name).isEmpty():
        store = model_store(spark, folder)
        model = load_factor_model(store.registry(), store.user_factors(), store.movie_factors(), name)
    else:
        model = load_factor_model(t.model_registry, t.user_factors, t.movie_factors, name, require_complete)
    learned = current_version(spark, f"new_users/{name}", folder) if new_users else None
    if learned:
        users = spark.read.parquet(learned).join(model.user_factors.select("user_id"), "user_id", "left_anti")
        known = model.user_factors.withColumn("features", F.col("features").cast("array<double>"))
        model = replace(model, user_factors=known.unionByName(users))
    return model


def _model(t: TableFolder, name: str = SERVING_MODEL) -> FactorModel:
    return stored_model(t.spark, t.folder, name)


# Scoring and ranking ----------------------------------------------------------------------

def score_pairs(spark: SparkSession, folder: str, model_name: str = SERVING_MODEL) -> DataFrame:
    """Clipped estimates for every distinct (user, movie) of the test ratings, cold ids too."""
    t = _t(spark, folder)
    return scoring.score_pairs(scoring.distinct_test_pairs(t.ratings_test), _model(t, model_name))


def clip_rating(spark: SparkSession, folder: str, model_name: str = SERVING_MODEL) -> DataFrame:
    """Raw and clipped estimates side by side for the test pairs."""
    t = _t(spark, folder)
    raw = scoring.raw_scores(scoring.distinct_test_pairs(t.ratings_test), _model(t, model_name))
    from cinerank.functions.columns import clip_rating as clip
    return raw.select("user_id", "movie_id", "raw_score", clip("raw_score").alias("clipped"))


def rank_predictions(spark: SparkSession, folder: str, n: int = DEFAULT_N,
                     model_name: str = SERVING_MODEL) -> DataFrame:
    """Each user's top-n test pairs by the stored model's estimate."""
    return scoring.rank_predictions(score_pairs(spark, folder, model_name), n)


def evaluate_model(spark: SparkSession, folder: str, model_name: str = SERVING_MODEL) -> DataFrame:
    """RMSE and MAE of the stored model on the predefined test ratings."""
    t = _t(spark, folder)
    model = _model(t, model_name)
    return scoring.evaluate(t.ratings_test, model).select(
        F.lit(model.name).alias("model_name"), "n", "rmse", "mae")


def recommend(spark: SparkSession, folder: str, n: int = DEFAULT_N,
              model_name: str = SERVING_MODEL) -> DataFrame:
    """Top-n unrated movies for every feed user who has ratings."""
    t = _t(spark, folder)
    users = t.rating_feed.select("user_id").distinct().join(
        t.ratings.select("user_id").distinct(), "user_id", "left_semi")
    recs = scoring.recommend_for(users, t.ratings, t.movies, _model(t, model_name), n)
    return scoring.with_titles(recs, t.movies)


def recommend_after_feed(spark: SparkSession, folder: str, n: int = DEFAULT_N,
                         model_name: str = SERVING_MODEL) -> DataFrame:
    """Top-n for every feed user, excluding movies seen in the snapshot or in the feed."""
    t = _t(spark, folder)
    users = t.rating_feed.select("user_id").distinct()
    seen = t.ratings.select("user_id", "movie_id").unionByName(
        t.rating_feed.select("user_id", "movie_id"))
    recs = scoring.recommend_for(users, seen, t.movies, _model(t, model_name), n)
    return scoring.with_titles(recs, t.movies)


def _all_user_recommendations(t: TableFolder, n: int, model_name: str) -> DataFrame:
    model = stored_model(t.spark, t.folder, model_name, require_complete=True)
    users = t.ratings.select("user_id").distinct()
    return scoring.with_titles(scoring.recommend_for(users, t.ratings, t.movies, model, n), t.movies)


def recommend_all_users(spark: SparkSession, folder: str, n: int = DEFAULT_N,
                        model_name: str = SERVING_MODEL) -> DataFrame:
    """Batch job: top-n for every user with ratings, published as a table.

    Refuses to run unless the model has both its registry record and its factors."""
    t = _t(spark, folder)
    recs = _all_user_recommendations(t, n, model_name)
    return spark.read.parquet(publish_table(recs, "recommendations", folder))


def recommendation_coverage(spark: SparkSession, folder: str, n: int = DEFAULT_N,
                            model_name: str = SERVING_MODEL) -> DataFrame:
    """How many users' top-n lists hold each movie, and the share of all users."""
    t = _t(spark, folder)
    recs = _all_user_recommendations(t, n, model_name)
    n_users = t.ratings.select(F.countDistinct("user_id")).scalar()
    return recs.groupBy("movie_id", "title").agg(F.count("*").alias("n_users")).select(
        "movie_id", "title", "n_users", (F.col("n_users") / n_users).alias("share_of_users"))


def evaluate_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE and MAE on the predefined test ratings of every complete stored model, to compare
    candidates with the serving model. The list of names is registry metadata (a handful of
    rows); each evaluation is one distributed aggregation over the test ratings."""
    t = _t(spark, folder)
    names = sorted(r.model_name for r in complete_model_names(
        t.model_registry, t.user_factors, t.movie_factors).collect())
    parts = [evaluate_model(spark, folder, name) for name in names]
    if not parts:
        return spark.createDataFrame([], "model_name STRING, n BIGINT, rmse DOUBLE, mae DOUBLE")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_error_on_feed(spark: SparkSession, folder: str, model_name: str = SERVING_MODEL) -> DataFrame:
    """The stored model's error on newly arriving ratings per day, and how many it knows nothing about."""
    t = _t(spark, folder)
    return scoring.error_by_day(unique_events(t.rating_feed), _model(t, model_name))


def score_feed_as_served(spark: SparkSession, folder: str) -> DataFrame:
    """What the service predicted at the time: each feed event by the model in force when it happened."""
    t = _t(spark, folder)
    return scoring.score_as_served(unique_events(t.rating_feed), t.model_registry, t.user_factors, t.movie_factors)


def model_switch_impact(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    """How far each user's top-n would change if the newest complete model replaced the one before it. There are no
    rows while fewer than two models are complete."""
    t = _t(spark, folder)
    names = complete_model_names(t.model_registry, t.user_factors, t.movie_factors)
    newest = (latest_records(t.model_registry).join(names, "model_name", "left_semi")
              .orderBy(F.desc("created_at"), F.desc("model_name")).limit(2).collect())
    users = t.ratings.select("user_id").distinct()
    if len(newest) == 2:
        new, old = (scoring.recommend_for(users, t.ratings, t.movies, _model(t, r.model_name), n) for r in newest)
        names = [r.model_name for r in newest]
    else:
        users, names = users.limit(0), ["", ""]
        new = old = users.select("user_id", F.lit(0).alias("rank"), F.lit(0).alias("movie_id"))
    return scoring.compare_lists(users, old, new).select(
        "user_id", F.lit(names[1]).alias("old_model"), F.lit(names[0]).alias("new_model"), "n_old", "n_new", "n_kept", "same_first")


def cold_start_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per complete stored model: distinct test pairs scored with a dot product, and those
    whose user or movie has no factor row - the cold-start share behind a model's error."""
    t = _t(spark, folder)
    names = sorted(r.model_name for r in complete_model_names(
        t.model_registry, t.user_factors, t.movie_factors).collect())
    parts = [scoring.cold_start_counts(t.ratings_test, _model(t, name)).select(
        F.lit(name).alias("model_name"), "*") for name in names]
    if not parts:
        return spark.createDataFrame(
            [], "model_name STRING, n_pairs BIGINT, n_dot BIGINT, n_user_missing BIGINT, n_movie_missing BIGINT")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ranking_metrics_at_k(spark: SparkSession, folder: str, k: int = 10,
                         model_name: str = SERVING_MODEL) -> DataFrame:
    """Precision and recall at k against the movies each user rated 4 or more in the test set."""
    t = _t(spark, folder)
    relevant = (t.ratings_test.where(F.col("rating") >= 4)
                .select("user_id", "movie_id").distinct()
                .join(t.movies.select("movie_id"), "movie_id", "left_semi"))
    users = relevant.select("user_id").distinct()
    top = scoring.recommend_for(users, t.ratings_base, t.movies, _model(t, model_name), k)
    hits = top.join(relevant, ["user_id", "movie_id"], "left_semi").groupBy("user_id").agg(
        F.count("*").alias("hits"))
    per_user = relevant.groupBy("user_id").agg(F.count("*").alias("n_relevant"))
    return per_user.join(hits, "user_id", "left").select(
        "user_id", "n_relevant", F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits"),
        (F.coalesce(F.col("hits"), F.lit(0)) / F.lit(float(k))).alias("precision_at_k"),
        (F.coalesce(F.col("hits"), F.lit(0)) / F.col("n_relevant")).alias("recall_at_k"),
    )


def similar_movies(spark: SparkSession, folder: str, k: int = 10,
                   model_name: str = SERVING_MODEL) -> DataFrame:
    """For each movie, the k most similar others by the cosine of their factor vectors."""
    t = _t(spark, folder)
    model = _model(t, model_name)
    f = F.col("features")
    usable = (f.isNotNull() & F.forall(f, lambda x: x.isNotNull())
              & (F.size(f) == F.lit(int(model.rank))) & F.exists(f, lambda x: x != 0))
    vecs = (model.movie_factors.where(usable)
            .join(t.movies.select("movie_id"), "movie_id", "left_semi")
            .select("movie_id", "bias", "features"))
    left = vecs.select(F.col("movie_id").alias("user_id"), "bias", "features", F.array("movie_id").alias("seen"))
    top = search.top_movies_per_user(left, vecs, k, search.Cosine())
    titles = t.movies.select(F.col("movie_id").alias("similar_movie_id"), F.col("title").alias("_t"))
    return top.select(F.col("user_id").alias("movie_id"), "rank",
                      F.col("movie_id").alias("similar_movie_id"),
                      F.col("score").alias("similarity")).join(
        titles, "similar_movie_id", "left").select(
        "movie_id", "rank", "similar_movie_id",
        F.coalesce(F.col("_t"), F.lit("Unknown")).alias("similar_title"), "similarity")


# Model store ------------------------------------------------------------------------------

def _counts_by_name(df: DataFrame, alias: str) -> DataFrame:
    return df.groupBy("model_name").agg(F.count("*").alias(alias))


def load_model(spark: SparkSession, folder: str, model_name: str = SERVING_MODEL) -> DataFrame:
    """The stored record of ``model_name`` with its factor counts, only if the model is
    complete (registry record and both factor tables); otherwise no row. Models that the folder's tables
    don't name are looked up in the model store."""
    t = _t(spark, folder)
    named = F.col("model_name") == model_name
    registry, user_factors, movie_factors = t.model_registry, t.user_factors, t.movie_factors
    if registry.where(named).isEmpty():
        store = model_store(spark, folder)
        registry, user_factors, movie_factors = store.registry(), store.user_factors(), store.movie_factors()
    rec = latest_records(registry.where(named))
    nu = _counts_by_name(user_factors.where(named), "n_user_factors")
    nm = _counts_by_name(movie_factors.where(named), "n_movie_factors")
    return rec.join(nu, "model_name").join(nm, "model_name").select(
        *REGISTRY_COLUMNS, "n_user_factors", "n_movie_factors")


def latest_complete_model(spark: SparkSession, folder: str) -> DataFrame:
    """The newest model that can be served: registered and with both factor tables."""
    t = _t(spark, folder)
    names = complete_model_names(t.model_registry, t.user_factors, t.movie_factors)
    recs = latest_records(t.model_registry.join(names, "model_name", "left_semi"))
    return recs.orderBy(F.col("created_at").desc(), F.col("model_name").desc()).limit(1)


def model_store_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Per model name found anywhere in the store: records, factor rows, NULL and
    wrong-length feature vectors, and whether the model is complete."""
    t = _t(spark, folder)
    reg = t.model_registry.groupBy("model_name").agg(F.count("*").alias("n_records"))
    ranks = latest_records(t.model_registry).select("model_name", F.col("rank").alias("_rank"))

    def per_table(df, alias):
        return df.join(ranks, "model_name", "left").groupBy("model_name").agg(
            F.count("*").alias(alias),
            F.count_if(F.col("features").isNull()).alias(f"{alias}_null"),
            F.count_if(F.col("features").isNotNull() & F.col("_rank").isNotNull()
                       & (F.size("features") != F.col("_rank"))).alias(f"{alias}_bad"))

    u = per_table(t.user_factors, "n_user_factors")
    m = per_table(t.movie_factors, "n_movie_factors")
    names = (t.model_registry.select("model_name").unionByName(t.user_factors.select("model_name"))
             .unionByName(t.movie_factors.select("model_name")).distinct())
    j = names.join(reg, "model_name", "left").join(u, "model_name", "left").join(m, "model_name", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return j.select(
        "model_name", z("n_records").alias("n_records"), z("n_user_factors").alias("n_user_factors"),
        z("n_movie_factors").alias("n_movie_factors"),
        (z("n_user_factors_null") + z("n_movie_factors_null")).alias("n_null_features"),
        (z("n_user_factors_bad") + z("n_movie_factors_bad")).alias("n_bad_length"),
        ((z("n_records") > 0) & (z("n_user_factors") > 0) & (z("n_movie_factors") > 0)).alias("complete"),
    )


def save_model(spark: SparkSession, folder: str, source_model: str = SERVING_MODEL,
               target_name: str = "", target_dir: str = "./models") -> DataFrame:
    """Copy a stored model into the model store under a new (generated) name, by which other jobs
    find it; returns the metadata record written, with the number of factor rows copied."""
    t = _t(spark, folder)
    rec = latest_records(t.model_registry.where(F.col("model_name") == source_model)).first()
    if rec is None:
        raise LookupError(source_model)
    uf = t.user_factors.where(F.col("model_name") == source_model).select("user_id", "bias", "features")
    mf = t.movie_factors.where(F.col("model_name") == source_model).select("movie_id", "bias", "features")
    model = FactorModel(source_model, float(rec["global_mean"]), uf, mf, rec["rank"])
    store = model_store(spark, folder)
    written = store.save(model, name=target_name or None, model_dir=target_dir,
                         model_version=rec["model_version"], test_rmse=rec["test_rmse"],
                         test_mae=rec["test_mae"], rank=rec["rank"])
    name = written["model_name"]
    nu = store.user_factors().where(F.col("model_name") == name).count()
    nm = store.movie_factors().where(F.col("model_name") == name).count()
    return latest_records(store.registry().where(F.col("model_name") == name)).select(
        *REGISTRY_COLUMNS, F.lit(nu).cast("long").alias("n_user_factors"),
        F.lit(nm).cast("long").alias("n_movie_factors"))


# Training ---------------------------------------------------------------------------------

def training_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Base ratings as (user, movie, rating) training rows."""
    return training.training_triples(_t(spark, folder).ratings_base)


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Base training rows with a seeded, repeatable 25% holdout flag."""
    return training.holdout_split(training_triples(spark, folder))


def baseline_biases(spark: SparkSession, folder: str) -> DataFrame:
    """Damped user and movie biases of the base ratings."""
    return training.baseline_biases(_t(spark, folder).ratings_base)


def baseline_predictor_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout error of the mean and of the damped biases, the bar for training."""
    return training.baseline_predictor_rmse(_t(spark, folder).ratings_base)


def regularized_biases(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ridge-regularised user and movie biases, solved by alternating passes."""
    return training.regularized_biases(_t(spark, folder).ratings_base)


# Factor-model settings used by the jobs below; rank 100 is the model's documented default.
FIT_PARAMS = training.FitParams(rank=100, max_iter=20, reg=0.5, seed=42)

NEW_USER_RIDGE = 10.0  # weight of the penalty on a new user's bias and factors

BACKTEST_MONTHS = ("2026-09-01", "2026-10-01", "2026-11-01")
BACKTEST_PARAMS = training.FitParams(rank=10, max_iter=10, reg=0.5, seed=42)


def _split(t: TableFolder):
    split = training.holdout_split(training.training_triples(t.ratings_base))
    return (split.where(~F.col("is_test")).drop("is_test"),
            split.where(F.col("is_test")).drop("is_test"))


def fit_model(spark: SparkSession, folder: str, params: training.FitParams = FIT_PARAMS) -> DataFrame:
    """Fit on the train rows, store the factor tables and mean, and return estimates for the
    distinct holdout pairs."""
    t = _t(spark, folder)
    train, test = _split(t)
    store = ModelStore(spark, new_run_dir(spark, "fit_model"))
    with temporary_folder(spark, "candidate") as folder:
        rec = store.save(training.fit_factor_model(train, params, folder=folder), model_dir=store.root)
    saved = load_factor_model(store.registry(), store.user_factors(), store.movie_factors(),
                              rec["model_name"])
    return training.predict_pairs(saved, test)


def fit_or_load(spark: SparkSession, folder: str, model_name: str = SERVING_MODEL,
                store_dir: str | None = None,
                params: training.FitParams = FIT_PARAMS, retrain: bool = False) -> DataFrame:
    """Reuse a complete stored model by name; otherwise, or with ``retrain``, train on the base ratings, evaluate on
    the holdout and save (factors first, record last). Returns the record and ``trained``."""
    t = _t(spark, folder)
    store = ModelStore(spark, store_dir or state_dir(spark, "model_store", folder), t.model_registry,
                       t.user_factors, t.movie_factors)
    trained = False
    if retrain or not store.is_complete(model_name):
        train, test = _split(t)
        with temporary_folder(spark, "candidate") as folder:
            model = training.fit_factor_model(train, params, model_name, folder)
            _, rmse, mae = training.holdout_errors(model, test)
            store.save(model, name=model_name, model_dir=store.root, model_version=1.0,
                       test_rmse=rmse, test_mae=mae)
        trained = True
    rec = latest_records(store.registry().where(F.col("model_name") == model_name))
    return rec.select(*REGISTRY_COLUMNS, F.lit(trained).alias("trained"))


def cross_validate_model(spark: SparkSession, folder: str,
                         params: training.FitParams = FIT_PARAMS) -> DataFrame:
    """Five-fold cross-validated error of the factor model on the base ratings."""
    cv = training.cross_validate(_t(spark, folder).ratings_base, params)
    return cv.select("fold", "n", "rmse", "mae")


def tune_model_hyperparameters(spark: SparkSession, folder: str) -> DataFrame:
    """Grid search over rank and regularisation on the holdout."""
    return training.tune(_t(spark, folder).ratings_base)


def retraining_backtest(spark: SparkSession, folder: str, months: tuple[str, ...] = BACKTEST_MONTHS,
                        params: training.FitParams = BACKTEST_PARAMS) -> DataFrame:
    """Whether monthly retraining pays: per month, the error of a model trained on everything before it
    and of one trained before the first month only."""
    return training.retraining_backtest(_t(spark, folder).ratings, months, params)


def fold_in_new_users(spark: SparkSession, folder: str, model_name: str = SERVING_MODEL) -> DataFrame:
    """Bias and factors for feed users (3+ current feed ratings) the model does not cover;
    the new rows are appended to a user-factor table under the same model name."""
    t = _t(spark, folder)
    model = _model(t, model_name)
    events = unique_events(t.rating_feed).where(F.col("rating").isNotNull())
    current = (events.groupBy("user_id", "movie_id")
               .agg(F.max_by("rating", F.struct("event_time", "event_id")).alias("rating")))
    eligible = (current.groupBy("user_id").agg(F.count("*").alias("n")).where(F.col("n") >= 3)
                .join(model.user_factors.select("user_id"), "user_id", "left_anti"))
    rows = current.join(eligible.select("user_id"), "user_id", "left_semi")
    folded = training.fold_in_users(rows, model).withColumn("features", F.col("features").cast("array<float>"))
    out = new_run_dir(spark, "fold_in_new_users")
    folded.withColumn("model_name", F.lit(model_name)).write.partitionBy("model_name").parquet(
        f"{out}/user_factors")
    return spark.read.parquet(f"{out}/user_factors").select("user_id", "bias", "features")


def recommend_new_users(spark: SparkSession, folder: str, n: int = DEFAULT_N,
                        model_name: str = SERVING_MODEL) -> DataFrame:
    """Learn the taste of users whom the model doesn't know from their own ratings, keep it with the model
    (``stored_model(..., new_users=True)``), and return their top-n movies that neither the snapshot nor the feed
    names for them."""
    t, events = _t(spark, folder), unique_events(_t(spark, folder).rating_feed)
    model = _model(t, model_name)
    ratings = merge_rating_feed(t.ratings, events).join(model.user_factors.select("user_id"), "user_id", "left_anti")
    learned = spark.read.parquet(publish_table(
        training.fold_in_users(ratings, model, lam=0.0, ridge=NEW_USER_RIDGE), f"new_users/{model.name}", folder))
    seen = t.ratings.select("user_id", "movie_id").unionByName(events.select("user_id", "movie_id"))
    recs = scoring.recommend_for(learned.select("user_id"), seen, t.movies, replace(model, user_factors=learned), n)
    return scoring.with_titles(recs, t.movies)


def serving_model_name(spark: SparkSession, folder: str) -> str:
    """The model that the last retraining for ``folder`` put into service, else the default one."""
    path = current_version(spark, "serving_model", folder)
    return spark.read.parquet(path).first()["model_name"] if path else SERVING_MODEL


def periodic_retrain(spark: SparkSession, folder: str, model_name: str | None = None, n: int = DEFAULT_N,
                     params: training.FitParams = FIT_PARAMS) -> DataFrame:
    """Scheduled retraining: merge the feed into the snapshot, train a candidate on all merged ratings but
    the test set's, and compare it on the test set with the serving model (``model_name``, or the one that
    the last run put into service). If it is at least as good and clears the damped-bias bar, it is saved in
    the model store and serves from now on. Then every user's recommendations are published anew with
    whichever model serves. Returns one summary row."""
    t = _t(spark, folder)
    previous = model_name or serving_model_name(spark, folder)
    merged = spark.read.parquet(publish_table(merge_rating_feed(t.ratings, t.rating_feed), "merged_ratings", folder))
    test = training.training_triples(t.ratings_test)
    train = merged.select("user_id", "movie_id", "rating").join(
        test.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    with temporary_folder(spark, "candidate") as tables, tidy_shuffles(spark):
        candidate = training.fit_factor_model(train, params, folder=tables)
        _, cand_rmse, cand_mae = training.holdout_errors(candidate, test)
        serving = stored_model(spark, folder, previous)
        _, serve_rmse, _ = training.holdout_errors(serving, test)
        no_features = F.lit(None).cast("array<float>").alias("features")
        biases = FactorModel("biases", candidate.global_mean,
                             candidate.user_factors.select("user_id", "bias", no_features),
                             candidate.movie_factors.select("movie_id", "bias", no_features))
        _, bias_rmse, _ = training.holdout_errors(biases, test)
        publish = cand_rmse <= serve_rmse and cand_rmse <= 1.01 * bias_rmse
        served_name = previous
        if publish:
            store = model_store(spark, folder)
            served_name = store.save(candidate, model_dir=store.root, test_rmse=cand_rmse,
                                     test_mae=cand_mae)["model_name"]
            publish_table(spark.createDataFrame([(served_name,)], "model_name STRING"),
                          "serving_model", folder)
    model = stored_model(spark, folder, served_name)
    users = merged.select("user_id").distinct()
    recs = scoring.with_titles(scoring.recommend_for(users, merged, t.movies, model, n), t.movies)
    path = publish_table(recs, "recommendations", folder)
    n_recs = spark.read.parquet(path).count()
    row = [(served_name, previous, bool(publish), float(cand_rmse), float(cand_mae), float(serve_rmse),
            float(bias_rmse), int(n_recs), path)]
    schema = T.StructType([
        T.StructField("serving_model", T.StringType()), T.StructField("previous_model", T.StringType()),
        T.StructField("published", T.BooleanType()),
        T.StructField("candidate_rmse", T.DoubleType()), T.StructField("candidate_mae", T.DoubleType()),
        T.StructField("previous_rmse", T.DoubleType()), T.StructField("biases_rmse", T.DoubleType()),
        T.StructField("n_recommendations", T.LongType()), T.StructField("recommendations_path", T.StringType()),
    ])
    return spark.createDataFrame(row, schema)


__all__ = [n for n in dir() if not n.startswith("_") and callable(globals()[n]) and n not in {
    "DataFrame", "SparkSession", "ModelStore", "FactorModel", "TableFolder", "complete_model_names",
    "latest_records", "load_factor_model", "unique_events", "new_run_dir"}]
