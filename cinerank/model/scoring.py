"""Scoring, ranking and recommendation with a stored factor model.

Two paths share one formula:

* relational (:func:`score_pairs`): given pairs are left-joined to both factor tables and
  scored with built-in expressions - for test sets and other explicit pair lists;
* search (:func:`recommend_for`): the best unseen catalogue movies of every requested user are
  found where the user's row lies (see :mod:`cinerank.model.search`) - for recommendation lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import (RATING_MAX, RATING_MIN, clip_rating, dot_or_zero, title_or_unknown,
                                        usable_features, utc_date_of)
from cinerank.model.factors import FactorModel, complete_model_names
from cinerank.model.search import BLOCK, Estimate, seen_lists, top_movies_per_user
from cinerank.operators.temporal import as_of_join

DEFAULT_N = 10
CATALOG_PART = 100_000  # movie ids in one list
RUN = 256  # movie ids that one user after the other goes through
USERS_TOGETHER = 256  # users who do so together
PAIRS_PER_TASK = 20_000_000


def raw_scores(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """``pairs`` plus ``raw_score = mu + b_u + b_i + p_u . q_i`` (unclipped, double)."""
    uf = model.user_factors.select("user_id", F.col("bias").alias("_bu"),
                                   F.col("features").alias("_p"))
    mf = model.movie_factors.select("movie_id", F.col("bias").alias("_bi"),
                                    F.col("features").alias("_q"))
    joined = pairs.join(uf, "user_id", "left").join(mf, "movie_id", "left")
    raw = (F.lit(float(model.global_mean)) + F.coalesce(F.col("_bu"), F.lit(0.0))
           + F.coalesce(F.col("_bi"), F.lit(0.0)) + dot_or_zero("_p", "_q"))
    return joined.select(*pairs.columns, raw.alias("raw_score"))


def score_pairs(pairs: DataFrame, model: FactorModel, out_col: str = "predicted_rating") -> DataFrame:
    """``pairs`` plus the clipped estimate in ``out_col``; cold ids are scored too."""
    return raw_scores(pairs, model).withColumn(out_col, clip_rating("raw_score")).drop("raw_score")


def distinct_test_pairs(test: DataFrame) -> DataFrame:
    return test.where(F.col("movie_id").isNotNull()).select("user_id", "movie_id").distinct()


def rank_predictions(scored: DataFrame, n: int = DEFAULT_N, score_col: str = "predicted_rating") -> DataFrame:
    """Each user's first ``n`` scored pairs by score (descending) then movie id.

    ``row_number() <= n`` lets the planner limit each partition before the shuffle
    (WindowGroupLimit), so no user's full list is sorted."""
    w = Window.partitionBy("user_id").orderBy(F.col(score_col).desc(), F.col("movie_id").asc())
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("user_id", "rank", "movie_id", score_col)
    )


def cold_start_counts(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """How many of the distinct ``pairs`` the model scores with a dot product, and how many
    lack a user or a movie factor row (a pair may lack both)."""
    distinct = pairs.where(F.col("movie_id").isNotNull()).select("user_id", "movie_id").distinct()
    uf = model.user_factors.select("user_id", F.lit(True).alias("_u"), F.col("features").alias("_p"))
    mf = model.movie_factors.select("movie_id", F.lit(True).alias("_m"), F.col("features").alias("_q"))
    j = distinct.join(uf, "user_id", "left").join(mf, "movie_id", "left")
    has_dot = (usable_features("_p") & usable_features("_q") & (F.size("_p") == F.size("_q")))
    return j.agg(
        F.count("*").alias("n_pairs"),
        F.count_if(F.coalesce(has_dot, F.lit(False))).alias("n_dot"),
        F.count_if(F.col("_u").isNull()).alias("n_user_missing"),
        F.count_if(F.col("_m").isNull()).alias("n_movie_missing"),
    )


def evaluate(rows: DataFrame, model: FactorModel, rating_col: str = "rating") -> DataFrame:
    """RMSE and MAE of the clipped estimate over rows with a rating (each row counts)."""
    scored = score_pairs(rows.where(F.col("movie_id").isNotNull() & F.col(rating_col).isNotNull()),
                         model, "_est")
    err = F.col("_est") - F.col(rating_col)
    return scored.agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def error_by_day(events: DataFrame, model: FactorModel) -> DataFrame:
    """Per UTC day of ``event_time``: rated events, those whose user or movie the model has no factors
    for, and the error of its estimates."""
    known_users = model.user_factors.select("user_id", F.lit(True).alias("_u"), "bias", "features")
    known_movies = model.movie_factors.select("movie_id", F.lit(True).alias("_m"), F.col("bias").alias("_bi"),
                                              F.col("features").alias("_q"))
    joined = (events.where(F.col("rating").isNotNull())
              .join(known_users, "user_id", "left").join(known_movies, "movie_id", "left"))
    estimate = clip_rating(F.lit(float(model.global_mean)) + F.coalesce("bias", F.lit(0.0))
                           + F.coalesce("_bi", F.lit(0.0)) + dot_or_zero("features", "_q"))
    error = F.col("_error")
    return joined.select(
        utc_date_of("event_time").alias("day"), (F.col("_u").isNull() | F.col("_m").isNull()).alias("_cold"),
        (estimate - F.col("rating")).alias("_error"),
    ).groupBy("day").agg(
        F.count("*").alias("n_events"), F.count_if("_cold").alias("n_cold"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"))


def score_as_served(events: DataFrame, registry: DataFrame, user_factors: DataFrame, movie_factors: DataFrame) -> DataFrame:
    """Each event's estimate by the model in force at its ``event_time``, and the estimate's error.

    In force is the complete model with the latest registry record by then. A record made later changes no
    earlier event. Before the first there is no estimate."""
    names = complete_model_names(registry, user_factors, movie_factors)
    records = registry.join(names, "model_name", "left_semi").select("created_at", "model_name", "global_mean")
    served = as_of_join(events, records, "event_time", "created_at").select(
        "event_id", "event_time", "user_id", "movie_id", "rating", "record.*")
    users = user_factors.select("user_id", "model_name", F.col("bias").alias("_bu"), F.col("features").alias("_p"))
    movies = movie_factors.select("movie_id", "model_name", F.col("bias").alias("_bi"), F.col("features").alias("_q"))
    raw = (F.col("global_mean") + F.coalesce("_bu", F.lit(0.0)) + F.coalesce("_bi", F.lit(0.0)) + dot_or_zero("_p", "_q"))
    return (served.join(users, ["user_id", "model_name"], "left").join(movies, ["movie_id", "model_name"], "left")
            .withColumn("predicted_rating", clip_rating(raw))
            .select("event_id", "event_time", "model_name", F.col("created_at").alias("model_created_at"), "predicted_rating",
                    (F.col("predicted_rating") - F.col("rating")).alias("error")))


def recommend_for(users: DataFrame, seen: DataFrame, catalog: DataFrame, model: FactorModel,
                  n: int = DEFAULT_N, block: int = BLOCK) -> DataFrame:
    """Top ``n`` unseen catalogue movies per requested user: ``(user_id, rank, movie_id,
    predicted_rating)``, scored with the clipped estimate and ties broken by movie id.

    ``users``: ids to serve; ``seen``: (user_id, movie_id) pairs never to recommend;
    ``catalog``: candidate movie ids. Users without factors are served from the biases."""
    rows = users.select("user_id").distinct().join(seen_lists(seen), "user_id", "left").join(model.user_factors, "user_id", "left")
    movies = catalog.select("movie_id").distinct().join(model.movie_factors, "movie_id", "left")
    rule = Estimate(float(model.global_mean), RATING_MIN, RATING_MAX)
    return top_movies_per_user(rows, movies, n, rule, block).select(
        "user_id", "rank", "movie_id", F.col("score").alias("predicted_rating"))


def with_titles(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Recommendations with catalogue titles ('Unknown' for NULL titles), joined after top-n."""
    titles = movies.select("movie_id", F.col("title").alias("_t"))
    return recs.join(titles, "movie_id", "left").select(
        "user_id", "rank", "movie_id", title_or_unknown("_t").alias("title"), "predicted_rating"
    )


def compare_lists(users: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Per user, how far the recommendations ``new`` differ from ``old``: ``n_old`` and ``n_new`` movies, ``n_kept`` in
    both, and ``same_first``, whether both begin with the same movie. Users without a list have zeros and false."""
    both = (old.select("user_id", "movie_id", "rank", F.lit(False).alias("new"))
            .unionByName(new.select("user_id", "movie_id", "rank", F.lit(True).alias("new"))))
    movies = {name: F.collect_list(F.when(side, F.col("movie_id"))).alias(name) for name, side in (("old", ~F.col("new")), ("new_", F.col("new")))}
    first = {name: F.max(F.when(side & (F.col("rank") == 1), F.col("movie_id"))).alias(name)
             for name, side in (("first_old", ~F.col("new")), ("first_new", F.col("new")))}
    lists = both.groupBy("user_id").agg(*movies.values(), *first.values())

    def size(movies: Column | str) -> Column:
        return F.coalesce(F.size(movies), F.lit(0)).cast("long")

    return users.select("user_id").distinct().join(lists, "user_id", "left").select(
        "user_id", size("old").alias("n_old"), size("new_").alias("n_new"), size(F.array_intersect("old", "new_")).alias("n_kept"),
        F.coalesce(F.col("first_old") == F.col("first_new"), F.lit(False)).alias("same_first"))


def recommendation_uptake(requests: DataFrame, recs: DataFrame, events: DataFrame) -> DataFrame:
    """Per request for recommendations, what its user rated afterwards: number and mean rating of listed movies
    (``n_listed_rated``, ``average_listed``) and of all others (``n_other_rated``, ``average_other``), beside the length
    of the list (``n_listed``).

    Of several later ratings of a movie the first counts, and a rating counts for every earlier request. Requests
    without a list or later ratings keep their row."""
    asked = requests.where((F.col("kind") == "recommend") & F.col("user_id").isNotNull()).select("request_id", "user_id", "requested_at")
    rated = events.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "event_time", "event_id", "rating")
    first = (asked.join(rated, "user_id").where(F.col("event_time") > F.col("requested_at"))
             .groupBy("request_id", "user_id", "movie_id").agg(F.min(F.struct("event_time", "event_id", "rating"))["rating"].alias("rating")))
    listed = recs.select("user_id", "movie_id", F.lit(True).alias("listed"))
    marked = first.join(listed, ["user_id", "movie_id"], "left").withColumn("listed", F.coalesce("listed", F.lit(False)))

    def outcome(name: str, chosen: Column) -> list[Column]:
        return [F.count_if(chosen).alias(f"n_{name}_rated"), F.avg(F.when(chosen, F.col("rating"))).alias(f"average_{name}")]

    later = marked.groupBy("request_id").agg(*outcome("listed", F.col("listed")), *outcome("other", ~F.col("listed")))
    lengths = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_listed"))
    return asked.join(lengths, "user_id", "left").join(later, "request_id", "left").select(
        "request_id", "user_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_listed", "n_listed_rated")], "average_listed",
        F.coalesce("n_other_rated", F.lit(0)).alias("n_other_rated"), "average_other")


def unrated_movies(ratings: DataFrame, movies: DataFrame, users: DataFrame | None = None,
                   block: int = CATALOG_PART) -> DataFrame:
    """For every user with ratings, the catalogue movies they have not rated (a NULL rating counts as
    rated). With a table of ``users``, only for those of them who have ratings.

    The catalogue travels as lists of about ``block`` ids, cut into short runs. Users are taken in groups: first the
    whole group's unrated movies of one run, then those of the next. So the same ids recur from user to user, and a
    columnar file of the result takes a small part of the space that it takes with one user after the other."""
    rated = ratings.select("user_id", "movie_id")
    if users is not None:
        rated = rated.join(users.select("user_id").distinct(), "user_id", "left_semi")
    ids = movies.select("movie_id").distinct()
    n_movies, n_users = ids.count(), rated.select(F.approx_count_distinct("user_id")).first()[0]
    parts, groups = max(1, -(-n_movies // block)), max(1, n_users // USERS_TOGETHER)
    lists = (ids.groupBy(F.pmod(F.xxhash64("movie_id"), F.lit(parts)).cast("int").alias("part"))
             .agg(F.sort_array(F.collect_list("movie_id")).alias("movies"))
             .select("part", F.transform(F.sequence(F.lit(1), F.size("movies"), F.lit(RUN)),
                                         lambda first: F.slice("movies", first, F.lit(RUN))).alias("runs")))
    seen = rated.groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
    together = (seen.withColumn("group", F.pmod(F.xxhash64("user_id"), F.lit(groups)))
                .repartition(max(1, min(groups, -(-n_movies * n_users // PAIRS_PER_TASK))), "group")
                .groupBy("group").agg(F.collect_list(F.struct("user_id", "seen")).alias("users")))
    return (together.select("users", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
            .join(F.broadcast(lists), "part").select("users", F.explode("runs").alias("movies"))
            .select("movies", F.explode("users").alias("user"))
            .select("user.user_id", F.explode(F.array_except("movies", "user.seen")).alias("movie_id")))


UNRATED_MOVIES_SQL = """
SELECT u.user_id, m.movie_id
FROM (SELECT DISTINCT user_id FROM ratings) u CROSS JOIN movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.user_id AND r.movie_id = m.movie_id)
"""


# Reference SQL (DuckDB) for the stored serving model ----------------------------------------

def _model_ctes(model_name: str) -> str:
    """CTEs ``mu``, ``uf``, ``mf`` and the macro-like ``score`` expression inputs for one model."""
    return _ctes_of(f"'{model_name}'")


def _ctes_of(model: str) -> str:
    """The same for the model that the SQL expression ``model`` names."""
    return f"""
mu AS (SELECT global_mean AS mu FROM model_registry WHERE model_name = {model}
       ORDER BY created_at DESC LIMIT 1),
uf AS (SELECT DISTINCT user_id, bias, features FROM user_factors WHERE model_name = {model}),
mf AS (SELECT DISTINCT movie_id, bias, features FROM movie_factors WHERE model_name = {model})"""


# raw = ((mu + b_u) + b_i) + dot, the dot product summed term by term in double precision.
_RAW_SCORE = """(mu.mu + coalesce(u.bias, 0) + coalesce(m.bias, 0)
  + CASE WHEN u.features IS NOT NULL AND m.features IS NOT NULL
          AND list_count(u.features) = len(u.features) AND list_count(m.features) = len(m.features)
          AND len(u.features) = len(m.features) AND len(u.features) > 0
         THEN list_reduce(list_transform(range(len(u.features)),
                lambda i: u.features[i + 1]::DOUBLE * m.features[i + 1]::DOUBLE), lambda a, b: a + b)
         ELSE 0 END)"""

_CLIP = "CASE WHEN {x} < 1 THEN 1.0 WHEN {x} > 5 THEN 5.0 ELSE {x} END"

SERVING_MODEL_NAME = "SVD_Model_20261201_020000"

SCORE_PAIRS_SQL = f"""
WITH {_model_ctes(SERVING_MODEL_NAME)},
pairs AS (SELECT DISTINCT user_id, movie_id FROM ratings_test WHERE movie_id IS NOT NULL),
raw AS (SELECT p.user_id, p.movie_id, {_RAW_SCORE} AS raw_score
        FROM pairs p CROSS JOIN mu LEFT JOIN uf u ON u.user_id = p.user_id
        LEFT JOIN mf m ON m.movie_id = p.movie_id)
SELECT user_id, movie_id, {_CLIP.format(x="raw_score")} AS predicted_rating FROM raw
"""

CLIP_RATING_SQL = SCORE_PAIRS_SQL.replace(
    f"SELECT user_id, movie_id, {_CLIP.format(x='raw_score')} AS predicted_rating FROM raw",
    f"SELECT user_id, movie_id, raw_score, {_CLIP.format(x='raw_score')} AS clipped FROM raw")

RANK_PREDICTIONS_SQL = f"""
WITH s AS ({SCORE_PAIRS_SQL})
SELECT user_id, rank, movie_id, predicted_rating FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY predicted_rating DESC, movie_id) AS INT) AS rank
  FROM s) WHERE rank <= 10
"""

EVALUATE_MODEL_SQL = f"""
WITH {_model_ctes(SERVING_MODEL_NAME)},
rows AS (SELECT user_id, movie_id, rating FROM ratings_test WHERE movie_id IS NOT NULL AND rating IS NOT NULL),
s AS (SELECT r.rating, {_CLIP.format(x=_RAW_SCORE)} AS est
      FROM rows r CROSS JOIN mu LEFT JOIN uf u ON u.user_id = r.user_id
      LEFT JOIN mf m ON m.movie_id = r.movie_id)
SELECT '{SERVING_MODEL_NAME}' AS model_name, count(*) AS n, sqrt(avg((est - rating) ^ 2)) AS rmse,
       avg(abs(est - rating)) AS mae FROM s
"""


def _recommend_sql(users_sql: str, seen_sql: str, n: int = DEFAULT_N, model: str = f"'{SERVING_MODEL_NAME}'") -> str:
    return f"""
WITH {_ctes_of(model)},
users AS ({users_sql}),
seen AS ({seen_sql}),
cand AS (SELECT us.user_id, mv.movie_id, mv.title FROM users us CROSS JOIN movies mv
         WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = us.user_id AND s.movie_id = mv.movie_id)),
scored AS (SELECT c.user_id, c.movie_id, c.title, {_CLIP.format(x=_RAW_SCORE)} AS predicted_rating
           FROM cand c CROSS JOIN mu LEFT JOIN uf u ON u.user_id = c.user_id
           LEFT JOIN mf m ON m.movie_id = c.movie_id)
SELECT user_id, rank, movie_id, coalesce(title, 'Unknown') AS title, predicted_rating FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY predicted_rating DESC, movie_id) AS INT) AS rank
  FROM scored) WHERE rank <= {n}
"""


RECOMMEND_SQL = _recommend_sql(
    "SELECT DISTINCT user_id FROM rating_feed WHERE user_id IN (SELECT user_id FROM ratings)",
    "SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL")

RECOMMEND_AFTER_FEED_SQL = _recommend_sql(
    "SELECT DISTINCT user_id FROM rating_feed",
    "SELECT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL "
    "UNION SELECT user_id, movie_id FROM rating_feed")

RECOMMEND_FOR_USERS_SQL = _recommend_sql(
    "SELECT DISTINCT user_id FROM user_requests WHERE kind = 'recommend' AND user_id IN (SELECT user_id FROM ratings)",
    "SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL")

MODEL_ERROR_ON_FEED_SQL = f"""
WITH {_model_ctes(SERVING_MODEL_NAME)},
e AS (SELECT DISTINCT * FROM rating_feed WHERE rating IS NOT NULL),
s AS (SELECT CAST(e.event_time AT TIME ZONE 'UTC' AS DATE) AS day,
             u.user_id IS NULL OR m.movie_id IS NULL AS cold, {_CLIP.format(x=_RAW_SCORE)} - e.rating AS error
      FROM e CROSS JOIN mu LEFT JOIN uf u ON u.user_id = e.user_id LEFT JOIN mf m ON m.movie_id = e.movie_id)
SELECT day, count(*) AS n_events, count(*) FILTER (WHERE cold) AS n_cold, sqrt(avg(error ^ 2)) AS rmse,
       avg(abs(error)) AS mae
FROM s GROUP BY day
"""

RECOMMEND_ALL_USERS_SQL = _recommend_sql(
    "SELECT DISTINCT user_id FROM ratings",
    "SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL")

RECOMMENDATION_UPTAKE_SQL = f"""
WITH rec AS ({RECOMMEND_FOR_USERS_SQL}),
q AS (SELECT request_id, user_id, requested_at FROM user_requests WHERE kind = 'recommend' AND user_id IS NOT NULL),
e AS (SELECT q.request_id, q.user_id, f.movie_id, f.rating
      FROM q JOIN (SELECT DISTINCT * FROM rating_feed WHERE rating IS NOT NULL) f
        ON f.user_id = q.user_id AND f.event_time > q.requested_at
      QUALIFY row_number() OVER (PARTITION BY q.request_id, f.movie_id ORDER BY f.event_time, f.event_id) = 1),
l AS (SELECT e.request_id, e.rating, rec.movie_id IS NOT NULL AS listed
      FROM e LEFT JOIN rec ON rec.user_id = e.user_id AND rec.movie_id = e.movie_id)
SELECT q.request_id, q.user_id, (SELECT count(*) FROM rec WHERE rec.user_id = q.user_id) AS n_listed,
       count(l.rating) FILTER (WHERE l.listed) AS n_listed_rated, avg(l.rating) FILTER (WHERE l.listed) AS average_listed,
       count(l.rating) FILTER (WHERE NOT l.listed) AS n_other_rated, avg(l.rating) FILTER (WHERE NOT l.listed) AS average_other
FROM q LEFT JOIN l ON l.request_id = q.request_id GROUP BY q.request_id, q.user_id
"""


def _lists_of_complete_model(place: int) -> str:
    """Everyone's recommendations by the complete model in this place, the latest being 1."""
    return _recommend_sql("SELECT DISTINCT user_id FROM ratings",
                          "SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL",
                          model=f"(SELECT model_name FROM complete WHERE place = {place})")


MODEL_SWITCH_IMPACT_SQL = f"""
WITH complete AS (
  SELECT model_name, row_number() OVER (ORDER BY max(created_at) DESC, model_name DESC) AS place FROM model_registry
  WHERE model_name IN (SELECT model_name FROM user_factors) AND model_name IN (SELECT model_name FROM movie_factors)
  GROUP BY model_name),
n AS ({_lists_of_complete_model(1)}),
o AS ({_lists_of_complete_model(2)}),
j AS (SELECT coalesce(n.user_id, o.user_id) AS user_id, count(o.movie_id) AS n_old, count(n.movie_id) AS n_new,
             count(*) FILTER (WHERE n.movie_id = o.movie_id) AS n_kept,
             coalesce(bool_or(n.movie_id = o.movie_id AND n.rank = 1 AND o.rank = 1), false) AS same_first
      FROM n FULL JOIN o ON n.user_id = o.user_id AND n.movie_id = o.movie_id GROUP BY 1)
SELECT u.user_id, a.model_name AS old_model, b.model_name AS new_model, coalesce(n_old, 0) AS n_old,
       coalesce(n_new, 0) AS n_new, coalesce(n_kept, 0) AS n_kept, coalesce(same_first, false) AS same_first
FROM (SELECT DISTINCT user_id FROM ratings) u JOIN complete a ON a.place = 2 JOIN complete b ON b.place = 1
LEFT JOIN j ON j.user_id = u.user_id
"""

RECOMMENDATION_COVERAGE_SQL = f"""
WITH r AS ({RECOMMEND_ALL_USERS_SQL})
SELECT movie_id, title, count(*) AS n_users,
       count(*) / (SELECT count(DISTINCT user_id) FROM ratings) AS share_of_users
FROM r GROUP BY movie_id, title
"""

SIMILAR_MOVIES_SQL = f"""
WITH rk AS (SELECT rank FROM model_registry WHERE model_name = '{SERVING_MODEL_NAME}'
            ORDER BY created_at DESC LIMIT 1),
v AS (SELECT DISTINCT f.movie_id, f.features FROM movie_factors f JOIN movies m ON m.movie_id = f.movie_id
      WHERE f.model_name = '{SERVING_MODEL_NAME}' AND f.features IS NOT NULL
        AND list_count(f.features) = len(f.features) AND len(f.features) = (SELECT rank FROM rk)
        AND list_bool_or(list_transform(f.features, lambda x: x <> 0))),
n AS (SELECT movie_id, features,
             sqrt(list_reduce(list_transform(features, lambda x: x::DOUBLE * x::DOUBLE),
                              lambda a, b: a + b)) AS norm FROM v),
s AS (SELECT a.movie_id, b.movie_id AS similar_movie_id,
             list_reduce(list_transform(range(len(a.features)),
                 lambda i: a.features[i + 1]::DOUBLE * b.features[i + 1]::DOUBLE),
                 lambda x, y: x + y) / (a.norm * b.norm) AS similarity
      FROM n a JOIN n b ON a.movie_id <> b.movie_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id)
                     AS INT) AS rank FROM s)
SELECT r.movie_id, r.rank, r.similar_movie_id, coalesce(m.title, 'Unknown') AS similar_title, r.similarity
FROM r LEFT JOIN movies m ON m.movie_id = r.similar_movie_id WHERE r.rank <= 10
"""

RANKING_METRICS_AT_K_SQL = f"""
WITH rel AS (SELECT DISTINCT t.user_id, t.movie_id FROM ratings_test t JOIN movies m ON m.movie_id = t.movie_id
             WHERE t.rating >= 4),
top AS ({_recommend_sql("SELECT DISTINCT user_id FROM rel",
                        "SELECT DISTINCT user_id, movie_id FROM ratings_base WHERE movie_id IS NOT NULL")}),
n AS (SELECT user_id, count(*) AS n_relevant FROM rel GROUP BY 1),
h AS (SELECT top.user_id, count(*) AS hits FROM top JOIN rel USING (user_id, movie_id) GROUP BY 1)
SELECT n.user_id, n.n_relevant, coalesce(h.hits, 0) AS hits, coalesce(h.hits, 0) / 10.0 AS precision_at_k,
       coalesce(h.hits, 0) / n.n_relevant AS recall_at_k
FROM n LEFT JOIN h USING (user_id)
"""

EVALUATE_ALL_MODELS_SQL = """
WITH names AS (SELECT DISTINCT model_name FROM model_registry
               WHERE model_name IN (SELECT model_name FROM user_factors)
                 AND model_name IN (SELECT model_name FROM movie_factors)),
mu AS (SELECT model_name, global_mean AS mu FROM (
         SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY created_at DESC) AS rn
         FROM model_registry) WHERE rn = 1 AND model_name IN (SELECT model_name FROM names)),
rows AS (SELECT user_id, movie_id, rating FROM ratings_test WHERE movie_id IS NOT NULL AND rating IS NOT NULL),
s AS (SELECT mu.model_name, r.rating, """ + _CLIP.format(x=_RAW_SCORE) + """ AS est
      FROM rows r CROSS JOIN mu
      LEFT JOIN user_factors u ON u.user_id = r.user_id AND u.model_name = mu.model_name
      LEFT JOIN movie_factors m ON m.movie_id = r.movie_id AND m.model_name = mu.model_name)
SELECT model_name, count(*) AS n, sqrt(avg((est - rating) ^ 2)) AS rmse, avg(abs(est - rating)) AS mae
FROM s GROUP BY model_name
"""

COLD_START_COVERAGE_SQL = """
WITH names AS (SELECT DISTINCT model_name FROM model_registry
               WHERE model_name IN (SELECT model_name FROM user_factors)
                 AND model_name IN (SELECT model_name FROM movie_factors)),
pairs AS (SELECT DISTINCT user_id, movie_id FROM ratings_test WHERE movie_id IS NOT NULL),
j AS (SELECT n.model_name, u.user_id IS NOT NULL AS has_u, m.movie_id IS NOT NULL AS has_m,
             u.features IS NOT NULL AND m.features IS NOT NULL
               AND list_count(u.features) = len(u.features) AND list_count(m.features) = len(m.features)
               AND len(u.features) = len(m.features) AS has_dot
      FROM pairs p CROSS JOIN names n
      LEFT JOIN user_factors u ON u.user_id = p.user_id AND u.model_name = n.model_name
      LEFT JOIN movie_factors m ON m.movie_id = p.movie_id AND m.model_name = n.model_name)
SELECT model_name, count(*) AS n_pairs, count(*) FILTER (WHERE has_dot) AS n_dot,
       count(*) FILTER (WHERE NOT has_u) AS n_user_missing, count(*) FILTER (WHERE NOT has_m) AS n_movie_missing
FROM j GROUP BY model_name
"""

SCORE_FEED_AS_SERVED_SQL = """
WITH r AS (SELECT DISTINCT created_at, model_name, global_mean AS mu FROM model_registry
           WHERE model_name IN (SELECT model_name FROM user_factors) AND model_name IN (SELECT model_name FROM movie_factors)),
e AS (SELECT f.*, r.* FROM (SELECT DISTINCT * FROM rating_feed) f LEFT JOIN r ON r.created_at <= f.event_time
      QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY r.created_at DESC NULLS LAST, r.model_name DESC) = 1),
s AS (SELECT mu.*, """ + _CLIP.format(x=_RAW_SCORE) + """ AS estimate
      FROM e mu LEFT JOIN user_factors u ON u.user_id = mu.user_id AND u.model_name = mu.model_name
      LEFT JOIN movie_factors m ON m.movie_id = mu.movie_id AND m.model_name = mu.model_name)
SELECT event_id, event_time, model_name, created_at AS model_created_at,
       CASE WHEN model_name IS NOT NULL THEN estimate END AS predicted_rating,
       CASE WHEN model_name IS NOT NULL THEN estimate - rating END AS error FROM s
"""
