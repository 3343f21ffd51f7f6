from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when, year

from macadam.accidents import queries as accidents
from macadam.accidents import risk
from macadam.accidents import sql as accident_sql
from macadam.accidents.tables import CARACT, USAGERS
from macadam.films import queries as films
from macadam.films import recommendations
from macadam.films.sql import TRAINING_RATINGS, RATING_CTES, HOLDOUT_RATINGS
from macadam.films.tables import RATINGS, valid_votes
from macadam.ml import cooccurrence, top_items
from macadam.ml.logistic import LogisticModel
from macadam.ml.recommender import RatingModel
from macadam.operators.cleaning import to_silver
from macadam.runtime import settings
from macadam.sources.parquet import read_table
from macadam.taxi import tips
from macadam.taxi.tables import TRIPS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    sql_rows,
    create_dataframe,
)

CUTOFF = date(2024, 6, 1)


def create_trips_df(spark, train_rows, holdout_rows=()):
    columns = ("trip_distance", "fare_amount", "tip_amount")
    splits = (
        (datetime(2024, 5, 31, 23, 59), train_rows),
        (datetime(2024, 6, 1), holdout_rows),
    )
    rows = (
        {"pickup_at": pickup_at, **dict(zip(columns, row))}
        for pickup_at, split in splits
        for row in split
    )
    return create_dataframe(spark, TRIPS.schema, rows).repartition(3)


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def test_tip_model_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(0)
    data = rng.uniform(1, 50, (300, 3))
    data[:, 2] += data[:, :2] @ [0.3, 0.1]
    design_matrix = np.column_stack([np.ones(300), data[:, :2]])
    coefficients = np.linalg.lstsq(design_matrix[:200], data[:200, 2])[0]
    errors = design_matrix @ coefficients - data[:, 2]

    trips_df = create_trips_df(spark, data[:200].tolist(), data[200:].tolist())
    expected = (
        200,
        100,
        *coefficients.tolist(),
        rmse(errors[:200]),
        rmse(errors[200:]),
    )
    assert_rows_equal(tips.evaluate(trips_df, CUTOFF), [expected])
    predictions_df = tips.predict_holdout(trips_df, CUTOFF).select("predicted_tip")
    assert_rows_equal(
        predictions_df, zip((design_matrix[200:] @ coefficients).tolist())
    )


@pytest.mark.parametrize(
    "earlier",
    [
        pytest.param([], id="no_trips"),
        pytest.param([(1.0, 5.0, 1.0), (2.0, 9.0, 0.0)], id="two_trips"),
        pytest.param([(0.1, float(n), 1.0) for n in range(30)], id="constant_distance"),
        pytest.param(
            [(n / 10, 3 + n * 0.7, n % 3.0) for n in range(30)], id="collinear"
        ),
    ],
)
def test_rank_deficient_fit_returns_nulls(spark, earlier):
    trips_df = create_trips_df(spark, earlier, [(1.0, 1.0, 1.0)])
    assert_rows_equal(tips.evaluate(trips_df, CUTOFF), [(len(earlier), 1, *[None] * 5)])
    assert_rows_equal(
        tips.predict_holdout(trips_df, CUTOFF).select("predicted_tip"), [(None,)]
    )


def test_logistic_model_recovers_positive_rate_per_category(spark):
    rates = {1: 0.1, 2: 0.5, None: 0.3, 99: 0.3}
    rows = [
        (code, n < rate * 2000) for code, rate in rates.items() for n in range(2000)
    ]
    examples_df = spark.createDataFrame(rows, "code int, label boolean")
    model = LogisticModel.fit(examples_df, {"code": range(1, 3)}, "label")
    fitted_rates = dict(
        examples_df.select("code", model.probability()).distinct().collect()
    )
    assert fitted_rates == pytest.approx(rates, abs=0.01)


def test_risk_model_scores_every_person_in_latest_year(spark, tables):
    scored_df = accidents.fatality_risk_model(spark, tables)
    assert_matches_sql(scored_df.drop("p_killed"), accident_sql.PEOPLE_TO_SCORE, tables)
    assert all(0 <= row.p_killed <= 1 for row in scored_df.collect())


def test_risk_model_predicts_fatalities_without_label_leakage(spark, typical_tables):
    specs = (CARACT, USAGERS)
    silver_dfs = (
        to_silver(read_table(spark, typical_tables, spec), spec) for spec in specs
    )
    examples_df = risk.build_risk_examples(*silver_dfs)
    scored_pdf = risk.train_and_score(examples_df, 2024).toPandas()
    pos_scores, neg_scores = (
        scored_pdf.p_killed[mask].to_numpy()
        for mask in (scored_pdf.killed, ~scored_pdf.killed)
    )
    roc_auc = (1 + np.sign(pos_scores[:, None] - neg_scores).mean()) / 2
    train_fatality_rate = (
        examples_df.where("an < 2024").agg(avg(col("killed").cast("int"))).first()[0]
    )
    assert roc_auc >= 0.7
    assert 1 / 1.5 <= scored_pdf.p_killed.mean() / train_fatality_rate <= 1.5

    flipped_labels_df = examples_df.withColumn(
        "killed", col("killed") != (col("an") >= 2024)
    )
    rescored_pdf = risk.train_and_score(flipped_labels_df, 2024).toPandas()
    assert sorted(rescored_pdf.p_killed) == pytest.approx(
        sorted(scored_pdf.p_killed), rel=1e-6
    )


def test_calibration_compares_expected_and_observed_deaths(spark):
    people = [(0.01, False), (0.015, True), (0.3, False), (0.4, True), (0.99, True)]
    calibration_df = risk.compute_calibration(
        spark.createDataFrame(people, "p_killed double, killed boolean")
    )
    assert_rows_equal(
        calibration_df, [(2.0**-7, 2, 0.025, 1), (0.25, 2, 0.7, 1), (0.5, 1, 0.99, 1)]
    )


def test_calibration_includes_all_scored_people(spark, awkward_tables):
    people = sql_rows(accident_sql.PEOPLE_TO_SCORE, awkward_tables)
    calibration_df = accidents.fatality_risk_calibration(spark, awkward_tables)
    totals_df = calibration_df.agg(F.sum("n_people"), F.sum("n_killed"))
    assert_rows_equal(totals_df, [(len(people), sum(killed for *_, killed in people))])


@pytest.mark.parametrize("block", [10_000, 7], ids=["one_block", "many_blocks"])
def test_recommendations_match_brute_force_scoring(spark, monkeypatch, block):
    monkeypatch.setattr(top_items, "_SCORES_IN_MEMORY", 100)
    rng = np.random.default_rng(0)
    user_factors = rng.normal(size=(30, 4))
    item_factors = rng.normal(size=(40, 4))
    seen = [(u, i) for u in range(29) for i in range(40) if rng.random() < 1 - u / 20]
    expected = []
    for user, scores in enumerate((user_factors @ item_factors.T).tolist()):
        unseen = [item for item in range(35) if (user, item) not in seen]
        top_k = sorted(unseen, key=scores.__getitem__, reverse=True)[:5]
        expected += [
            (user, position, item, scores[item])
            for position, item in enumerate(top_k, 1)
        ]

    factor_dfs = (
        spark.createDataFrame(
            enumerate(vectors.tolist()), f"{key} bigint, vector array<double>"
        )
        for key, vectors in (("user", user_factors), ("item", item_factors[:35]))
    )
    seen_df = spark.createDataFrame(seen, "user bigint, item bigint")
    assert_rows_equal(
        top_items.recommend_top_items(*factor_dfs, seen_df, 5, block, block), expected
    )


def test_rating_model_learns_preferences_with_skewed_item_popularity(spark):
    rng = np.random.default_rng(0)
    user_factors = rng.choice([-1.0, 1.0], 12_000)
    item_factors = rng.choice([-1.0, 1.0], 60)
    rows = [
        (
            2**40 + user,
            int(item),
            float(3 + 1.5 * user_factors[user] * item_factors[item]),
            index < 3,
        )
        for user in range(12_000)
        for index, item in enumerate([0, *rng.choice(range(1, 60), 3, replace=False)])
    ]
    ratings_df = spark.createDataFrame(
        rows, "user bigint, item bigint, rating double, known boolean"
    )
    model = RatingModel.fit(ratings_df.where("known").drop("known"))
    holdout_pdf = model.predict(ratings_df.where("NOT known")).toPandas()
    assert len(holdout_pdf) == 12_000
    assert rmse(holdout_pdf.score - holdout_pdf.rating) < 0.5 * rmse(
        holdout_pdf.rating - 3
    )


def test_recommends_top_unseen_films_for_every_user(spark, tables):
    ratings = sql_rows(
        f"{RATING_CTES} SELECT userid, movieid, rating FROM votes", tables
    )
    titles = dict(sql_rows("SELECT movieid, title FROM movies", tables))
    seen_by_user = defaultdict(set)
    ratings_by_film = defaultdict(list)
    recs_by_user = defaultdict(list)
    for user, film, rating in ratings:
        seen_by_user[user].add(film)
        ratings_by_film[film].append(rating)
    candidates = {film for film in titles if len(ratings_by_film[film]) >= 5}

    recs = sorted(films.movie_recommendations(spark, tables).collect())
    for row in recs:
        recs_by_user[row.userid].append(row)
        assert row.title == titles[row.movieid]
    assert set(recs_by_user) <= set(seen_by_user)
    for user, rows in ((user, recs_by_user[user]) for user in seen_by_user):
        unseen = candidates - seen_by_user[user]
        assert [row.position for row in rows] == list(
            range(1, min(10, len(unseen)) + 1)
        )
        assert len(unseen.intersection(row.movieid for row in rows)) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )

    if len(ratings) >= 5000:
        film_mean_ratings = [np.mean(ratings_by_film[row.movieid]) for row in recs]
        assert (
            np.mean(film_mean_ratings)
            >= np.mean([rating for *_, rating in ratings]) + 0.25
        )
        assert len({row.score for row in recs}) > len({row.movieid for row in recs})


def test_holdout_predictions_outperform_mean_baseline(spark, tables):
    result_df = films.rating_prediction_holdout(spark, tables)
    assert_matches_sql(result_df.drop("predicted_rating"), HOLDOUT_RATINGS, tables)

    holdout_pdf = result_df.toPandas()
    assert holdout_pdf.predicted_rating.between(0.5, 5).all()
    ((n_train, train_mean),) = sql_rows(
        f"SELECT count(*), avg(rating) FROM ({TRAINING_RATINGS})", tables
    )
    if n_train >= 5000:
        assert rmse(holdout_pdf.predicted_rating - holdout_pdf.rating) <= 0.8 * rmse(
            train_mean - holdout_pdf.rating
        )


def test_predictions_do_not_depend_on_the_number_of_partitions(spark, typical_tables):
    def collect_predictions(num_partitions):
        conf = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
        with settings(spark, conf):
            return films.rating_prediction_holdout(spark, typical_tables).collect()

    assert_rows_equal(collect_predictions("200"), collect_predictions("8"))


@pytest.mark.parametrize(
    "block, likes_per_task", [(1000, 10**6), (7, 50)], ids=["one", "many"]
)
def test_cooccurrences_match_brute_force_counts(
    spark, monkeypatch, block, likes_per_task
):
    monkeypatch.setattr(cooccurrence, "_PAIRS_IN_MEMORY", 20)
    rng = np.random.default_rng(0)
    baskets = [range(30), *({0, *rng.choice(30, 5).tolist()} for _ in range(100))]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    rows = [(user, item) for user, basket in enumerate(baskets) for item in basket]
    likes_df = spark.createDataFrame(rows, "user bigint, item bigint")
    counts_df = cooccurrence.count_cooccurrences(likes_df, 30, 3, block, likes_per_task)
    assert_rows_equal(
        counts_df, [(*pair, n) for pair, n in pair_counts.items() if n >= 3]
    )


def test_holdout_ratings_do_not_leak_into_predictions(spark, awkward_tables):
    cutoff = date(2024, 1, 1)
    ratings_df = valid_votes(read_table(spark, awkward_tables, RATINGS))
    train_rating = when(year("rated_at") < cutoff.year, col("rating"))
    altered_df = ratings_df.withColumn("rating", train_rating.otherwise(0.5))
    results = (
        recommendations.predict_holdout_ratings(df, cutoff).collect()
        for df in (ratings_df, altered_df)
    )
    expected, actual = (
        {row[:2]: row.predicted_rating for row in result} for result in results
    )
    assert expected and expected == pytest.approx(actual, rel=1e-4)
