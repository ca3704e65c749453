"""Tests that evaluate the ML models on holdout data and against NumPy reference implementations."""

import random
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

from claimsieve.catalog import JOBS
from claimsieve.models import mixture, patients
from claimsieve.models.prices import PriceModel
from claimsieve.settings import Settings
from claimsieve.statements import load_statement
from tests.comparison import collect_sorted_rows, run_sql
from tests.rows import make_claim_rows, frame


def area_under_curve(scores, is_fraud):
    n_pos, n_neg = is_fraud.sum(), (~is_fraud).sum()
    return (scores.rank()[is_fraud].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_fraud_scores_outperform_amount_baseline_on_holdout(
    spark, sample_dir, empty_dir, tmp_path
):
    scores_df = JOBS["claim_fraud_scores"](
        spark, sample_dir, Settings(output_dir=str(tmp_path))
    )
    labels = run_sql(
        """SELECT id, any_value(amount)::DOUBLE AS amount, arg_max(is_fraud, review_id) AS is_fraud,
            arg_max(reviewed_at, review_id) < TIMESTAMPTZ '2024-06-01 00:00:00Z' AS is_early
        FROM claims JOIN claim_reviews ON id = claim_id WHERE is_fraud IS NOT NULL GROUP BY id""",
        sample_dir,
    ).to_pandas()
    scored = scores_df.toArrow().to_pandas().sort_values("id")
    labelled = scored.merge(labels, on="id")
    train = labelled[labelled.is_early]
    holdout = labelled[~labelled.is_early]
    assert (set(train.data_split), set(holdout.data_split)) == ({"train"}, {"holdout"})
    assert (scored.data_split == "unlabelled").sum() == len(scored) - len(labelled)
    assert scored.score.between(0, 1).all()

    is_fraud = holdout.is_fraud
    assert area_under_curve(holdout.score, is_fraud) > area_under_curve(
        holdout.amount, is_fraud
    )
    baseline_brier_score = ((is_fraud - train.is_fraud.mean()) ** 2).mean()
    assert ((is_fraud - holdout.score) ** 2).mean() < 0.7 * baseline_brier_score

    # The saved model reproduces the scores without any review labels.
    model_input = {"fraud_model": f"{tmp_path}/fraud_model"}
    inputs = model_input | {"claim_reviews": f"{empty_dir}/claim_reviews.parquet"}
    rescored_df = JOBS["claim_fraud_scores"](spark, sample_dir, Settings(inputs=inputs))
    assert [
        row[1] for row in collect_sorted_rows(rescored_df, "id", "score")
    ] == pytest.approx(list(scored.score))


def test_empty_peer_group_is_reseeded_from_patient(spark, monkeypatch, caplog):
    monkeypatch.setattr(
        KMeansModel, "clusterCenters", lambda _: [np.zeros(3), np.full(3, 99.0)]
    )
    features_df = spark.range(40).selectExpr(
        "id patient_id", "id claim_count", "id billed_amount"
    )
    peers_df = patients.assign_peer_groups(
        features_df.withColumn("group_count", F.lit(1))
    )
    assert {group for group, in collect_sorted_rows(peers_df, "peer_group")} == set(
        range(5)
    )
    assert "peer group is empty" in caplog.text


def test_mixture_warns_when_not_converged(spark, monkeypatch, caplog):
    monkeypatch.setattr(mixture, "_MAX_STEPS", 3)
    mixture.fit_amount_mixture(frame(spark, "claims", make_claim_rows([1, 2, 3, 500])))
    assert "still improving" in caplog.text


def test_price_model_outperforms_median_baseline_on_holdout(spark, sample_dir):
    predictions = (
        JOBS["expected_claim_amounts"](spark, sample_dir).toArrow().to_pandas()
    )
    amount = predictions.amount.astype(float)
    is_train = predictions.data_split == "train"
    median_abs_error = (amount - predictions.expected_amount)[~is_train].abs().median()
    assert (
        median_abs_error
        < 0.25 * (amount - amount[is_train].median())[~is_train].abs().median()
    )


def test_saved_price_model_ignores_outliers_and_handles_unseen_drugs(spark, tmp_path):
    def make_df(rows):
        columns = ["drug_code", "grp", "quantity", "amount"]
        return spark.createDataFrame(pa.table(list(zip(*rows)), columns))

    train_rows = [
        (code, group, quantity, Decimal(markup * (5 + unit_price * quantity)))
        for code, group, unit_price in (("1", "cheap", 1), ("2", "dear", 10))
        for quantity in (10.0, 30.0, 90.0)
        for markup in (1, 1, 1, 32)
    ]
    PriceModel.fit(make_df(train_rows)).save(str(tmp_path))
    test_rows = [
        ("1", "misspelt", 20.0, 25),
        ("new", "dear", 20.0, 205),
        ("2", "dear", None, 305),
    ]
    predictions_df = PriceModel.load(spark, str(tmp_path)).predict(
        make_df([*test_rows, (None, "new", 0.0, 0)])
    )
    (_, unseen_prediction), *known_rows = collect_sorted_rows(
        predictions_df, "amount", "expected_amount"
    )
    assert unseen_prediction > 0
    assert [prediction for _, prediction in known_rows] == pytest.approx([25, 205, 305])


def weighted_densities(log_amounts, weight, mean, std):
    z_scores = (log_amounts[:, None] - mean) / std
    return weight * np.exp(-(z_scores**2) / 2) / (std * np.sqrt(2 * np.pi))


def fit_mixture_reference(log_amounts):
    is_high = log_amounts > log_amounts.mean() + 2 * log_amounts.std()
    responsibilities = (
        np.stack([~is_high, is_high] if is_high.any() else [~is_high], axis=1) * 1.0
    )
    for _ in range(51):
        soft_counts = responsibilities.sum(axis=0)
        mean = log_amounts @ responsibilities / soft_counts
        variance = ((log_amounts[:, None] - mean) ** 2 * responsibilities).sum(
            axis=0
        ) / soft_counts
        parameters = (
            soft_counts / len(log_amounts),
            mean,
            np.maximum(np.sqrt(variance), 0.01),
        )
        joint = weighted_densities(log_amounts, *parameters)
        responsibilities = joint / joint.sum(axis=1, keepdims=True)
    return parameters


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_mixture_fits_at_least_as_well_as_per_claim_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    amounts = run_sql("SELECT amount::DOUBLE FROM claims WHERE amount > 0", data_dir)
    log_amounts = np.log(amounts[0].to_numpy())
    _, *fitted_params, counts = np.array(
        collect_sorted_rows(JOBS["claim_amount_mixture"](spark, data_dir))
    ).T

    def mean_log_likelihood(parameters):
        return np.log(weighted_densities(log_amounts, *parameters).sum(axis=1)).mean()

    assert list(counts) == [len(log_amounts)] * 2
    assert fitted_params[0].sum() == pytest.approx(1)
    assert fitted_params[1][0] <= fitted_params[1][1]
    assert (
        mean_log_likelihood(fitted_params)
        >= mean_log_likelihood(fit_mixture_reference(log_amounts)) - 1e-4
    )


def test_mixture_requires_two_distinct_amounts_and_recovers_both(spark):
    assert mixture.fit_amount_mixture(
        frame(spark, "claims", make_claim_rows([42, 42, 0, -1]))
    ).isEmpty()
    components_df = mixture.fit_amount_mixture(
        frame(spark, "claims", make_claim_rows([42] * 63 + [1344]))
    )
    expected = [(1, 63 / 64, np.log(42), 0.01, 64), (2, 1 / 64, np.log(1344), 0.01, 64)]
    assert np.array(collect_sorted_rows(components_df)) == pytest.approx(
        np.array(expected)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_peer_groups_are_compact_and_report_distance_to_centroid(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    peers = JOBS["patient_peer_groups"](spark, data_dir).toArrow()
    expected_features = run_sql(
        f"""SELECT patient_id, count(*), sum(greatest(amount, 0)), (
            SELECT count(DISTINCT grp) FROM ({load_statement("resolved_prescriptions")}) rx
            WHERE rx.patient_id = printf('%07d', claims.patient_id))
        FROM claims GROUP BY patient_id""",
        data_dir,
    )
    assert collect_sorted_rows(
        peers, "patient_id", *patients.PEER_MEASURES
    ) == collect_sorted_rows(expected_features)

    peers = peers.to_pandas()
    log_features = np.log1p(peers[list(patients.PEER_MEASURES)].astype(float))
    points = (
        (log_features - log_features.mean()) / log_features.std(ddof=0)
    ).to_numpy()
    centroids = np.array(
        [points[peers.peer_group == group].mean(axis=0) for group in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(peers)), peers.peer_group]
    assert peers.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-9)
    assert (distances.argmin(axis=1) == peers.peer_group).mean() >= 0.95
    assert (assigned_distances**2).mean() <= 0.4 * (points**2).sum(axis=1).mean()


@pytest.mark.parametrize("different", [1, 3, 5])
def test_few_distinct_feature_vectors_get_one_peer_group_each(spark, different):
    feature = F.col("patient_id") % different
    patients_df = spark.range(30).toDF("patient_id")
    peers_df = patients.assign_peer_groups(
        patients_df.withColumns(dict.fromkeys(patients.PEER_MEASURES, feature))
    )
    groups, distances = zip(*collect_sorted_rows(peers_df, "peer_group", "distance"))
    assert set(groups) == set(range(different))
    assert distances == pytest.approx([0] * 30, abs=1e-9)


def test_most_anomalous_patients_have_higher_fraud_rate(spark, sample_dir):
    ranked = JOBS["patient_anomaly_ranking"](spark, sample_dir).toArrow().to_pandas()
    fraud_rates = run_sql(
        """SELECT printf('%07d', patient_id) AS patient_key, avg(is_fraud::INT) AS fraud_share
        FROM claims JOIN claim_reviews ON id = claim_id GROUP BY ALL""",
        sample_dir,
    )
    labelled = ranked.merge(fraud_rates.to_pandas())
    top_anomalies = labelled[labelled.place <= len(ranked) / 20]
    assert top_anomalies.fraud_share.mean() > 1.5 * labelled.fraud_share.mean()


def test_multivariate_outlier_ranks_first(spark):
    rng = random.Random(0)
    visits = [rng.randrange(1, 30) for _ in range(500)]
    features = {
        name: [1 + rng.random() for _ in range(501)]
        for name in patients.BEHAVIOUR_FEATURES
    }
    features["claim_count"], features["doctor_count"] = [3, *visits], [25, *visits]
    keys = {"patient_key": ["shopper", *map(str, range(500))]}
    ranked_df = patients.rank_anomalies(
        spark.createDataFrame(pa.table(keys | features))
    )
    top_anomaly = ranked_df.where(F.col("place") == 1).first()
    assert top_anomaly.patient_key == "shopper"
    assert top_anomaly.main_signal in ("claim_count", "doctor_count")
    assert collect_sorted_rows(ranked_df, "place") == [
        (rank,) for rank in range(1, 502)
    ]
