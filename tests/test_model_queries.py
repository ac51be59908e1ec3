"""Test that model queries return the expected rows and outperform simple baselines on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise
from statistics import fmean

import pytest

from panewright.ml.model import Model
from panewright.ml.tracking import Experiment
from panewright.plans.fire import als_jobs
from panewright.plans.fire.als_data import FEATURES
from panewright.queries import als, als_sql, bike, bike_sql, fire_sql, taxi
from panewright.queries.formats_sql import trimmed_int
from panewright.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, fetch_sql_records


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def calls(data_dir):
    return fetch_sql_records(data_dir, als_sql.MODEL_ROWS)


def get_features(call) -> tuple:
    return tuple(call[name] for name in FEATURES.names)


def complete(calls):
    return [call for call in calls if None not in (*get_features(call), call["label"])]


def filter_to_known_categories(train, calls):
    categories = {name: {call[name] for call in train} for name in FEATURES.categorical}
    return [
        call
        for call in calls
        if all(call[name] in values for name, values in categories.items())
    ]


def split_train_test(calls):
    train = [call for call in complete(calls) if call["split"] == "train"]
    return train, filter_to_known_categories(
        train, [call for call in complete(calls) if call["split"] == "test"]
    )


def assert_accuracy_beats_baseline(accuracy, train, test):
    """Assert that accuracy beats a majority-class baseline per unit type, given enough test rows."""
    assert (accuracy is None) == (not test)
    if len(test) >= 300:
        votes = Counter()
        for call in train:
            votes[call["unit_type"]] += 2 * call["label"] - 1
        assert (
            accuracy
            >= fmean(call["label"] == (votes[call["unit_type"]] > 0) for call in test)
            + 0.03
        )


def assert_consistent_predictions(pairs):
    predictions_by_features = defaultdict(set)
    for features, prediction in pairs:
        predictions_by_features[features].add(prediction)
    assert all(
        len(predictions) == 1 for predictions in predictions_by_features.values()
    )


def test_training_job(spark, data_dir):
    rows = [row.asDict() for row in als.training_job(spark, data_dir).collect()]
    columns = f"call_type, unit_type, {trimmed_int('station_area')}, final_priority, {fire_sql.RESPONSE_SECONDS}"
    _, expected = run_sql(
        data_dir, f"SELECT {columns}, als_unit::int FROM ({fire_sql.EXPORT_LINES})"
    )
    assert_same_rows([(*get_features(row), row["label"]) for row in rows], expected)
    assert sum(row["split"] == "train" for row in rows) == pytest.approx(
        0.8 * len(rows), abs=2 * math.sqrt(len(rows))
    )

    train, test = split_train_test(rows)
    assert_same_rows(
        [row for row in rows if row["prediction"] is not None], train + test
    )
    assert_consistent_predictions(
        (get_features(row), row["prediction"]) for row in train + test
    )
    (run_accuracy,) = {row["run_accuracy"] for row in rows}
    assert run_accuracy == pytest.approx(
        fmean(row["prediction"] == row["label"] for row in test)
    )
    assert_accuracy_beats_baseline(run_accuracy, train, test)


def test_training_job_is_independent_of_input_partitioning(
    spark, configure, sample_dir
):
    results = []
    for num_partitions in ("1", "40"):
        configure(
            {
                "spark.sql.files.minPartitionNum": num_partitions,
                "spark.sql.files.openCostInBytes": "1",
            }
        )
        results.append(als.training_job(spark, sample_dir).collect())
    assert_same_rows(*results)


def test_batch_scoring(spark, data_dir, calls):
    rows = als.batch_scoring(spark, data_dir).collect()
    train, test = split_train_test(calls)
    scorable = filter_to_known_categories(
        train, [call for call in calls if None not in get_features(call)]
    )
    expected = [
        (c["record_id"], c["split"] == "train" and c["label"] is not None, c["label"])
        for c in scorable
    ]
    assert_same_rows([row[:3] for row in rows], expected)

    leaf_labels = defaultdict(list)
    for row in rows:
        assert row.prediction == (row.probability > 0.5)
        leaf_labels[row.probability] += [row.label] * row.is_training
    assert len(leaf_labels) <= 8 and all(
        prob == pytest.approx(fmean(labels)) for prob, labels in leaf_labels.items()
    )
    predictions = {row.record_id: row.prediction for row in rows}
    assert_accuracy_beats_baseline(
        fmean(predictions[call["record_id"]] == call["label"] for call in test),
        train,
        test,
    )


def test_stream_scoring(spark, data_dir, calls):
    rows = als.stream_scoring(spark, data_dir).collect()
    train, test = split_train_test(calls)
    statuses = {call["record_id"]: "unseen_category" for call in calls}
    statuses |= {
        call["record_id"]: "scored" for call in filter_to_known_categories(train, calls)
    }
    statuses |= {
        call["record_id"]: "null_feature"
        for call in calls
        if None in get_features(call)
    }
    assert_same_rows(
        [row[:3] for row in rows],
        [(c["record_id"], statuses[c["record_id"]], c["label"]) for c in calls],
    )
    assert all((row.prediction is not None) == (row.status == "scored") for row in rows)
    predictions = {row.record_id: row.prediction for row in rows}
    assert_consistent_predictions(
        (get_features(call), predictions[call["record_id"]]) for call in calls
    )
    assert_accuracy_beats_baseline(
        fmean(predictions[call["record_id"]] == call["label"] for call in test),
        train,
        test,
    )


def test_holdout_report(spark, data_dir, calls):
    rows = als.holdout_report(spark, data_dir).collect()
    train, test = split_train_test(calls)
    assert {row.unit_type: row.tested_rows for row in rows} == Counter(
        call["unit_type"] for call in test
    )
    for row in rows:
        assert row.positive_rows == sum(
            call["label"] for call in test if call["unit_type"] == row.unit_type
        )
        assert row.true_positives + row.false_negatives == row.positive_rows
        assert (
            row.true_negatives + row.false_positives
            == row.tested_rows - row.positive_rows
        )
        assert row.accuracy == pytest.approx(
            (row.true_positives + row.true_negatives) / row.tested_rows
        )
    assert_accuracy_beats_baseline(
        sum(row.true_positives + row.true_negatives for row in rows) / len(test),
        train,
        test,
    )


def test_tree_rules(spark, data_dir, calls):
    calls_by_node = {1: complete(calls)}
    num_correct = 0
    for node in sorted(
        als.tree_rules(spark, data_dir).collect(), key=lambda row: row.node_id
    ):
        node_calls = calls_by_node.pop(node.node_id)
        positives = sum(call["label"] for call in node_calls)
        assert node.node_id < 16 and node[4:] == (
            len(node_calls),
            positives,
            int(2 * positives > len(node_calls)),
        )
        if node.feature is None:
            num_correct += max(positives, len(node_calls) - positives)
            continue
        assert (node.threshold is None) != (node.left_categories is None)
        for call in node_calls:
            value = call[node.feature]
            goes_left = (
                value in node.left_categories
                if node.threshold is None
                else value <= node.threshold
            )
            calls_by_node.setdefault(2 * node.node_id + (not goes_left), []).append(
                call
            )
    assert not calls_by_node
    assert_accuracy_beats_baseline(
        num_correct / len(complete(calls)), complete(calls), complete(calls)
    )


def test_depth_search(spark, data_dir, calls):
    rows = als.depth_search(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (depth, fold) for depth in (1, 3, 5, 8) for fold in range(3)
    ]
    for row in rows:
        train = [
            call
            for call in complete(calls)
            if (call["call_number"] or 0) % 3 != row.fold
        ]
        test = filter_to_known_categories(
            train,
            [
                call
                for call in complete(calls)
                if (call["call_number"] or 0) % 3 == row.fold
            ],
        )
        assert (row.train_rows, row.tested_rows) == (len(train), len(test))
        if row.max_depth in (3, 5):
            assert_accuracy_beats_baseline(row.accuracy, train, test)
    best_depth = max(
        (1, 3, 5, 8),
        key=lambda depth: fmean(row.accuracy for row in rows if row.max_depth == depth),
    )
    assert all(row.is_best == (row.max_depth == best_depth) for row in rows)


def test_feature_ablation(spark, data_dir, calls):
    rows = {
        row.feature_set: row for row in als.feature_ablation(spark, data_dir).collect()
    }
    train, test = split_train_test(
        [call for call in calls if call["number_of_alarms"] is not None]
    )
    assert set(rows) == {
        "base",
        "with_number_of_alarms",
        *(f"without_{name}" for name in FEATURES.names),
    }
    for row in rows.values():
        assert (row.train_rows, row.tested_rows) == (len(train), len(test))
        assert row.accuracy_change == pytest.approx(
            row.accuracy - rows["base"].accuracy
        )
    assert_accuracy_beats_baseline(rows["base"].accuracy, train, test)
    assert rows["without_station_area"].accuracy_change < -0.03


def test_monthly_backtest(spark, data_dir, calls):
    calls_by_month = defaultdict(list)
    for call in complete(calls):
        calls_by_month[f"{call['received_dt_tm']:%Y-%m}"].append(call)
    rows = sorted(als.monthly_backtest(spark, data_dir).collect())
    assert [row.yyyy_mm for row in rows] == sorted(calls_by_month)[1:]
    for row in rows:
        train = [
            call
            for month, month_calls in calls_by_month.items()
            if month < row.yyyy_mm
            for call in month_calls
        ]
        test = filter_to_known_categories(train, calls_by_month[row.yyyy_mm])
        assert row[1:4] == (
            len(train),
            len(test),
            len(calls_by_month[row.yyyy_mm]) - len(test),
        )
        assert_accuracy_beats_baseline(row.accuracy, train, test)


def test_boosting(spark, data_dir, calls):
    rows = sorted(als.boosting_curve(spark, data_dir).collect())
    train, test = split_train_test(calls)
    assert [row[:3] for row in rows] == [
        (iteration, len(train), len(test)) for iteration in range(1, 11)
    ]
    assert all(
        current.train_log_loss < previous.train_log_loss
        for previous, current in pairwise(rows)
    )
    assert_accuracy_beats_baseline(rows[-1].accuracy, train, test)


def test_autolog_captures_params_metrics_and_model_files(spark, odd_dir):
    logged_values = {
        (row.kind, row.name): row.value
        for row in als.run_autolog(spark, odd_dir).collect()
    }
    assert logged_values["param", "1.DecisionTreeClassificationModel.maxDepth"] == "3"
    assert (
        logged_values["param", "1.DecisionTreeClassificationModel.impurity"] == "gini"
    )
    assert 0 <= float(logged_values["metric", "accuracy"]) <= 1
    assert int(logged_values["model_file", "inputs.json"]) > 0
    assert Model.load(spark, logged_values["param", "model_path"]).features == FEATURES


def test_logged_run_is_reproducible(spark, sample_dir, database):
    calls_df = read_table(spark, sample_dir, "fire_calls")
    first_run = als_jobs.run_logged_training(calls_df, database, seed=5, max_depth=4)
    als_jobs.repeat_run(calls_df.repartition(3), database, first_run.run_id)
    runs = [
        dict(row.params + row.metrics)
        for row in Experiment(database, als_jobs.EXPERIMENT).runs().collect()
    ]
    assert len(runs) == 2
    assert {name for name in runs[0] if runs[0][name] != runs[1][name]} == {
        "model_path",
        "fit_seconds",
    }


def test_fare_model(spark, data_dir):
    valid_trips_sql = """
        SELECT trip_id, tpep_pickup_datetime, trip_distance, fare_amount FROM taxi_trips
        WHERE tpep_pickup_datetime IS NOT NULL AND isfinite(trip_distance) AND isfinite(fare_amount)
          AND trip_distance > 0 AND fare_amount > 0"""
    _, trips = run_sql(data_dir, valid_trips_sql)
    rows = taxi.fare_model(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [trip for trip in trips if trip[1].date() >= date(2016, 3, 1)],
    )
    assert all(math.isfinite(row.predicted_fare) for row in rows)
    if len(rows) >= 500:
        mean_fare = fmean(
            trip[3] for trip in trips if trip[1].date() < date(2016, 3, 1)
        )
        mae = fmean(abs(row.predicted_fare - row.fare_amount) for row in rows)
        assert mae <= 0.5 * fmean(abs(mean_fare - row.fare_amount) for row in rows)
        shorter_trip_fares, longer_trip_fares = (
            [row.predicted_fare for row in rows if low < row.trip_distance < low + 2]
            for low in (12, 16)
        )
        assert min(longer_trip_fares) > max(shorter_trip_fares)


def test_bike_demand_model(spark, data_dir):
    valid_rentals_sql = f"""
        SELECT instant, area, dteday, hr, cnt FROM ({bike_sql.RENTALS})
        WHERE cnt >= 0 AND dteday IS NOT NULL
          AND "temp" + atemp + hum + windspeed + hr + workingday + weathersit IS NOT NULL"""
    _, rentals = run_sql(data_dir, valid_rentals_sql)
    rows = bike.demand_model(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in rows],
        [record for record in rentals if record[2] >= date(2022, 10, 1)],
    )
    assert all(0 <= row.predicted_cnt < math.inf for row in rows)
    if len(rows) >= 500:
        mean_count = fmean(
            record[4] for record in rentals if record[2] < date(2022, 10, 1)
        )
        mse = fmean((row.predicted_cnt - row.cnt) ** 2 for row in rows)
        assert mse <= 0.75**2 * fmean((mean_count - row.cnt) ** 2 for row in rows)


@pytest.mark.parametrize(
    "query",
    [
        als.training_job,
        als.batch_scoring,
        als.stream_scoring,
        als.holdout_report,
        als.monthly_backtest,
        bike.demand_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
