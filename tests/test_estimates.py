"""Check sketches against exact counts and evaluate models on held-out coins."""

import math
import random
import statistics
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from planchet import jobs
from planchet.crosscheck import expand_sql
from planchet.plans.analytics.periods import QUANTILES
from planchet.sources.warehouse import Warehouse
from tests.support import assert_same_rows, run_sql, sql_rows, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_daily_sketches_count_distinct_ids(spark, data_dir, out_dir):
    sql = """WITH ${responses}
        SELECT called_at::DATE, list(api_id) FROM listed WHERE called_at IS NOT NULL GROUP BY 1 ORDER BY 1"""
    seen, expected = set(), []
    for day, ids in sql_rows(data_dir, expand_sql(sql)):
        seen |= set(ids)
        expected.append(
            (
                day,
                *(
                    pytest.approx(len(id_set), rel=0.03, abs=1)
                    for id_set in (set(ids), seen)
                ),
            )
        )
    assert (
        sorted(
            map(tuple, jobs.approx_discovered_ids(spark, data_dir, out_dir).collect())
        )
        == expected
    )
    assert all(
        len(row.sketch) < 20_000
        for row in Warehouse(spark, out_dir)["daily_id_sketches"].collect()
    )


def test_weight_quantiles_are_within_rank_error(spark, data_dir):
    sql = "SELECT floor(min_year / 50) * 50, list(weight) FROM coins WHERE min_year + weight IS NOT NULL GROUP BY 1"
    weights_by_period = dict(sql_rows(data_dir, sql))
    rows = jobs.approx_weight_quantiles(spark, data_dir).collect()
    assert {row.period_start: row.coin_count for row in rows} == {
        start: len(weights) for start, weights in weights_by_period.items()
    }
    for row in rows:
        weights = weights_by_period[row.period_start]
        for name, quantile in QUANTILES.items():
            assert row[name] in weights
            assert sum(weight < row[name] for weight in weights) <= (
                quantile + 0.01
            ) * len(weights)
            assert sum(weight <= row[name] for weight in weights) >= (
                quantile - 0.01
            ) * len(weights)


def assert_frequent_tags(spark, data_dir):
    exact = dict(
        sql_rows(
            data_dir,
            expand_sql("WITH ${tags} SELECT tag, count(*) FROM coin_tag GROUP BY tag"),
        )
    )
    total = sum(exact.values())
    approx = dict(jobs.approx_frequent_tags(spark, data_dir).collect())
    assert (
        approx.keys()
        >= {tag for tag, count in exact.items() if count >= 0.005 * total}
        != set()
    )
    assert all(
        exact[tag] >= 0.003 * total and abs(count - exact[tag]) <= 0.001 * total
        for tag, count in approx.items()
    )


def test_frequent_tags(spark, data_dir):
    assert_frequent_tags(spark, data_dir)


def test_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    coins = [
        {
            "id": key,
            "api_id": key,
            "tags": f"rare {key},common {key % 90},middling {key % 200}",
        }
        for key in range(60_000)
    ]
    coins += [
        {"id": -key, "api_id": -key, "tags": f"hot,common {key % 90 // 9}"}
        for key in range(1, 30_000)
    ]
    assert_frequent_tags(spark, write_tables(tmp_path, coins=coins))


def test_lookalikes_match_exact_nearest_neighbors(spark, data_dir):
    sql = """SELECT api_id, ln(weight), ln(size), ln(thickness)
        FROM coins WHERE weight > 0 AND size > 0 AND thickness > 0"""
    points = {api_id: point for api_id, *point in sql_rows(data_dir, sql)}
    feature_matrix = np.array(list(points.values()))
    rows = jobs.lookalike_coins(spark, data_dir).collect()
    expected = (
        (api_id, rank, float(distance))
        for api_id, point in points.items()
        for rank, distance in enumerate(
            np.sort(np.linalg.norm(feature_matrix - point, axis=1))[1:6], 1
        )
    )
    assert_same_rows(
        ((row.api_id, row.neighbor_no, row.distance) for row in rows), expected
    )
    assert all(
        row.distance
        == pytest.approx(math.dist(points[row.api_id], points[row.neighbor_api_id]))
        for row in rows
    )


def test_clusters_explain_most_of_the_variance(spark, scattered, sample_dir):
    sql = "SELECT api_id, ln(weight), ln(size) FROM coins WHERE weight > 0 AND size > 0"
    points = {api_id: point for api_id, *point in sql_rows(sample_dir, sql)}
    rows = jobs.cluster_coin_standards(spark, sample_dir).collect()
    centroids = {
        row.cluster_no: (math.log(row.center_weight), math.log(row.center_size))
        for row in rows
    }
    distances = {
        row.api_id: math.dist(points[row.api_id], centroids[row.cluster_no])
        for row in rows
    }

    assert centroids.keys() <= set(range(1, 13)) and len(
        {row[1:] for row in rows}
    ) == len(centroids)
    assert distances == pytest.approx(
        {
            api_id: min(math.dist(point, centroid) for centroid in centroids.values())
            for api_id, point in points.items()
        }
    )
    assert (
        statistics.mean(distance**2 for distance in distances.values())
        <= 0.1 * np.var(list(points.values()), axis=0).sum()
    )
    assert set(jobs.cluster_coin_standards(scattered, sample_dir).collect()) == set(
        rows
    )


def test_weight_imputation_beats_median_baseline(spark, scattered, sample_dir):
    rows = jobs.impute_coin_weight(spark, sample_dir).collect()
    median = statistics.median(float(row.weight) for row in rows if row.fold == "train")
    held_out = [
        (float(row.weight), row.predicted_weight) for row in rows if row.fold == "test"
    ]
    error = statistics.median(
        abs(prediction - weight) / weight for weight, prediction in held_out
    )
    assert error <= 0.2 * statistics.median(
        abs(median - weight) / weight for weight, _ in held_out
    )
    assert set(jobs.impute_coin_weight(scattered, sample_dir).collect()) == set(rows)


def test_metal_classifier_beats_majority_class_baseline(spark, sample_dir):
    rows = jobs.classify_coin_metal(spark, sample_dir).collect()
    train_counts = Counter(row.metal for row in rows if row.fold == "train")
    held_out = [row for row in rows if row.fold == "test"]
    baseline = statistics.mean(
        row.metal == train_counts.most_common(1)[0][0] for row in held_out
    )
    assert (
        statistics.mean(row.metal == row.predicted_metal for row in held_out)
        >= baseline + 0.3
    )
    assert {row.predicted_metal for row in rows} <= train_counts.keys()


def test_every_eligible_coin_has_fold_and_prediction(spark, data_dir):
    fold_template = (
        "CASE WHEN {} THEN if(api_id % 5 = 0, 'test', 'train') ELSE 'missing' END"
    )
    weight_rows = jobs.impute_coin_weight(spark, data_dir).collect()
    sql = f"SELECT api_id, {fold_template.format('weight > 0')}, weight FROM coins WHERE size > 0"
    assert_same_rows((row[:3] for row in weight_rows), sql_rows(data_dir, sql))
    assert all(0 < row.predicted_weight < math.inf for row in weight_rows)

    metal_rows = jobs.classify_coin_metal(spark, data_dir).collect()
    metal_expr = "nullif(lower(regexp_extract(composition, '[A-Za-z]+')), '')"
    sql = f"SELECT api_id, {fold_template.format(metal_expr + ' IS NOT NULL')}, {metal_expr} FROM coins WHERE weight > 0 AND size > 0"
    assert_same_rows((row[:3] for row in metal_rows), sql_rows(data_dir, sql))
    assert all(row.predicted_metal for row in metal_rows)


@pytest.mark.parametrize(
    "job, fact",
    [
        (jobs.impute_coin_weight, {"weight": Decimal(999)}),
        (jobs.classify_coin_metal, {"composition": "Tin"}),
    ],
)
def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, sample_dir, tmp_path, job, fact
):
    coins = [
        coin | fact if coin["api_id"] % 5 == 0 else coin
        for coin in run_sql(sample_dir, "FROM coins").to_pylist()
    ]
    random.Random(5).shuffle(coins)
    altered, original = (
        {row[0]: row[3] for row in job(spark, input_dir).collect()}
        for input_dir in (write_tables(tmp_path, coins=coins), sample_dir)
    )
    assert altered == original


@pytest.mark.parametrize(
    "job",
    [jobs.impute_coin_weight, jobs.classify_coin_metal, jobs.cluster_coin_standards],
)
def test_models_handle_single_row_input(spark, tmp_path, job):
    coin = {
        "id": 1,
        "api_id": 1,
        "weight": Decimal(3),
        "size": Decimal(20),
        "composition": "Zinc",
    }
    [row] = job(spark, write_tables(tmp_path, coins=[coin])).collect()
    assert None not in row
