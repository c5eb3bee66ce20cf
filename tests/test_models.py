"""Test that models beat their baselines on held-out data, avoid data leakage, and handle small datasets."""

import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from quarterbook.models.categories import predict_categories
from quarterbook.models.forecast import forecast
from quarterbook.plans import learning
from quarterbook.plans.inputs import read_expenses_and_operators
from tests.support.building import write_tables
from tests.support.comparing import assert_same_rows, run_statement


def test_forecast_beats_prior_year_baseline_without_target_leakage(spark, sample_dir):
    rows = learning.forecast_operator_expenses(spark, sample_dir).collect()
    eval_rows = [
        row
        for row in rows
        if row.year_ago_total is not None and (row.actual_total or 0) > 0
    ]

    def median_relative_error(column: str) -> float:
        return statistics.median(
            abs(float(row[column]) / float(row.actual_total) - 1) for row in eval_rows
        )

    assert len(eval_rows) >= 100
    assert median_relative_error("predicted_total") < 0.75 * median_relative_error(
        "year_ago_total"
    )

    expenses_df, _ = read_expenses_and_operators(spark, sample_dir)
    amount = col("valor_despesas")
    perturbed_amount = when(
        col("trimestre") >= rows[0].quarter_start, -amount
    ).otherwise(amount)
    perturbed_rows = forecast(
        expenses_df.withColumn("valor_despesas", perturbed_amount), backtest=True
    ).collect()
    assert {(row[0], row.predicted_total) for row in perturbed_rows} == {
        (row[0], row.predicted_total) for row in rows
    }

    future_rows = forecast(
        expenses_df.where(col("trimestre") < rows[0].quarter_start), backtest=False
    ).collect()
    assert {(row[0], row.predicted_total) for row in future_rows} == {
        (row[0], row.predicted_total) for row in rows
    }


def test_forecast_is_finite_for_every_operator_in_previous_quarter(spark, awkward_dir):
    rows = learning.forecast_operator_expenses(spark, awkward_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        run_statement("exact_forecast_columns", awkward_dir).fetchall(),
    )
    assert all(math.isfinite(row.predicted_total) for row in rows)


def test_forecast_is_accurate_for_constant_spending(spark, tmp_path):
    quarters = [
        (2024, 1),
        (2024, 2),
        (2024, 3),
        (2024, 4),
        (2025, 1),
        (2025, 2),
        (2025, 3),
    ]
    lines = [
        (year * 4 + q, 1, f"{year}-{3 * q:02d}-01", year, "4", "", f"{100 * q}")
        for year, q in quarters
    ]
    data_dir = write_tables(tmp_path, despesas=lines)
    (backtest_row,) = learning.forecast_operator_expenses(spark, data_dir).collect()
    assert backtest_row.predicted_total == pytest.approx(300, rel=0.01)
    (future_row,) = learning.forecast_next_quarter(spark, data_dir).collect()
    assert (str(future_row.quarter_start), future_row.predicted_total) == (
        "2025-10-01",
        pytest.approx(400, rel=0.01),
    )


def test_forecast_with_single_training_example(spark, tmp_path):
    amounts = {
        "2024-01-01": "100",
        "2024-04-01": "-5",
        "2024-07-01": "330",
        "2024-10-01": "400",
    }
    lines = [
        (line_id, 1, day, 2024, "4", "", amount)
        for line_id, (day, amount) in enumerate(amounts.items())
    ]
    (row,) = learning.forecast_operator_expenses(
        spark, write_tables(tmp_path, despesas=lines)
    ).collect()
    assert 400 <= row.predicted_total <= 440


def test_classifier_beats_majority_class_baseline_without_label_leakage(
    spark, sample_dir
):
    rows = learning.infer_operator_category(spark, sample_dir).collect()
    train_label_counts = Counter(row.modalidade for row in rows if row.split == "TRAIN")
    test_rows = [row for row in rows if row.split == "TEST"]
    assert len(test_rows) >= 40
    assert_same_rows(
        [row[:3] for row in rows],
        run_statement("exact_category_splits", sample_dir).fetchall(),
    )
    assert {row.predicted for row in rows} <= train_label_counts.keys()
    baseline_accuracy = statistics.mean(
        row.modalidade == train_label_counts.most_common(1)[0][0] for row in test_rows
    )
    assert (
        statistics.mean(row.modalidade == row.predicted for row in test_rows)
        > baseline_accuracy + 0.3
    )

    expenses_df, operators_df = read_expenses_and_operators(spark, sample_dir)
    perturbed_label = when(col("registro_ans") % 5 == 0, "Filantropia").otherwise(
        col("modalidade")
    )
    perturbed_rows = predict_categories(
        expenses_df, operators_df.withColumn("modalidade", perturbed_label)
    ).collect()
    assert {(row[0], row.predicted) for row in perturbed_rows} == {
        (row[0], row.predicted) for row in rows
    }


@pytest.mark.parametrize(
    "category, predicted", [("Cooperativa", "Cooperativa"), ("DESCONHECIDO", None)]
)
def test_classifier_with_one_or_no_training_label(spark, tmp_path, category, predicted):
    operators = [
        (1, "1", "A", category),
        (5, "5", "B", "Seguradora"),
        (6, "6", "C", None),
        (7, "7", "D", "Outra"),
    ]
    lines = [
        (key, key, None, None, "411", "", amount)
        for key, amount in ((1, "1"), (5, "1"), (6, "1"), (7, "-1"))
    ]
    result_df = learning.infer_operator_category(
        spark, write_tables(tmp_path, operadoras=operators, despesas=lines)
    )
    expected = [
        (1, "TRAIN" if predicted else "UNKNOWN", predicted),
        (5, "TEST", predicted),
        (6, "UNKNOWN", predicted),
    ]
    assert sorted(map(tuple, result_df.drop("modalidade").collect())) == expected


@pytest.mark.parametrize(
    "categories, shared_accounts, telling",
    [(3, 256, "9{}"), (72, 3, "9{}"), (3, 3, "4000111{}")],
    ids=["many shared accounts", "many categories", "long codes"],
)
def test_classifier_finds_single_discriminative_account(
    spark, tmp_path, categories, shared_accounts, telling
):
    keys = range(max(300, 5 * categories))
    rng = random.Random(0)
    operators = [(key, "1", "A", f"category {key % categories}") for key in keys]
    codes = {
        key: [
            *map(str, range(4000, 4000 + shared_accounts)),
            telling.format(key % categories),
        ]
        for key in keys
    }
    lines = [
        (0, key, None, None, code, "", str(rng.randint(50, 150)))
        for key in keys
        for code in codes[key]
    ]
    result_df = learning.infer_operator_category(
        spark, write_tables(tmp_path, operadoras=operators, despesas=lines)
    )
    assert all(row.predicted == row.modalidade for row in result_df.collect())


def assert_valid_segments(spark, data_dir: str, num_segments: int) -> None:
    spending = run_statement("exact_group_spending", data_dir).df()
    spending_by_group = spending.pivot(
        index="registro_ans", columns="account_group", values="spent"
    )
    profiles = spending_by_group.fillna(0).div(spending_by_group.sum(axis=1), axis=0)
    actual = (
        learning.operator_segments(spark, data_dir)
        .toPandas()
        .set_index("registro_ans")
        .sort_index()
    )
    assert list(actual.index) == list(profiles.index)
    assert list(actual.main_group) == list(profiles.idxmax(axis=1))
    assert (
        set(actual.segment) <= set(range(1, 7))
        and actual.segment.nunique() == num_segments
    )

    centroids = profiles.groupby(actual.segment).mean()
    assigned_distances = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[actual.segment].to_numpy(), axis=1
    )
    nearest_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert list(actual.distance) == pytest.approx(list(assigned_distances), abs=1e-6)
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.97


def test_segmentation_on_sample_data(spark, sample_dir):
    assert_valid_segments(spark, sample_dir, 6)


def test_segmentation_on_edge_case_data_without_broadcasts(
    spark, awkward_dir, as_if_large
):
    assert_valid_segments(spark, awkward_dir, 6)


def test_all_segments_are_used_when_most_profiles_are_equal(spark, tmp_path):
    lines = [(key, key, None, None, "411", "", "100000") for key in range(3000)]
    lines += [(-key, key, None, None, "412", "", str(key)) for key in range(1, 120)]
    lines += [(-500, 500, None, None, "7", "", "9000000000")]
    assert_valid_segments(spark, write_tables(tmp_path, despesas=lines), 6)


def test_fewer_profiles_than_segments(spark, tmp_path):
    lines = [
        (key, key, None, None, f"41{key % 2}", "", str(key)) for key in range(1, 9)
    ]
    assert_valid_segments(spark, write_tables(tmp_path, despesas=lines), 2)


@pytest.mark.parametrize("operators", [1, 3])
def test_fewer_operators_than_account_groups(spark, tmp_path, operators):
    lines = [
        (0, key, None, None, f"40{i}", "", str(1 + key * i))
        for key in range(operators)
        for i in range(5)
    ]
    assert_valid_segments(spark, write_tables(tmp_path, despesas=lines), operators)


def test_every_account_group_has_its_own_dimension(spark, tmp_path):
    digit_groups = [
        f"{number:0{width}d}" for width in (1, 2, 3) for number in range(10**width)
    ]
    dotted = [f"{number // 10}.{number % 10}" for number in range(100)] + [
        f"{number:02d}." for number in range(100)
    ]
    lines = [
        (0, key, None, None, code, "", "5") for key in (-1, -2) for code in digit_groups
    ]
    lines += [(0, key, None, None, code, "", "5") for key, code in enumerate(dotted)]
    assert_valid_segments(spark, write_tables(tmp_path, despesas=lines), 6)


def test_segmentation_converges_on_nearly_identical_profiles(spark, tmp_path):
    rng = random.Random(0)
    lines = [(0, key, None, None, "411", "", "1000000") for key in range(1000)]
    for group in range(500, 512):
        lines += [
            (0, key, None, None, str(group), "", str(rng.randint(1, 999)))
            for key in range(1000)
        ]
    assert_valid_segments(spark, write_tables(tmp_path, despesas=lines), 6)
