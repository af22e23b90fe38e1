"""Tests for the models, including holdout evaluation against a per-offer mean baseline."""

from collections import defaultdict
from datetime import datetime
from statistics import fmean

import numpy as np
import pytest

from nightload.defaults import CHURN_TRAINING_END, DELIVERY_TRAINING_END
from nightload.models import churn, delivery, segments
from nightload.models.sql import CHURN_EXAMPLES, SHIPMENTS, SPENDING
from nightload.models.store import load_model
from nightload.sources.warehouse import NotPublishedError, Warehouse
from tests.support import count_rows, database, day, frame, write_staging


def _get_holdout_labels_and_baseline(
    source: str, examples_sql: str, training_end: datetime
) -> tuple[dict, dict]:
    """Return holdout labels and baseline predictions by key. The baseline is the offer's mean training label."""
    rows = database(source).sql(examples_sql).fetchall()
    labels_by_offer = defaultdict(list)
    for _, offer, event_time, label in rows:
        if event_time < training_end and label is not None:
            labels_by_offer[offer].append(label)
    training_labels = [
        label for offer_labels in labels_by_offer.values() for label in offer_labels
    ]
    holdout_rows = [row for row in rows if row[2] >= training_end]
    baseline = {
        key: fmean((offer is not None and labels_by_offer[offer]) or training_labels)
        for key, offer, _, _ in holdout_rows
    }
    return {key: label for key, _, _, label in holdout_rows}, baseline


def _compute_roc_auc(labels: dict, scores: dict) -> float:
    positive_scores, negative_scores = (
        np.array([scores[key] for key in labels if labels[key] == label])
        for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def _compute_mae(actual: dict, predicted: dict) -> float:
    return fmean(
        abs(days - predicted[key]) for key, days in actual.items() if days is not None
    )


def test_churn_model_auc_beats_offer_baseline(spark, sample, tmp_path):
    labels, baseline = _get_holdout_labels_and_baseline(
        sample, CHURN_EXAMPLES, CHURN_TRAINING_END
    )
    predictions = churn.plan_churn_model(spark, sample, tmp_path).collect()
    assert count_rows(row[:2] for row in predictions) == count_rows(labels.items())
    auc = _compute_roc_auc(
        labels, {row.prod_id: row.churn_probability for row in predictions}
    )
    assert auc > _compute_roc_auc(labels, baseline)

    saved = load_model(Warehouse(spark, tmp_path), churn.MODEL_NAME)
    assert saved.quality["area_under_roc"] == pytest.approx(auc)
    unseen_df = frame(
        spark,
        ", ".join(f"{name} bigint" for name in churn.FEATURES),
        [(-1, None, None, -1)],
    )
    assert (
        0
        < churn.with_churn_probability(unseen_df, saved.model).first().churn_probability
        < 1
    )


def test_delivery_model_mae_beats_offer_baseline(spark, sample, tmp_path):
    actual, baseline = _get_holdout_labels_and_baseline(
        sample, SHIPMENTS, DELIVERY_TRAINING_END
    )
    predictions = delivery.delivery_days_model(spark, sample, tmp_path).collect()
    assert dict(row[:2] for row in predictions) == pytest.approx(actual)
    mae = _compute_mae(
        actual, {row.cust_ord_item_id: row.predicted_days for row in predictions}
    )
    assert mae < 0.8 * _compute_mae(actual, baseline)
    assert load_model(Warehouse(spark, tmp_path), delivery.MODEL).quality[
        "mean_absolute_error"
    ] == pytest.approx(mae)


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, sample, tmp_path
):
    customers_df = segments.customer_spend_segments(spark, sample, tmp_path)
    rows = customers_df.collect()
    assert count_rows(row[:4] for row in rows) == count_rows(
        database(sample).sql(SPENDING).fetchall()
    )

    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(min=0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assignments = np.array([row.segment for row in rows])
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [features[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == assignments
    ).mean() >= 0.98
    assert ((features - centroids[assignments]) ** 2).sum() <= 0.4 * (features**2).sum()

    saved = load_model(Warehouse(spark, tmp_path), segments.MODEL)
    assert count_rows(
        segments.with_segment(customers_df.drop("segment"), saved.model)
    ) == count_rows(rows)


def test_models_score_every_row_of_dirty_data(spark, unruly):
    plans = churn.plan_churn_model(spark, unruly).collect()
    assert count_rows(row[:2] for row in plans) == count_rows(
        _get_holdout_labels_and_baseline(unruly, CHURN_EXAMPLES, CHURN_TRAINING_END)[
            0
        ].items()
    )
    assert all(0 <= row.churn_probability <= 1 for row in plans)

    items = delivery.delivery_days_model(spark, unruly).collect()
    assert dict(row[:2] for row in items) == pytest.approx(
        _get_holdout_labels_and_baseline(unruly, SHIPMENTS, DELIVERY_TRAINING_END)[0]
    )
    assert all(0 <= row.predicted_days < np.inf for row in items)

    customers = segments.customer_spend_segments(spark, unruly).collect()
    assert count_rows(row[:4] for row in customers) == count_rows(
        database(unruly).sql(SPENDING).fetchall()
    )
    assert {row.segment for row in customers} <= set(range(5))


def test_models_return_defaults_with_insufficient_training_data(spark, tmp_path):
    source = write_staging(
        tmp_path,
        cust=[{"cust_id": 1}],
        prod_ofr=[{"rec_id": 5, "is_quote_tmplt": 1}],
        prod=[{"prod_id": 1, "prod_ofr_id": 5, "prod_actv_date": day(300)}],
        cust_ord_item=[
            {"cust_ord_item_id": 1, "cust_id": 1, "is_need_shpmt": 1, "cdate": day(300)}
        ],
    )
    assert count_rows(churn.plan_churn_model(spark, source)) == count_rows(
        [(1, None, 0.5)]
    )
    assert count_rows(delivery.delivery_days_model(spark, source)) == count_rows(
        [(1, None, 0.0)]
    )
    assert count_rows(segments.customer_spend_segments(spark, source)) == count_rows(
        [(1, 1, 0, 66, 0)]
    )


def test_load_model_raises_for_unsaved_model(spark):
    with pytest.raises(NotPublishedError):
        load_model(Warehouse(spark), churn.MODEL_NAME)
