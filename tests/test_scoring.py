import math

import pytest
from pyspark.sql.functions import concat, explode, lit

from acctrisk.errors import InputError
from acctrisk.model.classifier import (
    MAX_PARAMETERS_KEY,
    RiskModel,
    get_validated_shapes,
)
from acctrisk.operators.events import clean_events
from acctrisk.operators.sequences import sequences
from acctrisk.queries import models
from acctrisk.queries.tables import Tables
from tests.by_hand import SavedModel
from tests.support import assert_rows_equal, data_dir, collect_rows

FLOAT32_TOLERANCE = 1e-5


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def compute_candidate_scores(reference):
    return {
        acct: reference.probability(events)
        for acct, events in reference.histories.items()
        if events[0]["label"] == 0
    }


def test_scores_match_reference(spark, folder):
    reference = SavedModel(folder)
    expected = [
        (acct, reference.probability(events))
        for acct, events in reference.histories.items()
    ]
    assert_rows_equal(
        models.score_sequences(spark, folder), expected, FLOAT32_TOLERANCE
    )


def test_score_history_is_point_in_time_correct(spark, folder):
    reference = SavedModel(folder)
    expected = [
        (acct, day, len(past_events), reference.probability(past_events))
        for acct, events in reference.histories.items()
        for day in models.PERIOD_ENDS
        if (
            past_events := [
                event for event in events if math.floor(event["txn_day"]) <= day
            ]
        )
    ]
    assert_rows_equal(
        models.risk_score_history(spark, folder), expected, FLOAT32_TOLERANCE
    )


def test_saved_model_submission_matches_reference(spark, folder):
    scores = compute_candidate_scores(SavedModel(folder))
    roster = collect_rows(Tables(spark, folder).roster)
    expected = [
        (position, acct, acct in scores, scores.get(acct, 0.0), int(acct in scores))
        for position, acct in roster
    ]
    assert_rows_equal(
        models.saved_model_submission(spark, folder), expected, FLOAT32_TOLERANCE
    )


def test_identical_sequences_get_identical_scores(spark, sample_dir):
    model = RiskModel.load(spark, sample_dir)
    originals = sequences(
        Tables(spark, sample_dir).events, model.features, model.length
    ).toDF("original", "steps")
    copies = originals.withColumn("copy", explode(lit(list("abcdefg")))).withColumn(
        "acct", concat("original", "copy")
    )
    assert (
        model.score(copies).select("original", "probability").distinct().count()
        == originals.count()
    )


def test_model_save_load_round_trip(spark, awkward_dir, tmp_path):
    loaded = RiskModel.load(spark, awkward_dir)
    RiskModel(loaded.features, loaded.weights, length=7).save(str(tmp_path))
    reloaded = RiskModel.load(spark, str(tmp_path))
    assert reloaded.length == 7
    assert all(
        (reloaded.weights[name] == tensor).all()
        for name, tensor in loaded.weights.items()
    )
    assert_rows_equal(reloaded.features.table, loaded.features.table)


def test_model_rejects_missing_tensor_or_shape_mismatch(spark, sample_dir):
    model = RiskModel.load(spark, sample_dir)
    with pytest.raises(InputError, match="lacks tensor lstm.bias_hh_l1"):
        RiskModel(
            model.features,
            {
                name: tensor
                for name, tensor in model.weights.items()
                if name != "lstm.bias_hh_l1"
            },
        )
    with pytest.raises(InputError, match="lstm.weight_ih_l0 has shape"):
        RiskModel(model.features.only(["flag"]), model.weights)


def test_parameter_limit_is_configurable(spark, sample_dir):
    session = spark.newSession()
    with pytest.raises(InputError, match="over the limit"):
        get_validated_shapes(session, width=10**6, units=64)
    session.conf.set(MAX_PARAMETERS_KEY, 10**9)
    assert get_validated_shapes(session, width=10**6, units=64)
    session.conf.set(MAX_PARAMETERS_KEY, 1000)
    with pytest.raises(InputError, match="the tensors in .* over the limit"):
        RiskModel.load(session, sample_dir)


def test_submission_flags_only_top_200_candidates(spark):
    scores = compute_candidate_scores(SavedModel(data_dir("sf0.01")))
    cutoff_score, next_score = sorted(scores.values(), reverse=True)[199:201]
    rows = models.saved_model_submission(spark, data_dir("sf0.01")).collect()
    assert cutoff_score - next_score > FLOAT32_TOLERANCE
    assert [row.label for row in rows] == [
        int(scores.get(row.acct, 0) >= cutoff_score) for row in rows
    ]
