"""The reason-code model: held-out accuracy and the rows it fills in."""

from __future__ import annotations

from petromart.jobs.common import read
from petromart.plans import reasons
from petromart.schemas import REASON_CODES


def test_holdout_accuracy_at_least_ninety_percent(spark, folder):
    (staged,) = read(spark, folder, "stg_downtime_events")
    model = reasons.train(staged)
    assert model.holdout_rows > 0
    assert model.holdout_accuracy >= 0.90, model.holdout_accuracy


def test_fills_exactly_the_unusable_codes(spark, small):
    (staged,) = read(spark, small, "stg_downtime_events")
    out = reasons.fill_missing_codes(staged).collect()
    rows = staged.collect()
    expected = {r["load_id"] for r in rows
                if r["reason_desc"] is not None and r["reason_desc"].strip() != ""
                and (r["reason_code"] or "").strip().upper() not in REASON_CODES}
    assert {r["load_id"] for r in out} == expected
    assert all(r["predicted_code"] in REASON_CODES for r in out)
