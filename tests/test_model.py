"""The learned verdict model: one prediction per answered conversation, fitted at least as well as the majority."""

from __future__ import annotations

from stockscope.plans import conversations, model


def test_model_predicts_every_answered_conversation(spark, sf_mid):
    out = model.learned_verdict_model(spark, sf_mid).collect()
    answered = conversations.conversation_verdicts(spark, sf_mid).where("verdict IN ('Buy', 'Hold', 'Sell')").count()
    assert len(out) == answered
    assert {r.split for r in out} == {"train", "test"}
    assert {r.predicted for r in out} <= {"Buy", "Hold", "Sell"}
    train = [r for r in out if r.split == "train"]
    majority = max(sum(r.actual == v for r in train) for v in ("Buy", "Hold", "Sell")) / len(train)
    # the model must at least fit its training rows as well as always answering the majority verdict
    assert sum(r.actual == r.predicted for r in train) / len(train) >= majority
