"""Tests for run settings defaults and range validation."""

import math

import pytest

from topicmill.errors import InvalidSettings
from topicmill.settings import LdaSettings, OnlineSchedule, VocabularyLimits


def test_default_priors():
    em = LdaSettings("EM")
    online = LdaSettings("Online")
    assert (em.doc_prior, em.term_prior) == (3.5, 1.1)
    assert (online.algorithm, online.doc_prior, online.term_prior) == (
        "online",
        0.05,
        0.05,
    )


def test_mini_batch_fraction_is_capped_at_one():
    assert OnlineSchedule().fraction(1) == 1
    assert OnlineSchedule().fraction(1000) == pytest.approx(0.051)


@pytest.mark.parametrize(
    "settings, values",
    [
        (LdaSettings, {"algorithm": "gibbs"}),
        (LdaSettings, {"k": 1}),
        (LdaSettings, {"max_iterations": -1}),
        (LdaSettings, {"doc_concentration": 1.0}),
        (LdaSettings, {"topic_concentration": math.nan}),
        (LdaSettings, {"algorithm": "online", "doc_concentration": 0.0}),
        (LdaSettings, {"checkpoint_interval": 0}),
        (VocabularyLimits, {"size": 0}),
        (VocabularyLimits, {"min_df": -1}),
        (VocabularyLimits, {"max_df": math.inf}),
        (OnlineSchedule, {"batch_fraction": 0}),
    ],
)
def test_out_of_range_values_are_rejected(settings, values):
    with pytest.raises(InvalidSettings):
        settings(**values)
