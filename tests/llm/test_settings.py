"""Tests that corpus operators preserve user-set Spark session configuration."""

from contextlib import ExitStack

import pytest

from platecast.llm.settings import CORPUS_SPARK_CONF
from platecast.llm.steps import stored_steps

UNSET_SETTINGS = dict.fromkeys(CORPUS_SPARK_CONF)


def get_corpus_settings(session) -> dict:
    return {name: session.conf.get(name, None) for name in CORPUS_SPARK_CONF}


def test_user_settings_are_not_overridden(spark):
    session = spark.newSession()
    user_settings = dict(zip(CORPUS_SPARK_CONF, ["false", "32m"]))
    for name, value in user_settings.items():
        session.conf.set(name, value)
    with stored_steps(session):
        assert get_corpus_settings(session) == user_settings
    assert get_corpus_settings(session) == user_settings


def test_defaults_apply_until_last_overlapping_operator_exits(spark):
    session = spark.newSession()
    with ExitStack() as stack:
        with stored_steps(session):
            stack.enter_context(stored_steps(session))
        assert (
            get_corpus_settings(session) == CORPUS_SPARK_CONF
            and get_corpus_settings(spark.newSession()) == UNSET_SETTINGS
        )
    assert get_corpus_settings(session) == UNSET_SETTINGS


def test_settings_are_unset_after_operator_failure(spark):
    session = spark.newSession()
    with pytest.raises(RuntimeError), stored_steps(session):
        raise RuntimeError("stopped")
    assert get_corpus_settings(session) == UNSET_SETTINGS
