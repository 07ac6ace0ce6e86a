"""Tests for temporary Spark session config overrides."""

from contextlib import ExitStack

import pytest

from linkloom.runtime.session import session_settings

CONFIG_KEY = "spark.linkloom.example"


@pytest.mark.parametrize("own_value", [None, "own"])
def test_overlapping_contexts_restore_original_value_after_last_exit(spark, own_value):
    session = spark.newSession()
    if own_value:
        session.conf.set(CONFIG_KEY, own_value)
    with ExitStack() as first_stack, ExitStack() as second_stack:
        first_stack.enter_context(session_settings(session, {CONFIG_KEY: "first"}))
        second_stack.enter_context(session_settings(session, {CONFIG_KEY: "second"}))
        first_stack.close()
        assert session.conf.get(CONFIG_KEY) == "second"
    assert session.conf.get(CONFIG_KEY, None) == own_value


def test_nested_context_restores_outer_value_on_exception(spark):
    with session_settings(spark, {CONFIG_KEY: "outer"}):
        with pytest.raises(RuntimeError), session_settings(
            spark, {CONFIG_KEY: "inner"}
        ):
            raise RuntimeError
        assert spark.conf.get(CONFIG_KEY) == "outer"
    assert spark.conf.get(CONFIG_KEY, None) is None
