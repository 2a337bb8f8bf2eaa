"""Settings that jobs make in the caller's session."""

from __future__ import annotations

from wardline.plans.inputs import CleanInputs
from wardline.session import COMPILED_METHOD_BYTES, HUGE_METHOD_CONF


def test_cleaning_runs_in_methods_that_the_jvm_compiles(spark, tiny_dir):
    before = spark.conf.get(HUGE_METHOD_CONF)
    try:
        spark.conf.unset(HUGE_METHOD_CONF)
        CleanInputs(spark, tiny_dir)
        assert spark.conf.get(HUGE_METHOD_CONF) == COMPILED_METHOD_BYTES
        spark.conf.set(HUGE_METHOD_CONF, "20000")
        CleanInputs(spark, tiny_dir)
        assert spark.conf.get(HUGE_METHOD_CONF) == "20000", "the caller's own limit stays"
    finally:
        spark.conf.set(HUGE_METHOD_CONF, before)
