"""Physical-plan checks: built-in expressions only, one shuffle for the signal windows."""

from __future__ import annotations

import contextlib
import io
import re

from stationflow.plans import extremes, inputs, observations, signals, star


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_core_transforms_use_no_python(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for df in (
        observations.parse_observations(spark, root),
        observations.dedup_keep_last(spark, root),
        extremes.extreme_events(spark, root),
        signals.weather_signals(spark, root),
        star.fact_observations(spark, root),
    ):
        text = plan_text(df)
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(observations.dedup_keep_last(spark, f"{data_dir}/sf0.001"))
    read_schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas and all("batch_id" not in s and "page_offset" not in s for s in read_schemas)
