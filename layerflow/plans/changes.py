"""What a changed rule does to a published table, before it is released."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerflow.functions import round_magnitude_text
from layerflow.operators.compare import table_diff
from layerflow.operators.flatten import STAMP_COLUMNS
from layerflow.plans.feeds import TARGETS, approach_typed
from layerflow.plans.layers import kept_frame, stage
from layerflow.session import new_run_dir


def magnitude_rule_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approaches that change when magnitudes are rounded as their text states them, not as floats.

    One row per distinct row that ``approach_typed`` gains or loses, with the
    number of copies.
    """
    kept = stage(spark, kept_frame(spark, source_dir, TARGETS["approach_typed"]), f"{new_run_dir(spark, 'version_diff')}/kept")
    new = approach_typed(kept, magnitude=round_magnitude_text)
    return table_diff(approach_typed(kept), new, STAMP_COLUMNS)
