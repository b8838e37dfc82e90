"""End-to-end pipeline: load raw XML files into the store and export the yearly roll-up."""

from __future__ import annotations

from pyspark.sql import SparkSession

from aidlake.plans.export import YearExport, export_rollup
from aidlake.plans.load import load_xml
from aidlake.sources.store import Store


def load_and_export(
    spark: SparkSession, input_path: str, output_dir: str
) -> list[YearExport]:
    """Fill ``output_dir`` with a ``store``, its ``failures.txt`` and CSV per year in ``rollup``."""
    store = Store(spark, f"{output_dir}/store")
    load_xml(spark, input_path, store.root)
    return export_rollup(store, f"{output_dir}/rollup/aids")
