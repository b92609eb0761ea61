"""The access, charge and area-report streams running side by side until they are stopped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logloom.streaming.access import start_access_stream
from logloom.streaming.charges import start_charge_stream
from logloom.streaming.common import DEFAULT_INTERVAL
from logloom.streaming.reports import current_area_report, start_area_report_stream


class LiveStreams:
    """Three streaming queries over folders of arriving files, each with its own checkpoint below ``root``.

    They share the session's executors. Each query starts a micro-batch every ``interval`` and takes in the files
    that have arrived. Starting again with the same ``root`` goes on where the streams were stopped.
    """

    def __init__(self, spark: SparkSession, messages: str, changes: str, events: str, rules: DataFrame,
                 loaded_charges: DataFrame, root: str, interval: str = DEFAULT_INTERVAL):
        self.spark, self.root = spark, root.rstrip("/")
        self.access, first = start_access_stream(spark, messages, lambda: rules, f"{self.root}/access", interval=interval)
        self.charges, second = start_charge_stream(spark, changes, loaded_charges, f"{self.root}/charges", interval=interval)
        third = start_area_report_stream(spark, events, spark.read.parquet(events).schema, rules, f"{self.root}/area", interval=interval)
        self.queries = {"access": first, "charges": second, "area": third}

    def stop(self, drain: bool = True) -> None:
        """End all three; with ``drain``, only when they have taken in every file that is there."""
        try:
            for query in self.queries.values():
                if drain:
                    query.processAllAvailable()
        finally:
            for query in self.queries.values():
                query.stop()

    def results(self) -> dict[str, Callable[[], DataFrame]]:
        """How to read each stream's result table."""
        return {"access": lambda: self.access.records(self.spark), "charges": lambda: self.charges.replica(self.spark),
                "area": lambda: current_area_report(self.spark, f"{self.root}/area")}
