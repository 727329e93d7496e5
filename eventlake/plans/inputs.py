"""Input tables of a data folder and the derived inputs most jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.parse import parse_account_events, parse_product_views
from eventlake.operators.validate import Registry, clean_event_log, load_registry
from eventlake.schema import ENVELOPE_COLUMNS
from eventlake.session import new_work_dir, use_utc, work_root
from eventlake.sources.tables import read_table, spread


class Inputs:
    """Tables of one folder; the session is pinned to UTC and has a shared
    checkpoint folder."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        work_root(spark)
        self.spark = spark
        self.folder = folder
        self._registry: Registry | None = None
        self._clean_path: str | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def large(self, name: str) -> DataFrame:
        """A table that carries the volume, spread over the cluster's cores."""
        return spread(self.table(name))

    def event_log(self) -> DataFrame:
        return self.large("event_log").select(*ENVELOPE_COLUMNS)

    def registry(self) -> Registry:
        if self._registry is None:
            self._registry = load_registry(self.table("field_registry"))
        return self._registry

    def clean(self) -> DataFrame:
        return clean_event_log(self.event_log(), self.registry())

    def clean_table(self) -> DataFrame:
        """The clean log written once under the work folder and read back.

        A job that reads the clean log in several branches would otherwise
        scan and validate the raw log once per branch (each branch's filter
        is pushed below the deduplication, so nothing is shared); from the
        written table each branch's filter is a Parquet pushdown.
        """
        if self._clean_path is None:
            path = new_work_dir(self.spark, "clean")
            self.clean().write.mode("errorifexists").parquet(path)
            self._clean_path = path
        return self.spark.read.parquet(self._clean_path)

    def views(self, shared: bool = False) -> DataFrame:
        return parse_product_views(self.clean_table() if shared else self.clean())

    def accounts(self, shared: bool = False) -> DataFrame:
        return parse_account_events(self.clean_table() if shared else self.clean(),
                                    self.registry())
