"""Build a single cohort from multiple sites' stay extracts with differing schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.operators.rows import union_all
from stayframe.plans.study import Settings, Study
from stayframe.session import run_concurrently
from stayframe.sources.csv_files import read_fields, read_table
from stayframe.sources.extracts import CsvExtracts
from stayframe.sources.schemas import SITE, STAYS, MissingColumnError, TableSpec
from stayframe.workspace import store


class PooledExtracts(CsvExtracts):
    """CSV extracts with a separate stays extract per site. `sites` maps each site name to its file or folder.

    The stays are unioned by column name, with nulls for columns that a site lacks. A `site` column is added
    to each stay; an existing column with that name is renamed to `site_stay`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sites: Mapping[str, str],
        time_format: str | None = None,
    ) -> None:
        if not sites:
            raise ValueError("There must be at least one site.")
        super().__init__(spark, root, time_format)
        self.sites = dict(sites)

    def as_delivered(self, table: TableSpec) -> DataFrame:
        return (
            self._pooled(read_fields) if table == STAYS else super().as_delivered(table)
        )

    def raw(self, table: TableSpec) -> DataFrame:
        reader = partial(read_table, table=table, time_format=self.time_format)
        return self._pooled(reader) if table == STAYS else super().raw(table)

    def with_delivered_times(self, table: TableSpec) -> DataFrame:
        reader = partial(
            read_table, table=table, time_format=self.time_format, times_as_text=True
        )
        return (
            self._pooled(reader)
            if table == STAYS
            else super().with_delivered_times(table)
        )

    def _pooled(self, reader: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        def read_site(site: str, path: str) -> DataFrame:
            try:
                stays = reader(self.spark, path)
            except MissingColumnError as error:
                raise MissingColumnError(f"Site {site}: {error}") from error
            return stays.withColumnRenamed(SITE, f"{SITE}_stay").withColumn(
                SITE, F.lit(site)
            )

        return union_all(
            run_concurrently(
                self.spark,
                *[partial(read_site, *site_entry) for site_entry in self.sites.items()],
            )
        )


def pool_cohort(
    spark: SparkSession,
    data_root: str,
    sites: Mapping[str, str],
    output: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Select the cohort from all sites' stays and write it, with all columns, as Parquet to the new folder `output`.

    Stays found at several sites are deduplicated by lowest line number, with ties broken by site name.
    Admission and patient columns that collide with a site's extra column get the suffixes `_adm` and `_pat`.
    """
    return store(
        Study(PooledExtracts(spark, data_root, sites), settings).cohort, output
    )
