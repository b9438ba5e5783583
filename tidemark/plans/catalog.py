"""The replicated source tables this deployment refreshes, and the lake they land in.

A lake folder holds, per source table, its change log and its current-state
table, plus the landing-zone listing (``landing_files``), the landed
column-metadata documents (``dfm_docs``) and the refresh control list
(``refresh_params``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import read_change_log, read_table
from tidemark.spec import ChangeSpec


@dataclass(frozen=True)
class SourceTable:
    table_id: str          # produto.banco.owner.table
    log: str               # change-log table in the lake
    target: str            # current-state table in the lake
    keys: tuple[str, ...]  # primary-key columns

    def spec(self, **options) -> ChangeSpec:
        return ChangeSpec(keys=self.keys, **options)


# Core-banking accounts, keyed by branch and account number.
ACCOUNT = SourceTable("cbs.corebank.dbo.account", "acct_changes", "acct_ods", ("branch_id", "account_no"))
# CRM parties (account holders), keyed by party id.
PARTY = SourceTable("crm.crmdb.crm_owner.party", "party_changes", "party_ods", ("party_id",))

SOURCES = (ACCOUNT, PARTY)

# The scheduled run whose results the account jobs report by default.
DEFAULT_RUN_TS = dt.datetime(2026, 7, 1, 0, 0, 0)


class Lake:
    """Typed access to the tables of one lake folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._logs: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def log(self, src: SourceTable) -> DataFrame:
        """The source's change log; its merged file schema is resolved once per lake handle."""
        if src.log not in self._logs:
            self._logs[src.log] = read_change_log(self.spark, self.path(src.log))
        return self._logs[src.log]

    def target(self, src: SourceTable) -> DataFrame:
        return self.table(src.target)

    @property
    def manifest(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def docs(self) -> DataFrame:
        return self.table("dfm_docs")

    @property
    def params(self) -> DataFrame:
        return self.table("refresh_params")
