"""The newsroom star schema assembled from a source extract.

``Star`` builds every dimension and both facts lazily from one source root. The
DataFrames share no state; each action re-plans from the source, so a Star is
cheap to create. ``Star.from_tables`` builds facts against dimensions that were
already stored (incremental and full-refresh jobs).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..functions import dim_date
from ..sources import Source
from ..sources.sinks import join_path, read_if_exists, write_table
from . import dimensions as D
from . import facts as FCT


class Star:
    def __init__(self, spark: SparkSession, source_root: str,
                 load_ts: dt.datetime = D.DEFAULT_LOAD_TS,
                 dims: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.src = Source(spark, source_root)
        self.load_ts = load_ts
        self._given = dict(dims or {})

    @classmethod
    def from_tables(cls, spark: SparkSession, source_root: str,
                    dims: dict[str, DataFrame]) -> "Star":
        return cls(spark, source_root, dims=dims)

    def _dim(self, name: str, build) -> DataFrame:
        return self._given[name] if name in self._given else build()

    # ------------------------------------------------------------ dimensions
    @cached_property
    def dim_date(self) -> DataFrame:
        return self._dim("dim_date", lambda: dim_date(self.spark))

    @cached_property
    def dim_action(self) -> DataFrame:
        return self._dim("dim_action", lambda: D.dim_action(self.src.audit_events))

    @cached_property
    def dim_category(self) -> DataFrame:
        return self._dim("dim_category", lambda: D.dim_category(self.src.categories))

    @cached_property
    def dim_tag(self) -> DataFrame:
        return self._dim("dim_tag", lambda: D.dim_tag(self.src.tags))

    @cached_property
    def dim_article(self) -> DataFrame:
        return self._dim("dim_article", lambda: D.dim_article(self.src.articles))

    @cached_property
    def dim_user(self) -> DataFrame:
        return self._dim("dim_user", lambda: D.dim_user(self.src.newsroom_users,
                                                        self.src.security_roles, self.load_ts))

    @cached_property
    def dim_department(self) -> DataFrame:
        return self._dim("dim_department",
                         lambda: D.dim_department(self.src.departments, self.load_ts))

    @property
    def dims(self) -> dict[str, DataFrame]:
        return {"dim_date": self.dim_date, "dim_action": self.dim_action,
                "dim_category": self.dim_category, "dim_tag": self.dim_tag,
                "dim_article": self.dim_article, "dim_user": self.dim_user,
                "dim_department": self.dim_department}

    # ------------------------------------------------------------ facts
    @cached_property
    def fact_audit_log(self) -> DataFrame:
        return FCT.fact_audit_log(self.src.audit_events, self.src.articles,
                                  self.src.newsroom_users, self.dims)

    def fact_audit_log_rejects(self) -> DataFrame:
        return FCT.fact_audit_log_rejects(self.src.audit_events, self.src.articles,
                                          self.src.newsroom_users, self.dims)

    @cached_property
    def fact_article_view(self) -> DataFrame:
        return FCT.fact_article_view(self.src.view_events, self.src.newsroom_users,
                                     self.src.security_roles, self.dims)

    def fact_article_view_rejects(self) -> DataFrame:
        return FCT.fact_article_view_rejects(self.src.view_events, self.src.newsroom_users,
                                             self.src.security_roles, self.dims)

    def tables(self) -> dict[str, DataFrame]:
        """All nine warehouse tables, dimensions first."""
        return {**self.dims, "fact_audit_log": self.fact_audit_log,
                "fact_article_view": self.fact_article_view}


DIM_NAMES = ("dim_date", "dim_action", "dim_category", "dim_tag", "dim_article", "dim_user",
             "dim_department")


def stored_dimensions(spark: SparkSession, source_root: str, state_root: str) -> dict[str, DataFrame]:
    """Dimensions of the first full load, written once below ``state_root``.

    A marker written last tells that all are there; a load stopped before it starts over.
    """
    marker = join_path(state_root, "dims_complete")
    if read_if_exists(spark, marker) is None:
        for name, dim in Star(spark, source_root).dims.items():
            write_table(dim, join_path(state_root, "dims", name))
        write_table(spark.range(1), marker)
    return {n: spark.read.parquet(join_path(state_root, "dims", n)) for n in DIM_NAMES}
