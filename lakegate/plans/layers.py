"""The two pipelines' layers as lazily built DataFrames over one storage root.

``Marketplace`` exposes the six vendor feeds as landed (bronze) and refined
(silver) plus the daily revenue mart; ``Shopper`` exposes the three shopper
feeds as raw and staged tables plus the intermediate and gold tables built
from them.  Nothing is computed until an action runs; each table is defined
once per object so Spark can reuse exchanges across the checks that read it.
Callers may substitute any landed table (for example a time-restricted view)
through ``overrides``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegate.operators import marts, sessions
from lakegate.operators.refine import refine
from lakegate.sources.tables import read_table
from lakegate.specs import MARKETPLACE, ORDERS, PAYMENTS, REVIEWS, TRANSACTIONS, USERS, Entity


class Marketplace:
    """Bronze and silver tables of the marketplace feeds."""

    def __init__(self, spark: SparkSession, root: str | None,
                 overrides: dict[str, DataFrame] | None = None,
                 refined: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.overrides = dict(overrides or {})
        self._silver: dict[str, DataFrame] = dict(refined or {})

    def bronze(self, entity: Entity) -> DataFrame:
        if entity.name in self.overrides:
            return self.overrides[entity.name]
        return read_table(self.spark, self.root, entity.bronze_table)

    def silver(self, entity: Entity) -> DataFrame:
        if entity.name not in self._silver:
            self._silver[entity.name] = refine(self.bronze(entity), entity)
        return self._silver[entity.name]

    def silver_tables(self) -> dict[str, DataFrame]:
        return {e.refined_table: self.silver(e) for e in MARKETPLACE}

    def daily_revenue(self) -> DataFrame:
        return marts.daily_revenue(self.silver(ORDERS), self.silver(PAYMENTS))


# Names under which the shopper models are stored, and the models they hold.
_STORED = {"int_fx_normalized": "fx_normalize", "int_review_scores": "review_scores",
           "int_user_sessions": "user_sessions:False", "fct_daily_revenue": "daily_revenue_rated",
           "fct_user_activity": "user_activity"}


class Shopper:
    """Raw, staged, intermediate and gold tables of the shopper feeds."""

    def __init__(self, spark: SparkSession, root: str | None,
                 overrides: dict[str, DataFrame] | None = None,
                 rates: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.overrides = dict(overrides or {})
        self._rates = rates
        self._cache: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def use_stored(self, model: str, table: DataFrame) -> None:
        """From now on read ``model`` from its stored ``table``, also where
        other models are built from it, instead of computing it again."""
        self._cache[_STORED.get(model, model)] = table

    def raw(self, entity: Entity) -> DataFrame:
        if entity.name in self.overrides:
            return self.overrides[entity.name]
        return read_table(self.spark, self.root, entity.bronze_table)

    def rates(self) -> DataFrame:
        if self._rates is None:
            self._rates = read_table(self.spark, self.root, "fx_rates")
        return self._rates

    def stg(self, entity: Entity) -> DataFrame:
        return self._once(entity.refined_table, lambda: refine(self.raw(entity), entity))

    def fx(self) -> DataFrame:
        return self._once("fx_normalize",
                          lambda: marts.fx_normalize(self.stg(TRANSACTIONS), self.rates()))

    def scores(self) -> DataFrame:
        return self._once("review_scores",
                          lambda: marts.review_scores(self.stg(REVIEWS), self.stg(USERS)))

    def sessions(self, with_end: bool = False) -> DataFrame:
        return self._once(f"user_sessions:{with_end}",
                          lambda: sessions.user_sessions(self.stg(TRANSACTIONS), with_end=with_end))

    def rated(self) -> DataFrame:
        return self._once("daily_revenue_rated",
                          lambda: marts.daily_revenue_rated(self.fx(), self.scores()))

    def activity(self) -> DataFrame:
        return self._once("user_activity", lambda: sessions.user_activity(
            self.stg(USERS), self.sessions(with_end=True), self.scores()))
