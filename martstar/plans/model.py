"""The warehouse model: raw extracts, cleaned silver and the gold star schema.

:class:`Warehouse` holds lazily built DataFrames. Each layer is computed at
most once per object, so every job that asks for, say, ``fact_sales`` and
``dim_order`` shares one plan for the order lookup. A warehouse can start
from raw extracts (everything derived lazily) or from published gold tables
(``Warehouse.from_gold``) so that reports read written files.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martstar.operators import calendar as cal
from martstar.operators import dimensions as dims
from martstar.operators import facts
from martstar.operators.cleaning import clean_all
from martstar.operators.keys import with_natural_key, with_surrogate_key
from martstar.sources.raw import read_raw
from martstar.sources.tables import GOLD_TABLES, RAW_TABLES


class Warehouse:
    """Bronze, silver and gold of one refresh, built on demand."""

    def __init__(
        self,
        raw: dict[str, DataFrame] | None = None,
        load_ts: _dt.datetime | None = None,
        gold: dict[str, DataFrame] | None = None,
        silver: dict[str, DataFrame] | None = None,
        dense_keys: bool = True,
        add_key=None,
        modelled_orders: DataFrame | None = None,
    ):
        """``add_key`` numbers dimensions in place of the way that ``dense_keys`` chooses.

        ``modelled_orders`` are the rows that a given order dimension was made of, where they are still at hand.
        """
        self.raw = raw or {}
        self.load_ts = load_ts or _dt.datetime.now().replace(microsecond=0)
        self._gold = dict(gold or {})
        self._silver = dict(silver or {})
        self._add_key = add_key or (with_surrogate_key if dense_keys else with_natural_key)
        self._modelled_orders = modelled_orders

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, load_ts: _dt.datetime | None = None, dense_keys: bool = True) -> "Warehouse":
        """Raw extracts stored as ``<folder>/<table>.parquet``.

        Without ``dense_keys`` orders, customers, products and sellers are keyed by
        their ids, which takes no shuffle: enough for reports, which join on keys but
        don't show them. The calendar's bounds are then computed first, once, so that
        every scan can skip rows outside them.
        """
        return cls(read_raw(spark, folder, RAW_TABLES), load_ts, dense_keys=dense_keys)

    @classmethod
    def from_gold(cls, gold: dict[str, DataFrame], silver: dict[str, DataFrame] | None = None) -> "Warehouse":
        """Published gold (and optionally silver) tables, read from storage."""
        return cls(gold=gold, silver=silver)

    @classmethod
    def from_published(
        cls, spark: SparkSession, gold_root: str, silver_root: str | None = None
    ) -> "Warehouse":
        """The current publication of a gold layer (and optionally of silver).

        Raises ``ValueError`` when nothing has been published under the root.
        """
        from martstar.sources.publish import LayerStore

        gold = LayerStore(spark, gold_root).read_current(GOLD_TABLES)
        if gold is None:
            raise ValueError(f"no gold publication under {gold_root}")
        silver = LayerStore(spark, silver_root).read_current(RAW_TABLES) if silver_root else None
        return cls(gold=gold, silver=silver)

    # ---- silver ---------------------------------------------------------
    @cached_property
    def silver(self) -> dict[str, DataFrame]:
        if self._silver:
            return self._silver
        return clean_all(self.raw, self.load_ts)

    # ---- gold -----------------------------------------------------------
    def _given(self, name: str) -> DataFrame | None:
        return self._gold.get(name)

    def _pick(self, name: str, build) -> DataFrame:
        given = self._gold.get(name)
        return given if given is not None else build()

    @cached_property
    def bounds(self) -> DataFrame:
        if self._given("dim_date") is not None:
            d = self._given("dim_date")
            return d.agg(F.min("full_date").alias("start_date"), F.max("full_date").alias("end_date"))
        s = self.silver
        bounds = cal.calendar_bounds(s["order_headers"], s["order_items"], s["order_reviews"])
        return cal.known_bounds(bounds) if self._add_key is with_natural_key else bounds

    @cached_property
    def classification(self) -> DataFrame:
        s = self.silver
        return dims.customer_classification(s["customers"], s["order_headers"])

    @cached_property
    def modelled_orders(self) -> DataFrame:
        if self._modelled_orders is not None:
            return self._modelled_orders
        return dims.modelled_orders(self.silver["order_headers"], self.bounds, self._add_key)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._pick("dim_customer", lambda: dims.dim_customer(self.silver["customers"], self.classification, self._add_key))

    @cached_property
    def dim_geolocation(self) -> DataFrame:
        return self._pick("dim_geolocation", lambda: dims.dim_geolocation(self.silver["geolocation"]))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._pick("dim_product", lambda: dims.dim_product(self.silver["products"], self._add_key))

    @cached_property
    def dim_seller(self) -> DataFrame:
        return self._pick("dim_seller", lambda: dims.dim_seller(self.silver["sellers"], self._add_key))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._pick("dim_date", lambda: cal.dim_date(self.bounds))

    @cached_property
    def dim_order(self) -> DataFrame:
        return self._pick("dim_order", lambda: dims.dim_order(self.modelled_orders))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._pick("fact_orders", lambda: facts.fact_orders(self._keyed_orders(), self.dim_customer))

    def _keyed_orders(self) -> DataFrame:
        written = self._given("dim_order")
        return self.modelled_orders if written is None or self._modelled_orders is not None else facts.keyed_orders(self.silver["order_headers"], written)

    @cached_property
    def order_lookup(self) -> DataFrame:
        return facts.order_lookup(self.fact_orders)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return self._pick(
            "fact_payments", lambda: facts.fact_payments(self.silver["order_payments"], self.order_lookup)
        )

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._pick(
            "fact_sales",
            lambda: facts.fact_sales(
                self.silver["order_items"], self.order_lookup, self.dim_product, self.dim_seller, self.bounds
            ),
        )

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return self._pick(
            "fact_reviews", lambda: facts.fact_reviews(self.silver["order_reviews"], self.order_lookup, self.bounds)
        )

    def gold(self) -> dict[str, DataFrame]:
        """All ten gold tables by name."""
        return {name: getattr(self, name) for name in GOLD_TABLES}

    def materialized(self, columns: dict[str, Iterable[str]] | None = None) -> "Warehouse":
        """A warehouse whose gold tables are written once to the shared folder.

        Dimensions are written first and the facts are built from the written
        dimensions (an unpublished gold run under the session's shared
        folder), so each table is computed once and jobs that read many gold
        tables (the validation checks) read files instead of recomputing
        lineage. ``columns`` names what will be read of each table, so that
        nothing else is derived, moved and written.
        """
        from martstar.plans.refresh import build_gold
        from martstar.session import new_run_folder
        from martstar.sources.publish import LayerStore, new_run_id

        spark = self.dim_order.sparkSession
        store = LayerStore(spark, new_run_folder(spark, "gold-scratch"), track_progress=False)
        gold = build_gold(spark, self.silver, store, new_run_id(), columns=columns)
        return Warehouse(self.raw, self.load_ts, gold=gold, silver=self.silver)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
