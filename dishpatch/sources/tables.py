"""Declared schemas of the raw domain tables and a lazy table set.

Every job reads its inputs through :class:`Tables`, which applies the
declared schema at scan time so that Parquet column pruning and filter
pushdown reach the files, and so that a source with a drifting physical
type fails loudly instead of silently changing arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.ByteType()
_TS = T.TimestampNTZType()


def _money(p: int, s: int = 2) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "app_users": _schema(
        ("user_id", _L), ("full_name", _S), ("email", _S), ("phone", _S),
        ("role", _S), ("created_at", _TS)),
    "customer_accounts": _schema(
        ("customer_id", _L), ("loyalty_status", _S), ("preferences_json", _S)),
    "addresses": _schema(
        ("address_id", _L), ("customer_id", _L), ("address_line", _S), ("city", _S),
        ("province", _S), ("postal_code", _S), ("country", _S),
        ("latitude", _money(9, 6)), ("longitude", _money(9, 6)), ("is_default", _B)),
    "restaurants": _schema(
        ("restaurant_id", _L), ("owner_user_id", _L), ("name", _S), ("cuisine_type", _S),
        ("phone", _S), ("city", _S), ("rating_avg", _money(3, 2)), ("hours_json", _S)),
    "menu_items": _schema(
        ("item_id", _L), ("menu_id", _L), ("restaurant_id", _L), ("menu_title", _S),
        ("menu_is_active", _B), ("name", _S), ("description", _S), ("price", _money(8)),
        ("calories", _I), ("is_veg", _B), ("allergens_json", _S)),
    "couriers": _schema(
        ("courier_id", _L), ("user_id", _L), ("vehicle_type", _S), ("license_no", _S),
        ("hired_at", T.DateType()), ("is_active", _B)),
    "food_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("restaurant_id", _L), ("address_id", _L),
        ("order_time", _TS), ("status", _S), ("subtotal", _money(10)), ("tax", _money(10)),
        ("delivery_fee", _money(10)), ("total", _money(10)), ("special_instructions", _S)),
    "order_lines": _schema(
        ("order_id", _L), ("item_id", _L), ("quantity", _I), ("unit_price", _money(8)),
        ("line_total", _money(10))),
    "payments": _schema(
        ("payment_id", _L), ("order_id", _L), ("method", _S), ("amount", _money(10)),
        ("status", _S), ("transaction_json", _S)),
    "deliveries": _schema(
        ("delivery_id", _L), ("order_id", _L), ("courier_id", _L), ("pickup_time", _TS),
        ("dropoff_time", _TS), ("status", _S), ("distance_km", _money(6)),
        ("shipping_label_xml", _S)),
    "reviews": _schema(
        ("review_id", _L), ("order_id", _L), ("customer_id", _L), ("restaurant_id", _L),
        ("rating", _I), ("comments", _S), ("created_at", _TS), ("sentiment_json", _S)),
    "order_changes": _schema(
        ("change_id", _L), ("kind", _S), ("order_id", _L), ("customer_id", _L),
        ("restaurant_id", _L), ("address_id", _L), ("item_id", _L), ("quantity", _I),
        ("payload", _S), ("changed_at", _TS), ("arrived_at", _TS)),
}

#: The eleven tables of the operational database, parents before children.
DOMAIN_TABLES: tuple[str, ...] = (
    "app_users", "customer_accounts", "couriers", "restaurants", "addresses",
    "menu_items", "food_orders", "order_lines", "payments", "deliveries", "reviews",
)

#: The domain tables plus the change feed.
ALL_TABLES: tuple[str, ...] = DOMAIN_TABLES + ("order_changes",)

#: Primary key columns of every table.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "app_users": ("user_id",),
    "customer_accounts": ("customer_id",),
    "addresses": ("address_id",),
    "restaurants": ("restaurant_id",),
    "menu_items": ("item_id",),
    "couriers": ("courier_id",),
    "food_orders": ("order_id",),
    "order_lines": ("order_id", "item_id"),
    "payments": ("payment_id",),
    "deliveries": ("delivery_id",),
    "reviews": ("review_id",),
    "order_changes": ("change_id",),
}

#: The key by which tables that change are stored in buckets.
BUCKET_KEYS: dict[str, str] = {
    "customer_accounts": "customer_id", "food_orders": "order_id", "order_lines": "order_id",
    "payments": "order_id", "deliveries": "order_id", "reviews": "order_id",
}


#: Tables that jobs derive and keep in buckets of the named key. Data folders don't hold them.
DERIVED_KEYS = {"restaurant_customers": "customer_id"}
DERIVED_SCHEMAS = {"restaurant_customers": "restaurant_id bigint, customer_id bigint, before bigint, orders bigint"}


def table_path(data_dir: str, name: str) -> str:
    """Location of one table below a data folder (one Parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables(Mapping[str, DataFrame]):
    """A set of named DataFrames, read lazily on first use.

    Jobs are functions from ``Tables`` to DataFrames. ``replace`` returns a new
    set with some tables swapped, which is how a job hands a new snapshot of a
    table to the jobs downstream of it.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._given: set[str] = set(self._frames)
        self._paths: dict[str, list[str]] = {}
        self._buckets: dict[str, int] = {}

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Tables":
        return cls(spark, data_dir)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.data_dir is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def __iter__(self):
        names = set(self._frames)
        if self.data_dir is not None:
            names |= set(SCHEMAS)
        return iter(sorted(names))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = {n: f for n, f in self._frames.items() if n in self._given}
        merged.update(frames)
        out = Tables(self.spark, self.data_dir, merged)
        out._paths = {n: p for n, p in self._paths.items() if n not in frames}
        out._buckets = {n: b for n, b in self._buckets.items() if n not in frames}
        return out

    def paths(self, name: str) -> list[str] | None:
        """Parquet paths holding table ``name`` as this set sees it, if known."""
        if name in self._paths:
            return list(self._paths[name])
        if name not in self._given and self.data_dir is not None and name in SCHEMAS:
            return [table_path(self.data_dir, name)]
        return None

    def set_paths(self, paths: dict[str, list[str]], buckets: dict[str, int] | None = None) -> None:
        self._paths.update({n: list(p) for n, p in paths.items()})
        self._buckets.update(buckets or {})

    def buckets(self, name: str) -> int | None:
        """Number of buckets that table ``name`` is stored in, if it is."""
        return self._buckets.get(name)

    def subset(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}
