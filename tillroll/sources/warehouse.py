"""The star warehouse as a set of Parquet tables under one root folder.

Tables live at ``<root>/<table>`` on shared storage, so any cluster node can
read them and no metastore is needed; ``register_views`` exposes them to
``spark.sql``. Writes go through ``conform``, which casts every column of the
target schema by name, adds NULL for absent ones and rejects extra columns.
Overwrite replaces a whole table, so rerunning a load never duplicates rows. The new rows
are written beside the table and then take its place, so a stopped write leaves the old rows readable.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALE = "sale"
CUSTOMER = "customer"
PRODUCT = "product"
STORE = "store"
CAMPAIGN = "campaign"
TABLES = (CUSTOMER, PRODUCT, STORE, CAMPAIGN, SALE)


_TYPES = {"BIGINT": T.LongType(), "DOUBLE": T.DoubleType(), "STRING": T.StringType(), "DATE": T.DateType()}


def _schema(columns: str) -> T.StructType:
    """Schema from ``"name TYPE, name TYPE"`` with the four types the warehouse uses."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


# Star schema; the first column of each table is its primary key.
STAR_SCHEMAS: dict[str, T.StructType] = {
    CUSTOMER: _schema(
        "customer_id BIGINT, region STRING, join_date DATE, loyalty_points BIGINT, engagement_style STRING"
    ),
    PRODUCT: _schema("product_id BIGINT, product_name STRING, category STRING, unit_price DOUBLE"),
    STORE: _schema("store_id BIGINT, store_name STRING, region STRING"),
    CAMPAIGN: _schema("campaign_id BIGINT, campaign_name STRING, start_date DATE, end_date DATE"),
    SALE: _schema(
        "sale_id BIGINT, customer_id BIGINT, product_id BIGINT, store_id BIGINT, campaign_id BIGINT, "
        "sale_amount DOUBLE, sale_date DATE, discount_percent DOUBLE"
    ),
}

# Nine-column sale table keyed on transaction_id that keeps the payment method.
SALE_WITH_PAYMENT_SCHEMA = _schema(
    "transaction_id BIGINT, sale_date DATE, customer_id BIGINT, product_id BIGINT, store_id BIGINT, "
    "campaign_id BIGINT, sale_amount DOUBLE, discount_percent DOUBLE, payment_method STRING"
)


def conform(df: DataFrame, schema: T.StructType, allow_extra: bool = False) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name.

    Absent columns become typed NULLs; extra columns raise ValueError unless
    ``allow_extra``. Casts are ANSI: text that is not a number fails loudly.
    """
    names = {f.name for f in schema.fields}
    extra = [c for c in df.columns if c not in names]
    if extra and not allow_extra:
        raise ValueError(f"columns not in the target schema: {', '.join(extra)}")
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class Warehouse:
    """Path-based table store for the star schema (and any extra tables)."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root
        self.schemas = dict(STAR_SCHEMAS if schemas is None else schemas)

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def _fs_exists(self, path: str) -> bool:
        fs, hpath = self._file_system(path)
        return bool(fs.exists(hpath))

    def _file_system(self, path: str):
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _rename(self, source: str, target: str) -> None:
        fs, path = self._file_system(source)
        if not fs.rename(path, self._file_system(target)[1]):
            raise RuntimeError(f"could not rename {source} to {target}")

    def exists(self, table: str) -> bool:
        """True when the table's folder exists (with or without commit markers)."""
        return self._fs_exists(self.path(table))

    def create_tables(self, tables=None) -> list[str]:
        """Create each table, empty, if its folder does not exist yet; an existing
        table is never written. Returns those created."""
        created = []
        for t in tables or self.schemas:
            if not self.exists(t):
                self.spark.createDataFrame([], self.schemas[t]).write.mode("errorifexists").parquet(self.path(t))
                created.append(t)
        return created

    def table(self, table: str) -> DataFrame:
        schema = self.schemas.get(table)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self.path(table))

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace all rows of ``table``; its schema is kept. ``df`` may read the table itself."""
        self._replace(table, conform(df, self.schemas[table]))

    @contextmanager
    def replacement(self, table: str, df: DataFrame) -> Iterator[tuple[DataFrame, Callable[[], None]]]:
        """New rows of ``table`` as written beside it, and a function that lets them take its place.

        So they can be checked before they replace the old rows, and are written once. Rows
        that have not taken the table's place when the block ends are removed.
        """
        rows = conform(df, self.schemas[table])
        fresh = self._beside("next", table)
        try:
            rows.write.parquet(fresh, compression="zstd")
            yield self.spark.read.schema(rows.schema).parquet(fresh), lambda: self._publish(table, fresh, rows.schema)
        finally:
            fs, path = self._file_system(fresh)
            fs.delete(path, True)

    def _beside(self, state: str, table: str) -> str:
        return os.path.join(self.root, f"_{state}-{table}-{uuid.uuid4().hex[:12]}")

    def _replace(self, table: str, rows: DataFrame) -> None:
        """Write ``rows`` beside the table, then let them take its place."""
        fresh = self._beside("next", table)
        rows.write.parquet(fresh, compression="zstd")
        self._publish(table, fresh, rows.schema)

    def _publish(self, table: str, fresh: str, schema: T.StructType) -> None:
        """Let the rows written in ``fresh`` take the place of the table by renaming.

        The former rows are overwritten with none, so that nothing that was removed stays on
        storage. After a stop between the two renames they lie whole in ``_former-<table>-...``.
        """
        former = self._beside("former", table)
        replaced = self.exists(table)
        if replaced:
            self._rename(self.path(table), former)
        self._rename(fresh, self.path(table))
        if replaced:
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(former)

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows by column name; omitted columns become NULL."""
        conform(df, self.schemas[table]).write.mode("append").parquet(self.path(table), compression="zstd")

    def recreate(self, table: str, schema: T.StructType, df: DataFrame) -> None:
        """Drop ``table`` and write it again with a new schema."""
        self._replace(table, conform(df, schema))
        self.schemas[table] = schema

    def seed(self, table: str, rows: list[tuple]) -> DataFrame:
        """Replace ``table`` with literal rows, e.g. a fixed list of stores."""
        df = self.spark.createDataFrame(rows, self.schemas[table])
        self.overwrite(table, df)
        return self.table(table)

    def truncate(self, table: str) -> None:
        self.spark.createDataFrame([], self.schemas[table]).write.mode("overwrite").parquet(self.path(table))

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose every existing table as a temporary view for ``spark.sql``."""
        names = []
        for t in self.schemas:
            if self.exists(t):
                self.table(t).createOrReplaceTempView(prefix + t)
                names.append(prefix + t)
        return names

    def register_catalog_tables(self, database: str) -> list[str]:
        """Register every existing table in the session catalog as an external
        Parquet table ``database.table`` over its folder (created if absent).

        The database itself is placed under the warehouse root, so nothing is
        written to the session's default warehouse folder.
        """
        db_location = os.path.join(self.root, f"_{database}.db").replace("'", "\\'")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{db_location}'")
        names = []
        for t, schema in self.schemas.items():
            if not self.exists(t):
                continue
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
            location = self.path(t).replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{database}`.`{t}` ({columns}) USING parquet LOCATION '{location}'"
            )
            names.append(f"{database}.{t}")
        return names

    def sql(self, query: str) -> DataFrame:
        """Run a SELECT over the warehouse tables (registered as views)."""
        self.register_views()
        return self.spark.sql(query)

    def row_counts(self) -> DataFrame:
        """One row per star table with the number of rows it holds."""
        parts = [
            self.table(t).agg(F.count("*").cast("bigint").alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count"
            )
            for t in TABLES
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
