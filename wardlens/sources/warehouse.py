"""Access to the input tables of all jobs, from a folder or a catalog."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.sources.schemas import FACT_TABLE, SCHEMAS
from wardlens.sources.tables import StoredTable


class Warehouse:
    """Lazily loads tables by name, with their declared schemas."""

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        folder: str | None = None,
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._open = cache(load_table)

    @classmethod
    def of(cls, spark: SparkSession, source: WarehouseSource) -> Warehouse:
        """Return ``source`` if it is a warehouse, otherwise open the warehouse at that path."""
        return (
            source if isinstance(source, Warehouse) else cls.from_folder(spark, source)
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str | PathLike) -> Warehouse:
        """Open stored tables at ``<folder>/<name>``, falling back to plain ``<name>.parquet``."""

        def load_table(name: str) -> DataFrame:
            stored_table = StoredTable(spark, f"{folder}/{name}")
            if stored_table.exists():
                return _cast_to_schema(stored_table.read(), name)
            return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")

        return cls(spark, load_table, str(folder))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Warehouse:
        """Open the tables or views of a catalog database."""
        return cls(
            spark, lambda name: _cast_to_schema(spark.table(f"{database}.{name}"), name)
        )

    def with_tables(self, **tables: DataFrame) -> Warehouse:
        """Return a copy of this warehouse with some tables overridden by the given DataFrames."""
        if unknown := tables.keys() - SCHEMAS.keys():
            raise ValueError(f"no such tables: {', '.join(sorted(unknown))}")
        return Warehouse(
            self.spark,
            lambda name: (
                _cast_to_schema(tables[name], name)
                if name in tables
                else self.table(name)
            ),
        )

    def table(self, name: str) -> DataFrame:
        return self._open(name)

    def parquet_path(self, name: str) -> str | None:
        """Return the table's path if it is stored as plain Parquet, otherwise ``None``."""
        if (
            self._folder is None
            or StoredTable(self.spark, f"{self._folder}/{name}").exists()
        ):
            return None
        return f"{self._folder}/{name}.parquet"

    @property
    def events(self) -> DataFrame:
        """The fact table, with one row per event at a location."""
        return self.table(FACT_TABLE)


WarehouseSource = Warehouse | str | PathLike


def _cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    return df.select(*(col(field.name).cast(field.dataType) for field in SCHEMAS[name]))
