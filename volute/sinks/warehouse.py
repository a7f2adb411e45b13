"""The Spark catalog database that serves analysts and the dashboard."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from volute.storage import exists, qualify_path, scratch_path


@dataclass(frozen=True)
class Warehouse:
    """A database whose tables are stored under `location`. It is created on first use."""

    spark: SparkSession
    database: str
    location: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new warehouse in scratch space, for tables that need not outlive the application."""
        return cls(
            spark, f"volute_{uuid.uuid4().hex[:12]}", scratch_path(spark, "warehouse")
        )

    def name_of(self, table: str) -> str:
        """Return the quoted, qualified name of a table or view."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table)}"

    def read(self, table: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.name_of(table))

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Overwrite a table's data and schema."""
        self._create()
        writer = df.write.format("parquet").option("path", self._path_of(table))
        writer.mode("overwrite").saveAsTable(self.name_of(table))

    def holds(self, table: str) -> bool:
        """Return whether the table's location has a `_SUCCESS` marker, regardless of catalog state."""
        return exists(self.spark, f"{self._path_of(table)}/_SUCCESS")

    @property
    def has_lasting_catalog(self) -> bool:
        """Whether the catalog persists table and view definitions across applications."""
        is_built_in = self.spark.conf.get("spark.sql.catalog.spark_catalog", None) in (
            None,
            "builtin",
        )
        return (
            not is_built_in
            or self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        )

    def declare_table(self, table: str) -> None:
        """Register or refresh a table written by an earlier application, as needed for non-persistent catalogs."""
        if not self.holds(table):
            raise FileNotFoundError(f"{self.location} holds no finished table {table}.")
        self._create()
        if self.spark.catalog.tableExists(self.name_of(table)):
            self.spark.catalog.refreshTable(self.name_of(table))
        else:
            self.spark.catalog.createTable(
                self.name_of(table), self._path_of(table), "parquet"
            )

    def replace_view(self, view: str, query: str) -> None:
        """Create or replace a view over the warehouse's tables."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name_of(view)} AS {query}")

    def _create(self) -> None:
        location = (
            qualify_path(self.spark, self.location)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION '{location}'"
        )

    def _path_of(self, table: str) -> str:
        return qualify_path(self.spark, f"{self.location}/{table}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
