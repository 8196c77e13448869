"""The retail tables and their declared columns.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``.  Every reader selects the declared columns by name and
casts them to the declared types, so a scan only reads what a job uses
(column pruning reaches the Parquet reader) and an upstream schema drift
shows up as an error instead of a silent reorder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns of each input table, in export order.
SALES_COLUMNS = {
    "date": "string",
    "date_block_num": "bigint",
    "shop_id": "bigint",
    "item_id": "bigint",
    "item_price": "double",
    "item_cnt_day": "double",
    "line_no": "bigint",
}
ITEM_COLUMNS = {"item_id": "bigint", "item_name": "string", "item_category_id": "bigint"}
CATEGORY_COLUMNS = {"item_category_id": "bigint", "item_category_name": "string"}
SHOP_COLUMNS = {"shop_id": "bigint", "shop_name": "string"}
PAIR_COLUMNS = {"ID": "bigint", "shop_id": "bigint", "item_id": "bigint"}

TABLE_COLUMNS = {
    "sales_train": SALES_COLUMNS,
    "item_catalog": ITEM_COLUMNS,
    "item_categories": CATEGORY_COLUMNS,
    "shops": SHOP_COLUMNS,
    "test_pairs": PAIR_COLUMNS,
}


def ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def typed(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select the declared columns by name, cast to their declared types."""
    return df.select(*[F.col(f"`{n}`").cast(t).alias(n) for n, t in columns.items()])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared columns.

    A missing table raises ``FileNotFoundError`` naming the path.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"input table not found: {path}") from exc
        raise
    columns = TABLE_COLUMNS.get(name)
    return typed(df, columns) if columns else df


@dataclass
class RetailTables:
    """The five retail tables of one folder, read lazily."""

    spark: SparkSession
    root: str

    def sales(self) -> DataFrame:
        return read_table(self.spark, self.root, "sales_train")

    def till_lines(self) -> DataFrame:
        """The sales lines with ids and months as delivered, for jobs that check them before use."""
        path = f"{self.root.rstrip('/')}/sales_train.parquet"
        read_table(self.spark, self.root, "sales_train")
        ids = ("date_block_num", "shop_id", "item_id")
        return self.spark.read.parquet(path).select(
            *[F.col(n) if n in ids else F.col(n).cast(t).alias(n) for n, t in SALES_COLUMNS.items()]
        )

    def items(self) -> DataFrame:
        return read_table(self.spark, self.root, "item_catalog")

    def categories(self) -> DataFrame:
        return read_table(self.spark, self.root, "item_categories")

    def shops(self) -> DataFrame:
        return read_table(self.spark, self.root, "shops")

    def test_pairs(self) -> DataFrame:
        return read_table(self.spark, self.root, "test_pairs")

    def require(self, *names: str) -> None:
        """Fail early, before any job runs, when a table is missing."""
        for name in names:
            read_table(self.spark, self.root, name)
