"""Read and write tables in a Spark catalog."""

import uuid
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystar.operators.frames import conform_to_schema


@dataclass(frozen=True)
class Catalog:
    """An existing catalog namespace, used as a source or a warehouse target."""

    spark: SparkSession
    namespace: str

    def table_names(self) -> list[str]:
        tables = self.spark.catalog.listTables(self.namespace)
        return sorted(table.name for table in tables if not table.isTemporary)

    def row_count(self, name: str) -> int:
        return self.spark.table(f"{self.namespace}.{name}").count()

    def read(self, name: str, schema: StructType) -> DataFrame:
        return conform_to_schema(self.spark.table(f"{self.namespace}.{name}"), schema)

    def write(self, name: str, df: DataFrame) -> None:
        """Write `df` to a new directory in the namespace, then point the view `name` at it."""
        location = self.spark.catalog.getDatabase(self.namespace).locationUri
        output_path = f"{location}/{name}/{uuid.uuid4().hex}"
        df.write.parquet(output_path)
        view_name = f"{self.namespace}.{name}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.`{output_path}`"
        )

    def snapshot(self) -> Self:
        return self

    def update(self) -> AbstractContextManager[Self]:
        """Return a no-op context. Updates are not atomic, so readers may see a mix of two loads."""
        return nullcontext(self)
