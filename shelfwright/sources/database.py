"""JDBC source for snapshots of the shop database, read in parallel by key range."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DecimalType, IntegralType

from shelfwright.sources import schemas
from shelfwright.sources.schemas import BACKEND_TYPES, TableSchema


@dataclass(frozen=True)
class ShopDatabase:
    """A JDBC source. `properties` holds the credentials and any other connector options.

    Each key range is read in a separate transaction, so a consistent snapshot requires a replica
    with replication paused for the duration of the read.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections_per_table: int = 16

    def read_as_is(self, schema: TableSchema) -> DataFrame:
        """Read the declared columns that exist, casting compatible numerics to the declared type."""
        if schema is schemas.PRODUCT_VALUES:
            df = reduce(_union_by_name, map(self._values, BACKEND_TYPES))
        elif schema is schemas.ATTRIBUTES:
            types_df = self._table("eav_entity_type").select(
                "entity_type_id", "entity_type_code"
            )
            df = self._table(schema.name).join(types_df, "entity_type_id")
        else:
            df = self._table(schema.name, split_by=next(iter(schema.columns)))
        source_types = {column.name: column.dataType for column in df.schema}
        return df.select(
            *[
                col(column.name).cast(
                    _reconcile_numeric_type(source_types[column.name], column.dataType)
                )
                for column in DataType.fromDDL(schema.ddl)
                if column.name in source_types
            ]
        )

    def _values(self, backend_type: str) -> DataFrame:
        """Read the EAV value table for one backend type. The snapshot unions these tables."""
        values_df = self._table(
            f"catalog_product_entity_{backend_type}", split_by="entity_id"
        )
        value_col = col("value").alias(f"value_{backend_type}")
        return values_df.select("entity_id", "store_id", "attribute_id", value_col)

    def _table(self, name: str, split_by: str | None = None) -> DataFrame:
        if split_by:
            bounds_query = f"SELECT MIN({split_by}) AS lowest, MAX({split_by}) AS highest FROM {name}"
            lower_bound, upper_bound = self.load(query=bounds_query).first()
            if lower_bound is not None:
                return self.load(
                    dbtable=name,
                    partitionColumn=split_by,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self.connections_per_table,
                )
        return self.load(dbtable=name)

    def load(self, **options) -> DataFrame:
        """Load a DataFrame from Spark's JDBC source with the given options."""
        defaults = {"url": self.url, "fetchsize": 10_000, "preferTimestampNTZ": True}
        return self.spark.read.load(
            format="jdbc", **{**defaults, **self.properties, **options}
        )


def _union_by_name(upper: DataFrame, lower: DataFrame) -> DataFrame:
    return upper.unionByName(lower, allowMissingColumns=True)


def _reconcile_numeric_type(source_type: DataType, declared_type: DataType) -> DataType:
    """Return the declared type if the cast stays in one numeric family and needs no rounding.

    Otherwise, return the source type.
    """
    if isinstance(source_type, IntegralType) and isinstance(
        declared_type, IntegralType
    ):
        return declared_type
    if isinstance(source_type, DecimalType) and isinstance(declared_type, DecimalType):
        return (
            declared_type if source_type.scale <= declared_type.scale else source_type
        )
    return source_type
