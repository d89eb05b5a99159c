"""The star schema: one fact table and four dimensions, of which time and station are role-playing."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spokehouse.schema import DIMENSION_TABLES, STAR_TABLES, TableSpec


@dataclass(frozen=True)
class DimensionRole:
    """A role that a dimension plays for the fact table, with the column aliases for that role."""

    dimension: str
    attributes: Mapping[str, str]


def _build_station_role(prefix: str) -> DimensionRole:
    return DimensionRole(
        "station",
        {
            "station_code": f"{prefix}_code",
            "station_number": f"{prefix}_number",
            "station_name": f"{prefix}_name",
            "latitude": f"{prefix}_latitude",
            "longitude": f"{prefix}_longitude",
        },
    )


# The fact table stores each role's foreign key as ``<role>_key``. Time roles come first because
# their joins shuffle, and fact rows are narrowest before any string attributes have been joined.
ROLES = {
    "start_time": DimensionRole(
        "time", {"ts": "started_at", "clock_hour": "start_hour"}
    ),
    "end_time": DimensionRole("time", {"ts": "ended_at", "clock_hour": "end_hour"}),
    "rider": DimensionRole("rider", {"rider_type": "rider_type"}),
    "start_station": _build_station_role("start"),
    "end_station": _build_station_role("end"),
    "bike": DimensionRole("bike", {"bike_type": "bike_type"}),
}


def get_foreign_key_columns(dimension: str) -> list[str]:
    """Return the fact table's foreign key columns that reference a dimension."""
    return [
        f"{name}_key" for name, role in ROLES.items() if role.dimension == dimension
    ]


@dataclass(frozen=True)
class Star:
    """The five tables of a star schema, independent of their data source."""

    fact: DataFrame
    time: DataFrame
    station: DataFrame
    rider: DataFrame
    bike: DataFrame

    @classmethod
    def read(
        cls,
        reader: Callable[[TableSpec], DataFrame],
        tables: Mapping[str, TableSpec] = STAR_TABLES,
    ) -> Star:
        """Read each table with ``reader``, such as ``warehouse.read`` or ``database.read``."""
        return cls(**{name: reader(table) for name, table in tables.items()})

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def conformed(self) -> Star:
        """Conform a star of any design to the code-keyed schema, with missing columns as null."""
        return Star(
            **{name: table.conform(self[name]) for name, table in STAR_TABLES.items()}
        )

    def role(self, name: str) -> DataFrame:
        """Return a dimension with its key and attributes aliased for the given role."""
        role = ROLES[name]
        dimension_df = self[role.dimension]
        available_columns = set(dimension_df.columns)
        return dimension_df.selectExpr(
            f"{DIMENSION_TABLES[role.dimension].row_key} AS {name}_key",
            *(
                f"{column} AS {alias}"
                for column, alias in role.attributes.items()
                if column in available_columns
            ),
        )

    def describe(self, df: DataFrame, *roles: str, how: str = "inner") -> DataFrame:
        """Join the given roles' dimension attributes to ``df`` on their foreign keys.

        An inner join drops rows with a null or orphaned key; a left join keeps them with null
        attributes. Spark broadcasts small dimensions. The time dimension grows larger than the
        fact table, so it is shuffled, and adaptive query execution handles its skewed keys.
        """
        for name in roles:
            df = df.join(self.role(name), f"{name}_key", how)
        return df

    def trips(self, *roles: str, how: str = "inner") -> DataFrame:
        """Return the fact table joined to the given dimension roles, or to all six by default."""
        return self.describe(self.fact, *(roles or ROLES), how=how)
