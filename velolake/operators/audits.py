"""Referential integrity and consistency checks for constraints that file-based tables do not enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from velolake.operators.frames import stack, summarize
from velolake.operators.places import filter_station_facts

# Maps each (parent table, primary key) to the (table, column) pairs that reference it.
FOREIGN_KEYS = {
    ("snapshots", "snapshot_id"): [
        ("city_status", "snapshot_id"),
        ("place_status", "snapshot_id"),
        ("bike_status", "snapshot_id"),
        ("bike_movement", "start_snapshot_id"),
        ("bike_movement", "end_snapshot_id"),
    ],
    ("cities", "city_uid"): [("places", "city_uid"), ("city_status", "city_uid")],
    ("places", "place_uid"): [
        ("place_status", "place_uid"),
        ("bike_status", "place_uid"),
        ("bike_movement", "start_place_uid"),
        ("bike_movement", "end_place_uid"),
    ],
    ("bikes", "bike_number"): [
        ("bike_status", "bike_number"),
        ("bike_movement", "bike_number"),
    ],
}

AUDITED_TABLES = sorted(
    {
        table
        for parent, references in FOREIGN_KEYS.items()
        for table, _ in (parent, *references)
    }
)


def count_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows checked, orphan rows and distinct orphan values for each foreign key column.

    Values are aggregated before the join, so each distinct value is joined only once per column.
    """
    checks = []
    for (parent_table, key), references in FOREIGN_KEYS.items():
        counts = stack(
            *(
                summarize(
                    tables[table].filter(f"{column} IS NOT NULL"),
                    [f"{column} AS {key}"],
                    f"'{table}' AS table_name",
                    f"'{column}' AS column_name",
                    "count(*) AS n",
                )
                for table, column in references
            )
        )
        joined = counts.join(
            tables[parent_table].selectExpr(key, "true AS found"), key, "left"
        )
        checks.append(
            joined.selectExpr(
                "table_name", "column_name", "n", "found IS NULL AS is_orphan"
            )
        )
    values_sql = ", ".join(
        str(reference)
        for references in FOREIGN_KEYS.values()
        for reference in references
    )
    zero_counts = checks[0].sparkSession.sql(
        f"SELECT *, 0L AS n FROM VALUES {values_sql} AS t(table_name, column_name)"
    )
    return summarize(
        stack(*checks, zero_counts),
        ["table_name", "column_name"],
        "sum(n) AS rows_checked",
        "sum(if(is_orphan, n, 0)) AS orphan_rows",
        "count_if(is_orphan) AS orphan_values",
    )


def find_count_mismatches(
    place_status: DataFrame, sightings: DataFrame, places: DataFrame
) -> DataFrame:
    """Return the polls where a station's reported bike count differs from the number of bikes listed there."""
    join_keys = ["snapshot_id", "place_uid"]
    listed = summarize(sightings, join_keys, "count(*) AS listed_bikes")
    reported = place_status.filter("bikes IS NOT NULL").selectExpr(
        *join_keys, "fetched_at", "bikes AS reported_bikes"
    )
    return (
        filter_station_facts(reported, places)
        .join(listed, join_keys, "left")
        .fillna(0, "listed_bikes")
        .selectExpr("*", "reported_bikes - listed_bikes AS difference")
        .filter("difference <> 0")
    )
