"""Test multi-step jobs against the SQL equivalents of their steps, run in sequence on the same tables."""

from tests.support import assert_same_rows, connect_duckdb
from velolake import sql_forms
from velolake.plans import maintenance


class DuckDBTables:
    """A set of DuckDB tables that each pipeline step overwrites with its results."""

    def __init__(self, folder):
        self.duck = connect_duckdb(folder)

    def query(self, sql):
        """Query the current tables, expanding each `{job}` placeholder to that job's SQL as a subquery."""
        return self.duck.sql(
            sql.format_map(
                {
                    name: f"({sql_forms.build_statement(name)})"
                    for name in sql_forms.names()
                }
            )
        )

    def replace(self, **statements):
        results = {
            name: self.query(sql).to_arrow_table() for name, sql in statements.items()
        }
        for name, arrow_table in results.items():
            self.duck.execute(f"DROP VIEW IF EXISTS {name}")
            self.duck.register(name, arrow_table)

    def backfill(self):
        self.replace(
            bike_movement="FROM bike_movement UNION ALL BY NAME FROM {movements_backfill}"
        )

    def load(self, **extra_statements):
        self.replace(
            bike_movement="FROM bike_movement UNION ALL BY NAME FROM {movements_incremental}",
            bike_status="FROM bike_status UNION ALL BY NAME FROM {bike_sighting_rows}",
            snapshots="FROM snapshots UNION ALL BY NAME FROM {snapshot_archive}",
            places="FROM {merge_station}",
            **extra_statements,
        )


def test_upgrade_warehouse_matches_sequential_sql_steps(spark, data_dir):
    tables = DuckDBTables(data_dir)
    tables.replace(
        bike_movement="SELECT *, 'place_change' AS movement_reason FROM {cleaned_movements}",
        bike_status="FROM {detach_sighting_places}",
        places="FROM places WHERE spot",
    )
    tables.load()
    tables.backfill()
    expected = tables.query("SELECT * EXCLUDE (movement_id) FROM bike_movement")
    assert_same_rows(maintenance.upgrade_warehouse(spark, data_dir), expected)
