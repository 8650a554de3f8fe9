"""Reporting by network. A *domain* is one operator's network; status rows inherit the domain of their snapshot."""

from pyspark.sql import DataFrame

from velolake.operators.joins import lookup, lookup_all, lookup_endpoints

ALL_DOMAINS = "*"


def with_domain(
    per_poll: DataFrame, snapshots: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the domain to rows that are already aggregated by snapshot."""
    return per_poll.join(snapshots.select("snapshot_id", "domain"), "snapshot_id", how)


def attribute_movements(
    movements: DataFrame,
    snapshots: DataFrame,
    last_status: DataFrame,
    places: DataFrame,
    cities: DataFrame,
) -> DataFrame:
    """Add each movement's `domain` and an `at_station` flag for whether it ends at a station.

    Snapshots may no longer exist for old movements. The domain then falls back to the one where the bike was last
    seen, then to that of the end city, then to that of the start city.
    """
    poll_domains = snapshots.select("snapshot_id", "domain")
    bike_domains = lookup(
        last_status.select("bike_number", "snapshot_id"),
        poll_domains,
        ["snapshot_id"],
        "inner",
        costly=True,
    )
    place_domains = lookup(
        places.select("place_uid", "city_uid", "spot"),
        cities.select("city_uid", "domain"),
        ["city_uid"],
    )
    domain_lookups = [
        (poll_domains.toDF("end_snapshot_id", "poll_domain"), ["end_snapshot_id"]),
        (
            bike_domains.selectExpr("bike_number", "domain AS bike_domain"),
            ["bike_number"],
        ),
    ]
    return lookup_endpoints(
        lookup_all(movements, domain_lookups),
        place_domains.drop("city_uid"),
        costly=True,
    ).selectExpr(
        *movements.columns,
        "coalesce(poll_domain, bike_domain, end_domain, start_domain) AS domain",
        "coalesce(end_spot, false) AS at_station",
    )


def with_overall_domain(df: DataFrame) -> DataFrame:
    """Emit each row once under its own domain, if not null, and once under the `ALL_DOMAINS` rollup."""
    domains_expr = f"array_distinct(array_compact(array(domain, '{ALL_DOMAINS}')))"
    return df.selectExpr(f"explode({domains_expr}) AS domain", "* EXCEPT (domain)")


def ensure_overall_domain(df: DataFrame) -> DataFrame:
    """Apply `with_overall_domain` and append a placeholder row that is null except for its domain.

    This guarantees an overall row when grouping by domain, even if the input is empty.
    """
    placeholder = df.sparkSession.sql(f"SELECT '{ALL_DOMAINS}' AS domain")
    return with_overall_domain(df).unionByName(placeholder, allowMissingColumns=True)
