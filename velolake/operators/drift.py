"""Feed drift detection: schema drift in poll payloads and changes to the zones listed in documents."""

import json
from collections import Counter
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from velolake.functions.times import DAY, period_index
from velolake.operators.frames import stack, summarize
from velolake.operators.sequences import Timeline

_JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}
_FIELD_COUNTS_SCHEMA = (
    "array<struct<level: string, field: string, json_type: string, count: bigint>>"
)
_FEED_KEY = ("domain", "city_uid", "zone_source")
_FEED_TIMELINE = Timeline(
    _FEED_KEY, ("fetched_at", "fetch_id"), period_index("fetched_at", DAY)
)
_ZONE_ATTRIBUTES = ("zone_type", "name", "vertices")


def profile_fields(polls: DataFrame) -> DataFrame:
    """Compute occurrence counts, poll counts and first/last seen times per network, feed level, field and JSON type.

    `polls` must be deduplicated. Payloads are parsed without a schema to expose unknown fields and type mismatches.
    Fields are counted map-side in Python with PyArrow, so at most one row per poll, field and type is shuffled.
    """
    payloads = polls.selectExpr(
        "domain", "fetched_at", "binary(coalesce(payload, '')) AS payload"
    )
    per_poll = payloads.mapInArrow(
        _make_field_counter(),
        f"domain string, fetched_at timestamp, fields {_FIELD_COUNTS_SCHEMA}",
    )
    group_keys = ["domain", "level", "field", "json_type"]
    profile = summarize(
        per_poll.selectExpr("domain", "fetched_at", "inline(fields)"),
        group_keys,
        "sum(count) AS occurrences",
        "count(*) AS polls",
        "min(fetched_at) AS first_seen_at",
        "max(fetched_at) AS last_seen_at",
    )
    total_expr = "max(if(field IS NULL, occurrences, NULL)) OVER (PARTITION BY domain, level) AS objects"
    with_totals = profile.selectExpr(
        *group_keys, "occurrences", total_expr, "polls", "first_seen_at", "last_seen_at"
    )
    return with_totals.filter("field IS NOT NULL")


def detect_zone_changes(documents: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the zones added, removed or changed by each readable document, relative to the previous one in its feed.

    `zones` is the output of `extract_zones` for these documents. Zones are compared by digest, so no geometry is
    shuffled.
    """
    document_key = [*_FEED_KEY, "fetched_at", "fetch_id"]
    zone_struct = f"struct(version.position, geometry_digest, properties_digest, {', '.join(_ZONE_ATTRIBUTES)})"
    new_zones = zones.selectExpr(
        *document_key[:-1],
        "version.document_id AS fetch_id",
        "zone_id",
        f"{zone_struct} AS new",
    )
    readable = (
        documents.filter("skip_reason IS NULL")
        .withColumnRenamed("source", "zone_source")
        .select(document_key)
    )
    document_pairs = _FEED_TIMELINE.pairs(readable.distinct(), "true").selectExpr(
        "earlier.fetch_id", *_FEED_KEY, "later"
    )
    old_zones = new_zones.select("fetch_id", "zone_id", "new").join(
        document_pairs, "fetch_id"
    )
    old_zones = old_zones.selectExpr(
        *_FEED_KEY, "later.fetched_at", "later.fetch_id", "zone_id", "new AS old"
    )

    # The struct sorts by position first, so max() picks a zone's last occurrence in its document.
    compared = summarize(
        stack(new_zones, old_zones),
        [*document_key, "zone_id"],
        "max(new) AS new",
        "max(old) AS old",
    )
    changes = compared.selectExpr(
        "fetch_id",
        "zone_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        *document_key[:-1],
        *(
            f"new.{part}_digest <> old.{part}_digest AS {part}_changed"
            for part in ("geometry", "properties")
        ),
        *(f"coalesce(new, old).{name} AS {name}" for name in _ZONE_ATTRIBUTES),
    )
    return changes.filter(
        "change_kind <> 'changed' OR geometry_changed OR properties_changed"
    )


def _make_field_counter() -> Callable:
    """Build the `mapInArrow` function. Nested functions are pickled by value, so workers do not need this library."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def filter_objects(values: list) -> list[dict]:
        return [value for value in values if type(value) is dict]

    def get_children(parents: list[dict], key: str) -> list:
        return [
            item
            for parent in parents
            if type(parent.get(key)) is list
            for item in parent[key]
        ]

    def count_fields(payload: bytes) -> list[tuple]:
        try:
            document = json.loads(
                payload.decode(errors="replace"),
                parse_int=float,
                parse_constant=reject_constant,
            )
        except (ValueError, RecursionError):
            return []
        levels = {
            "country": filter_objects(
                get_children(filter_objects([document]), "countries")[:1]
            )
        }
        levels["city"] = filter_objects(get_children(levels["country"], "cities"))
        levels["place"] = filter_objects(get_children(levels["city"], "places"))
        levels["bike"] = filter_objects(get_children(levels["place"], "bike_list"))
        levels["battery_pack"] = filter_objects(
            [bike.get("battery_pack") for bike in levels["bike"]]
        )
        # The entry with a null field holds the total object count for its level.
        entries = [
            (level, None, None, len(objects))
            for level, objects in levels.items()
            if objects
        ]
        for level, objects in levels.items():
            counts = Counter(
                entry for obj in objects for entry in zip(obj, map(type, obj.values()))
            )
            entries += (
                (level, key.encode(errors="replace"), _JSON_TYPES[value_type], n)
                for (key, value_type), n in counts.items()
            )
        return entries

    def process_batches(batches: Iterator) -> Iterator:
        import pyarrow as pa

        entry_type = pa.struct(
            {
                "level": pa.string(),
                "field": pa.string(),
                "json_type": pa.string(),
                "count": pa.int64(),
            }
        )
        for batch in batches:
            field_counts = pa.array(
                [count_fields(payload.as_py()) for payload in batch["payload"]],
                pa.list_(entry_type),
            )
            yield batch.drop_columns("payload").append_column("fields", field_counts)

    return process_batches
