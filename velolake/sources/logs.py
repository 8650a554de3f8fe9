"""Parse raw container logs: unwrap each line's envelope and extract its JSON record, if any."""

import re

from pyspark.sql import DataFrame

from velolake.functions.documents import TEXT, parse_object
from velolake.functions.expressions import once
from velolake.functions.times import parse_iso

PROJECT = "fleet"
COLLECTOR_SERVICE = "app"

# Fields used to search and display log records.
EVENT_FIELDS = ("ts", "level", "logger", "event", "msg", "error")

_FIELD_TYPES = {"duration_ms": "bigint"}


def filter_project_lines(lines_df: DataFrame) -> DataFrame:
    """Keep only lines from this project's containers, since a host also runs others."""
    return lines_df.filter(f"project = '{PROJECT}'")


def filter_collector_lines(lines_df: DataFrame) -> DataFrame:
    """Keep only lines written by the collectors. `service` is the container label, not the log record field."""
    return filter_project_lines(lines_df).filter(f"service = '{COLLECTOR_SERVICE}'")


def prefilter_by_text(lines_df: DataFrame, *search_terms: str) -> DataFrame:
    """Drop lines that cannot contain any of the search terms, without parsing them. Accounts for JSON escapes."""
    if not all(re.fullmatch("[A-Za-z0-9_ -]+", term) for term in search_terms):
        return lines_df
    return lines_df.filter(
        " OR ".join(f"contains(line, r'{term}')" for term in (*search_terms, r"\u"))
    )


def with_content(lines_df: DataFrame) -> DataFrame:
    """Replace `line` with `content`: the text in the container's JSON envelope, falling back to the raw line."""
    log_expr = parse_object("line", {"log": TEXT}) + ".log"
    content_expr = rf"coalesce(regexp_replace({log_expr}, r'\n\z', ''), line)"
    return lines_df.selectExpr("* EXCEPT (line)", f"{once(content_expr)} AS content")


def with_envelope_time(lines_df: DataFrame) -> DataFrame:
    """Add `logged_at`, the timestamp from the container's JSON envelope, if it can be parsed."""
    timestamped_df = lines_df.selectExpr(
        "*", f"{once(parse_object('line', {'time': TEXT}) + '.time')} AS stamp"
    )
    return timestamped_df.selectExpr(
        *lines_df.columns, f"{parse_iso('stamp')} AS logged_at"
    )


def with_record(lines_df: DataFrame, *fields: str) -> DataFrame:
    """Parse the given fields of `content` into a `record` struct, which is null unless the content is a JSON object."""
    schema = {name: _FIELD_TYPES.get(name, "string") for name in fields}
    return lines_df.selectExpr(
        "*", f"{once(parse_object('content', schema))} AS record"
    )
