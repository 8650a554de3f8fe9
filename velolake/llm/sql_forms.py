"""Brute-force DuckDB reference queries that independently validate the Spark reports expressible in plain SQL."""

from importlib.resources import files

_SQL_DIR = files("velolake.llm") / "sql"

BENCHMARK_CONTAMINATION = (_SQL_DIR / "benchmark_contamination.sql").read_text(
    encoding="utf-8"
)
NEAREST_EMBEDDINGS = (_SQL_DIR / "nearest_embeddings.sql").read_text(encoding="utf-8")
