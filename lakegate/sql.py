"""Composing reference SQL statements.

Several modules state what a table should contain as a DuckDB/ANSI SQL query
over the stored feeds.  Queries that build on other refined tables name them
as common table expressions; ``compose`` prefixes those definitions so the
statement runs against the raw tables alone.
"""

from __future__ import annotations


def compose(body: str, *views: tuple[str, str]) -> str:
    """``WITH name AS (sql), ... body`` for the given (name, sql) pairs."""
    if not views:
        return body.strip()
    ctes = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in views)
    body = body.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
