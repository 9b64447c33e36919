"""DuckDB reference SQL for the named queries, written for readability rather than scale."""

from __future__ import annotations

import re
from importlib import resources


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and expand its subquery placeholders."""
    return expand_subqueries(
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_subqueries(text: str) -> str:
    """Recursively replace each ``${name}`` placeholder with the named statement as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", text)
