"""Reference implementations of the queries in plain DuckDB SQL over the same tables, not optimized for scale."""

import re
from importlib.resources import files


def render_sql(name: str) -> str:
    """Load `<name>.sql`, recursively replacing each `{{other}}` placeholder with that file's SQL as a subquery."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
