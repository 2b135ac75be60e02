"""Small lookup tables as literals."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def collection_literal(value: object, sql_type: str) -> Column:
    """Return a list or dict as a single constant-folded literal. `lit` would build one expression per element."""
    return from_json(lit(json.dumps(value)), sql_type)
