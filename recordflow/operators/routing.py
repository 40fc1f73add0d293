"""Routing rows to numbered buckets by key prefix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phone prefix -> output bucket of the traffic jobs; any other prefix goes to DEFAULT_BUCKET.
PHONE_PREFIX_ROUTES = {"134": 0, "135": 1, "136": 2, "138": 3}
DEFAULT_BUCKET = 4


def route_by_prefix(key: Column | str, routes: dict[str, int] | None = None,
                    default: int = DEFAULT_BUCKET) -> Column:
    """Bucket number of ``key`` from its leading characters.

    The longest prefix in ``routes`` that fits decides; a key that none fits
    goes to ``default``, as do all keys without any routes.
    """
    routes = PHONE_PREFIX_ROUTES if routes is None else routes
    key = F.col(key) if isinstance(key, str) else key
    fitting = [F.when(key.startswith(p), bucket) for p, bucket in sorted(routes.items(), key=lambda r: -len(r[0]))]
    return F.coalesce(*fitting, F.lit(default)).cast("int")
