"""Row-level transformations that take and return Spark SQL expression strings.

Most are applied to all 19 measures at once. Each SQL string needs only one JVM call, whereas
building the same expression trees from ``Column`` objects takes about a second per query.
"""
