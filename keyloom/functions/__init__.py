"""Row-level JSON expressions that use only built-in Spark functions.

Catalog views are stored as SQL, so the JSON helpers take and return SQL strings. The same
definition then works in views, ``selectExpr`` and ``F.expr``. Anything derived from the data is
escaped with :mod:`keyloom.functions.quoting` first.
"""
