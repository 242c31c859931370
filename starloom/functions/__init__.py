"""Row-level SQL expression builders and column functions.

``expressions``, ``values``, ``flat_json`` and ``money`` take and return Spark SQL expressions, for use in
``selectExpr`` or ``where``. ``documents`` provides column functions that parse JSON with an unknown schema.
"""
