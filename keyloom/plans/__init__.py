"""Build views from documents in three separate steps.

1. :mod:`~keyloom.plans.discovery` scans a table once and finds the keys of every document type.
2. :mod:`~keyloom.plans.views` builds view definitions from those keys without reading any data.
3. :mod:`~keyloom.plans.catalog` publishes the definitions under stable names.
"""
