"""Match source tables to target star schemas across any number of database catalogs at once.

The column catalog has one row per column: ``catalog_id``, ``schema_name``, ``table_role`` (source, fact or dimension),
``table_name``, ``table_ord``, ``column_name``, ``column_ord`` and ``data_type``. Each star is one schema in a catalog.

The foreign key catalog has one row per column pair of a foreign key between source tables: ``catalog_id``,
``fk_name``, ``key_ord``, ``child_table``, ``child_column``, ``parent_table`` and ``parent_column``.
"""
