"""Incremental table replication to a relational database."""

from __future__ import annotations

import hashlib

from starloom.sources.commits import CommitLog
from starloom.sources.database import Database
from starloom.sources.tables import Table


def mirror_table(table: Table, database: Database, target_name: str, key: str) -> None:
    """Sync ``table``, whose merge key is the string column ``key``, to the database table ``target_name``.

    The last synced version is tracked per database. Only rows merged since that version are sent, unless a new
    snapshot forces a full refresh. The sync is idempotent, so the next call recovers from a failure at any point.
    """
    sync_log = CommitLog(
        table.spark,
        f"{table.path}/_mirrors/{hashlib.sha256(database.url.encode()).hexdigest()[:16]}",
    )
    log_version, last_sync = sync_log.latest()
    if last_sync.get("version", 0) == table.version:
        return
    target = database.quoted(table.spark, target_name)
    changed_keys = table.merged_since(last_sync["version"]) if last_sync else None
    database.align_columns(table.spark, target, table.schema, key)
    if changed_keys:
        database.merge(table.read_matching(changed_keys), target, changed_keys.wanted)
    else:
        database.replace({target: table.read()})
    sync_log.publish({"version": table.version}, log_version)
