"""Reference model that applies a change log to Python dicts, one message at a time."""

from __future__ import annotations

import copy
import json
import re
import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from starloom.shop.model import SHOP
from tests.support.compare import read_rows

INVALID_VALUE = object()
INTEGER_PATTERN = r"-?(0|[1-9][0-9]*)"


@dataclass(frozen=True)
class JsonNumber:
    """A JSON number that preserves its original text."""

    text: str


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_json(text):
    try:
        return json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=_reject_json_constant,
        )
    except (ValueError, TypeError):
        return None


def parse_object(text):
    value = parse_json(text)
    return value if isinstance(value, dict) else None


def compact(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{compact(name)}:{compact(child)}" for name, child in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        value.text
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def to_stored_text(value):
    """Convert a value to the text stored in a table. An object resolves to its first leaf value."""
    while isinstance(value, dict):
        value = next(iter(value.values()), None)
    return value if value is None or isinstance(value, str) else compact(value)


def cast_value(value, column_type: str):
    text = to_stored_text(value)
    if text is None or column_type == "string":
        return text
    if column_type == "bigint":
        return (
            int(text)
            if re.fullmatch(INTEGER_PATTERN, text) and -(2**63) <= int(text) < 2**63
            else INVALID_VALUE
        )
    if column_type == "double":
        return (
            float(text)
            if re.fullmatch(INTEGER_PATTERN + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?", text)
            else INVALID_VALUE
        )
    try:
        is_timestamp = re.fullmatch(
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII
        )
        return datetime.fromisoformat(text) if is_timestamp else INVALID_VALUE
    except ValueError:
        return INVALID_VALUE


def infer_json_type(value):
    if isinstance(value, JsonNumber):
        return "double" if cast_value(value, "bigint") is INVALID_VALUE else "long"
    if isinstance(value, str):
        return (
            "string"
            if cast_value(value, "timestamp_ntz") is INVALID_VALUE
            else "timestamp"
        )
    return {bool: "boolean", dict: "object", list: "string", type(None): None}[
        type(value)
    ]


def resolve_common_type(types: set) -> str:
    if len(types) == 1:
        return next(iter(types))
    return "double" if types == {"long", "double"} else "string"


def walk_document(document: dict, prefix: str = ""):
    """Recursively yield (path, value) for every field, without descending into arrays."""
    for name, value in document.items():
        yield prefix + name, value
        if isinstance(value, dict):
            yield from walk_document(value, f"{prefix}{name}.")


def iter_leaves(document: dict):
    """Yield (path, text, number) for every value that is neither null nor an object."""
    for path, value in walk_document(document):
        if isinstance(value, JsonNumber):
            yield path, None, float(value.text)
        elif value is not None and not isinstance(value, dict):
            yield path, to_stored_text(value), None


def patch(document: dict, fields: dict) -> dict:
    for path, value in fields.items():
        *parents, name = path.split(".")
        node = document
        for parent in parents:
            if not isinstance(node.get(parent), dict):
                node[parent] = {}
            node = node[parent]
        node[name] = copy.deepcopy(value)
    document.pop("_id", None)
    return document


def _extract_id(value):
    if isinstance(value, dict):
        return value.get("$oid")
    if isinstance(value, JsonNumber):
        return value.text if re.fullmatch(INTEGER_PATTERN, value.text) else None
    return value if isinstance(value, str) else None


def _get_nested_value(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


class Change:
    def __init__(self, message: dict):
        self.message = message
        self.id = (message["topic"], message["partition_id"], message["msg_offset"])
        self.time = message["msg_time"]
        payload = _get_nested_value(parse_json(message["msg_value"]), "payload")
        self.op = _get_nested_value(payload, "op") or None
        self.collection = _get_nested_value(payload, "source", "collection") or None
        millis = _get_nested_value(payload, "source", "ts_ms")
        self.source_time = millis and datetime(1970, 1, 1) + timedelta(
            milliseconds=int(millis.text)
        )
        self.texts = [
            _get_nested_value(payload, *path) or None
            for path in (["before"], ["after"], ["updateDescription", "updatedFields"])
        ]
        before, after, updated_fields = map(parse_object, self.texts)
        candidate_ids = [
            _get_nested_value(after, "_id"),
            _get_nested_value(before, "_id"),
            parse_json(
                _get_nested_value(parse_json(message["msg_key"]), "payload", "id")
            ),
        ]
        candidate_ids = candidate_ids if isinstance(payload, dict) else []
        self.doc_id = next(
            (
                doc_id
                for doc_id in map(_extract_id, candidate_ids)
                if doc_id is not None
            ),
            None,
        )
        self.key = (self.collection, self.doc_id)

        if after is not None:
            self.kind = "upsert" if self.op in ("c", "r", "u") else None
            self.content = after
        elif self.op == "u" and updated_fields is not None:
            self.kind, self.content = "patch", updated_fields
        else:
            self.kind = "delete" if self.op == "d" else None
            self.content = {}
        rejection_checks = {
            "bad_envelope": not isinstance(payload, dict),
            "no_collection": self.collection is None,
            "bad_document": any(
                text is not None and parse_object(text) is None for text in self.texts
            ),
            "unsupported": self.kind is None,
            "no_key": self.doc_id is None,
        }
        self.reason = next(
            (reason for reason, applies in rejection_checks.items() if applies), None
        )
        if self.reason:
            self.kind = "reject"

    @property
    def lag_ms(self) -> int:
        return int((self.time - self.source_time) / timedelta(milliseconds=1))

    @cached_property
    def typed(self) -> dict:
        """The declared columns that this change sets, with values cast to their column types."""
        if self.reason or self.collection not in SHOP.names:
            return {}
        schema = SHOP.table(self.collection)
        return {
            column: cast_value(self.content.get(schema.field_of(column)), column_type)
            for column, column_type in schema.types.items()
            if self.kind == "upsert" or schema.field_of(column) in self.content
        }

    @cached_property
    def bad_fields(self):
        names = [
            SHOP.table(self.collection).field_of(column)
            for column, v in self.typed.items()
            if v is INVALID_VALUE
        ]
        return ",".join(sorted(names)) or None


def _sanitize_name(name: str) -> str:
    cleaned = "".join(
        char if unicodedata.category(char)[0] in "LN" else "_" for char in name
    )
    return "_" + cleaned if cleaned[:1].isdecimal() else cleaned


class ChangeLogModel:
    def __init__(
        self, messages: list[dict], tables: dict[str, list[dict]] | None = None
    ):
        self.messages = messages
        self.tables = tables or {}
        deduplicated = {
            (m["msg_offset"], m["partition_id"], m["topic"]): m
            for m in messages
            if m["msg_value"] is not None
        }
        self.changes = [
            Change(deduplicated[position]) for position in sorted(deduplicated)
        ]
        self.accepted = [change for change in self.changes if not change.reason]
        self.usable = [
            change
            for change in self.accepted
            if change.collection in SHOP.names and not change.bad_fields
        ]

    @classmethod
    def of_folder(cls, data_dir) -> ChangeLogModel:
        return cls(
            read_rows(data_dir, "change_messages"),
            {name: read_rows(data_dir, f"shop_{name}") for name in SHOP.names},
        )

    def usable_only(self) -> ChangeLogModel:
        return ChangeLogModel([change.message for change in self.usable], self.tables)

    def documents(
        self, before: datetime | None = None, start: dict | None = None
    ) -> dict:
        documents = copy.deepcopy(start or {})
        for change in self.accepted:
            if before and not (change.source_time and change.source_time < before):
                continue
            if change.kind == "upsert":
                documents[change.key] = patch({}, change.content)
            elif change.kind == "delete":
                documents.pop(change.key, None)
            elif change.key in documents:
                patch(documents[change.key], change.content)
        return documents

    def steps(self, collection: str):
        """Yield (change, row before, row after) for each usable change to a landing table. Missing rows are None."""
        rows = {row["doc_id"]: row for row in self.tables[collection]}
        for change in self.usable:
            if change.collection == collection:
                before = rows.get(change.doc_id)
                exists = change.kind == "upsert" or (change.kind == "patch" and before)
                rows[change.doc_id] = (
                    {"doc_id": change.doc_id, **(before or {}), **change.typed}
                    if exists
                    else None
                )
                yield change, before, rows[change.doc_id]

    def final_rows(self, collection: str) -> list[dict]:
        rows = {row["doc_id"]: row for row in self.tables[collection]}
        rows.update(
            {change.doc_id: after for change, _, after in self.steps(collection)}
        )
        return [row for row in rows.values() if row]

    @cached_property
    def observations(self) -> dict:
        """Mapping from (collection, path) to every (change, value) observed for that field."""
        observations = defaultdict(list)
        for change in self.accepted:
            for path, value in walk_document(patch({}, change.content)):
                observations[change.collection, path].append((change, value))
        return observations

    @cached_property
    def kinds(self) -> dict:
        return {
            field: {infer_json_type(value) for _, value in observed} - {None}
            for field, observed in self.observations.items()
        }

    @cached_property
    def column_names(self) -> dict:
        fields_by_parent, names = defaultdict(list), {}
        for collection, path in self.kinds:
            parent, separator, name = path.rpartition(".")
            fields_by_parent[collection, parent + separator].append(name)
        for (collection, prefix), fields in fields_by_parent.items():
            used_names = {_sanitize_name(name).lower() for name in fields}
            ranks = defaultdict(int)
            for name in sorted(
                fields,
                key=lambda name: (
                    _sanitize_name(name).lower(),
                    _sanitize_name(name) != name,
                    name,
                ),
            ):
                column = _sanitize_name(name)
                ranks[column.lower()] += 1
                rank = ranks[column.lower()]
                while rank > 1 and column.lower() in used_names:
                    column += f"_{rank}"
                used_names.add(column.lower())
                names[collection, prefix + name] = column
        return names

    def table_name(self, collection: str, path: str) -> str:
        """Return the name of the table that stores the object at ``path``. An empty path means the root document."""
        if not path:
            return collection
        return f"{self.table_name(collection, path.rpartition('.')[0])}_{self.column_names[collection, path]}"

    def stored_cells(self):
        for (collection, doc_id), document in self.documents().items():
            for path, value in walk_document(document):
                text = to_stored_text(value)
                data_type = resolve_common_type(self.kinds[collection, path])
                if text is not None:
                    number = float(text) if data_type in ("long", "double") else None
                    timestamp = (
                        datetime.fromisoformat(text)
                        if data_type == "timestamp"
                        else None
                    )
                    names = (
                        self.table_name(collection, path.rpartition(".")[0]),
                        self.column_names[collection, path],
                    )
                    yield collection, doc_id, path, *names, (
                        None if timestamp or number is not None else text
                    ), number, timestamp

    def order_line_pairs(self):
        """Yield (line, matching order or None) for the first create event of each order line."""
        first_creates = {}
        for change in self.usable:
            if change.op == "c":
                first_creates.setdefault(change.key, change)
        orders_by_id = defaultdict(list)
        for change in first_creates.values():
            if (
                change.collection == "orders"
                and change.typed["order_id"] is not None
                and change.source_time
            ):
                orders_by_id[change.typed["order_id"]].append(change)
        for line in first_creates.values():
            if line.collection == "orderdetails":
                candidates = (
                    orders_by_id[line.typed["order_id"]] if line.source_time else []
                )
                orders_in_window = [
                    order
                    for order in candidates
                    if abs(order.source_time - line.source_time) <= timedelta(hours=1)
                ]
                yield from ((line, order) for order in orders_in_window or [None])
