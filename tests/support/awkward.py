"""Edge-case test inputs. All data is synthetic, including the deliberately malformed JSON."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.shop.model import SHOP

START_TIME = datetime(2024, 2, 28)
MESSAGE_SCHEMA = pa.schema(
    {
        "msg_key": pa.string(),
        "msg_value": pa.string(),
        "topic": pa.string(),
        "partition_id": pa.int32(),
        "msg_offset": pa.int64(),
        "msg_time": pa.timestamp("us"),
    }
)

FIELD_NAMES = [
    "a",
    "b",
    "c",
    "A",
    "a b",
    "a-b",
    "a_b",
    "a_b_2",
    "a b 2",
    "1st",
    "$oid",
    "é1",
    "it's",
    '"',
    "😀",
    "${env:HOME}",
]
JSON_SCALARS = [
    *(
        "null",
        "true",
        "false",
        "0",
        "-0",
        "12",
        "1.0",
        "1.50",
        "1e3",
        "-2.5E-2",
        "9223372036854775807",
    ),
    *(
        "9223372036854775808",
        "0.1234567890123456789012",
        '""',
        '"12"',
        '" 12"',
        '"12\\n"',
        '"n/a"',
        '"true"',
        '"12\'"',
    ),
    *(
        '"O\'Neil"',
        '"\'"',
        '"{\\"a\\": 1}"',
        '"[1]"',
        '"\\u00e9\\ud83d\\ude00"',
        '"back\\\\slash\\\\"',
        '"NaN"',
        '"1d"',
    ),
    *(
        '"2024-03-10 02:30:00"',
        '"2024-02-30 00:00:00"',
        '"2024-05-01 08:00:00.250"',
        '"2024-05-01T08:00:00"',
    ),
    *(
        "[]",
        '[1.50, "\\u00e9", {"z": 1e2, "a": null}]',
        '[ "😀", "\\\\uD83D\\\\uDE00", "a\\/b, \\"c\\"", "7\'" ]',
        "{}",
    ),
]
VALID_VALUES_BY_TYPE = {
    "bigint": ["1", "2", "3", "9", "10", "11", "0", "-4", '"2"', "null"],
    "double": ["2.5", "19.99", "7", '"1e2"', "-0.25", "null"],
    "string": [
        '"x"',
        '"X "',
        '""',
        '"open"',
        '" Open"',
        "7",
        "1.50",
        "[1, true]",
        "null",
    ],
    "timestamp_ntz": [
        '"2024-03-10 02:30:00"',
        '"2023-11-05 01:30:00.000001"',
        '"2021-01-03 23:59:59.5"',
        "null",
    ],
}


def message(
    offset: int,
    collection,
    op,
    key=None,
    after=None,
    patch=None,
    before=None,
    **overrides,
) -> dict:
    """Build a broker record. The key and the documents are passed as JSON strings."""
    source_time = overrides.pop("made", START_TIME)
    source = {
        "collection": collection,
        "ts_ms": source_time
        and (source_time - datetime(1970, 1, 1)) // timedelta(milliseconds=1),
    }
    update = None if patch is None else {"updatedFields": patch}
    payload = {
        "before": before,
        "after": after,
        "updateDescription": update,
        "source": source,
        "op": op,
    }
    return {
        "msg_key": key and json.dumps({"schema": {}, "payload": {"id": key}}),
        "msg_value": json.dumps({"schema": {}, "payload": payload}),
        "topic": "test.shop.any",
        "partition_id": 0,
        "msg_offset": offset,
        "msg_time": START_TIME,
        **overrides,
    }


def write_messages(messages: list[dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(messages, MESSAGE_SCHEMA), path)


def _format_json_object(fields: dict[str, str]) -> str:
    return (
        "{"
        + ", ".join(f"{json.dumps(name)}: {value}" for name, value in fields.items())
        + "}"
    )


def _generate_json_value(rng: random.Random, depth: int) -> str:
    if depth < 4 and rng.random() < 0.4:
        return _format_json_object(
            {
                name: _generate_json_value(rng, depth + 1)
                for name in rng.sample(FIELD_NAMES[:3], rng.randint(0, 2))
            }
        )
    return rng.choice(JSON_SCALARS)


def _generate_schemaless_fields(rng: random.Random, is_patch: bool) -> dict[str, str]:
    """Generate random top-level fields, nesting objects under only one to limit the number of child tables."""
    fields = {
        name: rng.choice(JSON_SCALARS[:-1])
        for name in rng.sample(FIELD_NAMES[1:], rng.randint(0, 3))
    }
    if not is_patch or rng.random() < 0.15:
        return {**fields, "a": _generate_json_value(rng, 2)}
    for name in rng.sample(FIELD_NAMES[:3], rng.randint(0, 2)):
        if rng.random() < 0.6:
            fields[f"a.{name}.{rng.choice(FIELD_NAMES[:3])}"] = rng.choice(
                JSON_SCALARS[:-1]
            )
        else:
            fields[f"a.{name}"] = _generate_json_value(rng, 3)
    return fields


def _generate_declared_fields(
    rng: random.Random, collection: str, is_patch: bool
) -> dict[str, str]:
    schema = SHOP.table(collection)
    fields = {}
    for index, (column, column_type) in enumerate(schema.types.items()):
        if rng.random() < (0.3 if is_patch else 0.95):
            value = rng.choice(
                JSON_SCALARS[11:-1]
                if rng.random() < 0.03
                else VALID_VALUES_BY_TYPE[column_type]
            )
            is_wrapped = index == 0 and rng.random() < 0.1
            fields[schema.field_of(column)] = (
                rng.choice([f'{{"z": {value}, "a": 1}}', "{}"]) if is_wrapped else value
            )
    if collection == "employees" and rng.random() < 0.7:
        fields[f"school.{rng.choice(FIELD_NAMES[:3])}" if is_patch else "school"] = (
            _generate_json_value(rng, 3)
        )
    return fields


def generate_change_log(
    seed: int, size: int, ids_by_collection: dict[str, list[str]]
) -> list[dict]:
    """Generate many changes to a few documents across topics and partitions, with tied offsets and timestamps."""
    rng = random.Random(seed)
    positions = {
        (rng.randrange(size) * 37, rng.randrange(2), rng.choice("xy"))
        for _ in range(size)
    }
    messages = []
    for offset, partition, topic in sorted(positions):
        collection = rng.choice(sorted(ids_by_collection))
        op = rng.choices(["c", "r", "u", "patch", "d"], [4, 1, 1, 14, 1])[0]
        is_patch = op == "patch"
        is_declared = collection in SHOP.names
        fields = (
            _generate_declared_fields(rng, collection, is_patch)
            if is_declared
            else _generate_schemaless_fields(rng, is_patch)
        )
        source_time = START_TIME + timedelta(
            days=rng.choice([0, 2, 11]), minutes=30 * rng.randrange(7)
        )
        messages.append(
            message(
                offset,
                collection,
                "u" if is_patch else op,
                key=json.dumps(rng.choice(ids_by_collection[collection])),
                after=_format_json_object(fields) if op in "cru" else None,
                patch=_format_json_object(fields) if is_patch else None,
                made=source_time if rng.random() < 0.95 else None,
                msg_time=source_time
                + timedelta(minutes=rng.choice([-1, 0, 10, 11, 3000])),
                topic=f"test.shop.{topic}",
                partition_id=partition,
            )
        )
    return messages + rng.sample(messages, size // 20)


def build_malformed_messages() -> list[dict]:
    valid = message(0, "notes", "c", '"k"', after='{"n": 1}')["msg_value"]
    envelopes = [
        *(
            None,
            "",
            " ",
            "null",
            "[]",
            "{}",
            "12",
            '"text"',
            '{"payload": null}',
            '{"payload": {}}',
            '{"payload": ""}',
        ),
        *(
            '{"payload": "{}"}',
            '{"payload": [1]}',
            '{"payload": {"source": "x", "op": "c"}}',
            valid[:-1],
            f"[{valid}]",
        ),
        *(
            valid + " x",
            valid + "]",
            valid + valid,
            f"{valid},{valid}",
            f"\n {valid}\n",
            valid.replace("null", "nul"),
        ),
        *(
            valid.replace('"op"', "'op'"),
            valid.replace("{}", "NaN"),
            valid.replace('"notes"', '"\\u006frders"'),
        ),
    ]
    documents = [
        "",
        " ",
        "[]",
        "3",
        "{",
        '{"n": 1} {}',
        "{'n': 1}",
        '{"n": 01}',
        '{"n": 1,}',
        '{"n": "\t"}',
        ' {"n": 2} ',
    ]
    ids = [
        '{"$oid": "Ab "}',
        '"s"',
        "17",
        "-3",
        "12345678901234567890123",
        "1.5",
        "1.0",
        "true",
        "null",
        "[1]",
        '{"n": 1}',
    ]
    cases = [
        *({"msg_value": text} for text in envelopes),
        *(
            {field: text, "op": "u"}
            for text in documents
            for field in ("after", "patch", "before")
        ),
        *({"after": f'{{"_id": {text}, "n": 1}}', "key": None} for text in ids),
        *({"op": "d", "key": text} for text in [*ids[1:], "{", None]),
        *(
            {"op": op, "after": "{}", "patch": "{}"}
            for op in ["c", "r", "u", "d", "C", "t", "", None]
        ),
        *(
            {"op": op, "patch": '{"_id": 5, "_id.x": 1}', "before": '{"_id": "k"}'}
            for op in ["c", "u"]
        ),
        *(
            {"collection": name, "after": '{"n": 1}'}
            for name in ["", None, "Notes", "../up", "_hidden", "007", "a=b c"]
        ),
    ]
    defaults = {
        "collection": "notes",
        "op": "c",
        "key": '"k"',
        "topic": "test.shop.malformed",
    }
    return [
        message(offset, **{**defaults, **case}) for offset, case in enumerate(cases)
    ]


def _generate_landing_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Copy existing rows under new IDs, randomly replacing some values with nulls or values from another row."""
    extra_rows = [dict.fromkeys(rows[0]) | {"doc_id": "all-null"}]
    for index in range(min(40, len(rows) // 3)):
        row, other_row = rng.choice(rows), rng.choice(rows)
        mutated_row = {
            name: rng.choices([value, None, other_row[name]], [8, 1, 1])[0]
            for name, value in row.items()
        }
        extra_rows.append({**mutated_row, "doc_id": f"{rng.choice('0Zé')}-{index}"})
    return extra_rows


def _build_dump_files() -> list[dict]:
    rng = random.Random(5)
    documents = ",\n".join(
        _format_json_object({"_id": "1", **_generate_schemaless_fields(rng, False)})
        for _ in range(20)
    )
    contents = [
        *(
            None,
            None,
            "",
            "",
            "[]",
            "{}",
            '{"orders": []} x',
            '{"orders": [{"order_id": 1}',
            '{"Orders": [{}], "é": 1}',
        ),
        '{"orders": {"order_id": 1}, "clients": null, "offices": [null, 1, "{}", [{}], {}, {"office_id": "n/a"}]}',
        *[f'\n{{"products": [{documents}]}}\n'] * 3,
    ]
    return [
        {"file_name": f"Awkward {index}.json", "content": content}
        for index, content in enumerate(contents)
    ]


def generate_catalogs(seed: int, catalog_ids: range) -> tuple[list[dict], list[dict]]:
    """Generate small catalogs with few column names to produce ties, competing matches, cycles and isolated tables."""
    rng = random.Random(seed)
    column_names = [
        "id",
        "name",
        "Name",
        "nam",
        "größe",
        "grösse",
        "k",
        "sk_x",
        "city",
        "cities",
        "zip code",
        "x1",
        "x2",
    ]
    columns, foreign_keys = [], []
    for catalog_id in catalog_ids:
        sources = rng.sample(
            ["a", "a b", "a>", "B", "b", "c", "d", "é", "e", "f", "g", "h"],
            rng.randint(1, 12),
        )
        schemas = {"landing": [("source", name) for name in sources]}
        for star in ("one", "two"):
            schemas[star] = [
                ("fact", "fact"),
                *(("dimension", f"dim_{9 - n}") for n in range(rng.randint(0, 6))),
            ]
        for schema_name, tables in schemas.items():
            for table_ord, (role, table) in enumerate(tables, 1):
                for column_ord, name in enumerate(
                    rng.sample(
                        column_names, rng.randint(1, 1 if role == "fact" else 4)
                    ),
                    1,
                ):
                    table_metadata = {
                        "catalog_id": catalog_id,
                        "schema_name": schema_name,
                        "table_role": role,
                        "table_name": table,
                    }
                    column_metadata = {
                        "column_name": name,
                        "column_ord": column_ord,
                        "data_type": rng.choice(["text", "date"]),
                    }
                    columns.append(
                        {**table_metadata, "table_ord": table_ord, **column_metadata}
                    )
        for fk_index in range(rng.randint(0, 16)):
            fk_tables = {
                "child_table": rng.choice(sources),
                "parent_table": rng.choice(sources),
            }
            for key_ord in range(rng.randint(1, 2), 0, -1):
                fk_columns = {
                    "child_column": rng.choice(column_names),
                    "parent_column": rng.choice(column_names),
                }
                foreign_keys.append(
                    {
                        "catalog_id": catalog_id,
                        "fk_name": f"fk_{fk_index}",
                        "key_ord": key_ord,
                        **fk_tables,
                        **fk_columns,
                    }
                )
    return columns, foreign_keys


def write_edge_case_dataset(source_dir: Path, target_dir: Path) -> Path:
    """The tables of ``source`` with awkward rows added to each."""
    landing_names = [f"shop_{name}" for name in SHOP.names]
    table_names = [
        *landing_names,
        "change_messages",
        "dump_files",
        "catalog_columns",
        "catalog_foreign_keys",
    ]
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet") for name in table_names
    }
    rng = random.Random(1)
    extra_rows = {
        f"shop_{name}": _generate_landing_rows(rng, tables[f"shop_{name}"].to_pylist())
        for name in SHOP.names
    }
    managers = {
        1: "2",
        2: "3",
        3: "1",
        4: "3",
        5: "4",
        6: "6",
        7: " 1",
        8: "+1",
        9: "01",
        10: "1\n",
        11: "1.0",
        12: "9" * 19,
    }
    extra_rows["shop_employees"] += [
        {
            "doc_id": f"loop-{employee_id}",
            "employee_id": employee_id,
            "reports_to": manager_id,
        }
        for employee_id, manager_id in managers.items()
    ]

    ids_by_collection = {
        name: [
            *tables[f"shop_{name}"]["doc_id"].to_pylist()[:6],
            *(f"new-{n}" for n in range(6)),
        ]
        for name in SHOP.names
    }
    schemaless_messages = [
        dict(m, topic=m["topic"] + ".free")
        for m in generate_change_log(3, 700, {"notes": [str(n) for n in range(40)]})
    ]
    extra_rows["change_messages"] = [
        *generate_change_log(2, 1200, ids_by_collection),
        *schemaless_messages,
        *build_malformed_messages(),
    ]
    extra_rows["dump_files"] = _build_dump_files()
    extra_rows["catalog_columns"], extra_rows["catalog_foreign_keys"] = (
        generate_catalogs(4, range(1001, 1041))
    )
    for name, table in tables.items():
        pq.write_table(
            pa.concat_tables(
                [table, pa.Table.from_pylist(extra_rows[name], table.schema)]
            ),
            target_dir / f"{name}.parquet",
        )
    return target_dir
