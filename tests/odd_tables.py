"""Small tables of edge-case values. All data, including the malformed JSON and XML, is synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Container
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from facetframe.queries.tables import get_table_path

_TIME = pa.timestamp("us")
_STRINGS = pa.list_(pa.string())
_COLUMN_TYPES = {
    **dict.fromkeys(
        ["severity", "page_start", "page_rows", "quality", "toxic"], pa.int32()
    ),
    **dict.fromkeys(["sent_at", "logged_at", "arrived_at", "fetched_at"], _TIME),
    **dict.fromkeys(["facet_min_count", "facet_limit", "group_limit"], pa.int32()),
    **dict.fromkeys(
        ["tags", "fq", "shards", "field_list", "facet_fields", "facet_pivots"], _STRINGS
    ),
    **dict.fromkeys(["stats_fields", "stats_facets"], _STRINGS),
    "codes": pa.list_(pa.int32()),
    "origin": pa.struct(
        {"region": pa.string(), "site": pa.string(), "rack": pa.int32()}
    ),
}

WORDS = (
    "timeout TIMEOUT timeouts 𠀋timeout timeout𠀋 🔥timeout link Link uplink down downgrade link-down link_down power "
    "supply Overheat overheated overheat² battery fan retry signal lost error reboot rebooted RECOVERED en réseau "
    "RÉSEAU reseau сбой СБОЙ 障害 404 4040 selftest humidity a&b <x> \x01 \r"
).split(" ") + [
    "power supply",
    "link\ndown",
    "signal, lost",
    "re\N{COMBINING ACUTE ACCENT}seau",
]
IDS = [
    "",
    " ",
    "A",
    "a",
    "a ",
    "8",
    "f",
    "Ａ",
    "𠀋",
    "selftest-1",
    *(f"m{number:03d}" for number in range(390)),
]
DEVICES = [
    None,
    "",
    *["gateway-core"] * 3,
    "relay",
    "relay-1",
    "Relay-1",
    "relay-01-0𠀋",
    "re\n",
]
MESSAGE_TYPES = [
    None,
    "",
    "alarm",
    "alarm",
    "alarm",
    "Alarm",
    "alarm ",
    "heartbeat",
    "status",
    "config change",
    "link state",
]
TAGS = [
    None,
    "",
    "urgent",
    "Urgent",
    "network",
    "planned",
    "night shift",
    "lot_a",
    "lotxa",
    "reboot",
    "réseau",
    "r&d",
]
SEVERITIES = [None, -1, 0, 1, 2, 3, 4, 4, 5, 6, 7, 7, 10, 9]
TIMESTAMPS = [
    None,
    datetime(1500, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2024, 1, 1),
    datetime(2024, 2, 1),
    datetime(2024, 2, 1, 0, 0, 0, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 15),
    datetime(2024, 4, 1),
    datetime(2024, 5, 1),
    datetime(2024, 6, 1),
    datetime(2024, 6, 30, 23, 59, 59, 999_999),
    datetime(2024, 7, 1),
    datetime(9999, 12, 31),
]
JSON_VALUES = [
    "3",
    "-0",
    "3.0",
    "3e0",
    '"3"',
    '"-07"',
    '"3\\n"',
    '""',
    "true",
    '"true"',
    "null",
    "[3]",
    '{"a": 1}',
]
JSON_VALUES += [
    "2147483648",
    "9223372036854775807",
    "99999999999999999999",
    "-4.25",
    '["a", 1, null, "", ["b"]]',
]
JSON_TIMESTAMPS = ["2024-07-01T08:30:00Z", "2024-03-10T02:30:00Z"]
JSON_TIMESTAMPS += [
    "2024-02-30T00:00:00Z",
    "2024-07-01T24:00:00Z",
    "2024-7-1",
    *JSON_TIMESTAMPS * 4,
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[]",
    '[{"id": "a"}]',
    '{"id": "a"',
    '{"id": "a"} x',
    "{'id': 'a'}",
    '{"id": "a"},{}',
]
QUERIES = [
    None,
    "",
    "*",
    "*:*",
    "-*",
    "--link",
    "(link)",
    "(* OR link)",
    "timeout",
    '"Power  Supply"',
    "link-down",
    '"--"',
    "body:over*",
    "title:*ea?",
    "body:*",
    "title:[Link TO power]",
    "[4 TO 5]",
    "device:relay-*-0?",
    'device:"relay*"',
    'device:""',
    "device:*",
    "-tags:*",
    "tags:lot_*",
    'tags:("night shift" OR re*)',
    "codes:[400 TO 699]",
    "codes:100",
    "severity:(007 OR 4)",
    "severity:[* TO 999999999999999999]",
    "(severity:7 OR -shard:shard1)",
    "id:[A TO a]",
    "(fan AND -(message_type:alarm OR -duration_ms:[100 TO *]))",
    "body:(a OR b OR fan OR lost OR en OR link-down)",
    # The remaining queries are invalid.
    "(a AND b OR c)",
    "a b",
    " a",
    "()",
    "(a AND )",
    "severity:-1",
    "severity:1*",
    "thread_id:1",
    "Body:a",
    'a"b',
    "a:",
]


def write_edge_case_tables(output_dir: Path, empty: Container[str] = ()) -> str:
    """Write each table to ``output_dir`` as three Parquet files. Tables listed in ``empty`` have no rows."""
    pick = random.Random(7)
    for name, build_rows in _TABLE_BUILDERS.items():
        rows = build_rows(pick)
        pick.shuffle(rows)
        types = _COLUMN_TYPES | (
            {"severity": pa.int16()} if name == "archived_messages" else {}
        )
        table = pa.table(
            {
                column: pa.array([row[column] for row in rows], types.get(column))
                for column in rows[0]
            }
        )
        table_dir = Path(get_table_path(str(output_dir), name))
        table_dir.mkdir()
        for part in range(3):
            partition = table.take(list(range(part, len(rows), 3)))
            pq.write_table(
                partition.slice(0, 0) if name in empty else partition,
                table_dir / f"part-{part}.parquet",
            )
    return str(output_dir)


def _random_text(pick: random.Random, max_words: int) -> str | None:
    return pick.choice(
        [
            None,
            "",
            "--",
            *[" ".join(pick.choices(WORDS, k=pick.randint(1, max_words)))] * 12,
        ]
    )


def _random_list(pick: random.Random, values: list) -> list | None:
    return pick.choice([None, *[pick.choices(values, k=pick.randint(0, 4))] * 6])


def _random_document(pick: random.Random) -> dict:
    return {
        "device": pick.choice(DEVICES),
        "message_type": pick.choice(MESSAGE_TYPES),
        "severity": pick.choice(SEVERITIES),
        "sent_at": pick.choice(TIMESTAMPS),
        "title": _random_text(pick, 5),
        "body": _random_text(pick, 30),
    }


def _simulate_delivery(pick: random.Random, rows: list[dict]) -> list[dict]:
    """Assign non-contiguous sequence numbers and out-of-order arrival times, then duplicate some rows."""
    for index, row in enumerate(rows):
        row |= {
            "seq": index**5 - 1000,
            "arrived_at": datetime(2024, 7, 1) + timedelta(hours=pick.randint(0, 99)),
        }
    return rows + pick.choices(rows, k=len(rows) // 8)


def _build_messages(pick: random.Random) -> list[dict]:
    rows = []
    for doc_id in IDS:
        origin = {
            "region": pick.choice([None, "", "north", "north", "north", "North"]),
            "site": pick.choice([None, "", *"abcdefghijklmn"]),
            "rack": pick.choice([None, -3, 0, 1, 2]),
        }
        extra = ", ".join(
            f'"{name}": {pick.choice(JSON_VALUES)}'
            for name in ("retries", "firmware", "muted", "gain")
        )
        rows.append(
            {
                "id": doc_id,
                "doc_version": pick.choice([None, -1, 1, 2, 3]),
                **_random_document(pick),
            }
            | {
                "shard": pick.choice(
                    [
                        "shard1",
                        "shard1",
                        "shard2",
                        "shard3",
                        "shard10",
                        "",
                        "a/b=c %",
                        "007",
                    ]
                ),
                "thread_id": pick.choice([None, 1, 1, 1, *range(5, 14)]),
                "tags": _random_list(pick, TAGS),
                "codes": _random_list(pick, [None, 9, 10, 100, 400, 699, 900]),
                "duration_ms": pick.choice(
                    [None, -1, 0, 100, 300, 500, 30_000, 2**50 + pick.randint(0, 9)]
                ),
                "signal_db": pick.choice(
                    [None, math.nan, math.inf, -math.inf, -70.0, -100.0, -30.0, -82.5]
                ),
                "acked": pick.choice([None, True, False]),
                "origin": pick.choice([None, *[origin] * 9]),
                "caused_by": pick.choice(
                    [None, doc_id, "unknown", "a", pick.choice(IDS[:300])]
                ),
                "extra": pick.choice(
                    [
                        *INVALID_JSON_OBJECTS,
                        '{"Port": "x"}',
                        *[f'{{{extra}, "port": {len(rows)}}}'] * 30,
                    ]
                ),
            }
        )
    # Build a long caused_by chain that starts at a severe alarm and ends in a cycle.
    for row, cause_id in zip(rows[-70:], [*IDS[-69:], IDS[-10]]):
        row |= {"caused_by": cause_id, "message_type": "status"}
    rows[-70] |= {"message_type": "alarm", "severity": 7}
    rows[20]["origin"] = {"region": "tiny", "site": "a", "rack": 1}
    return [*rows, dict.fromkeys(rows[0]) | {"id": "bare", "shard": "shard1"}]


def _build_archived_messages(pick: random.Random) -> list[dict]:
    doc_versions = sorted(
        {
            (pick.choice([*IDS[:60], "gone", "gone"]), pick.randint(-1, 4))
            for _ in range(150)
        }
    )
    rows = [
        {"id": doc_id, "doc_version": version, **_random_document(pick)}
        | {
            "tag_list": pick.choice([None, "", " , ", "a,a", " b ,,\tc,B "]),
            "retention": pick.choice([None, "short", "Short", "long"]),
        }
        for doc_id, version in doc_versions
    ]
    return rows + rows[:20]


def _build_change_log(pick: random.Random) -> list[dict]:
    ops = pick.choices(
        ["add", "delete", "commit", "rollback", "Add", "optimize"],
        [30, 8, 3, 2, 1, 1],
        k=300,
    )
    rows = [
        {
            "op": op,
            "id": pick.choice(
                [None, "hot", "hot", "hot", "new", *pick.choices(IDS[:90], k=6)]
            ),
        }
        | {"logged_at": datetime(2024, 7, 1), "thread_id": 1, **_random_document(pick)}
        | {"tags": _random_list(pick, TAGS), "assignee": pick.choice([None, "crew"])}
        for op in [
            "commit",
            *ops[:100],
            *["add"] * 220,
            *ops[100:],
            "add",
            "delete",
            "add",
        ]
    ]
    return _simulate_delivery(pick, rows)


def _build_incoming_docs(pick: random.Random) -> list[dict]:
    payloads = list(INVALID_JSON_OBJECTS)
    for _ in range(300):
        fields = {name: pick.choice(JSON_VALUES) for name in ("title", "tags", "ID")}
        fields["id"] = pick.choice(
            [*JSON_VALUES, *(f'"{doc_id}"' for doc_id in IDS[:70])]
        )
        fields["message_type"] = pick.choice([*JSON_VALUES, *['"alarm"'] * 30])
        fields["severity"] = pick.choice(
            [*JSON_VALUES, '"2147483648"', '"+3"', '"٣"', *["-2147483648"] * 9]
        )
        fields["sent_at"] = pick.choice(
            ["null", "1720000000", *(f'"{timestamp}"' for timestamp in JSON_TIMESTAMPS)]
        )
        payloads.append(
            "{"
            + ", ".join(f'"{k}": {v}' for k, v in fields.items() if pick.random() < 0.9)
            + "}"
        )
    return _simulate_delivery(pick, [{"payload": payload} for payload in payloads])


def _build_update_requests(pick: random.Random) -> list[dict]:
    doc_ids = [*IDS[1:25], "new", "a&amp;b"]

    def build_doc_xml() -> str:
        fields = [
            ("id", pick.choice([*doc_ids * 3, ""])),
            ("id", "second"),
            ("device", pick.choice(["gateway-core", "relay", "relay-1", " relay"])),
            (
                "severity",
                pick.choice(
                    ["0", "3", "7", "-2", "2147483647", "2147483648", "2.5", "", " 3"]
                ),
            ),
            ("title", pick.choice(["", " a\n", "&lt;&#x1F525;", "<![CDATA[<b>]]>"])),
            *(("tags", tag) for tag in pick.choices("xy", k=pick.randint(0, 2))),
        ]
        return (
            "<doc>"
            + "".join(
                f'<field name="{n}">{v}</field>'
                for n, v in fields
                if pick.random() < 0.95
            )
            + "</doc>"
        )

    def build_query_xml() -> str:
        ranges = [
            "0 TO 3",
            "3 TO 3",
            "7 TO 1",
            "005 TO 99999999999999999999",
            "2147483648 TO 2147483649",
        ]
        range_query = f"(device:{pick.choice(['gateway-core', 'relay'])} AND severity:[{pick.choice(ranges)}])"
        return f"<query>{pick.choice([*[range_query] * 8, 'device:relay-1', 'device:relay ', ' ', '', 'title:a'])}</query>"

    payloads = [None, "", "<update>", "<Update/>", "<ping/>", "<update/>", "<update/>x"]
    payloads.append("<update><add><doc/></add></update>")
    for _ in range(70):
        attributes = [
            "",
            ' overwrite="true"',
            ' overwrite="false"',
            ' overwrite="False"',
        ]
        flags = pick.choices(attributes, k=pick.randint(0, 2))
        commands = [
            f"<add{flag}>{''.join(build_doc_xml() for _ in range(pick.randint(0, 3)))}</add>"
            for flag in flags
        ]
        deletes = [
            f"<id>{doc_id}</id>"
            for doc_id in pick.choices(doc_ids, k=pick.randint(0, 1))
        ]
        commands.append(
            f"<delete>{''.join(deletes)}{build_query_xml() if pick.random() < 0.25 else ''}</delete>"
        )
        pick.shuffle(commands)
        payloads.append(
            '<?xml version="1.0" encoding="UTF-8"?>\n<update>\n '
            + "\n ".join(commands)
            + "</update>"
        )
    params = [
        None,
        "commit=true",
        "commit=True",
        *(f"commitWithin={ms}" for ms in (0, 10**10 - 1, 10**10)),
    ]
    return _simulate_delivery(
        pick,
        [{"params": pick.choice(params), "payload": payload} for payload in payloads],
    )


def _build_response_pages(pick: random.Random) -> list[dict]:
    payloads = [
        None,
        "<html/>",
        "<response>",
        "<response/>",
        "<response><result><doc/></result></response>",
    ]
    return [
        {"response_id": n, "fetched_at": datetime(2024, 7, 1), "payload": text}
        for n, text in enumerate(payloads)
    ]


def _build_value_lists(pick: random.Random) -> list[dict]:
    lists = {
        "retired_ids": [None, "unknown", "hot", "A ", *pick.choices(IDS, k=60)],
        "reviewed_ids": [None, "", *pick.choices(IDS, k=90)],
        "watched_devices": [
            None,
            "",
            "RELAY",
            "relay ",
            "relay-1",
            *["gateway-core"] * 20,
        ],
    }
    return [
        {"list_name": name, "list_value": value}
        for name, values in lists.items()
        for value in values
    ]


def _build_saved_searches(pick: random.Random) -> list[dict]:
    sort_specs = [None, "", "id desc", "device desc,severity asc"]
    sort_specs += ["severity desc,severity asc,sent_at desc", "duration_ms asc"]
    return [
        {
            "search_id": 2**40 - index,
            "q": query,
            "fq": pick.choice(
                [None, None, [], [None, ""], ["-severity:0"], ["tags:*", "-fan"]] * 3
                + [["("]]
            ),
            "shards": pick.choice(
                [None, None, None, [], ["shard1", None, ""], ["shard*"], [None]]
            ),
            "sort_spec": pick.choice(
                sort_specs * 5
                + ["tags asc", "id asc, device asc", "title asc", "id ASC"]
            ),
            "page_start": pick.choice([None] * 9 + [0, 3, 3, 3, -1, 2**31 - 1]),
            "page_rows": pick.choice([None] * 4 + [5] * 6 + [0, 1500, -1, 2**31 - 1]),
            "cursor_mark": pick.choice([None] * 12 + ["*", "*", "abc"]),
        }
        for index, query in enumerate(QUERIES)
    ]


def _build_summary_searches(pick: random.Random) -> list[dict]:
    scalar_fields = ["shard", "device", "thread_id", "severity", "acked", "origin.site"]
    invalid_overrides = [
        {"group_field": "tags"},
        {"group_limit": -1},
        {"facet_pivots": ["tags,"]},
        {"stats_facets": ["codes"]},
    ]
    invalid_overrides += [
        {"field_list": ["origin.site"]},
        {"facet_fields": [None]},
        {"group_sort": "id"},
        {"q": "("},
    ]
    searches = [
        {
            "search_id": index - 5,
            "q": pick.choice(
                [None, "-*", "timeout", "tags:*", "-fan", "severity:[3 TO *]"]
            ),
            "fq": pick.choice([None, ["-severity:0"]]),
            "shards": pick.choice([None, None, [], ["shard1", None, ""], [None]]),
            "sort_spec": pick.choice([None, "", "severity desc,sent_at asc"]),
            "field_list": pick.choice([None, [], ["title", "origin", "title"]]),
            "facet_fields": _random_list(
                pick, [*scalar_fields, "tags", "codes", "title"]
            ),
            "facet_prefix": pick.choice([None, None, "", "re"]),
            "facet_min_count": pick.choice([None, -1, 1, 4]),
            "facet_limit": pick.choice([None, -1, 0, 2, 3, 150, 2**31 - 1]),
            "facet_pivots": _random_list(
                pick, ["acked", "tags,tags", "origin.region,codes,message_type"]
            ),
            "stats_fields": _random_list(
                pick, ["severity", "duration_ms", "signal_db", "codes"]
            ),
            "stats_facets": _random_list(pick, scalar_fields),
            "group_field": pick.choice([None, None, "", *scalar_fields]),
            "group_sort": pick.choice([None, "", "device desc,duration_ms asc"]),
            "group_limit": pick.choice([None, 0, 3, 2**31 - 1]),
            "group_truncate": pick.choice([None, False, True]),
        }
        for index in range(48)
    ]
    return [
        search | override
        for search, override in zip(searches, [*invalid_overrides, *[{}] * 40])
    ]


def _build_summary_pages(pick: random.Random) -> list[dict]:
    summary_xml = """<response>
      <int name="facet_counts">1</int>
      <lst name="facet_counts">
        <lst name="facet_fields">
          <lst name="a"><int name="replaced">1</int></lst><lst name="b"><long>5000000000</long></lst>
          <lst name="a"><int name="x">1</int><int name=" &amp;">many</int>
                        <int name="x">2</int><str name="y">3</str></lst>
        </lst>
        <lst name="facet_pivot"><arr name="a,b">
          <lst><arr name="pivot"><lst><null name="value"/><int name="count">1</int></lst></arr>
               <str name="value"/><int name="count">2</int><int name="count">9</int></lst>
          <lst><bool name="value">true</bool></lst>
        </arr></lst>
      </lst>
      <lst name="facet_counts"><lst name="facet_fields"><lst name="second"><int name="x">1</int></lst></lst></lst>
      <lst name="stats"><lst name="stats_fields"><lst name="n">
        <lst name="facets"><lst name="a"><lst><long name="missing">4</long></lst></lst></lst>
        <double name="min">1.0E0</double><null name="max"/><long name="count"> 3</long><double name="sum">1e3</double>
        <double name="sumOfSquares">1e999</double><double name="mean">NaN</double><double name="stddev">.5</double>
      </lst></lst></lst>
      <lst name="grouped">
        <lst name="a"><int name="matches">7</int><int name="ngroups">2</int><arr name="groups">
          <lst><null name="groupValue"/>
               <result name="doclist" numFound="6"><doc><str name="id">k</str></doc>
               <doc><int name="id">1</int></doc></result></lst>
          <lst><str name="groupValue">v</str></lst>
        </arr></lst>
        <lst name="flat"><result name="doclist" numFound="9"/></lst>
      </lst>
    </response>"""
    payloads = [
        None,
        "<html/>",
        summary_xml[:-1],
        "<response/>",
        summary_xml,
        summary_xml,
    ]
    return [
        {"response_id": n, "fetched_at": datetime(2024, 7, 1), "payload": text}
        for n, text in enumerate(payloads)
    ]


def _build_typed_queries(pick: random.Random) -> list[dict]:
    texts = [None, "", "?!", "link", "LINK link", "down link", "Link, down"]
    texts += ["lnik", "x", "timeot 𠀋timeou", "nowhere fan"]
    return [{"query_id": index, "query_text": text} for index, text in enumerate(texts)]


def _build_judgments(pick: random.Random) -> list[dict]:
    return [
        {
            "judgment_id": index,
            "query_id": pick.randint(0, 12),
            "id": pick.choice(["unknown", "bare", *IDS[:20]]),
        }
        | {
            "relevant": pick.choice([None, True, False]),
            "held_out": pick.random() < 0.4,
        }
        for index in range(300)
    ]


def _build_collection_aliases(pick: random.Random) -> list[dict]:
    members = [
        None,
        "",
        "messages",
        "messages,",
        " messages",
        "alias2",
        "archived_messages,messages,archived_messages",
    ]
    return [
        {"alias_name": f"alias{index}", "members": names}
        for index, names in enumerate(members)
    ]


def _build_documents(pick: random.Random) -> list[dict]:
    return [
        {
            "doc_id": index,
            "text": _random_text(pick, 60),
            "lang": pick.choice([None, "", "en", "EN", "fr"]),
            "source": "s",
        }
        | {"n_chars": pick.choice([None, 199, 200, 5000, 5001])}
        for index in range(300)
    ]


def _build_labels(pick: random.Random) -> list[dict]:
    return [
        {"doc_id": index, "quality": 1, "toxic": pick.choice([None, 0, 1, 2])}
        for index in range(150, 400)
    ]


_TABLE_BUILDERS = {
    "messages": _build_messages,
    "archived_messages": _build_archived_messages,
    "change_log": _build_change_log,
    "incoming_docs": _build_incoming_docs,
    "update_requests": _build_update_requests,
    "response_pages": _build_response_pages,
    "value_lists": _build_value_lists,
    "saved_searches": _build_saved_searches,
    "typed_queries": _build_typed_queries,
    "judgments": _build_judgments,
    "collection_aliases": _build_collection_aliases,
    "documents": _build_documents,
    "labels": _build_labels,
    "summary_searches": _build_summary_searches,
    "summary_pages": _build_summary_pages,
}
