"""Small versions of the standard input tables, covering every edge case the jobs must handle.

All names, addresses and corrupted payloads are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import timedelta
from itertools import cycle, product

from tests.avro_codec import frame_message, integer, record_schema, string
from tests.helpers import utc

MAX, MIN = 2**63 - 1, -(2**63)

TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "NA",
    "Null",
    "007",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash",
    "ends\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\n",
    "\n",
    "\t",
    "#hash",
    "{braces} %s",
    "Straßen",
    "Ĵo 🌿",
    "\uffff",
    "nul\x00",
    "x" * 40_000,
]
DATES = [
    None,
    "",
    "1990-05-08",
    "1994-05-08",
    "1994-05-09",
    "1995-05-08",
    "2000-02-29",
    "2001-02-29",
    "1904-05-08",
    "1904-05-09",
    "2025-08-01",
    "2026-05-07",
    "2026-05-08",
    "0001-01-01",
    "0000-01-01",
    "1582-10-10",
    "9999-12-31",
    "1990-5-8",
    " 1990-05-08",
    "1990-05-08\n",
    "1990-05-08T00",
    "1990-13-01",
    "١٩٩٠-05-08",
]
NUMBERS = [
    None,
    "",
    " ",
    "7",
    "007",
    "+7",
    "-7",
    " 20 ",
    "\t20",
    "20\n",
    "19",
    "20",
    "21",
    "1.5",
    "3.0",
    ".5",
    "5.",
    ".",
    "1e3",
    "1E-2",
    "1e999",
    "12d",
    "0x2B",
    "2_500",
    "1,250",
    "NaN",
    "Infinity",
    "NA",
    "C",
    "２０",
    "10000000",
    "9999999",
    "3000000000",
    "9223372036854775808",
    "0" * 30 + "25",
]
TIMES = [
    None,
    utc("1970-01-01"),
    utc("1969-12-31 23:59:59.999999"),
    utc("2025-04-20 11:59:59.999999"),
    utc("2025-04-20 12:00:00"),
    utc("2025-04-26 23:59:59.999999"),
    utc("2025-04-27"),
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"ping",
    b" [note]",
    b"\t{",
    b"\xff\xfe{}",
    b'{"key": "\xed\xa0\x80"}',
    b"null",
    b"42",
    b'"text"',
    b"[]",
    b'[{"key": "k"}]',
    b'{"key": "k"',
    b'{"key": "k"} trailing',
    b'{"key": "k"}{"key": "l"}',
    b'{"key": "k"}}',
    b'{"key": "k"},{"key": "l"}',
    b"{'key': 'k'}",
    b'{"key": NaN}',
    b'{"key": "k",}',
    b'{"key": 01}',
    b'{"key": "\\x,"b":1}',
    b'{"other": "\\x", "key": "k"}',
    b'\xef\xbb\xbf{"key": "k"}',
    b'{"a": {"key": "k"}',
    b"}",
    b'{"key": "a\tb"}',
    b'{"key": "k"}]}',
    b'{}], "other": [{"key": "k"}',
]

NULLABLE_STRING = ["null", "string"]
USER_V2_FIELDS = [
    ("id", "string", ""),
    ("name", "string"),
    ("age", "int", 0),
    ("email", "string"),
]
USER_V4_FIELDS = [
    ("id", "string", ""),
    ("email", "string"),
    ("name", "string"),
    ("age", "long", 0),
    ("country", "string", "ZZ"),
    ("address", NULLABLE_STRING, None),
]


def _people() -> list[tuple]:
    first_names = ["J", "Jo", "jo", " Jo", "Ĵo", "", None, "J%"]
    field_values = zip(
        range(-3, 97), cycle(TEXTS[:-1]), cycle(first_names), cycle(TEXTS), cycle(DATES)
    )
    rows = [
        (
            idx,
            user_id if idx < 60 else f"u{idx}",
            first_name,
            text,
            ["Male", "Male", "male", None, "Female"][idx % 5],
            f"p{idx}@example.com",
            "00123",
            birth_date,
            text,
        )
        for idx, user_id, first_name, text, birth_date in field_values
    ]
    transitive_matches = [
        (
            1000 + idx * 37 % 101,
            f"chain{idx // 2}",
            "Jo",
            None,
            "Male",
            f" C{(idx + 1) // 2}@Example.com"[idx % 2 :],
            None,
            f"19{idx + 10}-01-01",
            "Smith" if idx % 3 else "SMITH",
        )
        for idx in range(80)
    ]
    near_matches = [
        (MAX, "same@example.com", *[None] * 3, "É@example.com", *[None] * 3),
        (MIN, None, *[None] * 3, "same@example.com", *[None] * 3),
        (2000, None, *[None] * 3, "é@example.com", *[None] * 3),
        (2001, *[None] * 8),
    ]
    return rows + rows[:20:3] + transitive_matches + near_matches


def _people_csv() -> list[tuple]:
    header = (
        "Index,User_Id,First_Name,Last_Name,Sex,Email,Phone,Date_of_birth,Job_Title"
    )
    valid_line = "5,0aF,Jo,Doe,Male,jo@example.com,00123,1960-01-02,Straßen warden"
    lines = [
        valid_line,
        valid_line,
        "",
        "   ",
        "\t",
        header,
        ",,,,,,,,",
        "1",
        '2,a,b,"Cut, sho',
        '3,a,"',
        '"',
        valid_line + ",extra,more",
        '4,id,"Jo ""J""","Doe, Jr.",Male, e ,"",1950-12-31,"day\\night\\"',
        "#6,id,,,Male,,,1950-12-31,",
        "+7,id,a,b,Male,e,p,1950-12-31,t",
        " 8,id,a,b,Male,e,p,1950-12-31,t",
        "9223372036854775808,id,a,b,Male,e,p,,t",
        "9,,a,b,Male,e,p,1950-12-31,t",
        "10,id,a,b,Male,e,p,1950-02-30,t",
        '11,id,5" disk,b,Male,e,p,,t',
        "12,id,a,b,Male,e,p,0001-01-01,t",
        '"13","id","","","Male","","","1994-05-09",""',
        "-1,🌿,a,b,Male,e,p,1994-05-08,t",
    ]
    files = {
        "plain.csv": [header, *lines],
        "007": [" INDEX , Email ,user_id", *lines[:9]],
        "dir/with %20=odd:name*.csv": ['"Job_Title",SEX', valid_line],
        "_spaces.csv": [header.replace("_", " "), valid_line],
        "twice.csv": ["Index,Email, EMAIL,Ünï,", valid_line],
        "open.csv": ['Index,"Sex', valid_line],
        "blank_header.csv": ["  ", valid_line, valid_line],
        "header_only.csv": [header],
        "": [header, valid_line],
        "long %/=é" * 30: [header, valid_line],
        "marked.csv": ["\ufeff" + header, valid_line],
        "any.csv": [f'b.`c`,"a ""b""",{"é" * 200},select', "1,,3"],
        "upload._COPYING_": [header, valid_line + "," * 30_000],
    }
    rows = [
        (file_name, line_number, line)
        for file_name, content in files.items()
        for line_number, line in enumerate(content, 1)
    ]
    return [
        *rows,
        ("no_header.csv", 900_000, header),
        ("no_header.csv", 900_001, valid_line),
        ("plain.csv", 700_000, valid_line),
    ]


def _series_values() -> list[tuple]:
    periods = [
        "2019.01",
        "2019.10",
        "2019.1",
        "2019.13",
        "2019",
        "2020.03",
        "0000.01",
        None,
        "NA",
        "2021.12",
    ]
    periods.append("2019.01\n")
    series_refs = ["A", "A ", "a", "B", None, "N/A", ""]
    field_values = zip(
        cycle(series_refs), cycle(periods), cycle([*NUMBERS, "0"]), cycle(TEXTS[:-1])
    )
    return [
        (
            idx * 7 - 50,
            series,
            period,
            value,
            text,
            ["Dollars", None, "NA", "", "dollars"][idx % 5],
            [" 3", "NA", "-6"][idx % 3],
            ["2024-02-29", "", None][idx % 3],
        )
        for idx, (series, period, value, text) in zip(range(1500), field_values)
    ][::-1]


def _survey_values() -> list[tuple]:
    years = [2019, 2020, 2022, None, MAX, MIN, 2021]
    keys = zip(
        cycle(["Sales", "sales", None, ""]), cycle(["S1", None, "S2"]), cycle(years)
    )
    rows = [
        (*key, value, text)
        for key, value, text in zip(keys, NUMBERS * 12 + NUMBERS[1:], cycle(TEXTS[:-1]))
    ]
    int64_overflow_rows = [
        ("Big", "BIG", 2020, str(value), None)
        for value in (MAX, MAX - 1, -MAX, 1 - MAX)
    ]
    return rows + rows[:40] + int64_overflow_rows + [(None,) * 5]


def _word_counts() -> list[tuple]:
    words = [*TEXTS[:-1], *(f"w{idx}" for idx in range(29))]
    rows = zip(
        range(900),
        cycle(["a", "A", None, ""]),
        cycle(words),
        cycle([1, 1, None, 0, -2, 20, 21, 22, 10**12]),
    )
    return [row[1:] for row in rows] + [
        ("only_nulls", "w", None),
        ("no_words", None, 3),
    ]


def _user_changes() -> list[tuple]:
    ops = [
        "edit",
        "add",
        "edit",
        "Edit",
        "edit",
        "delete",
        "add",
        "edit",
        "edit",
        "merge",
        "edit",
    ]
    user_ids = [
        1,
        1,
        None,
        2001,
        2002,
        2010,
        3,
        1,
        2030,
        77,
        -1,
        2,
        2050,
        999,
        1000,
        4,
        5,
    ]
    field_values = zip(
        range(-20, 400, 3),
        cycle(ops),
        cycle(user_ids),
        cycle(TEXTS[:-1]),
        cycle(TEXTS[:5]),
        cycle(TIMES),
    )
    rows = list(field_values)
    return (rows + rows[::4])[::-1]


def _api_responses() -> list[tuple]:
    users_json = json.dumps(
        [
            {"id": idx - 2, "name": text, "email": text}
            for idx, text in enumerate(TEXTS)
        ],
        indent=1,
    )
    bodies = [
        users_json,
        "[]",
        " [ ] ",
        None,
        "",
        "<html>",
        '{"id": 1}',
        '[{"id": 1}',
        '[{"id": 1}] x',
        '[{"id": 1}],[{"id": 2}]',
        '[{"id": 1}]]',
        '[{"id": 1},]',
        "[{'id': 1}]",
        "null",
        '"[]"',
        '[null, 5, "{\\"id\\": 9}", [{"id": 9}], {}, {"id": "3", "name": 4, "email": true}, {"id": 3.0}, {"ID": 3}]',
        '[{"id": 1, "id": 2, "name": "a", "name": null, "email": ["x"]},'
        ' {"id": 2, "x": {"k": 1, "k": 2}, "name": "b"}]',
        '[{"id": 9223372036854775807}, {"id": 9223372036854775808}, {"id": 1e2}, {"id": 500, "name": "\\u00e9"}]',
    ]
    rows = [(idx, TIMES[1 + idx % 3], 200, body) for idx, body in enumerate(bodies)]
    return [
        *rows,
        (100, TIMES[6], 503, users_json),
        (101, TIMES[6], None, users_json),
        (-1, TIMES[1], 200, '[{"id": 4}]'),
    ]


def _avro_payloads() -> list[bytes | None]:
    name = string("Jo 🌿")
    email = string("jo@example.com")
    valid_message = frame_message(
        12, string("u"), name, integer(64), email, b"\x02", string("x" * 20_000)
    )
    return [
        frame_message(3, string(""), name, email),
        frame_message(3, string("u"), name, email, b"trailing"),
        valid_message,
        valid_message[:-1],
        valid_message[:9],
        *(
            frame_message(7, string("u"), name, integer(age), email)
            for age in (0, -1, 63, 2**31 - 1, -(2**31), 2**31)
        ),
        *(
            frame_message(
                70_000, string("u"), email, name, integer(age), string("NZ"), b"\x00"
            )
            for age in (MAX, MIN, 8192)
        ),
        frame_message(
            70_000,
            string("u"),
            email,
            name,
            b"\xff" * 9 + b"\x02",
            string("NZ"),
            b"\x00",
        ),
        frame_message(
            70_000, string("u"), email, name, b"\x80" * 11, string("NZ"), b"\x00"
        ),
        *(
            frame_message(12, string("u"), name, integer(1), email, union_bytes)
            for union_bytes in (b"\x00", b"", b"\x01", b"\x04", b"\x02\x00")
        ),
        frame_message(3, integer(-1), name, email),
        frame_message(3, integer(MAX), name, email),
        frame_message(3, b"\x02\xff", name, email),
        frame_message(5, name),
        frame_message(5, b"\x82\x00a"),
        frame_message(999, name),
        frame_message(2**32 - 1, name),
        b"\x01" + frame_message(5, name)[1:],
        frame_message(20, b"\x00", name, b"\x00", email),
        frame_message(20, b"\x02", b"\x00", email),
        frame_message(21, name, email, string("old")),
        frame_message(23, b"\x00"),
        frame_message(24),
        frame_message(25, integer(42), name, integer(-1), integer(3)),
        frame_message(22, b"\x01", name, b"\x00" * 8, email),
        frame_message(22, b"\x01", name, b"\x00" * 7),
        None,
        b"",
        b"\x00\x00\x00",
        frame_message(3),
    ]


def _topic_messages() -> list[tuple]:
    def encode_payloads(*texts: str) -> list[bytes]:
        return [text.encode() for text in texts]

    people = [
        json.dumps(
            {
                "Index": idx % 30,
                "User Id": text,
                "Date of birth": birth_date,
                "Job Title": text,
                "address": text,
            }
        )
        for idx, text, birth_date in zip(range(50), cycle(TEXTS), cycle(DATES))
    ]
    host_metrics = [
        json.dumps(
            {"cpu_percent": cpu + step % 7 / 4, "memory_percent": memory + step % 5}
        )
        for cpu, memory in [(5, 10), (50, 50), (90, 20), (60, 90), (55, 40)]
        for step in range(12)
    ]
    payloads_by_topic = {
        "people_json": encode_payloads(
            *people,
            "{}",
            " {\n} \r\n",
            '{"Index": "3", "Phone": 123, "Sex": true, "Email": {"z": [1, 2.5], "a": null}}',
            '{"Index": 3.0, "index": 4, "email": "x", "Address": "y", "a.b": {"address": 1}}',
            '{"": 0, "_corrupt_record": 1}',
            '{"Index": 1, "Index": "x", "Sex": "a", "Sex": null, "address": 1, "address": {"z": 1, "a": [true]}}',
            '{"Index": {"k": 1, "k": 2}, "Date of birth": 19900508, "\\u0053ex": "escaped", "msg_offset": 1}',
            '{"Index": 9223372036854775807}',
            '{"Index": 9223372036854775808}',
            '{"Index": 5000, "it\'s `odd`": 1}',
        ),
        "key_values": encode_payloads(
            *(
                json.dumps({"key": key, "value": value})
                for key, value in zip(TEXTS[:6] * 9, cycle(TEXTS))
            ),
            "{}",
            '{"key": 5, "value": [1, "a"]}',
            '{"key": "5", "value": {"z": 1, "a": 2}}',
            '{"key": "n", "value": 2.5}',
            '{"key": "a", "key": "b", "value": 1, "value": false}',
            '{"Key": "k", "value": "v"}',
            '{"key": "bare"}',
        ),
        "host_feed": encode_payloads(
            *host_metrics,
            '{"cpu_percent": 0, "memory_percent": 1e2}',
            '{"cpu_percent": 100.01, "memory_percent": 1}',
            '{"cpu_percent": "5", "memory_percent": 5}',
            '{"cpu_percent": true, "memory_percent": 5}',
            "{}",
            " note\n",
            '{"cpu_percent": 5}',
            '{"cpu_percent": -1, "cpu_percent": 1, "memory_percent": 2}',
            "héllo",
        ),
        "users_avro": _avro_payloads(),
    }
    keys = ["a", None, "", "A", "b"]
    rows = [
        (topic, idx % 3, idx // 3 * 2 - idx // 9, key, payload, sent_at)
        for topic, payloads in payloads_by_topic.items()
        for idx, (payload, key, sent_at) in enumerate(
            zip(payloads + MALFORMED_PAYLOADS, cycle(keys), cycle(TIMES))
        )
    ]
    seconds = [
        -90,
        -60.000001,
        -30,
        0,
        0,
        30,
        60.000001,
        75,
        86_390,
        86_399.999999,
        86_430,
        172_770,
        172_800,
    ]
    burst_rows = [
        (
            "bursts",
            0,
            offset,
            "k",
            [None, b""][offset % 2],
            utc("2025-04-10") + timedelta(seconds=second),
        )
        for offset, second in enumerate(seconds[::2] + seconds[1::2] + seconds[:2])
    ]
    boundary_rows = [
        ("", -1, offset, "k", b"same", TIMES[3] - timedelta(microseconds=offset % 2))
        for offset in (MIN, 0, MAX)
    ]
    return rows + rows[::5] + burst_rows + burst_rows[:3] + boundary_rows


def _consumer_offsets() -> list[tuple]:
    topic_partitions = [
        *product(["people_json", "host_feed", "key_values"], range(4)),
        ("bursts", 0),
        ("", -1),
        ("absent", 0),
    ]
    groups = ["stream-group", "Stream-Group"]
    offsets = [5, None, 0, 10**6, 7, -3, MIN, 46, 47, 48, MAX]
    commits = zip(
        range(-5, 150, 2),
        cycle(groups),
        cycle(topic_partitions),
        cycle(offsets),
        cycle(TIMES),
    )
    rows = [
        (commit_id, group, *topic_partition, offset, committed_at)
        for commit_id, group, topic_partition, offset, committed_at in commits
    ]
    return [
        *rows,
        *rows[::7],
        (200, "", "users_avro", 1, 9, None),
        (201, "stream-group", "bursts", 0, 15, None),
    ][::-1]


def _schema_versions() -> list[tuple]:
    string_or_null = ["string", "null"]
    return [
        (
            3,
            "users-value",
            1,
            record_schema(USER_V2_FIELDS[0], USER_V2_FIELDS[1], USER_V2_FIELDS[3]),
        ),
        (7, "users-value", 2, record_schema(*USER_V2_FIELDS)),
        (
            12,
            "users-value",
            3,
            record_schema(*USER_V2_FIELDS, ("address", NULLABLE_STRING, None)),
        ),
        (70_000, "users-value", 4, record_schema(*USER_V4_FIELDS)),
        (5, "guests-value", 1, record_schema(("name", {"type": "string"}))),
        (
            20,
            "guests-value",
            2,
            record_schema(("name", string_or_null), ("email", string_or_null)),
        ),
        (
            21,
            "guests-value",
            10,
            record_schema(("name", "string"), ("email", "string"), ("age", "string")),
        ),
        (
            22,
            "wide-value",
            1,
            record_schema(
                ("on", "boolean"),
                ("name", "bytes"),
                ("score", "double"),
                USER_V2_FIELDS[3],
            ),
        ),
        (
            23,
            "wide-value",
            2,
            record_schema(("name", {"type": "array", "items": "string"})),
        ),
        (24, "bare-value", 1, record_schema()),
        (
            25,
            "bare-value",
            2,
            record_schema(
                ("id", "long"),
                ("ID", "string"),
                ("schema_id", "int"),
                ("_fault", "int"),
            ),
        ),
    ]


def _schema_candidates() -> list[tuple]:
    schemas = [
        None,
        "",
        "{",
        "[]",
        '"string"',
        '{"type": "record"}',
        '{"type": "enum", "fields": []}',
        record_schema() + " x",
        '{"type": "record", "fields": [{"type": "int"}]}',
        '{"type": "record", "fields": [{"name": "a"}]}',
        '{"type": "record", "fields": [5]}',
        record_schema(),
        record_schema(*USER_V2_FIELDS),
        record_schema(*USER_V4_FIELDS[::-1]),
        record_schema(("name", "text")),
        record_schema(("name", {"type": "array", "items": "int"})),
        record_schema(
            ("name", "bytes"),
            ("age", ["null", "float"]),
            ("new", NULLABLE_STRING, None),
        ),
        record_schema(
            ("name", "int"),
            ("address", "string", ""),
            ("Zed", "int"),
            ("émail", NULLABLE_STRING),
        ),
    ]
    subjects = ["users-value", "guests-value", "wide-value", "nobody-value"]
    return [(idx, *pair) for idx, pair in enumerate(product(subjects, schemas))]


def build_edge_case_inputs() -> dict[str, list[tuple]]:
    """Return the edge-case rows for each standard input, keyed by table name."""
    user_ids = [-1001, -1000, -1, *range(17), 999, 1000, 1999, 2000, MIN]
    return {
        "api_responses": _api_responses(),
        "app_users": list(zip(user_ids, TEXTS, [None, *TEXTS[:0:-1]], strict=True)),
        "consumer_offsets": _consumer_offsets(),
        "people": _people(),
        "people_csv": _people_csv(),
        "residents": [
            (None, None, None),
            *zip(cycle(TEXTS), NUMBERS * 5, cycle(TEXTS[3:])),
        ]
        * 2,
        "schema_candidates": _schema_candidates(),
        "schema_versions": _schema_versions(),
        "series_values": _series_values(),
        "survey_values": _survey_values(),
        "topic_messages": _topic_messages(),
        "user_changes": _user_changes(),
        "word_counts": _word_counts(),
    }
