"""Small test tables that cover edge cases.

All people, identifiers and clinical findings are synthetic, and the malformed payloads are
intentional.
"""

from __future__ import annotations

import gzip
import json

from tests.datasets import make_care_row, day, make_submission, version

MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "{}",
    " { } ",
    "null",
    "[]",
    '[{"eventType": "Check"}]',
    '"{\\"eventType\\": \\"Check\\"}"',
    "12.5",
    "true",
    '{"eventType": "Check", "cut": "of',
    "{'eventType': 'Check'}",
    '{"eventType": "Check"} and more',
    '{"eventType": "Check"}, "more": 1',
    '{"eventType": "Check"}}',
    '{"a":1},"end of document":0} junk',
    '{"a":1},0] junk',
    '{"eventType": "Check", "n": NaN}',
]

EDGE_CASE_KEYS = {
    "": "empty",
    " padded ": "",
    "ID": 1,
    "id": 2,
    "json.id": 3,
    "json": "named like the payload",
    "A": "upper",
    "a": "lower",
    "a~2": "looks suffixed",
    "a.b": "dotted",
    "a,b/c~d": 'x,"y"\\ \r\n\tz\r',
    'it\'s "quoted"?': True,
    "back`tick\\": [],
    "${spark.app.name}": "${env:HOME}",
    "número 🙂": "né 🙂",
    "never filled": None,
    "rescued": 0,
    "overflow_json": 0,
    "_parsed": {"z": 1, "b": [1, None, {"y": "é", "x": {}}]},
}

NUMBERS = (
    '"n": [36.50, 100.0, 14203117.4, 0.00000001, 1e3, -1.25E7, 2.5e-5, 12345678901234567890123],'
    ' "weight": 1.42031174E7, "zero": 0.0, "text": "1e3, 2.0]"'
)

_ANSWERS = {
    "a": 1.50,
    "g": [{"g/b": "x & y"}, {"g/b": None, "in": {"g/c": [1]}}],
    "n:d": None,
}
_SUBMISSION_XML = [
    '<?xml version="1.0" encoding="latin-1"?><r xmlns:n="urn:n"><a k="v">1.5</a><a> é</a><e/>'
    "<g>mixed<b>x &amp; <![CDATA[y]]></b></g><g><b>z</b><c>[1]</c></g><n:d>4</n:d></r>",
    "<r>only the root</r>",
    '<!DOCTYPE r [<!ENTITY e "text">]><r><a>&e;</a></r>',
    "<r><a>cut",
    "",
]


def make_nested(depth: int, leaf):
    return (
        leaf
        if depth == 0
        else {f"level{depth}": make_nested(depth - 1, leaf), "at": depth}
    )


def obs(name, values, **attributes) -> dict:
    return {"formSubmissionField": name, "values": values, **attributes}


def event(event_type, entity_id="c1", date="2024-03-01T10:00:00Z", **members) -> dict:
    return {
        "eventType": event_type,
        "baseEntityId": entity_id,
        "eventDate": date,
        **members,
    }


def make_visit(entity_id="c1", date="2024-03-01T10:00:00Z", **details) -> dict:
    return event(
        "Contact Visit",
        entity_id,
        date,
        team="North",
        locationId="site",
        details=details,
    )


def client_docs() -> list[dict]:
    home_address = {"addressType": "home", "city": "One", "zone": None}
    documents = [
        {
            "baseEntityId": "c1",
            "firstName": "Old",
            "identifiers": {"ANC_ID": " A-1 ", "x": ""},
        },
        {
            "baseEntityId": "c1",
            "firstName": "New",
            "attributes": {"age": 29, "Age": 1, "edd": []},
        },
        {
            "baseEntityId": "c2",
            "identifiers": {"anc_id": "a-1", "nid": 99943633288663954},
        },
        {
            "identifiers": {"NID": "99943633288663954", "x": "", "y": None},
            "attributes": "wrong",
        },
        {
            "baseEntityId": "",
            "identifiers": ["wrong"],
            "attributes": None,
            "attributes.age": 1,
        },
        {
            "baseEntityId": "",
            "addresses": {"addressType": "no array"},
            "attributes": {"age": True},
        },
        {
            "addresses": [
                home_address,
                None,
                7,
                {"city": {"b": 1, "a": 2}},
                {**home_address, "city": "Two"},
            ]
        },
        {
            "addresses": [{"addressType": "alone"}],
            "attributes": EDGE_CASE_KEYS,
            **EDGE_CASE_KEYS,
        },
        "{" + NUMBERS + "}",
        *MALFORMED_PAYLOADS,
    ]
    return [
        *(
            make_care_row(i, document, i)
            for i, document in enumerate(documents, start=1)
        ),
        make_care_row(100, {"baseEntityId": "c1", "firstName": "Gone"}, 999, day(1)),
        make_care_row(101, {"baseEntityId": "c1", "firstName": "Unversioned"}, None),
    ]


def event_docs() -> list[dict]:
    task = {
        "key": "hb",
        "value": json.dumps({"text": 'said "no"'}),
        "isComplete": False,
    }
    tasks = [
        json.dumps({**task, "createdAt": 1700000000123}),
        {"key": "hb", "isComplete": "true", "createdAt": 1.5},
        {"key": "urine", "isComplete": True, "createdAt": 10**18},
        json.dumps({"due": 3, "createdAt": "1700000000123"}),
        json.dumps(json.dumps(task)),
        '{"key": "cut',
        None,
    ]
    double_encoded = json.dumps([json.dumps({"a/b": None})])
    risk_flags = {"risk": True}
    exam_obs = [
        obs("weight", ["60"], comments="first"),
        obs("weight", [" 61.5 ", "62"]),
        obs("height", ["1,70"]),
        obs("bp_systolic", [120]),
        obs("bp_diastolic", ["  "]),
        obs("temperature", [True]),
        obs("Pallor", ["yes", "yes", None, 5], fieldDataType="choice"),
        obs("pallor", ["5", ["x"]], fieldDataType="multi"),
        obs("pallor", None, fieldDataType="multi"),
        obs("arm.circumference", "no array"),
        obs("a.b", [], c="dot in the field"),
        obs("a", [], **{"b.c": "dot in the attribute"}),
        obs("unanswered", [None], fieldDataType="choice"),
        obs(None, [0]),
        {"values": []},
        {"formSubmissionField": "name only"},
        None,
        "no object",
    ]
    documents = [
        event(
            "Physical Exam",
            obs=exam_obs,
            formSubmissionId="f1",
            _id="one",
            serverVersion=1,
        ),
        event(
            "Physical Exam",
            serverVersion=2,
            _id="two",
            formSubmissionId="f1",
            obs=exam_obs,
        ),
        event(
            "Physical Exam",
            date="2024-03-01T01:30:00.5+07:00",
            formSubmissionId="f1",
            obs={},
        ),
        event(
            "Physical Exam",
            None,
            "01-03-2024",
            obs=[obs("weight", ["7\n"]), obs("height", [])],
        ),
        event(
            "Physical Exam", "c2", "2024-02-30T10:00:00Z", obs=[obs("weight", ["-0.5"])]
        ),
        event(
            "Check",
            "c9",
            "2024-05-01T10:00-0330",
            obs=[obs(7, [1], **EDGE_CASE_KEYS)],
            **EDGE_CASE_KEYS,
        ),
        event("check", date="2024-03-01T10:00:00", obs=[], note="Physical Exam"),
        event(
            "Birth/Outcome (révisé) `x` 'y' ${z}",
            date="1970-01-01T00:00:00.000Z",
            obs="wrong",
        ),
        event(""),
        event(5, 5),
        event(None, details={"deep": json.dumps(make_nested(12, double_encoded))}),
        '{"eventType": "Ch\\u0065ck", "details": {' + NUMBERS + "}, " + NUMBERS + "}",
        make_visit(
            Contact=2,
            form_submission_ids=json.dumps(["f1", "f1", "lost", 5, None]),
            previous_contacts=json.dumps(
                {"weight": "60", "Weight": 1, "gest_age": {"weeks": 20}}
            ),
            attention_flag_facts=json.dumps(
                {"risk": "TRUE", "fever": True, "low": None, "no": 0}
            ),
            open_test_tasks=json.dumps(tasks),
            notes=["[1] see note", " {} ", "12 weeks"],
        ),
        make_visit(
            "c2",
            form_submission_ids=["f1"],
            previous_contacts={"contact_date": "2024-01-01"},
            attention_flag_facts=risk_flags,
            open_test_tasks=tasks,
        ),
        make_visit(
            "c3",
            "",
            open_test_tasks=[task],
            previous_contacts="",
            attention_flag_facts="null",
        ),
        make_visit(
            None,
            attention_flag_facts=risk_flags,
            previous_contacts="[]",
            open_test_tasks="{}",
        ),
        make_visit(
            "c4",
            previous_contacts='{"kg": 1} x',
            attention_flag_facts=7,
            open_test_tasks="[",
        ),
        event(
            "Contact Visit", "c5", details=json.dumps({"Contact": 1}), Contact="own key"
        ),
        *MALFORMED_PAYLOADS,
    ]
    return [
        *(
            make_care_row(i, document, i)
            for i, document in enumerate(documents, start=1)
        ),
        make_care_row(
            100, event("Physical Exam", formSubmissionId="f1", obs=exam_obs), 5, day(1)
        ),
        make_care_row(101, event("Check", formSubmissionId="f1"), None),
    ]


def event_feed() -> list[dict]:
    new_event = make_care_row(
        200, event("Postnatal", obs=[obs("weight", ["3"])], Aaa=1, Obs=None), 9
    )
    return [
        new_event,
        new_event,
        make_care_row(200, event("Postnatal", _rev="older"), 8),
        make_care_row(
            1,
            event("Physical Exam", _rev="edited", obs=[obs("new", [1])], EVENTTYPE=1),
            50,
        ),
        make_care_row(2, event("Physical Exam", _rev="stale"), 1),
        make_care_row(3, event("Physical Exam", _rev="deleted"), 3, day(2)),
        make_care_row(4, '{"eventType": "Zzz tie"}', 4),
        make_care_row(5, '{"eventType": "Aaa tie"}', 5),
        make_care_row(100, event("Physical Exam", _rev="revived too late"), 4),
        make_care_row(101, event("Check", formSubmissionId="f1"), None),
        make_care_row(201, {"untyped": True}, None),
        make_care_row(202, event("", obs=[]), 9),
        make_care_row(None, event("Check", without_id=1), 7),
        make_care_row(None, None, None),
        make_care_row(None, None, None),
        *(
            make_care_row(6 + i, payload, 99)
            for i, payload in enumerate(MALFORMED_PAYLOADS)
        ),
    ]


def form_submissions() -> list[dict]:
    visits_key_template = (
        "household/{}/antenatal_care_history/number_of_visits_in_last_pregnancy"
    )
    doses = [
        {"dose": 1, "lots": [{"lot": "a", "parts": [{"more": [{"deep": True}]}]}]},
        [{"x": 1}],
    ]
    members = [
        {"name": "A", "doses": doses, "tags": []},
        3,
        {"name": None, "own": {"in": [{"y": 1}]}},
    ]
    base_answers = {
        "__version__": "v1",
        visits_key_template.format("members"): "4",
        visits_key_template.format("visitor"): "2",
        "g/" + "k" * 57: 59,
        "g/" + "é" * 58: 60,
        "k" * 70: 70,
        "status": "done",
        "Status": " TRUE ",
        "head/age": " 41",
        "members": members,
        "seen": "2024-02-29",
        "never": "2023-02-29",
        "start": "2024-02-29T23:59:59.5+07:00",
        "end": "2024-02-29T24:00:00",
    }
    documents = [
        (1, {**base_answers, **EDGE_CASE_KEYS}),
        (1, {"__version__": "v0", "head/age": 41, "members": [], "added": None}),
        (1, {"__version__": 3, "head/age": "41.5"}),
        (1, {"__version__": "v1", "head/age": "41", "late": ""}),
        (1, "{" + NUMBERS + "}"),
        *((1, payload) for payload in MALFORMED_PAYLOADS),
        (2, {}),
        (3, None),
        (-4, {"only": "  "}),
        (None, base_answers),
    ]
    return [
        *(
            make_submission(i, *args, status="web")
            for i, args in enumerate(documents, start=1)
        ),
        make_submission(
            100, 1, {"head/age": "41", "only in deleted": 1}, deleted_at=day(1)
        ),
        *(
            make_submission(200 + i, None, _ANSWERS, xml=xml)
            for i, xml in enumerate(_SUBMISSION_XML)
        ),
        make_submission(210, None, "cut", xml=_SUBMISSION_XML[0]),
    ]


def resource_versions() -> list[dict]:
    def make_ref(target) -> dict:
        return {"reference": target}

    def make_observation(subject, **members) -> dict:
        return {"code": {"text": "weight"}, "subject": make_ref(subject), **members}

    def make_compressed_columns(content: bytes | None) -> dict:
        return {"res_encoding": "JSONC", "res_text": content}

    deleted = {"res_deleted_at": day(9), "res_encoding": "DEL"}
    backdated = {"res_updated": day(5)}
    answer = {"valueString": "b", "valueCoding": {"code": "a"}}
    item = {"linkId": "last", "answer": [answer]}
    for level in range(4):
        item = {
            "linkId": level,
            "item": [None, item],
            "answer": [7, {"item": [{"answer": [{}]}]}],
        }
    rows = [
        (
            1,
            1,
            "Patient",
            {"gender": "f", "managingOrganization": make_ref("Organization/o")},
            {},
        ),
        (1, 2, "Patient", '{"gender": "cut', {"res_updated": day(7)}),
        (
            1,
            9000,
            "Patient",
            {"gender": "m", "birthDate": 1990, "x": {"y": 2}},
            backdated,
        ),
        (
            2,
            1,
            "Patient",
            {"x": 1, "meta": {"a": 1}, "text": "t", "empty": {"in": {}}},
            {},
        ),
        (
            2,
            2,
            "Patient",
            {"x": {"y": None}, "a.b": {"c": 1}, "a": {"b.c": 2, "b": {"c": 3}}},
            {},
        ),
        (2, 3, "Patient", None, deleted),
        (
            3,
            1,
            "Patient",
            {"referenceString": "own", "inner": EDGE_CASE_KEYS, **EDGE_CASE_KEYS},
            {},
        ),
        (4, 1, "Patient", make_nested(45, "bottom"), {}),
        (5, 1, "Patient", "{" + NUMBERS + "}", {}),
        (
            10,
            1,
            "Observation",
            make_observation("Patient/p1", valueQuantity={"value": "5"}),
            {},
        ),
        (
            10,
            6,
            "Observation",
            make_observation("Patient/p1", valueQuantity={"value": 36.5}),
            {},
        ),
        (
            11,
            4,
            "Observation",
            make_observation("Patient/2", encounter=make_ref("Encounter/20")),
            {},
        ),
        (12, 0, "Observation", make_observation("Patient/"), {}),
        (
            13,
            1,
            "Observation",
            make_observation("Patient/p1/_history/2", device=make_ref("#inside")),
            {},
        ),
        (
            14,
            1,
            "Observation",
            make_observation(5, basedOn=[make_ref("https://a.example/1")]),
            {},
        ),
        (
            15,
            8,
            "Observation",
            make_observation("Patient/p1", why={"reference": ["Patient/p1"]}),
            deleted,
        ),
        (
            20,
            1,
            "Encounter",
            {"class": "clinic", "period": {"end": {"only": "object"}}},
            {},
        ),
        (
            20,
            2,
            "Encounter",
            {"class": {"code": "c"}, "subject": make_ref("Patient/p1")},
            {},
        ),
        (
            30,
            1,
            "Location",
            {"name": "Root", "partOf": make_ref("Location/nowhere")},
            {},
        ),
        (31, 1, "Location", {"partOf": make_ref("Location/30")}, {}),
        (32, 1, "Location", {"name": "Leaf", "partOf": make_ref("Location/31")}, {}),
        (
            33,
            1,
            "Location",
            {"name": "Own parent", "partOf": make_ref("Location/33")},
            {},
        ),
        (
            34,
            1,
            "Location",
            {"name": "Below a cycle", "partOf": make_ref("Location/33")},
            {},
        ),
        (35, 1, "Location", {"name": "Closed"}, deleted),
        (36, 1, "Location", {"name": "Orphan", "partOf": make_ref("Location/35")}, {}),
        (
            40,
            1,
            "Task",
            {"basedOn": [make_ref("Task/41"), make_ref("Observation/11")]},
            {},
        ),
        (
            41,
            1,
            "Task",
            {"a": [[make_ref(make_ref("Task/40"))]], "x/reference": "Patient/p1"},
            {},
        ),
        (50, 1, "QuestionnaireResponse", {"item": [item], "answer": [answer]}, {}),
        (51, 1, "QuestionnaireResponse", {"item": {"answer": [answer]}}, {}),
        (
            60,
            1,
            "Binary",
            None,
            make_compressed_columns(gzip.compress(json.dumps(EDGE_CASE_KEYS).encode())),
        ),
        (
            61,
            1,
            "Binary",
            None,
            make_compressed_columns(gzip.compress(b'{"a": 1}')[:-4]),
        ),
        (62, 1, "Binary", None, make_compressed_columns(gzip.compress(b"[1]"))),
        (63, 1, "Binary", None, make_compressed_columns(gzip.compress(b"{}"))),
        (64, 1, "Binary", None, make_compressed_columns(b"not gzip")),
        (65, 1, "Binary", None, make_compressed_columns(None)),
        (70, 1, "patient", {"status": {"b": 1, "a": 2}}, {}),
        *(
            (80, i, "Odd `type` 'é'", payload, {})
            for i, payload in enumerate(MALFORMED_PAYLOADS)
        ),
    ]
    return [version(len(rows) - i, *row[:4], **row[4]) for i, row in enumerate(rows)]


def forced_ids() -> list[dict]:
    forced_id_by_resource = {1: "p1", 3: None, 4: None, 999: "purged"}
    return [
        {"resource_pid": res_id, "forced_id": forced_id}
        for res_id, forced_id in forced_id_by_resource.items()
    ]


def tables() -> dict[str, list[dict]]:
    builders = (
        client_docs,
        event_docs,
        event_feed,
        form_submissions,
        resource_versions,
        forced_ids,
    )
    return {builder.__name__: builder() for builder in builders}
