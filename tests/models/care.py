"""Pure-Python reference implementations of the client and event jobs."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from tests.models.documents import (
    get_distinct_keys,
    as_array,
    as_object,
    at,
    body,
    compact,
    decoded,
    filled,
    group_by_key,
    group_by_non_null_key,
    pivot_keyed_array,
    kind,
    load,
    nulls_first_key,
    get_object_elements,
    pointer,
    reading,
    walk_scalars,
    text,
    parse_utc_timestamp,
    build_wide_view,
)

ENVELOPE = ("id", "date_deleted", "server_version")
CLIENT_OBJECTS = ("identifiers", "attributes")
FIELD_NAME_KEY = "formSubmissionField"


def envelope(row):
    return tuple(row[name] for name in ENVELOPE)


def event_type(row):
    return text(body(row), "eventType")


def entity(row):
    return text(body(row), "baseEntityId")


def event_time(row):
    return parse_utc_timestamp(text(body(row), "eventDate"))


def month(row):
    return event_time(row).date().replace(day=1)


def active_rows(rows):
    return [row for row in rows if row["date_deleted"] is None]


def contact_visits(rows):
    return [row for row in rows if event_type(row) == "Contact Visit"]


def observations(row):
    return get_object_elements(body(row).get("obs"))


def observation_columns(row):
    return pivot_keyed_array(body(row).get("obs"), FIELD_NAME_KEY, "obs")


def detail(row, name):
    return decoded(at(body(row), "details", name))


def tasks(row):
    return [decoded(task) for task in as_array(detail(row, "open_test_tasks"))]


def top_level_extractor(*hidden):
    return lambda row: {
        key: value for key, value in body(row).items() if key not in hidden
    }


def prefixed(prefix, value):
    return {f"{prefix}.{key}": member for key, member in as_object(value).items()}


def flat_view(rows):
    return build_wide_view(rows, [body], ENVELOPE)


def detailed_view(rows):
    extractors = [
        top_level_extractor(*CLIENT_OBJECTS),
        lambda row: prefixed("identifiers", body(row).get("identifiers")),
        lambda row: prefixed("attributes", body(row).get("attributes")),
    ]
    return build_wide_view(rows, extractors, ENVELOPE)


def observation_cells(row):
    return {
        (f"obs.{field}.{attribute}", field): value
        for observation in get_object_elements(body(row).get("obs"))
        for field in [text(observation, FIELD_NAME_KEY) or ""]
        for attribute, value in observation.items()
        if attribute != FIELD_NAME_KEY
    }


def type_view(rows):
    extract_top_level = (
        top_level_extractor("obs") if any(map(observation_columns, rows)) else body
    )
    return build_wide_view(rows, [extract_top_level, observation_cells], ENVELOPE)


def visit_view(rows):
    declared_keys = "Contact", "form_submission_ids"
    extractors = [
        top_level_extractor("details"),
        lambda row: {key: at(body(row), "details", key) for key in declared_keys},
        lambda row: prefixed("prev_cntcts", detail(row, "previous_contacts")),
        lambda row: prefixed("attention_f_facts", detail(row, "attention_flag_facts")),
        lambda row: pivot_keyed_array(tasks(row), "key", "open_t_tasks"),
    ]
    names, cells = build_wide_view([*rows, {"json": None}], extractors, ENVELOPE)
    return names, cells[:-1]


def view_cells(rows, build_view, row_key):
    names, cells = build_view(rows)
    return [
        (*row_key(row), *cell)
        for row, values in zip(rows, cells)
        for cell in filled(names, values)
    ]


def client_flat_view(tables):
    return view_cells(tables.client_docs, flat_view, envelope)


def event_flat_view(tables):
    return view_cells(tables.event_docs, flat_view, envelope)


def client_detailed_view(tables):
    return view_cells(tables.client_docs, detailed_view, envelope)


def event_type_views(tables):
    for rows in group_by_non_null_key(tables.event_docs, event_type).values():
        yield from view_cells(rows, type_view, lambda row: (event_type(row), row["id"]))


event_views_over_layout = event_type_views


def contact_visit_detailed_view(tables):
    return view_cells(
        contact_visits(tables.event_docs), visit_view, lambda row: (row["id"],)
    )


def one_event_type_view(tables):
    fields = ("weight", "bp_systolic", "bp_diastolic", "pallor", "arm.circumference")
    for row in group_by_key(tables.event_docs, event_type)["Physical Exam"]:
        cells = [
            text(observation_columns(row), f"obs.{field}.values") for field in fields
        ]
        yield *envelope(row), entity(row), text(body(row), "eventDate"), *cells


def all_views(tables):
    views = {
        "client_view": (tables.client_docs, flat_view),
        "client_detailed_view": (tables.client_docs, detailed_view),
        "event_view": (tables.event_docs, flat_view),
        "event_Contact Visit detailed_view": (
            contact_visits(tables.event_docs),
            visit_view,
        ),
    }
    for type_name, rows in group_by_non_null_key(tables.event_docs, event_type).items():
        views[f"event_{type_name}_view"] = (rows, type_view)
    return views


def refresh_all_care_views(tables):
    for view_name, (rows, build_view) in all_views(tables).items():
        yield view_name, len(rows), len(ENVELOPE) + len(build_view(rows)[0])


def view_column_manifest(tables):
    for type_name, rows in group_by_non_null_key(tables.event_docs, event_type).items():
        names = [*ENVELOPE, *type_view(rows)[0]]
        long_name_count = sum(len(name.encode()) > 63 for name in names)
        yield f"event_{type_name}_view", ", ".join(names), len(names), long_name_count


def event_keys(row):
    return {*top_level_extractor("obs")(row), *observation_columns(row)}


def view_keys(rows):
    observation_keys = set(get_distinct_keys(map(observation_cells, rows)))
    extract_top_level = top_level_extractor("obs") if observation_keys else body
    return observation_keys | {
        (key,) for key in get_distinct_keys(map(extract_top_level, rows))
    }


def republish_changed_views(tables):
    existing_by_type = group_by_key(tables.event_docs, event_type)
    for type_name, rows in group_by_non_null_key(
        tables.event_docs + tables.event_feed, event_type
    ).items():
        old_keys, new_keys = view_keys(existing_by_type[type_name]), view_keys(rows)
        added = [key for key, *_ in sorted(new_keys - old_keys)]
        action = (
            "replaced" if old_keys and added else "unchanged" if old_keys else "created"
        )
        yield type_name, action, len(old_keys), len(new_keys), (
            ", ".join(added) if added else None
        )


def frozen_view_live_rows(tables):
    initial_rows = tables.event_docs
    all_rows = tables.event_docs + tables.event_feed
    stages = [
        ("published", initial_rows, initial_rows),
        ("appended", initial_rows, all_rows),
        ("refreshed", all_rows, all_rows),
    ]
    for stage, schema_rows, rows in stages:
        documents = list(map(body, rows))
        for key in get_distinct_keys(map(body, schema_rows)):
            yield stage, key, len(rows), sum(
                doc.get(key) is not None for doc in documents
            )


def event_type_layout(tables):
    for type_name, rows in group_by_key(tables.event_docs, event_type).items():
        ids = [row["id"] for row in rows]
        size_bytes = sum(len((row["json"] or "").encode()) for row in rows)
        yield type_name, len(rows), len(rows) - len(active_rows(rows)), min(ids), max(
            ids
        ), size_bytes


def entity_lookup_layout(tables):
    indexes = [
        group_by_key(tables.client_docs, entity),
        group_by_key(tables.event_docs, entity),
    ]
    for entity_id in {*indexes[0], *indexes[1]} - {None}:
        ids_by_table = [[row["id"] for row in index[entity_id]] for index in indexes]
        yield entity_id, *map(len, ids_by_table), *(
            max(ids, default=None) for ids in ids_by_table
        )


def outcome(row):
    if row["id"] is None:
        return "no_id"
    if row["json"] is None:
        return "no_payload"
    json_type = kind(load(row["json"]))
    if json_type != "object":
        return "malformed" if json_type == "malformed" else "not_object"
    return "untyped" if event_type(row) is None else "ok"


def accepted_rows(rows):
    return [row for row in rows if outcome(row) in ("ok", "untyped")]


def whole(row):
    return *envelope(row), row["json"]


def winners(rows):
    def sort_key(row):
        return nulls_first_key(row["server_version"], row["date_deleted"], row["json"])

    return [
        max(versions, key=sort_key)
        for versions in group_by_non_null_key(rows, lambda r: r["id"]).values()
    ]


def event_dump_load(tables):
    for row, duplicates in group_by_key(tables.event_feed, whole).items():
        yield *row, len(duplicates), outcome(duplicates[0])


def event_feed_merge(tables):
    existing_by_id = {row["id"]: row for row in tables.event_docs}
    for row in winners(tables.event_docs + tables.event_feed):
        existing = existing_by_id.get(row["id"])
        yield *whole(row), (
            "inserted"
            if not existing
            else "unchanged" if existing == row else "updated"
        )


def flat_table_upsert(tables):
    for row in winners(tables.event_docs + accepted_rows(tables.event_feed)):
        for key, value in body(row).items():
            if value is not None:
                yield *envelope(row), key, text(value)


def stream_event_upsert(tables):
    for row in active_rows(winners(tables.event_docs + tables.event_feed)):
        fields = text(body(row), "_rev"), event_type(row), entity(row)
        yield row["id"], row["server_version"], *fields


def stream_flatten_events(tables):
    known_keys = get_distinct_keys(map(body, tables.event_docs))
    for row, *_ in group_by_key(accepted_rows(tables.event_feed), whole).values():
        unknown_fields = top_level_extractor(*known_keys)(row)
        rescued_data = compact(unknown_fields) if unknown_fields else None
        non_null_count = sum(body(row).get(key) is not None for key in known_keys)
        yield *envelope(row), event_type(row), entity(row), non_null_count, rescued_data


def stream_key_registry(tables):
    known_keys = {
        (event_type(row), key) for row in tables.event_docs for key in event_keys(row)
    }
    for type_name, rows in group_by_non_null_key(tables.event_feed, event_type).items():
        key_versions = [
            (key, row["server_version"]) for row in rows for key in event_keys(row)
        ]
        for key, group in group_by_key(key_versions, lambda pair: pair[0]).items():
            versions = [version for _, version in group if version is not None]
            version_range = min(versions, default=None), max(versions, default=None)
            yield type_name, key, len(group), *version_range, (
                type_name,
                key,
            ) not in known_keys


def observation_rows(tables):
    for row in tables.event_docs:
        event_fields = event_type(row), entity(row)
        for obs_no, obs in enumerate(as_array(body(row).get("obs")), start=1):
            if isinstance(obs, dict):
                metadata = (
                    *event_fields,
                    text(obs, FIELD_NAME_KEY),
                    text(obs, "fieldDataType"),
                )
                indexed_values = list(enumerate(as_array(obs.get("values")), start=1))
                for value_no, value in indexed_values or [(0, None)]:
                    yield row["id"], obs_no, value_no, *metadata, text(value)


def observation_key_catalog(tables):
    for type_name, rows in group_by_non_null_key(tables.event_docs, event_type).items():
        occurrences = [
            (text(obs, FIELD_NAME_KEY) or "", attribute, row["id"])
            for row in rows
            for obs in observations(row)
            for attribute in obs.keys() - {FIELD_NAME_KEY}
        ]
        for column, group in group_by_key(
            occurrences, lambda occurrence: occurrence[:2]
        ).items():
            yield type_name, *column, len(group), len(set(group)), len(group) - len(
                set(group)
            )


def event_key_timeline(tables):
    def get_field_names(row):
        return {text(obs, FIELD_NAME_KEY) for obs in observations(row)} - {None}

    for type_name, rows in group_by_non_null_key(
        filter(event_time, tables.event_docs), event_type
    ).items():
        all_fields = get_distinct_keys(map(get_field_names, rows))
        for month_start, group in group_by_key(rows, month).items():
            counts = Counter(field for row in group for field in get_field_names(row))
            for field in all_fields:
                yield type_name, field, month_start, len(group), counts[field], counts[
                    field
                ] / len(group)


def recorded_values(tables, data_types=None):
    """Return ``{(event type, field): [(event ID, entity ID, value)]}`` for non-deleted events."""
    values_by_field = {}
    for type_name, rows in group_by_non_null_key(
        active_rows(tables.event_docs), event_type
    ).items():
        for row in rows:
            entity_id = entity(row)
            for obs in observations(row):
                matches_type = (
                    data_types is None or obs.get("fieldDataType") in data_types
                )
                if matches_type and text(obs, FIELD_NAME_KEY) is not None:
                    values = [
                        (row["id"], entity_id, value)
                        for value in as_array(obs.get("values"))
                    ]
                    values_by_field.setdefault(
                        (type_name, text(obs, FIELD_NAME_KEY)), []
                    ).extend(values)
    return values_by_field


def observation_answer_counts(tables):
    for field, values in recorded_values(tables, ("choice", "multi")).items():
        answered_events = {
            event_id for event_id, _, value in values if value is not None
        }
        for answer, group in group_by_non_null_key(
            values, lambda record: text(record[2])
        ).items():
            events = {record[0] for record in group}
            clients = {record[1] for record in group} - {None}
            yield *field, answer, len(events), len(clients), len(events) / len(
                answered_events
            )


def latest_observations(tables):
    for entity_id, rows in group_by_non_null_key(
        active_rows(tables.event_docs), entity
    ).items():
        records = [
            (
                event_time(row),
                row["id"],
                position,
                text(obs, "values"),
                text(obs, FIELD_NAME_KEY),
            )
            for row in rows
            for position, obs in enumerate(observations(row))
            if obs.get("values") is not None
        ]
        for field, group in group_by_non_null_key(
            records, lambda record: record[4]
        ).items():
            timestamp, event_id, _, values, _ = max(
                group, key=lambda record: nulls_first_key(*record)
            )
            yield entity_id, field, event_id, timestamp, values, len(group)


def typed_exam_table(tables):
    for row in group_by_key(active_rows(tables.event_docs), event_type)[
        "Physical Exam"
    ]:
        last_values = {
            text(obs, FIELD_NAME_KEY): as_array(obs.get("values"))
            for obs in observations(row)
        }
        fields = ("weight", "height", "bp_systolic", "bp_diastolic", "temperature")
        raw_values = [(last_values.get(field) or [None])[0] for field in fields]
        invalid_count = sum(
            reading(v) is None and bool((text(v) or "").strip(" ")) for v in raw_values
        )
        yield row["id"], entity(row), event_time(row), *map(
            reading, raw_values
        ), invalid_count


def visit_details_record(tables):
    for row in contact_visits(tables.event_docs):
        visit_fields = [
            text(body(row), "details", key)
            for key in ("Contact", "form_submission_ids")
        ]
        previous = detail(row, "previous_contacts")
        previous_fields = [
            text(previous, key) for key in ("contact_date", "weight", "gest_age")
        ]
        yield row["id"], entity(row), *visit_fields, *previous_fields


def open_test_task_rows(tables):
    def parse_epoch_millis(millis):
        try:
            return datetime(1970, 1, 1) + timedelta(milliseconds=millis)
        except OverflowError:
            return None

    for row in contact_visits(tables.event_docs):
        for task_no, task in enumerate(tasks(row), start=1):
            if isinstance(task, dict):
                is_complete = task.get("isComplete")
                created_at = task.get("createdAt")
                yield (
                    row["id"],
                    task_no,
                    entity(row),
                    text(task, "key"),
                    text(task, "value"),
                    is_complete if kind(is_complete) == "boolean" else None,
                    parse_epoch_millis(created_at) if type(created_at) is int else None,
                )


def open_task_backlog(tables):
    open_tasks = []
    for visits in group_by_non_null_key(
        contact_visits(active_rows(tables.event_docs)), entity
    ).values():
        latest = max(
            visits, key=lambda visit: nulls_first_key(event_time(visit), visit["id"])
        )
        for key, task in {
            text(t, "key"): t for t in get_object_elements(tasks(latest))
        }.items():
            if key is not None and task.get("isComplete") is not True:
                open_tasks.append(
                    (text(body(latest), "locationId") or "", key, event_time(latest))
                )
    for group_key, visits in group_by_key(
        open_tasks, lambda record: record[:2]
    ).items():
        yield *group_key, len(visits), min(
            (visit[2] for visit in visits if visit[2]), default=None
        )


def monthly_attention_flags(tables):
    facts = [
        (
            month(row),
            text(body(row), "team"),
            flag,
            str(fact).lower() == "true",
            entity(row),
        )
        for row in filter(event_time, contact_visits(active_rows(tables.event_docs)))
        for flag, fact in as_object(detail(row, "attention_flag_facts")).items()
        if text(body(row), "team") is not None
    ]
    for group_key, group in group_by_key(facts, lambda fact: fact[:3]).items():
        flagged_entities = [fact[4] for fact in group if fact[3]]
        yield *group_key, len(group), len(flagged_entities), len(
            set(flagged_entities) - {None}
        )


def group_by_submission(tables):
    rows = sorted(active_rows(tables.event_docs), key=lambda row: row["id"])
    return group_by_non_null_key(rows, lambda row: text(body(row), "formSubmissionId"))


def visit_linked_events(tables):
    events_by_submission = group_by_submission(tables)
    for row in contact_visits(active_rows(tables.event_docs)):
        submission_ids = as_array(detail(row, "form_submission_ids"))
        for submission_id in {
            value for value in submission_ids if isinstance(value, str)
        }:
            matches = events_by_submission.get(submission_id, [])
            first_match = (
                (matches[0]["id"], event_type(matches[0])) if matches else (None, None)
            )
            yield row["id"], submission_id, len(matches), *first_match


def resent_events(tables):
    def normalize_payload(row):
        return compact(top_level_extractor("_id", "serverVersion")(row))

    for submission_id, (original, *duplicates) in group_by_submission(tables).items():
        for row in duplicates:
            versions = row["server_version"], original["server_version"]
            delay = None if None in versions else versions[0] - versions[1]
            yield row["id"], submission_id, original["id"], normalize_payload(
                row
            ) == normalize_payload(original), delay


def client_event_timeline(tables):
    timestamped_events = filter(event_time, active_rows(tables.event_docs))
    for entity_id, rows in group_by_non_null_key(timestamped_events, entity).items():
        previous = None
        for event_no, row in enumerate(
            sorted(rows, key=lambda r: (event_time(r), r["id"])), start=1
        ):
            gap_ms = previous and (event_time(row) - event_time(previous)) // timedelta(
                milliseconds=1
            )
            fields = event_type(row), event_time(row)
            yield row["id"], entity_id, event_no, *fields, previous and event_type(
                previous
            ), gap_ms
            previous = row


def document_shapes(tables):
    for type_name, rows in group_by_non_null_key(tables.event_docs, event_type).items():
        shapes = group_by_key(rows, lambda row: tuple(sorted(body(row))))
        stats = [
            (-len(group), min(row["id"] for row in group), keys)
            for keys, group in shapes.items()
        ]
        for rank, (negative_count, first_id, keys) in enumerate(sorted(stats), start=1):
            yield type_name, compact(list(keys)), len(
                keys
            ), -negative_count, first_id, rank


def embedded_json_leaves(tables):
    def walk_decoded_leaves(value, path, decode_depth):
        for leaf_path, scalar in walk_scalars(value, path):
            if isinstance(scalar, str) and isinstance(load(scalar), (dict, list)):
                yield from walk_decoded_leaves(
                    load(scalar), leaf_path, decode_depth + 1
                )
            else:
                yield pointer(leaf_path), decode_depth, text(scalar)

    for row in tables.event_docs:
        for leaf in walk_decoded_leaves(as_object(body(row).get("details")), (), 0):
            yield row["id"], *leaf


def client_address_objects(tables):
    for row in tables.client_docs:
        entries = pivot_keyed_array(
            body(row).get("addresses"), "addressType", "addresses"
        )
        yield row["id"], compact(entries) if entries else None, len(entries)


def events_with_clients(tables):
    clients_by_entity = group_by_non_null_key(active_rows(tables.client_docs), entity)
    paths = [
        ["firstName"],
        ["identifiers", "ANC_ID"],
        ["attributes", "age"],
        ["attributes", "edd"],
    ]
    for row in active_rows(tables.event_docs):
        client = max(
            clients_by_entity.get(entity(row), []),
            key=lambda record: nulls_first_key(record["server_version"], record["id"]),
            default={"id": None, "json": None},
        )
        client_fields = [text(body(client), *path) for path in paths]
        yield row["id"], event_type(row), entity(row), client["id"], *client_fields


def client_identity_groups(tables):
    def get_match_keys(row):
        identifiers = as_object(body(row).get("identifiers")).items()
        pairs = {
            (key.lower(), (text(value) or "").strip(" ").lower())
            for key, value in identifiers
        }
        return {entity(row), *(pair for pair in pairs if pair[1])} - {None}

    groups = {row["id"]: {row["id"]} for row in active_rows(tables.client_docs)}
    first_id_by_key = {}
    for row in active_rows(tables.client_docs):
        for match_key in get_match_keys(row):
            merged = (
                groups[row["id"]]
                | groups[first_id_by_key.setdefault(match_key, row["id"])]
            )
            groups.update(dict.fromkeys(merged, merged))
    return [(client_id, min(group), len(group)) for client_id, group in groups.items()]


def entity_records_by_sql(tables):
    clients = group_by_key(tables.client_docs, entity)
    events = group_by_key(tables.event_docs, entity)
    null_rows = [{"id": None, "json": None}]
    for entity_id in set(map(entity, tables.event_feed)) - {None}:
        for client in clients[entity_id] or null_rows:
            client_fields = [
                text(body(client), key) for key in ("firstName", "birthdate")
            ]
            for event in events[entity_id] or null_rows:
                event_fields = event_type(event), text(body(event), "eventDate")
                yield entity_id, client["id"], event[
                    "id"
                ], *client_fields, *event_fields


def erase_deleted_clients(tables):
    clients_by_entity = group_by_non_null_key(tables.client_docs, entity)
    erased_ids = {
        entity_id
        for entity_id, rows in clients_by_entity.items()
        if not active_rows(rows)
    }
    for table in ("client_docs", "event_docs"):
        for row in getattr(tables, table):
            is_erased = entity(row) in erased_ids
            yield table, row["id"], is_erased, *(
                (None,) * 3 if is_erased else whole(row)[1:]
            )
