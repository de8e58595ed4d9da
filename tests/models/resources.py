"""Pure-Python reference implementations of the jobs over resource versions."""

from __future__ import annotations

import gzip
import re
import zlib
from types import SimpleNamespace

from tests.models.documents import (
    MALFORMED,
    get_distinct_keys,
    all_values,
    as_array,
    at,
    body,
    compact,
    filled,
    resolve_column_names,
    group_by_key,
    kind,
    leaves,
    load,
    walk_nodes,
    pointer,
    walk_scalars,
    text,
)


def versions(tables):
    """Return all versions sorted by resource ID and version, with a ``reference`` field added."""
    forced_ids = {
        row["resource_pid"]: row["forced_id"] or "" for row in tables.forced_ids
    }
    return [
        {
            **row,
            "reference": f"{row['res_type']}/{forced_ids.get(row['res_id'], row['res_id'])}",
        }
        for row in sorted(
            tables.resource_versions, key=lambda row: (row["res_id"], row["res_ver"])
        )
    ]


def group_by_resource_id(rows):
    return group_by_key(rows, lambda row: row["res_id"])


def latest(tables):
    return [history[-1] for history in group_by_resource_id(versions(tables)).values()]


def get_active_resources(tables, res_type=None):
    active_rows = [row for row in latest(tables) if row["res_deleted_at"] is None]
    return [row for row in active_rows if res_type in (None, row["res_type"])]


def index_by_reference(rows):
    return {row["reference"]: row for row in reversed(rows)}


def types_with_payload(tables):
    by_type = group_by_key(versions(tables), lambda row: row["res_type"])
    res_types = {
        row["res_type"]
        for row in tables.resource_versions
        if row["res_text_vc"] is not None
    }
    return {res_type: by_type[res_type] for res_type in res_types}


def get_leaf_paths(rows):
    return sorted(
        get_distinct_keys(leaves(body(row)) for row in rows),
        key=lambda p: (".".join(p), p),
    )


def column_names(res_type, rows):
    paths = [("referenceString",), *get_leaf_paths(rows)]
    return resolve_column_names([".".join((res_type, *path)) for path in paths], ())


def extract_references(row):
    strings = [
        (path, value)
        for path, value in walk_scalars(body(row))
        if isinstance(value, str)
    ]
    return [(path, value) for path, value in strings if path[-1] == "reference"]


def resource_document_views(tables):
    for row in tables.resource_versions:
        document = load(row["res_text_vc"])
        version = row["pid"], row["res_id"], row["res_ver"], row["res_deleted_at"]
        serialized = None if document is MALFORMED else compact(document)
        yield f"{row['res_type']}_all_versions_view", *version, serialized


def resource_leaf_views(tables):
    for row in tables.resource_versions:
        leaf_values = leaves(body(row))
        flat = {
            ".".join(path): leaf_values[path]
            for path in sorted(leaf_values, key=lambda p: (len(p), p))
        }
        for path, value in flat.items():
            yield row["res_type"], row["pid"], path, compact(value)


def resource_flat_views(tables):
    for res_type, rows in types_with_payload(tables).items():
        paths, names = get_leaf_paths(rows), column_names(res_type, rows)
        for row in rows:
            document = body(row)
            for cell in filled(
                names, [row["reference"], *(text(document, *p) for p in paths)]
            ):
                yield res_type, row["pid"], *cell


def one_resource_type_view(tables):
    rows = [row for row in versions(tables) if row["res_type"] == "Encounter"]
    paths = get_leaf_paths(rows)
    fields = "status class class.code period.start period.end subject.reference location".split()
    for row in rows:
        field_paths = [tuple(field.split(".")) for field in fields]
        cells = [
            text(body(row), *path) if path in paths else None for path in field_paths
        ]
        yield row["pid"], row["res_id"], row["res_ver"], row["reference"], *cells


def resource_tables_resume(tables):
    for res_type, rows in types_with_payload(tables).items():
        paths = get_leaf_paths(rows)
        non_null_count = sum(
            at(doc, *path) is not None for doc in map(body, rows) for path in paths
        )
        yield res_type, len(rows), len({row["reference"] for row in rows}), len(
            paths
        ), non_null_count


def resource_reference_strings(tables):
    forced_pids = {row["resource_pid"] for row in tables.forced_ids}
    for resource, rows in group_by_key(
        versions(tables), lambda r: (r["res_id"], r["res_type"])
    ).items():
        yield *resource, resource[0] in forced_pids, rows[0]["reference"], len(rows)


def leaf_path_catalog(tables):
    occurrences = [
        (row, (row["res_type"], *path_key))
        for row in tables.resource_versions
        for path_key in {(".".join(path), len(path)) for path in leaves(body(row))}
    ]
    for group_key, group in group_by_key(occurrences, lambda entry: entry[1]).items():
        timestamps = [row["res_updated"] for row, _ in group]
        yield *group_key, len(group), len({row["res_id"] for row, _ in group}), min(
            timestamps
        ), max(timestamps)


def path_kind_conflicts(tables):
    occurrences = [
        (row["res_type"], pointer(path), kind(value), row["pid"])
        for row in tables.resource_versions
        for path, value in walk_nodes(body(row))
        if value is not None
    ]
    for group_key, group in group_by_key(occurrences, lambda entry: entry[:2]).items():
        by_kind = group_by_key(group, lambda entry: entry[2])
        if len(by_kind) > 1:
            yield from (
                (*group_key, name, len(entries), min(entries)[3])
                for name, entries in by_kind.items()
            )


def resource_array_leaves(tables):
    for row in tables.resource_versions:
        for path, value in walk_scalars(body(row)):
            yield row["pid"], row["res_type"], pointer(path), kind(value), text(value)


def current_resource_leaves(tables):
    for row in get_active_resources(tables):
        for path, value in (leaves(body(row)) or {(): None}).items():
            yield row["res_id"], row["res_ver"], row["reference"], pointer(path), text(
                value
            )


def decompress_payload(row):
    try:
        return row["res_text"] and gzip.decompress(row["res_text"]).decode()
    except (OSError, EOFError, ValueError, zlib.error):
        return None


def unpacked_resource_views(tables):
    rows = [
        (
            {**row, "res_text_vc": decompress_payload(row)}
            if row["res_encoding"] == "JSONC"
            else row
        )
        for row in tables.resource_versions
    ]
    return resource_flat_views(
        SimpleNamespace(**{**vars(tables), "resource_versions": rows})
    )


def compressed_resource_leaves(tables):
    for row in group_by_key(tables.resource_versions, lambda row: row["res_encoding"])[
        "JSONC"
    ]:
        document = load(decompress_payload(row))
        if not isinstance(document, dict):
            yield row["pid"], row["res_type"], "", None, False
        for path, value in leaves(document).items():
            yield row["pid"], row["res_type"], pointer(path), text(value), True


def rebuild_nested_documents(tables):
    for row in tables.resource_versions:
        rebuilt = {}
        for path, value in leaves(body(row)).items():
            if value is not None and path[0] not in ("meta", "text"):
                parent = rebuilt
                for key in path[:-1]:
                    parent = parent.setdefault(key, {})
                parent[path[-1]] = value
        if rebuilt:
            yield row["pid"], row["res_type"], len(leaves(rebuilt)), compact(rebuilt)


def resource_version_intervals(tables):
    for history in group_by_resource_id(versions(tables)).values():
        starts = [history[0]["res_updated"]]
        for row in history[1:]:
            starts.append(max(starts[-1], row["res_updated"]))
        for row, start, end in zip(history, starts, [*starts[1:], None]):
            version = row["pid"], row["res_id"], row["res_type"], row["res_ver"]
            yield *version, start, end, row["res_deleted_at"] is not None, text(
                body(row), "status"
            )


def resource_version_changes(tables):
    valid_rows = [
        row for row in versions(tables) if isinstance(load(row["res_text_vc"]), dict)
    ]
    for res_id, history in group_by_resource_id(valid_rows).items():
        snapshots = [
            {p: compact(value) for p, value in leaves(body(r)).items()} for r in history
        ]
        for old_row, new_row, old, new in zip(
            history, history[1:], snapshots, snapshots[1:]
        ):
            for path in old.keys() | new.keys():
                if old.get(path) != new.get(path):
                    change = (
                        "added"
                        if path not in old
                        else "changed" if path in new else "removed"
                    )
                    version_pair = res_id, new_row["res_ver"], old_row["res_ver"]
                    yield *version_pair, pointer(path), change, old.get(path), new.get(
                        path
                    )


def observation_patient_as_of(tables):
    by_type = group_by_key(versions(tables), lambda row: row["res_type"])
    patients = index_by_reference(by_type["Patient"])
    history_by_id = group_by_resource_id(by_type["Patient"])
    for row in by_type["Observation"]:
        subject = at(body(row), "subject", "reference")
        if isinstance(subject, str):
            res_id = patients.get(subject, {}).get("res_id")
            as_of_state = None, None, None
            for version in history_by_id[res_id]:
                if version["res_updated"] <= row["res_updated"]:
                    organization = text(
                        body(version), "managingOrganization", "reference"
                    )
                    as_of_state = (
                        version["res_ver"],
                        version["res_deleted_at"] is not None,
                        organization,
                    )
            yield row["pid"], row["res_updated"], subject, res_id, *as_of_state


def stream_current_resources(tables):
    for res_id, history in group_by_resource_id(versions(tables)).items():
        row = history[-1]
        state = (
            row["reference"],
            row["res_deleted_at"] is not None,
            text(body(row), "status"),
        )
        yield res_id, row["res_ver"], row["res_updated"], *state, len(history)


def resource_reference_links(tables):
    targets = index_by_reference(latest(tables))
    for row in get_active_resources(tables):
        for path, reference in extract_references(row):
            target = targets.get(re.sub(r"/_history/[0-9]+\Z", "", reference))
            if target:
                resolution = target["res_id"], (
                    "deleted" if target["res_deleted_at"] else "resolved"
                )
            else:
                resolution = None, (
                    "external"
                    if ":" in reference or reference[:1] == "#"
                    else "dangling"
                )
            yield row["res_id"], row["res_type"], pointer(path), reference, *resolution


def patient_observations(tables):
    null_row = {"res_id": None, "res_text_vc": None}
    patients = index_by_reference(get_active_resources(tables, "Patient"))
    encounters = index_by_reference(get_active_resources(tables, "Encounter"))
    for row in get_active_resources(tables, "Observation"):
        document = body(row)
        patient = patients.get(text(document, "subject", "reference"), null_row)
        encounter = encounters.get(text(document, "encounter", "reference"), null_row)
        quantity = at(document, "valueQuantity", "value")
        yield (
            row["res_id"],
            text(document, "code", "text"),
            float(quantity) if kind(quantity) == "number" else None,
            text(document, "valueQuantity", "unit"),
            patient["res_id"],
            text(body(patient), "gender"),
            text(body(patient), "birthDate"),
            encounter["res_id"],
            text(body(encounter), "period", "start"),
        )


def location_hierarchy(tables):
    locations = get_active_resources(tables, "Location")
    by_reference = index_by_reference(locations)

    def get_parent(row):
        return by_reference.get(text(body(row), "partOf", "reference"))

    for row in locations:
        chain = [row]
        while get_parent(chain[-1]) and get_parent(chain[-1]) not in chain:
            chain.append(get_parent(chain[-1]))
        name_path = " > ".join(
            text(body(location), "name") or "" for location in reversed(chain)
        )
        hierarchy_fields = chain[-1]["res_id"], len(chain) - 1, name_path, False
        edge = row["res_id"], get_parent(row) and get_parent(row)["res_id"]
        yield *edge, *(
            (None, None, None, True) if get_parent(chain[-1]) else hierarchy_fields
        )


def patient_record_closure(tables):
    resources = get_active_resources(tables)
    by_reference = group_by_key(resources, lambda row: row["reference"])
    patient_ids = {row["res_id"] for row in resources if row["res_type"] == "Patient"}
    adjacency = {
        row["res_id"]: {
            target["res_id"]
            for _, ref in extract_references(row)
            for target in by_reference[ref]
        }
        for row in resources
    }
    for row in resources:
        frontier, visited, hops = {row["res_id"]}, set(), 0
        while frontier and not frontier & patient_ids:
            visited |= frontier
            frontier, hops = {
                target for node in frontier for target in adjacency[node]
            } - visited, hops + 1
        nearest = (min(frontier & patient_ids), hops) if frontier else (None, None)
        yield row["res_id"], row["res_type"], *nearest


def questionnaire_answer_rows(tables):
    def get_child_objects(parent, key, path):
        elements = enumerate(as_array(parent.get(key)))
        return [
            ((*path, key, i), element)
            for i, element in elements
            if isinstance(element, dict)
        ]

    def walk_answers(parent, path, parent_link_ids):
        for item_path, item in get_child_objects(parent, "item", path):
            link_ids = [*parent_link_ids, text(item, "linkId") or ""]
            yield from walk_answers(item, item_path, link_ids)
            for answer_path, answer in get_child_objects(item, "answer", item_path):
                key = min(
                    (key for key in answer if key.startswith("value")), default=None
                )
                yield pointer(answer_path), ">".join(link_ids), len(
                    link_ids
                ), key, text(answer, key)
                yield from walk_answers(answer, answer_path, link_ids)

    for row in get_active_resources(tables, "QuestionnaireResponse"):
        yield from (
            (row["res_id"], *answer) for answer in walk_answers(body(row), (), [])
        )


def _infer_common_type(values):
    kinds = set(map(kind, values))
    if kinds == {"number"}:
        fits_bigint = all(
            value == int(value) and -(2**63) <= value < 2**63 for value in values
        )
        return "bigint" if fits_bigint else "double"
    if kinds == {"object"} and any(values):
        return "struct"
    return kinds.pop() if kinds in ({"array"}, {"boolean"}) else "string"


def typed_resource_tables(tables):
    for res_type, rows in group_by_key(
        tables.resource_versions, lambda row: row["res_type"]
    ).items():
        by_path = group_by_key(
            (entry for row in rows for entry in all_values(body(row))), lambda e: e[0]
        )
        types = {(): "struct"}
        for path in sorted(by_path, key=len):
            if types.get(path[:-1]) in ("struct", "array"):
                values = [value for _, value in by_path[path] if value is not None]
                types[path] = _infer_common_type(values)
                bounds = [None, None]
                if types[path] in ("bigint", "double"):
                    bounds = [float(min(values)), float(max(values))]
                char_count = (
                    sum(map(len, map(text, values)))
                    if types[path] == "string"
                    else None
                )
                yield res_type, pointer(path), types[path], len(
                    values
                ), *bounds, char_count
