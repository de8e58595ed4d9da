"""Pure-Python reference implementations of the form submission jobs."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.models.documents import (
    get_distinct_keys,
    all_values,
    as_array,
    as_object,
    body,
    compact,
    filled,
    resolve_column_names,
    group_by_key,
    group_by_non_null_key,
    text,
)


def group_by_form(tables, with_deleted=True):
    rows = [
        row
        for row in tables.form_submissions
        if with_deleted or row["deleted_at"] is None
    ]
    return group_by_non_null_key(rows, lambda row: row["xform_id"])


def columns(tables, with_deleted=True):
    """Yield ``(form_id, key, values)`` with one nullable value per submission."""
    for form_id, rows in group_by_form(tables, with_deleted).items():
        documents = list(map(body, rows))
        for key in get_distinct_keys(documents):
            yield form_id, key, [document.get(key) for document in documents]


def short(key):
    return key[:9] + "~" + key[-49:] if "/" in key and len(key) > 59 else key


def get_column_key_pairs(rows):
    keys = get_distinct_keys(map(body, rows))
    return sorted(
        zip(
            resolve_column_names(list(map(short, keys)), rows[0].keys() - {"json"}),
            keys,
        )
    )


def form_views(tables):
    for form_id, rows in group_by_form(tables).items():
        key_by_column = dict(get_column_key_pairs(rows))
        for row in rows:
            document = body(row)
            for cell in filled(
                list(key_by_column),
                [text(document, key) for key in key_by_column.values()],
            ):
                yield form_id, row["id"], *cell


def form_column_names(tables):
    for form_id, rows in group_by_form(tables).items():
        for position, (name, key) in enumerate(get_column_key_pairs(rows), start=1):
            is_prefixed = key.lower() in rows[0].keys() - {"json"}
            is_suffixed = name != ("json." if is_prefixed else "") + short(key)
            yield form_id, key, name, position, short(
                key
            ) != key, is_prefixed, is_suffixed


def one_form_view(tables):
    forms = group_by_form(tables)
    key_template = (
        "household/{}/antenatal_care_history/number_of_visits_in_last_pregnancy"
    )
    keys = [
        "id",
        "status",
        "head/age",
        "members",
        *map(key_template.format, ["members", "visitor"]),
    ]
    for form_id in sorted(forms, key=lambda form_id: (-len(forms[form_id]), form_id))[
        :1
    ]:
        for row in forms[form_id]:
            answers = [text(body(row), key) for key in keys]
            yield row["id"], form_id, row["date_created"], row["status"], *answers


def form_views_with_overflow(tables):
    for form_id, rows in group_by_form(tables).items():
        key_counts = Counter(key for row in rows for key in body(row))
        common_keys = {
            key for key, count in key_counts.items() if count * 20 >= len(rows)
        }
        for row in rows:
            overflow = {
                key: value for key, value in body(row).items() if key not in common_keys
            }
            non_null_count = sum(
                key in common_keys and value is not None
                for key, value in body(row).items()
            )
            yield row["id"], form_id, len(common_keys), non_null_count, (
                compact(overflow) if overflow else None
            )


def form_tables_export(tables):
    for form_id, key, values in columns(tables):
        strings = list(map(text, values))
        char_count = sum(len(value or "") for value in strings)
        yield form_id, key, len(strings), strings.count(None), strings.count(
            ""
        ), char_count


def form_column_profile(tables):
    for form_id, key, values in columns(tables, with_deleted=False):
        counts = Counter(text(value) for value in values if value is not None)
        most_common = min(
            counts.items(), key=lambda item: (-item[1], item[0]), default=(None, None)
        )
        max_length = max(map(len, counts), default=None)
        yield form_id, key, len(values), counts.total(), len(
            counts
        ), max_length, *most_common


def _is_valid_datetime(pattern, source):
    try:
        return bool(
            re.fullmatch(pattern, source, re.ASCII) and datetime.fromisoformat(source)
        )
    except ValueError:
        return False


def _check_type_matches(value):
    trimmed = text(value).strip(" ")
    date_pattern = r"\d{4}-\d\d-\d\d"
    return {
        "boolean": trimmed.lower() in ("true", "false"),
        "integer": bool(re.fullmatch(r"-?[0-9]+", trimmed)),
        "decimal": bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", trimmed)),
        "date": _is_valid_datetime(date_pattern, trimmed),
        "timestamp": _is_valid_datetime(
            date_pattern + r"T\d\d:\d\d:\d\d(\.\d+)?(Z|[-+]\d\d:\d\d)?", trimmed
        ),
        "json": isinstance(value, (dict, list)),
        "string": True,
    }


def form_column_types(tables):
    for form_id, key, values in columns(tables):
        type_matches = [
            _check_type_matches(value)
            for value in values
            if (text(value) or "").strip(" ")
        ]
        for type_name in type_matches[0] if type_matches else ["string"]:
            mismatch_count = sum(not matches[type_name] for matches in type_matches)
            if mismatch_count * 20 <= len(type_matches):
                yield form_id, key, len(type_matches), type_name, mismatch_count
                break


def form_repeat_rows(tables):
    def flatten_repeats(parent, parent_path):
        for repeat, elements in parent.items():
            for position, entry in enumerate(as_array(elements), start=1):
                entry_path = [*parent_path, f"{repeat}[{position}]"]
                for key, value in as_object(entry).items():
                    if not isinstance(value, list):
                        yield repeat, ".".join(entry_path), key, text(value)
                yield from flatten_repeats(as_object(entry), entry_path)

    for row in tables.form_submissions:
        for answer in flatten_repeats(body(row), []):
            yield row["id"], row["xform_id"], *answer


def form_version_drift(tables):
    for form_id, rows in group_by_form(tables).items():
        by_version = group_by_non_null_key(
            rows, lambda row: text(body(row), "__version__")
        )
        key_counts = {
            v: Counter(key for row in group for key in body(row))
            for v, group in by_version.items()
        }
        versions = sorted(
            by_version,
            key=lambda v: (min(row["date_created"] for row in by_version[v]), v),
        )
        for older, newer in zip(versions, versions[1:]):
            for change, present_in, absent_from in (
                ("added", newer, older),
                ("dropped", older, newer),
            ):
                for key in (
                    key_counts[present_in].keys() - key_counts[absent_from].keys()
                ):
                    yield form_id, newer, older, key, change, key_counts[present_in][
                        key
                    ]


def stream_split_forms(tables):
    for form_id, rows in group_by_form(tables).items():
        non_null_count = sum(
            value is not None for row in rows for value in body(row).values()
        )
        last_created = max(row["date_created"] for row in rows)
        yield form_id, len(rows), len(
            get_distinct_keys(map(body, rows))
        ), non_null_count, last_created


def _extract_xml_answers(element, path=()):
    children = [
        node for node in element.childNodes if node.nodeType == node.ELEMENT_NODE
    ]
    for child in children:
        yield from _extract_xml_answers(child, (*path, child.tagName))
    value = "".join(
        node.data for node in element.childNodes if isinstance(node, minidom.Text)
    )
    if path and value and not children:
        yield "/".join(path), value


def recover_answers_from_xml(tables):
    for row in tables.form_submissions:
        try:
            xml_doc = minidom.parseString(row["xml"] or "")
        except ExpatError:
            xml_doc = None
        if xml_doc is None or xml_doc.doctype:
            yield row["id"], row["xform_id"], "", 0, None, "unreadable"
            continue
        json_answers = group_by_key(all_values(body(row)), lambda node: node[0][-1])
        xml_answers = group_by_key(
            _extract_xml_answers(xml_doc.documentElement), lambda answer: answer[0]
        )
        for path, group in xml_answers.items():
            stored = {text(value) for _, value in json_answers[path]} - {None}
            for position, (_, value) in enumerate(group, start=1):
                status = (
                    "confirmed"
                    if value in stored
                    else "differs" if stored else "recovered"
                )
                yield row["id"], row["xform_id"], path, position, value, status
