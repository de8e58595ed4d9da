"""Extract text elements from XML. Spark's built-in XML functions require the paths in advance."""

from __future__ import annotations

from collections import Counter
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def extract_text_elements(column: Column | str) -> Column:
    """Return ``(path, number, value)`` for each non-root leaf element that contains text.

    ``path`` joins the tag names verbatim, and ``number`` is the 1-based occurrence of that path.
    The result is null if the XML is null, is malformed, or has a DOCTYPE, since entity expansion
    could be exploited to exhaust memory.
    """
    element_type = pa.struct(
        {"path": pa.string(), "number": pa.int32(), "value": pa.string()}
    )

    # Nested functions are pickled by value, so executors don't need this package installed.
    def parse_document(document: str | None) -> list[tuple] | None:
        tag_stack, text_chunks, elements, path_counts = [], None, [], Counter()

        def handle_start(name: str, _attributes: dict) -> None:
            nonlocal text_chunks
            tag_stack.append(name)
            text_chunks = []

        def handle_end(_name: str) -> None:
            nonlocal text_chunks
            if text_chunks and (path := "/".join(tag_stack[1:])):
                path_counts[path] += 1
                elements.append((path, path_counts[path], "".join(text_chunks)))
            tag_stack.pop()
            text_chunks = None

        def reject_doctype(*_declaration) -> None:
            raise expat.ExpatError("DOCTYPE")

        parser = expat.ParserCreate()
        parser.StartElementHandler, parser.EndElementHandler = handle_start, handle_end
        parser.CharacterDataHandler = (
            lambda chunk: text_chunks is None or text_chunks.append(chunk)
        )
        parser.StartDoctypeDeclHandler = reject_doctype
        try:
            parser.Parse(document or "", True)
        except expat.ExpatError:
            return None
        return elements

    @arrow_udf("array<struct<path: string, number: int, value: string>>")
    def read_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (parse_document(document.as_py()) for document in batch),
            pa.list_(element_type),
        )

    return read_batch(column)
