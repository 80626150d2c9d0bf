"""Helpers that load the JSON report from part files or from a DataFrame of path/value rows."""

import json
from pathlib import Path


def load_document(directory):
    """Concatenate a directory's part files in name order and parse them as one JSON document."""
    return json.loads(
        b"".join(part.read_bytes() for part in sorted(Path(directory).glob("part-*")))
    )


def nest_by_path(values_df):
    """Build a nested dict from a DataFrame of JSON values and their dot-separated paths."""
    document = {}
    for row in values_df.orderBy("place").collect():
        *parents, key = row.path.split(".")
        node, value = document, json.loads(row.json)
        for parent in parents:
            node = node.setdefault(parent, {})
        if row.position is not None:
            assert row.position == len(node[key])
            node[key].append(value)
        else:
            node[key] = node[key] | value if key in node else value
    return document
