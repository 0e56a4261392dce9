"""CSV texts are split as a plain character-by-character reader splits them."""

import pytest

from podium.plans.ingest import ingest_csv_files, read_quarantine
from podium.schemas import SOURCE_FIELDS, SOURCE_HEADER_NAMES


def read_plainly(text: str) -> list[list[str]]:
    """Records of a CSV text, read one field at a time."""
    records, at = [], 0
    while at < len(text):
        fields, start = [], at
        while True:
            value, end = quoted_field(text, at)
            if value is None:
                end = at
                while end < len(text) and text[end] not in ",\n" and text[end:end + 2] != "\r\n":
                    end += 1
                value = text[at:end]
            fields.append(value)
            at = end + 1
            if text[end:end + 1] != ",":
                break
        if end > start:
            records.append(fields)
        at = end + (2 if text[end:end + 2] == "\r\n" else 1)
    return records


def quoted_field(text: str, at: int):
    if text[at:at + 1] != '"':
        return None, at
    end = at + 1
    while True:
        end = text.find('"', end)
        if end < 0:
            return None, at
        if text[end:end + 2] == '""':
            end += 2
            continue
        end += 1
        closed = end == len(text) or text[end] in ",\n" or text[end:end + 2] == "\r\n"
        return (text[at + 1:end - 1].replace('""', '"'), end) if closed else (None, at)


def expected(file_id: int, text: str) -> dict:
    records = read_plainly(text)
    if not records:
        return {}
    names = [n.lower() for n in records[0]]
    places = {f: names.index(n) for n, f in zip(SOURCE_HEADER_NAMES, SOURCE_FIELDS) if n in names}
    return {
        (file_id, no): (
            [r[places[f]] if f in places and places[f] < len(r) else None for f in SOURCE_FIELDS],
            len(set(names)) < len(names), len(r) > len(names),
        )
        for no, r in enumerate(records[1:], 1)
    }


def test_column_order_changes_nothing(spark, scratch):
    texts = ["Year,Team,Penalty\n2001,Ants,1100.0\n2001,Bees,pending\n", "Penalty,TEAM,year\n1100.0,Ants,2001\npending,Bees,2001\n"]
    rows = []
    for i, text in enumerate(texts):
        files = spark.createDataFrame([(1, 2001, text)], "file_id long, source_year long, text string")
        rows.append(ingest_csv_files(files, f"{scratch}/lake{i}", f"{scratch}/rejected{i}").collect())
    assert rows[0] == rows[1] and len(rows[0]) == 1 and rows[0][0].penalty == 1100
