"""CSV columns that no schema declares, against plain Python versions. All texts are made up for the test."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from podium.functions.tokens import MISSING_TOKENS
from podium.plans.ingest import ingest_csv_files, read_quarantine
from podium.plans.undeclared import load_without_schema
from podium.schemas import LAKE
from podium.sources.tables import read_table
from tests.test_csv_texts import read_plainly

FILES = "file_id long, source_year long, text string"
TEXTS = [
    (1, 2001, "Year,Team,Notes,Seat No,100%\n2001,Ants,first time,007,TRUE\n2001,Bees,NA,1.50,x\n2001,Cats\n"),
    (2, 2001, "seat no,year,team,the \"in\" one\n12345678901234567890,2001,Dogs,1e3\n,2001,Eels,false\n+5,2001,Foxes,\n"),
    (3, 2002, "Year,Team\n2002,Gnus\n2002,Hens,too,many\n"),
    (4, 2002, "Year,YEAR,Notes\n2002,2002,lost\n"),
    (5, 2002, "\n\nNotes,Year\n"), (6, 2002, ""), (7, 2002, None),
]


def number(text):
    return re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", text, re.A)


def type_of(text):
    if re.fullmatch(r"[+-]?\d+", text, re.A) and -(2**63) <= int(text) < 2**63:
        return "bigint"
    return "double" if number(text) else "boolean" if text.lower() in ("true", "false") else "string"


@pytest.mark.parametrize("folder", [None, "sf0.001", "odd"])
def test_table_without_schema(spark, data_root, scratch, folder):
    files = read_table(spark, f"{data_root}/{folder}", "csv_files") if folder else spark.createDataFrame(TEXTS, FILES)
    has, values, rejected = Counter(), {}, Counter()
    for f in files.collect():
        parsed = read_plainly(f.text or "")
        if not parsed:
            continue
        names = [n.lower() for n in parsed[0]]
        collide = len(set(names)) < len(names)
        if not collide:
            has.update(names)
        for record in parsed[1:]:
            if collide or len(record) > len(names):
                rejected["header_collision" if collide else "extra_fields"] += 1
                continue
            for i, name in enumerate(names):
                values.setdefault(name, []).append(record[i] if i < len(record) and record[i] not in MISSING_TOKENS else None)
    expected = {}
    for name in has:
        texts = values.get(name, [])
        there = [t for t in texts if t is not None]
        kinds = {type_of(t) for t in there}
        whole = all(re.fullmatch(r"[+-]?\d+", t, re.A) for t in there)
        if not there:
            kind = "double"
        elif kinds == {"bigint"} and len(there) == len(texts):
            kind = "bigint"
        elif kinds <= {"bigint", "double"} and not (whole and "double" in kinds):
            kind = "double"
        else:
            kind = "boolean" if kinds == {"boolean"} and len(there) == len(texts) else "string"
        convert = {"bigint": int, "double": float, "boolean": str.lower, "string": str}[kind]
        expected[name] = (kind, has[name], len(there), len({convert(t) for t in there}))
    found = load_without_schema(files, f"{scratch}/table", f"{scratch}/quarantine")
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert dict(spark.read.parquet(f"{scratch}/table").dtypes) == {n: e[0] for n, e in expected.items()}
    reasons = spark.read.parquet(f"{scratch}/quarantine").groupBy("reason").agg(F.count("*")).collect()
    assert dict(reasons) == rejected
