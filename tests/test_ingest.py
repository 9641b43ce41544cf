"""Source files to tables, against a plain reading of the same lines in Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from compare import diff, norm
from sigframe import schema as S
from sigframe.plans import ingest_jobs
from sigframe.sources.line_tables import parse_lines
from sigframe.sources.text_files import NA_TOKENS

JOBS = {
    "sample_lines": (ingest_jobs.ingest_sample_files, S.SAMPLE_INFO, 0),
    "pert_lines": (ingest_jobs.ingest_perturbation_files, S.PERT_INFO, 0),
    "drug_lines": (ingest_jobs.ingest_drug_files, S.DRUG_INFO, 9),
}


def fields_of(line: str) -> list[str]:
    """Fields of a line, one character at a time."""
    out, at = [], 0
    while True:
        end, text = at + 1, []
        closed = False
        if line[at : at + 1] == '"':
            while end < len(line):
                if line[end] != '"':
                    text.append(line[end])
                elif line[end : end + 2] == '""':
                    text.append('"')
                    end += 1
                else:
                    closed = line[end + 1 : end + 2] in ("", "\t")
                    break
                end += 1
        if closed:
            out.append("".join(text))
            at = end + 1
        else:
            stop = line.find("\t", at)
            stop = len(line) if stop < 0 else stop
            out.append(line[at:stop])
            at = stop
        if at >= len(line):
            return out
        at += 1


def expected(lines, schema, preamble):
    files, rows, bad = defaultdict(list), [], set()
    for file, number, line in sorted(lines, key=lambda r: r[1]):
        files[file].append((number, line.removesuffix("\r") if preamble else line))
    for file, body in files.items():
        header = fields_of(body[preamble][1])
        for number, line in body[preamble + 1 :]:
            if not line:
                continue
            values = fields_of(line)
            row = {n: v for n, v in zip(header, values, strict=False) if v not in NA_TOKENS}
            fits = len(values) <= len(header)
            for name, pattern, kind in (
                ("pert_dose", r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", float),
                ("pert_time", r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", float),
                ("is_touchstone", r"[+-]?\d+", int),
            ):
                if name in row:
                    fits &= bool(re.fullmatch(pattern, row[name]))
                    row[name] = kind(row[name]) if fits else None
            if fits:
                rows.append(norm(tuple(number if c == "line_no" else row.get(c) for c in schema.names)))
            else:
                bad.add((file, number))
    return Counter(rows), bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_files_become_tables(spark, data_root, scratch, name, folder):
    job, schema, preamble = JOBS[name]
    data_dir = os.path.join(data_root, folder)
    rows = job(spark, data_dir, out_path=f"{scratch}/out")
    assert [(f.name, f.dataType) for f in rows.schema] == [(f.name, f.dataType) for f in schema]
    lines = [(r.file, r.line_id, r.line) for r in spark.read.parquet(f"{data_dir}/{name}.parquet").collect()]
    want, bad = expected(lines, schema, preamble)
    got = Counter(norm(tuple(r)) for r in rows.collect())
    assert got == want, diff(got, want)
    rejected = ingest_jobs.read_quarantine(spark, f"{scratch}/out").collect()
    assert sorted((r.file, r.line_id) for r in rejected) == sorted(bad)
    assert all(r.reason and r.line for r in rejected)


def test_drug_files_in_latin_1(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    files = defaultdict(list)
    for r in spark.read.parquet(f"{data_dir}/drug_lines.parquet").orderBy("line_id").collect():
        files[r.file].append(r.line)
    os.mkdir(f"{scratch}/files")
    for name, lines in files.items():
        with open(f"{scratch}/files/{name}", "wb") as f:
            f.write("".join(line + "\n" for line in lines).encode("ISO-8859-1"))
    from_text = ingest_jobs.ingest_drug_files(spark, data_dir, files=f"{scratch}/files").drop("line_no")
    from_table = ingest_jobs.ingest_drug_files(spark, data_dir).drop("line_no")
    assert any("é" in str(r) or "ï" in str(r) or "ü" in str(r) or "ö" in str(r) for r in from_text.collect())
    assert Counter(map(tuple, from_text.collect())) == Counter(map(tuple, from_table.collect()))


def test_fields_missing_tokens_and_rejected_lines(spark):
    # Made-up lines: every missing-value text in a text column and in a column of numbers, and odd quotes.
    header = "pert_dose\tother\tcell_id\tpert_iname"
    lines = [header] + [f"{t}\tx\t{t}" for t in NA_TOKENS] + [f'"{t}"\t\t"{t}"\tn' for t in NA_TOKENS]
    odd = ['1.5e1\t\t"a\tb ""c"""\t5"', '.5\t\t"a"b\t"x', "-666\t\t-666", "5.", "1\t2\t3\t4\t5", "10 um", "inf", "1e", "", " "]
    rows = [("a", i, line) for i, line in enumerate(lines + odd)] + [("b", 900, "cell_id"), ("b", 901, "MCF7"), ("c", 950, "")]
    schema = S._struct(("pert_dose", S.DBL), ("cell_id", S.STR), ("pert_iname", S.STR))
    table = spark.createDataFrame(rows, "file string, line_id long, line string").repartition(5)
    found = {r.line_id: r for r in parse_lines(table, schema).collect()}
    n = len(NA_TOKENS)
    assert all(found[i][3:] == (None, None, None, None if i <= n else "n") for i in range(1, 2 * n + 1))
    good = [found[i][3:] for i in range(2 * n + 1, 2 * n + 5)]
    assert good == [(None, 15.0, 'a\tb "c"', '5"'), (None, 0.5, '"a"b', '"x'), (None, -666.0, "-666", None), (None, 5.0, None, None)]
    assert found[2 * n + 5].reason == "more fields than the header"
    assert [found[2 * n + k].reason for k in (6, 7, 8, 10)] == ["pert_dose is no number"] * 4
    assert 2 * n + 9 not in found and found[901].cell_id == "MCF7" and 950 not in found
