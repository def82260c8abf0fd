"""The audit of filter orders against removing documents step by step."""

from __future__ import annotations

from itertools import permutations

from panelcast.llm.filter_audit import audit_filters

LONG = " ".join(f"word{i}" for i in range(200))
# (file, doc_id, text, source): copies with smaller ids come in later files
DOCS = [
    (0, 50, LONG, "a"), (0, 51, LONG, "b"), (0, 9, "SHORT", None), (0, 8, None, "a"), (0, 60, "x " * 300, "b"),
    (1, 20, LONG, "b"), (1, 21, "cost $5", "a"), (1, 7, "", "b"), (1, 61, "x " * 300, "b"),
    (2, 3, LONG, "a"), (2, 3, LONG, "a"), (2, 22, "cost $5", "a"), (2, None, LONG, "a"), (2, 30, LONG + " new", ""), (2, 31, "long" * 50000, "a"),
]
LABELS = [(50, True, False), (21, False, True), (22, True, None), (30, True, False), (3, True, True), (3, None, True)]


def failures(text, doc_id, smallest):
    words = text.split()
    checks = [
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
        any(c in "#$%&*|" for c in text), doc_id > smallest[text],
    ]
    return {letter for letter, fails in zip("ABCDE", checks) if fails}


def step_by_step(docs, labels):
    docs = [(i if i is not None else float("inf"), t or "", s or "") for _, i, t, s in docs]
    smallest = {t: min(i for i, u, _ in docs if u == t) for _, t, _ in docs}
    good, toxic = ({i for i, *marks in labels if marks[k]} for k in (0, 1))
    rows = {}
    for part in {s for *_, s in docs}:
        failed = [(i, failures(t, i, smallest)) for i, t, s in docs if s == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = failed
            for step, f in enumerate(order, 1):
                removed = [(i, x) for i, x in left if f in x]
                kept = [(i, x) for i, x in left if f not in x]
                redundant = sum(f in x for _, x in failed) - len(removed)
                removed_by[f] += len(removed)
                rows[part, "".join(order), step] = [
                    len(kept), len(removed), redundant, sum(x == {f} for _, x in failed), sum(i in good for i, _ in removed), sum(i in toxic for i, _ in removed),
                ]
                left = kept
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                rows[part, "".join(order), step].append(removed_by[f])
    return rows


def test_equals_removing_step_by_step_whatever_the_batches(spark, tmp_path):
    schema = "doc_id bigint, text string, source string, cell string"
    for file in range(3):
        rows = [(i, t, s, "other") for f, i, t, s in DOCS if f == file]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    labels = spark.createDataFrame(LABELS, "doc_id bigint, good boolean, toxic boolean")
    expected = step_by_step(DOCS, LABELS)
    for size in (1, 10):
        got = audit_filters(spark, str(tmp_path / "docs"), labels, files_per_batch=size).collect()
        assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == expected and len(got) == len(expected)


def test_goes_on_with_files_that_arrived_since(spark, tmp_path):
    schema, labels = "doc_id bigint, text string, source string", spark.createDataFrame(LABELS, "doc_id bigint, good boolean, toxic boolean")
    for file in range(3):
        spark.createDataFrame([d[1:] for d in DOCS if d[0] == file], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
        got = audit_filters(spark, str(tmp_path / "docs"), labels, out_dir=str(tmp_path / "audit")).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == step_by_step(DOCS, LABELS)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, source string").write.parquet(str(tmp_path / "none"))
    labels = spark.createDataFrame([], "doc_id bigint, good boolean, toxic boolean")
    assert audit_filters(spark, str(tmp_path / "none"), labels).collect() == []
