"""The filter audit against filters applied one after the other."""

from __future__ import annotations

import re
from itertools import permutations

from layerflow.llm import filter_audit


def fails(rows):
    """Per document the filters that it fails, each tested on its own."""
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found.append(
            {
                name
                for name, failed in {
                    "A": len(words) < 100,
                    "B": 100 * len(set(words)) < 80 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                    "D": re.search("[#$%&*|]", text) is not None,
                    "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows),
                }.items()
                if failed
            }
        )
    return found


def plain_audit(rows, good, toxic):
    failed = fails(rows)
    result, shapley = {}, {}
    for part in {lang or "" for *_, lang in rows}:
        docs = [(i, f) for (i, _, lang), f in zip(rows, failed, strict=True) if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                redundant = sum(name in f for _, f in docs) - len(gone)
                left = [(i, f) for i, f in left if name not in f]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                figures = (len(left), len(gone), redundant, sum(f == {name} for _, f in docs))
                result[part, "".join(order), step] = (*figures, sum(i in good for i in gone), sum(i in toxic for i in gone))
    return {key: (*figures, shapley[key[0], key[1][key[2] - 1]]) for key, figures in result.items()}


def test_audit_matches_filters_applied_in_turn(spark):
    plain = " ".join(f"word{i}" for i in range(120))
    texts = [plain, plain + " #", " ".join(["again"] * 150), "SHOUT " * 130, "short", "", None, " é" * 60, "\n" + plain + "\t\v", "a " * 400_000, "A$b"]
    rows = [(i, texts[i % len(texts)], ["en", "de", None, "", "fr"][i % 5]) for i in range(66)]
    rows += [(None, plain, "en"), (3, texts[3], "en"), (3, texts[3], "en")]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(50)] + [(2, 0, None), (2, 1, 1), (None, 1, 1), (999, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 part", "2 mask", "3 digest").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit(filter_audit.failure_masks(docs, marks)).collect()
    good, toxic = ({i for i, *values in labels if i is not None and values[at] == 1} for at in (0, 1))
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == plain_audit(rows, good, toxic)
    assert len(found) == 4 * 120 * 5


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.failure_masks(docs, labels)).count() == 0
