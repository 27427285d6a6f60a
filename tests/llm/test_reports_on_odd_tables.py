"""Corpus reports on tables with odd rows, against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

from layerflow.llm import decontamination, minhash, secrets, url_filter


def read(spark, folder, name, *columns):
    return [tuple(row) for row in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]


def lowered(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def test_contamination(spark, odd_dir):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    windows = defaultdict(set)
    for item, text in read(spark, odd_dir, "benchmark", "item_id", "text"):
        own = words(text)
        for at in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[at : at + 13])].add(item)
    lengths = {len(window) for window in windows}
    want = []
    for doc_id, text in read(spark, odd_dir, "documents", "doc_id", "text"):
        own, hit, items = words(text), set(), set()
        for length in lengths:
            for at in range(len(own) - length + 1):
                found = windows.get(tuple(own[at : at + length]))
                if found:
                    hit.update(range(at, at + length))
                    items |= found - {None}
        bad = bool(hit) and 20 * len(hit) >= len(own)
        want.append((doc_id, len(own), len(hit), len(items), digest(sorted(map(str, items))), bad))
    assert any(row[-1] for row in want)
    assert Counter(map(tuple, decontamination.contamination_report(spark, odd_dir).collect())) == Counter(want)


def test_secret_patterns(spark, odd_dir):
    value = r"([A-Za-z0-9+/_.=-]+)"
    assign = re.compile(rf"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?{value}""", re.I | re.A)
    found = {(r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256): r.spans for r in secrets.secret_report(spark, odd_dir).collect()}
    want = {}
    for doc_id, text in read(spark, odd_dir, "documents", "doc_id", "text"):
        text = text or ""
        spans = [
            [m.span() for m in assign.finditer(text) if len(m[2]) >= 8],
            [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
            [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
        ]
        listed = sorted((start, kind, end) for kind, own in enumerate(spans) for start, end in own)
        names = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in listed]
        want[doc_id, *map(len, spans), digest(names)] = names
    assert found.keys() == want.keys() and any(want.values())
    assert all(set(names) <= set(found[key].split(",")) for key, names in want.items())


def test_near_duplicates(spark, odd_dir):
    sets, holders = {}, defaultdict(list)
    for doc_id, text in read(spark, odd_dir, "documents", "doc_id", "text"):
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[doc_id] = {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set()
    for doc_id, own in sets.items():
        for shingle in own:
            holders[shingle].append(doc_id)
    component = {doc_id: doc_id for doc_id in sets}

    def root(doc_id):
        while component[doc_id] != doc_id:
            doc_id = component[doc_id]
        return doc_id

    for doc_id, own in sets.items():
        for other, shared in Counter(other for shingle in own for other in holders[shingle] if other < doc_id).items():
            if 100 * shared >= 85 * (len(own) + len(sets[other]) - shared):
                low, high = sorted((root(doc_id), root(other)))
                component[high] = low
    want = {(doc_id, len(own), root(doc_id), root(doc_id) == doc_id) for doc_id, own in sets.items()}
    assert not all(row[-1] for row in want)
    rows = minhash.near_duplicate_report(spark, odd_dir).select("doc_id", "n_shingles", "component_id", "kept")
    assert set(map(tuple, rows.collect())) == want


def test_addresses_and_rules(spark, odd_dir):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    want = Counter()
    for page_id, url in read(spark, odd_dir, "pages", "page_id", "url"):
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (lowered(parts[1]), parts[2]) if parts else ("", "")
        fitting = [
            rule for rule in rules if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/") :])
        ]
        rule = max(fitting, key=len, default=None)
        want[page_id, host, path, rule, rules.get(rule)] += 1
    rows = url_filter.judged_pages(spark, odd_dir).collect()
    assert {row.verdict for row in rows} <= {"allow", "block"}
    assert Counter((r.page_id, r.host, r.path, r.rule, r.verdict if r.rule else None) for r in rows) == want
