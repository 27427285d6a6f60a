"""Text operators against literal versions on small rows, odd ones included."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from layerflow.llm import decontamination, language_model, minhash, packing, secrets, sharding

LONG = "the same long text goes on and on with many different words such as apple pear plum cherry and quince"
TEXTS = [None, "", "  \n\t ", "word", "Word", "one two three four", LONG, LONG.upper(), LONG + " more", "é ü\u3000ß\x85x " * 3, LONG * 300, LONG]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a column whose name clashes with what operators add."""
    return spark.createDataFrame(
        [(i, text, "en", "site", len(text or ""), "own") for i, text in enumerate(TEXTS)],
        "doc_id long, text string, lang string, source string, n_chars int, marks string",
    ).repartition(2)


def lowered(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def test_contamination_hits_whole_windows_only(spark, docs):
    items = [("a", " ".join(LONG.split()[2:17])), ("a", " ".join(LONG.split()[2:17])), ("b", "Word"), ("c", None), ("d", "?!")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = decontamination.mark_passages(docs, benchmark, "found").select(
        "doc_id", "found", decontamination.is_contaminated("found").alias("bad")
    )
    found = {r.doc_id: r for r in rows.collect()}
    assert found[0].found.n_words == 0 and not found[0].bad
    assert found[3].found["items"] == ["b"] and found[4].bad
    assert found[6].found.hits == [[2, 17]] and found[6].bad and found[7].bad
    assert found[9].found.hits == []
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2, 5, 9}
    cut = {r.doc_id: r.text for r in decontamination.cut_passages(docs, benchmark).collect()}
    assert cut[6].split() == LONG.split()[:2] + LONG.split()[17:] and cut[0] is None


def test_benchmark_items_without_id_count(spark, docs):
    benchmark = spark.createDataFrame([(None, " ".join(LONG.split()[2:17]))], "item_id string, text string")
    found = {r.doc_id: r.found for r in decontamination.mark_passages(docs, benchmark, "found").select("doc_id", "found").collect()}
    assert found[6].hits == [[2, 17]] and found[6]["items"] == []


def test_benchmark_in_blocks_gives_the_same_hits(spark, docs, monkeypatch):
    items = [(str(i), " ".join(LONG.split()[i : i + 13])) for i in range(6)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    whole = sorted(decontamination.mark_passages(docs, benchmark, "found").select("doc_id", "found").collect())
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 150)
    assert sorted(decontamination.mark_passages(docs, benchmark, "found").select("doc_id", "found").collect()) == whole


def test_secrets_are_found_and_hidden(spark):
    # Made-up credentials.
    random = "q8Zk29xLQmT4vB7nW0pRsY6cUe"
    texts = [f"password: {random} end", "é AKIAABCDEFGHIJKL", "a" * 40, f"see {random} here", "token = short", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    samples = [(random[::-1], True), ("7bX2mQ9tL4vZ8cK1wR5yN3", True)] * 20 + [("internationalization", False), ("configurationmanager", False)] * 50
    model = secrets.train(spark.createDataFrame(samples, "value string, random boolean"))
    found = {r.doc_id: [tuple(s) for s in r.found] for r in secrets.find_secrets(docs, model, "found").collect()}
    assert found[0] == [("assign", 0, 36)] and found[1] == [("access", 2, 18)] and found[2] == [("hex", 0, 40)]
    assert found[3] == [("random", 4, 30)] and found[4] == found[5] == found[6] == []
    hidden = {r.doc_id: r.text for r in secrets.redact(docs, model).collect()}
    assert hidden[0] == "[SECRET] end" and hidden[3] == "see [SECRET] here" and hidden[5] is None and hidden[4] == texts[4]


def test_secrets_inside_longer_strings_are_found(spark):
    # Made-up credentials.
    random = "q8Zk29xLQmT4vB7nW0pRsY6cUe"
    path = "internationalization/configurationmanager/" * 6
    texts = [f"é {path}{random}", f"é AKIAABCDEFGHIJKL/{random}", path]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    samples = [(random[::-1], True), ("7bX2mQ9tL4vZ8cK1wR5yN3", True)] * 20
    samples += [("internationalization/configurationmanager", False), ("configurationmanager/internationalization", False)] * 50
    model = secrets.train(spark.createDataFrame(samples, "value string, random boolean"))
    hidden = {r.doc_id: r.text for r in secrets.redact(docs, model).collect()}
    assert hidden[0] == f"é {path}[SECRET]" and hidden[2] == path
    assert hidden[1].startswith("é [SECRET]") and not set(random[:8]) & set(hidden[1].replace("[SECRET]", ""))


def test_packing_is_an_exact_round_trip(docs):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_str(packing.tokenizer_file())
    rows = packing.pack(docs, packing.tokenizer_file()).collect()
    for doc_id, text in enumerate(TEXTS):
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc_id)
        ids = np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist()
        assert ids == exact.encode(text or "", add_special_tokens=False).ids + [0]
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        size = sum(length for _, length in own)
        assert [offset for offset, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert size <= 1024 and size & (size - 1) == 0


def test_near_duplicates_match_brute_force(docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs).collect()}
    sets = {}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    assert found == {i: (len(sets[i]), parent[i]) for i in sets}
    assert minhash.drop_near_duplicates(docs).columns == docs.columns


def test_near_duplicate_blocks_lose_no_link(spark, monkeypatch):
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(minhash, "BLOCK_ROWS", 8)
    assert {r.component_id for r in minhash.near_duplicates(docs).collect()} == {0}


def test_shards_are_equal_and_keep_linked_rows_together(spark):
    rows = [(i, i % 7 if i < 210 else None) for i in range(1003)]
    found = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, link long")).collect()
    by_shard = {s: sorted(r.slot for r in found if r["shard"] == s) for s in range(8)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert {len(slots) for slots in by_shard.values()} == {125, 126}
    homes = [len({r["shard"] for r in found if r.link == link}) for link in range(7)]
    assert sum(homes) <= 9


def test_word_scores_match_plain_counts(spark, docs):
    held = docs.withColumn("held_out", docs.doc_id == 8)
    counts = language_model._word_counts(held.filter("not held_out"))
    rows = {r.doc_id: r for r in language_model.score(held, language_model.train(held, counts)).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lowered(text)), None] for i, text in enumerate(TEXTS)}
    seen = Counter(word for i, words in tokens.items() if i != 8 for word in words)
    total = seen.total()
    for i, words in tokens.items():
        want = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words)
        assert rows[i].base_score == pytest.approx(want) and rows[i].n_tokens == len(words)
        assert rows[i].n_known == sum(seen[w] > 0 for w in words) and rows[i].score < 0


def test_rare_pairs_keep_their_own_probability_in_a_large_corpus(spark):
    filler = [(i, " ".join(["often"] * 10_000), False) for i in range(300)]
    rare = [(1000 + i, text, False) for i in range(10) for text in ("red apple", "green pear")]
    asked = [(2000, "red apple", True), (2001, "red pear", True)]
    docs = spark.createDataFrame(filler + rare + asked, "doc_id long, text string, held_out boolean")
    counts = language_model._word_counts(docs.filter("not held_out"))
    scores = {r.doc_id: r.score for r in language_model.score(docs, language_model.train(docs, counts)).collect()}
    assert scores[2000] > scores[2001] + 0.5


def test_held_out_texts_teach_the_language_model_nothing(spark):
    known = [(i, f"red apple {i % 7} green pear {i % 5}", False) for i in range(100)]

    def score_of_known(held_text):
        docs = spark.createDataFrame([*known, *((1000 + i, held_text, True) for i in range(50))], "doc_id long, text string, held_out boolean")
        counts = language_model._word_counts(docs.filter("not held_out"))
        rows = language_model.score(docs, language_model.train(docs, counts)).filter("not held_out").collect()
        return [r.score for r in sorted(rows)]

    assert score_of_known("red apple 1 green pear 1") == pytest.approx(score_of_known("pear red 3 3 unknown apple"), rel=1e-12)


@pytest.mark.parametrize("run", [minhash.near_duplicates, lambda d: packing.pack(d, packing.tokenizer_file())])
def test_empty_table(docs, run):
    assert run(docs.limit(0)).count() == 0


def test_checksum_of_an_id_is_unsigned(spark):
    from layerflow.llm.tables import id_remainder

    frame = spark.range(50)
    assert [r[0] for r in frame.select(id_remainder(frame.id, 10)).collect()] == [zlib.crc32(str(i).encode()) % 10 for i in range(50)]


def test_special_tokens_in_a_text_get_their_own_id(spark):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_str(packing.tokenizer_file())
    text = "one <|endoftext|> two<|endoftext|>"
    rows = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), packing.tokenizer_file()).collect()
    ids = [i for r in sorted(rows, key=lambda r: r.start) for i in np.frombuffer(r.ids, "<u4").tolist()]
    special = exact.token_to_id("<|endoftext|>")
    assert ids == exact.encode(text, add_special_tokens=False).ids + [0] and ids.count(special) == 2
