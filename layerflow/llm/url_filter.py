"""Judge web pages by their address alone.

Rules for hosts and paths decide first. The method decides the rest: host
names are split into words by the most probable segmentation under a unigram
model, and multinomial naive Bayes scores the words of host and path. The
unigram model counts the words of all pages; naive Bayes learns from the
pages that rules decide.

A host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
its A-Z lower-cased; the path follows up to ``?``, ``#`` or the end. An address
that is NULL or has no ``://`` has neither and is judged by the prior alone.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from layerflow.llm.tables import read_table, staged, with_array
from layerflow.llm.words import ALPHANUMERIC, column_words

ALLOW, BLOCK = "allow", "block"
#: Host and path prefix -> verdict.
RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
#: Characters of the longest word that the segmentation model knows: as many as a label of a host has at most.
LONGEST_WORD = 63
#: Substrings that go to Spark at once.
SUBSTRINGS = 50_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a domain above it whose path starts the path; else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def word_counts(texts: DataFrame, text: str) -> DataFrame:
    """(word, n) for every word of all texts with at most ``LONGEST_WORD`` characters."""

    def count(batches):
        for batch in batches:
            words = Counter()
            for _, found in column_words(batch.column(0), ALPHANUMERIC):
                raw = found.text.tobytes()
                words.update(raw[a:b] for a, b in zip(found.starts.tolist(), found.ends.tolist(), strict=True))
            kept = [(word, n) for word, n in ((w.decode(errors="replace"), n) for w, n in words.items()) if len(word) <= LONGEST_WORD]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], names=["word", "n"]
            )

    counts = texts.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return staged(counts, "urls")


def segment(name: str, words: dict[str, int], total: int) -> list[str]:
    """The most probable split of a name into words; an unknown word is ten times rarer for each letter."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        choices = []
        for start in range(max(0, end - LONGEST_WORD), end):
            word = name[start:end]
            score = math.log(words[word] / total) if word in words else -math.log(total) - math.log(10) * len(word)
            choices.append((best[start][0] + score, start))
        best.append(max(choices))
    parts, end = [], len(name)
    while end:
        parts.append(name[best[end][1] : end])
        end = best[end][1]
    return parts[::-1]


def _address_names(pages: DataFrame) -> DataFrame:
    """Pages (…, host, path) with ``names``: every run of letters and digits of both, after the word host or path."""
    places = pages.columns.index("host"), pages.columns.index("path")

    def split(batches):
        for batch in batches:
            rows = []
            for host, path in zip(*(batch.column(place).to_pylist() for place in places), strict=True):
                found = ["host " + name for name in re.findall(r"[^\W_]+", host)]
                rows.append(found + ["path " + name for name in re.findall(r"[^\W_]+", path.lower())])
            yield with_array(batch, "names", pa.array(rows, pa.list_(pa.string())))

    return pages.mapInArrow(split, StructType([*pages.schema.fields, StructField("names", ArrayType(StringType()))]))


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, parts) for distinct names (name), given (word, n) of all words; numbers count by their length only.

    Each name meets the counts of the words that it holds, so no task needs
    all words. Names travel as a hash; where two share one, each also gets the
    other's words, which it never looks up.
    """
    total = (counts.agg(F.sum("n")).first()[0] or 0) + 1

    def substrings(batches):
        keys, words = [], []

        def gathered():
            rows = pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(words, pa.string())], names=["key", "word"])
            keys.clear()
            words.clear()
            return rows

        for batch in batches:
            for key, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for at in range(0, 0 if name.isdigit() else len(name), LONGEST_WORD):
                    starts = range(at, min(at + LONGEST_WORD, len(name)))
                    new = {name[a:b] for a in starts for b in range(a + 1, min(len(name), a + LONGEST_WORD) + 1)}
                    keys += [key] * len(new)
                    words += new
                    if len(keys) > SUBSTRINGS:
                        yield gathered()
        yield gathered()

    def parts(batches):
        for batch in batches:
            rows = []
            for name, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                known = {word["word"]: word["n"] for word in words or []}
                rows.append([f"<{len(name)} digits>"] if name.isdigit() else segment(name, known, total))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.string()))], names=["name", "parts"])

    keyed = names.select(F.xxhash64("name").alias("key"), "name")
    # Spark expects as few substrings as names and would broadcast them.
    held = keyed.mapInArrow(substrings, "key long, word string").hint("merge").join(counts, "word")
    held = held.groupBy("key").agg(F.collect_set(F.struct("word", "n")).alias("words"))
    return keyed.join(held, "key", "left").select("name", "words").mapInArrow(parts, "name string, parts array<string>")


def address_words(pages: DataFrame, counts: DataFrame) -> DataFrame:
    """Pages (…, host, path) with ``row``, a key of their own, and ``tokens``, the words of both."""
    named = staged(_address_names(pages).withColumn("row", F.monotonically_increasing_id()), "urls")
    single = named.select("row", F.explode("names").alias("place")).select(
        "row", F.substring("place", 1, 5).alias("side"), F.expr("substring(place, 6)").alias("name")
    )
    parts = staged(split_names(staged(single.select("name").distinct(), "urls"), counts), "urls")
    tokens = single.join(parts, "name").select("row", F.transform("parts", lambda part: F.concat("side", part)).alias("tokens"))
    tokens = tokens.groupBy("row").agg(F.flatten(F.collect_list("tokens")).alias("tokens"))
    return named.drop("names").join(tokens, "row", "left")


def bayes_scores(pages: DataFrame, row: str, tokens: str, label: str) -> DataFrame:
    """(row, score): log-odds of block over allow for every page, learned from the labelled ones.

    Counts are summed per word over all pages; no page is gathered with others.
    """
    labelled = pages.filter(F.col(label).isNotNull())
    blocked = F.when(F.col(label) == BLOCK, 1).otherwise(0)
    seen = labelled.select(F.explode(tokens).alias("token"), blocked.alias("blocked"))
    counts = staged(seen.groupBy("token").agg(F.sum("blocked").alias("b"), F.sum(1 - F.col("blocked")).alias("a")), "urls")
    size = counts.agg(F.count("*"), F.coalesce(F.sum("b"), F.lit(0)), F.coalesce(F.sum("a"), F.lit(0))).first()
    prior = labelled.agg(F.coalesce(F.sum(blocked), F.lit(0)), F.count("*")).first()
    start = math.log((prior[0] + 1) / (prior[1] - prior[0] + 1))
    weight = F.log((F.col("b") + 1) / (size[1] + size[0] + 1)) - F.log((F.col("a") + 1) / (size[2] + size[0] + 1))
    weights = staged(counts.select("token", weight.alias("weight")), "urls")
    evidence = pages.select(row, F.explode(tokens).alias("token")).join(weights, "token").groupBy(row).agg(F.sum("weight").alias("score"))
    return pages.select(row).join(evidence, row, "left").select(row, (F.coalesce("score", F.lit(0.0)) + start).alias("score"))


def judge(pages: DataFrame, counts: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """Rows of (page_id, url) with host, path, rule, score (of the method) and verdict, given (word, n) of all words."""
    parts = pages.select("page_id", host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn("ruled", F.lit(None).cast("string"))
    for rule, verdict in rules.items():
        ruled = ruled.withColumn("ruled", F.when(F.col("rule") == rule, verdict).otherwise(F.col("ruled")))
    split = staged(address_words(ruled, counts), "urls")
    method = F.when(F.col("score") > 0, BLOCK).otherwise(ALLOW)
    return split.join(bayes_scores(split, "row", "tokens", "ruled"), "row").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", method).alias("verdict"), "score"
    )


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page with its verdict."""
    pages = read_table(spark, sf_dir, "pages")
    visible = pages.select(F.regexp_replace("html", r"<[^>]*>", " ").alias("text"))
    return judge(pages.select("page_id", "url"), word_counts(visible, "text"), RULES)
