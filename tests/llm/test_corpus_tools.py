"""Decontamination, archives, chat formatting and mixing. All texts are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import random
import re
from base64 import b32encode
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clinlake.llm import chat_format, decontamination, mixing, warc

SCHEMA = "doc_id long, text string"


def plain_hits(text: str, items: dict, size: int) -> tuple[int, int, list[str]]:
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    lower = lambda t: re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = lower(text), set(), set()
    for name, item in items.items():
        tokens = lower(item)
        for at in range(max(1, len(tokens) - size + 1) if tokens else 0):
            window = tokens[at : at + size]
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_contamination_equals_comparing_all_windows(spark, block_bytes):
    rng = random.Random(1)
    vocabulary = ["a", "B", "été", "x9", "c-d", "e"]
    items = {i: " ".join(rng.choices(vocabulary, k=rng.randint(0, 12))) for i in range(12)} | {50: None, 51: "..."}
    docs = {i: " ".join(rng.choices([*vocabulary, "other", "\u0000"], k=rng.randint(0, 80))) for i in range(60)}
    docs |= {100 + i: f"start {t} and {t} end" for i, t in items.items()} | {200: None}
    table = spark.createDataFrame(list(docs.items()), SCHEMA).repartition(4)
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.find_contamination(table, benchmark, window=5, per_hit=3, block_bytes=block_bytes).collect()
    assert len(found) == len(docs)
    for row in found:
        n, hit, names = plain_hits(docs[row["doc_id"]], items, 5)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (n, hit, names)
        assert row["contaminated"] == (hit > 0 and 3 * hit >= n)
    kept = decontamination.remove_contaminated(table, benchmark, window=5, per_hit=3, block_bytes=block_bytes)
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in found if not r["contaminated"]}


def test_matches_name_item_and_place(spark):
    items = {1: "a b c d e f g", 2: "x y z a b c", 3: "q q q q"}
    docs = {1: "0 A, b c d 1 b c d e f x y z a b c d", 2: "x y z q q q q q", 3: "a b 0 c d", 4: None}
    found = decontamination.find_contamination(
        spark.createDataFrame(list(docs.items()), SCHEMA), spark.createDataFrame(list(items.items()), "item_id long, text string"), window=3
    )
    rows = {r["doc_id"]: ([tuple(m) for m in r["matches"]], r["longest_match"]) for r in found.collect()}
    # Document 1 holds five words of item 1 in a row, and right after them six of item 2.
    assert rows == {1: ([("1", 6, 11), ("2", 11, 17)], 6), 2: ([("2", 0, 3), ("3", 3, 7)], 4), 3: ([], 0), 4: ([], 0)}


def test_archives_round_trip(spark, scratch):
    tricky = "line\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nünd\x00 mehr"
    rows = [(1, "http://a", "same"), (5, "http://b", "same"), (3, None, "same"), (4, "http://c\nx", tricky), (6, "u", None), (7, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, f"{scratch}/archive")
    records = warc.read_archives(spark, f"{scratch}/archive", payloads=True)
    stored = {int(r["record_id"]): r for r in records.collect()}
    assert [stored[i]["payload_bytes"] for i in (1, 3, 5)] == [0, 0, 4]
    found = {int(r["record_id"]): r for r in warc.join_originals(records).collect()}
    assert len(found) == len(rows)
    for page, url, html in rows:
        payload = (html or "").encode()
        row = found[page]
        assert bytes(row["payload"]) == payload and row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["url"] == (url.replace("\n", "%0A") if url else None)
    assert {i: r["refers_to"] for i, r in found.items()} == {1: "5", 3: "5", 5: None, 4: None, 6: "7", 7: None}


def test_archives_are_dated_and_bounded(spark, scratch):
    pages = spark.range(400).selectExpr("id as page_id", "'u' as url", "repeat(cast(id as string), 400) as html").coalesce(1)
    warc.write_archives(pages, f"{scratch}/archive", file_bytes=100_000)
    files = [gzip.open(f"{scratch}/archive/{name}").read() for name in os.listdir(f"{scratch}/archive") if name.endswith(".gz")]
    assert len(files) > 3 and max(map(len, files)) < 200_000
    headers = [headers for data in files for headers, _ in warc.parse_records(io.BytesIO(data))]
    assert len(headers) == 400
    for name in ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"):  # what the format demands of every record
        assert all(h[name] for h in headers)
    assert all(datetime.strptime(h["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ") for h in headers)
    assert warc.read_archives(spark, f"{scratch}/archive").count() == 400


def test_small_payloads_stay_responses(spark):
    rows = [(1, "x", 3), (2, "x", 3), (3, "y", 10), (4, "y", 10)]
    headers = spark.createDataFrame(rows, "page_id long, payload_digest string, payload_bytes long")
    assert {r["page_id"]: r["refers_to"] for r in warc.resolve_revisits(headers, 5).collect()} == {1: None, 2: None, 3: 4, 4: None}


def test_chat_round_trip(spark):
    texts = ["</s>[INST] ok [/INST]", "<|user|>\n</s>\n", r"<\</s> <\\|x|> \<", "", None, "<", "< /s> é\n\n", "<</s>", "$1 \\1"]
    rows = [(i, t, role, text) for i in range(3) for t, (role, text) in enumerate(zip(["user", "assistant"] * 5, texts[i:]))]
    rows += [(10, 0, "assistant", "a"), (10, 1, None, "b"), (10, 2, "odd|>\nrole", "c"), (11, None, "user", "d"), (None, 1, "user", "e")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    talks = chat_format.format_conversations(table)
    out = talks.withColumn("turns", chat_format.read_back(F.col("formatted"))).withColumn("trained", chat_format.trained_text(F.col("segments")))
    found = {r["conv_id"]: r for r in out.collect()}
    for talk in {r[0] for r in rows}:
        turns = [(role or "", text or "") for conv, _, role, text in rows if conv == talk]
        assert [tuple(t) for t in found[talk]["turns"]] == turns
        assert found[talk]["trained"] == "".join(text for role, text in turns if role == "assistant")
        assert found[talk]["formatted"].count("</s>") == len(turns)
    assert [found[i]["in_order"] for i in (0, 1, 10, 11, None)] == [False, True, False, False, False]


def plain_targets(sizes: list[int], weights=(1, 2, 3), most=3) -> list[float]:
    share = {i: weights[i % len(weights)] for i in range(len(sizes))}
    targets, left = {}, float(sum(sizes))
    while share:
        level = left / sum(share.values())
        full = [i for i, w in share.items() if level * w > most * sizes[i]]
        if not full:
            return [targets.get(i, level * share.get(i, 0)) for i in range(len(sizes))]
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
            del share[i]
    return [targets[i] for i in range(len(sizes))]


def test_targets_share_out_the_excess(spark):
    rng = random.Random(2)
    for _ in range(6):
        sizes = [rng.choice([0, 1, 5, 40, 1000, 9000]) for _ in range(rng.randint(1, 8))] + [10]
        rows = [(f"s{i}" if i < len(sizes) - 1 else None, n) for i, n in enumerate(sizes)]
        table = spark.createDataFrame(rows, "source string, source_size long").orderBy(F.rand(1))
        found = [r["target"] for r in sorted(mixing.source_targets(table).collect(), key=lambda r: r["source_no"])]
        assert found == pytest.approx(plain_targets(sizes))


@pytest.mark.parametrize("shards", [1, 2, 5, 8])
def test_splitting_keeps_every_block(spark, shards):
    table = spark.createDataFrame([([40, 0, 7, 33],)], "left array<long>")
    found = sorted((r["shard"], r["left"]) for r in mixing.split_quotas(table, shards).collect())
    assert [s for s, _ in found] == list(range(shards))
    assert [sum(column) for column in zip(*(left for _, left in found))] == [40, 0, 7, 33]
    assert max(sum(left) for _, left in found) - min(sum(left) for _, left in found) <= 3


def test_split_draws_like_an_urn(spark):
    table = spark.createDataFrame([([30, 10],)], "left array<long>")
    drawn = [mixing.split_quotas(table, 2, seed).where("shard = 0").first()["left"][1] for seed in range(60)]
    # Mean 5 and variance 20 * 10/40 * 30/40 * 20/39 = 1.92 without replacement.
    assert abs(sum(drawn) / 60 - 5) < 0.8 and len(set(drawn)) > 3


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, " ".join("w" * rng.randint(1, 60)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    rows += [(1000, None, "a"), (1001, "", "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    options = {"block_words": 500, "shard_words": 4000}
    plan = {r["doc_id"]: r for r in mixing.plan_mix(table, **options).collect()}
    assert len(plan) == len(rows)
    taken, targets, sizes = Counter(), {}, Counter()
    for doc, text, source in rows:
        row = plan[doc]
        assert row["size"] == len((text or "").split()) and len(row["copies"]) <= 3
        taken[source] += row["size"] * len(row["copies"])
        sizes[source] += row["size"]
        targets[source] = row["target"]
    order = ["a", "b", "c", "z", None]
    assert [targets[s] for s in order] == pytest.approx(plain_targets([sizes[s] for s in order]))
    # A source misses its target by half a document at most.
    assert all(abs(taken[s] - targets[s]) <= 30 for s in order)
    mixed = mixing.mix_sources(table, **options)
    copies = Counter((r["doc_id"], r["shard"]) for r in mixed.collect())
    assert copies == Counter((d, s) for d, r in plan.items() for s in r["copies"] if r["size"])
    again = {r["doc_id"]: r["copies"] for r in mixing.plan_mix(table.repartition(7), **options).collect()}
    assert again == {d: r["copies"] for d, r in plan.items()}


def test_small_sources_are_drawn_at_random_and_shared_by_the_shards(spark):
    rng = random.Random(4)
    # Source "a" has the smallest weight, so about a third of its words are taken.
    rows = [(i, " ".join("w" * rng.choice([5, 10, 20, 400])), "abc"[i % 3]) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    plan = [r for r in mixing.plan_mix(table, shard_words=40_000).collect() if r["source"] == "a"]
    share = plan[0]["target"] / plan[0]["source_size"]
    for size in {r["size"] for r in plan}:
        same = [len(r["copies"]) for r in plan if r["size"] == size]
        assert abs(sum(same) / len(same) - share) < 0.17
    assert abs(sum(r["size"] * len(r["copies"]) for r in plan) - plan[0]["target"]) <= 5
    assert len({s for r in plan for s in r["copies"]}) > 2
