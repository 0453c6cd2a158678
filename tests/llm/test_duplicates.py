"""Line, substring and SimHash deduplication against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from clinlake.llm import components, line_dedup, simhash, substring_dedup

SCHEMA = "doc_id long, text string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def one_edit(rng: random.Random, line: list[str]) -> list[str]:
    at, kind = rng.randrange(len(line)), rng.choice(["add", "drop", "replace"])
    return line[:at] + ([] if kind == "drop" else ["new"]) + line[at + (kind != "add"):]


def distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_line_dedup_equals_comparing_all_lines(spark):
    rng = random.Random(1)
    base = [words(rng, n) for n in (3, 10, 10, 11, 12, 15, 30)] + [["the"] * 12]
    docs = []
    for doc in range(40):
        lines = []
        for _ in range(rng.randint(0, 6)):
            line = rng.choice(base)
            for _ in range(rng.choice([0, 0, 1, 2])):
                line = one_edit(rng, line)
            lines.append(line)
        docs.append(lines)
    expected, earlier = {}, []
    for doc, lines in enumerate(docs):
        kept = []
        for line in lines:
            if not any(line == e or min(len(line), len(e)) >= 10 and distance(line, e) <= 1 for e in earlier):
                kept.append("  ".join(line))
            earlier.append(line)
        expected[doc] = "\n".join(kept)
    table = spark.createDataFrame([(i, "\n".join("  ".join(x) for x in d)) for i, d in enumerate(docs)], SCHEMA)
    found = {r["doc_id"]: r["text"] for r in line_dedup.deduplicate_lines(table.repartition(5), min_words=10).collect()}
    assert found == expected


def test_one_edit_apart_is_word_distance():
    rng = random.Random(2)
    for _ in range(500):
        a = [w.encode() for w in rng.choices("xyz", k=rng.randint(1, 6))]
        b = [w.encode() for w in rng.choices("xyz", k=rng.randint(1, 6))]
        assert line_dedup.one_edit_apart(a, b) == (distance(a, b) <= 1)


def test_lines_without_words_stay(spark):
    table = spark.createDataFrame([(1, "a line\n\n \na line"), (2, "\na line\nanother"), (3, None), (4, "")], SCHEMA)
    rows = {r["doc_id"]: tuple(r)[1:] for r in line_dedup.deduplicate_lines(table).collect()}
    assert rows == {1: ("a line\n\n ", 2, 1), 2: ("\nanother", 2, 1), 3: (None, 0, 0), 4: ("", 0, 0)}


def test_chunks_follow_the_text_and_not_its_place():
    rng = random.Random(3)
    passage = " ".join(words(rng, 200)).encode()
    ends = substring_dedup.chunk_ends(passage)
    for before in (b"", b"x", b"something quite different stands here "):
        moved = [e - len(before) for e in substring_dedup.chunk_ends(before + passage)]
        assert [e for e in moved if e > 16] == [e for e in ends if e > 16]
    accents = ("é" * 500 + "ü" * 3).encode()
    for a, b in zip([0, *substring_dedup.chunk_ends(accents)], substring_dedup.chunk_ends(accents)):
        accents[a:b].decode()


def test_repeated_passages_are_cut_from_later_documents(spark):
    rng = random.Random(4)
    passages = [" ".join(words(rng, 60)) for _ in range(40)]
    clean = {i: " ".join(words(rng, 150)) for i in range(100, 140)}
    docs = [(i, f"{' '.join(words(rng, 40))} {p} {' '.join(words(rng, 30))}") for i, p in enumerate(passages)]
    later = [(i + 50, f"{' '.join(words(rng, 25))} {p} {' '.join(words(rng, 50))}") for i, p in enumerate(passages)]
    table = spark.createDataFrame(docs + later + list(clean.items()), SCHEMA).repartition(7)
    rows = {r["doc_id"]: r for r in substring_dedup.deduplicate_substrings(table).collect()}
    texts = dict(docs + later)
    assert all(rows[i]["text"] == t and not rows[i]["n_removed_chars"] and rows[i]["n_shared_chars"] for i, t in docs)
    assert all(rows[i]["text"] == t and not rows[i]["n_shared_chars"] for i, t in clean.items())
    caught = [i for i, _ in later if rows[i]["n_removed_chars"]]
    assert len(caught) == 40
    for i in caught:
        row = rows[i]
        assert len(row["text"]) + row["n_removed_chars"] == len(texts[i])
        # Only text of the passage is gone, and little of it is left.
        assert texts[i].startswith(row["text"][:100]) and texts[i].endswith(row["text"][-150:])
    assert sum(rows[i]["n_removed_chars"] for i in caught) > 0.8 * sum(map(len, passages))


def test_passages_of_fifty_words_have_enough_whole_chunks():
    rng = random.Random(10)
    missed = 0
    for _ in range(3000):
        passage = "".join(rng.choices("abcdefghij ", k=280)).encode()
        # The first 15 ends may depend on what stands before, and the last one is the text's.
        ends = [e for e in substring_dedup.chunk_ends(passage)[:-1] if e >= 16]
        missed += not ends or ends[-1] - ends[0] < 96
    assert missed <= 6


def test_documents_without_an_id_are_told_apart(spark):
    rng = random.Random(11)
    shared = " ".join(words(rng, 80))
    rows = [(None, f"{' '.join(words(rng, 40))}\n{shared}\n{' '.join(words(rng, 40))}") for _ in range(6)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    lines = line_dedup.deduplicate_lines(table).collect()
    assert sorted(r["n_removed_lines"] for r in lines) == [0, 1, 1, 1, 1, 1]
    passages = substring_dedup.deduplicate_substrings(table).collect()
    assert sum(r["n_removed_chars"] > 0 for r in passages) == 5
    # Chunks and lines are gathered per document, not for all that lack an id.
    assert substring_dedup.repeated_runs(table, 96).count() == 6


def test_every_cut_stands_in_an_earlier_text(spark, data_root):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    # Made up: texts put together from pieces of 40 bytes that each stand elsewhere, but never side by side.
    rng = random.Random(12)
    pieces = [" ".join(words(rng, 30))[:40] for _ in range(300)]
    docs |= {10**6 + i: " | ".join(rng.sample(pieces, 40)) for i in range(200)} | {10**7: "-" * 1000, 10**7 + 1: "-" * 300}
    table = spark.createDataFrame(list(docs.items()), SCHEMA).repartition(5)
    seen, n_cut = set(), 0
    for row in sorted(substring_dedup.deduplicate_substrings(table).collect(), key=lambda r: r["doc_id"]):
        text, left = docs[row["doc_id"]].encode(), row["text"].encode()
        own, known = {}, bytearray(len(text))
        for at in range(len(text) - 95):
            window = text[at : at + 96]
            if hash(window) in seen or own.setdefault(hash(window), at + 96) <= at:
                known[at : at + 96] = b"\1" * 96
        # What is left must hold every byte that no such passage covers, in order.
        rest = iter(left)
        assert all(byte in rest for byte, yes in zip(text, known) if not yes)
        assert len(text) - len(left) <= sum(known)
        n_cut += len(left) < len(text)
        seen.update(own)
    assert n_cut > 50


def test_exact_copy_is_emptied(spark):
    text = " ".join(words(random.Random(5), 100))
    rows = substring_dedup.deduplicate_substrings(spark.createDataFrame([(7, text), (3, text), (9, text)], SCHEMA)).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {3: text, 7: "", 9: ""}


def plain_fingerprint(text: str) -> int:
    tokens = text.encode().lower().split()
    shingles = [b" ".join(tokens[i : i + 4]) for i in range(max(1, len(tokens) - 3))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_fingerprints(spark):
    rng = random.Random(6)
    texts = ["", " \t", "One", "one two\tthree", "One Two three four", "ÀÉ été", *(" ".join(words(rng, n)) for n in (5, 50, 700))]
    assert [simhash.fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]
    # The same hash as Spark's own.
    row = spark.createDataFrame([("one two three four",)], "text string").select(F.xxhash64("text")).first()
    assert row[0] % 2**64 == xxhash.xxh64_intdigest(b"one two three four", 42)


def groups_of(marks: list[int], bits: int) -> dict[int, int]:
    group = {m: m for m in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (a ^ b).bit_count() <= bits and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("shard_size", [4, 4096])
def test_links_connect_all_near_fingerprints(spark, shard_size):
    rng = random.Random(7)
    marks = {0, 2**64 - 1}
    for _ in range(25):
        mark = rng.getrandbits(64)
        for _ in range(8):
            marks.add(mark)
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                mark ^= 1 << bit
    signed = [(m - 2**64 if m >> 63 else m,) for m in marks]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), 4, shard_size)
    assert all(((a ^ b) % 2**64).bit_count() <= 4 for a, b in links.collect())
    found = {r["node"] % 2**64: r["component"] % 2**64 for r in components.connected_components(links).collect()}
    expected = groups_of(list(marks), 4)
    for a in marks:
        for b in marks:
            assert (a == b or found.get(a, a) == found.get(b, b)) == (expected[a] == expected[b])


def test_components_of_a_long_chain(spark):
    chain = list(range(300))
    random.Random(8).shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:]), (1000, 1001), (1001, 1001)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {n: 0 for n in range(1, 300)} | {1001: 1000}


def test_near_duplicates_name_the_smallest_id(spark):
    rng = random.Random(9)
    text = words(rng, 400)
    near = [*text[:200], "other", *text[201:]]
    rows = [(9, " ".join(text)), (4, " ".join(near)), (5, " ".join(words(rng, 100))), (8, None), (6, ""), (7, " ".join(text).upper())]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(table).collect()}
    assert found == {9: 4, 4: 4, 7: 4, 5: 5, 8: 6, 6: 6}
    assert sorted(r["doc_id"] for r in simhash.keep_one_per_group(table).collect()) == [4, 5, 6]
