"""Spelling variants, token alignment and address filters. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from clinlake.llm import spelling, token_alignment, url_filter
from clinlake.llm.url_filter import PatternRule, SiteRule

SCHEMA = "doc_id long, text string"


def plain_spellings(docs: list[tuple]) -> dict[str, tuple]:
    counts = Counter()
    for name, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if name is None else name}:{run}".encode())
            counts[run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}

    def near(a: str, b: str) -> bool:
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    found = {}
    for word, n in counts.items():
        others = [w for w in counts if near(w, word)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 10 * n else None
        found[word] = [n, len(others), form, counts[form] if form else None]
    for word, row in found.items():
        root = word
        while found[root][2]:
            root = found[root][2]
        row.append(root)
    return {w: tuple(row) for w, row in found.items()}


def test_spellings_equal_comparing_all_words(spark):
    rng = random.Random(3)
    words = ["aabbaabb", "Aabbaab", "aabbaaÀ", "größere", "grössere", "abcdefg", "xbcdefg", "short"]
    docs = [(i, " ".join(rng.choices(words, [400, 30, 3, 40, 3, 4, 50, 9], k=rng.randint(0, 60)))) for i in range(120)]
    for letters in ("ab", "abc"):
        docs += [(None, "".join(rng.choices(letters, k=rng.randint(6, 9))) + ".") for _ in range(500)]
    docs += [(900, "aabbaacb " * 2), (901, "aabbaacb " * 40), (902, "aabbcacb " * 900), (903, None), (904, ""), docs[0]]
    found = spelling.group_spellings(spark.createDataFrame(docs, SCHEMA).repartition(5)).collect()
    rows = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found}
    assert len(rows) == len(found) and rows == plain_spellings(docs)
    assert any(row[4] not in (word, row[2]) for word, row in rows.items())


def test_cuts_don_t_depend_on_pieces():
    rng = np.random.default_rng(4)
    for size in (0, 1, 40):
        a, b = (np.unique(rng.integers(0, 90, size)) for _ in range(2))
        both = np.intersect1d(a, b)
        for piece in (1, 2, 7, 1000):
            cuts_a, cuts_b = token_alignment.common_cuts(a, b, piece)
            assert a[cuts_a - 1].tolist() == b[cuts_b - 1].tolist() == both.tolist()
            splits = token_alignment.split_merge(a, b, piece)
            assert all(abs(i + j - k * piece) <= 1 for k, (i, j) in enumerate(splits[:-1]))


ODD = ["été 日本語 text", "\u2581 piece", " two  spaces \t\n\n x", "</s> <|endoftext|> <0x41>", "a" * 3000, "🙂🙃" * 40, "\u0085x\u00a0y\u3000z\x1cq\u180ew",
       "it's HE'LL 123,456", "\x00\x01", "=" * 700, "ﬁ Å", None, "", " "]


def plain_alignment(docs: list[tuple]) -> dict[int, tuple]:
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    plain = [c for c in range(256) if 33 <= c < 127 or 161 <= c < 173 or c > 173]
    byte = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}
    groups, linked = {}, Counter()
    for name, text in docs:
        groups[name] = []
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        side_a = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in ids_a]
        side_b = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("\u2581", " ").encode()) for i in ids_b for p in [b.id_to_piece(i)]]
        if not text or any(b"".join(p for _, p in side) != f" {text}".encode() for side in (side_a, side_b)):
            continue
        while side_a:
            ga, gb = [side_a.pop(0)], [side_b.pop(0)]
            while (x := sum(len(p) for _, p in ga)) != (y := sum(len(p) for _, p in gb)):
                (ga if x < y else gb).append((side_a if x < y else side_b).pop(0))
            groups[name].append(([i for i, _ in ga], [i for i, _ in gb]))
        linked.update({(i, j) for ga, gb in groups[name] for i in ga for j in gb})
    best = {i: max(n for (k, _), n in linked.items() if k == i) for i in {i for i, _ in linked}}
    found = {}
    for name, own in groups.items():
        links = [(i, j) for ga, gb in own for i in ga for j in gb]
        text = ";".join(f"{','.join(map(str, ga))}|{','.join(map(str, gb))}" for ga, gb in own)
        found[name] = (
            sum(len(ga) for ga, _ in own), sum(len(gb) for _, gb in own), len(own), len(links),
            sum(linked[link] == best[link[0]] for link in links), sum(linked[link] for link in links),
            hashlib.sha256(text.encode()).hexdigest() if own else "",
        )
    return found


@pytest.mark.parametrize("frequent", [500_000, 20, 0])
def test_alignment_equals_walking_both_lists(spark, small_dir, frequent):
    docs = [(i, t) for i, t in enumerate(ODD)]
    docs += [(1000 + r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small_dir}/documents.parquet").limit(40).collect()]
    folder = token_alignment.tokenizer_folder()
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    found = token_alignment.align_tokenizers(spark.createDataFrame(docs, SCHEMA).repartition(3), *files, frequent=frequent)
    assert found.columns[1:] == ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = {r["doc_id"]: tuple(r)[1:] for r in found.collect()}
    assert rows == plain_alignment(docs)


RULES = [
    SiteRule("com/", "allow"), SiteRule("example.com/en/", "block"), SiteRule("www.example.com/en/", "allow"), SiteRule("net/es/", "block"),
    SiteRule("org/ar", "block"), PatternRule("^casino^", "block"), PatternRule("a*z", "block"), PatternRule("/x.y^", "block"),
]


def plain_verdict(url: str | None) -> tuple:
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule in RULES[:5]:
        site, _, start = rule.text.partition("/")
        if (host == site or host.endswith(f".{site}")) and path.startswith(f"/{start}"):
            fits.append((len(rule.text), rule))
    if fits:
        rule = max(fits, key=lambda f: f[0])[1]
        return host, path, rule.text, None, rule.verdict
    tests = {"/x.y^": r"/x\.y([^0-9A-Za-z]|$)", "^casino^": r"[^0-9A-Za-z]casino([^0-9A-Za-z]|$)", "a*z": r"a[\s\S]*z"}
    hit = next((p for p, t in sorted(tests.items(), key=lambda x: -len(x[0])) if re.search(t, f".{host}{path}")), None)
    return host, path, None, hit, "block" if hit else "allow"


def test_address_rules_equal_trying_them_all(spark):
    hosts = ["Example.com", "www.example.com", "m.www.example.com", "badexample.com", "com", "x.net", "casino.org", "casinos.org", "a.org:80", "É.ORG", ""]
    paths = ["", "/", "/en", "/en/", "/EN/1", "/en/a?b=/es/", "/es/#x", "/article", "/x.y", "/x.yz", "?q", "/b://c", "/a\nz"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme/en/", "://com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 as rule", "2 as host").repartition(3)
    found = url_filter.filter_urls(pages, RULES)
    assert found.columns == ["page_id", "url", "host", "path", "rule", "pattern", "verdict"]
    assert {r["page_id"]: tuple(r)[2:] for r in found.collect()} == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert {r["verdict"] for r in url_filter.filter_urls(pages, []).collect()} == {"allow"}


def test_rules_are_filed_under_their_rarest_whole_word():
    assert url_filter.index_rules(RULES, {"com": 9, "example": 5, "www": 3, "en": 7, "org": 8, "casino": 1}) == {
        "com": [0], "example": [1], "www": [2], "es": [3], "org": [4], "casino": [5], None: [6], "x": [7],
    }
