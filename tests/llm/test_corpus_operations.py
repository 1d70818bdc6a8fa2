"""Corpus operations against brute force, exact round trips and held-out accuracy on small rows.

All texts, pages and credentials are made up for the tests. The rows include nulls, empty texts,
repeated rows and ids, and extra columns whose names clash with internal ones.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callscope.llm import (
    byte_pairs, credentials, language_id, mixing, near_copies, quality_rules, sketches, token_files, web_archives,
)
from callscope.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def odd_rows():
    rng = random.Random(4)
    names = ["ash", "birch", "cedar", "elm", "fir", "oak", "pine", "rowan", "yew", "é́t", "#x", "你好"]
    text = lambda n: "".join(rng.choice(names) + rng.choice([" ", " ", "\n", "  \t"]) for _ in range(n))
    rows = [(i, text(rng.randrange(1, 90)), "en", rng.choice(["b", "a", None]), 1) for i in range(60)]
    rows += [rows[3], rows[3], (7, "same id, other text", None, "a", None), (61, rows[5][1], "en", "c", 1)]
    return rows + [(70, None, "en", "a", None), (71, "", None, None, 0), (None, rows[6][1], "en", "b", 1), (72, "a\n" * 900, "en", "b", 1)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(odd_rows(), SCHEMA).write.parquet(f"{path}/documents.parquet")
    pages = [(1, "http://a/b c", "<p>\r\n\r\nWARC/1.1</p>"), (2, None, "<p>é</p>"), (3, "u", "<p>é</p>"), (4, "u", None),
             (5, "u", ""), (2, None, "<p>é</p>"), (None, "v", "<p>é</p>"), (6, "u", "x" * 70000)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.mark.parametrize("job", [
    quality_rules.document_quality, near_copies.near_copy_groups, credentials.document_secrets, mixing.mixed_documents,
    byte_pairs.document_tokens, language_id.document_languages, sketches.document_fingerprints,
    token_files.stored_tokens, web_archives.archived_pages,
])
def test_empty_table_gives_empty_result(spark, empty, job):
    assert job(spark, empty).count() == 0


def measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_measures(spark, folder):
    found = quality_rules.document_quality(spark, folder).collect()
    assert Counter((r.doc_id, *r[1:6]) for r in found) == Counter((i, *measures(t)) for i, t, *_ in odd_rows())
    for r in found:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_windows_with_like_hashes_are_no_repeats(spark):
    # The hashes of "46680567 a b" and "67079856 a b" differ in their last 15 bits only.
    fill = [f"w{i}" for i in range(17000)]
    text = " ".join(["46680567 a b", *fill[:9000], "x y z", *fill[9000:], "67079856 a b . x y z"])
    docs = spark.createDataFrame([(text,)], "text string").select(quality_rules.words_of(F.col("text")).alias("words"))
    assert docs.select(quality_rules.repeated_words(F.col("words"))).first()[0] == measures(text)[4] == 6


def test_quality_verdict_does_not_depend_on_rule_order(spark):
    clean = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))
    rows = [(1, clean, "x"), (2, clean.upper(), "x"), (3, clean.replace(" ", "$$$ "), "x"), (4, None, "x"), (5, "short", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _words string")
    assert [r.doc_id for r in quality_rules.keep_good(spark, docs).collect()] == [1]


def test_quality_rows_do_not_depend_on_rule_order(spark, folder, monkeypatch):
    names = list(quality_rules.rules(F.lit(""), quality_rules.words_of(F.lit(""))))
    found = []
    for order in (names, names[::-1]):
        monkeypatch.setattr(quality_rules, "cascade_order", lambda *_, order=order: order)
        found.append(Counter(map(tuple, quality_rules.document_quality(spark, folder).collect())))
    assert found[0] == found[1]


@pytest.mark.parametrize("crowd", [1000, 1])
def test_near_copy_groups(spark, folder, monkeypatch, crowd):
    monkeypatch.setattr(near_copies, "CROWD", crowd)
    rows = [(i, near_copies.fingerprint(t)) for i, t, *_ in odd_rows()]
    prints = {p for _, p in rows}
    group = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    want = Counter((i, f"{p & (2**64 - 1):016x}", min(j for j, q in rows if j is not None and group[q] == group[p])) for i, p in rows)
    assert Counter(map(tuple, near_copies.near_copy_groups(spark, folder).collect())) == want
    kept = near_copies.drop_near_copies(spark, spark.createDataFrame(odd_rows(), SCHEMA)).collect()
    assert len(kept) == len(set(group.values())) == len({group[near_copies.fingerprint(r.text)] for r in kept})


def test_links_wherever_the_bits_differ(spark, tmp_path):
    """Up to four differing bits are found however they spread over the halves, five never."""
    rng = random.Random(12)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    want, prints = set(), set()
    for low, high in [(a, b) for a in range(6) for b in range(6) if 0 < a + b < 6] * 5:
        one = rng.getrandbits(64)
        two = one ^ sum(1 << b for b in rng.sample(range(32), low) + rng.sample(range(32, 64), high))
        pair = sorted((signed(one), signed(two)))
        prints.update(pair)
        if low + high <= 4:
            want.add(tuple(pair))
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    found = near_copies.near_links(spark, frame, str(tmp_path)).collect()
    assert Counter(map(tuple, found)) == Counter(want)


def test_certain_secrets_and_linked_ones(spark):
    token = "q9Zr4TmX81LwVb6KsPf3"
    rows = [
        (1, f"user: jane\n{token}\nhttps://db.example/x"), (2, f"see {token} alone"), (3, f"user: jane {token}" + " " * 900 + "https://db.example"),
        (4, "password = hunter22 and token: ab"), (5, "AKIA" + "A1" * 8 + " " + "0af3" * 7), (6, None), (1, f"user: jane\n{token}\nhttps://db.example/x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    linked = credentials.linked_spans(credentials.scan(docs)).collect()
    assert [[s.kind for s in r.linked] for r in linked] == [["endpoint", "identifier", "secret"]]
    assert credentials.certain_spans(rows[3][1]) == [("assign", 0, 19)]
    assert credentials.certain_spans(rows[4][1]) == [("access", 0, 20), ("hex", 21, 49)]
    clean = Counter((r.doc_id, r.text) for r in credentials.redact(spark, docs).collect())
    assert clean[(1, "user: jane\n[secret]\nhttps://db.example/x")] == 2 and clean[(2, rows[1][1])] == 1
    assert clean[(4, "[secret] and token: ab")] == clean[(5, "[secret] [secret]")] == clean[(6, None)] == 1


def test_parts_are_linked_by_their_true_distance(spark):
    rng = random.Random(2)
    rows = [("far", "identifier", 600, 610), ("far", "endpoint", 350, 410), ("far", "secret", 800, 830),
            ("long", "identifier", 0, 10), ("long", "secret", 20, 1300), ("long", "endpoint", 1301, 1330),
            ("inside", "endpoint", 0, 5000), ("inside", "secret", 2500, 2530), ("inside", "identifier", 2931, 2940)]
    for key in range(40):
        for kind in ("identifier", "endpoint", "secret") * 2:
            start = rng.randrange(3000)
            rows.append((str(key), kind, start, start + rng.choice([10, 30, 900])))
    near = lambda a, b: a[0] == b[0] and max(a[2] - b[3], b[2] - a[3]) <= credentials.REACH
    secrets = {a for a in rows if a[1] == "secret" and len({b[1] for b in rows if near(a, b)} - {"secret"}) == 2}
    want = secrets | {a for a in rows if a[1] != "secret" and any(near(a, b) for b in secrets)}
    assert {r[0] for r in rows[:6]} <= {r[0] for r in want} and "inside" not in {r[0] for r in want}
    for front in (0, 130, 399):
        moved = [(k, kind, a + front, b + front) for k, kind, a, b in rows]
        found = credentials.link_parts(spark.createDataFrame(moved, "text_key string, kind string, start int, end int"))
        assert {(k, kind, a - front, b - front) for k, kind, a, b in found.collect()} == want


def test_secrets_inside_endpoints(spark):
    # Made-up credentials.
    token = "q9Zr4TmX81LwVb6KsPf3Yd7HcN"
    urls = [
        "postgres://bob:{}@db.example.com:5432/x", "https://{}@db.example.com/x", "https://db.example.com/x?page=2&sig={}&z=1",
        "postgres://bob:ab/{}@db.example.com:5432/x", "https://db.example.com/x?sig={}%2Fa", "https://db.example.com:8080/{}/@x",
    ]
    docs = spark.createDataFrame([(i, f"login: bob {u.format(token)}") for i, u in enumerate(urls)], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in credentials.redact(spark, docs).collect()}
    assert [clean[i].removeprefix("login: bob ") for i in range(6)] == [
        *(u.format("[secret]") for u in urls[:3]), "postgres://bob:[secret]@db.example.com:5432/x",
        "https://db.example.com/x?sig=[secret]", urls[5].format(token),
    ]
    assert credentials.weak_parts(urls[0].format(token)) == [("endpoint", 0, 63), ("secret", 15, 41)]


def test_mix_meets_targets(spark, folder):
    found = mixing.mixed_documents(spark, folder).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mixed_documents(spark, folder).collect()), key=str)
    assert all(r.taken <= 3 * r["size"] for r in found)
    for source in {r.source for r in found}:
        rows = [r for r in found if r.source == source]
        assert rows[0].source_size == sum(r["size"] for r in rows)
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 5
    mixed = mixing.mix(spark, spark.createDataFrame(odd_rows(), SCHEMA))
    assert mixed.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(r.taken for r in found)


def test_targets_reshare_what_full_sources_leave():
    assert mixing.targets({"a": 10, "b": 100, None: 290}) == {"a": 30.0, "b": pytest.approx(740 / 3), None: pytest.approx(370 / 3)}
    parts = [mixing.shard_ranges([7, 0, 900], k, 5) for k in range(5)]
    for source, total in enumerate([7, 0, 900]):
        assert sorted(i for p in parts for i in range(p[source][0], sum(p[source]))) == list(range(total))


def test_byte_pairs_equal_whole_text_encoding(spark, folder, monkeypatch):
    monkeypatch.setattr(byte_pairs, "CHUNK", 64)
    monkeypatch.setattr(byte_pairs, "OVERLAP", 16)
    ranks = byte_pairs.read_ranks()
    rows = [*odd_rows(), (80, "x" * 500, None, None, 1), (81, "it's  \n\n we'll " * 40, None, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    whole = byte_pairs.encoding(ranks).encode_ordinary
    found = Counter((r.doc_id, bytes(r.ids)) for r in byte_pairs.encode(spark, docs, ranks).collect())
    assert found == Counter((i, byte_pairs.to_bytes(whole(t or ""))) for i, t, *_ in rows)
    assert byte_pairs.decode(byte_pairs.to_bytes(whole(rows[0][1])), ranks).decode() == rows[0][1]


def test_token_files_round_trip(spark, folder, tmp_path):
    definition = token_files.read_tokenizer()
    token_files.write_token_files(spark, spark.createDataFrame(odd_rows(), SCHEMA), str(tmp_path / "ids"), definition)
    read = token_files.read_token_files(
        spark, str(tmp_path / "ids"), "doc_id long, start long, ids array<long>", lambda d, s, ids: (d, s, ids.tolist())
    ).collect()
    encode = Tokenizer.from_str(definition).encode
    want = Counter((i, *encode(t or "", add_special_tokens=False).ids, 1) for i, t, *_ in odd_rows())
    assert Counter((r.doc_id, *r.ids) for r in read) == want
    at = 0
    for r in sorted(read, key=lambda r: r.start):
        assert r.start == at
        at += len(r.ids)


def test_code_lengths_are_optimal_within_the_limit():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 0])
    lengths = token_files.code_lengths(counts, 20)
    assert lengths.tolist() == [7, 7, 6, 5, 4, 3, 2, 1, 0]
    short = token_files.code_lengths(counts, 4)
    assert short.max() == 4 and sum(2.0 ** -short[:8]) == 1


def test_fingerprints_of_edited_and_next_texts(spark, folder):
    rows = sorted(odd_rows(), key=lambda r: (r[0] is not None, r[0] or 0))
    found = {(r.doc_id, r.edited_sha256) for r in sketches.document_fingerprints(spark, folder).collect()}
    unique = [i for i, r in enumerate(rows) if [x[0] for x in rows].count(r[0]) == 1 and r[0] != 61 and rows[(i + 1) % len(rows)][0] not in (3, 7)]
    for i in unique:
        text, after = rows[i][1] or "", rows[(i + 1) % len(rows)][1] or ""
        n = len(text) // 4
        assert (rows[i][0], hashlib.sha256((text[: len(text) - n] + after[:n]).encode()).hexdigest()) in found
    a, b = (sketches.sketch(" ".join(map(str, r)).encode()) for r in (range(9000), range(3000, 12000)))
    assert abs(sketches.likeness(a, b) - 0.5) < 0.06 and abs(sketches.containment(a, b) - 2 / 3) < 0.06
    both = sketches.sketch(" ".join(map(str, range(12000))).encode())
    assert sketches.merge(a, b).tolist() == both.tolist() == sketches.from_text(sketches.to_text(both)).tolist()


def test_fingerprints_of_short_texts():
    rng = random.Random(3)
    shingles = lambda words: {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    inside, halves, exact = [], [], []
    for n in [*range(10, 61)] * 4:
        words = [str(rng.random()) for _ in range(3000)]
        short, edited = words[:n], words[: n - n // 4] + words[-(n // 4) :]
        a, b, long = (sketches.sketch(" ".join(w).encode()) for w in (short, edited, words))
        common = len(shingles(short) & shingles(edited))
        assert sketches.likeness(a, b) == common / len(shingles(short) | shingles(edited)) > 0
        assert sketches.containment(a, b) == common / len(shingles(short))
        inside.append(sketches.containment(a, long))
        half = short + [str(rng.random()) for _ in range(n)]
        halves.append(sketches.containment(sketches.sketch(" ".join(half).encode()), long))
        exact.append(len(shingles(short)) / len(shingles(half)))
    assert set(inside) <= {1.0, None} and inside.count(None) <= 4
    assert abs(np.mean(halves) - np.mean(exact)) < 0.03


def test_archives_round_trip(spark, folder):
    sha1 = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    row = lambda page, text, original=None: (page, len(text.encode()), sha1(text), "revisit" if original else "response", original)
    assert Counter(map(tuple, web_archives.archived_pages(spark, folder).collect())) == Counter([
        row(1, "<p>\r\n\r\nWARC/1.1</p>"), row(2, "<p>é</p>"), row(3, "<p>é</p>", 2), row(4, ""), row(5, "", 4),
        row(2, "<p>é</p>", 2), row(None, "<p>é</p>", 2), row(6, "x" * 70000),
    ])


def test_archive_files_are_cut_by_bytes(spark, tmp_path):
    limit, folder = 20_000, str(tmp_path / "archives")
    texts = {i: f"é{i} " * (5000 if i == 7 else 20 * (i % 9)) for i in range(200)}
    pages = spark.createDataFrame([(i, "u", t) for i, t in texts.items()], "page_id long, url string, html string")
    web_archives.write_archives(spark, pages.coalesce(2), folder, min_bytes=1 << 20, file_bytes=limit)
    files = [gzip.decompress(p.read_bytes()) for p in (tmp_path / "archives").glob("*.gz")]
    records = [len(list(web_archives.parse_records(io.BytesIO(f)))) for f in files]
    assert sum(records) == 200 and max(records) > 10
    assert [n for n, f in zip(records, files) if len(f) > limit] == [1]
    assert {r.page_id: r.html for r in web_archives.read_archives(spark, folder).collect()} == texts


def test_language_model_on_held_out_texts():
    rng = random.Random(1)
    parts = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["sch", "ung", "ein", "der"]}
    text = lambda s: " ".join("".join(rng.choice(parts[s]) for _ in range(3)) for _ in range(12))
    labels = ["xx", "yy"] * 60
    model = language_id.train([text(s) for s in labels], labels)
    assert all(model.predict(text(s))[0] == s for s in labels)
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0, False)
    assert model.predict("😀 🎉🎉 12 𝟙") == ("und", 0.0, False) and model.predict("𠀀𠀁")[0] != "und"


def test_endpoints_in_very_long_words():
    hosts = lambda text: [m[0] for m in credentials.ENDPOINT.finditer(text)]
    assert hosts("at db.example.org:5432, see...Cache.local:6379 or a.b") == ["db.example.org:5432", "Cache.local:6379"]
    assert hosts("ab" * 500_000) == hosts("a." * 500_000) == []


def test_quality_keeps_scripts_with_vowel_signs(spark):
    syllables = [a + b for a in "कखगघचछजझटठ" for b in ("ि्", "ी", "ु", "ें", "ो", "ां")]
    text = " ".join(a + b for a, b in zip(syllables, syllables[7:] + syllables[:7]))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert quality_rules.keep_good(spark, docs).count() == 1


def test_quality_keeps_scripts_without_spaces(spark):
    rng = random.Random(5)
    alphabets = [[chr(c) for c in range(*r)] for r in ((0x4E00, 0x9000), (0x3042, 0x3094), (0x0E01, 0x0E2F), (0x61, 0x7B))]
    rows = [(i, " ".join("".join(rng.choices(a, k=30)) for _ in range(60))) for i, a in enumerate(alphabets)]
    kept = quality_rules.keep_good(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in kept) == [0, 1, 2]


@pytest.mark.parametrize("text", [
    "It's Été, naïve ÿŸ ß'LL x7 ...'re", "a\x1cb\x00 \x7f \x85c d", "İx é ½ µ ’s 你好", "a<|endoftext|>b <| c",
])
def test_token_ids_of_odd_characters(text):
    definition = token_files.read_tokenizer()
    want = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert token_files.WordEncoder(definition).encode(text.encode()).tolist() == want


def test_links_of_a_large_group_grow_with_its_members(spark, tmp_path):
    """Fingerprints around a common one are all connected, by at most one link per listed value instead of all pairs."""
    center = 0x1234_5678_9ABC_DEF0
    prints = [center ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(a)][::2]
    frame = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print long")
    links = near_copies.near_links(spark, frame, str(tmp_path))
    assert len({r.component for r in connected_components(spark, links, "a", "b").collect()}) == 1
    assert links.count() <= 2 * 33 * len(prints)
