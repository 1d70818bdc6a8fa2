"""The corpus jobs as users call them, column by column against a direct computation, and the pipeline.

All texts and credentials are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from callscope.llm import (
    byte_pairs, credentials, language_id, near_copies, repeated_passages, sketches, token_counts, token_files,
)
from test_corpus_operations import SCHEMA, WORD, odd_rows

SHARED = " ".join(f"shared{k}" for k in range(30))


def corpus() -> list[tuple]:
    """Documents with ids of their own: two languages, copies, secrets, a shared passage, odd and long texts."""
    rng = random.Random(7)
    syllables = {"xx": ["ka", "lo", "mi", "tu", "ré"], "yy": ["sch", "ung", "ein", "der", "ß"]}
    words = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(2 * k, words(lang, rng.randrange(60, 90)), lang, f"s{k % 3}", 1) for k, lang in enumerate(["xx", "yy"] * 60)]
    rows += [(2 * k + 1, rows[k][1], rows[k][2], None, 1) for k in range(5)]
    rows += [(31 + 2 * k, f"{words('xx', 20)} {SHARED} {words('xx', 5 * k)}", "xx", "s0", 1) for k in range(5)]
    rows += [
        (301, "password = hunter22! and AKIA" + "A1" * 9 + " é " + "0af3" * 7, None, "s1", 1), (303, None, None, None, None),
        (305, "", "xx", "s1", 0), (307, "12 !? 🎉", "xx", "s1", 1), (309, words("yy", 30_000), "yy", "s2", 1), (311, "it's\n\n  we'll", "xx", "s2", 1),
    ]
    return rows


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("queries"))
    spark.createDataFrame(corpus(), SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_languages_of_held_out_documents(spark, stored):
    found = by_id(language_id.document_languages(spark, stored))
    assert found.keys() == {r[0] for r in corpus()}
    for doc_id, text, lang, *_ in corpus():
        row = found[doc_id]
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= row.score <= 1
        if text is None or not any(c.isalpha() for c in text):
            assert row.lang_pred == "und"
        elif len(text) > 200 and lang:
            assert row.lang_pred == lang


def test_fingerprints_of_all_documents(spark, stored):
    rows = sorted(corpus())
    found = by_id(sketches.document_fingerprints(spark, stored))
    prints = {}
    for (doc_id, text, *_), (_, after, *_) in zip(rows, rows[1:] + rows[:1]):
        text, after, row = text or "", after or "", found[doc_id]
        moved = len(text) // 4
        assert (row.n_chars, row.edited_sha256) == (len(text), sha(text[: len(text) - moved] + after[:moved]))
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1 and (len(text) < 200 or row.near_edited > 0.3)
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint


def test_stored_token_ids(spark, stored):
    encode = Tokenizer.from_str(token_files.read_tokenizer()).encode
    found, start = by_id(token_files.stored_tokens(spark, stored)), 0
    for doc_id, text, *_ in sorted(corpus()):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(found[doc_id])[:4] == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_words_left_without_repeats(spark, stored):
    size, seen = 13, set()
    found = by_id(repeated_passages.documents_without_repeats(spark, stored))
    for doc_id, text, *_ in sorted(corpus()):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + size]) for k in range(len(words) - size + 1)]
        gone = {j for k, w in enumerate(windows) if w in seen for j in range(k, k + size)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert tuple(found[doc_id])[:4] == (doc_id, len(words), len(gone), sha(kept))
        seen.update(windows)


def test_byte_pairs_of_all_documents(spark, stored):
    encode = byte_pairs.encoding(byte_pairs.read_ranks()).encode_ordinary
    found = by_id(byte_pairs.document_tokens(spark, stored))
    for doc_id, text, *_ in corpus():
        ids = np.array(encode(text or ""), "<u4")
        assert tuple(found[doc_id])[:4] == (doc_id, len(ids), sha(ids.tobytes()), sha(text or ""))


def test_certain_secrets_of_all_documents(spark, stored):
    kinds = {
        "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20), "hex": (re.compile("[0-9a-f]+"), 0, 24),
    }
    found = by_id(credentials.document_secrets(spark, stored))
    for doc_id, text, *_ in corpus():
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (pattern, group, least)) in enumerate(kinds.items())
            for m in pattern.finditer(text or "") if len(m[group]) >= least
        ]
        listed = [s[2] for s in sorted(spans)]
        row = found[doc_id]
        assert tuple(row)[1:5] == (*(sum(s.startswith(k) for s in listed) for k in kinds), sha(",".join(listed)))
        assert set(listed) <= set(row.spans.split(",")) | {""}
    assert found[301].n_assign == found[301].n_access == found[301].n_hex == 1


def test_token_counts_of_all_documents(spark, stored):
    encode = token_counts.counter(token_counts.read_model()).library.encode
    found = by_id(token_counts.document_token_counts(spark, stored))
    for doc_id, text, *_ in corpus():
        size = len(encode(text or ""))
        assert tuple(found[doc_id]) == (doc_id, len((text or "").encode()), size, size > 4096)


def test_pipeline_applies_every_stage(spark, stored):
    ranks = byte_pairs.read_ranks()
    texts = {r[0]: r[1] for r in corpus()}
    encoded = corpus_pipeline.run(spark, stored).collect()
    prints = [near_copies.fingerprint(texts[i]) for i in {r.doc_id for r in encoded}]
    assert encoded and len(set(prints)) == len(prints)
    assert not {r.doc_id for r in encoded} & {301, 303, 305, 307, 311}  # too short or without text
    for row in encoded:
        assert byte_pairs.decode(bytes(row.ids), ranks).decode() == texts[row.doc_id]


def test_stages_take_odd_and_empty_tables(spark, stored):
    odd = spark.createDataFrame([(*r, "x") for r in odd_rows()], f"{SCHEMA}, _words string")
    for docs in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, docs, stored)
            rows = found.count()
            assert rows <= docs.count() or name == "source mix"
            if name != "token ids":
                assert set(SCHEMA.replace(",", "").split()[::2]) <= set(found.columns), name
