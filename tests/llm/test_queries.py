"""The operations on whole tables, digests included, against plain Python; and the pipeline from end to end."""

import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
import xxhash

import corpus_pipeline
from contrail.llm import byte_bpe, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Personal data in these texts is made up for the test; the card number is a well-known sample.
FOUND = "Write to ann.lee@mail.example.org or bob@example.com, card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +44 20 7946 0958 or 10.0.0.256 or 10.0.0.25"


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _texts():
    random.seed(8)
    words = [f"w{k}" for k in range(400)] + ["Straße", "東京", "🙂", "É"]
    texts = [None, "", " \n\t", "one", "One", "two words", "a b c", "A b c", FOUND, "é " + FOUND + "\n" + FOUND, "x " * 30,
             "same line here\nsame line here\n\n\nother | line # $5\nsame line here", "\x1fodd\x85marks　here\xa0too\r\nand on"]
    for _ in range(40):
        text = random.choices(words, k=random.choice((6, 30, 120, 900)))
        for _ in range(random.choice((1, 1, 2, 5))):
            texts.append(" ".join(text))
            text = list(text)
            text[random.randrange(len(text))] = random.choice(words)
    return texts + texts[10:40:3]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    texts = dict(enumerate(_texts(), 1))
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", (None, "web", "books", "news")[min(i % 7, 3)], len(t or ""), "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder, texts


def _rows(spark, tables, query, *columns):
    found = query(spark, tables[0]).select("doc_id", *columns).collect()
    assert len(found) == len(tables[1])
    return {r[0]: tuple(r)[1:] for r in found}


def _components(ids, linked):
    label = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and label[a] != label[b] and linked(a, b):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return label


def _shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def test_document_copies(spark, tables):
    alike = {}
    for i, t in tables[1].items():
        alike.setdefault(t or "", []).append(i)
    want = {i: (max(alike[t or ""]), len(alike[t or ""]), i == max(alike[t or ""]), _sha((t or "").encode())) for i, t in tables[1].items()}
    assert _rows(spark, tables, queries.document_copies, "keep_id", "group_size", "kept", "text_sha256") == want


def test_near_copies(spark, tables):
    prints = {}
    for i, t in tables[1].items():
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in _shingles(t, 3)]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label = _components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert _rows(spark, tables, queries.near_copies, "fingerprint", "component_id") == {i: (f"{p:016x}", label[i]) for i, p in prints.items()}


def test_similar_documents(spark, tables):
    sets = {i: set(_shingles(t, 4)) for i, t in tables[1].items()}
    label = _components(sets, lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    assert _rows(spark, tables, queries.similar_documents, "n_shingles", "component_id") == {i: (len(s), label[i]) for i, s in sets.items()}


def test_line_quality_verdicts(spark, tables):
    want = {}
    for i, t in tables[1].items():
        words, lines = WORD.findall(t or ""), [line for line in (t or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        uses = Counter(windows)
        again = {k + j for k, w in enumerate(windows) if uses[w] > 1 for j in range(5)}
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(again), failed)
    found = _rows(spark, tables, queries.line_quality_verdicts, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert {i: r[:-1] for i, r in found.items()} == want
    assert not any(kept and failed for *_, failed, kept in found.values()) and any(r[-1] for r in found.values())


def test_token_ids(spark, tables):
    ranks = byte_bpe.TreeBpe(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()).coder._mergeable_ranks
    coder = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for i, t in tables[1].items():
        ids = coder.encode_ordinary(t or "")
        want[i] = (len(ids), _sha(np.array(ids, "<u4").tobytes()), _sha((t or "").encode()))
    assert _rows(spark, tables, queries.token_ids, "n_tokens", "ids_sha256", "decoded_sha256") == want


def _luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_document_personal_data(spark, tables):
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and _luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    want, spans = {}, {}
    for i, t in tables[1].items():
        found = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, t or "") if fits(m[0])] for k, (p, fits) in kinds.items()}
        spans[i] = {s for k in kinds for s in found[k]}
        want[i] = (*(len(found[k]) for k in kinds), _sha(",".join(s for k in kinds for s in found[k]).encode()))
    assert want[9][:4] == (2, 1, 1, 1)
    got = _rows(spark, tables, queries.document_personal_data, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
    assert {i: r[:-1] for i, r in got.items()} == want
    assert all(spans[i] <= set(r[-1].split(",")) for i, r in got.items() if spans[i])


def test_source_mixture(spark, tables):
    found = queries.source_mixture(spark, tables[0]).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t in tables[1].items()}
    assert {r.doc_id: r.size for r in found} == sizes
    assert all(r.taken in (0, r.size, 2 * r.size) for r in found)
    sources = {}
    for r in found:
        sources.setdefault((r.source_size, r.target), []).append(r)
    assert sum(target for _, target in sources) == pytest.approx(1.5 * sum(sizes.values()))
    for (size, target), rows in sources.items():
        assert size == sum(r.size for r in rows) and target <= 2 * size
        assert abs(sum(r.taken for r in rows) - target) <= 2 * max(r.size for r in rows)
    assert sorted(map(tuple, queries.source_mixture(spark, tables[0]).collect())) == sorted(map(tuple, found))


def test_pipeline_from_documents_to_tokens(spark, tables):
    folder, texts = tables
    found = corpus_pipeline.run(spark, folder).collect()
    coder = byte_bpe.TreeBpe(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    kept = {r.doc_id: coder.decode(np.frombuffer(r.token_ids, "<u4")).decode() for r in found}
    judged = {r.doc_id for r in queries.line_quality_verdicts(spark, folder).filter("kept").collect()}
    assert kept and set(kept) <= judged and all(r.n_tokens == len(r.token_ids) // 4 for r in found)
    assert len(set(kept.values())) == len(kept) and max(Counter(r.doc_id for r in found).values()) <= 2
    assert all(text == texts[i] for i, text in kept.items() if texts[i].startswith("w"))
