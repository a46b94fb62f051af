"""The corpus operators on small made-up texts, against plain Python versions of what they compute."""

import gzip
import hashlib
import json
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from salescope.llm.archives import capture_index, merge_runs, write_archives
from salescope.llm.components import connected_components
from salescope.llm.exact import drop_exact_duplicates, exact_duplicates
from salescope.llm.language import identify_languages, keep_identified, learn_languages
from salescope.llm.licenses import LIBRARY, find_licenses
from salescope.llm.mixing import deal_to_shards, mix_documents, mixture
from salescope.llm.packing import pack_documents, plan_packing
from salescope.llm.private_data import find_private_data, written
from salescope.llm.quality import judge_texts
from salescope.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates
from salescope.llm.token_files import token_digests, write_token_files
from salescope.llm.tokens import WordTokenizer, tokenizer_definition

SCHEMA = "doc_id long, text string, lang string, source string, id string, row int, key string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")


def _texts():
    """Made-up texts: copies, near copies, empty, null, very long and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(30)]
    long = " ".join(rng.choices(words, k=30_000))
    near = prose[3] + " " + prose[5]
    return [*prose, prose[0], prose[0], None, "", " ", "\n\n", long, long + "x", long, near, near.upper(), near + " z",
            "a  b   c", "  x \x00 y", "ＡＢ １２ 😀 😀"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, [None, "s1", "s2", "s3"][i % 4], "x", 1, "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, none):
    groups = defaultdict(list)
    for i, t in enumerate(_texts()):
        groups[t or ""].append(i)
    # Small blocks give long texts many names and several rounds.
    found = {r[0]: tuple(r)[1:] for r in exact_duplicates(docs, block_bytes=64).collect()}
    assert found == {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
                     for t, ids in groups.items() for i in ids}
    kept = drop_exact_duplicates(docs.unionAll(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())
    assert exact_duplicates(none).count() == 0


def test_near_duplicates(docs, none):
    prints = [fingerprint(t.encode() if t else None) for t in _texts()]
    root = list(range(len(prints)))
    for _ in prints:  # spread the smallest id until nothing changes
        root = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    found = near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)}
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == sorted(set(root))
    assert near_duplicates(none).count() == 0


def test_near_duplicates_that_share_an_id(spark):
    def text(topic):
        return " ".join(f"{topic}{i}" for i in range(300))

    rows = [(None, text("a")), (None, text("b")), (1, text("c")), (2, text("d")), (2, text("c")), (2, text("d")), (3, None),
            (None, text("d"))]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in kept} == {*rows[:4], rows[6]} and len(kept) == 5


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 130)}


def test_languages(spark, none):
    rng = random.Random(2)
    known = {"aa": "the and thing other with from where".split(), "bb": "der und sich nicht eine auch werden".split()}
    rows = [(i, " ".join(rng.choices(known[lang], k=rng.randint(3, 60))), lang, None, "", 0, "")
            for i, lang in enumerate(["aa", "bb"] * 100)]
    table = spark.createDataFrame(rows, SCHEMA)
    learned = learn_languages(table.where("doc_id < 100"), "doc_id", "text", "lang")
    found = identify_languages(table.where("doc_id >= 100"), learned).collect()
    assert sum(r.lang_pred == rows[r.doc_id][2] for r in found) >= 97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.score, r.rejected) for r in identify_languages(odd, learned).collect()} == {("und", 0.0, True)}
    assert keep_identified(odd, learned).count() == 0
    assert learn_languages(none, "doc_id", "text", "lang") == {}


def test_mixture(docs, none):
    found = mixture(docs, shard_words=5000).collect()
    sizes = {i: len((t or "").encode().split()) for i, t in enumerate(_texts())}
    assert {r.doc_id: r["size"] for r in found} == sizes
    assert all(len(r.shards) <= 3 for r in found)
    # Sources s1, s2, s3 and none weigh 5, 2, 1 and 5; no target is above three times its source.
    weights, total = {"=s1": 5, "=s2": 2, "=s3": 1, "": 5}, sum(sizes.values())
    own = {r.key: r.source_size for r in found}
    target, full = {}, set()
    while True:
        rest = total - sum(3 * own[k] for k in full)
        share = sum(w for k, w in weights.items() if k not in full)
        target = {k: 3 * own[k] if k in full else rest * w / share for k, w in weights.items()}
        if not (above := {k for k in own if k not in full and target[k] > 3 * own[k]}):
            break
        full |= above
    assert {r.key: r.target for r in found} == pytest.approx(target)
    mixed = mix_documents(docs, shard_words=5000)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: len(r.shards) for r in found if r.shards})
    assert mixture(none).count() == 0


def test_shards_share_every_block_fairly(spark):
    quotas = {"a": 900, "b": 90, "c": 10, "d": 0}
    found = deal_to_shards(spark.createDataFrame(list(quotas.items()), "key string, blocks long"), 3, seed=1).collect()
    total = Counter()
    by_shard = defaultdict(Counter)
    for r in found:
        total[r.key] += r.n
        by_shard[r.shard][r.key] += r.n
    assert total == Counter({k: n for k, n in quotas.items() if n})
    assert {sum(c.values()) for c in by_shard.values()} == {125}
    # 112.5 are expected of `a`, with a standard deviation of 3.1.
    assert all(95 < c["a"] <= 125 for c in by_shard.values())


@needs_tokenizers
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_of_odd_spacing(name):
    rng = random.Random(3)
    signs = [*"    \n\taBé.,'\x00\x01\x1e\x85\xa0\u3000中😀Σİ", "e\u0301", "'s", "23", "<|endoftext|>", "foo"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 25))) for _ in range(3000)]
    path = os.path.join(TOKENIZERS, name)
    words, plain = WordTokenizer(tokenizer_definition(path)), Tokenizer.from_file(path)
    found = [ids for k in range(0, 3000, 500) for ids in words.encode(texts[k:k + 500], 7).to_pylist()]
    assert found == [[*plain.encode(t, add_special_tokens=False).ids, 7] for t in texts]


@needs_tokenizers
def test_words_are_encoded_once_for_any_case_and_closing_sign():
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    words, plain = WordTokenizer(tokenizer_definition(path)), Tokenizer.from_file(path)
    text = "The cat, THE Cat;\n\nthe cat. cat"
    assert words.encode([text], 7).to_pylist() == [[*plain.encode(text, add_special_tokens=False).ids, 7]]
    assert set(words.words) - {""} == {"the", "cat", ",", ";", "."}


@needs_tokenizers
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_of_letters_that_normalising_changes(name):
    # Letters that part with a mark, or join one in one case only, and a special token in capitals.
    cases = ["\u0958.", "\ufb1d,", "\u0130.", "H\u0331.", "h\u0331!", "<|ENDOFTEXT|>", "\u212a;", "é.,", "a.'s", "İI.\u0307"]
    texts = [*cases, *(f"x {c} y" for c in cases), " ".join(cases), *(f"ж {c}" for c in cases), " ", "", "\t"]
    path = os.path.join(TOKENIZERS, name)
    words, plain = WordTokenizer(tokenizer_definition(path)), Tokenizer.from_file(path)
    assert words.encode(texts, 7).to_pylist() == [[*plain.encode(t, add_special_tokens=False).ids, 7] for t in texts]
    assert words.encode([], 7).to_pylist() == []


@needs_tokenizers
def test_token_files(spark, docs, none, scratch_dir):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer, start, expected = Tokenizer.from_file(path), 0, {}
    for i, t in enumerate(_texts()):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        expected[i] = (start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)))
        start += len(ids)
    write_token_files(docs, f"{scratch_dir}/tokens", path)
    found = token_digests(spark.read.parquet(f"{scratch_dir}/tokens")).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == expected
    write_token_files(none, f"{scratch_dir}/none", path)
    assert token_digests(spark.read.parquet(f"{scratch_dir}/none")).count() == 0


@needs_tokenizers
def test_packing_keeps_every_token(docs, none):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer, texts = Tokenizer.from_file(path), defaultdict(list)
    sequences = defaultdict(list)
    for r in sorted(pack_documents(docs, path).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(texts[r.doc_id]) and r.length == len(r.tokens) <= 2048 and (r.length == 2048 or not r.piece)
        texts[r.doc_id] += r.tokens
        sequences[r.sequence_id].append((r.offset, r.length))
    assert texts == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(_texts())}
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048
    assert pack_documents(none, path).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_packing_plan_is_near_the_least_number(seed):
    rng = random.Random(seed)
    counts = Counter(min(2048, max(1, int(rng.lognormvariate(6, 1.3)))) for _ in range(5000))
    runs = plan_packing(counts)
    placed = Counter()
    for length, _, n, _, _ in runs:
        placed[length] += n
    assert placed == counts
    least = -(-sum(k * n for k, n in counts.items()) // 2048)
    assert max(first + n for _, _, n, first, _ in runs) <= 1.02 * least


def test_quality_measures_and_rules(spark, none):
    good = "The cat and the dog sat on the mat with a hat in the rain today"
    cases = [good, None, "", "one two", good + " #" * 9, f"{good}\n" * 4, "a b c d e a b c d e x y z " + good, "\n".join("abc")]
    found = judge_texts(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).collect()
    got = {r.doc_id: r for r in found}
    for i, text in enumerate(cases):
        words, covered = (text or "").split(), set()
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        for k in range(len(words) - 4):
            if windows[tuple(words[k:k + 5])] > 1:
                covered |= set(range(k, k + 5))
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(covered))
    assert [got[i].kept for i in range(6)] == [True, False, False, False, False, False]
    assert (got[4].failed, got[5].n_dup_lines) == (["symbols"], 3)
    assert judge_texts(none).count() == 0


def test_private_data(spark, none):
    # All names and numbers are made up for the test. The last text has no country code, but
    # the words before it introduce phone numbers only.
    calls = [f"please call +1 (555) 010-{1000 + i} now" for i in range(40)]
    texts = [*calls, "é a.b@c.example_d@e.org 10.0.0.256 10.0.0.7", "4111 1111 1111 1111", None, "", "please call 555-010-7777 now"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r[0]: r[1] for r in find_private_data(frame).select("doc_id", written("spans")).collect()}
    assert found[0] == "phone:12:29"
    assert found[40] == "email:2:15,email:15:23,ip:35:43"
    assert (found[41], found[42], found[43]) == ("card:0:19", "", "")
    assert found[44] == "phone:12:24"
    assert find_private_data(none).count() == 0


def test_private_data_of_unknown_format_outnumbers_seeds(spark):
    # All numbers are made up for the test.
    known = [f"please call +1 (555) 010-{1000 + i} now" for i in range(4)]
    new = [f"please call 555-010-{2000 + i} now" for i in range(30)]
    # Most numbers after these words cannot be phone numbers, so the one that could is left alone.
    mixed = [*[f"he wrote +1 (555) 010-{3000 + i}" for i in range(4)], *[f"he wrote {4000 + i}" for i in range(9)],
             "he wrote 555-010-5000", "please call 2020-01-31"]
    frame = spark.createDataFrame(list(enumerate(known + new + mixed)), "doc_id long, text string")
    found = {r[0]: r[1] for r in find_private_data(frame).select("doc_id", written("spans")).collect()}
    assert {found[4 + i] for i in range(30)} == {"phone:12:24"}
    assert {found[38 + i] for i in range(11)} == {""}


def test_private_data_in_groups_and_at_line_starts(spark):
    # All numbers are made up for the test.
    known = [f"{before} +1 (555) 010-{1000 + i} now" for i in range(12) for before in ("please call", "Tel:")]
    new = ["please call (555) 010-7777", "please call 0171 555 0192, or write", "Tel: 555-010-7777", "Office\n  Tel: 0171/555 0192",
           "please call 555-0107 24 hours a day", "please call 31 01 2020", "see Tel: 555-010-7777"]
    frame = spark.createDataFrame(list(enumerate(new + known)), "doc_id long, text string")
    found = {r[0]: r[1] for r in find_private_data(frame).select("doc_id", written("spans")).collect()}
    assert [found[i] for i in range(len(new))] == [
        "phone:12:26", "phone:12:25", "phone:5:17", "phone:14:27", "phone:12:20", "", ""]


def test_archives_round_trip(spark, scratch_dir):
    same = "<p>ü</p>\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(1, "http://b.example/x y", same), (2, "http://a.example/", same), (3, None, None), (4, "http://a.example/", "small"),
             (5, "http://[bad", "small"), (6, "http://www.a.example/?q", same)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/w", "2020-01-01T00:00:00Z")
    found = capture_index(spark, f"{scratch_dir}/w").collect()
    assert [(r.url_key, r.record) for r in found] == sorted((r.url_key, r.record) for r in found)
    payloads = {str(i): (h or "").encode() for i, _, h in pages}
    assert {r.record: (r.payload_bytes, r.payload_digest) for r in found} == {
        i: (len(p), hashlib.sha1(p).hexdigest()) for i, p in payloads.items()}
    assert {r.record: r.refers_to for r in found if r.record_type == "revisit"} == {"1": "6", "2": "6"}
    # Every record can be read by its place alone.
    data = {name: open(f"{scratch_dir}/w/{name}", "rb").read() for name in {r.file for r in found}}
    for r in found:
        record = gzip.decompress(data[r.file][r.offset:r.offset + r.length])
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert record.count(f"<urn:page:{r.record}>\r\n".encode()) == 1


def test_merge_of_any_number_of_runs():
    rng = random.Random(1)
    for count in range(9):
        runs = [sorted(rng.choices(range(50), k=rng.randint(0, 20))) for _ in range(count)]
        assert list(merge_runs(runs, lambda x: (x,))) == sorted(sum(runs, []))


def test_licenses(spark, none):
    notice = "Licensed under the Apache License, Version 2.0."
    texts = [f"{'word ' * 500}{notice}{' other' * 300}", "RELEASED UNDER THE MIT LICENSE", "the license of the driver", None, "",
             f"{notice} Released under the MIT License."]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "Apache-2.0"), (1, "MIT"), (5, "Apache-2.0"), (5, "MIT")]
    assert {r.first_word for r in found if r.doc_id == 0} == {500}
    assert find_licenses(none).count() == 0


def test_license_versions_and_texts(spark):
    texts = {t["license"]: t["text"] for t in reversed(json.loads(LIBRARY.read_text(encoding="utf-8"))["texts"])}
    wanted = {
        "Licensed under the MIT License": {"MIT"}, "Licensed under CC BY-SA 4.0": {"CC-BY-SA-4.0"},
        "licensed under the GNU General Public License, version 2": {"GPL", "GPL-2.0"},
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License": {"LGPL", "LGPL-2.1"},
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": {"ISC"},
        texts["MPL-1.1"]: {"MPL-1.1"}, texts["CC0-1.0"]: {"CC0-1.0"}, texts["Artistic-1.0"]: {"Artistic-1.0"},
        texts["LGPL-3.0"]: {"LGPL-3.0"}, texts["GFDL-1.3"]: {"GFDL-1.3"}, texts["GPL-2.0"]: {"GPL", "GPL-2.0"}}
    found = find_licenses(spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")).collect()
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(wanted))] == list(wanted.values())


def test_edited_license_texts_are_retrieved(spark):
    """Words replaced or put in all over a text leave four fifths of its shingles, and no window as it was."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    wording = [rng.choices(words, k=rng.randint(9, 600)) for _ in range(60)]
    templates = [(f"license {i}", " ".join(w), []) for i, w in enumerate(wording)]
    texts = []
    for w in wording:
        edited = [["put in", x] if i % 24 == 23 else [x] for i, x in enumerate(w)]
        replaced = ["other" if i % 30 == 29 else x for i, x in enumerate(w)]
        around = rng.choices(words, k=rng.randint(0, 90))
        texts += [" ".join([*around, *sum(edited, []), *around]), " ".join([*around, *replaced]), " ".join(around)]

    def shingles(text):
        w = text.split()
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}

    wanted = {(i, name) for i, text in enumerate(texts) for name, template, _ in templates
              if len(shingles(template) & shingles(text)) >= 0.8 * len(shingles(template))}
    assert len(wanted) > 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in find_licenses(docs, templates=templates).collect()} == wanted


def test_license_finds_of_null_and_repeated_ids(spark):
    rows = [(None, "licensed under the MIT License"), (None, "licensed under the ISC License"), (1, "released under the MIT License"),
            (1, "released under the MIT License"), (1, "no license here, only more words than five")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.license) for r in found) == [(0, "ISC"), (0, "MIT"), (1, "MIT")]
