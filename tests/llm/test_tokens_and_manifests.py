"""Token automaton, token alignment and manifest against the libraries and plain versions of each."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from riskbook.llm import alignment, bpe_automaton, merkle, pieces

# Made-up texts: mixed scripts, white space of all kinds, runs, strings of special tokens and of pieces.
ALPHABETS = ["aab", "the tion", "  \n\r\t a", "'s't're lld ve", "é中文 かな🙂́​\x1c\x85\xa0　x", "0123 ٣५½²", "▁ ab",
             "".join(map(chr, range(32, 127)))]


def odd_texts(n=1500):
    rnd = random.Random(4)
    texts = [None, "", " ", "\n\n", "a" * 5000, "-" * 2000, " " * 300 + "x", "<|endoftext|>", "a<|endoftext|> b", "<s> </s>"]
    for _ in range(n):
        letters = rnd.choice(ALPHABETS) + rnd.choice(ALPHABETS)
        texts.append("".join(rnd.choice(letters) for _ in range(rnd.randrange(40))))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", -1) for i, t in enumerate(odd_texts())], "doc_id long, text string, ids string, a int")


def test_automaton_spells_as_the_library_does(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = {r.doc_id: r for r in bpe_automaton.encoded(docs).collect()}
    assert len(rows) == len(odd_texts())
    for i, text in enumerate(odd_texts()):
        assert rows[i].ids == library.encode(text or "", add_special_tokens=False).ids and rows[i].decoded == (text or "")


def test_token_digests_of_documents(spark, sf001):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = bpe_automaton.token_digests(spark, sf001).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4")).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def plain_alignment(text, library, model, labels):
    """Groups and linked pairs of one text by comparing token ends one by one."""
    if not text:
        return [], Counter()
    a, b = library.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    a_bytes = [labels[i] for i in a]
    b_bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], Counter()
    groups, at = [([], [])], [0, 0]
    queue = [list(zip(a, map(len, a_bytes))), list(zip(b, map(len, b_bytes)))]
    while queue[0] or queue[1]:
        side = 0 if at[0] <= at[1] and queue[0] else 1
        if at[0] == at[1] and any(groups[-1]):
            groups.append(([], []))
        token, size = queue[side].pop(0)
        groups[-1][side].append(token)
        at[side] += size
    return groups, Counter((x, y) for left, right in groups for x in left for y in right)


def test_alignment_equals_a_plain_comparison(spark, docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    labels = bpe_automaton.compiled().label
    expected = [plain_alignment(t, library, model, labels) for t in odd_texts()]
    held = Counter(pair for _, links in expected for pair in links)
    highest = Counter()
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    rows = {r.doc_id: r for r in alignment.with_pair_counts(alignment.aligned(docs)).collect()}
    assert len(rows) == len(expected)
    for i, (groups, links) in enumerate(expected):
        row = rows[i]
        assert (row.n_a, row.n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert (row.n_groups, row.n_links) == (len(groups), sum(links.values()))
        written = ";".join("|".join(",".join(map(str, part)) for part in g) for g in groups)
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if groups else "")
        assert row.count_sum == sum(n * held[pair] for pair, n in links.items())
        assert row.n_best == sum(n for pair, n in links.items() if held[pair] == highest[pair[0]])


def test_rare_pairs_are_counted_like_frequent_ones(docs, monkeypatch):
    rows = alignment.aligned(docs)
    columns = ["doc_id", "n_best", "count_sum"]
    expected = sorted(map(tuple, alignment.with_pair_counts(rows).select(*columns).collect()))
    monkeypatch.setattr(alignment, "FREQUENT", 20)
    assert sorted(map(tuple, alignment.with_pair_counts(rows).select(*columns).collect())) == expected


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes):
    """Root of a list of digests, and the siblings before and after each leaf's ancestors."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            run = nodes[place - place % 3:place - place % 3 + 3]
            path.append((run[:place % 3], run[place % 3 + 1:]))
        nodes, places = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [p // 3 for p in places]
    return nodes[0], paths


def plain_manifest(rows):
    leaf = lambda r, text: digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, text)))
    sources = {}
    for r in rows:
        sources.setdefault(r.source, []).append(r)
    trees = []
    for _, own in sorted(sources.items(), key=lambda s: (s[0] is not None, (s[0] or "").encode())):
        own.sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text)))
        trees.append((own, *plain_tree([leaf(r, r.text) for r in own])))
    root, tops = plain_tree([subroot for _, subroot, _ in trees]) if trees else ("", [])
    for (own, subroot, paths), top in zip(trees, tops):
        for r, path in zip(own, paths):
            changed = r.text if r.text is None or r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % 2 else r.text.replace("\n", "")
            folded = leaf(r, changed)
            for before, after in path + top:
                folded = digest(*before, folded, *after)
            proof = digest(*(x for before, after in path + top for x in before + after))
            yield r.doc_id, leaf(r, r.text), subroot, root, proof, folded, folded == root


def test_manifest_equals_a_plain_tree(spark, tmp_path):
    # Made-up rows: one large source, small ones down to a single row, nulls in every column, and repeated rows.
    rows = [(i, f"line {i}\nend" if i % 3 else None, "en" if i % 5 else None, "big" if i % 4 else f"small {i % 9}", i if i % 7 else None) for i in range(500)]
    rows += [(None, "a\nb", None, None, None), (7, "again\n", "en", None, 3), (7, "again\n", "en", None, 3), (1000, "one\n", "en", "ü", 4)]
    for number, part in enumerate((rows, rows[:1], rows[-1:] * 2, [])):
        table = spark.createDataFrame(part, "doc_id long, text string, lang string, source string, n_chars int")
        table.repartition(5).write.parquet(f"{tmp_path}/{number}/documents.parquet")
        found = list(map(tuple, merkle.document_manifest(spark, f"{tmp_path}/{number}").collect()))
        assert sorted(found, key=str) == sorted(plain_manifest(table.collect()), key=str)
