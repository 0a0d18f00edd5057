"""Text operators on small rows made up for the tests, with nulls, empty texts, repeated rows and clashing columns."""

import hashlib
import math
import os
import random
import re

import pytest
import sentencepiece
from tokenizers import Tokenizer

from riskbook.llm import gazetteer, lm_difference, mixing, personal_data, pieces, quality, simhash, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, fingerprint string, copy int, of int, score string"
GOOD = "The committee met in the old town hall, and most of its members agreed with the plan."


def documents(spark, texts, start=0):
    rows = [(start + i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 4 else None, len(t or ""), "x", 7, 8, "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    texts = [None, "", "   ", GOOD, GOOD, GOOD + " So be it.", "a" * 30_000, "word " * 20_000, "é日😀\x00\n\t▁ ▁▁x", "<|endoftext|> a  b"]
    return documents(spark, texts).unionAll(documents(spark, [GOOD], 3))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(3, 1, 0), (5, 0, 0), (None, 1, 0), (4, None, None)], "doc_id long, quality int, toxic int")


def test_odd_rows_and_empty_tables_pass_every_operator(spark, odd, labels):
    for docs in (odd, odd.limit(0)):
        n = docs.count()
        assert quality.good_documents(docs, labels).columns == docs.columns
        assert simhash.near_duplicates(docs).count() == n
        assert simhash.without_near_duplicates(docs).columns == docs.columns
        assert personal_data.without_personal_data(docs).count() == n
        assert mixing.mixed(docs).columns == docs.columns
        assert pieces.encoded(docs).count() == n
        scores = lm_difference.cross_entropy_difference(docs, lm_difference.count_grams(lm_difference.mark_target(docs, labels)))
        assert scores.where("doc_id < 2 AND difference <> 0").count() == 0 and scores.count() == n


def test_simhash_links_all_fingerprints_within_two_bits(spark):
    base = 0x0123456789ABCDEF
    crowd = [base ^ (1 << i) for i in range(64)] + [base ^ (1 << i) ^ (1 << j) ^ (1 << 3) for i in range(5, 20) for j in (40, 50)]
    prints = [p - (1 << 64) if p >> 63 else p for p in {*crowd, 0, 3, 0xFF00, 0xFF01}]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()

    def groups(pairs):
        root = {p: p for p in prints}
        find = lambda p: p if root[p] == p else find(root[p])
        for a, b in pairs:
            root[find(a)] = find(b)
        return sorted(sorted(q for q in prints if find(q) == find(p)) for p in prints)

    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 2 for a, b in links)
    assert groups(links) == groups(near)


def test_near_copies_keep_the_smallest_id(spark, odd):
    kept = {r.doc_id for r in simhash.without_near_duplicates(odd).collect()}
    assert {0, 3} <= kept and not {1, 2, 4} & kept


def test_rows_are_told_apart_by_text_and_not_by_id_alone(spark):
    # Made-up rows: one id with two texts, and copies without an id.
    other = "Nothing in this sentence is like the first one, whichever way it is read."
    rows = [(1, GOOD), (1, other), (None, GOOD), (None, "w x y z"), (None, "w x y z"), (2, other)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, GOOD), (1, other), (None, "w x y z")], key=str)


def test_quality_learns_marks_it_has_not_seen_the_texts_of(spark):
    texts = [f"{w} {GOOD} {w}" if i % 2 else f"{w}!!! ### BUY {w}$$$ NOW!!! ###" for i, w in enumerate(f"w{i * 37}" for i in range(400))]
    docs = documents(spark, texts)
    labelled = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.good_documents(docs, labelled).collect()}
    assert sum((i in kept) == (i % 2 == 1) for i in range(400)) >= 396


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
            "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def plain_search(text):
    """All matches of the patterns that meet their rules, one pattern after another."""
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            doubled = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                    "card": 12 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                yield m.start(), order, m.end()


def test_ruled_spans_equal_a_plain_search_of_the_patterns():
    # Made-up numbers and addresses, joined at random.
    parts = ["1", "23", "4.5", "@", "a.b", "+", "-", " ", "(", "x", "é", "4111 1111 1111 1111", "1.2.3.4", ".", "256.1.1.1"]
    draw = random.Random(5)
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 25)))
        found = [(s["start"], s["kind"], s["end"]) for s in personal_data.candidates(text) if s["kind"] < personal_data.RULED]
        assert found == sorted(plain_search(text)), text


def test_labelers_that_agree_are_trusted_and_credentials_are_hidden(spark):
    # Made-up credentials.
    texts = [f'login with token = "ab{i}cdef0123456789" now, mail me{i}@example.org' for i in range(30)] + ["version 12"]
    hidden = [r.text for r in personal_data.without_personal_data(documents(spark, texts)).orderBy("doc_id").collect()]
    assert hidden[0] == 'login with token = "<CREDENTIAL>" now, mail <EMAIL>' and hidden[-1] == "version 12"


def test_listed_names_are_found_without_a_title(spark):
    # Made-up persons.
    texts = [f"Yesterday Maria Lopez met Peter in New York, {i} days late." for i in range(30)]
    spans = personal_data.candidates(texts[0])
    assert [(personal_data.KINDS[s["kind"]], texts[0][s["start"]:s["end"]]) for s in spans] == [
        ("name", "Maria Lopez"), ("name", "Peter"), ("place", "New York")]
    hidden = personal_data.without_personal_data(documents(spark, texts)).orderBy("doc_id").first().text
    assert hidden == "Yesterday <NAME> met <NAME> in <PLACE>, 0 days late."


def test_pieces_equal_the_library_and_decode_to_the_text(spark, odd):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    for row in pieces.encoded(odd).collect():
        assert row.ids == library.encode(texts[row.doc_id], add_eos=True)
        assert row.decoded == library.decode(row.ids)


def test_token_files_give_back_the_ids_in_order_and_by_document(spark, odd, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = str(tmp_path / "tokens")
    token_files.write_tokens(odd, path)
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    for row in token_files.read_tokens(spark, path).collect():
        assert row.ids == tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids + [token_files.END]
    assert [r.doc_id for r in token_files.read_tokens(spark, path, [8]).collect()] == [8]
    at = 0
    for row in token_files.token_positions(spark, path).orderBy("start").collect():
        assert row.start == at
        at += row.n_tokens


def test_difference_prefers_texts_like_the_target(spark):
    docs = documents(spark, [GOOD] * 20 + ["xkcd zzgq qqwv " * 8] * 20)
    counts = lm_difference.count_grams(docs.selectExpr("text", "doc_id < 10 AS is_target"))
    scores = {r.doc_id: r.difference for r in lm_difference.cross_entropy_difference(docs, counts).collect()}
    assert max(scores[i] for i in range(20)) < min(scores[i] for i in range(20, 40))


def test_difference_tells_words_of_equal_letter_patterns_and_other_scripts_apart(spark):
    # Made-up texts: each pair of lists has the same letters or byte classes in other words.
    for ours, others in ((["abcab cabca", "cabca abcab bcabc"], ["bcabc abcab", "abcab bcabc cabca"]), (["мир дом", "дом мир"], ["лес сон", "сон лес"]),
                         (["天地人", "人天地"], ["山水火", "火山水"])):
        docs = documents(spark, ours * 10 + others * 10)
        marked = docs.withColumn("is_target", docs.doc_id < 20)
        scores = {r.doc_id: r.difference for r in lm_difference.cross_entropy_difference(marked, lm_difference.count_grams(marked)).collect()}
        assert max(scores[i] for i in range(20)) < -0.3 and min(scores[i] for i in range(20, 40)) > 0.3


def test_losses_by_hand_leave_out_the_text_itself(spark):
    # Vocabulary: a, b, the text's end, and one place for unknown words.
    docs = documents(spark, ["a b", "a", "b"]).selectExpr("doc_id", "text", "doc_id < 2 AS is_target")
    row = lm_difference.cross_entropy_difference(docs, lm_difference.count_grams(docs)).where("doc_id = 1").first()
    # Without text 1 the target is "a b": a, b and the end once each, and the pairs end-a, a-b, b-end.
    target = [(1 + 8 * 2 / 7) / 9, (0 + 8 * 2 / 7) / 9]
    background = [(0 + 8 * 1 / 6) / 9, (0 + 8 * 2 / 6) / 8]
    assert row.n_symbols == 2
    assert row.target_loss == pytest.approx(-sum(map(math.log, target)) / 2)
    assert row.background_loss == pytest.approx(-sum(map(math.log, background)) / 2)


def test_difference_within_a_corpus_equals_that_by_its_counts(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    marked = lm_difference.mark_target(docs, labels)
    expected = {r.doc_id: r for r in lm_difference.cross_entropy_difference(marked, lm_difference.count_grams(marked)).collect()}
    found = lm_difference.likeness_to_good_text(spark, sf001).collect()
    assert len(found) == len(expected) == docs.count()
    assert all(tuple(r) == pytest.approx(tuple(expected[r.doc_id])) for r in found)


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = documents(spark, ["w " * (1 + i % 7) for i in range(600)])
    first, again = (mixing.copies(docs).orderBy("doc_id").collect() for _ in range(2))
    assert first == again and {r.copies for r in first} <= {0, 1, 2}
    for source in {r.source for r in first}:
        own = [r for r in first if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 7
    assert mixing.mixed(docs).count() == sum(r.copies for r in first)


def test_sources_come_within_a_document_of_their_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sizes = {}
    for r in docs.collect():
        sizes.setdefault(r.source, []).append(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")))
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    targets, left, rest = {}, 1.5 * sum(map(sum, sizes.values())), set(order)
    while True:  # sources that would pass twice their size stop there, and the others share what is left
        level = left / sum(weights[s] for s in rest) if rest else 0
        full = {s for s in rest if weights[s] * level > 2 * sum(sizes[s])}
        if not full:
            break
        targets |= {s: 2 * sum(sizes[s]) for s in full}
        left, rest = left - sum(targets[s] for s in full), rest - full
    targets |= {s: weights[s] * level for s in rest}
    rows = mixing.document_mix(spark, sf001).join(docs.select("doc_id", "source"), "doc_id").collect()
    for source, own in sizes.items():
        found = [r for r in rows if r.source == source]
        assert found[0].target == pytest.approx(targets[source]) and all(r.taken <= 2 * r.size for r in found)
        assert abs(sum(r.taken for r in found) - targets[source]) <= sorted(own)[len(own) // 2]


def test_numbers_that_fail_their_check_are_no_personal_data(spark):
    # Made-up numbers and persons: each number has a vote for and one against, each listed name two for and none against.
    texts = [f"Yesterday 4111 1111 1111 11{i:02d} met Zora in Newtown, {i} days late, see a{i}@example.org." for i in range(12, 60)]
    names = gazetteer.names_from(spark.createDataFrame([("person", "Zora"), ("place", "Newtown"), ("place", None)], "kind string, name string"))
    found = personal_data.personal_spans(documents(spark, texts), names).collect()
    kinds = {personal_data.KINDS[s.kind] for r in found for s in r.spans}
    assert {"name", "place", "email"} <= kinds and "number" not in kinds


def test_without_labels_all_documents_stay(spark, odd, labels):
    assert quality.good_documents(odd, labels.limit(0)).count() == odd.count()
    assert quality.fit([], []) == 0.5


def test_digests_of_documents(spark, sf001):
    row = pieces.piece_digests(spark, sf001).where("doc_id = 1").first()
    text = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id = 1").first().text
    assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
