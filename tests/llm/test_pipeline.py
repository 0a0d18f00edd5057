"""The whole corpus pipeline over the documents of a thousand rows."""

import os
import re

import sentencepiece

import corpus_pipeline
from riskbook.llm.common import read_table

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def test_every_stage_takes_effect(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    good = corpus_pipeline.keep_good(spark, docs, sf01)
    single = {r.doc_id: r.text for r in corpus_pipeline.keep_one_copy(spark, good, sf01).collect()}
    assert len(single) < good.count() < docs.count()

    mixed = corpus_pipeline.run(spark, sf01).collect()
    copies = {}
    for row in mixed:
        copies[row.doc_id] = copies.get(row.doc_id, 0) + 1
    assert copies.keys() <= single.keys() and len(copies) > len(single) / 2 and max(copies.values()) == 2

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert any(EMAIL.search(single[doc]) for doc in copies)
    for row in mixed:
        text = library.decode(row.ids)
        assert row.n_tokens == len(row.ids) and row.ids[-1] == library.eos_id() and not EMAIL.search(text)
        if not re.search(r"[@\d]", single[row.doc_id]):  # nothing here looks like an address or a number
            assert text.split()[:1] == single[row.doc_id].split()[:1]
