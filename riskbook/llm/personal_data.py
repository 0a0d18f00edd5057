"""Personal data in texts, found by fixed rules and by weak supervision.

Mail and IP addresses, card and phone numbers that meet their rules always count.  Other candidates,
such as credentials, national ids and names of persons and places, are uncertain.  Four labelers vote on every
candidate: its pattern, telling words near it, whether it stands alone in its context, and a gazetteer, which
also proposes the names it lists wherever they stand.
Expectation-maximisation estimates from all candidates how far each labeler can be trusted, and the
resulting probabilities train the classifier that decides on the uncertain ones.

Only counts of equal votes and traits leave the tasks, and of these there is a small fixed number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.common import read_table, stored, text_slices
from riskbook.llm.gazetteer import LISTED, Names

#: Kinds in the order in which spans with equal start are listed; the first four are decided by rules alone.
KINDS = ("email", "ip", "card", "phone", "credential", "national_id", "local_phone", "number", "name", "place")
RULED = 4

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
UNCERTAIN = {
    "credential": re.compile(r"(?i:password|passwd|token|secret|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?([A-Za-z0-9+/_.-]{8,})"
                             r"|\b(AKIA[0-9A-Z]{16})\b"),
    "national_id": re.compile(r"(?<![0-9-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])"),
    "local_phone": re.compile(r"(?<![0-9+])(\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4})(?![0-9])"),
    "name": re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof)\.? ([A-Z][a-z]+(?: [A-Z][a-z]+)?)"),
}
#: Words shortly before a span that speak for personal data, and words that speak against it.
TELLING = frozenset("""account akia birth born call card cell contact credit email fax ip key login mail mobile name passport
    password passwd phone secret security server social ssn tel telephone token user visa write""".split())
HARMLESS = frozenset("""article chapter edition equation figure invoice isbn issn issue item license line order page part
    product section serial table version volume""".split())
#: Capitalised words in a row, among which listed names are looked for.
CAPITALISED = re.compile(r"\b[A-Z][^\W\d_]+(?: [A-Z][^\W\d_]+)*\b")
WORD = re.compile(r"[a-z]+")
CONTEXT = 24

SPANS = "array<struct<start: int, kind: int, end: int, votes: int, traits: int>>"


def luhn(digits: str) -> bool:
    own = [int(d) for d in reversed(digits)]
    return (sum(own[::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])) % 10 == 0


def ruled_spans(text: str) -> Iterator[tuple[int, int, int, bool]]:
    """``kind, start, end, valid`` of every match of a rule's pattern, leftmost first and without overlap in a kind."""
    limit = 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > limit and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            limit = m.end()
            yield 0, start, limit, True
    for m in IP.finditer(text):
        yield 1, *m.span(), all(
            len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19:
            yield 2, *m.span(), luhn(digits)
    for m in PHONE.finditer(text) if "+" in text else ():
        yield 3, *m.span(), 9 <= sum(c.isdigit() for c in m[0]) <= 15


def listed_names(text: str, names: Names = LISTED) -> Iterator[tuple[int, int, int]]:
    """``start, kind, end`` of listed places, and of listed first names with the capitalised word after them."""
    for m in CAPITALISED.finditer(text):
        words, at, i = m[0].split(" "), m.start(), 0
        while i < len(words):
            pair = " ".join(words[i:i + 2])
            if pair in names.places or words[i] in names.persons:
                kind, found, n = "place" if pair in names.places else "name", pair, 2
            else:
                kind, found, n = "place" if words[i] in names.places else None, words[i], 1
            if kind:
                yield at, KINDS.index(kind), at + len(found)
            at, i = at + len(found) + 1, i + n


def vote(text: str, start: int, end: int, valid: bool | None, names: Names = LISTED) -> tuple[int, int]:
    """The four labelers' votes (0 none, 1 against, 2 for, as digits to base 3) and the traits of a span (bits).

    ``valid`` is None if no pattern found the span.
    """
    near = set(WORD.findall(text[max(0, start - CONTEXT):start].lower()))
    listed = 2 if near & TELLING else 1 if near & HARMLESS else 0
    glued = text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum()
    span = text[start:end]
    digits = sum(c.isdigit() for c in span)
    traits = (digits > 0, 2 * digits > len(span), len(span) >= 12, len(span) >= 20, any(c.isalpha() for c in span),
              bool(near & TELLING), bool(near & HARMLESS), glued)
    known = 2 if span in names.places or not names.persons.isdisjoint(span.split(" ")) else 0
    pattern = 0 if valid is None else 2 if valid else 1
    return pattern + 3 * listed + 9 * (1 if glued else 2) + 27 * known, sum(t << i for i, t in enumerate(traits))


def candidates(text: str, names: Names = LISTED) -> list[dict]:
    """All spans by start and kind; uncertain ones only where no other span lies."""
    found, more = [], []
    for kind, start, end, valid in ruled_spans(text):
        if valid:
            found.append((start, kind, end, True))
        elif KINDS[kind] == "card":
            more.append((start, KINDS.index("number"), end, False))
    for kind, pattern in UNCERTAIN.items():
        more += [(m.start(m.lastindex), KINDS.index(kind), m.end(m.lastindex), True) for m in pattern.finditer(text)]
    more += [(*name, None) for name in listed_names(text, names)]
    if more:
        taken = bytearray(len(text))
        for start, _, end, _ in found:
            taken[start:end] = b"x" * (end - start)
        for start, kind, end, valid in sorted(more, key=lambda c: (not c[3], c)):
            if not any(taken[start:end]):
                taken[start:end] = b"x" * (end - start)
                found.append((start, kind, end, valid))
    return [dict(zip(("start", "kind", "end", "votes", "traits"), (start, kind, end, *vote(text, start, end, valid, names))))
            for start, kind, end, valid in sorted(found)]


def trusted_votes(votes: np.ndarray, count: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that spans with these votes (rows x labelers: 0 none, 1 against, 2 for) are personal data.

    Alternates between the probabilities given how often each labeler votes for a span, and these rates given the
    probabilities, from a start in which all labelers count alike.  A labeler that doesn't vote on a span says
    nothing about it, and no span is likely or unlikely beforehand.
    """
    given, in_favour = votes > 0, votes == 2
    likely = 0.5 + 0.45 * (2 * in_favour.sum(1) - given.sum(1)) / np.maximum(given.sum(1), 1)
    for _ in range(rounds):
        logs = []
        for share in (likely * count, (1 - likely) * count):
            rate = (share @ in_favour + 1) / (share @ given + 2)
            logs.append(np.where(given, np.where(in_favour, np.log(rate), np.log(1 - rate)), 0).sum(1))
        likely = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return likely


def features(kind: np.ndarray, traits: np.ndarray) -> np.ndarray:
    return np.concatenate([np.eye(len(KINDS))[kind], traits[:, None] >> np.arange(8) & 1], 1)


def span_classifier(found: DataFrame) -> list[int]:
    """Codes (kind * 256 + traits) of the uncertain spans that count as personal data.

    ``found`` has ``spans``.  The classifier is a logistic regression on kind and traits, fitted by
    Newton steps on the probabilities from the labelers' votes.
    """
    table = found.select(F.inline("spans")).groupBy("kind", "votes", "traits").count().toPandas().sort_values(
        ["kind", "votes", "traits"])
    if table.empty:
        return []
    kind, traits, count = (table[c].to_numpy() for c in ("kind", "traits", "count"))
    likely = trusted_votes(table["votes"].to_numpy()[:, None] // 3 ** np.arange(4) % 3, count)
    x = features(kind, traits)
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (count * (likely - p)) - weights
        weights += np.linalg.solve((x * (count * p * (1 - p))[:, None]).T @ x + np.eye(len(weights)), slope).clip(-2, 2)
    every = np.stack(np.meshgrid(np.arange(RULED, len(KINDS)), np.arange(256), indexing="ij")).reshape(2, -1)
    return (every[0] * 256 + every[1])[features(*every) @ weights >= 0].tolist()


def candidate_spans(docs: DataFrame, names: Names = LISTED) -> DataFrame:
    """``doc_id, spans`` of every row of ``doc_id, text``; a null text has no spans."""
    listed = docs.sparkSession.sparkContext.broadcast(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int32()) for name in ("start", "kind", "end", "votes", "traits")]))
        for rows in text_slices(batches, "text"):
            spans = [candidates(t, listed.value) if t else [] for t in rows["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id long, spans {SPANS}")


def personal_spans(docs: DataFrame, names: Names = LISTED) -> DataFrame:
    """``doc_id, spans`` of every row, with the spans that count as personal data (``kind`` numbers KINDS).

    ``names`` are the persons and places to look for.  Null and empty texts have no spans, repeated rows each give a row,
    and other columns are ignored.
    """
    found = stored(candidate_spans(docs, names))
    accepted = F.array(*map(F.lit, span_classifier(found))).cast("array<int>")
    return found.withColumn("spans", F.filter("spans", lambda s: (s["kind"] < RULED) | F.array_contains(
        accepted, s["kind"] * 256 + s["traits"])))


def redact(text: str, accepted: set[int], names: Names = LISTED) -> str:
    """The text with each span of personal data replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for s in candidates(text, names):
        if s["kind"] < RULED or s["kind"] * 256 + s["traits"] in accepted:
            if s["start"] >= done:
                parts += [text[done:s["start"]], f"<{KINDS[s['kind']].upper()}>"]
            done = max(done, s["end"])
    return "".join(parts) + text[done:]


def without_personal_data(docs: DataFrame, names: Names = LISTED) -> DataFrame:
    """The rows of ``docs`` with personal data in ``text`` replaced; other columns stay as they are, null texts null."""
    accepted = set(span_classifier(candidate_spans(docs, names)))
    listed = docs.sparkSession.sparkContext.broadcast(names)

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield part.map(lambda t: redact(t, accepted, listed.value), na_action="ignore")

    return docs.withColumn("text", F.pandas_udf(run, "string")("text"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of mail and IP addresses, card and phone numbers of every document, and all spans of personal data."""
    found = personal_spans(read_table(spark, sf_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(RULED)]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("spans", lambda s: s["kind"] < RULED)), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
