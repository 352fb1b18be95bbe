"""Find and mask personal data: e-mail and IP addresses, card and phone numbers.

Rules find what follows the usual forms. A character tagger, trained on the
rules' spans in a bounded sample of documents, adds likely spans that the
rules' checks or forms leave out, such as a phone number with 00 for the plus.
It reads only the surroundings of digits and at signs, since each of these
kinds holds one of them, in windows that overlap by half. Each character takes
its tag from the window that has it nearest to its middle.
"""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.batches import texts_of, with_computed
from orderlake.llm.tagger import WINDOW, Tagger, classes_of
from orderlake.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

SAMPLE_ROWS = 2_000
#: Most training windows, most of one document, and training steps.
SAMPLE_WINDOWS, WINDOWS_PER_DOCUMENT, STEPS = 4_000, 20, 160
#: The tagger's spans are at least so long.
LEAST_LENGTH = 7
#: Characters read around digits and at signs.
AROUND = 16

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@]+")


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append(("email", start, end))
        else:
            end = max(end, at + 1)
        at = text.find("@", max(end, at + 1))
    return found


def rule_spans(text: str) -> list[Span]:
    """Spans of the usual forms by kind, then start: leftmost, not overlapping within a kind, failed ones dropped."""
    spans = _emails(text)
    if _SIGNS.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 13:
                digits = re.sub("[^0-9]", "", m[0])
                if 13 <= len(digits) <= 19 and _luhn(digits):
                    spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def _windows(text: str) -> list[int]:
    """Starts of the windows that cover the surroundings of all digits and at signs."""
    starts: list[int] = []
    begin = end = None
    for m in [*_SIGNS.finditer(text), None]:
        if end is not None and (m is None or m.start() - AROUND > end):
            starts += range(begin, max(begin + 1, end - WINDOW // 2), WINDOW // 2)
            begin = None
        if m:
            begin = max(0, m.start() - AROUND) if begin is None else begin
            end = m.end() + AROUND
    return starts


def _framed(classes: np.ndarray, starts: list[int]) -> np.ndarray:
    padded = np.concatenate([classes, np.zeros(WINDOW, np.int64)])
    return padded[np.array(starts)[:, None] + np.arange(WINDOW)]


def _tags(length: int, spans: list[Span]) -> np.ndarray:
    """Two tags for each kind: its first character, and the others."""
    tags = np.zeros(length + WINDOW, np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 * KINDS.index(kind) + 2
        tags[start] -= 1
    return tags


def training_windows(text: str, spans: list[Span]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of a labelled text with their tags, also with its phone numbers written with 00 for the plus."""
    for _, start, _ in sorted((s for s in spans if s[0] == "phone"), key=lambda s: -s[1])[: len(text) % 2 * len(spans)]:
        text = f"{text[:start]}00{text[start + 1 :]}"
        spans = [(k, s + (s > start), e + (e > start)) for k, s, e in spans]
    starts = _windows(text)[:WINDOWS_PER_DOCUMENT]
    if not starts:
        return np.zeros((0, WINDOW), np.int64), np.zeros((0, WINDOW), np.int64)
    return _framed(classes_of(text), starts), _framed(_tags(len(text), spans), starts)


def train_tagger(texts: list[str], steps: int = STEPS) -> Tagger | None:
    """A tagger for the rules' spans in the texts; none if there are no spans."""
    made = [training_windows(text, rule_spans(text)) for text in texts]
    if not any(y.any() for _, y in made):
        return None
    x, y = (np.concatenate(part) for part in zip(*made))
    order = np.random.default_rng(0).permutation(len(x))[:SAMPLE_WINDOWS]
    tagger = Tagger(2 * len(KINDS) + 1)
    tagger.train(x[order], y[order], steps)
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The tagger's own spans in each text."""
    starts = [_windows(text) for text in texts]
    out: list[list[Span]] = [[] for _ in texts]
    owners = [i for i, own in enumerate(starts) if own]
    if not owners:
        return out
    windows = np.concatenate([_framed(classes_of(texts[i]), starts[i]) for i in owners])
    decoded = np.concatenate([tagger.decode(windows[i : i + 4096]) for i in range(0, len(windows), 4096)])
    at, quarter = 0, WINDOW // 4
    for i in owners:
        tags = np.zeros(len(texts[i]) + WINDOW, np.int8)
        for n, start in enumerate(starts[i]):
            # The edges count only where no other window is nearer.
            joined = n > 0 and starts[i][n - 1] + WINDOW // 2 == start
            skip = quarter if joined else 0
            tags[start + skip : start + WINDOW] = decoded[at + n, skip:]
        at += len(starts[i])
        out[i] = _spans_of(tags[: len(texts[i])])
    return out


def _spans_of(tags: np.ndarray) -> list[Span]:
    kind = (tags + 1) // 2
    edges = np.flatnonzero((np.diff(kind, prepend=0) != 0) | (tags % 2 == 1)).tolist() + [len(tags)]
    return [
        (KINDS[kind[a] - 1], a, b) for a, b in zip(edges, edges[1:]) if kind[a] and b - a >= LEAST_LENGTH
    ]


def all_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the rules' spans, and those with the tagger's that overlap none of them."""
    ruled = [rule_spans(text) for text in texts]
    if tagger is None:
        return [(r, r) for r in ruled]
    both = []
    for text, rules, tagged in zip(texts, ruled, tagged_spans(texts, tagger)):
        more = []
        for kind, start, end in tagged:
            piece = text[start:end]
            start, end = start + len(piece) - len(piece.lstrip()), end - len(piece) + len(piece.rstrip())
            plausible = "@" in piece if kind == "email" else sum(map(str.isdigit, piece)) >= LEAST_LENGTH
            if plausible and all(end <= s or start >= e for _, s, e in rules):
                more.append((kind, start, end))
        both.append((rules, sorted([*rules, *more], key=lambda s: (KINDS.index(s[0]), s[1]))))
    return both


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def fit(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Tagger | None:
    """Train a tagger on the rules' spans in at most ``sample_rows`` documents that have some."""
    texts = texts_of(docs).where(F.col("text").rlike(r"@[A-Za-z0-9-]+\.|[0-9]{3}")).withColumn("hash", F.xxhash64("text"))
    # Hashes choose about twice as many texts as needed, so tasks send few rows however many there are.
    chosen = texts.where(F.pmod("hash", F.lit(max(1, texts.count()))) < 2 * sample_rows)
    # The surroundings of the first signs do; a whole text can be very long.
    parts = F.slice(F.regexp_extract_all("text", F.lit(r"(?s).{0,60}[0-9@].{0,80}"), F.lit(0)), 1, WINDOWS_PER_DOCUMENT)
    rows = chosen.select("hash", F.concat_ws("\n", parts).alias("text")).orderBy("hash", "text").limit(sample_rows).collect()
    return train_tagger([row.text for row in rows])


def masked(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets; null texts stay null."""

    def mask(texts: list[str]) -> list[pa.Array]:
        out = []
        for text, (_, spans) in zip(texts, all_spans(texts, tagger)):
            end, kept = 0, []
            for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
                if start >= end:
                    kept += [text[end:start], f"[{kind.upper()}]"]
                end = max(end, stop)
            out.append("".join([*kept, text[end:]]))
        return [pa.array(out, pa.string())]

    changed = with_computed(docs, "__masked string", mask)
    return changed.withColumn("text", F.when(F.col("text").isNotNull(), F.col("__masked"))).drop("__masked")


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """For each document the count of the rules' spans by kind, their checksum, and all spans."""

    def found(texts: list[str]) -> list[pa.Array]:
        both = all_spans(texts, tagger)
        counts = [pa.array([sum(s[0] == kind for s in rules) for rules, _ in both], pa.int64()) for kind in KINDS]
        sums = pa.array([sha256(written(rules).encode()).hexdigest() for rules, _ in both], pa.string())
        return [*counts, sums, pa.array([written(spans) for _, spans in both], pa.string())]

    fields = ", ".join(f"n_{kind} long" for kind in KINDS) + ", base_sha256 string, spans string"
    return with_computed(texts_of(docs), fields, found).drop("text")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in all ``documents``."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return find_personal_data(docs, fit(docs))
