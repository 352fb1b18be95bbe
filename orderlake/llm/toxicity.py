"""Score texts for toxicity after restoring disguised words.

Training takes a bounded sample of labelled documents in two halves. The first
gives a lexicon: words and beginnings of words that stand in toxic documents
and hardly in others. The second calibrates a logistic score from how many of
a document's restored words the lexicon knows, and how surely. The character
language model that restores the words counts all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orderlake.llm import deobfuscation
from orderlake.llm.batches import text_groups, texts_of, with_computed
from orderlake.llm.memory import Remembered, kept_by_worker
from orderlake.sources.tables import table_path

#: Most labelled documents in each half of the training sample.
SAMPLE_ROWS = 8_000
#: A lexicon entry stands in at least so many toxic documents of the sample, which are at least this share of all it stands in.
LEAST_TOXIC, LEAST_SHARE = 5, 0.8
LEXICON_SIZE = 5_000
BEGINNINGS = (4, 5, 6, 7)
HELD_OUT_OF = 5


@dataclass
class ToxicityModel:
    """Lexicon weights, language model costs and the logistic score's coefficients."""

    costs: np.ndarray
    lexicon: dict[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (-4.0, 1.0, 0.5)

    def scores(self, texts: list[str]) -> np.ndarray:
        x = self.evidence(texts)
        return 1 / (1 + np.exp(-np.clip(x @ np.array(self.coefficients), -30, 30)))

    def evidence(self, texts: list[str]) -> np.ndarray:
        """For each text: 1, the log of one more than the weights of its lexicon words, and the largest of them."""
        weights = kept_by_worker(hash((tuple(sorted(self.lexicon.items())), self.costs.tobytes())), lambda: _WordWeights(self))
        out = np.zeros((len(texts), 3))
        out[:, 0] = 1
        for i, text in enumerate(texts):
            found = [w for w in map(weights.__getitem__, words_of(text)) if w]
            if found:
                out[i, 1:] = np.log1p(sum(found)), max(found)
        return out

    def weight(self, word: str) -> float:
        """The largest weight among all that the written word can stand for."""
        found = (f for reading in deobfuscation.readings(word, self.costs) for f in features(reading))
        return max((self.lexicon.get(f, 0.0) for f in found), default=0.0)


class _WordWeights(Remembered):
    """Remembered weights of words under one model."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model
        self.squeezed = {deobfuscation.squeezed(f) for f in model.lexicon}

    def __missing__(self, word: str) -> float:
        return self.keep(word, self.model.weight(word) if self.may_weigh(word) else 0.0)

    def may_weigh(self, word: str) -> bool:
        """Whether a reading can be in the lexicon; tells without decoding for words of letters only."""
        plain = deobfuscation.squeezed(word.strip(deobfuscation.PLAIN_MARKS))
        if not plain.isalpha():
            return True
        return plain in self.squeezed or any(plain[:n] + "-" in self.squeezed for n in range(1, BEGINNINGS[-1] + 1))


def words_of(text: str) -> list[str]:
    """Lower-case words of a text, and each run of letters set apart by spaces as one more."""
    text = text.lower()
    return text.split() + [" ".join(run[0].split()) for run in deobfuscation.SPACED_OUT.finditer(text)]


def features(reading: str) -> list[str]:
    """Each word of a reading, and its beginnings with a mark that they are not whole."""
    return [f for word in reading.split() if len(word) > 2 for f in (word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n))]


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring: crc32 of its id as text leaves no remainder by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_OF == 0, F.lit(False))


def character_model(docs: DataFrame) -> np.ndarray:
    """Language model costs from the characters of all documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(deobfuscation.CLASSES**3, np.int64)
        for _, texts in text_groups(batches):
            counts += deobfuscation.trigram_counts(texts)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["trigram", "n"])

    rows = texts_of(docs).mapInArrow(counted, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(deobfuscation.CLASSES**3, np.int64)
    for trigram, n in rows:
        counts[trigram] = n
    return deobfuscation.trigram_costs(counts)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn a model from labelled documents that are not held out.

    Labels without an id or value don't count; an id with several labels takes
    the largest. Of documents that share their rarest-hashed passage (copies),
    one counts. Without labels of both kinds, no word has a weight and every
    text gets the same low score.
    """
    model = ToxicityModel(character_model(docs))
    known = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
        .dropna()
        .where(~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("half", (F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_OF > 2).cast("int"))
    )
    texts = texts_of(docs)

    def sample(half: int) -> DataFrame:
        # At most sample_rows rows of three numbers: small enough to broadcast.
        chosen = known.where(F.col("half") == half).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
        return texts.join(F.broadcast(chosen), "doc_id")

    costs = model.costs

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [], []
            for text in batch.column(0).to_pylist():
                words = words_of(text)
                passages = {" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
                keys.append(min(xxh3_64_intdigest(p.encode("utf-8", "surrogatepass")) for p in passages) >> 1)
                found.append(sorted({f for w in set(words) for f in features(deobfuscation.restore(w, costs))}))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), batch.column(1), pa.array(found, pa.list_(pa.string()))], names=["key", "toxic", "found"]
            )

    seen = sample(0).select("text", "toxic").mapInArrow(featured, "key long, toxic int, found array<string>")
    by_feature = (
        seen.dropDuplicates(["key"])
        .select(F.explode("found").alias("feature"), "toxic")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .where((F.col("toxic") >= LEAST_TOXIC) & (F.col("toxic") >= LEAST_SHARE * F.col("n")))
        .orderBy(F.desc("toxic"), "feature")
        .limit(LEXICON_SIZE)
    )
    model.lexicon = {f: float(np.log((toxic + 0.5) / (n - toxic + 0.5))) for f, toxic, n in by_feature.collect()}
    if model.lexicon:
        # Four numbers for each document of the bounded sample.
        measured = with_computed(
            sample(1).select("text", "toxic"), "evidence array<double>", lambda t: [pa.array(list(model.evidence(t)), pa.list_(pa.float64()))]
        )
        rows = measured.select("toxic", "evidence").collect()
        if rows:
            model.coefficients = _logistic(np.array([r.evidence for r in rows]), np.array([r.toxic for r in rows], float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    b = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(b)), x.T @ (y - p) - ridge * b)
        b += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, b))


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 in ``column``; empty texts have one too."""
    return with_computed(docs, f"{column} double", lambda texts: [pa.array(model.scores(texts))])


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from those ``labels`` that are not held out."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    model = train(docs, spark.read.parquet(table_path(tables, "labels")))
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
