"""Tell the language of texts by character models, and reject what fits none.

Each language has its own model. The one that needs the fewest bits per character
wins. A text is rejected if it needs many more bits than texts of that language do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstream.llm.characters import CharacterModel, count_runs, fit, fold
from vitalstream.llm.tables import read_table, ship_package
from vitalstream.llm.words import slices

UNKNOWN = "und"
#: How far a text may be from its language's usual bits towards those of blind guessing.
TOLERANCE = 0.5


@dataclass
class LanguageModel:
    characters: CharacterModel
    usual: np.ndarray

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Language, score, bits per character and acceptance of each row."""
        names = np.array([*self.characters.languages, UNKNOWN], dtype=object)
        if len(names) == 1:
            return np.full(len(column), UNKNOWN, dtype=object), np.zeros(len(column)), np.zeros(len(column)), np.zeros(len(column), dtype=bool)
        bits, lengths = self.characters.cross_entropies(column)
        best, some = bits.argmin(axis=1), lengths > 0
        least = bits.min(axis=1)
        # The odds of the other languages, for a text of 20 characters at most: longer ones would all score 1.
        odds = np.exp2(-(bits - least[:, None]) * np.minimum(lengths, 20)[:, None]).sum(axis=1)
        room = TOLERANCE * (-self.characters.rest[best] - self.usual[best])
        limit = self.usual[best] + room * (1 + 20 / np.maximum(lengths, 1))  # short texts vary more
        return names[np.where(some, best, -1)], np.where(some, 1 / odds, 0.0), np.where(some, least, 0.0), some & (least <= limit)


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learn every language in ``lang`` from all documents that name one.

    The counts cover every text, and so does the usual number of bits: the mean over
    a language's texts that hold a letter, each under its own language only.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    model = LanguageModel(fit(count_runs(known)), np.zeros(0))
    languages = model.characters.languages
    if not languages:
        return model
    shared = docs.sparkSession.sparkContext.broadcast(model.characters)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"], 1 << 20):
                part = batch.slice(begin, end - begin)
                for name in part["lang"].unique().to_pylist():
                    bits, lengths = shared.value.only(name).cross_entropies(part["text"].filter(pc.equal(part["lang"], name)))
                    found = bits[lengths > 0, 0]
                    yield pa.record_batch([pa.array([name] * len(found), pa.string()), pa.array(found)], names=["lang", "bits"])

    measured = dict(known.mapInArrow(measure, "lang string, bits double").groupBy("lang").agg(F.avg("bits")).collect())
    model.usual = np.array([measured.get(x, -model.characters.rest[k] / 2) for k, x in enumerate(languages)])
    return model


def train_languages(docs: DataFrame) -> LanguageModel:
    """Learn from all documents but those held out for tests."""
    return learn_languages(docs.where(fold() != 1))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """A row for each document: language, score, bits per character, and whether it is accepted.

    Null texts and texts without letters are ``und`` and not accepted. If no
    document names a language, all are.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"], 1 << 20):
                part = batch.slice(begin, end - begin)
                lang, score, bits, accepted = shared.value.predict(part["text"])
                yield pa.record_batch([part["doc_id"], part["held_out"], pa.array(lang, pa.string()), pa.array(score), pa.array(bits), pa.array(accepted)], names=["doc_id", "held_out", "lang_pred", "score", "bits", "accepted"])

    held_out = F.coalesce(fold() == 1, F.lit(False)).alias("held_out")
    return docs.select("doc_id", held_out, "text").mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double, bits double, accepted boolean")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, with all their columns.

    All documents teach. Each is judged by what those of the other folds have taught,
    since noise that names a language would fit a model that has learned from it.
    """
    ship_package(docs.sparkSession)
    own = F.coalesce(fold(), F.lit(0))

    def judge(part: int) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(learn_languages(docs.where(own != part)))

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text = batch.column(batch.schema.names.index("text"))
                for begin, end in slices(text, 1 << 20):
                    accepted = shared.value.predict(text.slice(begin, end - begin))[3]
                    yield batch.slice(begin, end - begin).filter(pa.array(accepted))

        return docs.where(own == part).mapInArrow(keep, T.StructType(docs.schema.fields))

    return judge(0).union(judge(1)).union(judge(2))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of the corpus."""
    docs = read_table(spark, folder, "documents")
    return predict_languages(docs, train_languages(docs))
