"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1.  A run of three letters is bound from its
letters' vectors, each shifted by its place, and a text's profile is the sum of the
vectors of its runs.  Languages have profiles too, summed over sample documents, and a
text has the language whose profile points most nearly the same way (by cosine).
"""

from __future__ import annotations

import sys
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text_arrays import mix, text_function

DIMENSIONS = 512
#: Documents sampled for each language.
SAMPLE_DOCUMENTS = 300
UNKNOWN = "und"
_BLOCK = 8 << 20

_KIND = [unicodedata.category(chr(i))[0] for i in range(sys.maxunicode + 1)]
#: By code point: is it a letter, and may it stand inside a word?  Accents and vowel signs may, but are no letters.
_LETTER = np.array([kind == "L" for kind in _KIND])
_IN_WORD = np.array([kind in "LM" for kind in _KIND])
del _KIND


def _letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A random row of +1 and -1 for each code point, the same everywhere."""
    seeds = mix(letters.astype(np.uint64))[:, None] + np.arange(DIMENSIONS, dtype=np.uint64)
    return (mix(seeds) >> np.uint64(63)).astype(np.float32) * 2 - 1


def profiles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's profile, and whether it has a letter at all."""
    texts = [(text or "").lower() for text in texts]
    # Two blanks before each text keep its runs apart from the ones before.
    points = np.frombuffer("".join(f"  {t}" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    letter = _IN_WORD[points]
    letters, code = np.unique(np.where(letter, points, 32), return_inverse=True)
    size = len(letters)
    runs = (code[:-2] * size + code[1:-1]) * size + code[2:]
    inside = (letter[:-2].astype(np.int8) + letter[1:-1] + letter[2:] >= 2) & (row[:-2] == row[2:])
    runs, row_of_run = runs[inside], row[:-2][inside]
    if size**3 <= _BLOCK:
        distinct = np.flatnonzero(np.bincount(runs, minlength=size**3))
        place = np.zeros(size**3, np.int64)
        place[distinct] = np.arange(len(distinct))
        runs = place[runs]
    else:
        distinct, runs = np.unique(runs, return_inverse=True)
    vectors = _letter_vectors(letters)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    columns = max(1, _BLOCK // max(1, len(texts)))
    for start in range(0, len(distinct), columns):
        part = distinct[start : start + columns]
        bound = np.roll(vectors, 2, axis=1)[part // size**2] * np.roll(vectors, 1, axis=1)[part // size % size]
        bound *= vectors[part % size]
        mine = slice(None) if len(part) == len(distinct) else (runs >= start) & (runs < start + columns)
        counts = np.bincount(row_of_run[mine] * len(part) + runs[mine] - start, minlength=len(texts) * len(part))
        out += counts.reshape(len(texts), len(part)).astype(np.float32) @ bound
    return out, np.bincount(row[_LETTER[points]], minlength=len(texts)) > 0


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class LanguageProfiles:
    """One profile for each language, and the comparison of texts with all of them."""

    def __init__(self, rows: np.ndarray, languages: list[str]):
        """``rows`` has the profiles of sample documents, and ``languages`` the language of each."""
        self.languages = sorted(set(languages))
        owner = np.array([self.languages.index(x) for x in languages], np.int64)
        # Each document weighs the same, however long it is.
        sums = [_unit(rows[owner == i]).sum(axis=0) for i in range(len(self.languages))]
        self.rows = _unit(np.array(sums, np.float32).reshape(-1, DIMENSIONS))

    def predict(self, column: pa.Array) -> pa.Array:
        rows, known = profiles(column.to_pylist())
        if self.languages:
            cosine = _unit(rows) @ self.rows.T
            best = cosine.argmax(axis=1)
            names = np.where(known, np.array(self.languages, object)[best], UNKNOWN)
            score = np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0)
        else:
            names, score = np.full(len(rows), UNKNOWN, object), np.zeros(len(rows))
        return pa.StructArray.from_arrays(
            [pa.array(names.tolist(), pa.string()), pa.array(score.astype(float))], names=["lang", "score"]
        )


def _profile_lists(column: pa.Array) -> pa.Array:
    rows, _ = profiles(column.to_pylist())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * DIMENSIONS), pa.array(rows.ravel()))


def learn_languages(labelled: DataFrame) -> LanguageProfiles:
    """Learn from a bounded sample: ``SAMPLE_DOCUMENTS`` documents of each language on average, fewer if there are fewer.

    Whole texts are learned from; tasks turn them into profiles, which have a fixed size.  Rows without
    text or language are not used; of repeated ids one text is.  The sample depends only on the rows.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count().withColumnRenamed("lang", "_lang")
    chosen = (
        labelled.join(F.broadcast(sizes) if sizes.count() < 10_000 else sizes, F.col("lang") == F.col("_lang"))
        .filter(F.pmod(F.xxhash64("doc_id"), F.col("count")) < SAMPLE_DOCUMENTS)
        .groupBy("lang", "doc_id")
        .agg(F.min("text").alias("text"))
        .select("lang", "doc_id", text_function(_profile_lists, "array<float>")(F.col("text")).alias("profile"))
        .orderBy("lang", "doc_id")
        .toArrow()
    )
    rows = chosen["profile"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return LanguageProfiles(rows.reshape(-1, DIMENSIONS), chosen["lang"].to_pylist())


def predict_languages(documents: DataFrame, held_out: int = 2, folds: int = 4) -> DataFrame:
    """Per document: its predicted language and the cosine with that language's profile.

    Languages are learned from the documents outside the fold ``held_out``.  A text that is
    null or has no letter gets ``und`` and 0.
    """
    held = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds)) == held_out
    model = learn_languages(documents.filter(~held))
    guess = text_function(model.predict, "lang string, score double")(F.col("text"))
    return documents.select("doc_id", held.alias("held_out"), guess.alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score")
    )


def run_predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    return predict_languages(spark.read.parquet(f"{folder}/documents.parquet"))
