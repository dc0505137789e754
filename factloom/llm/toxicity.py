"""Find insults in documents, also when letters are put into or left out of them.

Texts are compared by the letters that they have in the same order: every four
letters within six places count, less for each letter that is skipped. A
support vector machine over this string kernel learns from labelled documents.
Nyström landmarks, words that are typical of one label, keep it small. As the
kernel only sums over letter groups, the finished machine is one weight for each
group, and a text of any length is scored in one pass.

A label says that a document is toxic, not where. So the machine learns from each
word by how many documents of either label hold it, and a document is judged by
its worst few words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, slices
from .labelled import held_out, training_rows
from .words import utf8

MAX_LABELLED = 4000  # documents from which the machine learns
MAX_LABELLED_CHARS = 10_000  # longer ones are not learned from
LANDMARKS = 400
WORST = 3  # words that decide about a text
CLEAR = 0.3  # up to this score a word is no evidence
SPAN = 6
SKIP = 0.3  # weight for each skipped letter
LEAST_DOCUMENTS = 5  # with a word, before it is learned from
RIDGE = 1.0
TABLE_BITS = 22

#: The three further letters of a group, counted from its first.
GROUPS = list(combinations(range(1, SPAN), 3))

_OMIT = 255
#: Letters without case; white space is 0. The first bytes of longer characters and all signs are left out.
_LETTERS = np.full(256, _OMIT, dtype=np.uint8)
_LETTERS[[9, 10, 11, 12, 13, 32]] = 0
for _byte in range(26):
    _LETTERS[[65 + _byte, 97 + _byte]] = 1 + _byte
_LETTERS[48:58] = 27
for _byte in range(128, 192):
    _LETTERS[_byte] = 28 + (_byte & 31)


@dataclass
class Letters:
    """The letters of a batch of texts with white space around each text, cut into words."""

    letters: np.ndarray
    word: np.ndarray  # first letter of each
    first: np.ndarray  # n + 1: index of each text's first word

    def norms(self) -> np.ndarray:
        """By what each sentence is divided, so that long words do not weigh more."""
        return np.sqrt(np.add.reduceat(self.letters > 0, self.word, dtype=np.float32) + 1)


def read_letters(texts: pa.Array) -> Letters:
    data, offsets = utf8(texts)
    kept = _LETTERS[data]
    use = kept != _OMIT
    begin = np.concatenate([[0], np.cumsum(use)])[offsets]
    n = len(begin) - 1
    letters = np.zeros(begin[-1] + SPAN * (n + 1), dtype=np.uint8)
    place = np.arange(begin[-1]) + SPAN * (1 + np.repeat(np.arange(n), np.diff(begin)))
    letters[place] = kept[use]
    begin = begin[:-1] + SPAN * np.arange(n)  # where the white space before each text begins
    word = np.flatnonzero((letters[1:] != 0) & (letters[:-1] == 0))
    word = np.union1d(begin, word)  # the white space before a text counts as a word, so that no text is without one
    return Letters(letters, word, np.append(np.searchsorted(word, begin), len(word)))


def letter_groups(letters: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each way to skip letters, the table places of the groups from each letter on, and their weight."""
    wide = np.concatenate([letters, np.zeros(SPAN, dtype=np.uint8)]).astype(np.uint32)
    pairs = {gap: wide[:-gap] << np.uint32(6) | wide[gap:] for gap in range(1, SPAN)}
    n = len(letters)
    for a, b, c in GROUPS:
        group = pairs[a][:n] << np.uint32(12) | pairs[c - b][b : b + n]
        yield (group * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS), SKIP ** (c - 3)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by table place of a letter group
    line: np.ndarray  # by column of evidence()

    def margins(self, texts: Letters) -> np.ndarray:
        """The score of each word."""
        total = np.zeros(len(texts.letters), dtype=np.float32)
        if not len(texts.word):
            return total
        for places, weight in letter_groups(texts.letters):
            total += np.float32(weight) * self.weights[places]
        return np.add.reduceat(total, texts.word) / texts.norms()

    def evidence(self, texts: Letters) -> np.ndarray:
        """For each text, the scores of its WORST highest words (those above CLEAR), the log of its length, and 1."""
        margins = self.margins(texts)
        high = np.flatnonzero(margins > CLEAR)
        text = np.searchsorted(texts.first, high, side="right") - 1
        order = np.lexsort((-margins[high], text))
        high, text = high[order], text[order]
        rank = np.arange(len(text)) - np.searchsorted(text, text)
        top = np.full((len(texts.first) - 1, WORST), CLEAR)
        top[text[rank < WORST], rank[rank < WORST]] = margins[high[rank < WORST]]
        return np.column_stack([top, np.log(np.diff(texts.first)), np.ones(len(top))])

    def score(self, texts: pa.Array) -> np.ndarray:
        """For each text, the chance that it is toxic: 0 without any letter."""
        chance = 1 / (1 + np.exp(-np.clip(self.evidence(read_letters(texts)) @ self.line, -500, 500)))
        lettered = pc.match_substring_regex(pc.fill_null(texts, ""), r"\pL").to_numpy(zero_copy_only=False)
        return np.where(lettered, chance, 0.0)


def count_words(texts: list[str], labels: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The words of the texts, and in how many texts with label 0 and with label 1 each is."""
    seen = [Counter(), Counter()]
    for text, label in zip(texts, labels.tolist()):
        seen[label].update(set(re.findall(r"[^\W\d_]+", text.lower())))
    words = sorted(seen[0] | seen[1])
    return words, np.array([[seen[0][w], seen[1][w]] for w in words], dtype=float).reshape(-1, 2)


def fit_machine(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton's method.

    Row i stands for ``counts[i, 0]`` examples of label 0 and ``counts[i, 1]`` of label 1.
    """
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        score = rows @ weights.astype(np.float32)
        harmless, toxic = counts[:, 0] * (score > -1), counts[:, 1] * (score < 1)
        square = rows.T @ (rows * (harmless + toxic)[:, None].astype(np.float32))
        new = np.linalg.solve(square.astype(float) + RIDGE * np.eye(len(weights)), (toxic - harmless) @ rows)
        if np.allclose(new, weights, atol=1e-5):
            break
        weights = new
    return weights


def word_groups(words: list[str]) -> tuple[Letters, np.ndarray]:
    """The letters of some words, and the word that each letter belongs to."""
    letters = read_letters(pa.array(words, pa.string()))
    ends = np.append(letters.word[letters.first[:-1]], len(letters.letters))
    return letters, np.repeat(np.arange(len(words)), np.diff(ends))


def learn_from(texts: list[str], labels: np.ndarray, landmarks: int = LANDMARKS) -> ToxicityModel:
    """Learn from whole documents with a label of 0 or 1 each."""
    weights = np.zeros(1 << TABLE_BITS, dtype=np.float32)
    model = ToxicityModel(weights, np.zeros(WORST + 2))
    model.line[-1] = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    words, counts = count_words(texts, labels)
    if not words or labels.min() == labels.max():
        return model
    share = (counts.sum(axis=1) + 1) / (len(labels) + 2)
    contrast = (counts / np.bincount(labels, minlength=2)) @ [-1, 1] / np.sqrt(share * (1 - share))
    ranked = np.argsort(contrast, kind="stable")
    marks = np.union1d(ranked[: landmarks // 2], ranked[-(landmarks // 2) :])  # the most typical words of either label
    learned = np.union1d(np.flatnonzero(counts.sum(axis=1) >= LEAST_DOCUMENTS), marks)
    weights[:] = _fit_weights([words[k] for k in marks], [words[k] for k in learned], counts[learned])
    blocks = (read_letters(pa.array(texts[k : k + 100], pa.string())) for k in range(0, len(texts), 100))
    rows = np.concatenate([model.evidence(block) for block in blocks])
    for _ in range(25):  # logistic regression from the scores of the worst words to the label
        chance = 1 / (1 + np.exp(-np.clip(rows @ model.line, -30, 30)))
        slope = rows.T @ (labels - chance) - 0.1 * model.line
        model.line += np.linalg.solve(rows.T @ (rows * (chance * (1 - chance))[:, None]) + 0.1 * np.eye(rows.shape[1]), slope)
    return model


def _fit_weights(landmarks: list[str], words: list[str], counts: np.ndarray) -> np.ndarray:
    """The weight of each letter group, from how often words are in documents with label 0 and 1."""
    marks, mark = word_groups(landmarks)
    used = np.unique(np.concatenate([places for places, _ in letter_groups(marks.letters)]))
    column = np.full(1 << TABLE_BITS, len(used), dtype=np.int32)
    column[used] = np.arange(len(used))
    shape = np.zeros((len(used) + 1, len(landmarks)), dtype=np.float32)
    for places, weight in letter_groups(marks.letters):
        np.add.at(shape, (column[places], mark), weight)
    shape[column[_table_place_of_blank()]] = 0  # white space alone says nothing
    shape /= np.maximum(np.linalg.norm(shape, axis=0), 1e-9)
    values, vectors = np.linalg.eigh((shape.T @ shape).astype(float))
    strong = values > 1e-4 * values.max()
    shape = shape @ (vectors[:, strong] / np.sqrt(values[strong])).astype(np.float32)  # letter groups to Nyström features
    rows = np.concatenate([_features(words[k : k + 500], column, shape) for k in range(0, len(words), 500)])
    machine = fit_machine(np.column_stack([rows, np.ones(len(rows), dtype=np.float32)]), counts)
    weights = np.zeros(1 << TABLE_BITS, dtype=np.float32)
    weights[used] = shape[:-1] @ machine[:-1].astype(np.float32)
    return weights


def _table_place_of_blank() -> int:
    return int(next(letter_groups(np.zeros(1, dtype=np.uint8)))[0][0])


def _features(words: list[str], column: np.ndarray, shape: np.ndarray) -> np.ndarray:
    """The Nyström features of some words."""
    letters, word = word_groups(words)
    total = np.zeros((len(words), shape.shape[1]), dtype=np.float32)
    begin = np.searchsorted(word, np.arange(len(words)))
    for places, weight in letter_groups(letters.letters):
        total += np.float32(weight) * np.add.reduceat(shape[column[places]], begin, axis=0)
    return total / np.sqrt(np.add.reduceat(letters.letters > 0, begin, dtype=np.float32) + 1)[:, None]


def learn_toxicity(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> ToxicityModel:
    """A model learned from ``labels.toxic`` of up to ``limit`` documents that are not held out."""
    rows = training_rows(docs, labels, "toxic", limit, MAX_LABELLED_CHARS).toPandas().sort_values(["text", "label"])
    return learn_from(rows["text"].tolist(), rows["label"].to_numpy(dtype=np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """How toxic each document in ``docs`` is (doc_id, text; other columns are not read).

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).
    Null and empty texts score as white space does. Equal texts get equal
    scores; repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            score = model.score(batch.column("text"))
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "score", "predicted"])

    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` (any columns, text among them) that score below 0.5, unchanged."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(model.score(batch.column("text")) < 0.5))

    return docs.mapInArrow(clean, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document of the documents table, as its labels mark it."""
    docs = read(spark, data_dir, "documents")
    return score_toxicity(docs, learn_toxicity(docs, read(spark, data_dir, "labels")))
