"""Find personal data in whole texts: mail addresses, IP addresses, card and phone numbers.

Patterns find what is written in a standard form and passes its check. A
skip-chain conditional random field then adds what is written differently. Its
variables are the words that hold a digit or an @; all other words are known to
be no personal data. A word is scored by its shape and its neighbours, is linked
to the word beside it, and shares one more variable with every word of the text
that has the same letters and digits. Loopy message passing makes the labels of
linked words agree, so a number that is clear in one place is found in others.

The field learns from texts that the patterns have marked; no labels are needed.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, sample_by_hash, slices
from .words import split_words, utf8

KINDS = ("email", "ip", "card", "phone")
TRAINING_TEXTS = 4000  # texts from which the field learns
TRAINING_CHARS = 20_000  # longer texts are not learned from
FEATURES = 1 << 14
ROUNDS = 8  # of message passing; labels travel one word further in each
SURE = 0.8  # least probability of a label

_RUN = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

Span = tuple[int, int, int]  # kind, start, end


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and start. Takes time in proportion to the text, whatever it holds."""
    spans: list[Span] = []
    at = 0
    while "@" in text and (run := _RUN.search(text, at)):
        at = run.end()
        if text.startswith("@", at) and (domain := _DOMAIN.match(text, at + 1)):
            at = domain.end()
            spans.append((0, run.start(), at))
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def features(word: str, before: str, after: str) -> list[int]:
    """Numbers of the features that a word has, by its shape and the words beside it."""
    word = word[:80].strip(".,;:!?*#$%&\"'|")
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", word))
    short = re.sub(r"9+", "9", shape)
    digits = "".join(_DIGIT.findall(word))
    parts = [p for p in word.split(".") if p.isdecimal()]
    names = [
        "all",
        f"shape {shape}",
        f"short {short}",
        f"digits {len(digits)}",
        f"signs {''.join(sorted(set(short) - {'9', 'a'}))}",
        f"check {len(digits) >= 16 and passes_luhn(digits)} {len(parts) == 4 and all(len(p) < 4 and int(p) < 256 for p in parts)}",
        f"before {re.sub(r'[0-9]+', '9', before[-20:].lower())}",
        f"after {re.sub(r'[0-9]+', '9', after[:20].lower())}",
    ]
    return [zlib.crc32(name.encode()) % FEATURES for name in names]


@dataclass
class Marked:
    """The words of some texts that hold a digit or an @."""

    text: np.ndarray  # index of the text
    place: np.ndarray  # index of the word among all words
    start: np.ndarray  # first character in the text
    end: np.ndarray
    features: np.ndarray  # one row of feature numbers for each word
    group: np.ndarray  # number that words of one text with the same letters and digits share


def marked_words(texts: pa.Array) -> Marked:
    words = split_words(texts)
    data, offsets = utf8(texts)
    marks = np.concatenate([[0], np.cumsum(((data >= 48) & (data <= 57)) | (data == 64))])
    chosen = np.flatnonzero(marks[words.end] > marks[words.start])
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    owner = words.text_of()[chosen]
    first = chars[offsets[:-1]][owner]

    def word(k: int, text: int) -> str:
        if not words.first[text] <= k < words.first[text + 1]:
            return ""
        return data[words.start[k] : min(words.end[k], words.start[k] + 320)].tobytes().decode("utf-8", "ignore")

    rows, keys, groups = [], {}, []
    for k, text in zip(chosen.tolist(), owner.tolist()):
        this = word(k, text)
        rows.append(features(this, word(k - 1, text), word(k + 1, text)))
        core = re.sub(r"[\W_]+", "", this).lower()
        groups.append(keys.setdefault((text, core, 0 if words.end[k] - words.start[k] <= 320 else k), len(keys)))
    return Marked(
        owner, chosen, chars[words.start[chosen]] - first, chars[words.end[chosen]] - first,
        np.array(rows or np.zeros((0, 1)), dtype=np.int64), np.array(groups, dtype=np.int64),
    )


def labels_of(words: Marked, spans: list[list[Span]]) -> np.ndarray:
    """For each marked word, 1 + the kind of the first span that covers a part of it, or 0."""
    labels = np.zeros(len(words.text), dtype=np.int64)
    by_text = np.searchsorted(words.text, np.arange(len(spans) + 1))
    for text, found in enumerate(spans):
        begin, end = by_text[text], by_text[text + 1]
        for kind, start, stop in reversed(found):
            first = begin + np.searchsorted(words.end[begin:end], start, side="right")
            last = begin + np.searchsorted(words.start[begin:end], stop, side="left")
            labels[first:last] = kind + 1
    return labels


@dataclass
class Field:
    """Scores of a conditional random field over len(KINDS) + 1 labels; label 0 is no personal data."""

    weights: np.ndarray  # feature, label
    beside: np.ndarray  # label of a word, label of the next one
    alike: np.ndarray  # label of a word, label that all words like it share


def _log_sum(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(scores - top).sum(axis=axis))


def _agreement(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
    """How much more often two labels meet than by chance, as a logarithm."""
    counts = np.full((size, size), 0.1) + np.eye(size)
    np.add.at(counts, (first, second), 1)
    share = counts / counts.sum()
    return np.log(share / (share.sum(axis=1, keepdims=True) * share.sum(axis=0)))


def learn_field(texts: pa.Array, steps: int = 150) -> Field:
    """Learn each kind of score by itself from what the patterns find in ``texts``."""
    words, size = marked_words(texts), len(KINDS) + 1
    labels = labels_of(words, [pattern_spans(text or "") for text in texts.to_pylist()])
    weights, squares = np.zeros((FEATURES, size)), np.full((FEATURES, size), 1e-8)
    for _ in range(steps if len(labels) else 0):
        scores = weights[words.features].sum(axis=1)
        wrong = np.exp(scores - _log_sum(scores, 1)[:, None])
        wrong[np.arange(len(labels)), labels] -= 1
        slope = np.zeros_like(weights)
        np.add.at(slope, words.features, wrong[:, None, :])
        slope += 0.05 * weights
        squares += slope**2
        weights -= 0.5 * slope / np.sqrt(squares)

    follows = np.flatnonzero((np.diff(words.place) == 1) & (np.diff(words.text) == 0))
    lone_left = np.setdiff1d(np.arange(len(labels)), follows + 1)  # after a word without marks, or none
    beside = _agreement(
        np.concatenate([labels[follows], np.zeros(len(lone_left), dtype=np.int64)]), np.concatenate([labels[follows + 1], labels[lone_left]]), size
    )
    votes = np.zeros((words.group.max(initial=-1) + 1, size))
    np.add.at(votes, (words.group, labels), 1)
    repeated = votes.sum(axis=1)[words.group] > 1
    alike = _agreement(labels[repeated], votes.argmax(axis=1)[words.group][repeated], size)
    return Field(weights, beside, alike)


def marginals(field: Field, scores: np.ndarray, follows: np.ndarray, group: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Probabilities of each word's labels by loopy message passing.

    ``follows`` has each word whose next word is linked to it. Words of the same
    ``group`` are linked to one more variable, so the work grows with the words
    and not with the pairs of them. Exact where links form no circle.
    """
    size = scores.shape[1]
    ahead, back = np.zeros((len(follows), size)), np.zeros((len(follows), size))
    members = np.bincount(group, minlength=1)[group] > 1
    shared, group = np.zeros((members.sum(), size)), np.unique(group[members], return_inverse=True)[1]
    for _ in range(rounds):
        belief = scores.copy()
        belief[follows + 1] += ahead
        belief[follows] += back
        belief[members] += shared
        new_ahead = _log_sum((belief[follows] - back)[:, :, None] + field.beside, 1)
        new_back = _log_sum((belief[follows + 1] - ahead)[:, None, :] + field.beside, 2)
        said = _log_sum((belief[members] - shared)[:, :, None] + field.alike, 1)
        said -= said.max(axis=1, keepdims=True)
        heard = np.zeros((group.max(initial=-1) + 1, size))
        np.add.at(heard, group, said)
        shared = _log_sum((heard[group] - said)[:, None, :] + field.alike, 2)
        ahead, back = (m - m.max(axis=1, keepdims=True) if len(m) else m for m in (new_ahead, new_back))
        shared -= shared.max(axis=1, keepdims=True) if len(shared) else 0
    belief = scores.copy()
    belief[follows + 1] += ahead
    belief[follows] += back
    belief[members] += shared
    return np.exp(belief - _log_sum(belief, 1)[:, None])


def field_spans(field: Field, texts: pa.Array, contents: list[str]) -> list[list[Span]]:
    """What the field finds in each text: linked words with the same label are one span, without signs at its ends."""
    words = marked_words(texts)
    found: list[list[Span]] = [[] for _ in contents]
    if not len(words.text):
        return found
    linked = (np.diff(words.place) == 1) & (np.diff(words.text) == 0)
    scores = field.weights[words.features].sum(axis=1)
    scores[~np.concatenate([[False], linked])] += field.beside[0]
    scores[~np.concatenate([linked, [False]])] += field.beside[:, 0]
    shares = marginals(field, scores, np.flatnonzero(linked), words.group)
    labels = np.where(shares.max(axis=1) >= SURE, shares.argmax(axis=1), 0)
    joined = np.concatenate([[False], linked & (labels[1:] == labels[:-1])])
    firsts = np.flatnonzero(~joined)
    for first, last in zip(firsts.tolist(), [*(firsts[1:] - 1).tolist(), len(labels) - 1]):
        if not labels[first]:
            continue
        start, end, text = int(words.start[first]), int(words.end[last]), int(words.text[first])
        part = contents[text][start:end]
        inner = re.search(r"[\w+(](?:.*\w)?", part, re.DOTALL)
        if inner:
            found[text].append((int(labels[first]) - 1, start + inner.start(), start + inner.end()))
    return found


def all_spans(known: list[Span], added: list[Span]) -> list[Span]:
    """``known`` and those of ``added`` that touch none of them, by kind and start."""
    result, taken, at = list(known), sorted((start, end) for _, start, end in known), 0
    reach = np.maximum.accumulate([end for _, end in taken]) if taken else []
    starts = [start for start, _ in taken]
    for span in added:
        at = int(np.searchsorted(starts, span[2]))  # known spans that begin before this one ends
        if not at or reach[at - 1] <= span[1]:
            result.append(span)
    return sorted(result)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in the whole text of each document (doc_id, text; other columns are not read).

    The field learns from up to TRAINING_TEXTS of the documents, none longer
    than TRAINING_CHARS. Returns doc_id, n_email, n_ip, n_card and n_phone
    (found by patterns), base_sha256 (digest of their spans as
    kind:start:end, joined by commas) and spans (those and what the field adds,
    written likewise). Places count characters; ends are exclusive. Null and
    empty texts have no spans. Repeated rows stay.
    """
    text = F.col("text")
    sample = sample_by_hash(docs.where(text.rlike("[0-9@]") & (F.length(text) <= TRAINING_CHARS)).select("text"), "text", TRAINING_TEXTS)
    field = learn_field(sample.toArrow().column("text").combine_chunks())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            contents = [text or "" for text in texts.to_pylist()]
            known = [pattern_spans(text) for text in contents]
            added = field_spans(field, texts, contents)
            counts = [Counter(kind for kind, _, _ in spans) for spans in known]
            columns = [pa.array([c[kind] for c in counts], pa.int64()) for kind in range(len(KINDS))]
            digests = pa.array([sha256(written(spans).encode()).hexdigest() for spans in known])
            together = pa.array([written(all_spans(*spans)) for spans in zip(known, added)])
            names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, digests, together], names=names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {id_type}, {counts}, base_sha256 string, spans string")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document of the documents table."""
    return find_personal_data(read(spark, data_dir, "documents"))
