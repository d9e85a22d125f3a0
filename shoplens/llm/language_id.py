"""Language identification with unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A word can be
cut into pieces in many ways; its probability in a language is the sum over all of them,
computed by a forward pass over its characters. A text belongs to the language in which its
words are the most probable. Expectation-maximisation learns the piece probabilities from
labelled texts with the same pass, run forward and backward.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.work import written
from shoplens.session import ship_package

UNKNOWN = "und"
#: The vocabulary marks the start of a word with this character.
START = "▁"
#: Characters of a word scored at once; longer runs are scored part by part.
MAX_CHARACTERS = 32
#: Probability of a character that is no piece, and of a piece that a language never used.
FLOOR = 1e-7
REMEMBERED_WORDS = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.multiply.accumulate(np.r_[np.uint64(1), np.full(MAX_CHARACTERS, _BASE)])


class Pieces:
    """A vocabulary that finds the pieces in many words at once."""

    def __init__(self, pieces: list[str]):
        self.longest = min(MAX_CHARACTERS, max(map(len, pieces)))
        hashes = np.zeros(len(pieces), np.uint64)
        for row, piece in enumerate(pieces):
            value = 0
            for character in piece:
                value = (value * int(_BASE) + ord(character) + 1) & (1 << 64) - 1
            hashes[row] = value
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def spans(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, rows, pieces): which words have which piece from start to end.

        Spans come by ascending end. All words must have the same number of characters.
        """
        size = len(words[0])
        codes = np.frombuffer("".join(words).encode("utf-32-le", "replace"), "<u4")
        codes = codes.reshape(len(words), size).astype(np.uint64) + np.uint64(1)
        total = np.zeros((size + 1, len(words)), np.uint64)
        for end in range(1, size + 1):
            total[end] = total[end - 1] * _BASE + codes[:, end - 1]
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                found = total[end] - total[start] * _POWERS[end - start]
                at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
                rows = np.flatnonzero(self.hashes[at] == found)
                if len(rows):
                    yield start, end, rows, self.order[at[rows]]


def _forward(pieces: Pieces, words: list[str], chances: np.ndarray):
    """The summed probability of each prefix of each word in each language, and the spans."""
    size = len(words[0])
    prefix = np.zeros((size + 1, len(words), chances.shape[1]))
    prefix[0] = 1
    spans, done = list(pieces.spans(words)), 0
    for end in range(1, size + 1):
        prefix[end] = prefix[end - 1] * FLOOR
        while done < len(spans) and spans[done][1] == end:
            start, _, rows, found = spans[done]
            prefix[end, rows] += prefix[start, rows] * chances[found]
            done += 1
    return prefix, spans


def _by_size(words: list[str], most: int = 1 << 14) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of words with equally many characters, with their places in ``words``."""
    places: dict[int, list[int]] = {}
    for place, word in enumerate(words):
        places.setdefault(len(word), []).append(place)
    for same in places.values():
        for start in range(0, len(same), most):
            part = same[start:start + most]
            yield part, [words[i] for i in part]


def word_scores(pieces: Pieces, words: list[str], chances: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language, over all segmentations."""
    out = np.zeros((len(words), chances.shape[1]))
    for places, group in _by_size(words):
        prefix, _ = _forward(pieces, group, chances)
        out[places] = np.log(prefix[-1])
    return out


def piece_uses(pieces: Pieces, words: list[str], counts: np.ndarray,
               chances: np.ndarray) -> np.ndarray:
    """Expected uses of each piece in words seen ``counts`` times, in one language."""
    out = np.zeros(len(chances))
    for places, group in _by_size(words):
        prefix, spans = _forward(pieces, group, chances[:, None])
        prefix = prefix[:, :, 0]
        rest = np.zeros_like(prefix)
        rest[-1] = counts[places] / prefix[-1]
        last = len(prefix) - 1
        spans.sort(key=lambda span: -span[1])
        done = 0
        for end in range(last, 0, -1):
            rest[end - 1] += rest[end] * FLOOR
            while done < len(spans) and spans[done][1] == end:
                start, _, rows, found = spans[done]
                share = rest[end, rows] * chances[found]
                np.add.at(out, found, prefix[start, rows] * share)
                rest[start, rows] += share
                done += 1
    return out


def text_words(text: str) -> list[str]:
    """The words of a text as scored: lower case, marked starts, long runs in parts."""
    words = text.lower().split()
    if len(text) > MAX_CHARACTERS and max(map(len, words), default=0) >= MAX_CHARACTERS:
        size = MAX_CHARACTERS - 1
        words = [word[i:i + size] for word in words for i in range(0, len(word), size)]
    return words


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            counts.update((lang, word) for word in text_words(text))
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in counts], pa.string()),
             pa.array([k[1] for k in counts], pa.string()),
             pa.array(list(counts.values()), pa.int64())], ["lang", "word", "n"])


def _expect(vocabulary: list[str], chances: dict[str, np.ndarray]) -> Callable:
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(vocabulary)
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                part = batch.filter(pc.equal(batch["lang"], lang))
                uses = piece_uses(pieces, [START + w for w in part["word"].to_pylist()],
                                  part["n"].to_numpy(), chances[lang])
                used = np.flatnonzero(uses)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(used), pa.string()), pa.array(used),
                     pa.array(uses[used])], ["lang", "piece", "uses"])
    return expect


@dataclass
class LanguageModel:
    """Piece probabilities (piece x language) and log prior of each language."""

    vocabulary: list[str]
    languages: list[str]
    chances: np.ndarray
    prior: np.ndarray


def read_vocabulary(path: str | None = None) -> list[str]:
    """The pieces of a SentencePiece model, by default that in the TOKENIZER_DIR folder."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return list(dict.fromkeys(model.id_to_piece(i).lower() for i in ids))


def train(labelled: DataFrame, vocabulary: list[str], sample: int = 1000, rounds: int = 3,
          lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Learn piece probabilities from about ``sample`` labelled texts of each language.

    Texts are chosen by a hash of their content, and each counts once, however often it is
    repeated. How common a language is goes by all rows. Rows without a text or a language are not
    used. The driver receives one number per language and piece.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang is not null and text is not null").withColumn("key", F.xxhash64("text"))
    copies = rows.groupBy("lang", "key").agg(F.count("*").alias("rows"))
    counts = copies.groupBy("lang").agg(F.sum("rows").alias("rows"), F.count("*").alias("texts")).collect()
    sizes = {r.lang: r["rows"] for r in counts}
    texts = {r.lang: r["texts"] for r in counts}
    languages = sorted(sizes)
    chances = {lang: np.full(len(vocabulary), 1 / len(vocabulary)) for lang in languages}
    if languages:
        share = F.create_map(*[F.lit(x) for lang in languages
                               for x in (lang, min(1.0, sample / texts[lang]))])
        chosen = rows.where(F.pmod("key", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
        chosen = chosen.dropDuplicates(["lang", "key"]).select("lang", "text")
        words = written(chosen.mapInArrow(_count_words, "lang string, word string, n long")
                        .groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
        for _ in range(rounds):
            uses = (words.mapInArrow(_expect(vocabulary, chances),
                                     "lang string, piece long, uses double")
                    .groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).toArrow())
            names, piece, n = (uses[c].to_numpy() for c in ("lang", "piece", "uses"))
            for lang in languages:
                total = np.zeros(len(vocabulary))
                total[piece[names == lang]] = n[names == lang]
                chances[lang] = np.maximum(total / max(total.sum(), 1), FLOOR)
    table = np.array([chances[lang] for lang in languages]).reshape(-1, len(vocabulary)).T
    used = np.flatnonzero((table > FLOOR).any(1))
    total = sum(sizes.values())
    return LanguageModel([vocabulary[i] for i in used], languages, table[used],
                         np.log([sizes[lang] / total for lang in languages]))


def _predict(model: LanguageModel) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.vocabulary) if model.vocabulary else None
        place: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)))
        for batch in batches:
            languages, chances = [], []
            for start in range(0, len(batch), 256):
                texts = [text_words(t) if t and any(map(str.isalpha, t)) else []
                         for t in batch["text"].slice(start, 256).to_pylist()]
                if len(place) > REMEMBERED_WORDS:
                    place, scores = {}, scores[:0]
                new = list({w for words in texts for w in words if w not in place})
                if new and pieces:
                    place.update(zip(new, range(len(place), len(place) + len(new))))
                    found = word_scores(pieces, [START + w for w in new], model.chances)
                    if len(place) > len(scores):
                        grown = np.zeros((2 * len(place), len(model.languages)))
                        grown[:len(place) - len(new)] = scores[:len(place) - len(new)]
                        scores = grown
                    scores[len(place) - len(new):len(place)] = found
                for words in texts:
                    if not words or not pieces:
                        languages.append(UNKNOWN)
                        chances.append(0.0)
                        continue
                    total = model.prior + scores[[place[w] for w in words]].sum(0)
                    best = int(total.argmax())
                    languages.append(model.languages[best])
                    chances.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in batch.schema.names if c != "text"),
                 pa.array(languages, pa.string()), pa.array(chances, pa.float64())],
                [*(c for c in batch.schema.names if c != "text"), "lang_pred", "score"])
    return predict


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text. -> doc_id, lang_pred, score

    ``score`` is the probability of the predicted language among the learned ones. Texts that
    are NULL or have no letters are ``und`` with a score of 0, as is everything if no language
    was learned. Each row is judged by its text alone; NULL and repeated ids are passed on.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(_predict(model), f"doc_id {id_type}, lang_pred string, score double")
