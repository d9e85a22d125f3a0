"""Line-first cleaning: drop bad lines, then documents that lose too much of their text.

Every line is judged by itself, so one menu or licence line costs a good document that line
and nothing else, while a document made of such lines goes. Measures of repetition over the
whole text reject documents that are too short or that repeat themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.wordhash import buffers, mix, slices, window_hashes, word_hashes
from shoplens.session import ship_package

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: A document goes when bad lines hold more than this share of its characters.
MAX_LOST_SHARE = 0.5

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\v\f\r"
SENTENCE_END = (b".", b"!", b"?", b":", b";", b'"', b"'", b")", "…".encode(), "»".encode(),
                "”".encode(), "’".encode(), "。".encode())
SEPARATORS = (b"|", "»".encode(), "›".encode(), "·".encode(), "•".encode())
#: Phrases of licence, account, cookie and sharing lines, as whole words.
BOILERPLATE = re.compile(
    r"(?<!\w)(?:(?:all rights reserved|licen[cs]ed under(?: [\w.-]+){0,6} licen[cs]e|"
    r"licen[cs]ed under|terms of (?:use|service)|privacy policy|cookie policy|we use cookies|"
    r"enable javascript|sign (?:in|up)|log ?in|subscribe to|newsletter|share (?:this|on)|"
    r"click here|read more|skip to content|copyright (?:\(c\)|\d{4}))(?!\w)|copyright ©)",
    re.IGNORECASE)
#: A line is boilerplate if such phrases hold at least this share of its words.
MIN_BOILERPLATE_SHARE = 1 / 3
UPPER, LETTERS = bytes(range(65, 91)), bytes(range(65, 91)) + bytes(range(97, 123))


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def is_boilerplate(line: str, n_words: int) -> bool:
    words = sum(len(phrase.split()) for phrase in BOILERPLATE.findall(line))
    return words > 0 and words >= MIN_BOILERPLATE_SHARE * n_words


def line_fault(line: bytes) -> str | None:
    """The rule that a line with words breaks, if any."""
    words = line.split()
    n_words = len(words)
    if n_words >= 5 and 5 * sum(line.count(s) for s in SEPARATORS) >= n_words:
        return "navigation"
    if _count(line, SYMBOLS) * 10 > len(line):
        return "symbols"
    if n_words >= 5 and 10 * _count(line, UPPER) > 7 * _count(line, LETTERS) > 0:
        return "capitals"
    if n_words >= 5 and 2 * sum(map(bytes.__eq__, words, words[1:])) > n_words:
        return "stutter"
    if n_words <= 40 and is_boilerplate(line.decode(errors="replace"), n_words):
        return "boilerplate"
    if n_words < 4 and not line.rstrip().endswith(SENTENCE_END):
        return "no sentence"
    return None


def clean_lines(text: bytes) -> tuple[bytes, int, int]:
    """The lines that pass, the number of repeated lines and the characters lost (as bytes).

    A line with words that repeats an earlier one is dropped like a bad one.
    """
    seen, kept, repeated, lost = set(), [], 0, 0
    for line in text.split(b"\n"):
        bare = line.strip(WHITE)
        if not bare:
            kept.append(line)
            continue
        again = line in seen
        seen.add(line)
        repeated += again
        if again or line_fault(bare):
            lost += len(bare)
        else:
            kept.append(line)
    return b"\n".join(kept), repeated, lost


_NOT_WHITE = np.ones(256, bool)
_NOT_WHITE[list(WHITE)] = False
_NOT_WHITE[128:192] = False  # the later bytes of a character
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True


def _per_text(table: np.ndarray, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many bytes of each text are in ``table``."""
    return np.array([np.count_nonzero(table[raw[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])],
                    np.int64)


def repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words inside runs of eight words that the text has twice or more."""
    n_words = np.diff(first)
    owner = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    windows = window_hashes(words, REPEAT_WINDOW)
    start = np.flatnonzero(owner[:len(windows)] == owner[len(words) - len(windows):])
    keys = mix(windows[start] ^ mix(owner[start] + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, start[twice], 1)
    np.add.at(edge, start[twice] + REPEAT_WINDOW, -1)
    inside = np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])
    return inside[first[1:]] - inside[first[:-1]]


def _measure(with_text: bool):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"]):
                part = batch.slice(begin, end - begin)
                raw, bounds = buffers(part["text"])
                words, first = word_hashes(raw, bounds)
                texts = pc.fill_null(part["text"], "").cast(pa.large_binary()).to_pylist()
                cleaned = [clean_lines(text) for text in texts]
                n_words, repeats = np.diff(first), repeated_words(words, first)
                size = np.array([len(text.strip(WHITE)) for text in texts])
                lost = np.array([c[2] for c in cleaned]) / np.maximum(size, 1)
                failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
                columns = [part["doc_id"], pa.array(n_words),
                           pa.array(_per_text(_NOT_WHITE, raw, bounds)),
                           pa.array(_per_text(_SYMBOL, raw, bounds)),
                           pa.array([c[1] for c in cleaned], pa.int64()), pa.array(repeats),
                           pa.array(failed), pa.array(~failed & (lost <= MAX_LOST_SHARE)),
                           pa.array(lost)]
                if with_text:
                    columns.append(pa.array([c[0] for c in cleaned], pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, NAMES[:len(columns)])
    return measure


NAMES = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
         "base_failed", "kept", "lost_share", "clean_text"]


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    with_text: bool = True) -> DataFrame:
    """Measure and judge each document, and return what is left of its text.

    -> doc_id, n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with words equal to an earlier one), n_repeat_words (words in runs of
    eight that the text has twice or more), base_failed (under 20 words, or over 30% of them
    in such runs), kept, lost_share, and with ``with_text`` clean_text

    ``kept`` is false if ``base_failed``, or if the lines that fail hold more than half of the
    text. NULL and empty texts have no words and are not kept. Each row is judged by itself,
    so repeated rows give equal results; NULL ids are passed on, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(
        _measure(with_text),
        f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_words long, "
        "word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, lost_share double"
        + (", clean_text string" if with_text else ""))
