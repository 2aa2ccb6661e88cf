"""Language identification by cross-parsing.

For each language a suffix automaton of labelled text answers which substrings
occur in that text.  A document is parsed from left to right into the longest
phrases that the automaton knows; text in the automaton's language needs the
fewest phrases.  The number of phrases, normalised by the length of the
labelled text, estimates the cross entropy (Ziv and Merhav).

The automata are dense tables, so that one array operation advances thousands
of text blocks by one character.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.quality import is_held_out
from tidemark.llm.shared import share, shared_value
from tidemark.sources.tables import read_table

TRAINING_CHARS = 160_000   # of all languages together
MOST_CHARS = 40_000        # of one language
DOCUMENTS_PER_LANGUAGE = 64
LETTERS = 104              # with a symbol of their own
DIGITS = 16                # symbols that spell the rarer letters
BLOCK = 512
LANES = 4096
UNDETERMINED = "und"


def build_automaton(symbols: list[int]) -> tuple[list[dict[int, int]], int]:
    """Transitions of the suffix automaton of a sequence; state 0 is the start."""
    moves, links, lengths, last = [{}], [-1], [0], 0
    for symbol in symbols:
        state, at = len(moves), last
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = links[at]
        if at >= 0:
            target = moves[at][symbol]
            if lengths[target] == lengths[at] + 1:
                links[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                lengths.append(lengths[at] + 1)
                links.append(links[target])
                links[target] = links[state] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = links[at]
        last = state
    return moves, last


def phrase_table(symbols: list[int], width: int) -> np.ndarray:
    """Where each state goes on each symbol, times two, plus one if a new phrase begins there.

    States are given as the offset of their row.  The last symbol is padding:
    it leads to the start and begins nothing.
    """
    moves, _ = build_automaton(symbols)
    start = np.ones(width, np.int32)
    for symbol, to in moves[0].items():
        start[symbol] = to * width * 2 + 1
    table = np.tile(start, (len(moves), 1))
    for state, known in enumerate(moves):
        if known:
            table[state, list(known)] = np.fromiter(known.values(), np.int64, len(known)) * (width * 2)
    table[:, width - 1] = 0
    return table.ravel()


@dataclass
class LanguageModel:
    """Symbol of every code point, and for each language its phrase table and weight.

    A code point from ``width`` on stands for a rare letter, which takes
    ``digits`` symbols.
    """

    symbols: np.ndarray
    width: int
    languages: list[str]
    tables: list[np.ndarray]
    weights: np.ndarray
    digits: int = 1

    def read(self, text: str) -> np.ndarray:
        """Letters as symbols; whatever lies between words becomes one blank."""
        codes = self.symbols[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        keep = codes > 0
        keep[1:] |= codes[:-1] > 0
        codes = codes[keep]
        rare = codes >= self.width
        if not rare.any():
            return codes
        sizes = np.where(rare, self.digits, 1)
        digit = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        codes, rare = np.repeat(codes, sizes), np.repeat(rare, sizes)
        spelled = (codes[rare] - self.width) // DIGITS ** digit[rare] % DIGITS
        codes[rare] = self.width - 1 - DIGITS + spelled
        return codes

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each text needs in each language.

        Long texts are parsed in blocks of ``BLOCK`` symbols side by side.
        """
        owner = np.repeat(np.arange(len(texts)), [-(-len(t) // BLOCK) for t in texts])
        counts = np.zeros((len(texts), len(self.tables)))
        blocks = [t[i:i + BLOCK] for t in texts for i in range(0, len(t), BLOCK)]
        for first in range(0, len(blocks), LANES):
            part = blocks[first:first + LANES]
            lanes = np.full((len(part), BLOCK), self.width - 1, np.int32)
            for lane, block in zip(lanes, part):
                lane[:len(block)] = block
            steps = np.ascontiguousarray(lanes.T)
            for language, table in enumerate(self.tables):
                states, found = np.zeros(len(part), np.int32), np.zeros(len(part), np.int32)
                for symbols in steps:
                    moves = table[states + symbols]
                    found += moves & 1
                    states = moves >> 1
                counts[:, language] += np.bincount(owner[first:first + LANES], found + 1, len(texts))
        return counts

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text.

        The score is the share of the second-best language's phrases in those
        of the best two: 0.5 if both need as many, towards 1 the clearer it is.
        """
        read = [self.read(t or "") for t in texts]
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        some = [i for i, r in enumerate(read) if r.any()]
        if not self.languages or not some:
            return names, scores
        needed = self.phrases([read[i] for i in some]) * self.weights
        order = np.argsort(needed, axis=1, kind="stable")
        best = np.take_along_axis(needed, order[:, :1], 1)[:, 0]
        second = np.take_along_axis(needed, order[:, 1:2], 1)[:, 0] if needed.shape[1] > 1 else np.full(len(some), np.inf)
        scores[some] = np.where(np.isinf(second), 1.0, 1 - best / (best + second))
        for i, language in zip(some, order[:, 0]):
            names[i] = self.languages[language]
        return names, scores


def fit_languages(samples: dict[str, list[str]], *, training_chars: int = TRAINING_CHARS,
                  most_chars: int = MOST_CHARS) -> LanguageModel:
    """Build the automata from texts of each language, as many whole ones as fit its share of characters.

    Where none fits, the first one is cut to that share.
    """
    budget = min(most_chars, training_chars // max(1, len(samples)))
    chosen = {}
    for language in sorted(samples):
        texts, total = [], 0
        for text in samples[language]:
            if total + len(text) <= budget:
                texts.append(text)
                total += len(text)
        texts = texts or [t[:budget] for t in samples[language][:1]]
        if any(c.isalpha() for t in texts for c in t):
            chosen[language] = texts
    letters = Counter(c.lower()[0] for texts in chosen.values() for t in texts for c in t if c.isalpha())
    ranked = [c for c, _ in letters.most_common()]
    width = min(len(ranked), LETTERS) + DIGITS + 3
    known = {c: i if i <= LETTERS else width + i - LETTERS - 1 for i, c in enumerate(ranked, 1)}
    symbols = np.zeros(0x110000, np.int32)
    for code in range(0x110000):
        if chr(code).isalpha():
            # Letters that no language has share the symbol before the digits.
            symbols[code] = known.get(chr(code).lower()[0], width - 2 - DIGITS)
    digits = max(1, math.ceil(math.log(max(1, len(ranked) - LETTERS), DIGITS) + 1e-9))
    model = LanguageModel(symbols, width, list(chosen), [], np.zeros(0), digits)
    weights = []
    for texts in chosen.values():
        sequence = np.concatenate([model.read(t + " ") for t in texts]).tolist()
        model.tables.append(phrase_table(sequence, width))
        weights.append(math.log(len(sequence) + 1))
    model.weights = np.array(weights)
    return model


def sample_languages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, list[str]]:
    """Texts of at most ``DOCUMENTS_PER_LANGUAGE`` labelled documents per language, chosen by a hash of their id.

    Texts too long to be learned whole are cut.
    """
    usable = docs.where(F.col(lang).isNotNull() & F.col(doc_id).isNotNull() & ~is_held_out(F.col(doc_id)))
    chosen = usable.groupBy(lang, F.pmod(F.xxhash64(doc_id), F.lit(DOCUMENTS_PER_LANGUAGE))).agg(
        F.min_by(doc_id, F.xxhash64(F.col(doc_id), F.lit(1))).alias("id"))
    ids = [r["id"] for r in chosen.select("id").collect()]
    samples: dict[str, list[str]] = {}
    for row in (usable.where(F.col(doc_id).isin(ids) & F.col(text).isNotNull())
                .select(F.col(lang).alias("lang"), F.left(F.col(text), F.lit(MOST_CHARS + 1)).alias("text"))
                .orderBy(F.xxhash64(doc_id), "text").collect()):
        samples.setdefault(row["lang"], []).append(row["text"])
    return samples


def identify_languages(docs: DataFrame, model: LanguageModel, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; ``und`` with score 0 for texts that are null or have no letter."""
    shared = share(docs.sparkSession, model)
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                names, scores = shared_value(shared).predict(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                                 ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        predict, f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all ``documents``, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, fit_languages(sample_languages(docs)))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
