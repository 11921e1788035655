"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds every substring of a sample of
labelled text.  A text is cut greedily into the longest phrases that occur in
that sample.  The fewer phrases it needs, the closer it is to the language:
``phrases * log2(sample length) / letters`` estimates its cross entropy.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizreport.llm.batches import filtered, with_text_columns
from bizreport.sources import read_table

#: Characters of labelled text kept per language; each language takes about 25 bytes of memory per character.
SAMPLE_CHARS = 30_000
#: Samples are drawn in pieces of at most this many characters, so that they come from many places.
PIECE_CHARS = 500
#: Places looked at together for a gap that a state's row fits in.
SEARCHED = 2048
UNKNOWN = "und"
#: Phrases end at the borders of blocks of this many letters, so that long texts are parsed side by side.
BLOCK = 2048

#: Where each state's row starts; per place the state that it belongs to, and ``next state * 4 + phrases ended``.
ParsingTable = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class LanguageModel:
    """Symbol of each code point, and per language its name, automaton table and log2 of its sample's length."""

    symbols: np.ndarray
    languages: list[tuple[str, ParsingTable, float]]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The next state by symbol for each state of the suffix automaton; state 1 is the start, state 0 stands for none."""
    moves: list[dict[int, int]] = [{}, {}]
    link, length = [0, 0], [0, 0]
    last = 1
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(1)
        p = last
        while p and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


def _parsing_table(automaton: list[dict[int, int]], width: int) -> ParsingTable:
    """The automaton over symbols below ``width`` with its rows pushed into each other's gaps.

    Only the start has a place for every symbol; one that the sample lacks is a
    phrase of its own there.
    """
    places = width + sum(map(len, automaton))
    rows = np.zeros(len(automaton), np.int32)
    owner, step = np.zeros(2 * places + width, np.int32), np.zeros(2 * places + width, np.int32)
    owner[:width], step[:width] = 1, 4 + 1
    for c, goal in automaton[1].items():
        step[c] = goal * 4
    branching = sorted((i for i, m in enumerate(automaton) if i != 1 and len(m) > 1), key=lambda i: -len(automaton[i]))
    row = size = 0
    for state in branching:
        moves = automaton[state]
        if len(moves) != size:  # smaller rows may fit in gaps that larger ones left
            row, size = 0, len(moves)
        while True:
            if row + SEARCHED + width > len(owner):
                owner, step = (np.append(x, np.zeros(len(x) + SEARCHED, np.int32)) for x in (owner, step))
            taken = np.bitwise_or.reduce([owner[row + c : row + c + SEARCHED] for c in moves])
            free = int((taken == 0).argmax())
            if not taken[free]:
                break
            row += SEARCHED
        rows[state] = row + free
        for c, goal in moves.items():
            owner[row + free + c], step[row + free + c] = state, goal * 4
    single = np.array([(i, *m.popitem()) for i, m in enumerate(map(dict, automaton)) if i != 1 and len(m) == 1], np.int32).reshape(-1, 3)
    owner, step = (np.append(x, np.zeros(len(single) + width, np.int32)) for x in (owner, step))
    gaps = np.flatnonzero(owner == 0)[: len(single)]
    rows[single[:, 0]], owner[gaps], step[gaps] = gaps - single[:, 1], single[:, 0], single[:, 2] * 4
    end = int(rows.max()) + width
    return rows, owner[:end].copy(), step[:end].copy()


def _code_points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def _pieces(texts: DataFrame) -> DataFrame:
    """One row per piece of each text, given by its hash ``id`` and length ``n``, with a random place in the order of drawing.

    ``bits`` is the length of that place as a binary number: each limit of it lets about half as many pieces through as the next.
    """
    pieces = texts.withColumn("piece", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / PIECE_CHARS).cast("int"))))
    pieces = pieces.withColumn("place", F.shiftrightunsigned(F.xxhash64("id", "piece"), 1))
    return pieces.withColumn("bits", F.length(F.bin("place")))


def learn_languages(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learn from ``labelled(lang, text)``; rows without a language or text are left out.

    The sample of a language is drawn by hash from the pieces of all its
    distinct texts.  It is as long as wanted, or holds all text there is.
    """
    rows = labelled.select("lang", "text", F.xxhash64("text").alias("id"), F.length("text").alias("n")).filter("lang IS NOT NULL AND n > 0")
    start = F.col("piece") * PIECE_CHARS
    amounts = _pieces(rows.drop("text").distinct()).groupBy("lang", "bits").agg(F.sum(F.least(F.lit(PIECE_CHARS), F.col("n") - start)).alias("chars"))
    before = F.sum("chars").over(Window.partitionBy("lang").orderBy("bits").rowsBetween(Window.unboundedPreceding, -1))
    # The lowest limit that lets enough text through, which is then seldom much more than enough.
    limits = amounts.withColumn("before", F.coalesce(before, F.lit(0))).filter(F.col("before") < sample_chars).groupBy("lang").agg(F.max("bits").alias("most"))
    # One row per language, far less than the automaton that each one gets.
    drawn = _pieces(rows.join(F.broadcast(limits), "lang")).filter(F.col("bits") <= F.col("most"))
    samples = (
        drawn.select("lang", "place", F.substring("text", start + 1, F.lit(PIECE_CHARS)).alias("text")).distinct()
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "text"))).alias("pieces"))
        .select("lang", F.substring(F.array_join("pieces.text", "\n"), 1, sample_chars).alias("text"))
        .orderBy("lang").collect()
    )
    points = {r.lang: _code_points(r.text.encode()) for r in samples}
    counts = Counter(c for p in points.values() for c in map(chr, p.tolist()) if c.isalpha())
    width = len(counts) + 3
    symbols = np.array([2 if chr(i).isalpha() else 1 for i in range(0x110000)], np.min_scalar_type(width))  # 1: between words, 2: letters of no sample
    for i, letter in enumerate(sorted(counts, key=lambda x: (-counts[x], x))):
        symbols[ord(letter)] = i + 3
    languages = []
    for lang, p in points.items():
        s = _squeezed(symbols[p])
        if (s > 1).any():
            languages.append((lang, _parsing_table(suffix_automaton(s.tolist()), width), math.log2(len(s) + 1)))
    return LanguageModel(symbols, languages)


def _squeezed(s: np.ndarray) -> np.ndarray:
    """Symbols with each run of characters between words as one."""
    return s[np.append(True, (s[1:] > 1) | (s[:-1] > 1))] if len(s) else s


def count_phrases(texts: list[np.ndarray], table: ParsingTable) -> np.ndarray:
    """Phrases that each text, given as symbols, needs in one language; all texts advance letter by letter together."""
    owner = np.concatenate([np.full(-(-len(t) // BLOCK), i) for i, t in enumerate(texts)]).astype(np.int64)
    blocks = [t[i : i + BLOCK] for t in texts for i in range(0, len(t), BLOCK)]
    lengths = np.array([len(b) for b in blocks])
    order = np.argsort(-lengths, kind="stable")
    grid = np.zeros((len(blocks), BLOCK), texts[0].dtype)
    for row, i in enumerate(order):
        grid[row, : lengths[i]] = blocks[i]
    grid = np.ascontiguousarray(grid.T)
    active = np.searchsorted(-lengths[order], -np.arange(BLOCK), side="left")  # blocks longer than each position
    rows, state, step = table
    at, phrases = np.ones(len(blocks), np.int32), np.zeros(len(blocks), np.int32)
    for letters, n in zip(grid, active):
        if not n:
            break
        place = rows[at[:n]] + letters[:n]
        # Without a transition the phrase ends and the letter starts the next one; the start's row comes first.
        ended = state[place] != at[:n]
        move = step[np.where(ended, letters[:n], place)] + ended
        phrases[:n] += move & 3
        at[:n] = move >> 2
    return np.bincount(owner[order], phrases + (at != 1), minlength=len(texts))


def detect_languages(docs: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` for each whole text.

    The score, 0 to 1, is how many fewer phrases the winner needs than the
    second (1 if it is the only language).  Texts without a letter, null ones
    among them, are ``und`` with score 0; equal languages go by name.
    Columns already called so are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.symbols, model.languages))

    def make():
        symbols, languages = shared.value
        names = [name for name, _, _ in languages]

        def detect(raw: list[bytes]) -> list[pa.Array]:
            texts = [_squeezed(symbols[_code_points(t)]) for t in raw]
            known = [i for i, t in enumerate(texts) if (t > 1).any()] if names else []
            pred, score = [UNKNOWN] * len(raw), np.zeros(len(raw))
            if known:
                lettered = [texts[i] for i in known]
                cost = np.array([count_phrases(lettered, table) * bits for _, table, bits in languages])
                best = cost.argmin(0)
                low = np.sort(cost, 0)
                score[known] = 1 - low[0] / low[1] if len(names) > 1 else 1.0
                for i, b in zip(known, best):
                    pred[i] = names[b]
            return [pa.array(pred, pa.string()), pa.array(score)]

        return detect

    return with_text_columns(docs, "lang_pred string, score double", make, text)


def keep_recognised(docs: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in one of the learned languages; those without a letter go."""
    return filtered(docs, lambda d: detect_languages(d, model, text=text), F.col("lang_pred") != UNKNOWN, ["lang_pred", "score"])


def held_out(part: int, of: int, key: str = "doc_id"):
    """Whether a row belongs to the part kept from learning: crc32 of its key as text, modulo ``of``; null keys do."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % of == part, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.filter(~held_out(0, 5)))
    found = detect_languages(docs.drop("lang"), model)
    return found.select("doc_id", held_out(0, 5).alias("held_out"), "lang_pred", "score")
