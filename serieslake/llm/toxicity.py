"""Toxicity scores from a weighted finite-state grammar over clauses.

Words become symbols: insults in three strengths, threats, targets, negations,
words of reported speech. Small transducers over these symbols run side by
side through a clause, and their weights add up to the clause's evidence. The
insults are learned from labelled documents, in any language.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from serieslake.session import checkpoint_root

OTHER, MILD, PLAIN, STRONG, THREAT, INTENT, TARGET, NOT, REPORT, END = ".123!>@-:|"
HEADS = (MILD, PLAIN, STRONG, THREAT)

# Words that hold for any corpus; learned insults are added to them.
WORDS = {
    PLAIN: "idiot idiots stupid moron morons scum loser losers pathetic worthless disgusting",
    THREAT: "kill hurt destroy beat burn stab shoot strangle",
    INTENT: "will gonna shall must should i'll we'll",
    TARGET: "you your you're yourself he she they them him her people everyone",
    NOT: "not never no isn't aren't wasn't don't nicht kein keine pas jamais nunca",
    REPORT: "said says wrote called quoted reportedly allegedly claimed sagte schrieb dit dijo",
}

# Log-odds of a text without any evidence.
PRIOR = -2.5
WEIGHT = {MILD: 2.0, PLAIN: 4.5, STRONG: 6.0}

# Each transducer: (state, symbol) -> (next state, weight). A pair that is
# not listed stays in its state, without weight.
INSULTS = {("", s): ("", w) for s, w in WEIGHT.items()}
# At most one word may stand between intent, act and target: "will beat the eggs and serve them" is no threat.
THREATS = {
    ("", INTENT): ("intent", 0.0), ("intent", OTHER): ("intent far", 0.0), ("intent far", OTHER): ("", 0.0), ("intent far", INTENT): ("intent", 0.0),
    **{(state, THREAT): ("act", 0.0) for state in ("intent", "intent far")},
    ("act", OTHER): ("act far", 0.0), ("act far", OTHER): ("", 0.0), **{(state, TARGET): ("", 4.5) for state in ("act", "act far")},
}
TARGETS = {
    ("", TARGET): ("near", 0.0), ("near", OTHER): ("far", 0.0), ("far", OTHER): ("", 0.0),
    **{(state, head): ("", 1.0) for state in ("near", "far") for head in (MILD, PLAIN, STRONG)},
}
NEGATIONS = {
    ("", NOT): ("near", 0.0), ("near", OTHER): ("far", 0.0), ("far", OTHER): ("", 0.0),
    **{(state, s): ("", -w) for state in ("near", "far") for s, w in WEIGHT.items()},
    **{(state, THREAT): ("", -4.5) for state in ("near", "far")},
}
REPORTS = {("", REPORT): ("told", 0.0), **{("told", s): ("", -w / 2) for s, w in WEIGHT.items()}}
GRAMMAR = (INSULTS, THREATS, TARGETS, NEGATIONS, REPORTS)


@lru_cache(maxsize=100_000)
def _step(states: tuple[str, ...], symbol: str) -> tuple[tuple[str, ...], float]:
    """One move of all transducers together."""
    moves = [rules.get((state, symbol), (state, 0.0)) for rules, state in zip(GRAMMAR, states, strict=True)]
    return tuple(state for state, _ in moves), sum(weight for _, weight in moves)


@lru_cache(maxsize=50_000)
def clause_evidence(symbols: str) -> float:
    """Weight of the path of a clause; never below 0."""
    states, total = ("",) * len(GRAMMAR), 0.0
    for symbol in symbols:
        states, weight = _step(states, symbol)
        total += weight
    return max(total, 0.0)


class Symbols(dict):
    """Symbol of each word as it stands in a text, worked out when first seen."""

    def __init__(self, insults: dict[str, str], size: int = 300_000):
        super().__init__()
        self.of = insults | {word: symbol for symbol, words in WORDS.items() for word in words.split()}
        self.starts = sorted({len(unit) - 1 for unit in insults if unit.endswith("*")})
        self.size = size

    def __missing__(self, word: str) -> str:
        core = bare(word)
        symbol = self.of.get(core) or next((self.of[unit] for n in self.starts if (unit := core[:n] + "*") in self.of), OTHER)
        if word[-1] in ".!?;":
            symbol += END
        if len(self) < self.size:
            self[word] = symbol
        return symbol


def bare(word: str) -> str:
    return word.strip(".,;:!?\"'()[]{}<>*_-|…“”«»¿¡")


def evidence(text: str | None, symbols: Symbols) -> float:
    """Summed evidence of all clauses of a text that hold an insult or a threat."""
    found = "".join(map(symbols.__getitem__, (text or "").lower().replace("\n", " . ").split()))
    if not any(map(found.__contains__, HEADS)):
        return 0.0
    return sum(clause_evidence(clause) for clause in found.split(END) if any(map(clause.__contains__, HEADS)))


def _units(words: list[str]) -> Iterator[str]:
    """Words and, for unseen forms of a stem, their first 4 to 6 letters."""
    for word in words:
        yield word
        for n in (4, 5, 6):
            if len(word) > n:
                yield word[:n] + "*"


def _count_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts hold each unit; the empty unit is in all."""
    for batch in batches:
        bad, good = Counter(), Counter()
        for text, toxic in zip(*batch.columns, strict=True):
            words = {bare(word) for word in text.as_py().lower().split()}
            (bad if toxic.as_py() else good).update({"", *_units(words)})
        units = list(bad | good)
        schema = pa.schema({"unit": pa.string(), "bad": pa.int64(), "good": pa.int64()})
        yield pa.RecordBatch.from_pydict({"unit": units, "bad": [bad[unit] for unit in units], "good": [good[unit] for unit in units]}, schema)


def _places(candidates: set[str]):
    """The candidates in each text: words with the word before them, stems with the whole word."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column(0):
                words = [bare(word) for word in text.as_py().lower().split()]
                for before, word in zip(["", *words], words, strict=False):
                    found.update((unit, before if unit == word else word) for unit in _units([word]) if unit in candidates)
            schema = pa.schema({"unit": pa.string(), "place": pa.string()})
            yield pa.RecordBatch.from_pydict({"unit": [unit for unit, _ in found], "place": [place for _, place in found]}, schema)

    return find


def learn_insults(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = 20_000) -> dict[str, str]:
    """Words and stems that stand almost only in toxic documents, with their strength.

    Uses at most ``max_rows`` labelled rows, those with the smallest hash of
    the id. A word is kept if it stands in so many toxic documents, and after
    so many different words, that chance does not explain it for any word; a
    stem must begin as many different words. Near copies of one toxic document
    therefore teach nothing but its insults.
    Without toxic and clean rows nothing is learned.
    """
    rows = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("labelled"), (F.col(label_col) > 0).alias("toxic"))
    rows = F.broadcast(rows.orderBy(F.xxhash64("labelled"), "labelled").limit(max_rows))
    checkpoint_root(docs.sparkSession)
    texts = docs.select(id_col, text_col).where(F.col(text_col).isNotNull()).join(rows, F.col(id_col) == F.col("labelled")).select(F.col(text_col).alias("text"), "toxic").checkpoint()
    counts = texts.mapInArrow(_count_texts, "unit string, bad long, good long").groupBy("unit").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).checkpoint()
    whole = counts.where("unit = ''").first()
    if not (whole and whole.bad and whole.good):
        return {}
    units, base = math.log(counts.count()), math.log((whole.bad + whole.good) / whole.bad)
    often = {row.unit: row for row in counts.where("unit <> ''").where(F.col("bad") * base - F.col("good") * 5 > units).collect()}
    places = texts.where("toxic").select("text").mapInArrow(_places(set(often)), "unit string, place string").distinct().groupBy("unit").count()
    strengths = {}
    for unit, contexts in places.collect():
        surprise = min(often[unit].bad, contexts) * base - often[unit].good * 5 - units
        if surprise > 0:
            strengths[unit] = STRONG if surprise > 40 else PLAIN if surprise > 8 else MILD
    return strengths


def toxicity_score(text: Column, insults: dict[str, str]) -> Column:
    """Probability-like score of a text; a null or empty text has the prior's."""

    @arrow_udf("double")
    def of_texts(texts: pa.Array) -> pa.Array:
        symbols = _symbols(tuple(sorted(insults.items())))
        return pa.array([1 / (1 + math.exp(-min(PRIOR + evidence(text.as_py(), symbols), 50.0))) for text in texts], pa.float64())

    return of_texts(text)


@lru_cache(maxsize=2)
def _symbols(insults: tuple[tuple[str, str], ...]) -> Symbols:
    return Symbols(dict(insults))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``toxicity``, from 0 to 1; from 0.5 on a text counts as toxic.

    All other columns stay; an earlier ``toxicity`` is replaced.

    ``labels`` (``id_col, toxic``) are the rows to learn from. Null and empty
    texts get a low score. An empty table gives no rows.
    """
    return docs.withColumn("toxicity", toxicity_score(F.col(text_col), learn_insults(docs, labels, id_col, text_col)))
