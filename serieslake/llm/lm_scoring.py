"""Document scores by the cross-entropy difference of two language models."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.session import checkpoint_root

# Weight of the single-word model within the word-pair model, in tokens.
PRIOR = 50.0
# Words to a group of pairs that one task counts and scores, on average.
GROUP_WORDS = 1 << 20
# Pairs that end in a word seen more often than this are spread over all groups.
FREQUENT = GROUP_WORDS // 8
# Target ids that are sent to all executors; of more, the texts are shuffled to meet them.
SENT_IDS = 2_000_000
# Sums of single groups that a task holds before it adds them up.
HELD_SUMS = 2_000_000
# Characters that are split into words at a time.
CHUNK = 1 << 21
# Pairs whose gains are worked out at a time.
SLICE = 1 << 16
# Stands before the first and after the last word of a text.
EDGE = np.uint64(0)
MIX = np.uint64(0x9E3779B97F4A7C15)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids and numbers of words of some texts, and the word pairs of those with two words or more.

    A pair is the place of its text, the hashes of its left and right word,
    and whether the text is a target. The edge of a text counts as a word, so
    every word is once left and once right.
    """
    for batch in batches:
        ids, targets = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
        texts = pc.fill_null(batch.column(1), "")
        part = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // CHUNK
        for some in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(part)) + 1):
            if not len(some):
                continue
            split = pc.ascii_split_whitespace(pc.ascii_lower(texts.slice(some[0], len(some))))
            words = split.flatten().dictionary_encode()
            hashes = pd.util.hash_array(np.array(words.dictionary.to_pylist(), object), categorize=False)
            filled = pc.not_equal(words.dictionary, "").to_numpy(zero_copy_only=False)
            codes, place = words.indices.to_numpy(), np.repeat(np.arange(len(some)), pc.list_value_length(split).to_numpy())
            place, codes = place[filled[codes]], codes[filled[codes]]
            lengths = np.bincount(place, minlength=len(some))
            paired = lengths[place] > 1
            ends = np.cumsum(lengths[lengths > 1])
            right = np.insert(hashes[codes[paired]], ends, EDGE)
            place = np.repeat(np.arange(len(some)), np.where(lengths > 1, lengths + 1, 0))
            yield ids[some], lengths, place, np.roll(right, 1), right, targets[some][place]


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (its hash), ``n_all`` and ``n_target`` for ``docs`` with id, text and target mark."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, _, right, target in _chunks(batches):
            words, at = np.unique(right, return_inverse=True)
            counts = np.bincount(at, minlength=len(words)), np.bincount(at[target], minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), *map(pa.array, counts)], ["word", "n_all", "n_target"])

    return docs.mapInArrow(count, "word long, n_all long, n_target long").groupBy("word").agg(F.sum("n_all").alias("n_all"), F.sum("n_target").alias("n_target"))


def _pack(numbers: np.ndarray, kind: type = np.int64) -> bytes:
    """Small numbers byte by byte, all lowest bytes first: the many zeros then compress well."""
    return numbers.astype(kind).view(np.uint8).reshape(len(numbers), -1).T.tobytes() if len(numbers) else b""


def _unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _deal_pairs(groups: int, frequent: np.ndarray):
    """Every text's distinct pairs, packed by group; pairs with one rare right word share a group.

    The left words of a right word are told apart by half of their hash.
    """

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lengths, place, left, right, target in _chunks(batches):
            order = np.argsort(right >> np.uint64(32) << np.uint64(32) | left >> np.uint64(32), kind="stable")
            place, left, right, target = place[order], left[order], right[order], target[order]
            first = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 0) | (left[1:] != left[:-1]) | (right[1:] != right[:-1])])[: len(place)])
            times = np.diff(np.append(first, len(place)))
            # How often each text has the right word; a hash stands for text and word.
            _, word, own_words = np.unique(right + place.astype(np.uint64) * MIX, return_inverse=True, return_counts=True)
            place, left, right, target, own_words = place[first], left[first], right[first], target[first], own_words[word[first]]
            group = (np.where(np.isin(right, frequent), left ^ right, right) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            found, starts = np.unique(group[order], return_index=True)
            rows = [(int(ids[0]) % groups, b"", b"", _pack(ids), _pack(lengths, np.int32), b"")]
            for number, own in zip(found, np.split(order, starts[1:]), strict=False):
                rows.append((int(number), (left[own] >> np.uint64(32)).astype(np.uint32).tobytes(), right[own].tobytes(), _pack(ids[place[own]]), _pack(times[own] * 2 + target[own], np.int32), _pack(own_words[own], np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], ["group", "left", "right", "ids", "n", "own_words"])

    return deal


def _places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of each value among them."""
    distinct, places = np.unique(values, return_inverse=True)
    return distinct, places.astype(np.int32)


def _score_pairs(parts: int, n_words: int, n_all: int, n_target: int, n_texts: int, frequent: np.ndarray, frequent_counts: np.ndarray):
    """What the pairs of one group gain per text, and the lengths of texts that came along.

    A text has pairs in most groups. Its sums are therefore not rows of their
    own, but packed by part, a hash of the text's id.
    """
    share = n_target / max(n_all, 1)

    def score(group: pd.DataFrame) -> pd.DataFrame:
        texts = group["right"].str.len() == 0
        ids = np.concatenate([np.empty(0, np.int64), *map(_unpack, group.loc[texts, "ids"])])
        lengths = np.concatenate([np.empty(0, np.int32), *(_unpack(part, np.int32) for part in group.loc[texts, "n"])])
        sums = [(ids, lengths, np.zeros(len(ids)))]
        pairs = group[~texts]
        if len(pairs):
            # Long columns are held only while needed, and the gains are worked out a slice at a time: this bounds a task's memory.
            n = np.concatenate([_unpack(part, np.int32) for part in pairs["n"]])
            n, is_target = n // 2, n % 2
            right = np.frombuffer(b"".join(pairs["right"]), np.uint64)
            words, word = _places(right)
            counts = np.stack([np.bincount(word, n), np.bincount(word, n * is_target)])
            known = np.isin(words, frequent)
            counts[:, known] = frequent_counts[:, np.searchsorted(frequent, words[known])]
            key = np.frombuffer(b"".join(pairs["left"]), np.uint32).astype(np.uint64)
            key *= MIX
            key += right
            del right, words, known
            pair = _places(key)[1]
            del key
            pair_counts = np.bincount(pair, n), np.bincount(pair, n * is_target)
            own_words = np.concatenate([_unpack(part, np.int32) for part in pairs["own_words"]])
            gain = np.empty(len(n))
            for start in range(0, len(n), SLICE):
                own = slice(start, start + SLICE)
                times, target, at_pair, at_word, of_text = n[own], is_target[own], pair[own], word[own], own_words[own]
                # A text is scored by models of the other texts. A target text leaves one target less, which is made up for.
                others = np.where(target, n_texts / max(n_texts - 1, 1), 1.0)
                both = (pair_counts[0][at_pair] - times) * share, (pair_counts[1][at_pair] - times * target) * others
                single = (counts[0][at_word] - of_text) * share, (counts[1][at_word] - of_text * target) * others
                part = np.log(both[1] + PRIOR * (single[1] + 1) / (n_target + n_words)) - np.log(both[0] + PRIOR * (single[0] + 1) / (n_target + n_words))
                part -= np.log(single[1] + PRIOR) - np.log(single[0] + PRIOR)
                gain[own] = part * times
            del n, is_target, word, pair, pair_counts, own_words
            ids = np.concatenate([*map(_unpack, pairs["ids"])])
            found, at = np.unique(ids, return_inverse=True)
            sums.append((found, np.zeros(len(found), np.int32), np.bincount(at, gain)))
        ids, lengths, gains = map(np.concatenate, zip(*sums, strict=True))
        part = (ids.astype(np.uint64) * MIX >> np.uint64(32)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        found, starts = np.unique(part[order], return_index=True)
        rows = [(int(number), _pack(ids[own]), _pack(lengths[own], np.int32), gains[own].tobytes()) for number, own in zip(found, np.split(order, starts[1:]), strict=False)]
        return pd.DataFrame(rows, columns=["part", "ids", "n_words", "gains"])

    return score


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of each text over all groups. Holds one sum per text, and a bounded number to be added."""
    held, n = [(np.empty(0, np.int64), np.empty(0), np.empty(0))], 0

    def added() -> tuple[np.ndarray, ...]:
        ids, lengths, gains = map(np.concatenate, zip(*held, strict=True))
        ids, at = np.unique(ids, return_inverse=True)
        return ids, np.bincount(at, lengths, len(ids)), np.bincount(at, gains, len(ids))

    for batch in batches:
        for _, ids, lengths, gains in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            held.append((_unpack(ids), _unpack(lengths, np.int32), np.frombuffer(gains)))
            n += len(held[-1][0])
            if n > HELD_SUMS:
                held, n = [added()], 0
    ids, lengths, gains = added()
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(lengths.astype(np.int64)), pa.array(gains)], ["id", "n_words", "gain"])


def score_documents(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, score``: how much better a model of the target documents predicts each text.

    Two word-pair models know every word of all documents: one counts the
    documents in ``target_ids`` (column ``id_col``), the other all. The score
    is the mean over the words and the end of a text of the background loss
    less the target loss, in nats: higher is more like the target. Texts of
    fewer than two words, null ones included, score 0, as does every text if
    no document is a target. An empty table gives no rows. Ids are distinct
    longs.

    A text's own words are left out of both models when it is scored, so a text
    that helped to make the target model gains nothing by that.

    The background's counts are scaled to the size of the target before both
    are smoothed, so a word too rare to tell the two apart counts for neither.

    Pairs are dealt out by their right word, or by both words if that one is
    frequent, so a task finds all counts it needs among its own pairs and the
    short list of frequent words. The loss of a pair also has a part that
    depends on the left word only; as every word is once left and once right,
    it is summed over the right words.
    """
    checkpoint_root(docs.sparkSession)
    marks = target_ids.select(F.col(id_col).cast("long").alias("target_id")).distinct().checkpoint()
    if marks.count() <= SENT_IDS:  # the texts then stay where they are
        marks = F.broadcast(marks)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marked = texts.join(marks, F.col("id") == F.col("target_id"), "left").select("id", "text", F.col("target_id").isNotNull().alias("is_target"))
    often = F.when(F.col("n_all") > FREQUENT, F.struct("word", "n_all", "n_target"))
    total = count_words(marked).agg(F.count("*").alias("words"), F.sum("n_all").alias("n_all"), F.sum("n_target").alias("n_target"), F.collect_list(often).alias("often")).first()
    rows = np.array([tuple(row) for row in total.often], np.int64).reshape(-1, 3)
    frequent = rows[:, 0].copy().view(np.uint64)
    order = np.argsort(frequent)
    frequent, counts = frequent[order], rows[order, 1:].T.astype(np.float64)
    n_all, n_texts = total.n_all or 0, marked.where("is_target").count()
    dealt = marked.mapInArrow(_deal_pairs(n_all // GROUP_WORDS + 1, frequent), "group long, left binary, right binary, ids binary, n binary, own_words binary")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    score = _score_pairs(parts, total.words, n_all, total.n_target or 0, n_texts, frequent, counts)
    gains = dealt.groupBy("group").applyInPandas(score, "part long, ids binary, n_words binary, gains binary")
    sums = gains.repartition(parts, "part").mapInArrow(_add_up, "id long, n_words long, gain double")
    return sums.select(F.col("id").alias(id_col), "n_words", F.when(F.col("n_words") > 1, F.col("gain") / (F.col("n_words") + 1)).otherwise(0.0).alias("score"))
