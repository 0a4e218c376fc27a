"""Text probabilities by online logistic mixing of hashed-context predictors.

A text is coded as its lower-case words, a space after each but the last, and an end
sign; six binary decisions make a byte. For each decision several predictors, which differ in how many
preceding bytes their hashed context spans, say what followed in all training texts. Their
votes are added with weights gated by the decision's place in the byte, and the weights
adapt after every decision. The decisions' probabilities multiply to that of the text.

The votes fit a table of fixed size. What they can't hold is in a Spark table that grows with
the corpus: after every long word, how often each word followed it and the word before. A word
in such a place counts as its own follower as often as it was seen there, and ``DOUBT`` times
more as likely as the mixed predictors find it, so the probabilities of all words still add up to 1.

Beside it stands a unigram base line: add-one smoothed counts of words and end signs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.llm.components import stored
from pulsemart.llm.text import Tokens, blocks, mix, per_text, powers, tokens
from pulsemart.session import new_run_dir

#: Preceding bytes in each predictor's context; the last one sees the word so far, whatever its length.
ORDERS = (3, 5)
LEAD = max(ORDERS)
#: Symbols: end of text, space, the most common bytes, and one for every other byte.
END, SPACE, OTHER, BITS = 0, 1, 63, 6
#: Times a word's beginning must have been seen for it to be trusted most, and the weights
#: (in tenths) the predictors begin with when it was not, and when it was.
SURE, WEIGHTS = 5, ((0.045, 0.045, 0.035), (0.04, 0.036, 0.037))
#: Bytes from which a word is long, and how many sightings the mixed predictors' opinion weighs.
LONG, DOUBT = 12, 0.5
#: What a row of the table of counts is about.
WORD, BYTE, PHRASE = 0, 1, 2
_LOG10 = float(np.log(10))


class Model(NamedTuple):
    """What scoring needs, of bounded size whatever the corpus.

    ``votes``: each predictor's log odds by context and decision. ``symbols``: each byte's
    symbol. ``words``, ``counts``: hashes and counts of the frequent words and phrases, sorted by hash.
    ``ends``, ``total``, ``distinct``: end signs, tokens and distinct tokens in training.
    """

    votes: np.ndarray
    context_bits: int
    symbols: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    ends: int
    total: int
    distinct: int


def symbol_stream(data: np.ndarray, found: Tokens, texts: int, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of a block's texts, and where each text starts. Every text is preceded by end
    signs, one for each byte of the longest context, which belong to no text's score."""
    length = found.end - found.start
    words = np.bincount(found.text, minlength=texts)
    size = np.bincount(found.text, length + 1, texts).astype(np.int64) + (words == 0)
    lead = LEAD
    start = np.concatenate([[0], np.cumsum(size + lead)]) + lead
    stream = np.full(start[-1] - lead, END, np.uint8)
    begun = np.cumsum(length + 1) - (length + 1)
    first = np.concatenate([[0], np.cumsum(words)])[:-1]
    own = begun - np.repeat(begun[np.minimum(first, max(0, len(begun) - 1))] if len(begun) else begun, words if len(begun) else 0)
    at = start[found.text] + own
    source = np.repeat(found.start - np.concatenate([[0], np.cumsum(length)])[:-1], length) + np.arange(length.sum())
    stream[np.repeat(at - found.start, length) + source] = symbols[data[source]]
    last = np.concatenate([found.text[1:] != found.text[:-1], [True]])[: len(at)]
    stream[(at + length)[~last]] = SPACE
    return stream, start


def context_sizes(bits: int) -> np.ndarray:
    """Contexts of each predictor; ``bits`` is the last one's logarithm."""
    return np.array([1 << min(BITS * order, bits - 2) for order in ORDERS] + [1 << bits])


def contexts(stream: np.ndarray, bits: int) -> list[np.ndarray]:
    """For every place of the stream, where each predictor's votes for its context begin."""
    sizes = context_sizes(bits)
    begins = np.cumsum(sizes) - sizes

    def slot(value: np.ndarray, i: int) -> np.ndarray:
        value = value * np.uint64(0x9E3779B97F4A7C15)
        value >>= np.uint64(65 - int(sizes[i]).bit_length())
        return (value.astype(np.int32) + np.int32(begins[i])) << np.int32(BITS)

    value, slots = np.zeros(len(stream), np.uint64), []
    for back in range(1, LEAD + 1):
        value[back:] |= stream[:-back].astype(np.uint64) << np.uint64(BITS * (back - 1))
        if back in ORDERS:
            slots.append(slot(value, len(slots)))
    up, down = powers(len(stream))
    value[:1] = 0
    np.cumsum((stream[:-1] + np.uint64(1)) * up[: len(stream) - 1], out=value[1:])
    word = np.zeros(len(stream), np.int32)  # where the word began that a place continues
    word[1:] = np.where(stream[:-1] <= SPACE, np.arange(1, len(stream), dtype=np.int32), 0)
    word = np.maximum.accumulate(word)
    value -= value[word]
    value *= down[word]
    slots.append(slot(value, len(slots)))
    return slots


def phrases(found: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words that follow a long one: their index, the hash of the two words before, and the
    hash of these with the word itself. A text's last word differs from the same word elsewhere."""
    near = found.text[1:] == found.text[:-1]
    place = np.flatnonzero(near & (found.end - found.start >= LONG)[:-1]) + 1
    earlier = np.where((place > 1) & (found.text[place - 2] == found.text[place]), found.hash[place - 2], 0)
    before = mix(mix(earlier + np.uint64(1)) + found.hash[place - 1])
    last = np.append(~near, True)[place].astype(np.uint64)
    return place, before, mix(before + mix(found.hash[place] + last) + np.uint64(1))


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def _added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes and their counts, from those of several blocks."""
    word, count = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(word)
    word, count = word[order], count[order]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
    return word[first], np.add.reduceat(count, first) if len(first) else count


def _count_words(docs: DataFrame) -> DataFrame:
    """``word`` (a hash, or a byte's value), ``kind`` (``WORD``, ``BYTE`` or ``PHRASE``) and ``count``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            words, runs, byte = [none], [none], np.zeros(256, np.int64)
            for _, data, offsets in blocks(batch.column("text"), 1 << 20):
                found = tokens(data, offsets, lower=True)
                words.append(np.unique(found.hash, return_counts=True))
                runs.append(np.unique(np.concatenate(phrases(found)[1:]), return_counts=True))
                byte += np.bincount(_lower(data), minlength=256)
            for kind, parts in ((WORD, words), (PHRASE, runs)):
                word, count = _added_up(parts)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(np.full(len(word), kind, np.int8)),
                                                  pa.array(count)], names=names)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(np.full(256, BYTE, np.int8)), pa.array(byte)], names=names)

    names = ["word", "kind", "count"]
    return (docs.select("text").mapInArrow(run, "word long, kind byte, count long")
            .groupBy("word", "kind").agg(F.sum("count").alias("count")))


def _count_contexts(docs: DataFrame, symbols: np.ndarray, bits: int) -> DataFrame:
    """``slot`` and ``count``: how often each symbol followed each context."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = context_sizes(bits) << BITS
        seen, one = np.zeros(sizes.sum(), np.int32), np.int32(1)
        for batch in batches:
            for _, data, offsets in blocks(batch.column("text"), 1 << 20):
                found = tokens(data, offsets)
                stream, start = symbol_stream(_lower(data), found, len(offsets) - 1, symbols)
                scored = np.ones(len(stream), bool)
                for i in range(1, LEAD + 1):
                    scored[start[:-1] - i] = False
                for slots in contexts(stream, bits):
                    np.add.at(seen, (slots + stream)[scored], one)
        slot = np.flatnonzero(seen)
        for i in range(0, len(slot), 100_000):
            part = slot[i : i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(seen[part].astype(np.int64))],
                                             names=["slot", "count"])

    # A task's slots are distinct, so adding up before the shuffle would only cost time and memory.
    counts = docs.select("text").mapInArrow(run, "slot int, count long").repartition("slot")
    return counts.groupBy("slot").agg(F.sum("count").cast("float").alias("count"))


def votes(counts: np.ndarray) -> np.ndarray:
    """Log odds of a one at each decision of each context, in tenths, from counts (contexts, 64).

    Column 0, which no decision uses, is 1 for contexts seen at least ``SURE`` times.
    """
    odds = np.zeros(counts.shape, np.float32)
    level = counts
    while level.shape[1] > 1:
        zero, one = level[:, ::2], level[:, 1::2]
        odds[:, zero.shape[1] : 2 * zero.shape[1]] = 10 * np.log((one + 0.1) / (zero + 0.1))
        level = zero + one
    odds[:, 0] = level[:, 0] >= SURE
    return np.clip(np.round(odds), -127, 127).astype(np.int8)


def learn(docs: DataFrame, context_bits: int = 19, most_words: int = 2_000_000) -> tuple[Model, DataFrame]:
    """The model of all texts of ``docs`` (text), and the counts (word, count) of the rare words and phrases.

    Frequent ones make up at least one in ``most_words`` tokens, so there are at most as many
    words, and twice as many phrases; only these and the context tables of fixed size go to the driver.
    """
    counts = stored(_count_words(docs), f"{new_run_dir(docs.sparkSession, 'language-model')}/words")
    byte = dict(counts.where(F.col("kind") == BYTE).select("word", "count").collect())
    common = sorted((b for b in byte if byte[b] and chr(b) not in " \t\n\v\f\r"), key=lambda b: (-byte[b], b))
    symbols = np.full(256, OTHER, np.uint8)
    symbols[common[: OTHER - 2]] = np.arange(2, 2 + len(common[: OTHER - 2]))
    words = counts.where(F.col("kind") != BYTE).select("word", "count")
    ends = docs.count()
    sums = counts.where(F.col("kind") == WORD).agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, distinct = sums[0] + ends, sums[1] + (ends > 0)
    least = max(1, -(-total // most_words))
    frequent = words.where(F.col("count") >= least).toArrow()
    hashes, count = (np.asarray(frequent.column(x), np.int64) for x in ("word", "count"))
    order = np.argsort(hashes.view(np.uint64))
    seen = np.zeros(context_sizes(context_bits).sum() << BITS, np.float32)
    table = _count_contexts(docs, symbols, context_bits).toArrow()
    for part in table.to_batches():
        seen[np.asarray(part.column(0))] = np.asarray(part.column(1))
    del table
    seen = seen.reshape(-1, 1 << BITS)
    held = np.concatenate([votes(seen[i : i + (1 << 16)]) for i in range(0, len(seen), 1 << 16)])
    model = Model(held.reshape(-1), context_bits, symbols, hashes.view(np.uint64)[order],
                  count[order], ends, total, distinct)
    return model, words.where(F.col("count") < least)


def mixed_log10(stream: np.ndarray, start: np.ndarray, model: Model) -> np.ndarray:
    """Log10 probability of each text of a symbol stream."""
    total = summed_log10(stream, start, model)
    return total[start[1:] - LEAD] - total[start[:-1]]


def summed_log10(stream: np.ndarray, start: np.ndarray, model: Model, segment: int = 512,
                 rate: float = 0.00005) -> np.ndarray:
    """Log10 probability of all symbols before each place of a symbol stream.

    Texts are scored in segments of ``segment`` symbols side by side. A segment sees the whole
    context before it, but its weights begin anew, so a text's score doesn't depend on others.
    Two sets of weights take turns, by whether the word so far is well known.
    """
    slots, place = contexts(stream, model.context_bits), np.arange(BITS)[:, None]
    # Each symbol's six decisions: where a context keeps its vote on them, and the sides taken.
    nodes = (1 << place | np.arange(1 << BITS) >> BITS - place).astype(np.int32)
    sides = (2 * (np.arange(1 << BITS) >> BITS - 1 - place & 1) - 1).astype(np.float32)
    end = start[1:] - LEAD
    pieces = -(-(end - start[:-1]) // segment)
    text = np.repeat(np.arange(len(end)), pieces)
    at = start[text] + segment * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    size = np.minimum(end[text] - at, segment)
    order = np.argsort(-size, kind="stable")
    text, at, size = text[order], at[order], size[order]
    active = len(size) - np.searchsorted(size[::-1], np.arange(segment), "right")
    each_symbol = np.zeros(len(stream), np.float32)
    for first in range(0, len(size), 4096):  # as many segments as fit a processor's cache
        lanes = slice(first, min(first + 4096, len(size)))
        weights = np.empty((2, len(slots), BITS, lanes.stop - first), np.float32)
        weights[:] = np.array(WEIGHTS)[:, :, None, None]
        for step in range(int(size[first])):
            n = min(active[step], lanes.stop) - first
            here = at[first : first + n] + step
            symbol = stream.take(here, mode="clip")
            node, side = nodes.take(symbol, 1, mode="clip"), sides.take(symbol, 1, mode="clip")
            held = [slot.take(here, mode="clip") for slot in slots]
            each = [model.votes.take(slot + node, mode="clip").astype(np.float32) for slot in held]
            sure = model.votes.take(held[-1], mode="clip").astype(np.float32)
            unsure, mean = 1 - sure, np.zeros((BITS, n), np.float32)
            for vote, new, known in zip(each, *weights[..., :n]):
                mean += vote * (new * unsure + known * sure)
            mean *= side
            wrong = np.exp(np.minimum(np.maximum(-mean, -14), 14))
            miss = 1 + wrong
            each_symbol[here] = -np.log(miss.prod(0))
            slope = side * (wrong / miss) * np.float32(rate)
            for part, chosen in ((slope * unsure, weights[0]), (slope * sure, weights[1])):
                for w, vote in zip(chosen[..., :n], each):
                    w += part * vote
    spelled = 256 - int((model.symbols != OTHER).sum())  # a byte without a symbol of its own is any of these
    each_symbol[stream == OTHER] -= np.log(spelled)
    del slots  # the sums need the room
    total = np.zeros(len(stream) + 1)
    np.cumsum(each_symbol, dtype=np.float64, out=total[1:])
    total /= _LOG10
    return total


def word_log10(found: Tokens, texts: int, start: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Log10 probability of each word with the sign after it, from the sums over a symbol stream."""
    begun = np.concatenate([[0], np.cumsum(found.end - found.start + 1)])
    place = start[found.text] + begun[:-1] - begun[per_text(found.text, texts)[found.text]]
    return total[place + found.end - found.start + 1] - total[place]


def look_up(model: Model, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word or phrase is a frequent one, and its count if so, or else 0."""
    if not len(model.words):
        return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
    near = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
    known = model.words[near] == hashes
    return known, np.where(known, model.counts[near], 0)


def score(docs: DataFrame, model: Model, rare: DataFrame) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text, and any boolean ``held_out``).

    Returns doc_id, held_out, n_tokens, n_known, base_score and score: tokens, those seen in
    training, and the text's log10 probability by the base line and by the model. A NULL
    text counts as empty: its only token is the end sign. With nothing learned, every
    decision is even.
    """
    smooth = float(np.log10(model.total + model.distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column("text"), 4 << 20):
                texts = len(offsets) - 1
                found = tokens(data, offsets, lower=True)
                stream, start = symbol_stream(_lower(data), found, texts, model.symbols)
                known, count = look_up(model, found.hash)
                base = np.bincount(found.text, np.where(known, np.log10(count + 1) - smooth, 0), texts)
                seen = np.bincount(found.text, known, texts) + (model.ends > 0)
                row = np.asarray(batch.column("row").slice(first, texts), np.int64)
                other = np.flatnonzero(~known)
                other = other[np.lexsort((found.hash[other], found.text[other]))]
                text, word = found.text[other], found.hash[other].view(np.int64)
                begins = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (word[1:] != word[:-1])])[: len(word)])
                times = np.diff(np.concatenate([begins, [len(word)]]))
                total = summed_log10(stream, start, model)
                score = total[start[1:] - LEAD] - total[start[:-1]]
                # A phrase's share of the score is log10(count * by + DOUBT), less the same of the words before it.
                place, before, phrase = phrases(found)
                by = 10 ** np.minimum(-word_log10(found, texts, start, total)[place], 280)
                key, owner = np.concatenate([phrase, before]), np.tile(found.text[place], 2)
                by, sign = np.concatenate([by, np.ones(len(by))]), np.repeat([1, -1], len(place))
                known, count = look_up(model, key)
                score += np.bincount(owner, np.where(known, sign * np.log10(count * by + DOUBT), 0), texts)
                ids, held = (batch.column(name).slice(first, texts) for name in ("doc_id", "held_out"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row), pa.array(mix(row.view(np.uint64)).view(np.int64)), pa.array(np.zeros(texts, np.int64)),
                     pa.nulls(texts, pa.float64()), ids, held,
                     pa.array(np.bincount(found.text, minlength=texts) + 1), pa.array(seen.astype(np.int64)),
                     pa.array(base + np.log10(model.ends + 1) - smooth), pa.array(score)], names=names)
                yield looked_up_later(row[text[begins]], word[begins], times, pa.nulls(len(begins), pa.float64()))
                yield looked_up_later(row[owner[~known]], key[~known].view(np.int64), sign[~known], pa.array(by[~known]))

    def looked_up_later(row: np.ndarray, word: np.ndarray, times: np.ndarray, by: pa.Array) -> pa.RecordBatch:
        none = [pa.nulls(len(row), kind) for kind in (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())]
        return pa.RecordBatch.from_arrays([pa.array(row), pa.array(word), pa.array(times), by, *none], names=names)

    names = ["row", "word", "times", "by", "doc_id", "held_out", "n_tokens", "known", "base", "score"]
    kinds = ("row long, word long, times long, by double, doc_id long, held_out boolean, n_tokens long, known long, "
             "base double, score double")
    # A row per text, one for each of its rare words (times > 0), and one for each rare phrase (``by`` is set).
    parts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        "held_out", "text").mapInArrow(run, kinds)
    found = parts.join(rare, "word", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    of_word = lambda value: F.sum(F.when(F.col("by").isNull(), value).otherwise(0))
    of_phrase = F.col("times") * F.log10(F.col("count") * F.col("by") + DOUBT)
    return found.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        (F.max("known") + of_word(F.when(F.col("count") > 0, F.col("times")).otherwise(0))).alias("n_known"),
        (F.max("base") + of_word(F.col("times") * (F.log10(F.col("count") + 1) - smooth))).alias("base_score"),
        (F.max("score") + F.coalesce(F.sum(of_phrase), F.lit(0.0))).alias("score")).drop("row")
