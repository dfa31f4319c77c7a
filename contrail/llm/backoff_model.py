"""Language-model scores: a Katz backoff model learned from the corpus.

The model predicts each word from the one before it.  Pairs of words seen in training keep
their frequency, less a Good-Turing discount for rare ones; what the discounts free goes to
all other words in proportion to their own frequency, so that the chances of what may follow
a word sum to one exactly.

Every word has its own pairs, also those seen once.  There are about as many pairs as words of
text, so each travels once, packed, and is counted and looked up in the same place:

1. Words are counted.  Each task holds the counts of frequent ones, and those of pairs of the most
   frequent ones, within fixed bounds.
2. Pairs go to buckets, by their hash or by that of a rare second word.  A bucket thus holds all that
   is needed to count its pairs and rare words.  It answers each piece of text with these counts, and
   adds up what backoff weights are made of.
3. Backoff weights are stored by word.  Each piece of text turns its answers into scores, and
   pairs never seen in training look up the weight of their first word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.stored import stored
from contrail.llm.text_arrays import SPACED_LOWER, Words, give_back_memory, mix, slices, words_of

#: How many words each task holds at most; this changes no result.
VOCABULARY = 200_000
#: Pairs of so many words are counted first, so that no other pair has a larger share of all than one in so many.
HOT_WORDS = 512
#: Marks for the end and the start of a text; frequent words are numbered after them.
END, START = 0, 1
#: Other words go by their hash, from here on.
RARE = 1 << 62
ADDED = 0.1  # to each word's count, where single words are smoothed
DISCOUNTED = 5  # pairs seen more often keep their frequency
_GATHER = 2_000_000
_BUCKET_PAIRS = 1 << 20
_PIECE_BYTES = 2 << 20
_SEEN = [f"seen_{r}" for r in range(1, DISCOUNTED + 2)]  # how many pairs are seen once, twice, …


def _word_keys(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(2)).view(np.int64) + RARE


def _tokens(words: Words, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words with an end after them, the word before each, and where texts start."""
    starts = words.rows + np.arange(len(words.rows))
    tokens = np.insert(codes, words.rows[1:], END)
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[starts[:-1]] = START
    return tokens, before, starts


def _find(known: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value would stand in ``known``, which is sorted, and whether it does."""
    if not len(known):
        return np.zeros(len(sought), np.int64), np.zeros(len(sought), bool)
    place = np.minimum(np.searchsorted(known, sought), len(known) - 1)
    return place, known[place] == sought


def _joint(*columns: np.ndarray) -> np.ndarray:
    """One hash for each row of some columns."""
    out = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        out = mix(out ^ mix(column.astype(np.int64).view(np.uint64) + np.uint64(1)))
    return out


def _tally(texts: DataFrame, names: list[str], keys_of: Callable[[Words], list[np.ndarray]]) -> DataFrame:
    """How often (``n``) each row of keys occurs; tasks add up their own counts first."""

    def summed(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
        *keys, counts = (np.concatenate(column) for column in zip(*parts))
        _, first, place = np.unique(_joint(*keys), return_index=True, return_inverse=True)
        return [*(column[first] for column in keys), np.bincount(place, counts, len(first)).astype(np.int64)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_batch = lambda columns: pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*names, "n"])
        parts, size = [], 0
        for batch in batches:
            for column in slices(batch["text"]):
                keys = keys_of(words_of(column, SPACED_LOWER))
                parts.append(summed([[*keys, np.ones(len(keys[0]), np.int64)]]))
                size += len(parts[-1][0])
                if size > _GATHER:
                    whole = summed(parts)
                    parts, size = [whole], len(whole[0])
                    if size > _GATHER // 2:
                        yield as_batch(whole)
                        parts, size = [], 0
        if parts:
            yield as_batch(summed(parts))

    shape = ", ".join(f"{name} long" for name in [*names, "n"])
    return texts.select("text").mapInArrow(count, shape).groupBy(*names).agg(F.sum("n").alias("n"))


def discounts(seen: dict[int, int]) -> np.ndarray:
    """Katz's factor for pairs seen 0, 1, … ``DISCOUNTED`` times; ``seen`` has how many pairs occur so often.

    Where too few pairs are seen to estimate one, half an occurrence is taken off.
    """
    out = np.ones(DISCOUNTED + 1)
    beyond = (DISCOUNTED + 1) * seen.get(DISCOUNTED + 1, 0) / max(1, seen.get(1, 0))
    for r in range(1, DISCOUNTED + 1):
        turing = (r + 1) * seen.get(r + 1, 0) / (r * max(1, seen.get(r, 0)))
        factor = (turing - beyond) / (1 - beyond) if beyond < 1 else 0
        out[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return out


def _is_frequent(counts: DataFrame, limit: int) -> Column:
    """Whether a row is among those counted most often: as many whole steps of frequency as fit the limit."""
    step = F.floor(8 * F.log2("n"))
    steps = counts.groupBy(step.alias("step")).count().toArrow().to_pandas().sort_values("step")
    fitting = steps["step"][steps["count"][::-1].cumsum()[::-1] <= limit]
    return step >= int(fitting.min() if len(fitting) else 1 << 30)


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, compressed; equal bytes of neighbouring numbers lie side by side."""
    table = np.stack(columns).astype(np.int64, copy=False)
    bytes_first = np.ascontiguousarray(table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1))
    return table.shape[1].to_bytes(8, "little") + pa.compress(bytes_first, "zstd", asbytes=True)


def _unpack(packed: bytes, columns: int) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    raw = np.frombuffer(pa.decompress(packed[8:], columns * 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(columns, 8, size).transpose(0, 2, 1)).view(np.int64).reshape(columns, size)


def _steps(ascending: np.ndarray) -> np.ndarray:
    return np.diff(ascending, prepend=0)


def _by_word(before: np.ndarray, n: np.ndarray, single: np.ndarray) -> dict[str, np.ndarray]:
    """What the backoff weight of each first word is made of, from distinct pairs with their counts."""
    words, place = np.unique(before, return_inverse=True)
    levels = np.bincount(place * (DISCOUNTED + 3) + np.minimum(n, DISCOUNTED + 2), minlength=len(words) * (DISCOUNTED + 3))
    levels = levels.reshape(len(words), DISCOUNTED + 3)
    return {
        "before": words,
        "n": np.bincount(place, n, len(words)).astype(np.int64),
        "single": np.bincount(place, single, len(words)),
        **{name: levels[:, r] for r, name in enumerate(_SEEN, 1)},
    }


_COUNTED = pa.schema(
    [("piece", pa.int64()), ("texts", pa.binary()), ("counts", pa.binary()), ("row", pa.int64()), ("before", pa.int64())]
    + [("n", pa.int64()), ("single", pa.float64())] + [(name, pa.int64()) for name in _SEEN]
)
_COUNTED_COLUMNS = "piece long, texts binary, counts binary, row long, before long, n long, single double, " + ", ".join(
    f"{name} long" for name in _SEEN
)


def _counted(columns: dict) -> pa.Table:
    """Rows with some of the columns; the others are null."""
    size = len(next(iter(columns.values())))
    return pa.table([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in _COUNTED], schema=_COUNTED)


class FrequentWords:
    """Counts of frequent words and of pairs of the most frequent ones: the bounded part that every task holds."""

    def __init__(self, texts: DataFrame):
        words = stored(_tally(texts, ["word"], lambda w: [_word_keys(w)]), "word-counts")
        distinct, total = words.agg(F.count("*"), F.sum("n")).first()
        self.documents = texts.count()
        self.tokens = (total or 0) + self.documents
        #: What smoothed counts of single words are divided by; one more word stands for all unseen ones.
        self.scale = self.tokens + ADDED * (distinct + (self.documents > 0) + 1)
        top = words.filter(_is_frequent(words, VOCABULARY)).toArrow().to_pandas().sort_values("word")
        self.vocabulary = top["word"].to_numpy(np.int64)
        self.counts = np.concatenate([[self.documents, 0], top["n"].to_numpy(np.int64)])
        hottest = np.argsort(-self.counts[START + 1 :], kind="stable")[:HOT_WORDS] + START + 1
        self.hot = np.concatenate([[END, START], hottest])
        self.hot_place = np.full(len(self.counts), -1)
        self.hot_place[self.hot] = np.arange(len(self.hot))
        pairs = _tally(texts, ["pair"], self._hot_pairs_of).toArrow()
        self.hot_pairs = np.zeros(len(self.hot) ** 2, np.int64)
        self.hot_pairs[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()

    def encode(self, words: Words) -> np.ndarray:
        """The numbers of frequent words, and the hashes of others."""
        keys = _word_keys(words)
        place, found = _find(self.vocabulary, keys)
        return np.where(found, place + START + 1, keys)

    def count_of(self, tokens: np.ndarray) -> np.ndarray:
        """How often each frequent word occurs; 0 for others."""
        return np.where(tokens < RARE, self.counts[np.where(tokens < RARE, tokens, START)], 0)

    def _hot_pair(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Each pair's place among those of the most frequent words, or -1."""
        first, second = (np.where(w < RARE, self.hot_place[np.where(w < RARE, w, 0)], -1) for w in (before, tokens))
        return np.where((first >= 0) & (second >= 0), first * len(self.hot) + second, -1)

    def _hot_pairs_of(self, words: Words) -> list[np.ndarray]:
        tokens, before, _ = _tokens(words, self.encode(words))
        pairs = self._hot_pair(before, tokens)
        return [pairs[pairs >= 0]]

    def hot_histories(self) -> pa.Table:
        """What pairs of the most frequent words add to the backoff weights."""
        seen = np.flatnonzero(self.hot_pairs)
        before, after = self.hot[seen // len(self.hot)], self.hot[seen % len(self.hot)]
        return _counted(_by_word(before, self.hot_pairs[seen], (self.counts[after] + ADDED) / self.scale))

    def send(self, part: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
        """One piece of text: its documents with what this task knows of them, and its other pairs by bucket."""
        words = words_of(part["text"], SPACED_LOWER)
        tokens, before, starts = _tokens(words, self.encode(words))
        document = np.repeat(np.arange(part.num_rows), np.diff(starts))
        by_text = lambda values: np.add.reduceat(values, starts[:-1])
        count, frequent = self.count_of(tokens), tokens < RARE
        held = part["held_out"].to_numpy(zero_copy_only=False)
        piece = part["row"][0].as_py()
        texts = _pack(
            part["row"].to_numpy(), part["doc_id"].fill_null(0).to_numpy(), part["doc_id"].is_null().to_numpy(zero_copy_only=False),
            held, np.diff(starts), by_text((count > 0).astype(np.int64)),
            by_text(np.where(frequent, np.log10(count + ADDED) - np.log10(self.scale), 0.0)).view(np.int64),
            # A word's count is also what the pair that it begins is divided by.
            by_text(-np.log10(np.where(tokens == END, self.documents, count) + 1.0)).view(np.int64),
        )
        pair = self._hot_pair(before, tokens)
        times = np.where(pair >= 0, self.hot_pairs[pair], 0)
        known = times > 0
        nothing = np.zeros(np.count_nonzero(known), np.int64)
        rows = [(int(mix(np.uint64(piece)) % np.uint64(buckets)), texts, _pack(_steps(document[known]), times[known], nothing), None)]
        first, second, owner = before[~known], tokens[~known], (document * 2 + ~held[document])[~known]
        bucket = (np.where(second < RARE, _joint(first, second), _joint(second)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1)) if len(order) else []
        for a, b in zip(edges, edges[1:]):
            at = order[a:b]
            rows.append((int(bucket[at[0]]), None, None, _pack(_steps(owner[at]), first[at], second[at])))
        names = ["bucket", "texts", "counts", "pairs"]
        types = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays([*columns, pa.array([piece] * len(rows), pa.int64())], names=[*names, "piece"])

    def count(self, bucket: pa.Table) -> pa.Table:
        """Count a bucket's pairs and rare words, and answer each piece of text."""
        own = bucket.filter(bucket["texts"].is_valid())
        out = [_counted({name: own[name].combine_chunks() for name in ("piece", "texts", "counts")})]
        asked = bucket.filter(bucket["pairs"].is_valid())
        if not asked.num_rows:
            return out[0]
        parts = [_unpack(packed, 3) for packed in asked["pairs"].to_pylist()]
        ends = np.cumsum([p.shape[1] for p in parts])
        owner = np.concatenate([np.cumsum(p[0]) for p in parts])
        before, tokens = np.concatenate([p[1] for p in parts]), np.concatenate([p[2] for p in parts])
        del parts
        _, first, kind = np.unique(_joint(before, tokens), return_index=True, return_inverse=True)
        n = np.bincount(kind, owner & 1, len(first)).astype(np.int64)
        after = tokens[first]
        _, word = np.unique(after, return_inverse=True)
        rare = after >= RARE
        count = np.where(rare, np.bincount(word, n).astype(np.int64)[word], self.count_of(after))
        single = (count + ADDED) / self.scale
        seen = n > 0
        out.append(_counted(_by_word(before[first][seen], n[seen], single[seen])))
        # The count of a rare word goes along, plus one; 0 stands for frequent words.
        times, along = n[kind], np.where(rare, count + 1, 0)[kind]
        pieces = asked["piece"].to_numpy()
        answers = [_pack(_steps(owner[a:b] >> 1), times[a:b], along[a:b]) for a, b in zip([0, *ends], ends)]
        out.append(_counted({"piece": pieces, "counts": answers}))
        unseen = np.flatnonzero(times == 0)
        row = np.repeat(pieces, np.diff(ends, prepend=0))[unseen] + (owner[unseen] >> 1)
        _, chosen, place = np.unique(_joint(row, before[unseen]), return_index=True, return_inverse=True)
        out.append(_counted({
            "row": row[chosen], "before": before[unseen][chosen], "n": np.bincount(place, minlength=len(chosen)),
            "single": np.bincount(place, np.log10(single[kind[unseen]]), len(chosen)),
        }))
        return pa.concat_tables(out)


def _text_scores(piece: pa.Table, factors: np.ndarray, scale: float) -> pa.Table:
    """Add up a piece's answers by document."""
    texts = next(t for t in piece["texts"].to_pylist() if t is not None)
    row, doc_id, no_id, held, tokens, known, base, score = _unpack(texts, 8)
    base, score = base.view(float).copy(), score.view(float).copy()
    for packed in piece["counts"].to_pylist():
        steps, n, along = _unpack(packed, 3)
        document, rare, count = np.cumsum(steps), along > 0, np.maximum(along - 1, 0)
        known = known + np.bincount(document, count > 0, len(row)).astype(np.int64)
        base += np.bincount(document, np.where(rare, np.log10(count + ADDED) - np.log10(scale), 0), len(row))
        kept = np.where(n > 0, n * factors[np.minimum(n, DISCOUNTED + 1)], 1)
        score += np.bincount(document, np.log10(kept) - np.log10(count + 1), len(row))
    return pa.table({
        "row": row, "doc_id": pa.array(doc_id, mask=no_id > 0), "held_out": held > 0, "n_tokens": tokens, "n_known": known,
        "base_score": base, "score": score,
    })


def _weights(histories: DataFrame, factors: np.ndarray, scale: float) -> DataFrame:
    """By first word, what an unseen pair adds to a score that already counts the first word's total (log10)."""
    lost = sum(r * (1 - float(factors[r])) * F.col(_SEEN[r - 1]) for r in range(1, DISCOUNTED + 1))
    left = F.greatest(1 - F.col("single"), F.lit(ADDED / scale))
    # The discounts and one added occurrence are free for other words.
    return histories.select("before", F.log10((lost + 1) / left).alias("weight"))


def model_scores(documents: DataFrame, held_out: int = 0, folds: int = 10) -> DataFrame:
    """Per document: tokens, known tokens, and log10 chances by single words and by the model.

    The model is learned from the documents outside the fold ``held_out``, of two folds or more.  Words are
    lower-cased and stand between white space; each text has an end token too, so a null or empty one has one.
    """
    spark = documents.sparkSession
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))
    model = FrequentWords(documents.filter(fold != held_out))
    buckets = 1 + 2 * model.tokens // _BUCKET_PAIRS

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch["text"], _PIECE_BYTES):
                yield model.send(batch.slice(at, len(texts)), buckets)
                at += len(texts)
        give_back_memory()

    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        (fold == held_out).alias("held_out"), "text",
    )
    sent = rows.mapInArrow(send, "bucket long, texts binary, counts binary, pairs binary, piece long")
    count = lambda bucket: model.count(bucket)
    counted = stored(sent.groupBy("bucket").applyInArrow(count, _COUNTED_COLUMNS), "pair-counts")

    sums = ["n", "single", *_SEEN]
    partial = counted.filter("before is not null and row is null").select("before", *sums)
    partial = partial.union(spark.createDataFrame(model.hot_histories(), _COUNTED_COLUMNS).select("before", *sums))
    histories = stored(partial.groupBy("before").agg(*(F.sum(name).alias(name) for name in sums)), "histories")
    seen = histories.agg(*(F.sum(name) for name in _SEEN)).first()
    factors = np.append(discounts({r: n or 0 for r, n in enumerate(seen, 1)}), 1.0)
    scale = model.scale

    scored = counted.filter("piece is not null").select("piece", "texts", "counts").groupBy("piece").applyInArrow(
        lambda piece: _text_scores(piece, factors, scale),
        "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double",
    )
    weights = _weights(histories, factors, scale)
    unseen = counted.filter("before is not null and row is not null").select("row", "before", "n", "single")
    rare = F.col("before") >= RARE
    backed_off = (
        unseen.filter(~rare).join(F.broadcast(weights.filter(~rare)), "before", "left")
        .unionByName(unseen.filter(rare).join(weights.filter(rare), "before", "left"))
        .groupBy("row").agg(F.sum(F.col("single") + F.col("n") * F.coalesce("weight", F.lit(0.0))).alias("backed_off"))
    )
    return scored.join(backed_off, "row", "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score",
        (F.col("score") + F.coalesce("backed_off", F.lit(0.0))).alias("score"),
    )


def run_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    return model_scores(spark.read.parquet(f"{folder}/documents.parquet"))
