"""Scores of texts under a word-pair model mixed by deleted interpolation.

The probability of a word after another mixes three estimates: how often the
pair occurs after the first word, how often the word occurs at all, and an even
share for every known word and one unknown.  The weights depend on how often the
first word occurs.  They are learned by expectation-maximisation on documents
that are left out of the counts for it.

Counting and looking up go through the same exchange.  Documents are packed into
chunks.  A chunk asks once for each distinct word and pair it holds, with its own
count; the asked numbers are dealt out by hash, summed over all chunks, and
answered.  So a frequent word costs one entry per chunk, and no task needs the
whole table of counts.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.batches import lower_words, texts
from bourse.session import run_dir

COUNTED, DELETED, HELD_OUT = 0, 1, 2
CHUNK_TOKENS = 2_000_000
# No word holds white space, so these hash like no word.
END, START = b"\n end", b"\n start"
FREQUENCY_CLASSES = 16
EM_ROUNDS = 60


def part_of(doc_id: int | None) -> int:
    """The part a document has in learning: by the CRC-32 of its id as text, two in seven are left out of the counts.

    One of these two is held out for good; the other teaches the weights and
    counts in the end.  A NULL id is the text ``None``.
    """
    return {2: HELD_OUT, 3: DELETED}.get(zlib.crc32(str(doc_id).encode()) % 7, COUNTED)


def _to_bytes(numbers: np.ndarray) -> bytes:
    """Whole numbers as bytes: first the lowest byte of all, then the next, since the upper ones are nearly all 0 and so compress well."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_bytes(data) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


class Chunk:
    """Distinct words and word pairs of some documents, dealt to ``parts`` parts by hash.

    ``words`` has the number of each token's word, document after document, each
    with its end; ``hashes`` has the hash of each word, the start of a text last.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, parts: int):
        start = len(hashes) - 1
        self.word = words.astype(np.int64)
        self.context = np.concatenate([[start], self.word[:-1]])
        self.context[(np.cumsum(sizes) - sizes)[sizes > 0]] = start
        pairs, self.pair = np.unique(self.context * len(hashes) + self.word, return_inverse=True)
        first, second = hashes[pairs // len(hashes)], hashes[pairs % len(hashes)]
        mixed = (first ^ (first >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
        keys = np.concatenate([hashes, mixed * np.uint64(0xBF58476D1CE4E5B9)])
        counts = np.concatenate([np.bincount(self.word, minlength=len(hashes)), np.bincount(self.pair, minlength=len(pairs))])
        counts[start] = np.count_nonzero(self.context == start)
        part = ((keys >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")  # within a part, words come before pairs
        self.keys, self.counts, self.cuts = keys[order], counts[order], np.searchsorted(part[order], np.arange(parts + 1))
        self.words_in = np.bincount(part[:start], minlength=parts)
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.pair += len(hashes)

    def looked_up(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token the counts of its pair, its context and its word."""
        found = answers[self.place]
        return found[self.pair], found[self.context], found[self.word]


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Chunks of documents that have the same part in learning."""
    def run(batches):
        number, open_chunks, tokens = TaskContext.get().partitionId() << 32, {}, [0, 0, 0]
        names = ["chunk", "part", "doc_ids", "null_ids", "sizes", "words", "hashes"]

        def closed(part):
            nonlocal number
            doc_ids, sizes, words, index = open_chunks.pop(part)
            tokens[part] = 0
            hashes = np.array([xxhash.xxh64_intdigest(w) for w in (*index, START)], np.uint64)
            number += 1
            packed = [np.array([k or 0 for k in doc_ids], np.int64), np.array([k is None for k in doc_ids]), np.array(sizes, np.int64),
                      np.concatenate(words), hashes]
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([part]), *(pa.array([x.tobytes()]) for x in packed)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch), strict=True):
                part = part_of(doc_id)
                doc_ids, sizes, words, index = open_chunks.setdefault(part, ([], [], [], {}))
                found = [*lower_words(text), END]
                for w in found:
                    if w not in index:
                        index[w] = len(index)
                doc_ids.append(doc_id)
                sizes.append(len(found))
                words.append(np.fromiter(map(index.__getitem__, found), np.int32, len(found)))
                tokens[part] += len(found)
                if tokens[part] >= CHUNK_TOKENS:
                    yield closed(part)
        for part in list(open_chunks):
            yield closed(part)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "chunk long, part long, doc_ids binary, null_ids binary, sizes binary, words binary, hashes binary")


def _unpacked(row: dict, parts: int) -> tuple[Chunk, np.ndarray]:
    sizes = np.frombuffer(row["sizes"], np.int64)
    return Chunk(np.frombuffer(row["words"], np.int32), sizes, np.frombuffer(row["hashes"], np.uint64), parts), sizes


def _questions(chunks: DataFrame, parts: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                chunk, _ = _unpacked(row, parts)
                cuts = list(zip(chunk.cuts, chunk.cuts[1:], strict=False))
                yield pa.RecordBatch.from_pydict({
                    "dealt": np.arange(parts), "chunk": [row["chunk"]] * parts, "part": [row["part"]] * parts, "words": chunk.words_in,
                    "keys": [chunk.keys[a:b].tobytes() for a, b in cuts],
                    "counts": [_to_bytes(chunk.counts[a:b]) for a, b in cuts]})

    return chunks.select("chunk", "part", "sizes", "words", "hashes").mapInArrow(
        run, "dealt long, chunk long, part long, words long, keys binary, counts binary")


def _answer(table: pa.Table) -> pa.Table:
    """Sums over all chunks for the numbers that each chunk asks for; also how many distinct words were learned."""
    rows = table.select(["part", "words"]).to_pylist()
    keys = [np.frombuffer(k.as_buffer(), np.uint64) for k in table["keys"]]
    counts = np.concatenate([_from_bytes(c.as_buffer()) for c in table["counts"]])
    sizes = np.array([len(k) for k in keys])
    part = np.repeat([r["part"] for r in rows], sizes)
    is_word = np.concatenate([np.arange(len(k)) < r["words"] for k, r in zip(keys, rows, strict=True)])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    counted, deleted = (np.bincount(at, counts * (part == p), len(distinct)).astype(np.int64) for p in (COUNTED, DELETED))
    learned = np.bincount(at, is_word & (part != HELD_OUT), len(distinct)) > 0
    cuts = np.cumsum(sizes)[:-1]
    packed = [[_to_bytes(x) for x in np.split(total[at], cuts)] for total in (counted, counted + deleted)]
    types = np.zeros(len(rows), np.int64)
    types[0] = learned.sum()
    return pa.table({"chunk": table["chunk"], "dealt": table["dealt"], "counted": packed[0], "learned": packed[1], "types": types})


def _estimates(pair, context, word, tokens: int, types: int) -> tuple[np.ndarray, np.ndarray]:
    """The three estimates for each token, and the frequency class of its context."""
    even = np.full(len(pair), 1 / (types + 1))
    return (np.stack([pair / np.maximum(context, 1), word / max(tokens, 1), even]),
            np.minimum(np.log2(context + 1.0).astype(np.int64), FREQUENCY_CLASSES - 1))


def learn_weights(cells: np.ndarray, rounds: int = EM_ROUNDS) -> np.ndarray:
    """Mixture weights by frequency class; ``cells`` has rows of class, token count and the three estimates."""
    weights = np.full((FREQUENCY_CLASSES, 3), 1 / 3)
    for k in range(FREQUENCY_CLASSES):
        own = cells[cells[:, 0] == k]
        if len(own):
            for _ in range(rounds):
                share = own[:, 2:] * weights[k]
                share *= (own[:, 1] / share.sum(1))[:, None]
                weights[k] = share.sum(0) / share.sum()
            weights[k] = 0.999 * weights[k] + 0.001 / 3  # nothing is impossible
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    Tokens are words in lower case and one end per text; a NULL text is empty.
    ``base_score`` is the log10 probability by single words with one added to each
    count, ``score`` that of the mixed model.  Both learn from the documents that
    are not held out.  Repeated rows count and are scored each time.
    """
    spark = docs.sparkSession
    parts, folder = int(spark.conf.get("spark.sql.shuffle.partitions")), run_dir(spark, "language-model")
    _pack_documents(docs).write.option("compression", "zstd").parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    _questions(chunks, parts).groupBy("dealt").applyInArrow(
        _answer, "chunk long, dealt long, counted binary, learned binary, types long").write.parquet(f"{folder}/answers")
    answers = spark.read.parquet(f"{folder}/answers")
    types = answers.agg(F.sum("types")).first()[0] or 0
    tokens = dict.fromkeys((COUNTED, DELETED, HELD_OUT), 0) | {
        r.part: r.n for r in chunks.groupBy("part").agg(F.sum(F.octet_length("words") / 4).cast("long").alias("n")).collect()}
    counted, learned = tokens[COUNTED], tokens[COUNTED] + tokens[DELETED]

    def answered(chunk_table, answer_table, column):
        order = np.argsort(answer_table["dealt"].to_numpy())
        found = [_from_bytes(answer_table[column][int(i)].as_buffer()) for i in order]
        row = chunk_table.to_pylist()[0]
        chunk, sizes = _unpacked(row, parts)
        return row, sizes, chunk.looked_up(np.concatenate(found))

    def summarise(chunk_table, answer_table):
        """Tokens with nearly equal estimates as one row."""
        _, _, counts = answered(chunk_table, answer_table, "counted")
        estimates, kind = _estimates(*counts, counted, types)
        steps = np.where(estimates[:2] > 0, np.clip(-4 * np.log2(np.maximum(estimates[:2], 1e-30)), 0, 126), 127).astype(np.int64)
        cell, at = np.unique(kind << 14 | steps[0] << 7 | steps[1], return_inverse=True)
        return pa.table({"cell": cell, "n": np.bincount(at).astype(float), **{f"p{i}": np.bincount(at, e) for i, e in enumerate(estimates)}})

    def score(chunk_table, answer_table):
        row, sizes, (pair, context, word) = answered(chunk_table, answer_table, "learned")
        estimates, kind = _estimates(pair, context, word, learned, types)
        logs = np.log10((estimates * weights[kind].T).sum(0))
        base = np.log10((word + 1) / (learned + types + 1))
        starts = np.cumsum(sizes) - sizes
        doc_ids = pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=np.frombuffer(row["null_ids"], bool))
        n = len(sizes)
        return pa.table({"doc_id": doc_ids, "held_out": [row["part"] == HELD_OUT] * n, "n_tokens": sizes,
                         "n_known": np.add.reduceat((word > 0).astype(np.int64), starts), "train_tokens": np.full(n, learned),
                         "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(logs, starts)})

    cells = (chunks.where(F.col("part") == DELETED).groupBy("chunk").cogroup(
        answers.select("chunk", "dealt", "counted").join(chunks.where(F.col("part") == DELETED).select("chunk"), "chunk", "left_semi").groupBy("chunk"))
        .applyInArrow(summarise, "cell long, n double, p0 double, p1 double, p2 double")
        .groupBy("cell").agg(*(F.sum(c).alias(c) for c in ("n", "p0", "p1", "p2"))))
    weights = learn_weights(np.array([[r.cell >> 14, r.n, r.p0 / r.n, r.p1 / r.n, r.p2 / r.n] for r in cells.collect()]).reshape(-1, 5))
    return chunks.groupBy("chunk").cogroup(answers.select("chunk", "dealt", "learned").groupBy("chunk")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
