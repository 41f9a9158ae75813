"""Toxicity scores of texts by a small convolutional network.

Words are hashed to embeddings, filters one to three words wide slide over them, and each filter
reports its largest value in the text. The network is trained on all labelled texts: each task improves
a copy of it on its own texts, and the copies are averaged. Each language gets its own threshold, set on
all labelled texts by networks that had not seen them, and scores are shifted so that 0.5 is the
threshold everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.arrays import pieces
from editpulse.llm.language import LanguageModel, held_out, label_languages, train as train_languages
from editpulse.llm.letters import Words, letter_words, word_hashes
from editpulse.llm.tables import documents, read_documents, stored

# A task holds so many texts at a time.
TEXTS_AT_ONCE = 6000
DIMENSIONS = 6
WIDTHS = (1, 2, 3)
FILTERS = 6
# The copies of the network are averaged after each round, in which every text is used EPOCHS times.
ROUNDS = 2
EPOCHS = 4
# Thresholds are set on each fold by a network trained on the others.
FOLDS = 2
BATCH_TEXTS = 64
# Scores are counted in steps of this size to find thresholds.
SCORE_STEP = 1 / 256

# A word has an embedding of its own and one of its first letters, which inflected and compound forms
# share. Two unrelated words rarely share both.
BEGINNING = 5
_TABLE = 1 << 16
_N = len(WIDTHS) * FILTERS

# A network in training is one array with DIMENSIONS values a row and the sums of their squared gradients next to
# them: first the two embedding tables, then the other parameters one after the other.
_SHAPES = ((DIMENSIONS, sum(WIDTHS) * FILTERS), (_N,), (_N,), (1,))
_OTHERS = sum(int(np.prod(shape)) for shape in _SHAPES)
_ROWS = 2 * _TABLE - (-_OTHERS // DIMENSIONS)


class ToxicityModel(NamedTuple):
    """``values``: the trained network without its squared gradients; the threshold by language."""

    values: np.ndarray
    thresholds: dict[str, float]


def word_ids(words: Words) -> np.ndarray:
    """Rows of the two embedding tables for each word."""
    low = np.uint64(_TABLE - 1)
    beginnings = words._replace(ends=np.minimum(words.ends, words.starts + BEGINNING))
    return np.stack([word_hashes(words) & low, (word_hashes(beginnings) & low) + np.uint64(_TABLE)], axis=1).astype(np.int32)


def _columns(width: int, place: int) -> slice:
    """Columns of the filters of one width at one place within the window."""
    first = (width * (width - 1) // 2 + place) * FILTERS
    return slice(first, first + FILTERS)


def _largest(projected: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Largest value of each filter in each text and where it is; windows past the end see zeros.

    ``projected`` has a column for each word and is changed. Texts without words have zeros.
    """
    n = projected.shape[1]
    ends = np.cumsum(counts)
    values = np.empty((_N, n), np.float32)
    for w, width in enumerate(WIDTHS):
        own = values[w * FILTERS : (w + 1) * FILTERS]
        own[:] = projected[_columns(width, 0)]
        for place in range(1, width):
            added = projected[_columns(width, place)]
            past = (ends[:, None] + np.arange(place)).ravel()
            added[:, past[past < n]] = 0
            own[:, : n - place] += added[:, place:]
    top, at = np.zeros((len(counts), _N), np.float32), np.zeros((len(counts), _N), np.int64)
    full = np.flatnonzero(counts)
    for i in full:
        begin = ends[i] - counts[i]
        at[i] = values[:, begin : ends[i]].argmax(axis=1) + begin
    top[full] = values[np.arange(_N), at[full]]
    return top, at


def _others(values: np.ndarray) -> list[np.ndarray]:
    """Filters, their bias, the output layer and its constant, from the last rows of a network in training."""
    ends = np.cumsum([np.prod(shape) for shape in _SHAPES])
    return [x.reshape(shape).astype(float) for x, shape in zip(np.split(values.ravel()[:_OTHERS], ends[:-1]), _SHAPES)]


def untrained(toxic: np.ndarray, size: np.ndarray, seed: int = 7) -> np.ndarray:
    """A network before training, from the number of texts of each label and of those with each embedding row.

    One dimension of the embeddings starts as how much likelier a word is in toxic texts; the rest
    and the filters start at random.
    """
    chance = np.random.default_rng(seed)
    rate = (toxic + 0.2) / (size.reshape(2, 1) + 0.4)
    seen = toxic.sum(axis=0)
    network = np.full((_ROWS, 2 * DIMENSIONS), 1e-3, np.float32)
    emb = network[: 2 * _TABLE, :DIMENSIONS]
    emb[:] = chance.normal(0, 0.02, emb.shape)
    emb[:, 0] = np.clip(np.log(rate[1] / rate[0]), -3, 3) * seen**2 / (seen**2 + 40) / 2
    filters = chance.normal(0, 0.3, _SHAPES[0])
    filters[0] = np.abs(filters[0]) + 0.3
    others = np.concatenate([filters.ravel(), np.full(_N, -0.5), np.full(_N, 0.5), [-1.0]])
    network[2 * _TABLE :, :DIMENSIONS] = np.resize(others, (_ROWS - 2 * _TABLE, DIMENSIONS))
    return network


def improve(network: np.ndarray, ids: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> np.ndarray:
    """The network after ``EPOCHS`` passes over texts given as rows of the embedding tables."""
    chance = np.random.default_rng(seed)
    emb, emb_squares = (network[: 2 * _TABLE, x].copy() for x in (slice(DIMENSIONS), slice(DIMENSIONS, None)))
    parameters, squares = (_others(network[2 * _TABLE :, x]) for x in (slice(DIMENSIONS), slice(DIMENSIONS, None)))
    filters, bias, output, constant = parameters

    for _ in range(EPOCHS):
        order = chance.permutation(len(ids))
        for start in range(0, len(order), BATCH_TEXTS):
            batch = order[start : start + BATCH_TEXTS]
            counts = np.array([len(ids[i]) for i in batch])
            rows = np.concatenate([ids[i] for i in batch])
            if not len(rows):
                continue
            vectors = emb.take(rows[:, 0], axis=0) + emb.take(rows[:, 1], axis=0)
            top, at = _largest(filters.T.astype(np.float32) @ vectors.T, counts)
            hidden = np.maximum(top + bias, 0)
            error = 1 / (1 + np.exp(-(hidden @ output + constant))) - labels[batch]
            error /= len(batch)
            back = error[:, None] * output * (hidden > 0) * (counts > 0)[:, None]
            to_filters, to_emb = np.zeros_like(filters), []
            for w, width in enumerate(WIDTHS):
                units = slice(w * FILTERS, (w + 1) * FILTERS)
                for place in range(width):
                    where = at[:, units] + place
                    inside = where < np.cumsum(counts)[:, None]
                    where = np.where(inside, where, 0)
                    weight = back[:, units] * inside
                    columns = _columns(width, place)
                    to_filters[:, columns] += np.einsum("tf,tfd->df", weight, vectors[where])
                    to_emb.append((where.ravel(), (weight[:, :, None] * filters[:, columns].T[None]).reshape(-1, DIMENSIONS)))
            where, gradient = (np.concatenate(x) for x in zip(*to_emb))
            used, position = np.unique(rows[where].ravel(), return_inverse=True)
            twice = np.repeat(gradient, 2, axis=0)
            total = np.stack([np.bincount(position.ravel(), g, len(used)) for g in twice.T], axis=1)
            emb_squares[used] += total * total
            emb[used] -= 0.01 * total / np.sqrt(emb_squares[used])
            gradients = (to_filters, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True))
            for x, gradient, square in zip(parameters, gradients, squares):
                square += gradient * gradient
                x -= 0.05 * gradient / np.sqrt(square)
    improved = network.copy()
    improved[: 2 * _TABLE] = np.hstack([emb, emb_squares])
    for x, values in ((slice(DIMENSIONS), parameters), (slice(DIMENSIONS, None), squares)):
        flat = np.concatenate([v.ravel() for v in values])
        improved[2 * _TABLE :, x] = np.resize(flat, (_ROWS - 2 * _TABLE, DIMENSIONS))
    return improved


def _values(network: np.ndarray) -> np.ndarray:
    """A network without its squared gradients."""
    return np.ascontiguousarray(network[:, :DIMENSIONS])


def _scores(ids: np.ndarray, counts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Output for each text, before its threshold, of a network without its squared gradients."""
    filters, bias, output, constant = _others(values[2 * _TABLE :])
    vectors = values.take(ids[:, 0], axis=0) + values.take(ids[:, 1], axis=0)
    top, _ = _largest(filters.T.astype(np.float32) @ vectors.T, counts)
    return np.maximum(top + bias, 0) @ output + constant


def raw_scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Output of the network for each text, before its threshold."""
    words = letter_words(texts)
    return _scores(word_ids(words), words.counts, model.values)


def _threshold(scores: np.ndarray, texts: np.ndarray, toxic: np.ndarray, default: float) -> float:
    """Middle of the widest range of thresholds with the best F1; ``default`` with fewer than 20 toxic texts.

    ``texts`` and ``toxic`` count the texts with each of the distinct ``scores``.
    """
    if toxic.sum() < 20 or toxic.sum() == texts.sum():
        return default
    order = np.argsort(-scores)
    scores, hits = scores[order], np.cumsum(toxic[order])
    best = int((2 * hits / (np.cumsum(texts[order]) + toxic.sum())).argmax())
    return float((scores[best] + scores[min(best + 1, len(scores) - 1)]) / 2)


def _labelled_words(labelled: DataFrame, languages: LanguageModel) -> DataFrame:
    """Each labelled text as rows of the embedding tables, counted within each table, with its label, language and fold."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = letter_words(piece.column("text"))
            ids, ends = word_ids(words).astype(np.uint16), np.cumsum(words.counts)
            packed = pa.array([ids[e - n : e].tobytes() for e, n in zip(ends, words.counts)], pa.binary())
            columns = [packed, *(piece.column(c) for c in ("toxic", "lang_pred", "fold"))]
            yield pa.RecordBatch.from_arrays(columns, ["ids", "toxic", "lang", "fold"])

    chosen = labelled.select("doc_id", "text", "toxic").where("text IS NOT NULL AND toxic IS NOT NULL")
    named = label_languages(chosen, languages, ("doc_id", "toxic", "text"))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")
    named = named.select("text", F.col("toxic").cast("int").alias("toxic"), "lang_pred", fold)
    return stored(named.mapInArrow(hashed, "ids binary, toxic int, lang string, fold int"), "labelled")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray, list[str]]]:
    """Rows of :func:`_labelled_words` in blocks: words, labels, folds and languages."""
    tables = np.array([0, _TABLE], np.int32)
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            block = batch.slice(start, TEXTS_AT_ONCE)
            ids = [np.frombuffer(x.as_buffer(), np.uint16).reshape(-1, 2) + tables for x in block.column("ids")]
            yield ids, block.column("toxic").to_numpy().astype(float), block.column("fold").to_numpy(), block.column("lang").to_pylist()


def _untrained_networks(texts: DataFrame, size: np.ndarray) -> list[np.ndarray]:
    """For each fold a network for the other folds, and one for all; ``size`` counts texts by fold and label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((FOLDS, 2, 2 * _TABLE), np.int64)
        for ids, labels, folds, _ in _blocks(batches):
            for text, label, fold in zip(ids, labels, folds):
                seen[fold, int(label), np.unique(text)] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen.ravel()[at])], ["at", "texts"])

    found = texts.mapInArrow(count, "at long, texts long").groupBy("at").agg(F.sum("texts").alias("texts")).toPandas()
    seen = np.zeros((FOLDS, 2, 2 * _TABLE))
    seen.ravel()[found["at"]] = found["texts"]
    return [untrained(seen[own].sum(axis=0), size[own].sum(axis=0)) for own in _seen_folds()]


def _seen_folds() -> list[list[int]]:
    """The folds that each network is trained on; the last one has all."""
    return [[fold for fold in range(FOLDS) if fold != k] for k in range(FOLDS + 1)]


def _next_round(texts: DataFrame, networks: list[np.ndarray], seed: int) -> list[np.ndarray]:
    """The networks after each task improved them on its texts: averages of what the tasks changed, by number of texts."""
    shared = texts.sparkSession.sparkContext.broadcast(networks)
    values = [f"v{i}" for i in range(2 * DIMENSIONS)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, used = list(shared.value), [0] * len(shared.value)
        for ids, labels, folds, _ in _blocks(batches):
            for k, seen in enumerate(_seen_folds()):
                chosen = np.flatnonzero(np.isin(folds, seen))
                own[k] = improve(own[k], [ids[i] for i in chosen], labels[chosen], seed)
                used[k] += len(chosen)
        for k, network in enumerate(own):
            rows = np.flatnonzero((network != shared.value[k]).any(axis=1))
            weighted = network[rows].astype(float) * used[k]
            columns = [np.full(len(rows), k * _ROWS) + rows, np.full(len(rows), float(used[k])), *weighted.T]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["at", "used", *values])

    changed = texts.mapInArrow(learn, f"at long, used double, {', '.join(f'{v} double' for v in values)}")
    means = [(F.sum(v) / F.sum("used")).cast("float").alias(v) for v in values]
    found = changed.groupBy("at").agg(*means).toPandas()
    shared.destroy()
    after = np.concatenate(networks)
    after[found["at"]] = found[values]
    return np.split(after, len(networks))


def _score_counts(texts: DataFrame, networks: list[np.ndarray]):
    """How many texts, and how many toxic ones, of each language get each score from the network that had not seen them."""
    shared = texts.sparkSession.sparkContext.broadcast([_values(network) for network in networks[:FOLDS]])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, folds, langs in _blocks(batches):
            steps = np.zeros(len(ids), np.int64)
            for start in range(0, len(ids), BATCH_TEXTS):
                for fold in range(FOLDS):
                    own = start + np.flatnonzero(folds[start : start + BATCH_TEXTS] == fold)
                    if len(own):
                        counts = np.array([len(ids[i]) for i in own])
                        steps[own] = np.rint(_scores(np.concatenate([ids[i] for i in own]), counts, shared.value[fold]) / SCORE_STEP)
            columns = [pa.array(langs, pa.string()), pa.array(steps), pa.array(labels.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "step", "toxic"])

    scored = texts.mapInArrow(score, "lang string, step long, toxic long")
    found = scored.groupBy("lang", "step").agg(F.count(F.lit(1)).alias("texts"), F.sum("toxic").alias("toxic")).toPandas()
    shared.destroy()
    return found


def train(labelled: DataFrame, languages: LanguageModel) -> ToxicityModel:
    """Fit on all of ``labelled`` (doc_id, text, toxic); rows without text or label are left out."""
    texts = _labelled_words(labelled, languages)
    size = np.zeros((FOLDS, 2))
    for row in texts.groupBy("fold", "toxic").count().collect():
        size[row["fold"], row["toxic"]] = row["count"]
    if not size.sum(axis=0).all():
        values = np.zeros((_ROWS, DIMENSIONS), np.float32)
        values[2 * _TABLE :].ravel()[_OTHERS - 1] = 4.0 if size[:, 1].any() else -4.0
        return ToxicityModel(values, {"": 0.0})
    networks = _untrained_networks(texts, size)
    for i in range(ROUNDS):
        networks = _next_round(texts, networks, i)
    found = _score_counts(texts, networks)

    def threshold(counts, default: float) -> float:
        return _threshold(counts.index.to_numpy() * SCORE_STEP, counts["texts"].to_numpy(), counts["toxic"].to_numpy(), default)

    overall = threshold(found.groupby("step")[["texts", "toxic"]].sum(), 0.0)
    by_language = {lang: threshold(own.set_index("step"), overall) for lang, own in found.groupby("lang")}
    return ToxicityModel(_values(networks[-1]), {"": overall} | by_language)


def score_toxicity(docs: DataFrame, languages: LanguageModel, model: ToxicityModel) -> DataFrame:
    """doc_id, score and predicted for each row; null and empty texts are scored as texts without words.

    A score of 0.5 is the threshold of the text's language, which is found from the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", 1 << 18):
            thresholds = shared.value.thresholds
            limits = np.array([thresholds.get(x, thresholds[""]) for x in piece.column("lang_pred").to_pylist()])
            scores = 1 / (1 + np.exp(-np.clip(raw_scores(piece.column("text"), shared.value) - limits, -50, 50)))
            columns = [piece.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    named = label_languages(docs, languages, ("doc_id", "text"))
    return named.select("doc_id", "text", "lang_pred").mapInArrow(score, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of the documents are kept out of training."""
    docs = documents(read_documents(spark, tables_dir))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(0, 5)).select("doc_id", "toxic")
    languages = train_languages(docs.where(~held_out(0, 5)))
    # A merge join reads texts in the order of doc_id, so that training sees them in the same order each time.
    model = train(docs.join(labels.where("toxic IS NOT NULL").hint("merge"), "doc_id"), languages)
    return score_toxicity(docs, languages, model).select("doc_id", held_out(0, 5).alias("held_out"), "score", "predicted")
