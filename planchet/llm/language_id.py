"""Language identification with unigram models that marginalise over all segmentations.

Each language has its own probability distribution over the pieces of one fixed, public vocabulary. A text's likelihood
under a language is summed over all segmentations, which avoids bias towards any one language's tokenisation.

A byte pair that occurs in no piece forces a token boundary, so the likelihood factorises over the fragments between
those boundaries. Training therefore runs on a table of fragment counts, and inference scores each distinct fragment
once per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    pmod,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from planchet.llm.batches import (
    FragmentCache,
    to_binary_array,
    split_ranges_by_size,
    flatten_bytes,
    releases_memory,
    text_or_empty,
    rebatch_by_text_size,
)
from planchet.llm.boundaries import find_forced_boundaries, find_unmergeable_pairs
from planchet.llm.lattice import (
    MIN_LOG_PROBABILITY,
    MAX_PIECE_BYTES,
    Lattice,
    PieceTrie,
)
from planchet.session import prepare
from planchet.sources.scratch import materialize, temporary_scratch

UNDETERMINED_LANGUAGE = "und"

# The broadcast model takes four bytes per (language, piece) pair, so training rejects more labels than this.
MAX_LANGUAGES = 1000

_LETTER_PATTERN = r"\p{L}"
_MAX_LATTICE_CELLS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has one row per language and one column per piece."""

    languages: list[str]
    pieces: list[bytes]
    log_probabilities: np.ndarray


def read_pieces(vocabulary_path: str) -> list[bytes]:
    """Load the SentencePiece pieces that can occur in lowercase words, plus all single bytes."""
    model = SentencePieceProcessor(model_file=vocabulary_path)
    reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
    regular_pieces = (
        model.id_to_piece(id_)
        for id_ in range(len(model))
        if not any(check(id_) for check in reserved_checks)
    )
    usable_pieces = (
        piece.replace("▁", " ").encode()
        for piece in regular_pieces
        if piece == piece.lower() and "▁" not in piece[1:]
    )
    return sorted(
        {piece for piece in usable_pieces if len(piece) <= MAX_PIECE_BYTES}
        | {bytes([byte]) for byte in range(256)}
    )


def train_language_model(
    labelled_docs: DataFrame,
    vocabulary_path: str,
    rows_per_language: int = 1000,
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit piece probabilities to ``text`` and ``lang`` by expectation maximisation, starting from a uniform prior.

    Languages with more than ``rows_per_language`` rows are downsampled to about that many by hashing ``doc_id`` and
    ``text``. ``smoothing`` is the probability mass spread uniformly over all pieces. Rows with a null ``lang`` or no
    letters are ignored; if no rows remain, the model has no languages.
    """
    spark = prepare(labelled_docs.sparkSession)
    pieces = read_pieces(vocabulary_path)
    rows = labelled_docs.select(
        "doc_id", col("lang").cast("string"), text_or_empty().alias("text")
    )
    rows = rows.filter(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
    row_counts = dict(
        rows.groupBy("lang").count().orderBy("lang").head(MAX_LANGUAGES + 1)
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    languages = list(row_counts)
    log_probabilities = np.full(
        (len(languages), len(pieces)), -np.log(len(pieces)), np.float32
    )
    if not languages:
        return LanguageModel(languages, pieces, log_probabilities)

    language_idx = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample_bucket = pmod(
        xxhash64("doc_id", "text"), get(lit(list(row_counts.values())), language_idx)
    )
    sample = rows.filter(sample_bucket < rows_per_language).select(
        language_idx.alias("language"), "text"
    )
    count_fragments = partial(_count_fragments, find_unmergeable_pairs(pieces))
    fragments = sample.mapInArrow(count_fragments, "language int, text binary, n long")
    fragments = fragments.repartition(
        spark.sparkContext.defaultParallelism, "language", "text"
    )
    with temporary_scratch(spark):
        fragments = materialize(
            fragments.groupBy("language", "text").agg(F.sum("n").alias("n"))
        )
        for _ in range(iterations):
            run_e_step = partial(
                _compute_expected_counts,
                spark.sparkContext.broadcast((pieces, log_probabilities)),
            )
            expected_counts = fragments.mapInArrow(
                run_e_step, "language long, piece long, n double"
            )
            totals = (
                expected_counts.groupBy("language", "piece")
                .agg(F.sum("n").alias("n"))
                .toArrow()
            )
            counts = np.zeros(log_probabilities.shape)
            counts[totals["language"].to_numpy(), totals["piece"].to_numpy()] = totals[
                "n"
            ].to_numpy()
            probabilities = (1 - smoothing) * counts / counts.sum(
                axis=1, keepdims=True
            ) + smoothing / len(pieces)
            log_probabilities = np.log(
                np.maximum(probabilities, np.exp(MIN_LOG_PROBABILITY))
            ).astype(np.float32)
    return LanguageModel(languages, pieces, log_probabilities)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` between 0 and 1, based only on the full ``text`` and ignoring case.

    The score is the predicted language's posterior probability, normalised over all languages and a uniform background
    model, so text that resembles no language scores near 0. Ties go to the label that sorts first.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no languages. All rows
    and columns are preserved, except that existing ``lang_pred`` and ``score`` columns are overwritten. An empty input
    returns an empty result.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the documents whose :func:`identify_language` score is at least ``min_score``, unchanged.

    A model with no languages cannot score texts, so every document that contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(_LETTER_PATTERN))
    return docs.filter(
        _predict_language(docs.sparkSession, model)["score"] >= min_score
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = prepare(spark).sparkContext.broadcast(
        (model.languages, model.pieces, model.log_probabilities)
    )

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _predict_batches(broadcast_model, texts)

    return arrow_udf(predict, "lang_pred string, score double")(text_or_empty())


@releases_memory
def _predict_batches(
    shared: Broadcast, texts: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    scorer = None
    for batch in texts:
        scorer = scorer or LanguageScorer(LanguageModel(*shared.value))
        chunks = rebatch_by_text_size([pa.record_batch({"text": batch})])
        yield pa.concat_arrays([scorer.guess(chunk["text"]) for chunk in chunks])


class LanguageScorer:
    """Applies a model to batches of text within one task."""

    def __init__(self, model: LanguageModel):
        self._labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
        self._trie = PieceTrie(model.pieces)
        self._unjoinable = find_unmergeable_pairs(model.pieces)
        self._weights = np.vstack(
            [
                model.log_probabilities,
                np.full(len(model.pieces), -np.log(len(model.pieces))),
            ]
        )
        self._cache = FragmentCache(self._score_fragments)

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language, plus the uniform model last."""
        fragments, text_indices = _split_fragments(texts, self._unjoinable)
        cached_scores, cache_indices = self._cache(fragments)
        columns = np.ascontiguousarray(
            cached_scores.values.to_numpy().reshape(-1, len(self._weights)).T
        )
        return np.stack(
            [
                np.bincount(text_indices, column.take(cache_indices), len(texts))
                for column in columns
            ],
            axis=1,
        )

    def guess(self, texts: pa.Array) -> pa.StructArray:
        undetermined_idx = len(self._labels) - 1
        log_likelihoods = self.log_likelihoods(texts)
        likelihood_ratios = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        best_idx = log_likelihoods[:, : max(undetermined_idx, 1)].argmax(axis=1)
        best_idx[
            ~pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
        ] = undetermined_idx
        scores = np.where(
            best_idx == undetermined_idx,
            0.0,
            likelihood_ratios[np.arange(len(texts)), best_idx]
            / likelihood_ratios.sum(axis=1),
        )
        return pa.StructArray.from_arrays(
            [self._labels.take(best_idx), scores], ["lang_pred", "score"]
        )

    def _score_fragments(self, fragments: pa.Array) -> pa.Array:
        scores = np.zeros((len(fragments), len(self._weights)), np.float32)
        rows = np.flatnonzero(_may_contain_letter(fragments))
        for chunk, lattice in _build_lattices(
            self._trie, fragments.take(rows), _MAX_LATTICE_CELLS // len(self._weights)
        ):
            scores[rows[chunk]] = lattice.log_likelihoods(self._weights).T
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(self._weights))


def _split_fragments(
    texts: pa.Array, unjoinable: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase fragments, and return them with the index of each fragment's source text."""
    data, offsets = flatten_bytes(
        pc.utf8_lower(pc.utf8_replace_slice(texts, 0, 0, " "))
    )
    data = np.maximum(data, ord(" "))
    starts = np.flatnonzero(find_forced_boundaries(data, offsets, unjoinable))
    return to_binary_array(data, starts), np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )


def _may_contain_letter(fragments: pa.Array) -> np.ndarray:
    """Flag fragments with a letter or non-ASCII byte. ASCII digits and punctuation alone carry no language signal."""
    data, offsets = flatten_bytes(fragments)
    return np.logical_or.reduceat(
        (data >= ord("a")) & ((data <= ord("z")) | (data >= 128)), offsets[:-1]
    )


def _build_lattices(
    trie: PieceTrie, fragments: pa.Array, chunk_bytes: int
) -> Iterator[tuple[slice, Lattice]]:
    for start, end in split_ranges_by_size(flatten_bytes(fragments)[1], chunk_bytes):
        yield slice(start, end), Lattice(trie, fragments[start:end])


@releases_memory
def _count_fragments(
    unjoinable: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        fragments, text_indices = _split_fragments(batch["text"], unjoinable)
        fragment_table = pa.table(
            {"language": batch["language"].take(text_indices), "text": fragments}
        )
        groups = fragment_table.filter(_may_contain_letter(fragments)).group_by(
            ["language", "text"], use_threads=False
        )
        yield from groups.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "n"}
        ).to_batches()


@releases_memory
def _compute_expected_counts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pieces, log_probabilities = shared.value
    trie = PieceTrie(pieces)
    counts = np.zeros(log_probabilities.shape)
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            language_rows = batch.filter(pc.equal(batch["language"], language))
            for chunk, lattice in _build_lattices(
                trie, language_rows["text"], _MAX_LATTICE_CELLS
            ):
                counts[language] += lattice.expected_counts(
                    log_probabilities[language], language_rows["n"].to_numpy()[chunk]
                )
    language_ids, piece_ids = np.nonzero(counts)
    yield pa.record_batch(
        {
            "language": language_ids,
            "piece": piece_ids,
            "n": counts[language_ids, piece_ids],
        }
    )
