"""Language identification with unigram models marginalised over segmentations.

All languages share one fixed subword vocabulary and differ in their piece probabilities. A text's likelihood under a
language is summed over all its segmentations by the forward algorithm. The probabilities are fitted by expectation
maximisation on the word counts of all labelled texts; only the expected counts per language and piece are collected.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paywarden.functions.expressions import literal, aliased_columns
from paywarden.llm.segmentation import Segmenter
from paywarden.llm.text import DOC_ID_EXPR, iter_bounded_slices
from paywarden.operators.lineage import staged
from paywarden.operators.sizing import compute_task_count

UNDETERMINED = "und"

# Limits the model size: it is sent to every task and has one row of probabilities per language.
MAX_LANGUAGES = 1_000

# Probability mass spread uniformly over the vocabulary, so that no piece has zero probability in any language.
SMOOTHING = 1e-3

SPANS_PER_TASK = 500_000

_HAS_LETTER = f"text RLIKE {literal(r'\p{L}')}"
_SANITIZED_TEXT = f"IF({_HAS_LETTER}, make_valid_utf8(text), '') AS text"


def read_pieces(vocabulary_path: str) -> list[bytes]:
    """Return a SentencePiece model's text pieces as UTF-8, plus all single bytes so that any text can be segmented."""
    model = SentencePieceProcessor(model_file=vocabulary_path)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    ids = (
        id_
        for id_ in range(len(model))
        if not any(is_special(id_) for is_special in special_checks)
    )
    pieces = {
        model.id_to_piece(id_).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
        for id_ in ids
    }
    return sorted(pieces | {bytes([byte]) for byte in range(256)})


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model holding the log prior and per-piece log probabilities of each language."""

    pieces: Sequence[bytes]
    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the id, predicted language and posterior probability of each text in a partition."""
        segmenter = Segmenter(self.pieces)
        for batch in iter_bounded_slices(batches):
            texts = batch["text"].to_pylist()
            spans, text_offsets = segmenter.spans(texts)
            lattice, span_ids = (
                segmenter.lattice(spans.dictionary),
                spans.indices.to_numpy(),
            )
            span_scores = (
                lattice.log_likelihoods(log_probs).take(span_ids)
                for log_probs in self.log_probabilities
            )
            log_joint = (
                np.column_stack([np.add.reduceat(x, text_offsets) for x in span_scores])
                + self.log_priors
            )
            posteriors = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_text = np.fromiter(map(bool, texts), bool)
            labels = np.where(
                has_text,
                np.array(self.languages, object)[log_joint.argmax(axis=1)],
                UNDETERMINED,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels,
                    "score": posteriors * has_text,
                }
            )


def fit_language_model(
    examples: DataFrame, pieces: Sequence[bytes], iterations: int = 3
) -> LanguageModel:
    """Fit a model on the rows with a non-null `lang` and a letter in their `text`. Rows are not deduplicated."""
    labelled = examples.filter(f"lang IS NOT NULL AND {_HAS_LETTER}").selectExpr(
        "lang", _SANITIZED_TEXT
    )
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages")
    languages = list(doc_counts)
    spans = staged(
        labelled.mapInArrow(
            partial(_count_spans, pieces, languages),
            "language BIGINT, span BINARY, count BIGINT",
        )
        .groupBy("language", "span")
        .agg(F.sum("count").alias("count"))
    )
    spans = staged(
        spans.repartition(
            compute_task_count(spans.sparkSession, spans.count(), SPANS_PER_TASK),
            "span",
        )
    )

    log_probabilities = np.full((len(languages), len(pieces)), -np.log(len(pieces)))
    for _ in range(iterations):
        e_step = partial(_compute_expected_counts, pieces, log_probabilities)
        totals = (
            spans.mapInArrow(e_step, "entry BIGINT, uses DOUBLE")
            .groupBy("entry")
            .sum("uses")
            .toArrow()
        )
        counts = np.zeros_like(log_probabilities)
        counts.put(totals[0].to_numpy(), totals[1].to_numpy())
        frequencies = counts / counts.sum(axis=1, keepdims=True)
        log_probabilities = np.log(
            (1 - SMOOTHING) * frequencies + SMOOTHING / len(pieces)
        )
    return LanguageModel(
        pieces, languages, np.log(list(doc_counts.values())), log_probabilities
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, most likely language (`lang_pred`) and posterior probability (`score`).

    Texts that are null or contain no letters get 'und' with a score of 0, as do all texts if the model has no
    languages. Ties are broken by language name. Ids do not affect predictions and may be null or duplicated.
    """
    if not model.languages:
        return documents.select(
            F.expr(DOC_ID_EXPR),
            *aliased_columns(lang_pred=literal(UNDETERMINED), score="0D"),
        )
    texts = documents.selectExpr(DOC_ID_EXPR, _SANITIZED_TEXT)
    return texts.mapInArrow(
        model.predict, "doc_id BIGINT, lang_pred STRING, score DOUBLE"
    )


def _count_spans(
    pieces: Sequence[bytes], languages: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segmenter = Segmenter(pieces)
    for batch in iter_bounded_slices(batches):
        texts_by_language = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            spans, _ = segmenter.spans(texts)
            counts = np.bincount(spans.indices)
            lang_ids = np.full(len(counts), languages.index(language))
            yield pa.record_batch(
                {
                    "language": lang_ids,
                    "span": spans.dictionary.cast(pa.binary()),
                    "count": counts,
                }
            )


def _compute_expected_counts(
    pieces: Sequence[bytes],
    log_probabilities: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's expected counts, keyed by `entry`, the flat index into the language-by-piece matrix."""
    segmenter = Segmenter(pieces)
    counts = np.zeros_like(log_probabilities)
    for batch in batches:
        lang_ids = batch["language"].to_numpy()
        for lang_id in np.unique(lang_ids):
            lang_batch = batch.filter(lang_ids == lang_id)
            lattice = segmenter.lattice(lang_batch["span"])
            counts[lang_id] += lattice.expected_counts(
                log_probabilities[lang_id], lang_batch["count"].to_numpy()
            )
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch({"entry": flat_indices, "uses": counts.take(flat_indices)})
