"""Language identification with a string kernel.

The kernel counts the character n-grams of length up to ``longest_gram`` that are present in both texts, normalised
so that self-similarity is 1: a blended-spectrum presence kernel (Ionescu, Popescu and Cahill, 2014). A one-vs-rest
ridge regression is fitted for each language. It is solved in the span of a few
landmark texts (the Nyström method; Williams and Seeger, 2001), so the full kernel matrix is never computed.

Presence features ignore n-gram frequency, so one foreign-language paragraph would weigh as much as the rest of a long
text. Texts are therefore split into windows, every window is scored, and the scores are averaged, weighted by length.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    lit,
    make_valid_utf8,
    posexplode,
    rlike,
    row_number,
    struct,
    substring,
    when,
)

from churnworks.llm.batches import to_list_array, use_small_batches
from churnworks.llm.columns import draw, unique_column_name
from churnworks.runtime import materialize, small_table
from churnworks.sources.store import Store

UNDETERMINED = "und"
MODEL_SCHEMA = "lang string, weights array<float>, kernel struct<longest_gram: int, window_chars: int, slot_bits: int>"

# Windows per matrix multiplication: large enough to use BLAS efficiently, small enough to fit in the CPU cache.
WINDOWS_PER_BATCH = 32

# Fibonacci hashing: an odd multiplier near 2^32 / golden ratio spreads small differences into the high bits.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def has_letter(text: Column | str) -> Column:
    return coalesce(rlike(text, lit(r"\p{L}")), lit(False))


@dataclass(frozen=True)
class SpectrumKernel:
    """Explicit feature map for the kernel. N-grams of the lowercased text are hashed to ``2 ** slot_bits`` slots."""

    longest_gram: int = 4
    window_chars: int = 2_000
    slot_bits: int = 15

    def windows(self, texts: Iterable[str | None]) -> Iterator[tuple[int, str]]:
        """Split each text evenly into the fewest windows that fit ``window_chars``; yield ``(text index, window)``."""
        for row_index, text in enumerate(texts):
            text = (text or "").lower()
            num_windows = -(-len(text) // self.window_chars)
            for i in range(num_windows):
                yield row_index, text[
                    len(text) * i // num_windows : len(text) * (i + 1) // num_windows
                ]

    def presence(self, windows: Sequence[str]) -> np.ndarray:
        """Build a binary matrix with one row per window and a 1 in the slot of each n-gram it contains."""
        codes = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32) + 1
        row_starts = np.repeat(
            np.arange(len(windows)) << self.slot_bits,
            [len(window) for window in windows],
        )
        matrix = np.zeros(len(windows) << self.slot_bits, np.float32)
        ngram_hashes = np.zeros_like(codes)
        for offset in range(min(self.longest_gram, len(codes))):
            count = len(codes) - offset
            ngram_hashes = (ngram_hashes[:count] + codes[offset:]) * HASH_MULTIPLIER
            slots = row_starts[:count] + (ngram_hashes >> (32 - self.slot_bits))
            matrix[slots[row_starts[:count] == row_starts[offset:]]] = 1
        return matrix.reshape(len(windows), 1 << self.slot_bits)

    def features(self, windows: Sequence[str]) -> np.ndarray:
        """Return L2-normalised feature vectors whose inner products are the kernel values."""
        matrix = self.presence(windows)
        matrix /= np.sqrt(matrix.sum(axis=1, keepdims=True))
        return matrix

    def project(
        self, texts: Iterable[str | None], directions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text indices, window lengths and ``features @ directions.T`` for each batch of windows."""
        for batch in batched(self.windows(texts), WINDOWS_PER_BATCH):
            row_indices, windows = zip(*batch)
            matrix = self.presence(windows)
            projections = (matrix @ directions.T) / np.sqrt(
                np.vecdot(matrix, matrix), dtype=float
            )[:, None]
            yield np.array(row_indices), np.array(
                [len(window) for window in windows]
            ), projections


def _sample_training_texts(
    docs: DataFrame, key: str, text: str, label: str, per_language: int
) -> DataFrame:
    """Take a stratified sample of up to ``per_language`` texts per language, ranked from 1 by a hash of the key."""
    labelled = docs.select(
        make_valid_utf8(label), make_valid_utf8(text), draw(key)
    ).toDF("label", "text", "draw")
    labelled = labelled.where(col("label").isNotNull())
    label_counts = labelled.groupBy("label").count().collect()
    if label_counts:
        # Downsample each language to twice its quota first, so a dominant language does not skew the window.
        rates = create_map(
            *[
                lit(value)
                for lang, n in label_counts
                for value in (lang, 2 * per_language / n)
            ]
        )
        labelled = labelled.where(col("draw") < rates[col("label")])
    rank = row_number().over(Window.partitionBy("label").orderBy("draw", "text"))
    sample = (
        labelled.where(has_letter("text"))
        .withColumn("rank", rank)
        .where(col("rank") <= per_language)
    )
    return materialize(
        sample.repartition(max(1, len(label_counts) * per_language // 500), "draw")
    )


def _accumulate_normal_equations(
    batches: Iterator[pa.RecordBatch],
    kernel: SpectrumKernel,
    landmarks: list[str],
    languages: tuple[str, ...],
) -> Iterator[pa.RecordBatch]:
    """Sum ``[K'K, K'Y]`` over one partition, where K is the window-by-landmark kernel and Y holds one-hot labels."""
    landmark_features = None
    sums = np.zeros((len(landmarks), len(landmarks) + len(languages)))
    for batch in batches:
        landmark_features = (
            kernel.features(landmarks)
            if landmark_features is None
            else landmark_features
        )
        targets = np.eye(len(languages))[
            [languages.index(lang) for lang in batch["label"].to_pylist()]
        ]
        for row_indices, _, kernel_values in kernel.project(
            batch["text"].to_pylist(), landmark_features
        ):
            sums += kernel_values.T @ np.hstack([kernel_values, targets[row_indices]])
    if landmark_features is not None:
        yield pa.record_batch(
            {"landmark": np.arange(len(sums)), "sums": to_list_array(sums, float)}
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one row of ``weights`` per language: a coefficient-weighted sum of landmark features."""

    languages: tuple[str, ...]
    weights: np.ndarray
    kernel: SpectrumKernel = SpectrumKernel()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        kernel: SpectrumKernel = SpectrumKernel(),
        documents_per_language: int = 1_000,
        landmarks: int = 256,
        ridge: float = 0.1,
        key: str = "doc_id",
        text: str = "text",
        label: str = "lang",
    ) -> Self:
        """Fit a model on the full text of at most ``documents_per_language`` documents per language.

        ``key`` is only used for sampling. Rows with a null label or no letters are ignored, and duplicate rows are
        not removed. If no rows remain, the result is an empty model with no languages.
        """
        use_small_batches(docs.sparkSession)
        sample = _sample_training_texts(docs, key, text, label, documents_per_language)
        prefixes = sample.select(
            "rank", "label", substring("text", 1, kernel.window_chars).alias("opening")
        )
        languages = tuple(
            sorted(
                row.label for row in sample.where("rank = 1").select("label").collect()
            )
        )
        if not languages:
            return cls((), np.zeros((0, 1 << kernel.slot_bits), np.float32), kernel)
        landmark_texts = [
            row.opening.lower()
            for row in prefixes.orderBy("rank", "label").take(
                max(landmarks, len(languages))
            )
        ]

        accumulate = partial(
            _accumulate_normal_equations,
            kernel=kernel,
            landmarks=landmark_texts,
            languages=languages,
        )
        partial_sums = sample.mapInArrow(
            accumulate, "landmark long, sums array<double>"
        ).select("landmark", posexplode("sums").alias("place", "share"))
        totals = (
            partial_sums.groupBy("landmark", "place")
            .agg(F.sum("share").alias("total"))
            .toArrow()
        )
        totals = totals.sort_by([("landmark", "ascending"), ("place", "ascending")])
        gram, moments = np.hsplit(
            totals["total"].to_numpy().reshape(len(landmark_texts), -1),
            [len(landmark_texts)],
        )

        landmark_features = kernel.features(landmark_texts)
        # Use the pseudoinverse because duplicate landmarks make the system singular.
        inverse = np.linalg.pinv(
            gram + ridge * (landmark_features @ landmark_features.T),
            rcond=1e-8,
            hermitian=True,
        )
        return cls(
            languages,
            (inverse @ moments).T.astype(np.float32) @ landmark_features,
            kernel,
        )

    def responses(self, texts: Sequence[str | None]) -> np.ndarray:
        """Return each text's regression outputs: near 1 for its language and near 0 for the others."""
        sums = np.zeros((len(texts), len(self.languages)))
        lengths = np.zeros(len(texts))
        for row_indices, window_lengths, outputs in self.kernel.project(
            texts, self.weights
        ):
            np.add.at(sums, row_indices, outputs * window_lengths[:, None])
            np.add.at(lengths, row_indices, window_lengths)
        return sums / np.maximum(lengths, 1)[:, None]

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score`` (the top response divided by the sum of positive responses) to every row.

        Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model is empty.
        Invalid UTF-8 is replaced with U+FFFD, and ties go to the language that sorts first. No shuffle is
        needed, so this also works on streaming DataFrames.
        """
        if not self.languages:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

        @arrow_udf("lang_pred string, score double")
        def predict_batch(texts: pa.Array) -> pa.Array:
            responses = self.responses(texts.to_pylist())
            clipped = responses.clip(min=0)
            scores = clipped.max(axis=1) / np.maximum(
                clipped.sum(axis=1), np.finfo(float).tiny
            )
            labels = np.where(
                texts.is_valid(),
                np.array(self.languages)[responses.argmax(axis=1)],
                UNDETERMINED,
            )
            return pa.StructArray.from_arrays(
                [pa.array(labels.tolist()), scores.round(4)], ["lang_pred", "score"]
            )

        use_small_batches(docs.sparkSession)
        pred_column = unique_column_name(docs, "found")
        scored = docs.withColumn(
            pred_column, predict_batch(when(has_letter(text), make_valid_utf8(text)))
        )
        return scored.withColumns(
            {name: col(pred_column)[name] for name in ("lang_pred", "score")}
        ).drop(pred_column)

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.4, text: str = "text"
    ) -> DataFrame:
        """Filter to rows whose text contains a letter and scores at least ``min_score``, leaving them unchanged.

        An empty model cannot score texts, so it only drops those with no letters.
        """
        docs_with_letters = docs.where(has_letter(text))
        if not self.languages:
            return docs_with_letters
        wrapped = docs_with_letters.select(struct("*").alias("row"))
        return (
            self.predict(wrapped, f"row.{text}")
            .where(col("score") >= min_score)
            .select("row.*")
        )

    def save(self, store: Store) -> None:
        rows = [
            (lang, row.tolist(), asdict(self.kernel))
            for lang, row in zip(self.languages, self.weights)
        ]
        store.write("language_model", small_table(store.spark, rows, MODEL_SCHEMA))

    @classmethod
    def load(cls, store: Store) -> Self:
        rows = sorted(store.read("language_model").collect())
        kernel = SpectrumKernel(**rows[0].kernel.asDict()) if rows else SpectrumKernel()
        weights = np.array([row.weights for row in rows], np.float32).reshape(
            len(rows), 1 << kernel.slot_bits
        )
        return cls(tuple(row.lang for row in rows), weights, kernel)
