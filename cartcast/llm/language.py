"""Language identification with a byte-level CNN trained on the corpus's labels.

Training samples windows from anywhere in a bounded sample of texts. Prediction covers every byte of
every text in one pass without a shuffle, averaging the softmax outputs of fixed-length windows.
Both weight each window by its letter count, so digits and formatting carry no weight.
"""

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from cartcast.llm.byte_cnn import (
    PADDING,
    ByteCnn,
    CnnSettings,
    split_into_windows,
    fit_cnn,
)
from cartcast.llm.tables import uniform
from cartcast.llm.tasks import map_texts, text_column, utf8
from cartcast.sources.tables import create_local_df

UNDETERMINED = "und"
MAX_TRAINING_DOCS = 6_000

# True for ASCII letters and for the bytes that encode all other letters in UTF-8.
_IS_LETTER_BYTE = np.array(
    [bytes([byte]).isalpha() or 0x80 <= byte < PADDING for byte in range(256)]
)


class LanguageModel(NamedTuple):
    """The language labels and their classifier, which is None if there was no training data."""

    languages: list[str]
    network: ByteCnn | None
    settings: CnnSettings

    def predict(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Return each text's most likely language and its weighted mean probability over windows."""
        if self.network is None:
            return [(UNDETERMINED, 0.0)] * len(texts)
        windows, text_indices = _make_windows(texts, self.settings)
        weights = _IS_LETTER_BYTE.take(windows).sum(axis=1, keepdims=True)
        offsets = np.searchsorted(text_indices, np.arange(len(texts)))
        votes = np.add.reduceat(self.network.predict(windows) * weights, offsets)
        scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1)
        return [
            (self.languages[label], score) if _has_letter(text) else (UNDETERMINED, 0.0)
            for text, label, score in zip(texts, votes.argmax(axis=1), scores.tolist())
        ]


def _make_windows(
    texts: list[bytes], settings: CnnSettings
) -> tuple[np.ndarray, np.ndarray]:
    return split_into_windows(texts, settings.window, max(settings.widths) - 1)


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def _sample_windows(text: bytes, num_windows: int, settings: CnnSettings) -> bytes:
    """Sample up to ``num_windows`` windows from anywhere in a text, weighted by letter count."""
    windows, _ = _make_windows([text], settings)
    letter_counts = _IS_LETTER_BYTE.take(windows).sum(axis=1)
    rng = np.random.default_rng(zlib.crc32(text))
    num_windows = min(num_windows, np.count_nonzero(letter_counts))
    return rng.choice(
        windows, num_windows, replace=False, p=letter_counts / letter_counts.sum()
    ).tobytes()


def _sample_by_language(docs: DataFrame, max_docs: int) -> tuple[DataFrame, float]:
    """Return a stratified sample of the labelled texts and its expected size.

    Every language has the same quota. A row is sampled if its ``draw`` is below 1.
    """
    labelled_df = docs.select("doc_id", "text", "lang").dropna(subset="lang")
    lang_counts = labelled_df.groupBy("lang").count().limit(max_docs + 1).collect()
    if len(lang_counts) > max_docs:
        raise ValueError(
            f"There are more languages than the {max_docs} documents to learn from"
        )
    quota = max_docs / max(len(lang_counts), 1)
    fractions = [(lang, quota / count) for lang, count in lang_counts]
    fractions_df = broadcast(
        create_local_df(docs.sparkSession, fractions, "lang string, share double")
    )
    draw = uniform("doc_id", "text") / col("share")
    draws_df = labelled_df.join(fractions_df, "lang").select(
        utf8(), draw.alias("draw"), "lang"
    )
    return draws_df.filter(col("draw") < 1), sum(
        min(count, quota) for _, count in lang_counts
    )


def fit_language_model(
    docs: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    settings: CnnSettings = CnnSettings(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from the full texts of at most ``max_docs`` documents.

    Training windows are sampled on the executors, with the same limit for each text, so a very long
    text is never collected and cannot dominate training. Rows with a null label or no letters are
    ignored. If no rows remain, the model labels every text as undetermined.
    """
    sample_df, expected_docs = _sample_by_language(docs, max_docs)
    windows_per_text = math.ceil(
        settings.steps * settings.batch / max(expected_docs, 1)
    )

    def extract_examples(
        texts: list[bytes], draws: list[float], langs: list[str]
    ) -> Iterator[tuple]:
        for text, draw, lang in zip(texts, draws, langs):
            if _has_letter(text):
                yield draw, lang, _sample_windows(text, windows_per_text, settings)

    examples_df = map_texts(
        sample_df, extract_examples, "draw double, lang string, windows binary"
    )
    examples = examples_df.orderBy(*examples_df.columns).limit(max_docs).collect()
    if not examples:
        return LanguageModel([], None, settings)
    _, langs, window_buffers = zip(*examples)
    languages, labels = np.unique(langs, return_inverse=True)
    windows = [
        np.frombuffer(buffer, np.uint8).reshape(-1, settings.window)
        for buffer in window_buffers
    ]
    network = fit_cnn(
        np.vstack(windows), labels.repeat(list(map(len, windows))), settings
    )
    return LanguageModel(languages.tolist(), network, settings)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each input row.

    Prediction uses only the text, without truncation. Texts that are null or have no letters get
    ``und`` with score 0. Ties go to the language that sorts first.
    """
    prediction = text_column(model.predict, "lang_pred string, score double")
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")
