"""Text quality from compression: which labelled class's dictionary shortens a text more."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.learning import class_weights, collected, fit_logistic, labelled_sample

DICTIONARY_BYTES = 110_000
CHUNK_BYTES = 2048
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """One zstandard dictionary per class, and the calibration of their size difference."""

    bad: bytes
    good: bytes
    calibration: tuple[float, ...]


def _chunks(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "surrogatepass")
    return [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]


def _samples(texts: DataFrame, n: int) -> list[bytes]:
    """Up to ``n`` chunks from anywhere in the texts, chosen by their hash."""
    data = F.col("text").cast("binary")
    starts = F.sequence(F.lit(1), F.octet_length("text"), F.lit(CHUNK_BYTES))
    chunks = texts.where("text != ''").select(F.explode(F.transform(starts, lambda at: F.substring(data, at, F.lit(CHUNK_BYTES)))).alias("chunk"))
    return [bytes(r[0]) for r in chunks.orderBy(F.xxhash64("chunk"), "chunk").limit(n).collect()]


def _dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on the samples; too few to train on serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if len(dictionary) >= 8 else None
    if data:
        data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def _features(texts: list[str | None], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Per text: the normalised size difference, and the log of the better compression ratio.

    Texts are compressed in chunks, each against a fresh copy of the
    dictionary, so a long text's own repetition does not drown the difference.
    The ratio separates texts that repeat so much that both sizes vanish.
    """
    out = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        bad = good = size = 0
        for chunk in _chunks(text):
            bad += len(compressors[0].compress(chunk))
            good += len(compressors[1].compress(chunk))
            size += len(chunk)
        if size:
            out[i] = (bad - good) / max(bad, good), np.log(min(bad, good) / size)
    return out


def _feature_column(text: Column | str, bad: bytes, good: bytes) -> Column:
    ready: list[zstandard.ZstdCompressor] = []

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.extend([_compressor(bad), _compressor(good)])
        return pa.array(list(_features(texts.to_pylist(), ready)), pa.list_(pa.float64()))

    return features(text)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000, samples: int = 5000) -> QualityModel:
    """Learn from at most ``per_class`` labelled documents of each class (see ``labelled_sample``).

    ``samples`` chunks of one half of each class make its dictionary; the other half calibrates
    the score, over whole texts, to the class shares of all labelled rows.
    """
    rows, sizes = labelled_sample(docs, labels, "quality", per_class)
    bad, good = (_dictionary(_samples(rows.where(f"half = 0 and label = {c}"), samples)) for c in (0, 1))
    x, y = collected(rows.where("half = 1").withColumn("x", _feature_column("text", bad, good)))
    return QualityModel(bad, good, tuple(fit_logistic(x.reshape(-1, 2), y, class_weights(y, sizes))))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Probability (0 to 1) that a text is of good quality; a null text scores like an empty one."""
    ready: list[zstandard.ZstdCompressor] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.extend([_compressor(model.bad), _compressor(model.good)])
        w = np.array(model.calibration)
        z = _features(texts.to_pylist(), ready) @ w[:-1] + w[-1]
        return pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return score(text)
