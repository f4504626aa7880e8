"""A multiple-instance quality classifier that learns passage weights from document-level labels.

Each document is a bag of passages. A gated-attention network encodes the passages and scores their
attention-weighted sum, so one low-quality passage can cause an otherwise good document to be rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, struct, xxhash64

from stayline.llm import arrays
from stayline.llm.attention import GatedAttention
from stayline.llm.documents import map_batches, to_keyed_texts
from stayline.llm.passages import NUM_FEATURES, extract_passage_features
from stayline.plans.workspace import pinned

THRESHOLD = 0.7
MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_PASSAGES = 80_000

# Round scores so they do not depend on batching, which affects the low-order bits of a matrix product.
_DECIMALS = 9
_TEXTS_PER_BATCH = 128


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    most_documents: int = MAX_TRAINING_DOCUMENTS,
    most_passages: int = MAX_TRAINING_PASSAGES,
    seed: int = 0,
) -> GatedAttention:
    """Train the classifier on a bounded sample of the documents in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Labelled documents are sampled in seeded hash order, without truncation, up to ``most_documents``
    documents or ``most_passages`` passages. Null, non-binary and conflicting labels are ignored, and
    duplicate rows count once. If there are no valid labels, the model gives every document a score
    of 1.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg("quality").alias("label"))
        .filter("label IN (0, 1)")
        .join(to_keyed_texts(docs).select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = (
        valid_labels.withColumn("draw", xxhash64("doc_id", lit(seed)))
        .orderBy("draw")
        .limit(most_documents)
    )

    def featurize_batch(batch: pa.RecordBatch) -> list:
        features, offsets = extract_passage_features(batch["text"])
        serialized = arrays.to_binary_array(
            features.ravel().view(np.uint8), offsets * features[0].nbytes
        )
        return [batch["draw"], batch["label"], np.diff(offsets), serialized]

    sampled_docs = (
        to_keyed_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .select("draw", "label", "text")
    )
    featurized = map_batches(
        sampled_docs,
        featurize_batch,
        "draw long, label double, passages long, features binary",
    )
    bags = pinned(
        featurized.groupBy("draw").agg(
            F.max(struct("passages", "features", "label")).alias("bag")
        )
    )

    passage_budget, skipped_keys = most_passages, []
    for sample_key, num_passages in sorted(
        bags.select("draw", "bag.passages").collect()
    ):
        if num_passages <= passage_budget:
            passage_budget -= num_passages
        else:
            skipped_keys.append(sample_key)
    train_table = (
        bags.filter(~col("draw").isin(skipped_keys))
        .select("draw", "bag.*")
        .toArrow()
        .sort_by("draw")
    )
    features = (
        arrays.flatten_bytes(train_table["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, NUM_FEATURES)
    )
    return GatedAttention.fit(
        features,
        arrays.lengths_to_offsets(train_table["passages"].to_numpy()),
        train_table["label"].to_numpy(),
        seed,
    )


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Score each row, returning ``doc_id``, ``score`` (0 to 1, higher is better) and per-passage ``attention``.

    Scores depend only on the text, so ids may be null or duplicated and identical texts score the same.
    A null or empty text is scored as one empty passage. Other columns are ignored, and empty input
    returns an empty result.
    """

    def score_batch(batch: pa.RecordBatch) -> list:
        features, offsets = extract_passage_features(batch["text"])
        scores, attention = model.predict(features, offsets)
        attention_by_doc = pa.ListArray.from_arrays(
            offsets, attention.astype(np.float32)
        )
        return [batch["doc_id"], scores.round(_DECIMALS), attention_by_doc]

    texts = to_keyed_texts(docs).select("doc_id", "text")
    return map_batches(
        texts, score_batch, "doc_id long, score double, attention array<float>"
    )


def drop_low_quality(
    docs: DataFrame, model: GatedAttention, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``threshold``, preserving all columns. Does not shuffle."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = (
            texts.slice(start, _TEXTS_PER_BATCH)
            for start in range(0, len(texts), _TEXTS_PER_BATCH)
        )
        scores = [
            model.predict(*extract_passage_features(batch))[0] for batch in batches
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]).round(_DECIMALS))

    return to_keyed_texts(docs).filter(score("text") >= threshold).select("row.*")
