"""Extract the main text of web pages with a recurrent block labeller (Leonhardt et al., 2020).

A page is a sequence of leaf blocks. Each is encoded as a vector of its tag path, hashed words and a
few numeric features, and a bidirectional LSTM labels it using the whole page as context. The network
is small and is trained on a bounded sample; extraction is a single pass with no shuffle.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.batches import lengths_to_offsets, make_text_udf, token_hashes
from tallyweir.llm.html_blocks import NAMED_BITS, PATH_BITS, Block, split_blocks
from tallyweir.llm.html_examples import Example, generate_training_examples
from tallyweir.llm.lstm import Batch, BiLstm

WORD_BUCKETS = 64
# Smoothing term added to a block's word count, so words in very short blocks are not overweighted.
WORD_PRIOR = 16
HIDDEN_SIZE = 24
# Hashed names are a weaker signal than explicit roles, and most names at inference time are unseen.
HASHED_NAME_WEIGHT = 0.25
NUM_LAYOUTS = 2_500
PAGES_PER_STEP = 24
# To save memory, training pages with more blocks than this are featurized each time they are sampled.
CACHED_BLOCKS = 256
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.05


@dataclass(frozen=True)
class BlockLabeller:
    """A trained model that classifies blocks as main text or boilerplate."""

    network: BiLstm

    def to_bytes(self) -> bytes:
        """Serialize the weights as a NumPy archive for storage and reuse."""
        archive = io.BytesIO()
        np.savez(archive, **self.network.weights)
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, model_bytes: bytes) -> BlockLabeller:
        """Load a labeller serialized by :meth:`to_bytes`."""
        return cls(BiLstm(dict(np.load(io.BytesIO(model_bytes)))))

    def main_text(self, html: Column | str) -> Column:
        """Return a column of the blocks labelled as main text, one per line in document order."""
        return make_text_udf(self.extract, "string")(html)

    def extract(self, pages: list[bytes]) -> pa.StringArray:
        """Extract the main text of each page in a batch."""
        page_blocks = [split_blocks(page.decode(errors="replace")) for page in pages]
        lengths = [len(blocks) for blocks in page_blocks]
        is_main = (
            self.network.logits(featurize_blocks(list(chain(*page_blocks))), lengths)
            > 0
        )
        labelled_pages = zip(
            page_blocks, np.split(is_main, lengths_to_offsets(lengths)[1:])
        )
        texts = [
            "\n".join(block.text for block in compress(*page))
            for page in labelled_pages
        ]
        return pa.array(texts, pa.string())


def fit_block_labeller(
    pages: DataFrame, max_pages: int = 500, max_page_bytes: int = 2**18, seed: int = 0
) -> BlockLabeller:
    """Train in one task on up to ``max_pages`` hash-sampled pages, each within ``max_page_bytes``."""
    hashed_df = pages.filter(F.octet_length("html") <= max_page_bytes).select(
        F.xxhash64("page_id", "html", F.lit(seed)).alias("lot"), "html"
    )
    # Compute the hash threshold first, so each task doesn't shuffle its own ``max_pages`` pages.
    (hash_threshold,) = (
        hashed_df.select("lot")
        .orderBy("lot")
        .limit(max_pages)
        .agg(F.max("lot"))
        .first()
    )
    sample_df = (
        hashed_df.filter(F.col("lot") <= hash_threshold).orderBy("lot").limit(max_pages)
    )

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        html_pages = sorted(
            html for batch in batches for html in batch[0].flatten().to_pylist()
        )
        labeller = train_block_labeller(
            list(generate_training_examples(html_pages, NUM_LAYOUTS, seed)), seed=seed
        )
        yield pa.record_batch({"saved": [labeller.to_bytes()]})

    (model_bytes,) = (
        sample_df.agg(F.collect_list("html")).mapInArrow(train, "saved BINARY").first()
    )
    return BlockLabeller.from_bytes(model_bytes)


def train_block_labeller(
    examples: Sequence[Example], steps: int = 1_000, seed: int = 0
) -> BlockLabeller:
    """Train on whole pages with markup-derived or manually annotated block labels."""
    rng = np.random.default_rng(seed)
    feature_cache = {
        index: featurize_blocks(blocks)
        for index, (blocks, _) in enumerate(examples)
        if len(blocks) <= CACHED_BLOCKS
    }

    def prepare_example(index: int) -> tuple[np.ndarray, np.ndarray]:
        blocks, labels = examples[index]
        return (
            feature_cache[index] if index in feature_cache else featurize_blocks(blocks)
        ), np.array(labels)

    def generate_batches() -> Iterator[Batch]:
        while True:
            batch_indices = rng.integers(len(examples), size=PAGES_PER_STEP)
            inputs, labels = zip(*map(prepare_example, batch_indices))
            yield Batch(
                np.concatenate(inputs), np.concatenate(labels), list(map(len, labels))
            )

    network = BiLstm.new(featurize_blocks([]).shape[1], HIDDEN_SIZE, rng)
    network.train(
        generate_batches(), np.linspace(LEARNING_RATE, 0, steps).tolist(), WEIGHT_DECAY
    )
    return BlockLabeller(network)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and its ``n_chars`` for each input row.

    Long pages are not truncated. A null page, or one without main text, yields an empty string.
    Null ids, null URLs and duplicate rows are preserved, and other columns are ignored.
    """
    extracted_df = pages.select(
        "page_id", "url", labeller.main_text("html").alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def featurize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Return one feature row per block: path bits, hashed term frequencies and numeric features."""
    packed_paths = b"".join(
        block.path.to_bytes(PATH_BITS // 8, "little") for block in blocks
    )
    paths = np.unpackbits(np.frombuffer(packed_paths, np.uint8), bitorder="little")
    paths = paths.reshape(-1, PATH_BITS).astype(np.float32)
    paths[:, NAMED_BITS:] *= HASHED_NAME_WEIGHT
    block_indices, hashes = token_hashes(
        [block.text.encode().lower() for block in blocks]
    )
    flat_indices = block_indices * WORD_BUCKETS + (
        hashes % np.uint64(WORD_BUCKETS)
    ).view(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    word_counts = bucket_counts.sum(axis=1, keepdims=True)
    numeric_features = np.array([(1, *block[2:]) for block in blocks]).reshape(
        -1, len(Block._fields) - 1
    )
    features = [
        paths,
        bucket_counts / (word_counts + WORD_PRIOR),
        np.log1p(word_counts) / 4,
        np.log2(1 + numeric_features),
    ]
    return np.concatenate(features, axis=1, dtype=np.float32)
