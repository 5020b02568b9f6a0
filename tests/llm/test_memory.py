"""What Python workers keep from task to task stays small, and samples suit tables of any size."""

import numpy as np
import pyarrow as pa
import pytest

from furrow.llm import bpe, common, hashing, pieces, quality


def test_powers_of_a_long_text_are_right_and_not_kept():
    n, base = 5 * hashing.KEPT_POWERS + 3, np.uint64(0xD1342543DE82EF95)
    found = hashing.powers(base, n)
    assert len(found) == n + 1 and found[0] == 1
    assert np.array_equal(found[1:], found[:-1] * base)
    hashing.span_hashes(np.zeros(1 << 22, np.uint8), np.array([0]), np.array([9]))
    assert hashing._powers(int(base)).nbytes == 8 * hashing.KEPT_POWERS


def test_remembered_pieces_are_bounded_by_their_bytes():
    ranks = {bytes([b]): b for b in range(256)}
    encoder = pieces.PieceEncoder(bpe.tokenizer_from_ranks(ranks), remembered=100_000)
    for i in range(50):
        text = " ".join(f"{i}-{j}" * (j % 40) for j in range(200))
        assert bytes(np.frombuffer(encoder.encode(text), "<u4").astype(np.uint8)) == text.encode()
        assert encoder.held <= 100_000


@pytest.mark.parametrize("documents", [1, 6_000, 10 ** 6, 50 * 10 ** 9])
def test_the_fitting_sample_suits_any_number_of_documents(documents):
    share = min(1.0, quality.FIT_DOCUMENTS / documents)
    chosen = (quality.hash_limit(share) + 2 ** 63 + 1) / 2 ** 64 * documents
    assert chosen == pytest.approx(min(documents, quality.FIT_DOCUMENTS), rel=1e-6)


def test_batches_of_long_texts_reach_a_worker_in_parts(spark):
    docs = spark.range(2_000, numPartitions=1).selectExpr("id AS doc_id", "repeat('word ', 4000) AS text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    found = common.mapped(docs, sizes, "rows long, bytes long").collect()
    assert sum(row["rows"] for row in found) == 2_000
    assert max(row["bytes"] for row in found) <= 2 * common.BATCH_BYTES
