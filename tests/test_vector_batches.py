import numpy as np

from hostweave.models.vectors import ROW_BATCH_SIZE, make_batched_reader


def test_batched_reader_splits_partition_into_bounded_batches():
    ids = np.arange(2 * ROW_BATCH_SIZE + 5)
    batch_sizes = []

    def read_batch(batch):
        batch_sizes.append(len(batch["node_id"]))
        return batch["result"]["vector"] + batch["node_id"][:, None]

    actual = make_batched_reader(read_batch)(
        {"node_id": ids, "result": {"vector": np.outer(ids, [1, 2])}}
    )
    np.testing.assert_array_equal(actual, np.outer(ids, [2, 3]))
    assert batch_sizes == [ROW_BATCH_SIZE, ROW_BATCH_SIZE, 5]
