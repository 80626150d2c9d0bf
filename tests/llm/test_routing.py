"""Test that packed records reach their shards over any number of hops and stay well batched."""

import numpy as np
import pyarrow as pa
import pytest

from beatledger.llm.parcels import pack, filter_by_sender, unpack
from beatledger.llm.routing import Route
from tests.support.frames import table


@pytest.mark.parametrize("fan_out", [3, 6, 100])
def test_routes_every_record_to_its_shard_in_the_correct_wave(spark, fan_out):
    route = Route(23, fan_out)
    keys = np.arange(-500, 500) * 2**53
    target_shards = route.home(keys)
    packed_tables = [
        route.pack(target_shards, keys, target_shards, sender=1),
        route.pack(target_shards[:9], keys[:9], sender=2),
    ]
    packed_df = spark.createDataFrame(pa.concat_tables(packed_tables * 2))

    def unpack_shard(received):
        keys, target_shards = unpack(filter_by_sender(received, 1))
        shard = np.full(len(keys), received["address"][0].as_py())
        return pa.table({"key": keys, "home": target_shards, "shard": shard})

    assert sorted(shard for wave in route.waves(2) for shard in wave)[:23] == list(
        range(23)
    )
    for wave in route.waves(2):
        wave_df = packed_df.filter(route.bound_for(wave))
        actual = table(
            route.deliver(
                wave_df, unpack_shard, "key BIGINT, home BIGINT, shard BIGINT"
            )
        )
        assert actual == sorted(
            [(k, s, s) for k, s in zip(keys, target_shards.tolist()) if s in wave] * 2
        )


def test_packed_size_is_roughly_independent_of_shard_count():
    keys = np.random.default_rng(0).integers(2**62, size=300_000)
    doc_ids = np.arange(len(keys)) // 500

    def estimate_bytes(packed):
        return packed["content"].nbytes + 48 * len(packed)

    routes = [Route(num_shards) for num_shards in (100, 300_000, 30_000_000)]
    baseline_size, *scaled_sizes = (
        estimate_bytes(route.pack(route.home(keys), doc_ids, keys)) for route in routes
    )
    assert max(scaled_sizes) < 1.4 * baseline_size
    assert estimate_bytes(pack(routes[1].home(keys), doc_ids, keys)) > 4 * baseline_size
