import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows, prose
from trendlake.llm import jobs, simhash
from trendlake.llm.corpus import read_table
from trendlake.operators.components import connected_components


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints: set[int]) -> dict[int, set[int]]:
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if ((left ^ right) % 2**64).bit_count() <= 3 and groups[left] is not groups[
            right
        ]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return groups


def reference_members(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    groups = reference_groups({value for _, value in fingerprints})

    def get_component_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in groups[value] and doc_id is not None
            ),
            default=None,
        )

    return sort_rows(
        (doc_id, f"{value:016x}", get_component_id(value))
        for doc_id, value in fingerprints
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_at_hamming_distance(distance):
    for fixed_bits in (0, simhash.build_covering_masks(3)[0]):
        masks = simhash.build_covering_masks(distance, fixed_bits)
        for flipped_bits in combinations(
            [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], distance
        ):
            assert any(not mask & sum(flipped_bits) for mask in masks)


def test_job_matches_all_pairs_reference(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").collect()
    assert sort_rows(
        jobs.near_duplicate_groups(spark, sample_dir).collect()
    ) == reference_members(rows)


def test_spanning_edges_preserve_components_with_oversized_buckets_and_long_chains(
    shuffling_spark,
):
    rng = Random(0)
    cluster_centre, chain_node, values = rng.getrandbits(64), rng.getrandbits(64), set()
    for _ in range(250):
        chain_node ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([3] * 20 + [4]))
        )
        values |= {
            chain_node - 2**63,
            (cluster_centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), 5)))
            - 2**63,
        }
    fingerprints = shuffling_spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = simhash.find_spanning_edges(fingerprints, 3, bucket_rows=8)
    actual = dict(connected_components(edges).select("node", "root").collect())
    assert actual == {
        value: min(group)
        for value, group in reference_groups(values).items()
        if value != min(group)
    }


def test_handles_edge_cases_and_skewed_duplicate_group(shuffling_spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, f"{prose(1, 300)} {i % 40}") for i in range(200)),
    ]
    docs = make_documents(shuffling_spark, rows)
    members = simhash.find_near_duplicates(docs)
    expected = reference_members(rows)
    assert (
        sort_rows(
            members.withColumn(
                "fingerprint", simhash.to_hex(members.fingerprint)
            ).collect()
        )
        == expected
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert sorted(row.doc_id for row in deduplicated.collect()) == sorted(
        {row[2] for row in expected} - {None}
    )
    assert simhash.find_near_duplicates(docs.limit(0)).isEmpty()
