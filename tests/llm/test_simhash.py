import random

import numpy as np
import pytest

from staysift.frames import create_local_dataframe
from staysift.llm import covering, simhash
from staysift.llm.components import connected_components
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    prose,
)


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprint_matches_brute_force_simhash(width):
    for text in [
        "",
        " \v",
        "One",
        "ÉA b\x1cc d",
        "a b c d",
        "a a a a b",
        prose(0, 70_000),
    ]:
        assert simhash.fingerprint(
            text.encode(), width
        ) % 2**64 == brute_force.simhash(text, width)


def test_every_fingerprint_has_one_primary_anchor_and_652_anchors_within_three_bits():
    syndromes = covering.compute_syndromes(covering.flips(0))
    assert sorted(syndromes) == list(range(64))
    assert set(np.bincount(covering.compute_syndromes(covering.flips(2)))) == {652}


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_near_duplicate_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "SHARD_CAPACITY", 40)
    rng, fingerprints = random.Random(distance), set()
    for _ in range(100):
        value = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(value - 2**63)
            for bit in rng.sample(
                [*range(64), 0, 1, 2, 62, 63] * 2, rng.randint(1, distance + 1)
            ):
                value ^= 1 << bit
    edges_df = simhash.find_near_duplicate_edges(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint bigint"), distance
    )
    pairs = brute_force.find_near_duplicate_pairs(
        dict(zip(fingerprints, fingerprints)), distance
    )
    assert brute_force.components(
        fingerprints, edges_df.collect()
    ) == brute_force.components(fingerprints, pairs)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(100, 500))]
    edges += [rng.sample(range(1_000, 1_300), 2) for _ in range(150)]
    edges_df = create_local_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert dict(connected_components(edges_df).collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_large_group_of_exact_and_near_duplicates_uses_min_doc_id(spark):
    text = prose("copied", 3_000)
    docs_df = documents(
        spark, [prose(1), text + " more", *[text] * 300, text.upper(), prose(2)]
    )
    rows = simhash.near_duplicate_groups(docs_df).orderBy("doc_id").collect()
    assert [row.component_id for row in rows] == [0, *[1] * 302, 303]
    assert [(row.doc_id, row.group_size) for row in rows if row.leads] == [
        (0, 1),
        (1, 302),
        (303, 1),
    ]


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    docs_df = create_edge_case_documents(spark)
    assert simhash.near_duplicate_groups(docs_df).count() == len(EDGE_CASE_ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        -7,
        1,
        4,
        5,
        6,
        6,
    ]
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
