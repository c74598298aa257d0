"""SimHash fingerprints, the Gray-order index and connected components match brute-force results."""

import random
import re

import numpy as np
import pytest
import xxhash

from cartload.llm import queries, simhash
from cartload.llm.components import connected_components
from cartload.llm.gray_index import GrayIndex, gray_rank
from cartload.session import overridden
from tests.comparison import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import make_edge_case_documents, generate_text, write_tables


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_hamming_pairs(fingerprints, max_distance=3):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    ).tolist()


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node |= dict.fromkeys(merged, merged)
    return {frozenset(component) for component in component_by_node.values()}


def generate_clustered_fingerprints(seed, count):
    """Generate distinct fingerprints: a third in one dense cluster, the rest chained or isolated."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    centre = rng.getrandbits(64)
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            rng.choice([centre, fingerprints[-1], rng.getrandbits(64)]) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_neighbours_in_gray_order_differ_in_one_bit():
    for shift in (0, 54):
        values = np.arange(1024, dtype=np.uint64) << shift
        ordered = values[np.argsort(gray_rank(values))]
        assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


@pytest.mark.parametrize("distance", [0, 3, 7])
def test_index_finds_each_edge_within_a_group_exactly_once(distance):
    fingerprints = generate_clustered_fingerprints(distance, 1500)
    groups = np.arange(len(fingerprints)) % 7 // 3
    index = GrayIndex(fingerprints, groups)
    actual = [
        sorted(pair)
        for left, right in index.links(distance)
        for pair in zip(left, right)
    ]
    expected = [
        [a, b]
        for a, b in brute_force_hamming_pairs(fingerprints, distance)
        if groups[a] == groups[b]
    ]
    assert sorted(actual) == expected
    expected_labels = {
        node: min(component)
        for component in find_connected_components(range(len(fingerprints)), expected)
        for node in component
    }
    assert dict(enumerate(index.components(distance))) == expected_labels


def test_index_prunes_nearly_all_pairs():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    index = GrayIndex(fingerprints, np.zeros(len(fingerprints)))
    assert not any(len(left) for left, _ in index.links(3))
    assert index.visits < 0.1 * len(fingerprints) ** 2 / 2


def test_splitting_oversized_groups_preserves_connectivity(spark):
    fingerprints = generate_clustered_fingerprints(1, 900)
    signed = fingerprints.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        spanning_edges = collect_sorted_tuples(
            simhash.find_spanning_edges(fingerprints_df, max_group=40)
        )
    all_edges = [
        (signed[left], signed[right])
        for left, right in brute_force_hamming_pairs(fingerprints)
    ]
    assert find_connected_components(
        signed, spanning_edges
    ) == find_connected_components(signed, all_edges)
    assert (
        simhash.find_spanning_edges(fingerprints_df).count()
        < 4 * len(signed)
        < len(all_edges)
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (5000, 5000),
    ]
    actual_df = connected_components(
        spark.createDataFrame(edges * 2, "left long, right long")
    )
    expected = [(node, -100) for node in range(-99, 100)]
    expected += [(node, 500) for node in [*range(501, 700), 999]]
    assert collect_sorted_tuples(actual_df) == expected


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Return the data directory, its rows, and their connected components as sets of row indices."""
    near_duplicates = [
        generate_text(9, 1500) + " " + generate_text(10, num_words)
        for num_words in range(0, 400, 8)
    ]
    texts = [
        *near_duplicates,
        *[generate_text(11, 30)] * 60,
        *(generate_text(seed, 25) for seed in range(20, 80)),
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (500, "two words"),
        (None, generate_text(11, 30)),
        *make_edge_case_documents(),
    ]
    components = find_connected_components(
        range(len(rows)),
        brute_force_hamming_pairs([reference_simhash(text) for _, text in rows]),
    )
    return (
        write_tables(tmp_path_factory.mktemp("copies"), documents=rows),
        rows,
        components,
    )


def get_min_id_row(rows, component):
    return min(
        (rows[row_index] for row_index in component),
        key=lambda row: (row[0] is None, row[0]),
    )


def test_simhash_components_match_brute_force(spark, corpus):
    data_dir, rows, components = corpus
    expected = [
        {
            "doc_id": rows[row_index][0],
            "fingerprint": f"{reference_simhash(rows[row_index][1]):016x}",
            "component_id": get_min_id_row(rows, component)[0],
        }
        for component in components
        for row_index in component
    ]
    assert len({row["fingerprint"] for row in expected}) > len(components) + 10
    assert_same_rows(
        collect_dicts(queries.simhash_components(spark, data_dir)), expected
    )


def test_deduplication_keeps_exactly_one_row_per_component(spark, corpus):
    data_dir, rows, components = corpus
    docs_df = queries.table(spark, data_dir, "documents")
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [get_min_id_row(rows, component) for component in components]
    assert sorted(
        collect_sorted_tuples(deduplicated_df, "doc_id", "text"), key=str
    ) == sorted(expected, key=str)
