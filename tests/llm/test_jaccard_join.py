import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chalkline.llm import jaccard_join
from chalkline.llm.components import connected_components
from chalkline.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from chalkline.llm.set_parts import generate_partition_keys
from chalkline.llm.shingle_sets import JaccardSettings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    ascii_lower,
    split_on_whitespace,
    sliding_windows,
    words,
)
from tests.support import assert_rows_equal, configured, collect_sorted_tuples


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randrange(2)] = words(rng, 1)
    return edited


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate borderline near-duplicates, chained and nested texts, a shared passage, a tiny vocabulary and edge cases."""
    rng = random.Random(12)
    texts = []
    for length, n_copies in ((120, 70), (60, 25), (200, 6), (20, 6)):
        original = words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(5)) for _ in range(n_copies)
        ]
    long_text = words(rng, 400)
    passage = words(rng, 50)
    texts += [long_text[start : start + 100] for start in range(0, 300, 7)]
    texts += [passage[:length] for length in range(1, 50)]
    texts += [passage + words(rng, rng.randrange(30)) for _ in range(40)]
    texts += [rng.choices("ab", k=rng.randrange(1, 60)) for _ in range(60)]
    texts += [words(rng, 80) for _ in range(30)]
    joined_texts = (
        [rng.choice([" ", "\n", " \t"]).join(text) for text in texts]
        + EDGE_CASE_TEXTS
        + ["ONE two", "one\nTwo", ""]
    )
    rng.shuffle(joined_texts)
    return list(enumerate(joined_texts))


def build_shingle_sets(rows: list[tuple], settings: JaccardSettings) -> list[frozenset]:
    texts = [split_on_whitespace(ascii_lower(text)) for _, text in rows]
    return [
        frozenset(
            sliding_windows(text, min(len(text), settings.shingle_words))
            if text
            else ()
        )
        for text in texts
    ]


def reference_similar_pairs(
    sets: list[frozenset], settings: JaccardSettings
) -> list[tuple[int, int, float]]:
    index_pairs = itertools.combinations(range(len(sets)), 2)
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in index_pairs
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in pairs
        if 100 * overlap >= settings.percent * union > 0
    ]


def reference_components(n_nodes: int, edges) -> list[set[int]]:
    component_by_node = [{node} for node in range(n_nodes)]
    for src, dst, *_ in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            for node in merged:
                component_by_node[node] = merged
    return component_by_node


@pytest.mark.parametrize(
    "settings, threshold",
    [(JaccardSettings(4, 85, block_size=4), "-1"), (JaccardSettings(), "10m")],
)
def test_clusters_match_brute_force(spark, rows, settings, threshold):
    rows = [
        *rows,
        rows[3],
        (5, rows[9][1]),
        (None, rows[20][1]),
        (None, "nameless and alone"),
        (None, None),
    ]
    sets = build_shingle_sets(rows, settings)
    components = reference_components(
        len(rows), reference_similar_pairs(sets, settings)
    )
    expected = [
        (
            doc_id,
            len(shingles),
            min({rows[member][0] for member in members} - {None}, default=None),
        )
        for (doc_id, _), shingles, members in zip(rows, sets, components)
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_rows_equal(
            collect_sorted_tuples(
                cluster_near_duplicates(make_documents_df(spark, rows), settings)
            ),
            expected,
        )


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(4, 85, block_size=7),
        JaccardSettings(2, 30, n_orders=5),
        JaccardSettings(3, 70, crowd_size=1),
    ],
)
def test_similar_pairs_match_brute_force(spark, rows, settings):
    sets = build_shingle_sets(rows, settings)
    representatives = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    pairs, members = find_similar_pairs(make_documents_df(spark, rows), settings)
    assert sorted(collect_sorted_tuples(members)) == list(enumerate(representatives))
    edges = reference_similar_pairs(sets, settings)
    assert sorted(collect_sorted_tuples(pairs)) == [
        edge for edge in edges if {*edge[:2]} <= {*representatives}
    ]
    degrees = {
        row.doc_id: row.n_links
        for row in count_links(pairs, members).collect()
        if row.n_links != 0
    }
    assert degrees == Counter(doc_id for edge in edges for doc_id in edge[:2])


@pytest.fixture
def seats(monkeypatch) -> list[int]:
    """Record the number of rows returned by ``_exact_tiles`` for each join."""
    original_exact_tiles = jaccard_join._exact_tiles
    row_counts = []

    def spy_exact_tiles(*args):
        row_counts.append((tiles := original_exact_tiles(*args)).count())
        return tiles

    monkeypatch.setattr(jaccard_join, "_exact_tiles", spy_exact_tiles)
    return row_counts


def make_templated_texts(rng: random.Random, n_texts: int) -> list[str]:
    """Generate texts of 12 passages, each chosen from six variants, so that no shingle is rare."""
    variants = [[" ".join(words(rng, 10)) for _ in range(6)] for _ in range(12)]
    return [" ".join(map(rng.choice, variants)) for _ in range(n_texts)]


@pytest.mark.parametrize("percent", [60, 80, 85, 99, 100])
def test_sets_at_similarity_threshold_share_a_partition_key(percent):
    rng = np.random.default_rng(percent)
    for n_common in [*range(1, 120), *rng.integers(1, 30, 600), 5000]:
        n_differing = n_common * (100 - percent) // percent
        shingles = rng.integers(-(2**63), 2**63, n_common + n_differing)
        n_left = rng.integers(n_differing + 1)
        pair = [shingles[: n_left + n_common], shingles[n_left:]]
        sizes = np.array([len(shingle_set) for shingle_set in pair])
        eligible_keys = [set(), set()]
        for set_ids, keys, max_match_sizes in generate_partition_keys(
            pa.array(pair), sizes, percent
        ):
            for set_id in (0, 1):
                eligible_keys[set_id].update(
                    keys[(set_ids == set_id) & (max_match_sizes >= sizes[1 - set_id])]
                )
        assert eligible_keys[0] & eligible_keys[1]


def test_templated_texts_cluster_correctly_with_bounded_tile_rows(spark, seats):
    settings, texts = JaccardSettings(4, 85), make_templated_texts(
        random.Random(15), 4000
    )
    texts += [
        " ".join(left.split()[:112] + right.split()[112:])
        for left, right in zip(texts[:100], texts[100:])
    ]
    sets = build_shingle_sets(list(enumerate(texts)), settings)
    columns = {
        shingle: column for column, shingle in enumerate(frozenset().union(*sets))
    }
    incidence = np.zeros((len(sets), len(columns)), np.float32)
    for row, shingles in zip(incidence, sets):
        row[[columns[shingle] for shingle in shingles]] = 1
    overlap = incidence @ incidence.T
    sizes = incidence.sum(axis=1)
    edges = np.argwhere(
        np.triu(
            100 * overlap >= settings.percent * (sizes[:, None] + sizes - overlap), 1
        )
    ).tolist()

    actual_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), settings
    ).select("doc_id", "component_id")
    assert sorted(collect_sorted_tuples(actual_df)) == list(
        enumerate(map(min, reference_components(len(texts), edges)))
    )
    assert len(edges) >= 50 and seats[0] < len(texts)


def test_large_cluster_is_deduplicated_with_bounded_tile_rows(spark, seats):
    rng = random.Random(13)
    original = words(rng, 200)
    near_duplicates = [
        (doc_id, " ".join(apply_random_edits(rng, original, 1)))
        for doc_id in range(10, 2010)
    ]
    edge_cases = [
        (1, "short"),
        (1, "short"),
        (2, "SHORT"),
        (3, ""),
        (4, ""),
        (None, None),
        (None, "short"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, near_duplicates + edge_cases),
        JaccardSettings(block_size=16),
    )
    assert_rows_equal(
        collect_sorted_tuples(deduplicated_df),
        [near_duplicates[0], (1, "short"), (3, ""), (4, ""), (None, None)],
    )
    assert seats[0] < 3 * len(near_duplicates)


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = random.Random(14)
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(299, node) for node in range(200, 299)]
        + [(160, 160)]
    )
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    components = connected_components(
        spark.createDataFrame(edges * 2, "left long, right long")
    )
    actual = {row.node: row.component for row in components.collect()}
    expected = reference_components(500, edges)
    assert set(actual) == {node for edge in edges for node in edge}
    assert all(
        {actual[member] for member in expected[node]} == {label} <= expected[node]
        for node, label in actual.items()
    )
