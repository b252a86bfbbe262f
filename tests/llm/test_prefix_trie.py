"""Tests for the conversation prefix trie. All conversations are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from chalkline.llm import prefix_trie
from chalkline.llm.prefix_trie import build_prefix_trie
from chalkline.llm.queries import conversation_trie, trie_report
from tests.support import assert_rows_equal, configured, collect_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(node[:-1] for node in ids_by_prefix if node)
    n_leaves = Counter()
    saved_tokens = Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            n_leaves[node[:depth]] += not n_children[node]
            saved_tokens[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1]) if node else 0
            )

    def hash_terminal_ids(node: tuple) -> str:
        terminal_ids = (
            str(conv_id)
            for conv_id in ids_by_prefix[node]
            if len(conversations[conv_id]) == len(node)
        )
        return hashlib.sha256(",".join(terminal_ids).encode()).hexdigest()

    return [
        (ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None, len(ids))
        + (
            n_children[node],
            n_leaves[node],
            saved_tokens[node],
            hash_terminal_ids(node),
        )
        for node, ids in ids_by_prefix.items()
    ]


def group_turns_by_conversation(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    sortable_rows = (
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, _, _, role, text in sorted(
        row for row in sortable_rows if row[0] is not None
    ):
        conversations[conv_id].append((role, text))
    return conversations


@pytest.mark.parametrize(
    "block_turns, band_bits, threshold", [(4, 14, "10m"), (3, 2, "-1"), (1, 1, "10m")]
)
def test_trie_matches_reference(spark, monkeypatch, block_turns, band_bits, threshold):
    monkeypatch.setattr(prefix_trie, "_BAND_BITS", band_bits)
    rng = random.Random(23)
    turns = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "🧗é"),
        (None, None),
        ("", ""),
        ("a:", "b"),
        ("a", ":b"),
    ]
    conversations = [[("user", "x" * 300_000)], rng.choices(turns, k=60)]
    for _ in range(150):
        base = rng.choice(conversations[1:])
        conversations.append(
            base[: rng.randint(0, len(base) + 3)]
            + rng.choices(turns, k=rng.choice([0, 1, 2, 9]))
        )
    rows = [
        (conv_id, None if index == 0 and conv_id % 2 else 3 * index - 7, *turn)
        for conv_id, conversation in zip(
            rng.sample(range(-50, 200), len(conversations)), conversations
        )
        for index, turn in enumerate(conversation)
    ]
    rows += [
        *rows[5:9],
        (None, 0, "user", "hi"),
        (900, 1, "user", "tie"),
        (900, 1, "assistant", "tie"),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS depth", "2 AS digest", "3 AS tokens", "4 AS band"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        trie = build_prefix_trie(
            turns_df, conv_ids=spark.range(899, 902), block_turns=block_turns
        )
        assert_rows_equal(
            collect_sorted_tuples(trie_report(trie)),
            reference_trie({899: [], 901: []} | group_turns_by_conversation(rows)),
        )


def test_trie_uses_caller_supplied_token_counts(spark):
    rows = [
        (7, 0, "user", "a", 10),
        (7, 1, "assistant", "b", 5),
        (3, 0, "user", "a", 10),
        (5, 0, "user", "a", 10),
    ]
    rows += [(5, 1, "assistant", "b", 5), (9, 0, "user", "c", None)]
    trie = build_prefix_trie(
        spark.createDataFrame(rows, f"{TURNS_SCHEMA}, n_tokens int"), tokens="n_tokens"
    )
    assert collect_sorted_tuples(trie.nodes.drop("node", "parent")) == [
        (3, 0, None, 4, 2, 2, 25),
        (3, 1, 3, 3, 1, 1, 25),
        (5, 2, 3, 2, 0, 1, 5),
        (9, 1, 3, 1, 0, 1, 0),
    ]
    terminal_nodes = trie.ends.join(
        trie.nodes.selectExpr("node", "conv_id AS first_member", "depth"), "node"
    ).drop("node")
    assert collect_sorted_tuples(terminal_nodes) == [
        (3, 3, 1),
        (5, 5, 2),
        (7, 5, 2),
        (9, 9, 1),
    ]


def test_empty_conversations_produce_root_only_trie(spark):
    trie = build_prefix_trie(
        spark.createDataFrame([], TURNS_SCHEMA), conv_ids=spark.range(9, 11)
    )
    assert collect_sorted_tuples(trie_report(trie)) == [
        (9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())
    ]


def test_trie_matches_reference_on_sample_data(spark, sample_dir):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    )
    assert_rows_equal(
        collect_sorted_tuples(conversation_trie(spark, sample_dir)),
        reference_trie(group_turns_by_conversation(rows)),
    )
