"""Compare the generic operators with brute-force results on random inputs with a skewed key."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from depotbook.operators.as_of import with_latest_event
from depotbook.operators.coverage import greedy_cover
from depotbook.operators.edit_distance import find_similar_texts
from depotbook.operators.graphs import resolve_chains, connected_components
from depotbook.operators.itemsets import association_rules
from depotbook.operators.joins import flag_matches, lookup
from depotbook.operators.ordering import (
    with_position,
    with_previous,
    with_running_totals,
)
from depotbook.operators.picking import first_per_key, nulls_last
from depotbook.operators.set_similarity import find_similar_sets
from tests.brute_force import edit_distance, greedy_picks
from tests.building import row_multiset

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def frame(spark):
    def create_df(rows, *columns):
        return spark.createDataFrame(
            pa.table(dict(zip(columns, map(list, zip(*rows)))))
        )

    return create_df


@pytest.fixture
def chance():
    return random.Random(11)


def test_null_keys_match_only_in_null_safe_joins(frame):
    df = frame([("a",), (None,), ("",), ("b",)], "key")
    lookup_df = frame([("a", 1), ("a", 2), (None, 3)], "key", "value")
    common_rows = [("a", 1), ("a", 2), ("", None), ("b", None)]
    assert row_multiset(lookup(df, lookup_df, ["key"])) == row_multiset(
        [*common_rows, (None, None)]
    )
    assert row_multiset(
        lookup(df, lookup_df, ["key"], nulls_match=True)
    ) == row_multiset([*common_rows, (None, 3)])
    assert row_multiset(lookup(df, lookup_df, ["key"], "anti"), "key") == row_multiset(
        [None, "", "b"]
    )
    assert row_multiset(
        flag_matches(df, lookup_df, ["key"], "found").filter("found"), "key"
    ) == row_multiset(["a"])


def test_first_per_key_sorts_nulls_last(frame):
    df = frame(
        [(1, None, "a"), (1, "z", None), (1, "z", "b"), (None, None, None)], *"kxy"
    )
    first_rows_df = first_per_key(df, ["k"], nulls_last("x", "y"))
    assert row_multiset(first_rows_df) == row_multiset(
        [(1, "z", "b"), (None, None, None)]
    )


def test_ordering_operators_preserve_order_across_partitions(frame, chance):
    groups = ["hot", "hot", "hot", "hot", "other", None]
    rows = [
        (chance.choice(groups), sort_key, chance.choice([None, -3, 5]))
        for sort_key in range(300)
    ]
    expected_positions = []
    expected_totals = []
    expected_previous = []
    for group in set(groups):
        group_rows = [row for row in rows if row[0] == group]
        values = [value for _, _, value in group_rows]
        running_totals = list(accumulate(value or 0 for value in values))
        expected_positions += [
            (*row, position, len(group_rows))
            for position, row in enumerate(group_rows, start=1)
        ]
        expected_totals += [
            (*row, total, running_totals[-1])
            for row, total in zip(group_rows, running_totals)
        ]
        expected_previous += [
            (*row, previous) for row, previous in zip(group_rows, [None, *values])
        ]

    columns = ("key", "place", "value")
    df = frame(chance.sample(rows, len(rows)), *columns)
    numbered_df = with_position(df, ["place"], ["key"])
    assert row_multiset(
        numbered_df, *columns, "position", "group_size"
    ) == row_multiset(expected_positions)
    totals_df = with_running_totals(df, ["value"], ["place"], ["key"])
    assert row_multiset(
        totals_df, *columns, "running_value", "group_value"
    ) == row_multiset(expected_totals)
    assert row_multiset(
        with_previous(df, F.col("value"), ["place"], ["key"])
    ) == row_multiset(expected_previous)
    global_positions_df = with_position(df, [F.desc("place")])
    assert row_multiset(global_positions_df, "place", "position") == row_multiset(
        [(n, 300 - n) for n in range(300)]
    )


def test_connected_components_handles_long_chains_stars_and_cycles(frame, chance):
    nodes = chance.sample(range(150), 150)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], dst) for dst in nodes[50:100]),
    ]
    edges += [tuple(chance.sample(nodes[100:], 2)) for _ in range(30)] + [
        (nodes[0], None)
    ]
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges[:-1]:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        frame(zip(nodes), "node"), frame(edges, "one", "other")
    )
    assert row_multiset(components_df) == row_multiset(
        [(node, min(component_by_node[node])) for node in nodes]
    )


def test_resolve_chains_returns_terminal_node_or_null_for_cycles(frame):
    chain_edges = [(node, node + 1) for node in range(37)]
    cyclic_edges = [(node, node + 1) for node in range(100, 110)] + [(110, 107)]
    resolved_df = resolve_chains(
        frame([*chain_edges, *cyclic_edges, (50, None), (51, 50)], "node", "successor")
    )
    expected = [(node, 37, 37 - node) for node, _ in chain_edges] + [
        (50, 50, 0),
        (51, 50, 1),
    ]
    assert row_multiset(resolved_df) == row_multiset(
        expected + [(node, None, None) for node, _ in cyclic_edges]
    )


@pytest.mark.parametrize("pieces", [3, 6])
def test_find_similar_texts_returns_all_pairs_within_edit_distance(
    frame, chance, pieces
):
    alphabet = ["a", "b", "ñ", "\N{DESERET SMALL LETTER LONG I}"]

    def add_typos(word):
        for _ in range(chance.randint(0, 2)):
            pos = chance.randint(0, len(word))
            word = (
                word[:pos]
                + chance.choice(["", *alphabet])
                + word[pos + chance.randint(0, 1) :]
            )
        return word

    base_words = [
        "".join(chance.choices(alphabet, k=length))
        for length in (2, 5, 6, 7, 9, 13, 40)
    ]
    words = sorted(
        {add_typos(base_word) for base_word in base_words for _ in range(35)}
    )
    expected = [(*pair, edit_distance(*pair)) for pair in combinations(words, 2)]

    texts_df = frame([(1, word) for word in words] + [(2, words[0])], "group", "text")
    matches_df = find_similar_texts(texts_df, ["group"], pieces)
    pairs_df = matches_df.select(
        F.least("text", "other"), F.greatest("text", "other"), "distance"
    )
    assert row_multiset(pairs_df) == row_multiset(
        [pair for pair in expected if pair[2] <= 2]
    )


@pytest.mark.parametrize("threshold", ["0.4", "0.6"])
def test_find_similar_sets_matches_exact_jaccard_similarity(frame, chance, threshold):
    sets = {
        owner: set(chance.sample(range(14), chance.randint(2, 10)))
        for owner in range(80)
    }
    sets[80] = set(range(300))
    expected = [
        (left, right, len(sets[left] & sets[right]))
        for left, right in combinations(sets, 2)
        if min(len(sets[left]), len(sets[right])) >= 3
        and len(sets[left] & sets[right])
        >= Decimal(threshold) * len(sets[left] | sets[right])
    ]
    members_df = frame(
        [(owner, item) for owner in sets for item in sets[owner]], "owner", "item"
    )
    matches_df = find_similar_sets(members_df, Decimal(threshold), min_size=3)
    pairs_df = matches_df.select(
        F.least("owner", "other"), F.greatest("owner", "other"), "shared"
    )
    assert row_multiset(pairs_df) == row_multiset(expected)


def test_association_rules_include_large_baskets(frame, chance):
    baskets = [
        sorted(chance.sample(range(15), chance.randint(1, 5))) for _ in range(60)
    ]
    baskets += [list(range(40)), list(range(3, 30)), list(range(0, 40, 2))]
    support = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in combinations(basket, size)
    )
    expected = {}
    for itemset, count in support.items():
        for consequent in itemset:
            antecedent = tuple(item for item in itemset if item != consequent)
            if antecedent and count >= 4 and 10 * count >= 3 * support[antecedent]:
                lift = (
                    count / support[antecedent] / (support[consequent,] / len(baskets))
                )
                expected[(*antecedent, None)[:2] + (consequent, count)] = lift

    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    for block_size in (256, 3):
        baskets_df = frame(basket_items, "basket", "item")
        rules = association_rules(baskets_df, 4, Decimal("0.3"), block_size).collect()
        assert len(rules) == len(expected)
        assert {tuple(rule[:4]): rule.lift for rule in rules} == pytest.approx(expected)


def test_greedy_cover_stops_when_group_is_covered(frame, chance):
    coverage = {
        ("wide", chance.randrange(20), chance.randrange(60)) for _ in range(150)
    }
    coverage |= {("narrow", 7, 1), ("narrow", 3, 1)}
    selected_df = greedy_cover(frame(coverage, "group", "option", "member"), 3)
    assert row_multiset(
        selected_df, "group", "pick", "option", "added"
    ) == row_multiset(greedy_picks(coverage, 3))


def test_as_of_join_returns_latest_event_on_or_before_date(frame, chance):
    def generate_rows(count):
        keys = ["hot", "hot", "hot", "cold", None]
        days = [None, *range(30)]
        return [
            (chance.choice(keys), chance.choice(days), row_id)
            for row_id in range(count)
        ]

    rows = generate_rows(80)
    events = generate_rows(40)
    events_by_key = defaultdict(list)
    for key, day, row_id in events:
        if None not in (key, day):
            events_by_key[key].append((day, row_id))
    expected = []
    for key, day, row_id in rows:
        candidates = [
            event for event in events_by_key[key] if day is not None and event[0] <= day
        ]
        expected.append((row_id, max(candidates)[1] if candidates else None))

    input_dfs = (frame(side, "key", "day", "number") for side in (rows, events))
    joined_df = with_latest_event(*input_dfs, ["key"], "day", F.col("number"))
    assert row_multiset(joined_df, "number", "latest") == row_multiset(expected)
