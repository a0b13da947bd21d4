"""Test the network algorithms against brute-force implementations that enumerate all pairs."""

import math
import random
from itertools import combinations

import pytest

from byline import schemas
from byline.graph import Person
from byline.network import pairs
from tests.brute_force import PairNetwork, by_name
from tests.comparing import assert_same_rows
from tests.samples import make_df

SUBJECT = Person("A", "S03")


def make_edge_case_authorships():
    """Build authorships with overlapping and repeated teams, a hub, a chain, an isolated component and solo authors."""
    rng = random.Random(11)
    people = [(name, f"S{i:02d}") for i in range(30) for name in ("", "A")]
    hub = ("", "Hub")
    teams = [
        rng.sample(people, rng.randint(1, 4)) + [hub] * (i % 3 == 0) for i in range(50)
    ]
    teams += [people[:14], people[8:20], people[8:20]]
    teams += [
        [people[-1], ("c", "0")],
        *([("c", str(step)), ("c", str(step + 1))] for step in range(2)),
    ]
    teams += [[("é", "Isle"), ("é", "Isle"), ("E", "Isle")]] * 4 + [
        [("E", "Isle")],
        [("é", "Isle")],
    ]
    # Groups of authors with identical publications: three form triangles across teams, and two share most papers.
    twin_groups = [
        [(str(i), f"Twin{size}") for i in range(size)] for size in (2, 3, 4, 5)
    ]
    teams += [
        group + people[30 + 9 * i : 39 + 9 * i]
        for i, group in enumerate(twin_groups[:3])
    ]
    teams += [
        twin_groups[0] + twin_groups[1] + twin_groups[2],
        *[twin_groups[2] + twin_groups[3]] * 8,
    ]
    teams += [[("", "Alone")], [("", "Alone")], [(" ", "Alone")]]
    return [(*person, f"10.1/{i}") for i, team in enumerate(teams) for person in team]


EXPECTED_NETWORK = PairNetwork(make_edge_case_authorships())


@pytest.fixture(scope="module")
def is_author(spark):
    return make_df(spark, make_edge_case_authorships(), schemas.PERSON_EDGE)


def get_sorted_author_pairs():
    return combinations(sorted(EXPECTED_NETWORK.works, key=by_name), 2)


def test_weighted_edges(is_author):
    expected = []
    for first, second in get_sorted_author_pairs():
        if (
            shared_dois := EXPECTED_NETWORK.works[first]
            & EXPECTED_NETWORK.works[second]
        ):
            expected.append(
                (
                    *first,
                    *second,
                    len(shared_dois),
                    sum(
                        1 / (len(EXPECTED_NETWORK.teams[doi]) - 1)
                        for doi in shared_dois
                    ),
                )
            )
    assert_same_rows(pairs.coauthor_edges(is_author), expected)


def test_suggested_collaborators(is_author):
    coauthors = EXPECTED_NETWORK.weights[SUBJECT].keys()
    mutual_counts = {
        person: len(coauthors & EXPECTED_NETWORK.weights[person].keys())
        for person in EXPECTED_NETWORK.works - coauthors - {SUBJECT}
    }
    ranked = sorted(
        filter(mutual_counts.get, mutual_counts),
        key=lambda person: (-mutual_counts[person], by_name(person)),
    )
    expected = [
        (rank, *person, mutual_counts[person])
        for rank, person in enumerate(ranked[:20], 1)
    ]
    assert_same_rows(pairs.suggest_collaborators(is_author, SUBJECT), expected)
